"""Tables with a row per day: loads and checks that must not sort or shuffle every day of every listing."""

import datetime as dt
import os

from pyspark.sql import DataFrame

from rentwatch.operators import quality as Q
from rentwatch.operators import study as ST
from rentwatch.plans import jobs
from rentwatch.sources import sinks

CALENDAR = "listing_id bigint, calendar_date date, snapshot_date date, is_available boolean"
FIRST, SECOND = dt.date(2026, 1, 1), dt.date(2026, 4, 1)


def nights(listing, snapshot, days, open_days=()):
    return [(listing, FIRST + dt.timedelta(d), snapshot, d in open_days) for d in days]


def test_partitions_are_written_without_sorting(spark, tmp_path, monkeypatch):
    def fail(*_):
        raise AssertionError("sorted")

    monkeypatch.setattr(DataFrame, "sortWithinPartitions", fail)
    setting, path = "spark.sql.maxConcurrentOutputFileWriters", str(tmp_path / "numbers")
    before = spark.conf.get(setting)
    rows = spark.range(30).selectExpr("id", "id % 3 as part").coalesce(1)
    sinks.replace_partitions(rows, path, ["part"])
    sinks.replace_partitions(rows.where("part = 1 and id < 9"), path, ["part"])
    assert spark.conf.get(setting) == before
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == sorted([1, 4, 7] + [i for i in range(30) if i % 3 != 1])


def test_grain_of_days_counts_only_blocks_with_repeats(spark, monkeypatch):
    rows = nights(1, FIRST, range(200)) + nights(2, FIRST, range(5)) + nights(2, FIRST, [0, 0, 3]) + nights(2, SECOND, range(5))
    rows += [(3, None, FIRST, True)] * 2 + [(None, FIRST, FIRST, True)] * 2
    counted, repeats = [], Q._repeats
    monkeypatch.setattr(Q, "_repeats", lambda df, *args: counted.append(df.count()) or repeats(df, *args))
    keys = ("listing_id", "calendar_date", "snapshot_date")
    found = Q.check_grain({"calendar": spark.createDataFrame(rows, CALENDAR)}, [("calendar", keys)]).first()
    assert found.failures == 4  # two days of listing 2, the missing day, the missing listing
    assert counted == [8 + 2 + 2]


def test_night_changes_shuffle_no_single_nights(spark, capsys):
    calendar = spark.createDataFrame(
        nights(1, FIRST, range(150), {0, 63, 64, 149}) + nights(1, SECOND, range(60, 200), {63, 70})
        + nights(1, SECOND, [64], {64}) + nights(2, SECOND, range(9)), CALENDAR,
    )
    facts = spark.createDataFrame([(1, SECOND, "raval")], "listing_id bigint, snapshot_date date, barrio_id string")
    changes = ST.calendar_night_changes(calendar, facts)
    assert [tuple(r) for r in changes.collect()] == [(SECOND, "raval", 90, 3, 1, 1, 100 / 3)]
    changes.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("calendar_date" in line for line in shuffles)


def test_landed_scrapes_load_in_one_write(spark, tmp_path, monkeypatch):
    for day, text in {"2026-01-01": "id,price\n1,$1.00\n2,\n", "2026-04-01": "id\n1\n"}.items():
        os.makedirs(tmp_path / "landed" / day)
        (tmp_path / "landed" / day / "a.csv").write_text(text)
    writes, replace = [], jobs.replace_partitions
    monkeypatch.setattr(jobs, "replace_partitions", lambda *args: writes.append(args[1]) or replace(*args))
    rows = jobs.load_landed(spark, str(tmp_path / "landed"), str(tmp_path / "table"), ("id", "price")).collect()
    assert sorted((str(r[2]), r[0], r[1]) for r in rows) == [
        ("2026-01-01", "1", "$1.00"), ("2026-01-01", "2", ""), ("2026-04-01", "1", None),
    ]
    assert len(writes) == 1 and len({r["_loaded_at"] for r in rows}) == 1
