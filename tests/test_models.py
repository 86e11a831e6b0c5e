"""Models and analytics on small hand-built tables, checked against brute force."""

import datetime as dt
import json
import os
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rentwatch.operators import analytics as A
from rentwatch.operators import geo as G
from rentwatch.operators import history as H
from rentwatch.operators import models as M
from rentwatch.operators import quality as Q
from rentwatch.operators import registry_models as RM

D1, D2, D3, D4 = (dt.date(2025, 9, 14), dt.date(2025, 12, 14), dt.date(2026, 3, 21), dt.date(2026, 6, 24))


def listings(spark, rows):
    """rows: (listing_id, snapshot_date, price, room_type, availability_365, neighbourhood)."""
    return spark.createDataFrame(
        [(i, d, None if p is None else Decimal(p), rt, a, nb) for i, d, p, rt, a, nb in rows],
        "listing_id bigint, snapshot_date date, price decimal(18,2), room_type string, "
        "availability_365 int, neighbourhood string",
    )


def test_churn_counts_returning_listing(spark):
    facts = spark.createDataFrame(
        [(1, D1), (2, D1), (1, D2), (3, D2), (1, D3), (2, D3), (2, D3)], "listing_id bigint, snapshot_date date"
    )
    got = {r.snapshot_date: (r.altas, r.bajas) for r in A.listing_churn(facts, facts).collect()}
    assert got == {D1: (None, None), D2: (1, 1), D3: (1, 1)}


def test_price_changes_skip_blank_prices(spark):
    rows = [(1, D1, "100", "x", 1, "a"), (1, D2, None, "x", 1, "a"), (1, D3, "120", "x", 1, "a"), (1, D4, "120", "x", 1, "a"),
            (2, D1, "50", "x", 1, "a"), (2, D2, "40", "x", 1, "a")]
    got = sorted(tuple(r) for r in H.price_changes(listings(spark, rows)).collect())
    assert got == [(1, D3, Decimal("100.00"), Decimal("120.00")), (2, D2, Decimal("50.00"), Decimal("40.00"))]
    counts = {r.changed_at: (r.cambios, r.subidas, r.bajadas) for r in H.price_change_counts(H.price_changes(listings(spark, rows))).collect()}
    assert counts == {D3: (1, 1, 0), D2: (1, 0, 1)}


HIST_ROWS = [
    (1, D1, "100", "Entire home/apt", 10, "a"),
    (1, D2, "100", "Entire home/apt", 10, "b"),   # neighbourhood change is not tracked
    (1, D3, None, "Entire home/apt", 10, "b"),    # value to NULL opens a version
    (2, D1, "50", "Private room", 5, "a"),
    (2, D3, "50", "Private room", 5, "a"),        # absent in D2, unchanged on return
    (3, D2, "70", "Private room", 0, "c"),
    (3, D4, "75", "Private room", 0, "c"),
]


def versions(df):
    return sorted((r.listing_id, r.valid_from, r.valid_to, r.neighbourhood, r.price) for r in df.collect())


def test_history_replay_rules(spark):
    got = versions(H.history_replay(listings(spark, HIST_ROWS)))
    assert got == [
        (1, D1, D3, "a", Decimal("100.00")),
        (1, D3, None, "b", None),
        (2, D1, None, "a", Decimal("50.00")),
        (3, D2, D4, "c", Decimal("70.00")),
        (3, D4, None, "c", Decimal("75.00")),
    ]


def test_history_apply_folds_to_replay(spark):
    src = listings(spark, HIST_ROWS)
    hist = spark.createDataFrame([], H.history_replay(src).schema)
    newest = None
    for d in (D1, D2, D3, D4):
        step = H.history_apply(hist, src.where(F.col("snapshot_date") == d), newest)
        # Rebuild from collected rows so each step starts from a short plan.
        hist = spark.createDataFrame(step.collect(), hist.schema)
        newest = d
    assert versions(hist) == versions(H.history_replay(src))
    again = H.history_apply(hist, src.where(F.col("snapshot_date") == D4), D4)
    assert versions(again) == versions(hist)


def test_mart_first_row_and_gaps(spark):
    spine = spark.createDataFrame(
        [("b", dt.date(2024, 1, 1), 5, 0.5, None, 10.0, 1.0),
         ("b", dt.date(2024, 7, 1), 7, 0.25, 80.0, 12.0, None),
         ("c", dt.date(2024, 4, 1), 0, 0.0, None, None, 2.0)],
        "barrio_id string, quarter_start date, listings_activos bigint, pct_alojamiento_entero double, "
        "precio_medio_noche double, rent_price_monthly double, rent_price_per_m2 double",
    )
    got = {(r.barrio_id, r.quarter_start): r for r in M.barrio_quarter_mart(spine).collect()}
    first = got[("b", dt.date(2024, 1, 1))]
    assert (first.var_listings_activos, first.var_pct_alojamiento_entero, first.var_rent_price_monthly) == (5, 0.5, None)
    second = got[("b", dt.date(2024, 7, 1))]
    assert (second.var_listings_activos, second.var_rent_price_monthly, second.var_rent_price_per_m2) == (2, 2.0, None)


def test_spine_keeps_both_sides(spark):
    kpis = spark.createDataFrame([("a", dt.date(2024, 1, 1), 3, 1.0, 50.0)],
                                 "barrio_id string, quarter_start date, listings_activos bigint, pct_alojamiento_entero double, precio_medio_noche double")
    rent = spark.createDataFrame([("a", dt.date(2024, 1, 1), 900.0, 15.0), ("b", None, None, 12.0)],
                                 "barrio_id string, quarter_start date, rent_price_monthly double, rent_price_per_m2 double")
    got = sorted((r.barrio_id, r.listings_activos, r.rent_price_per_m2) for r in M.barrio_quarter_spine(kpis, rent).collect())
    assert got == [("a", 3, 15.0), ("b", 0, 12.0)]


def test_as_of_pairs_whole_snapshots(spark):
    facts = spark.createDataFrame([(1, D1), (1, D3)], "listing_id bigint, snapshot_date date")
    lic = spark.createDataFrame([(dt.date(2025, 6, 30), 1), (dt.date(2025, 12, 31), 1)], "snapshot_date date, hutb_num bigint")
    got = {r.snapshot_date: r.registry_snapshot for r in RM.registry_as_of(facts, lic).collect()}
    assert got == {D1: dt.date(2025, 6, 30), D3: dt.date(2025, 12, 31)}
    early = spark.createDataFrame([(1, dt.date(2020, 1, 1))], "listing_id bigint, snapshot_date date")
    assert RM.registry_as_of(early, lic).first().registry_snapshot is None


def spearman_brute(xs, ys):
    pairs = [(x, y) for x, y in zip(xs, ys) if x is not None and y is not None]
    if len(pairs) < 2:
        return None
    s = pd.DataFrame(pairs, columns=["x", "y"]).rank(method="average")
    if s.x.std() == 0 or s.y.std() == 0:
        return None
    return round(float(s.x.corr(s.y)), 2)


def test_spearman_matches_brute_force(spark):
    rows = [("a", 10.0, 50, 1.0, 3.0, 2, 25.0), ("b", 12.0, 40, 1.0, 5.0, 0, None), ("c", 11.0, 40, 2.0, 4.0, 4, 10.0),
            ("d", None, 60, 3.0, 1.0, 4, 15.0), ("e", 15.0, 45, 2.5, 2.0, 1, 45.0)]
    cols = ["barrio_id", "eur_m2", "anuncios", "pct_temporada", "pct_irregular", "licencias_registro", "anuncios_por_licencia"]
    df = spark.createDataFrame(rows, "barrio_id string, eur_m2 double, anuncios bigint, pct_temporada double, "
                                     "pct_irregular double, licencias_registro bigint, anuncios_por_licencia double")
    got = {r.measure: r.rho for r in A.scorecard_rank_correlation(df).collect()}
    for m in A.SCORECARD_MEASURES:
        i = cols.index(m)
        want = spearman_brute([r[i] for r in rows], [r[1] for r in rows])
        assert got[m] == pytest.approx(want) if want is not None else got[m] is None


def test_quantile_classes_interpolate(spark):
    rent = spark.createDataFrame([("b1", dt.date(2026, 1, 1), 900.0, v) for v in [10.0]] +
                                 [("b2", dt.date(2026, 1, 1), 1000.0, 20.0), ("b3", dt.date(2026, 1, 1), None, None)],
                                 "barrio_id string, quarter_start date, rent_price_monthly double, rent_price_per_m2 double")
    drent = spark.createDataFrame([("d1", dt.date(2026, 1, 1), 950.0, 15.0)],
                                  "distrito_id string, quarter_start date, rent_price_monthly double, rent_price_per_m2 double")
    cw = spark.createDataFrame([("b1", 1, "B1", "d1", 1, "D1"), ("b2", 2, "B2", "d1", 1, "D1"), ("b3", 3, "B3", "d1", 1, "D1")],
                               "barrio_id string, codi_barri int, barrio_label string, distrito_id string, codi_districte int, distrito_label string")
    got = {(r.nivel, r.codi): (r.clase, r.cortes) for r in A.rent_quantile_classes(rent, drent, cw).collect()}
    assert got[("barri", "1")][1] == [10.0, 12.0, 14.0, 16.0, 18.0, 20.0]
    assert (got[("barri", "1")][0], got[("districte", "1")][0], got[("barri", "2")][0], got[("barri", "3")][0]) == (0, 2, 4, None)


def test_wkt_to_geojson(spark):
    df = spark.createDataFrame(
        [("POLYGON ((0 0, 1 0, 1 1, 0 0), (0.2 0.2, 0.3 0.2, 0.2 0.2))",),
         ("MULTIPOLYGON (((2 41, 2.1 41, 2 41)), ((3 42, 3.5 42, 3 42)))",)], "w string")
    got = [json.loads(r[0]) for r in df.select(G.wkt_to_geojson("w")).collect()]
    assert got[0] == {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]], [[0.2, 0.2], [0.3, 0.2], [0.2, 0.2]]]}
    assert got[1]["type"] == "MultiPolygon" and got[1]["coordinates"][1][0][1] == [3.5, 42]


def test_quality_checks_fail_on_corrupt_tables(spark):
    good = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    bad = spark.createDataFrame([("a", 1), ("a", None), (None, 5)], "k string, v int")
    tables = {"good": good, "bad": bad}
    nn = {(r.model, r.columns[0]): r.failures for r in Q.check_not_null(tables, [("good", "k"), ("bad", "k"), ("bad", "v")]).collect()}
    assert nn == {("good", "k"): 0, ("bad", "k"): 1, ("bad", "v"): 1}
    uq = {r.model: r.failures for r in Q.check_unique(tables, [("good", "k"), ("bad", "k")]).collect()}
    assert uq == {"good": 0, "bad": 1}
    gr = {r.model: r.failures for r in Q.check_grain(tables, [("good", ("k",)), ("bad", ("k",))]).collect()}
    assert gr == {"good": 0, "bad": 1}
    av = {r.model: r.failures for r in Q.check_accepted_values(tables, [("good", "k", ("a", "b")), ("bad", "k", ("b",))]).collect()}
    assert av == {"good": 0, "bad": 2}
    rg = {r.model: r.failures for r in Q.check_range(tables, [("good", "v", 1, 2), ("bad", "v", 2, None)]).collect()}
    assert rg == {"good": 0, "bad": 1}
    rel = {r.model: r.failures for r in Q.check_relationships(tables, [("bad", "v", "good", "v"), ("good", "k", "bad", "k")]).collect()}
    assert rel == {"bad": 1, "good": 1}


def test_mapping_coverage_threshold(spark):
    cw = spark.createDataFrame([("A",)], "airbnb_neighbourhood string")
    one = spark.createDataFrame([("A",)] * 99 + [("x",)], "neighbourhood string")
    two = spark.createDataFrame([("A",)] * 98 + [("x",), ("a ",)], "neighbourhood string")
    assert Q.mapping_coverage(one, cw).count() == 0
    r = Q.mapping_coverage(two, cw).first()
    assert (r.unmapped, r.total) == (2, 100)


def test_incremental_facts_adds_only_newer_scrapes(spark, sf0001):
    import os
    import tempfile
    import warnings

    from rentwatch.plans.jobs import incremental_facts
    from rentwatch.plans.pipeline import Pipeline

    facts = Pipeline(spark, sf0001).facts
    path = os.path.join(tempfile.mkdtemp(prefix="incr-", dir="/tmp"), "facts")
    first = incremental_facts(facts.where(F.col("snapshot_date").isin(D1, D3)), path)
    assert {r[0] for r in first.select("snapshot_date").distinct().collect()} == {D1, D3}
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        after = incremental_facts(facts, path)
    assert any("2025-12-14" in str(w.message) for w in caught)
    assert {r[0] for r in after.select("snapshot_date").distinct().collect()} == {D1, D3, D4}
    again = incremental_facts(facts, path)
    assert again.count() == after.count()
    full = incremental_facts(facts, path, full_refresh=True)
    assert full.count() == facts.count()


def test_history_store_refuses_older_scrape_and_keeps_versions(spark, sf0001):
    from rentwatch.operators.history import StaleSnapshotError
    from rentwatch.plans.jobs import apply_history, replay_history
    from rentwatch.plans.pipeline import Pipeline
    from rentwatch.sources.history_store import HistoryStore
    from rentwatch.sources.tables import Workspace

    listings = Pipeline(spark, sf0001).listings
    store = HistoryStore(Workspace.fresh(spark))
    replay_history(listings.where(F.col("snapshot_date") <= D3), store)
    closed = spark.read.parquet(f"{store.current(spark)}/closed")
    written = {f: os.stat(f.removeprefix("file://")).st_mtime_ns for f in closed.inputFiles()}
    applied = apply_history(listings, store, D4)
    # Versions closed earlier are not written again.
    assert written and written == {f: os.stat(f.removeprefix("file://")).st_mtime_ns for f in written}
    full = replay_history(listings, HistoryStore(Workspace.fresh(spark)))
    assert versions(applied) == versions(full)
    again = apply_history(listings, store, D4)
    assert versions(again) == versions(applied)
    with pytest.raises(StaleSnapshotError, match="full history replay"):
        apply_history(listings, store, D2)
    # A step that failed before its open versions were complete does not count.
    left = applied.where("valid_to is not null").limit(5).withColumn("step", F.lit(9))
    left.write.partitionBy("step").mode("append").parquet(f"{store.current(spark)}/closed")
    assert versions(store.read(spark)) == versions(applied)


def test_a_version_that_fails_its_check_is_not_read(spark):
    from rentwatch.plans.jobs import GrainError, verify_grain
    from rentwatch.sources.sinks import earlier_versions, publish, read_table
    from rentwatch.sources.tables import Workspace

    path, check = Workspace.fresh(spark).path("numbers"), verify_grain("numbers", "id")
    publish(spark.range(3), path, check=check)
    with pytest.raises(GrainError, match="1 repeated"):
        publish(spark.range(3).union(spark.range(1)), path, check=check)
    assert read_table(spark, path).count() == 3
    newest = publish(spark.range(4), path, sort_by=["id"], check=check)
    assert read_table(spark, path).count() == 4 and newest.endswith("v00003")
    assert earlier_versions(spark, path, keep=1) == [f"{path}/v00001", f"{path}/v00002"]
    assert earlier_versions(spark, path) == []


def test_raw_load_audit_counts_rows_of_earlier_loads(spark):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [
        ("1", None, "x", D1, early), ("1", None, "x", D1, early),  # repeats within one load
        (None, "1", "x", D1, late),  # another row: the NULL is elsewhere
        ("1", None, "y", D1, late), ("2", None, "y", D1, late),
        ("1", None, "x", D2, late),
    ]
    raw = spark.createDataFrame(rows, "a string, b string, file_name string, _snapshot_date date, _loaded_at timestamp")
    cubes = raw.limit(0).withColumn("stat_id", F.lit("s")).union(spark.createDataFrame(
        [("1", None, "f", D1, early, "s"), ("1", None, "f", D1, late, "t")],
        "a string, b string, file_name string, _snapshot_date date, _loaded_at timestamp, stat_id string"))
    got = {tuple(r[:3]): tuple(r[3:]) for r in Q.raw_load_audit({"feed": raw, "cubes": cubes}).collect()}
    assert got == {
        ("feed", D1, None): (5, 2, 1, None),
        ("feed", D2, None): (1, 1, 0, pytest.approx(-80)),
        ("cubes", D1, "s"): (1, 1, 0, None),
        ("cubes", D1, "t"): (1, 1, 0, None),
    }


def test_raw_load_audit_compares_only_rows_of_partitions_loaded_again(spark, monkeypatch):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [("again", D1, early), ("again", D1, late), ("once", D2, early), ("once", D2, early)]
    raw = spark.createDataFrame(rows, "a string, _snapshot_date date, _loaded_at timestamp")
    digest = F.md5
    fails = lambda c: F.when(c.contains("once"), F.raise_error(F.lit("compared")).cast("string")).otherwise(digest(c))
    monkeypatch.setattr(F, "md5", fails)
    got = {r.snapshot_date: (r.filas, r.cargas, r.filas_repetidas) for r in Q.raw_load_audit({"feed": raw}).collect()}
    assert got == {D1: (2, 2, 1), D2: (2, 1, 0)}
