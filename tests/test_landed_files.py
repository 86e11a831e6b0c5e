"""Files read from the folders in which they land, also when they land again."""

import gzip
import os
import tempfile

import pytest

from compare import normalised_rows, spark_rows
from rentwatch.config import REGISTRY_COLUMNS
from rentwatch.plans import jobs
from rentwatch.plans import queries as Q
from rentwatch.sources.registry import landed_files
from rentwatch.sources.sinks import read_table
from rentwatch.sources.tables import Workspace, read_feed
from rentwatch.streaming import registry_files

# Case files made up for the test.
HEADER = ",".join(REGISTRY_COLUMNS)


def case_file(number, licence="HUTB-000123"):
    cells = dict.fromkeys(REGISTRY_COLUMNS, "") | {
        "N_EXPEDIENT": number, "NOM_BARRI": "el Raval", "NUMERO_REGISTRE_GENERALITAT": licence,
        "NUMERO_PLACES": "4", "LONGITUD_X": "2.17", "LATITUD_Y": "41.38",
    }
    return ",".join(cells.values())


def land(folder, name, numbers, day):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *map(case_file, numbers)]))
    os.utime(path, (day * 86_400, day * 86_400))


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="rentwatch-landed-", dir="/tmp")


def test_each_csv_file_is_read_with_its_own_header(spark, folder):
    os.makedirs(f"{folder}/2026-03-21")
    files = {
        "a.csv.gz": 'id,name,price\n1,"one, and\nhalf",$1.00\n2,two,\n',
        "b.csv.gz": "id,price,name\n3,$3.00,three\n",
        "c.csv.gz": "price,id\n$4.00,4\n",
        "d.csv.gz": "id,name,price\n5,five,$5.00\n",
        "_made_up.csv": "none of these columns\n",
    }
    for name, text in files.items():
        with (gzip.open if name.endswith("gz") else open)(f"{folder}/2026-03-21/{name}", "wt") as f:
            f.write(text)
    rows = jobs.load_landed(spark, folder, f"{folder}-table", ("id", "name", "price"))
    assert sorted(tuple(r[:3]) for r in rows.collect()) == [
        ("1", "one, and\nhalf", "$1.00"), ("2", "two", ""), ("3", "three", "$3.00"), ("4", None, "$4.00"), ("5", "five", "$5.00"),
    ]


def numbers(rows):
    return sorted((r["path"], str(r["snapshot_date"]), r["N_EXPEDIENT"]) for r in rows.collect())


def test_register_folder_loads_again(spark, folder):
    ws = Workspace.fresh(spark)
    land(folder, "2025/2025_4T.csv", ["01-2019-0001"], 20_000)
    land(folder, "now/a file.csv", ["01-2020-0001", "01-2020-0002"], 20_000)
    land(folder, "now/2025_4T.csv", ["01-2021-0001"], 20_000)
    first = numbers(jobs.load_landed_registry(spark, folder, ws))
    assert first == [
        ("2025/2025_4T.csv", "2025-12-31", "01-2019-0001"),
        ("now/2025_4T.csv", "2025-12-31", "01-2021-0001"),
        ("now/a file.csv", "2024-10-04", "01-2020-0001"),
        ("now/a file.csv", "2024-10-04", "01-2020-0002"),
    ]
    assert numbers(jobs.load_landed_registry(spark, folder, ws)) == first
    # The same file a month later: nothing of it is left under its old date.
    land(folder, "now/a file.csv", ["01-2020-0002"], 20_030)
    assert numbers(jobs.load_landed_registry(spark, folder, ws)) == [*first[:2], ("now/a file.csv", "2024-11-03", "01-2020-0002")]
    report = {r["path"]: r["loaded"] for r in read_table(spark, ws.path("registry_ingest_report")).collect()}
    assert report == {"2025/2025_4T.csv": 1, "now/2025_4T.csv": 1, "now/a file.csv": 1}


def test_register_stream_reads_landing_files(spark, folder):
    def run():
        registry_files.start_registry_file_stream(
            registry_files.landed_files(spark, f"{folder}/in"), f"{folder}/rows", f"{folder}/report", f"{folder}/progress"
        ).awaitTermination()
        return [n for _, _, n in numbers(read_table(spark, f"{folder}/rows"))]

    land(f"{folder}/in", "2025_3T.csv", ["01-2020-0001"], 20_000)
    assert run() == ["01-2020-0001"]
    land(f"{folder}/in", "2025_4T.csv", ["01-2020-0002"], 20_001)
    assert run() == ["01-2020-0001", "01-2020-0002"]


def test_register_stream_replaces_a_file_that_lands_again(spark, folder):
    def run():
        registry_files.start_registry_file_stream(
            registry_files.file_table_stream(spark, f"{folder}/captured/*"), f"{folder}/rows", f"{folder}/report", f"{folder}/progress"
        ).awaitTermination()
        return [(day, n) for _, day, n in numbers(read_table(spark, f"{folder}/rows"))]

    land(f"{folder}/in", "current.csv", ["01-2020-0001", "01-2020-0002"], 20_000)
    landed_files(spark, f"{folder}/in").write.parquet(f"{folder}/captured/1")
    assert run() == [("2024-10-04", "01-2020-0001"), ("2024-10-04", "01-2020-0002")]
    # The same file a month later: nothing of it is left under its old date.
    land(f"{folder}/in", "current.csv", ["01-2020-0002"], 20_030)
    landed_files(spark, f"{folder}/in").write.parquet(f"{folder}/captured/2")
    assert run() == [("2024-11-03", "01-2020-0002")]


def test_register_folder_equals_the_table_of_files(spark, folder, sf0001):
    for row in read_feed(spark, sf0001, "registry_files").collect():
        path = os.path.join(folder, row["path"].lstrip("/"))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(row["content"])
        os.utime(path, (row["modification_time"].timestamp(),) * 2)
    assert landed_files(spark, folder).count() > 1
    found = jobs.load_landed_registry(spark, folder, Workspace.fresh(spark))
    expected = Q.registry_file_load(spark, sf0001)
    assert found.columns == expected.columns
    assert normalised_rows(spark_rows(found)) == normalised_rows(spark_rows(expected))
