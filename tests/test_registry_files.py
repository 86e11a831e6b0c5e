"""Register files written by hand, one per way in which landed files go wrong, and the rows they should give."""

import datetime as dt
import hashlib
import io
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from rentwatch.sources import registry as R

MODIFIED = dt.datetime(2026, 5, 21, 9, 0)
SHOWN = ("N_EXPEDIENT", "NOM_DISTRICTE", "NOM_BARRI", "NUMERO_REGISTRE_GENERALITAT", "NUMERO_PLACES", "LONGITUD_X", "LATITUD_Y")
HEAD = "N_EXPEDIENT,NOM_BARRI,NUMERO_REGISTRE_GENERALITAT,NUMERO_PLACES,LONGITUD_X,LATITUD_Y"


def zipped(text):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("inner.csv", text)
    return out.getvalue()


# name: (content, expected rows as SHOWN, (loaded, repaired, dropped)). All rows are made up.
FILES = {
    "2025_1T_plain.csv": (
        f"{HEAD}\r\n\r\n1,Sants,HUTB-000001,4,2.1,41.4\r\n2,\"Gràcia, Vila de\",,,2.11,41.41\r\n",
        [("1", None, "Sants", "HUTB-000001", "4", "2.1", "41.4"), ("2", None, "Gràcia, Vila de", "", "", "2.11", "41.41")],
        (2, 0, 0),
    ),
    "2021_4T_old_names.csv": (
        "N_EXPEDIENT;DISTRICTE;BARRI;LONGITUD_X;LATITUD_Y\n3;Eixample;Sant Antoni;2,15;41,38\n",
        [("3", "Eixample", "Sant Antoni", None, None, "2,15", "41,38")],
        (1, 0, 0),
    ),
    "2020_3T_short_header.csv": (
        "N_EXPEDIENT,NOM_BARRI,LONGITUD_X,LATITUD_Y\n4,Sants,HUTB-000004,2,2.1,41.4\n5,Sants,HUTB-000005,3,2.1,41.4\n",
        [("4", None, "Sants", "HUTB-000004", "2", "2.1", "41.4"), ("5", None, "Sants", "HUTB-000005", "3", "2.1", "41.4")],
        (2, 0, 0),
    ),
    "2022_2T_fused.csv": (
        "N_EXPEDIENT,NOM_BARRI,LONGITUD_X -LATITUD_Y\n6,Sants,2.1,41.4\n",
        [("6", None, "Sants", None, None, "2.1", "41.4")],
        (1, 0, 0),
    ),
    "2022_3T_glued.csv": (
        f"{HEAD}7,Sants,HUTB-000007,2,2.1,41.4\n8,Sants,HUTB-000008,2,2.1,41.4\n",
        [("7", None, "Sants", "HUTB-000007", "2", "2.1", "41.4"), ("8", None, "Sants", "HUTB-000008", "2", "2.1", "41.4")],
        (2, 0, 0),
    ),
    "2023_1T_misaligned.csv": (
        f"{HEAD}\n9,Sants,HUTB-000009,2,2.1,41.4\n10,Sants, Montjuïc,HUTB-000010,2,2.1,41.4\n"
        "11;Sants;HUTB-000011;2;2.1;41.4\n12,Sants,HUTB-000012,2,2.1,41.4,99\n13,Sants\n",
        [
            ("9", None, "Sants", "HUTB-000009", "2", "2.1", "41.4"),
            ("10", None, "Sants, Montjuïc", "HUTB-000010", "2", "2.1", "41.4"),
            ("11", None, "Sants", "HUTB-000011", "2", "2.1", "41.4"),
        ],
        None,
    ),
    "latest.csv": (f"{HEAD}\n14,Sants,,,,\n", [("14", None, "Sants", "", "", "", "")], (1, 0, 0)),
}
DATES = {"latest.csv": dt.date(2026, 5, 21), "2025_1T_plain.csv": dt.date(2025, 3, 31), "2021_4T_old_names.csv": dt.date(2021, 12, 31)}


def read(spark, contents):
    rows = [(f"/landed/{n}", MODIFIED, bytearray(c)) for n, c in contents.items()]
    _, repaired = R.load_registry(spark.createDataFrame(rows, "path string, modification_time timestamp, content binary"))
    return repaired


@pytest.fixture(scope="module")
def repaired(spark):
    encoded = {n: c.encode("utf-8-sig" if n == "latest.csv" else "utf-8") for n, (c, _, _) in FILES.items()}
    encoded["2021_4T_old_names.csv"] = zipped(FILES["2021_4T_old_names.csv"][0])
    return read(spark, encoded).cache()


@pytest.mark.parametrize("name", FILES)
def test_rows_of_each_file(repaired, name):
    rows = R.registry_rows(repaired).where(f"path like '%/{name}'").collect()
    expected = FILES[name][1]
    assert sorted(tuple(r[c] for c in SHOWN) for r in rows if r["N_EXPEDIENT"] != "12") == sorted(expected)
    if name in DATES:
        assert {r["snapshot_date"] for r in rows} == {DATES[name]}


def test_report_counts_lines(repaired):
    found = {r["path"].split("/")[-1]: tuple(r)[1:] for r in R.ingest_report(repaired).collect()}
    assert {n: found[n] for n, f in FILES.items() if f[2]} == {n: f[2] for n, f in FILES.items() if f[2]}
    assert sum(found["2023_1T_misaligned.csv"][::2]) == 5


def test_latin_1_and_a_very_long_quoted_cell(spark):
    long = "x" * 100_000 + '""' * 3_000
    text = f'{HEAD}\n1,"{long}",,,,\n2,Gràcia,,,,\n'
    rows = R.registry_rows(read(spark, {"2024_1T.csv": text.encode("latin-1")})).orderBy("N_EXPEDIENT").collect()
    assert [r["NOM_BARRI"] for r in rows] == [long.replace('""', '"'), "Gràcia"]


def test_lines_of_a_large_file_are_repaired_side_by_side(spark):
    # Made-up names that do not compress, so that the file is large also when shuffled.
    names = (hashlib.shake_256(str(i).encode()).hexdigest(500) for i in range(8_000))
    text = "\n".join([HEAD, *(f"{i},{name},,,," for i, name in enumerate(names))])
    rows = R.registry_rows(read(spark, {"2024_1T.csv": text.encode()}))
    tasks = rows.groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 8_000
    assert max(t["count"] for t in tasks) < 6_000


def test_the_repair_is_compiled(spark, capsys):
    rows = R.registry_rows(read(spark, {"2024_1T.csv": f"{HEAD}\n1,Sants,,,,\n".encode()}))
    assert len(rows.collect()) == 1
    rows.explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM only interprets longer methods, which takes many times as long for each line.
    assert 0 < max(sizes) < 8_000
