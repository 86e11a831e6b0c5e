"""Register files and rent cubes built by hand, including broken ones."""

import datetime as dt
import io
import json
import zipfile

from pyspark.sql import functions as F

from rentwatch.sources import registry as R
from rentwatch.sources import rent as RC

HEAD = ("N_EXPEDIENT,CODI_DISTRICTE,NOM_DISTRICTE,CODI_BARRI,NOM_BARRI,TIPUS_CARRER,CARRER,TIPUS_NUM,"
        "NUM1,LLETRA1,NUM2,LLETRA2,BLOC,PORTAL,ESCALA,PIS,PORTA,NUMERO_REGISTRE_GENERALITAT,"
        "NUMERO_PLACES,LONGITUD_X,LATITUD_Y")
# Made-up register rows for the tests.
ROW1 = "01-2020-0001,01,CENTRE,1,el Barri,Carrer,MAJOR,1,5,,,,,,,1,2,HUTB-000101,4,2.15,41.38"
ROW2 = "01-2020-0002,01,CENTRE,2,el Altre,Carrer,MENOR,1,7,,,,,,,2,1,HUTB-000102,6,2.16,41.39"


def files_df(spark, files):
    rows = [(path, dt.datetime(2026, 5, 21, 10), len(c), bytearray(c)) for path, c in files]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def zipped(text: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("inner.csv", text)
    return buf.getvalue()


def test_decode_repair_and_counts(spark):
    files = [
        # BOM, CRLF and a blank line.
        ("r/2024_1T_a.csv", ("﻿" + HEAD + "\r\n" + ROW1 + "\r\n\r\n" + ROW2 + "\r\n").encode("utf-8")),
        # Latin-1, ';' separated with decimal commas, zipped.
        ("r/2024_2T_b.zip", zipped((HEAD.replace(",", ";") + "\n" + ROW1.replace(",", ";").replace("2.15", "2,15").replace("41.38", "41,38") + "\n").encode("latin-1"))),
        # Header glued to the first row.
        ("r/2024_3T_c.csv", (HEAD + ROW1 + "\n" + ROW2 + "\n").encode()),
        # Fused coordinate header cell.
        ("r/2024_4T_d.csv", (HEAD.replace("LONGITUD_X,LATITUD_Y", "LONGITUD_X -LATITUD_Y") + "\n" + ROW1 + "\n" + ROW2 + "\n").encode()),
        # Unquoted comma in the name, a mixed-separator line and a hopeless line.
        ("r/hut_e.csv", (HEAD + "\n" + ROW1.replace("el Barri", "Sant Pere, Santa Caterina") + "\n"
                         + ROW2.replace(",6,2.16,41.39", ";6;2.16;41.39") + "\n"
                         + ROW2 + ",9.99\n").encode()),
    ]
    cat, rep = R.load_registry(files_df(spark, files))
    c = {r.path: r for r in cat.collect()}
    assert c["r/2024_1T_a.csv"].encoding == "utf-8" and c["r/2024_1T_a.csv"].snapshot_date == dt.date(2024, 3, 31)
    assert c["r/2024_2T_b.zip"].zipped and c["r/2024_2T_b.zip"].delimiter == ";"
    assert c["r/2024_3T_c.csv"].header[-1] == "LATITUD_Y" and len(c["r/2024_3T_c.csv"].header) == 21
    assert len(c["r/2024_4T_d.csv"].header) == 21
    assert c["r/hut_e.csv"].snapshot_date == dt.date(2026, 5, 21)
    report = {r.path: (r.loaded, r.repaired, r.dropped) for r in R.ingest_report(rep).collect()}
    assert report == {
        "r/2024_1T_a.csv": (2, 0, 0),
        "r/2024_2T_b.zip": (1, 0, 0),
        "r/2024_3T_c.csv": (2, 0, 0),
        "r/2024_4T_d.csv": (2, 0, 0),
        "r/hut_e.csv": (2, 2, 1),
    }
    staged = R.stage_registry(R.registry_rows(rep))
    e = {r.expediente: r for r in staged.where(F.col("snapshot_date") == dt.date(2026, 5, 21)).collect()}
    assert e["01-2020-0001"].nom_barri == "Sant Pere, Santa Caterina"
    assert e["01-2020-0002"].longitude == 2.16 and e["01-2020-0002"].hutb_num == 102
    b = staged.where(F.col("snapshot_date") == dt.date(2024, 6, 30)).first()
    assert (b.longitude, b.latitude, b.plazas, b.codi_barri) == (2.15, 41.38, 4, 1)


def cube(file_name, payload, stat="b37xv8wcjh", day=dt.date(2026, 4, 2), loaded=dt.datetime(2026, 4, 2, 7)):
    return (file_name, stat, day, loaded, payload if isinstance(payload, str) else json.dumps(payload))


def cubes_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, stat_id string, _snapshot_date date, _loaded_at timestamp, payload string")


GOOD = {
    "dims": [
        {"id": "dim0", "values": [{"id": "t_root", "type": "Arrel", "values": [
            {"id": "t_Trimestre_2024-01-01T00:00:00Z", "type": "Trimestre", "label": "2024T1"}]}]},
        {"id": "dim1", "values": [{"id": "m", "type": "Municipi", "label": "City", "values": [
            {"label": "no id", "values": [{"id": "b1", "type": "Barri", "label": "first"}]},
            {"id": "b1", "type": "Barri", "label": "second"}]}]},
    ],
    "values": [
        {"dim0": "t_Trimestre_2024-01-01T00:00:00Z", "dim1": "b1", "value": 15.30},
        {"dim0": "t_Trimestre_2024-01-01T00:00:00Z", "dim1": "zz", "value": None},
    ],
}


def test_cube_contract_rules(spark):
    rows = [
        cube("a", GOOD),
        cube("b", "[1]"),
        cube("c", {"dims": [{"id": "dim0"}], "values": []}),
        cube("d", {"dims": [{"id": "dim1"}, {"id": "dim0"}], "values": []}),
        cube("e", {"dims": [{"id": "dim0"}, {"id": "dim1"}], "values": [{"dim0": "x", "dim1": "y"}]}),
        cube("f", "not json"),
    ]
    got = {r.file_name: r.rule for r in RC.check_cube_contract(cubes_df(spark, rows)).collect()}
    assert got == {"b": "keys", "c": "dims", "d": "dim_ids", "e": "cells", "f": "keys"}


def test_dimension_index_and_cells(spark):
    df = cubes_df(spark, [cube("a", GOOD)])
    idx = {(r.dimension, r.node_id): (r.node_type, r.node_label) for r in RC.dimension_index(df).collect()}
    assert idx[("dim1", "b1")] == ("Barri", "second")
    assert ("dim0", "t_root") in idx and len(idx) == 4
    cells = {r.territory_id: r for r in RC.flatten_cubes(df).collect()}
    assert cells["b1"].value == "15.30" or cells["b1"].value == "15.3"
    assert cells["b1"].territory_label == "second" and cells["b1"].period_type == "Trimestre"
    assert cells["zz"].territory_type is None and cells["zz"].value is None


def test_later_loaded_file_wins(spark):
    newer = dict(GOOD, values=[{"dim0": "t_Trimestre_2024-01-01T00:00:00Z", "dim1": "b1", "value": 20}])
    df = cubes_df(spark, [cube("a", GOOD), cube("a2", newer, loaded=dt.datetime(2026, 4, 2, 9))])
    assert [r.value for r in RC.flatten_cubes(df).collect()] == ["20"]


def test_csv_scrapes_keep_blanks_and_drifting_columns(spark):
    import os
    import tempfile

    from rentwatch.sources.listings import read_csv_snapshots, stage_listings

    d = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    a, b = os.path.join(d, "a.csv"), os.path.join(d, "b.csv")
    # Made-up scrape files: the second lacks the licence column.
    with open(a, "w") as f:
        f.write('id,name,license,price,_snapshot_date,_loaded_at\n1,,HUTB-1,$10.00,2025-09-14,2025-09-15 00:00:00\n'
                '2,"two\nlines","",,2025-09-14,2025-09-15 00:00:00\n')
    with open(b, "w") as f:
        f.write('id,name,price,_snapshot_date,_loaded_at\n1,x,"$1,234.00",2025-12-14,2025-12-15 00:00:00\n')
    raw = read_csv_snapshots(spark, [a, b]).withColumn("_snapshot_date", F.col("_snapshot_date").cast("date")) \
        .withColumn("_loaded_at", F.col("_loaded_at").cast("timestamp"))
    got = {(r.listing_id, str(r.snapshot_date)): (r.name, r.license, r.price) for r in stage_listings(raw).collect()}
    assert got[(1, "2025-09-14")][:2] == ("", "HUTB-1")
    assert got[(2, "2025-09-14")] == ("two\nlines", "", None)
    assert got[(1, "2025-12-14")][1] is None


def test_workbook_period(spark):
    from rentwatch.sources.dwellings import workbook_period

    df = spark.createDataFrame([("ine/exp_viv_turistica_AGO2020.xlsx",), ("x_tabla5_NOV2025.xlsx",),
                                ("2026-05-21_rows.csv",), ("other.xlsx",)], "f string")
    assert [r[0] for r in df.select(workbook_period("f")).collect()] == [
        dt.date(2020, 8, 1), dt.date(2025, 11, 1), dt.date(2026, 5, 21), None,
    ]
