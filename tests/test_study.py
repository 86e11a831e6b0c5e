"""Study questions on small made-up tables whose answers can be worked out by hand."""

import datetime as dt
import gzip
import math

import pytest

from rentwatch.config import CAT_NONEXISTENT, CAT_SEASONAL, CAT_VALID
from rentwatch.operators import study as S
from rentwatch.plans import jobs as J
from rentwatch.sources.tables import Workspace

D = [dt.date(2025, m, 28) for m in (3, 6, 9, 12)]


def rows(df, *keys):
    return {tuple(r[k] for k in keys): tuple(r[c] for c in df.columns if c not in keys) for r in df.collect()}


def test_register_growth_counts_new_returned_and_removed_case_files(spark):
    held = {
        "01-2013-1": [0, 1, 2, 3],
        "01-2013-2": [0, 2],  # removed, back, removed again
        "02-2014-7": [1],  # new, then removed
        "odd number": [3, 3],  # repeated in one snapshot
        "01-2013-1\n": [0],  # a line break is no part of a case number
    }
    data = [(k, D[i]) for k, at in held.items() for i in at]
    found = S.registry_growth_by_case_year(spark.createDataFrame(data, "expediente string, snapshot_date date"))
    assert rows(found, "snapshot_date", "anio") == {
        (D[0], 2013): (2, None, None, None),
        (D[0], None): (1, None, None, None),
        (D[1], 2013): (1, 0, 0, 1),
        (D[1], 2014): (1, 1, 0, 0),
        (D[1], None): (0, 0, 0, 1),
        (D[2], 2013): (2, 0, 1, 0),
        (D[2], 2014): (0, 0, 0, 1),
        (D[3], 2013): (1, 0, 0, 1),
        (D[3], None): (1, 1, 0, 0),
    }


def test_rent_pressure_is_the_slope_of_relative_rent(spark):
    quarters = [dt.date(2025, m, 1) for m in (1, 4, 7, 10)]
    rents = [("a", q, r) for q, r in zip(quarters, (10.0, 12.0, 14.0, 99.0))] + [("b", q, 10.0) for q in quarters[:3]]
    rents.append(("c", quarters[0], None))
    held = [("a", D[0], 5), ("a", D[1], 7), ("a", D[2], 10), ("a", dt.date(2025, 7, 2), 900)]
    found = S.rent_pressure_by_barrio(
        spark.createDataFrame(rents, "barrio_id string, quarter_start date, rent_price_per_m2 double"),
        spark.createDataFrame(held, "barrio_id string, snapshot_date date, expedientes long"),
    )
    x, y = [5, 7, 10], [100 * r / ((r + 10) / 2) for r in (10, 12, 14)]
    mx, my = sum(x) / 3, sum(y) / 3
    xy, xx, yy = (sum((a - m) * (b - n) for a, b in zip(u, v)) for u, v, m, n in ((x, y, mx, my), (x, x, mx, mx), (y, y, my, my)))
    got = rows(found, "barrio_id")
    assert got[("a",)] == (3, pytest.approx(xy / xx), pytest.approx(xy / math.sqrt(xx * yy)))
    assert got[("b",)] == (3, None, None)  # no registered dwellings in any quarter
    assert set(got) == {("a",), ("b",)}


def test_points_in_polygons_with_holes_parts_and_edges(spark):
    square = lambda x, y, s: f"({x} {y}, {x + s} {y}, {x + s} {y + s}, {x} {y + s}, {x} {y})"
    shapes = [
        ("01", f"POLYGON ({square(0, 0, 4)}, {square(1, 1, 1)})"),
        ("02", f"MULTIPOLYGON (({square(1, 1, 1)}), ({square(8, 0, 1)}))"),
        ("03", "POLYGON ((5 0, 7 0, 5 2, 5 0))"),
        ("04", None),
    ]
    inside = {
        (0.5, 0.5): {"01"}, (1.5, 1.5): {"02"}, (3.0, 3.5): {"01"}, (8.5, 0.5): {"02"}, (4.5, 0.5): set(),
        (1.0, 1.5): {"01", "02"},  # on the edge that both share
        (6.0, 1.0): {"03"}, (6.0, 1.0 + 1e-6): set(), (0.0, 0.0): {"01"}, (6.0, 0.0): {"03"}, (20.0, 1.0): set(),
    }
    points = spark.createDataFrame(list(inside), "longitude double, latitude double")
    found = S.areas_of_points(points, spark.createDataFrame(shapes, "codi string, geometria_wgs84 string")).collect()
    got = {p: {r.codi for r in found if (r.longitude, r.latitude) == p} for p in inside}
    assert got == inside


def test_inspection_list_flags(spark):
    schema = (
        "listing_id long, snapshot_date date, hutb_num long, categoria string, hutb_en_registro boolean, registry_snapshot date, "
        "license_type string, host_id long, room_type string, barrio_id string, latitude double, longitude double, "
        "n_anuncios_misma_licencia long"
    )
    row = lambda i, num, cat, held, host, day=D[3]: (i, day, num, cat, held, D[2], "hutb", host, "Entire home/apt", "a", 41.4, 2.1, 1)
    checked = [
        row(1, 999_999_999, CAT_NONEXISTENT, False, 1),
        row(2, 20, "x", False, 1),  # in an earlier register only
        row(3, 30, "x", True, 1), row(4, 30, "x", True, 2),  # two hosts at one site
        row(5, 50, "x", True, 1),  # in order
        row(6, None, "x", None, 1),
        row(7, 70, "x", False, 1),  # never in the register
        row(8, 20, "x", False, 1, D[2]),  # an older scrape
    ]
    licences = spark.createDataFrame([(D[0], 20), (D[2], 30), (D[2], 50), (D[3], 70)], "snapshot_date date, hutb_num long")
    checked = spark.createDataFrame(checked, schema)
    found = S.inspection_list(checked, licences, checked)
    assert {r.listing_id: (r.inexistente, r.dado_de_baja, r.compartido) for r in found.collect()} == {
        1: (True, False, False), 2: (False, True, False), 3: (False, False, True), 4: (False, False, True),
    }


def test_landed_scrapes_keep_their_text_and_can_be_loaded_again(spark, tmp_path):
    # Made-up scrape files: the second lacks a column and has them in another order.
    files = {"2025-03-28": 'id,name\n1," a ""b"", \\ c\nd "\n1,\n', "2025-06-28": "price,id\n$5,2\n", "notes": "id\n9\n"}
    for day, text in files.items():
        (tmp_path / "landed" / day).mkdir(parents=True)
        (tmp_path / "landed" / day / "listings.csv.gz").write_bytes(gzip.compress(text.encode()))
    expected = [("1", "", None, D[0]), ("1", ' a "b", \\ c\nd ', None, D[0]), ("2", None, "$5", D[1])]
    for _ in range(2):
        found = J.load_landed(spark, str(tmp_path / "landed"), str(tmp_path / "raw"), ("id", "name", "price")).collect()
        assert sorted((tuple(r)[:4] for r in found), key=str) == sorted(expected, key=str)
        assert all(r["_loaded_at"] for r in found)


def test_crosswalk_load_reports_failed_checks_and_keeps_all_rows(spark, tmp_path):
    head = "barrio_id,airbnb_neighbourhood,barrio_label,distrito_id,distrito_label,codi_barri,nom_barri_oficial,codi_districte"
    lines = [head, 'b1,"l\'Antiga, vella", A ,d1,D,1,N1,1', "b1,Nova,B,d1,,2,N2,1"]
    (tmp_path / "seed.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    ws = Workspace(str(tmp_path / "tables"))
    for _ in range(2):
        found = J.load_crosswalk(spark, str(tmp_path / "seed.csv"), ws).collect()
        assert sorted((r.airbnb_neighbourhood, r.barrio_label, r.distrito_label, r.codi_barri) for r in found) == [
            ("Nova", "B", "", 2), ("l'Antiga, vella", " A ", "D", 1),
        ]
    checks = J.read_table(spark, ws.path("crosswalk_checks")).collect()
    assert len(checks) == 8
    assert [r["rule"] for r in checks if r["failures"]] == ["unique"]


def test_seasonal_lets_count_listings_that_moved_into_them(spark):
    none, other, tourist = "sin_licencia", "registro_nacional_no_turistico", "registro_nacional_turistico"
    data = [
        (1, D[0], "a", CAT_SEASONAL, none), (2, D[0], "a", CAT_VALID, "hutb"), (3, D[0], "a", CAT_VALID, "hutb"),
        (1, D[1], "a", CAT_SEASONAL, other), (2, D[1], "b", CAT_SEASONAL, tourist), (4, D[1], "", CAT_VALID, "hutb"),
        # The third listing was absent from the scrape before, so it did not move.
        (3, D[2], "a", CAT_SEASONAL, other), (4, D[2], "", CAT_SEASONAL, None), (2, D[2], "b", CAT_SEASONAL, tourist),
    ]
    found = S.seasonal_let_watch(spark.createDataFrame(
        data, "listing_id long, snapshot_date date, barrio_id string, categoria string, license_type string"
    ))
    assert rows(found, "snapshot_date", "barrio_id") == {
        (D[0], "a"): (3, 1, pytest.approx(100 / 3), 0, 0, 1, None),
        (D[1], "a"): (1, 1, 100, 1, 0, 0, 0),
        (D[1], "b"): (1, 1, 100, 0, 1, 0, 1),
        (D[1], ""): (1, 0, 0, 0, 0, 0, 0),
        (D[2], "a"): (1, 1, 100, 1, 0, 0, 0),
        (D[2], "b"): (1, 1, 100, 0, 1, 0, 0),
        (D[2], ""): (1, 1, 100, 0, 0, 1, 1),
    }


def test_density_of_entire_homes_and_rent(spark):
    # A square of a tenth of a degree with a hole of a quarter of it, and two squares as one shape.
    square = lambda x, y, d: f"({x} {y}, {x + d} {y}, {x + d} {y + d}, {x} {y + d}, {x} {y})"
    shapes = [("01", "barri", f"POLYGON ({square(2, 41, 0.1)}, {square(2, 41, 0.05)})"),
              ("02", "barri", f"MULTIPOLYGON (({square(3, 0, 0.1)}), ({square(4, 0, 0.1)}))"), ("01", "districte", f"POLYGON ({square(0, 0, 9)})")]
    band = lambda x, y, d: 6371.0088**2 * math.radians(d) * (math.sin(math.radians(y + d)) - math.sin(math.radians(y)))
    first, second = band(2, 41, 0.1) - band(2, 41, 0.05), 2 * band(3, 0, 0.1)
    facts = [(1, D[0], "a", "Entire home/apt"), (1, D[0], "a", "Entire home/apt"), (2, D[0], "a", "Private room"),
             (3, D[0], "b", "Entire home/apt"), (4, D[0], "b", "Entire home/apt"), (5, D[1], "", "Entire home/apt")]
    q = [dt.date(2025, 1, 1), dt.date(2025, 4, 1)]
    found = S.entire_home_density(
        spark.createDataFrame(facts, "listing_id long, snapshot_date date, barrio_id string, room_type string"),
        spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3)], "barrio_id string, codi_barri int"),
        spark.createDataFrame(shapes, "codi string, tipus string, geometria_wgs84 string"),
        spark.createDataFrame([("a", q[0], 20.0), ("b", q[0], 10.0), ("c", q[0], 5.0)], "barrio_id string, quarter_start date, rent_price_per_m2 double"),
    )
    near = pytest.approx
    assert rows(found, "quarter_start", "barrio_id") == {
        (q[0], "a"): (1, near(first), round(1 / first, 3), 20.0, near(-1.0 if 2 / second > 1 / first else 1.0)),
        (q[0], "b"): (2, near(second), round(2 / second, 3), 10.0, near(-1.0 if 2 / second > 1 / first else 1.0)),
        (q[0], "c"): (0, None, None, 5.0, near(-1.0 if 2 / second > 1 / first else 1.0)),
        (q[1], "a"): (0, near(first), 0.0, None, None),
        (q[1], "b"): (0, near(second), 0.0, None, None),
        (q[1], "c"): (0, None, None, None, None),
    }
