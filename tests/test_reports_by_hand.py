"""Reports over rows made up here, with gaps, ties and zeros, against results worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from rentwatch.config import CAT_NO_LICENCE, CAT_SEASONAL, CAT_VALID, SERIES_DWELLINGS, SERIES_REGISTRY, SERIES_RENT
from rentwatch.operators import analytics as A
from rentwatch.operators.models import property_type_dimension
from rentwatch.plans.jobs import barrio_series
from rentwatch.sources.dwellings import area_features
from rentwatch.sources.sinks import publish
from rentwatch.sources.tables import Workspace

D = dt.date


def rows(df):
    return [tuple(r) for r in df.collect()]


def near(expected):
    return pytest.approx(expected, nan_ok=False)


def test_district_scorecard(spark):
    geo = spark.createDataFrame(
        [("b1", "d1", "One"), ("b2", "d1", "One"), ("b3", "d2", "Two"), ("b4", "d3", "Three")],
        "barrio_id string, distrito_id string, distrito_label string",
    )
    scrape, older = D(2026, 3, 21), D(2025, 12, 14)
    listings = spark.createDataFrame(
        [("b1", scrape, CAT_SEASONAL, False), ("b2", scrape, CAT_NO_LICENCE, True), ("b2", scrape, CAT_VALID, False),
         ("b2", scrape, CAT_VALID, False), ("b3", older, CAT_VALID, False), ("", scrape, CAT_VALID, False)],
        "barrio_id string, snapshot_date date, categoria string, irregular boolean",
    )
    rent = spark.createDataFrame(
        [("d1", D(2022, 1, 1), 10.0), ("d1", D(2024, 1, 1), 12.1), ("d1", D(2026, 1, 1), 14.4),
         ("d2", D(2022, 1, 1), 0.0), ("d2", D(2024, 1, 1), 15.0), ("d2", D(2026, 1, 1), 15.0)],
        "distrito_id string, quarter_start date, rent_price_per_m2 double",
    )
    register = spark.createDataFrame(
        [("b1", D(2025, 12, 31), 5), ("b2", D(2025, 12, 31), 7), ("b3", D(2025, 9, 30), 9)],
        "barrio_id string, snapshot_date date, expedientes long",
    )
    dwellings = spark.createDataFrame(
        [("d1", D(2020, 8, 1), 200, 2.0), ("d1", D(2025, 11, 1), 150, 1.5),
         ("d2", D(2020, 8, 1), 100, 1.0), ("d2", D(2025, 11, 1), 0, 0.0)],
        "distrito_id string, periodo date, viviendas_turisticas long, pct_viviendas_turisticas double",
    )
    got = rows(A.district_scorecard(listings, geo, rent, register, dwellings))
    assert [r[:2] for r in got] == [("d2", "Two"), ("d1", "One"), ("d3", "Three")]
    growth = (((14.4 / 12.1) ** 0.5) - 1) * 100
    assert got[0][2:] == (15.0, None, near(0.0), 0, 0.0, 0.0, 0, 0, 0.0, None)
    assert got[1][2:] == (14.4, near(10.0), near(growth), 4, 25.0, 25.0, 12, 150, 1.5, near(-25.0))
    assert got[2][2:] == (None, None, None, 0, 0.0, 0.0, 0, None, None, None)


def test_city_series(spark):
    rent = spark.createDataFrame(
        [("b1", D(2020, 7, 1), 10.0), ("b2", D(2020, 7, 1), 20.0), ("b3", D(2020, 7, 1), None), ("b1", D(2020, 10, 1), None)],
        "barrio_id string, quarter_start date, rent_price_per_m2 double",
    )
    register = spark.createDataFrame(
        [("b1", D(2020, 9, 30), 3), ("", D(2020, 9, 30), 1), ("b1", D(2021, 3, 31), 5)],
        "barrio_id string, snapshot_date date, expedientes long",
    )
    dwellings = spark.createDataFrame(
        [("d1", D(2020, 11, 1), 8), ("d2", D(2020, 11, 1), None)], "distrito_id string, periodo date, viviendas_turisticas long"
    )
    series = A.macro_series(rent, register, dwellings)
    assert sorted(rows(series)) == sorted([
        (SERIES_RENT, D(2020, 7, 1), 15.0), (SERIES_REGISTRY, D(2020, 9, 30), 4.0),
        (SERIES_REGISTRY, D(2021, 3, 31), 5.0), (SERIES_DWELLINGS, D(2020, 11, 1), 8.0),
    ])


SERIES = [
    ("a", D(2020, 6, 30), 7.0), ("a", D(2020, 8, 1), 4.04), ("a", D(2020, 9, 30), 5.0), ("a", D(2021, 1, 1), None),
    ("no base", D(2020, 10, 1), 3.0), ("zero", D(2020, 7, 1), 0.0), ("zero", D(2021, 7, 1), 2.0),
]


def test_series_rebased_and_their_ends(spark):
    series = spark.createDataFrame(SERIES, "serie string, fecha date, valor double")
    got = {r[:2]: r[3] for r in rows(A.rebased_series(series))}
    assert got == {
        ("a", D(2020, 6, 30)): near(7 / 4.04 * 100), ("a", D(2020, 8, 1)): near(100), ("a", D(2020, 9, 30)): near(5 / 4.04 * 100),
        ("a", D(2021, 1, 1)): None, ("no base", D(2020, 10, 1)): None, ("zero", D(2020, 7, 1)): None, ("zero", D(2021, 7, 1)): None,
    }
    assert sorted(rows(A.series_endpoints(series.where("valor is not null")))) == [
        ("a", D(2020, 6, 30), 7.0, D(2020, 9, 30), 5.0), ("no base", D(2020, 10, 1), 3.0, D(2020, 10, 1), 3.0),
        ("zero", D(2020, 7, 1), 0.0, D(2021, 7, 1), 2.0),
    ]


def test_top_seasonal_neighbourhoods_break_ties_by_id(spark):
    card = spark.createDataFrame(
        [(f"b{i:02d}", f"B{i}", float(i // 2), 30 + i, None) for i in range(13)],
        "barrio_id string, barrio_label string, pct_temporada double, anuncios long, eur_m2 double",
    )
    got = rows(A.top_seasonal_barrios(card))
    assert [r[0] for r in got] == list(range(1, 11))
    assert [r[1] for r in got] == ["b12", "b10", "b11", "b08", "b09", "b06", "b07", "b04", "b05", "b02"]


def test_approximate_supply_stays_near_the_exact_counts(spark):
    facts = spark.range(20_000).select(
        F.col("id").alias("listing_id"), F.when(F.col("id") % 10 != 0, F.col("id") % 4_000).alias("host_id"),
        F.lit(D(2026, 6, 24)).alias("snapshot_date"),
    )
    [(_, listings, hosts)] = rows(A.approx_supply_summary(facts.union(facts)).select("snapshot_date", "anuncios_aprox", "hosts_aprox"))
    assert abs(listings / 20_000 - 1) < 0.05 and abs(hosts / 3_600 - 1) < 0.05


def test_property_types_tell_null_blank_and_case_apart(spark):
    pairs = [("Flat", "Private room"), ("flat", "Private room"), ("Flat ", "Private room"), ("", "Private room"),
             (None, "Private room"), ("Private room", ""), ("Private room", None)]
    types = rows(property_type_dimension(spark.createDataFrame(pairs * 2, "property_type string, room_type string")))
    assert sorted(map(str, (r[1:] for r in types))) == sorted(map(str, pairs))
    ids = {r[1:]: r[0] for r in types}
    assert ids[None, "Private room"] == ids["", "Private room"]
    assert len(set(ids.values())) == 5


def test_area_features_keep_geometry_text(spark):
    geometry = {"type": "MultiPolygon", "coordinates": [[[[2.10, 41.3], [2.2, 41.3], [2.2, 41.4], [2.10, 41.3]]]]}
    body = json.dumps({"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"neighbourhood": "N", "neighbourhood_group": "G"}, "geometry": geometry},
        {"type": "Feature", "properties": {"neighbourhood": "M"}, "geometry": geometry},
    ]})
    files = spark.createDataFrame([("f", D(2026, 6, 24), dt.datetime(2026, 7, 1), body)],
                                  "file_name string, _snapshot_date date, _loaded_at timestamp, body string")
    got = area_features(files).orderBy("neighbourhood").collect()
    assert [(r.neighbourhood, r.neighbourhood_group, r.geometry_type) for r in got] == [("M", None, "MultiPolygon"), ("N", "G", "MultiPolygon")]
    assert json.loads(got[0].geometry_geojson) == geometry


def test_series_lookup_reads_one_neighbourhood_in_order(spark):
    mart = spark.createDataFrame([("b2", D(2021, 1, 1), 1), ("b1", D(2021, 4, 1), 2), ("b1", D(2021, 1, 1), 3)],
                                 "barrio_id string, quarter_start date, n int")
    path = Workspace.fresh(spark).path("mart")
    publish(mart, path, sort_by=["barrio_id", "quarter_start"])
    assert rows(barrio_series(spark, path, "b1")) == [("b1", D(2021, 1, 1), 3), ("b1", D(2021, 4, 1), 2)]
    assert rows(barrio_series(spark, path, "absent")) == []
