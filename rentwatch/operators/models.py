"""Dimensions, facts and the neighbourhood-quarter mart.

Small lookups (the 73-row crosswalk, property types) are broadcast; the large
inputs (listing rows) are only ever scanned, aggregated map-side and shuffled
on their grouping keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwatch.config import DEFAULT_MARKET, Market
from rentwatch.functions import date_parts, surrogate_key
from rentwatch.operators.joins import broadcast_if_small

FACT_COLUMNS = (
    "listing_id", "snapshot_date", "barrio_id", "property_type_id", "host_id", "host_since",
    "latitude", "longitude", "accommodates", "bedrooms", "beds", "price", "minimum_nights",
    "maximum_nights", "availability_30", "availability_60", "availability_90",
    "availability_365", "number_of_reviews", "first_review", "last_review",
    "review_scores_rating", "instant_bookable", "license",
)

MART_MEASURES = (
    "listings_activos",
    "pct_alojamiento_entero",
    "precio_medio_noche",
    "rent_price_monthly",
    "rent_price_per_m2",
)


def geography_dimension(crosswalk: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """City > district > neighbourhood hierarchy; names are carried unchanged."""
    return crosswalk.select(
        "barrio_id",
        "barrio_label",
        "airbnb_neighbourhood",
        "distrito_id",
        "distrito_label",
        F.lit(market.city).alias("ciudad"),
    )


def property_type_dimension(listings: DataFrame) -> DataFrame:
    """Distinct (property_type, room_type) pairs with a deterministic 64-bit key."""
    return (
        listings.select("property_type", "room_type")
        .distinct()
        .select(
            surrogate_key("property_type", "room_type").alias("property_type_id"),
            "property_type",
            "room_type",
        )
    )


def date_dimension(
    spark: SparkSession,
    start: dt.date = dt.date(2014, 1, 1),
    end: dt.date = dt.date(2027, 12, 31),
) -> DataFrame:
    """One row per day of the inclusive range with calendar attributes."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date_day")
    )
    parts = date_parts(F.col("date_day"))
    return days.select("date_day", *[v.alias(k) for k, v in parts.items()])


def listing_facts(listings: DataFrame, crosswalk: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every staged listing row placed in a neighbourhood and keyed to its property type.

    The neighbourhood match is exact (case and white space count); an unmatched
    or NULL name gives ``barrio_id = ''`` so relationship checks catch it. The
    crosswalk is a fixed 73-row table and is broadcast. ``extra`` staged
    columns (such as ``room_type``) can be carried along for later models.
    """
    names = crosswalk.select(
        F.col("airbnb_neighbourhood").alias("_nb"), F.col("barrio_id").alias("_barrio_id")
    )
    return (
        listings.join(broadcast_if_small(names), F.col("neighbourhood") == F.col("_nb"), "left")
        .withColumn("barrio_id", F.coalesce(F.col("_barrio_id"), F.lit("")))
        .withColumn("property_type_id", surrogate_key("property_type", "room_type"))
        .select(*FACT_COLUMNS, *extra)
    )


def facts_with_room_type(facts: DataFrame, types: DataFrame) -> DataFrame:
    """Facts with ``room_type`` looked up from the property-type dimension (broadcast while small)."""
    return facts.join(
        broadcast_if_small(types.select("property_type_id", "room_type")), "property_type_id", "left"
    )


def rent_pivot(staged_rent: DataFrame, territory_type: str, key: str) -> DataFrame:
    """Quarterly rents of one territory level as two columns.

    Each measure is the greatest non-NULL value among that metric's rows; a pair
    seen only with other metrics keeps NULL measures.
    """
    rows = staged_rent.where(
        (F.col("territory_type") == territory_type) & (F.col("period_type") == "Trimestre")
    )
    return rows.groupBy(
        F.col("territory_id").alias(key), F.col("period_start").alias("quarter_start")
    ).agg(
        F.max(F.when(F.col("metric_name") == "rent_price_monthly", F.col("rent_value"))).alias(
            "rent_price_monthly"
        ),
        F.max(F.when(F.col("metric_name") == "rent_price_per_m2", F.col("rent_value"))).alias(
            "rent_price_per_m2"
        ),
    )


def rent_quarter(staged_rent: DataFrame) -> DataFrame:
    """One row per (barrio_id, quarter_start) of neighbourhood rents."""
    return rent_pivot(staged_rent, "Barri", "barrio_id")


def rent_district_quarter(staged_rent: DataFrame) -> DataFrame:
    """One row per (distrito_id, quarter_start): the published district values."""
    return rent_pivot(staged_rent, "Districte", "distrito_id")


def listing_kpis(facts: DataFrame, types: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Per neighbourhood and quarter: distinct listings, entire-home share, mean price.

    When ``facts`` already carries the staged ``room_type`` (the same value the
    property-type dimension holds for the row's key) the dimension join is skipped.
    """
    with_type = facts if "room_type" in facts.columns else facts_with_room_type(facts, types)
    rows = with_type.withColumn(
        "quarter_start", F.trunc("snapshot_date", "quarter")
    )
    return rows.groupBy("barrio_id", "quarter_start").agg(
        F.count_distinct("listing_id").alias("listings_activos"),
        (F.count_if(F.col("room_type") == market.entire_home) / F.count(F.lit(1))).alias(
            "pct_alojamiento_entero"
        ),
        (F.sum("price").cast("double") / F.count("price")).alias("precio_medio_noche"),
    )


def barrio_quarter_spine(kpis: DataFrame, rent: DataFrame) -> DataFrame:
    """Every (barrio_id, quarter_start) in either input, with both sides' measures.

    A full outer join on the key is the spine; NULL-safe equality keeps the
    NULL-quarter group of unparsable periods. Missing listing counts are 0.
    """
    keys = ["barrio_id", "quarter_start"]
    k, r = kpis.alias("k"), rent.alias("r")
    cond = [F.col(f"k.{c}").eqNullSafe(F.col(f"r.{c}")) for c in keys]
    joined = k.join(r, cond, "full")
    return joined.select(
        F.coalesce(F.col("k.barrio_id"), F.col("r.barrio_id")).alias("barrio_id"),
        F.coalesce(F.col("k.quarter_start"), F.col("r.quarter_start")).alias("quarter_start"),
        F.coalesce(F.col("k.listings_activos"), F.lit(0).cast("bigint")).alias("listings_activos"),
        F.coalesce(F.col("k.pct_alojamiento_entero"), F.lit(0.0)).alias("pct_alojamiento_entero"),
        F.col("k.precio_medio_noche").alias("precio_medio_noche"),
        F.col("r.rent_price_monthly").alias("rent_price_monthly"),
        F.col("r.rent_price_per_m2").alias("rent_price_per_m2"),
    )


def barrio_quarter_mart(spine: DataFrame) -> DataFrame:
    """The spine plus each measure's change from the neighbourhood's previous row.

    One window (one sort) serves all five lags. Gaps are not filled, so the
    previous row may lie quarters earlier. On a first row the previous listing
    count and share are taken as 0; the other three changes are NULL.
    """
    w = Window.partitionBy("barrio_id").orderBy("quarter_start")
    zero_default = {"listings_activos": 0, "pct_alojamiento_entero": 0.0}
    deltas = []
    for m in MART_MEASURES:
        if m in zero_default:
            prev = F.lag(m, 1, zero_default[m]).over(w)
        else:
            prev = F.lag(m, 1).over(w)
        deltas.append((F.col(m) - prev).alias(f"var_{m}"))
    return spine.select("barrio_id", "quarter_start", *MART_MEASURES, *deltas)
