"""Listing and calendar feeds: landed scrapes to typed staging tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwatch.functions import (
    lenient_date,
    lenient_double,
    lenient_int,
    parse_flag,
    parse_money,
    strict_date,
    strict_long,
)
from rentwatch.sources.sinks import files_below

LISTING_COLUMNS = (
    "listing_id", "snapshot_date", "host_id", "name", "host_since", "neighbourhood",
    "neighbourhood_group", "latitude", "longitude", "property_type", "room_type",
    "accommodates", "bedrooms", "beds", "price", "minimum_nights", "maximum_nights",
    "availability_30", "availability_60", "availability_90", "availability_365",
    "number_of_reviews", "first_review", "last_review", "review_scores_rating",
    "instant_bookable", "license", "loaded_at",
)

# Columns of landed scrape files that the raw tables hold.
LANDED_LISTING_COLUMNS = (
    "id", "listing_url", "scrape_id", "last_scraped", "source", "description", "neighborhood_overview",
    "picture_url", "host_url", "host_name", "host_about", "host_listings_count", "amenities", "host_id",
    "name", "host_since", "neighbourhood_cleansed", "neighbourhood_group_cleansed", "latitude", "longitude",
    "property_type", "room_type", "accommodates", "bedrooms", "beds", "price", "minimum_nights",
    "maximum_nights", "availability_30", "availability_60", "availability_90", "availability_365",
    "number_of_reviews", "first_review", "last_review", "review_scores_rating", "instant_bookable", "license",
)
LANDED_CALENDAR_COLUMNS = ("listing_id", "date", "available", "minimum_nights", "maximum_nights", "price")

# Raw columns whose digest orders rows of one listing and scrape loaded at the same instant.
TIE_BREAK_COLUMNS = (
    "host_id", "name", "host_since", "neighbourhood_cleansed", "neighbourhood_group_cleansed",
    "latitude", "longitude", "property_type", "room_type", "accommodates", "bedrooms", "beds",
    "price", "minimum_nights", "maximum_nights", "availability_30", "availability_60",
    "availability_90", "availability_365", "number_of_reviews", "first_review", "last_review",
    "review_scores_rating", "instant_bookable", "license",
)

_INT_COLUMNS = (
    "accommodates", "bedrooms", "beds", "minimum_nights", "maximum_nights",
    "availability_30", "availability_60", "availability_90", "availability_365",
    "number_of_reviews",
)


def read_csv_snapshots(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read landed scrape CSVs (gzip allowed), files or folders of them, as all-text columns.

    Each file is read with its own header: files whose columns agree are read
    together, and the groups are joined by name, so a column missing from a file
    is NULL for its rows. Blank cells stay ``''``, as the staging casts expect.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("inferSchema", False)
    alike: dict[tuple[str, ...], list[str]] = {}
    for file in [f for path in paths for f in files_below(spark, path)]:
        alike.setdefault(tuple(reader.csv(file).columns), []).append(file)
    # The CSV reader yields NULL for an empty unquoted cell; every column of a
    # file exists in that file, so its NULLs are blank cells.
    return merge_drifting_schemas([reader.csv(files).fillna("") for columns, files in alike.items() if columns])


def merge_drifting_schemas(frames: Sequence[DataFrame]) -> DataFrame:
    """Additive schema evolution: union by name, absent columns as NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _raw(raw: DataFrame, name: str):
    return F.col(name) if name in raw.columns else F.lit(None).cast("string")


def stage_listings(raw: DataFrame) -> DataFrame:
    """Typed listings, one row per (listing_id, snapshot_date).

    Where a scrape was loaded twice, the row with the latest ``_loaded_at`` is
    kept; the window runs on the raw rows, before any other cast. ``id`` is a
    strict integer (bad text fails the job); other casts are lenient. Only the
    columns used downstream are read from the wide scrape.
    """
    # Keep the latest load of each (listing, scrape); rows loaded at the same
    # instant are ordered by a digest of their raw text, so the choice is
    # reproducible and only the digest is shuffled for it.
    cells = [F.coalesce(_raw(raw, c), F.lit("\x02")) for c in TIE_BREAK_COLUMNS]
    keyed = raw.withColumn("_listing_id", strict_long(F.col("id"), "listing id")).withColumn(
        "_digest", F.md5(F.concat_ws("\x01", *cells))
    )
    latest = Window.partitionBy("_listing_id", "_snapshot_date").orderBy(F.col("_loaded_at").desc(), "_digest")
    raw = keyed.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1)
    typed = raw.select(
        F.col("_listing_id").alias("listing_id"),
        F.col("_snapshot_date").alias("snapshot_date"),
        lenient_int(_raw(raw, "host_id"), "bigint").alias("host_id"),
        _raw(raw, "name").alias("name"),
        lenient_date(_raw(raw, "host_since")).alias("host_since"),
        _raw(raw, "neighbourhood_cleansed").alias("neighbourhood"),
        _raw(raw, "neighbourhood_group_cleansed").alias("neighbourhood_group"),
        lenient_double(_raw(raw, "latitude")).alias("latitude"),
        lenient_double(_raw(raw, "longitude")).alias("longitude"),
        _raw(raw, "property_type").alias("property_type"),
        _raw(raw, "room_type").alias("room_type"),
        *[lenient_int(_raw(raw, c), "int").alias(c) for c in _INT_COLUMNS[:3]],
        parse_money(_raw(raw, "price")).alias("price"),
        *[lenient_int(_raw(raw, c), "int").alias(c) for c in _INT_COLUMNS[3:]],
        lenient_date(_raw(raw, "first_review")).alias("first_review"),
        lenient_date(_raw(raw, "last_review")).alias("last_review"),
        lenient_double(_raw(raw, "review_scores_rating")).alias("review_scores_rating"),
        parse_flag(_raw(raw, "instant_bookable")).alias("instant_bookable"),
        _raw(raw, "license").alias("license"),
        F.col("_loaded_at").alias("loaded_at"),
    )
    return typed.select(*LISTING_COLUMNS)


def stage_calendar(raw: DataFrame) -> DataFrame:
    """Typed daily availability; every delivered row is kept, repeats included."""
    return raw.select(
        strict_long(F.col("listing_id"), "listing id").alias("listing_id"),
        strict_date(F.col("date"), "calendar date").alias("calendar_date"),
        F.col("_snapshot_date").alias("snapshot_date"),
        parse_flag(_raw(raw, "available")).alias("is_available"),
        lenient_int(_raw(raw, "minimum_nights"), "int").alias("minimum_nights"),
        lenient_int(_raw(raw, "maximum_nights"), "int").alias("maximum_nights"),
        F.col("_loaded_at").alias("loaded_at"),
    )


def latest_snapshot(df: DataFrame, date_col: str = "snapshot_date", at=None, scrapes: DataFrame | None = None) -> DataFrame:
    """Rows at the table-wide greatest ``date_col``, or at the given date.

    The maximum is a one-row aggregate broadcast back in a semi join, so the
    filter never gathers rows on the driver. It is taken from ``scrapes`` if given, a
    cheaper table with the same dates, so that ``df`` is not computed twice.
    """
    if at is not None:
        return df.where(F.col(date_col) == F.lit(at).cast("date"))
    newest = (df if scrapes is None else scrapes).agg(F.max(date_col).alias("_newest"))
    return df.join(F.broadcast(newest), F.col(date_col) == F.col("_newest"), "left_semi")
