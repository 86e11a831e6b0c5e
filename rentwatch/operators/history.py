"""Listing history: type-2 versions, price changes and incremental fact loads.

All state lives in plain Parquet. A history is never rewritten in place: each
new version of the table goes to a new folder, so a failed run leaves the
previous complete history readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACKED = ("price", "room_type", "availability_365")

HISTORY_COLUMNS = (
    "scd_id", "listing_id", "neighbourhood", "price", "room_type", "availability_365",
    "valid_from", "valid_to",
)


def price_changes(listings: DataFrame) -> DataFrame:
    """Every change of a listing's price against its last known price.

    Blank prices are dropped before the lag, so ``100, NULL, 120`` is one change
    at the third scrape. The lag window partitions by listing only; no listing
    holds more rows than it has scrapes.
    """
    rows = listings.where(F.col("price").isNotNull()).select("listing_id", "snapshot_date", "price")
    w = Window.partitionBy("listing_id").orderBy("snapshot_date")
    return (
        rows.withColumn("previous_price", F.lag("price").over(w))
        .where(F.col("previous_price").isNotNull() & (F.col("previous_price") != F.col("price")))
        .select(
            "listing_id",
            F.col("snapshot_date").alias("changed_at"),
            "previous_price",
            F.col("price").alias("new_price"),
        )
    )


def price_change_counts(changes: DataFrame) -> DataFrame:
    """Changes per scrape, split into rises and falls."""
    return changes.groupBy("changed_at").agg(
        F.count(F.lit(1)).alias("cambios"),
        F.count_if(F.col("new_price") > F.col("previous_price")).alias("subidas"),
        F.count_if(F.col("new_price") < F.col("previous_price")).alias("bajadas"),
    )


def scd_id(listing_id, valid_from) -> F.Column:
    """Deterministic version id: a hash of (listing_id, valid_from)."""
    return F.sha2(F.concat_ws("|", F.col(listing_id).cast("string"), F.col(valid_from).cast("string")), 256)


def _tracked_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in TRACKED])


def history_replay(listings: DataFrame) -> DataFrame:
    """Full type-2 history rebuilt in one pass over every scrape.

    A version opens at a listing's first scrape and whenever the tracked
    columns differ (NULL-safe) from the previous scrape the listing appeared
    in; ``valid_to`` is the next version's ``valid_from``. Since versions only
    change on a difference, comparing with the previous appearance equals
    comparing with the open version.
    """
    w = Window.partitionBy("listing_id").orderBy("snapshot_date")
    opened = (
        listings.select("listing_id", "snapshot_date", "neighbourhood", *TRACKED)
        .withColumn("_prev", F.lag(_tracked_struct()).over(w))
        .withColumn("_first", F.row_number().over(w) == 1)
        .where(F.col("_first") | ~F.col("_prev").eqNullSafe(_tracked_struct()))
    )
    v = Window.partitionBy("listing_id").orderBy("valid_from")
    return (
        opened.withColumnRenamed("snapshot_date", "valid_from")
        .withColumn("valid_to", F.lead("valid_from").over(v))
        .withColumn("scd_id", scd_id("listing_id", "valid_from"))
        .select(*HISTORY_COLUMNS)
    )


class StaleSnapshotError(ValueError):
    """A scrape older than the stored history was offered for an incremental step."""


def history_apply(history: DataFrame, snapshot: DataFrame, at_newest_valid_from) -> DataFrame:
    """Advance a history by one scrape.

    ``snapshot`` holds staged rows of one scrape date; ``at_newest_valid_from``
    is the greatest ``valid_from`` already stored (``None`` for an empty
    history). Open versions whose tracked columns differ are closed at the
    scrape date and a new version opens; new listings open a version; absent
    listings stay open. Re-applying the newest applied scrape changes nothing.
    """
    snap = snapshot.select(
        "listing_id",
        F.col("snapshot_date").alias("_at"),
        F.col("neighbourhood").alias("_nb"),
        *[F.col(c).alias(f"_{c}") for c in TRACKED],
    )
    open_v = history.where(F.col("valid_to").isNull())
    closed = history.where(F.col("valid_to").isNotNull())
    joined = open_v.join(snap, "listing_id", "full")
    new_struct = F.struct(*[F.col(f"_{c}").alias(c) for c in TRACKED])
    same = _tracked_struct().eqNullSafe(new_struct)
    has_open = F.col("valid_from").isNotNull()
    has_new = F.col("_at").isNotNull()
    # A row re-applied for a scrape the open version already started at is unchanged.
    reapplied = has_open & has_new & (F.col("valid_from") == F.col("_at"))
    changed = has_open & has_new & ~same & ~reapplied
    kept_open = joined.where(has_open).select(
        "scd_id",
        "listing_id",
        "neighbourhood",
        *TRACKED,
        "valid_from",
        F.when(changed, F.col("_at")).otherwise(F.col("valid_to")).alias("valid_to"),
    )
    opened = joined.where(has_new & (~has_open | changed)).select(
        scd_id("listing_id", "_at").alias("scd_id"),
        "listing_id",
        F.col("_nb").alias("neighbourhood"),
        *[F.col(f"_{c}").alias(c) for c in TRACKED],
        F.col("_at").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )
    return closed.select(*HISTORY_COLUMNS).unionByName(kept_open).unionByName(opened)
