"""Streams of listing rows: an upserted fact table and a continuously maintained price-change table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentwatch.operators.history import price_changes
from rentwatch.sources.listings import stage_listings
from rentwatch.sources.sinks import read_table, replace_partitions
from rentwatch.streaming.upsert import latest_per_key, upsert_partitions
from rentwatch.operators.joins import broadcast_if_small

STREAM_FACT_COLUMNS = (
    "listing_id", "snapshot_date", "barrio_id", "host_id", "price", "room_type",
    "minimum_nights", "license", "loaded_at",
)

# Listings are spread over this many buckets in the price-change tables; a
# micro-batch rewrites only the buckets of the listings it carries.
PRICE_BUCKETS = 64


def listing_stream(spark: SparkSession, source: str, max_files: int = 64) -> DataFrame:
    """Raw listing rows arriving as Parquet files under ``source``.

    A micro-batch takes up to ``max_files`` of them: each one rewrites the partitions
    it touches, so many small files should share one.
    """
    schema = spark.read.parquet(source).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source)


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with an integer id, rows whose id is not an integer)."""
    ok = F.col("id").rlike("^[0-9]+$") & F.col("id").try_cast("bigint").isNotNull()
    return raw.where(ok), raw.where(~F.coalesce(ok, F.lit(False)))


def _facts_batch(raw: DataFrame, crosswalk: DataFrame) -> DataFrame:
    staged = stage_listings(raw)
    names = crosswalk.select(
        F.col("airbnb_neighbourhood").alias("_nb"), F.col("barrio_id").alias("_barrio_id")
    )
    return (
        staged.join(broadcast_if_small(names), F.col("neighbourhood") == F.col("_nb"), "left")
        .withColumn("barrio_id", F.coalesce(F.col("_barrio_id"), F.lit("")))
        .select(*STREAM_FACT_COLUMNS)
    )


def start_listing_fact_stream(
    stream: DataFrame,
    crosswalk: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert arriving listing rows into the fact table by (listing_id, snapshot_date).

    Each micro-batch rewrites only the scrape partitions it touches; the row
    with the latest load time wins whatever the arrival order, so late and
    older scrapes are applied like any other. Rows whose id is not an integer
    go to ``quarantine``, one partition per batch that has any, replaced if the batch replays.
    Progress is checkpointed, so a restart resumes after the last committed batch.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_quarantine(batch)
        replace_partitions(bad.withColumn("batch_id", F.lit(batch_id)), quarantine, ["batch_id"])
        upsert_partitions(
            _facts_batch(good, crosswalk),
            table,
            keys=["listing_id", "snapshot_date"],
            order_col="loaded_at",
            partition_by=["snapshot_date"],
        )

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_price_change_stream(
    stream: DataFrame,
    state_table: str,
    change_table: str,
    checkpoint: str,
    available_now: bool = True,
    buckets: int = PRICE_BUCKETS,
) -> StreamingQuery:
    """Maintain every listing's price changes from arriving listing rows.

    The known prices per listing and scrape are kept in ``state_table``
    (latest load wins). For each bucket of listings touched by a batch, the
    changes are recomputed from that bucket's full price history and the
    bucket is replaced in ``change_table``; so a late, older scrape can split
    or remove a change emitted earlier, and the final table equals the batch
    computation over all rows.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        good, _ = split_quarantine(batch)
        staged = stage_listings(good).select(
            "listing_id", "snapshot_date", "price", "loaded_at",
            F.pmod(F.xxhash64("listing_id"), F.lit(buckets)).alias("bucket"),
        )
        state = upsert_partitions(
            latest_per_key(staged, ["listing_id", "snapshot_date"], "loaded_at"),
            state_table,
            keys=["listing_id", "snapshot_date"],
            order_col="loaded_at",
            partition_by=["bucket"],
        )
        changes = price_changes(state).withColumn(
            "bucket", F.pmod(F.xxhash64("listing_id"), F.lit(buckets))
        )
        # Every touched bucket is rewritten; a bucket left without changes
        # keeps one all-NULL marker row so its old changes are replaced too.
        touched = state.select("bucket").distinct()
        replace_partitions(touched.join(changes, "bucket", "left"), change_table, ["bucket"])

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_changes(spark: SparkSession, change_table: str) -> DataFrame:
    """The published change table, keyed by (listing_id, changed_at)."""
    return read_table(spark, change_table).where(F.col("listing_id").isNotNull()).select(
        "listing_id", "changed_at", "previous_price", "new_price"
    )
