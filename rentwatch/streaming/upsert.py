"""Partition-level upserts into Parquet tables from streaming micro-batches.

Without a table format that offers ``MERGE``, a micro-batch is merged by
rewriting only the partitions it touches: the stored rows of those partitions
are read, merged with the batch, checkpointed (so the write no longer depends
on the files it replaces) and written back with dynamic partition overwrite.
Merging keeps, per key, the row with the latest load time, so replaying a
batch after a failure gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwatch.sources.sinks import is_stored, replace_partitions


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the one with the greatest ``order_col`` (ties count as equal)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def upsert_partitions(
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    order_col: str,
    partition_by: Sequence[str],
) -> DataFrame:
    """Merge ``batch`` into the table at ``path``, rewriting only touched partitions.

    Returns the merged rows of the touched partitions (checkpointed).
    """
    spark = batch.sparkSession
    merged = batch
    if is_stored(spark, path):
        stored = spark.read.parquet(path).select(*batch.columns)
        # Partition values one batch touches: scrape dates or a fixed number of
        # hash buckets, so a few hundred rows at most; broadcast to the stored side.
        touched = batch.select(*partition_by).distinct()
        merged = stored.join(F.broadcast(touched), list(partition_by), "left_semi").unionByName(batch)
    merged = latest_per_key(merged, keys, order_col).checkpoint(eager=True)
    replace_partitions(merged, path, partition_by)
    return merged
