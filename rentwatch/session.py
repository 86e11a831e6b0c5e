"""Recommended Spark settings for running the jobs on a cluster.

The jobs only rely on standard settings; these are the ones that matter for
their shape (many small lookups, a few skewed keys, partitioned Parquet
writes). A deployment passes them to its own session builder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Re-plan at run time: broadcast pre-aggregated sides that turn out small,
    # coalesce tiny shuffle partitions and split skewed ones (placeholder
    # licence numbers, the management host).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Listing scrapes are wide text; keep scan splits moderate.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Dates and load times are UTC wall-clock values.
    "spark.sql.session.timeZone": "UTC",
    # Long-running streams checkpoint every micro-batch; drop copies no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` (and optionally a shuffle partition count) to a builder."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
