"""Register files loaded as they land: each file decoded, repaired and stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentwatch.config import DEFAULT_MARKET, Market
from rentwatch.sources import registry as R
from rentwatch.sources.sinks import read_table, replace_files, replace_partitions


def landed_files(spark: SparkSession, folder: str, max_files: int = 24) -> DataFrame:
    """Files landing in ``folder`` as (path, modification_time, length, content).

    A stream takes each path once. Files replaced in place are taken in by the batch
    job ``load_landed_registry``.
    """
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("maxFilesPerTrigger", max_files)
        .load(folder)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def file_table_stream(spark: SparkSession, source: str, max_files: int = 24) -> DataFrame:
    """Landed files already captured as rows of a Parquet table under ``source``."""
    schema = spark.read.parquet(source).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source)


def start_registry_file_stream(
    files: DataFrame,
    table: str,
    report_table: str,
    checkpoint: str,
    market: Market = DEFAULT_MARKET,
    available_now: bool = True,
) -> StreamingQuery:
    """Decode, repair and store each arriving register file.

    Each file's header is repaired from its own lines only. The stored table is
    partitioned by snapshot date; a file arriving again under the same path
    replaces its earlier rows, also those under another date. The per-file loaded/repaired/dropped counts are
    kept in ``report_table``, one partition per batch (see :func:`read_report`). Progress is
    checkpointed, so after a restart no file is loaded twice or skipped.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = batch.groupBy("path").agg(
            F.max_by(F.struct("modification_time", "length", "content"), "modification_time").alias("f")
        ).select("path", "f.*")
        _, repaired = R.load_registry(latest, market)
        rows = R.registry_rows(repaired).checkpoint(eager=True)
        report = R.ingest_report(repaired)
        replace_files(rows, latest.select("path"), table)
        # Counts go to one partition per batch; read_report keeps each path's latest.
        replace_partitions(report.withColumn("batch_id", F.lit(batch_id)), report_table, ["batch_id"])

    writer = files.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def read_report(spark: SparkSession, report_table: str) -> DataFrame:
    """Per-file counts, each path taken from the latest batch that loaded it."""
    rows = read_table(spark, report_table)
    latest = rows.groupBy("path").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["path", "batch_id"]).select("path", "loaded", "repaired", "dropped")
