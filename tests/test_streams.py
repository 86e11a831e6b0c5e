"""Streams fed out of order end equal to the batch computation over the same rows."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from compare import normalised_rows, spark_rows
from rentwatch.operators.history import price_changes
from rentwatch.plans.pipeline import Pipeline
from rentwatch.streaming.listing_facts import (
    STREAM_FACT_COLUMNS,
    listing_stream,
    read_changes,
    start_listing_fact_stream,
    start_price_change_stream,
)
from rentwatch.streaming.registry_files import file_table_stream, start_registry_file_stream


def land_by_date(spark, raw, folder, newest_first=True):
    """Write one Parquet file per scrape into ``folder``, newest scrape first."""
    dates = sorted((r[0] for r in raw.select("_snapshot_date").distinct().collect()), reverse=newest_first)
    for i, d in enumerate(dates):
        part = os.path.join(folder, f"part{i}")
        raw.where(F.col("_snapshot_date") == d).coalesce(1).write.parquet(part)
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.rename(os.path.join(part, f), os.path.join(folder, f"listing_snapshots_{i}.parquet"))
        time.sleep(1.1)


def test_fact_and_price_streams_match_batch(spark, sf0001):
    p = Pipeline(spark, sf0001)
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing = os.path.join(run, "landing")
    os.makedirs(landing)
    land_by_date(spark, p.feeds.listing_snapshots, landing)
    src = os.path.join(landing, "listing_snapshots_*.parquet")

    q = start_listing_fact_stream(
        listing_stream(spark, src, max_files=1), p.crosswalk, f"{run}/facts", f"{run}/quarantine", f"{run}/ck1"
    )
    q.awaitTermination()
    got = spark.read.parquet(f"{run}/facts").select(*STREAM_FACT_COLUMNS)
    want = p.facts.join(p.listings.select("listing_id", "snapshot_date", "room_type", "loaded_at"),
                        ["listing_id", "snapshot_date"]).select(*STREAM_FACT_COLUMNS)
    assert normalised_rows(spark_rows(got)) == normalised_rows(spark_rows(want))

    q = start_price_change_stream(listing_stream(spark, src, max_files=1), f"{run}/state", f"{run}/changes", f"{run}/ck2")
    q.awaitTermination()
    got = read_changes(spark, f"{run}/changes")
    assert normalised_rows(spark_rows(got)) == normalised_rows(spark_rows(price_changes(p.listings)))


def test_registry_stream_matches_batch_and_replaces_relanded_files(spark, sf0001):
    p = Pipeline(spark, sf0001)
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing = os.path.join(run, "landing")
    files = p.feeds.registry_files
    paths = sorted(r[0] for r in files.select("path").collect())
    halves = [paths[len(paths) // 2:], paths[: len(paths) // 2], paths[:3]]
    for i, chunk in enumerate(halves):
        files.where(F.col("path").isin(chunk)).coalesce(1).write.parquet(os.path.join(landing, f"batch{i}"))
        time.sleep(1.1)
    q = start_registry_file_stream(
        file_table_stream(spark, os.path.join(landing, "batch*"), max_files=1),
        f"{run}/rows", f"{run}/report", f"{run}/ck",
    )
    q.awaitTermination()
    cols = p.registry_rows.columns
    got = spark.read.parquet(f"{run}/rows").select(*cols)
    assert normalised_rows(spark_rows(got)) == normalised_rows(spark_rows(p.registry_rows))
    from rentwatch.streaming.registry_files import read_report

    assert read_report(spark, f"{run}/report").count() == len(paths)


def test_fact_stream_restart_resumes_from_checkpoint(spark, sf0001):
    p = Pipeline(spark, sf0001)
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    staging = os.path.join(run, "staging")
    landing = os.path.join(run, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    land_by_date(spark, p.feeds.listing_snapshots, staging, newest_first=False)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    src = os.path.join(landing, "listing_snapshots_*.parquet")

    def run_once():
        q = start_listing_fact_stream(listing_stream(spark, src, max_files=1), p.crosswalk, f"{run}/facts",
                                      f"{run}/quarantine", f"{run}/ck")
        q.awaitTermination()
        return q

    for f in files[:2]:
        os.link(os.path.join(staging, f), os.path.join(landing, f))
    run_once()
    first = spark.read.parquet(f"{run}/facts").select("snapshot_date").distinct().count()
    assert first == 2
    for f in files[2:]:
        os.link(os.path.join(staging, f), os.path.join(landing, f))
    q = run_once()
    # The restarted query picks up at the next batch and reads only the new files.
    assert sorted({b["batchId"] for b in q.recentProgress}) == [2, 3]
    got = spark.read.parquet(f"{run}/facts").select(*STREAM_FACT_COLUMNS)
    want = p.facts.join(p.listings.select("listing_id", "snapshot_date", "room_type", "loaded_at"),
                        ["listing_id", "snapshot_date"]).select(*STREAM_FACT_COLUMNS)
    assert normalised_rows(spark_rows(got)) == normalised_rows(spark_rows(want))


def test_fact_stream_starts_after_a_failed_first_write(spark, sf0001):
    p = Pipeline(spark, sf0001)
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    # Ids that are not integers are made up for the test.
    raw = p.feeds.listing_snapshots.limit(20)
    bad = raw.limit(2).withColumn("id", F.lit("not a number"))
    raw.union(bad).coalesce(1).write.parquet(f"{run}/landing")
    # What writes leave that die before their commit.
    os.makedirs(f"{run}/facts/_temporary/0")
    os.makedirs(f"{run}/quarantine/_temporary/0")
    start_listing_fact_stream(
        listing_stream(spark, f"{run}/landing"), p.crosswalk, f"{run}/facts", f"{run}/quarantine", f"{run}/ck"
    ).awaitTermination()
    assert spark.read.parquet(f"{run}/facts").count() == raw.select("id", "_snapshot_date").distinct().count()
    assert spark.read.parquet(f"{run}/quarantine").count() == 2
