"""Loads replace whole partitions: reruns change nothing, reloads touch only their partitions."""

from pyspark.sql import functions as F

from compare import normalised_rows, spark_rows
from rentwatch.plans import jobs
from rentwatch.plans.pipeline import Pipeline
from rentwatch.sources.sinks import read_table, replace_partitions
from rentwatch.sources.tables import Workspace


def test_listing_load_rerun_is_a_no_op(spark, sf0001):
    p, ws = Pipeline(spark, sf0001), Workspace.fresh(spark)
    jobs.load_listing_table(p, ws)
    first = normalised_rows(spark_rows(read_table(spark, ws.path("listing_snapshot_load"))))
    report = jobs.load_listing_table(p, ws)
    again = normalised_rows(spark_rows(read_table(spark, ws.path("listing_snapshot_load"))))
    assert first == again
    assert sum(r.row_count for r in report.collect()) == len(first)


def test_reloading_one_statistic_leaves_the_others(spark, sf0001):
    p, ws = Pipeline(spark, sf0001), Workspace.fresh(spark)
    path = ws.path("rent_cube_load")
    replace_partitions(p.rent_rows, path, ["stat_id", "snapshot_date"])
    before = read_table(spark, path)
    other = normalised_rows(spark_rows(before.where(F.col("stat_id") != "b37xv8wcjh")))
    one = p.rent_rows.where(F.col("stat_id") == "b37xv8wcjh").withColumn("value", F.lit("1"))
    replace_partitions(one, path, ["stat_id", "snapshot_date"])
    after = read_table(spark, path)
    assert normalised_rows(spark_rows(after.where(F.col("stat_id") != "b37xv8wcjh"))) == other
    assert {r.value for r in after.where(F.col("stat_id") == "b37xv8wcjh").select("value").distinct().collect()} == {"1"}


def test_ingest_reports_every_partition(spark, sf0001):
    report = jobs.ingest(Pipeline(spark, sf0001), Workspace.fresh(spark))
    feeds = {r.feed for r in report.select("feed").distinct().collect()}
    assert feeds == {"listings", "calendar", "neighbourhoods", "rent", "registry", "dwellings"}
    rent = report.where(F.col("feed") == "rent")
    assert rent.where(F.col("stat_id").isNull()).count() == 0
