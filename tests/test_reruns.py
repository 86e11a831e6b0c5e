"""Stored tables after jobs are repeated, or started again where an earlier run broke off."""

import json

import pytest
from pyspark.sql import functions as F

from compare import normalised_rows, spark_rows
from rentwatch.plans import jobs as J
from rentwatch.plans.pipeline import Pipeline
from rentwatch.sources.rent import dimension_index
from rentwatch.sources.sinks import publish, read_table, version_path
from rentwatch.sources.tables import Workspace


@pytest.mark.parametrize("load, table", [(J.load_rent, "rent_cube_load"), (J.load_registry, "registry_file_load")])
def test_a_repeated_load_leaves_the_same_table(spark, sf0001, load, table):
    ws = Workspace.fresh(spark)
    load(Pipeline(spark, sf0001), ws)
    first = normalised_rows(spark_rows(read_table(spark, ws.path(table))))
    load(Pipeline(spark, sf0001), ws)
    assert normalised_rows(spark_rows(read_table(spark, ws.path(table)))) == first


def test_a_version_without_its_marker_is_passed_over(spark):
    path = Workspace.fresh(spark).path("table")
    publish(spark.range(3), path)
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(version_path(path, 2))
    assert read_table(spark, path).count() == 3
    publish(spark.range(5), path)
    assert read_table(spark, path).count() == 5


def test_facts_restart_full_refresh_and_order(spark, sf0001):
    facts = Pipeline(spark, sf0001).facts.checkpoint()
    dates = sorted(r[0] for r in facts.select("snapshot_date").distinct().collect())
    path = Workspace.fresh(spark).path("facts")
    J.incremental_facts(facts.where(F.col("snapshot_date") == dates[0]), path)
    # A run that broke off after its first new scrape.
    J.incremental_facts(facts.where(F.col("snapshot_date") <= dates[1]), path)
    assert J.incremental_facts(facts, path).count() == facts.count()
    fewer = facts.where(F.col("snapshot_date") != dates[2])
    assert J.incremental_facts(fewer, path, full_refresh=True).count() == fewer.count()
    stored = read_table(spark, path)
    for file in stored.inputFiles():
        rows = [tuple(r) for r in spark.read.parquet(file).select("barrio_id", "listing_id").collect()]
        assert rows == sorted(rows, key=lambda r: (r[0] is not None, r))


def test_territory_trees_of_any_depth(spark):
    node = {"id": "n30", "type": "t", "label": "l"}
    for i in range(29, 0, -1):
        node = {"id": f"n{i}", "type": "t", "label": "l", "values": [node]}
    payload = {"dims": [{"id": "dim0", "values": []}, {"id": "dim1", "values": [node]}], "values": []}
    cubes = spark.createDataFrame([("f", json.dumps(payload))], "file_name string, payload string")
    assert {r["node_id"] for r in dimension_index(cubes).collect()} == {f"n{i}" for i in range(1, 31)}
