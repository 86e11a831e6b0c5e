"""Plan shape: Python runs only where Spark has no built-in, and no pair explosions."""

import io
from contextlib import redirect_stdout

import pytest

from rentwatch.plans.pipeline import Pipeline


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def pipeline(spark, sf0001):
    return Pipeline(spark, sf0001)


@pytest.mark.parametrize(
    "model",
    ["facts", "mart", "listing_kpis", "rent_quarter", "licence_usage", "price_changes", "history", "scorecard"],
)
def test_no_python_in_listing_and_rent_models(pipeline, model):
    text = plan(getattr(pipeline, model))
    assert "EvalPython" not in text and "MapInPandas" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("model", ["mart", "check_wide", "categories", "scorecard", "macro"])
def test_no_cartesian_products(pipeline, model):
    text = plan(getattr(pipeline, model))
    assert "CartesianProduct" not in text


def test_name_match_theta_join_is_against_broadcast_lookup(pipeline):
    text = plan(pipeline.name_match)
    assert "BroadcastNestedLoopJoin" in text
    assert "CartesianProduct" not in text


def test_staging_reads_only_needed_columns(pipeline):
    text = plan(pipeline.facts)
    read = [ln for ln in text.splitlines() if ln.startswith("ReadSchema")]
    assert read and all("description" not in ln and "amenities" not in ln for ln in read)


def test_lookup_is_broadcast_only_under_its_row_bound(spark):
    from rentwatch.operators.joins import broadcast_if_small

    # Keep the optimizer from broadcasting on its own so only the hint decides.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        lookup = spark.range(10).withColumnRenamed("id", "k")
        small_side = plan(big.join(broadcast_if_small(lookup, max_rows=10), "k"))
        over_bound = plan(big.join(broadcast_if_small(lookup, max_rows=9), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in small_side
    assert "BroadcastHashJoin" not in over_bound and "SortMergeJoin" in over_bound
