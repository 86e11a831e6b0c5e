"""Rent statistics cubes: shape contract, dimension trees and cell flattening.

A cube is a JSON document ``{"dims": [period tree, territory tree], "values":
[{dim0, dim1, value}, ...]}``. Trees nest through ``values`` lists. Spark
schemas cannot recurse, so the trees are walked with the VARIANT type, one
``explode`` step per level, for as many levels as the deepest tree has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwatch.config import DEFAULT_MARKET, Market
from rentwatch.functions import parse_period

# Levels walked before looking whether any tree goes on; doubled while one does.
FIRST_LEVELS = 6

_CELLS_SCHEMA = "struct<values: array<struct<dim0: string, dim1: string, value: string>>>"


def check_cube_contract(cubes: DataFrame) -> DataFrame:
    """One row per payload breaking the contract, with the first rule it breaks.

    Rules in order: ``keys`` (an object holding ``dims`` and ``values``), ``dims``
    (a list of at least two), ``dim_ids`` (first ids ``dim0``, ``dim1``), ``cells``
    (each of the first five cells has keys ``dim0``, ``dim1``, ``value``).
    """
    return (
        cubes.select(
            "file_name",
            "stat_id",
            F.col("_snapshot_date").alias("snapshot_date"),
            _violation(F.col("payload")).alias("rule"),
        )
        .where(F.col("rule").isNotNull())
    )


def violations_by_load_day(cubes: DataFrame) -> DataFrame:
    """Payloads received and rejected on each UTC day of loading, to watch the portal's shape over time."""
    broken = _violation(F.col("payload")).isNotNull()
    return cubes.groupBy(utc_date(cubes, "_loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("payloads"), F.count_if(broken).alias("rejected")
    )


def utc_date(df: DataFrame, column: str):
    """The UTC day of a timestamp whatever the session's time zone; one stored without a zone is in UTC."""
    if df.schema[column].dataType.typeName() == "timestamp_ntz":
        return F.to_date(column)
    return F.to_date(F.to_utc_timestamp(column, F.current_timezone()))


def _violation(payload):
    keys = F.json_object_keys(payload)
    v = F.try_parse_json(payload)
    dims = F.try_variant_get(v, "$.dims", "array<variant>")
    cells = F.try_variant_get(v, "$.values", "array<variant>")
    keys_ok = F.coalesce(
        F.array_contains(keys, "dims") & F.array_contains(keys, "values"), F.lit(False)
    )
    dims_ok = F.coalesce(F.size(dims) >= 2, F.lit(False))
    ids_ok = F.coalesce(
        (F.try_variant_get(v, "$.dims[0].id", "string") == "dim0")
        & (F.try_variant_get(v, "$.dims[1].id", "string") == "dim1"),
        F.lit(False),
    )
    cell_keys = F.transform(F.slice(cells, 1, 5), lambda c: F.json_object_keys(F.to_json(c)))
    cells_ok = F.coalesce(
        F.forall(
            cell_keys,
            lambda k: F.coalesce(
                F.array_contains(k, "dim0")
                & F.array_contains(k, "dim1")
                & F.array_contains(k, "value"),
                F.lit(False),
            ),
        ),
        F.lit(False),
    )
    return (
        F.when(~keys_ok, "keys")
        .when(~dims_ok, "dims")
        .when(~ids_ok, "dim_ids")
        .when(~cells_ok, "cells")
    )


def valid_cubes(cubes: DataFrame) -> DataFrame:
    """Payloads passing the contract (a broadcast-free row filter, no join)."""
    return cubes.where(_violation(F.col("payload")).isNull())


def latest_per_statistic(cubes: DataFrame) -> DataFrame:
    """Of several files for one (stat_id, _snapshot_date), only the last loaded counts."""
    w = Window.partitionBy("stat_id", "_snapshot_date").orderBy(
        F.col("_loaded_at").desc(), F.col("file_name").desc()
    )
    return cubes.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def dimension_nodes(cubes: DataFrame) -> DataFrame:
    """Every node of both trees: (file_name, dimension, node_id, node_type, node_label, path).

    ``path`` is the list of sibling positions from the root, so sorting paths
    lexicographically gives pre-order (a node before its children). Nodes
    without an id are kept here so their children are still reached.

    The walk is one linear chain of ``explode`` steps: at each step a pending
    node emits itself as done plus its children as pending, and done nodes pass
    through unchanged. No level is recomputed.
    """
    v = F.parse_json(F.col("payload"))
    state = cubes.select(
        "file_name",
        F.posexplode(F.slice(F.variant_get(v, "$.dims", "array<variant>"), 1, 2)).alias(
            "_dim", "_root"
        ),
    ).select(
        "file_name",
        F.concat(F.lit("dim"), F.col("_dim").cast("string")).alias("dimension"),
        F.explode(
            F.transform(
                F.coalesce(
                    F.try_variant_get(F.col("_root"), "$.values", "array<variant>"),
                    F.array().cast("array<variant>"),
                ),
                lambda n, i: F.struct(n.alias("node"), F.array(i).alias("path"), F.lit(False).alias("done")),
            )
        ).alias("s"),
    )

    def children(s):
        kids = F.coalesce(
            F.try_variant_get(s.getField("node"), "$.values", "array<variant>"),
            F.array().cast("array<variant>"),
        )
        return F.transform(
            kids,
            lambda n, i: F.struct(
                n.alias("node"),
                F.concat(s.getField("path"), F.array(i)).alias("path"),
                F.lit(False).alias("done"),
            ),
        )

    def expanded(state: DataFrame, levels: int) -> DataFrame:
        s = F.col("s")
        me = F.struct(s.getField("node").alias("node"), s.getField("path").alias("path"), F.lit(True).alias("done"))
        for _ in range(levels):
            state = state.select(
                "file_name",
                "dimension",
                F.explode(
                    F.when(s.getField("done"), F.array(me)).otherwise(F.concat(F.array(me), children(s)))
                ).alias("s"),
            )
        return state

    s = F.col("s")
    unfinished = ~s.getField("done") & (F.size(children(s)) > 0)
    levels = FIRST_LEVELS
    while not expanded(state, levels).where(unfinished).isEmpty():
        levels *= 2
    state = expanded(state, levels)
    node = s.getField("node")
    return state.select(
        "file_name",
        "dimension",
        F.try_variant_get(node, "$.id", "string").alias("node_id"),
        F.try_variant_get(node, "$.type", "string").alias("node_type"),
        F.try_variant_get(node, "$.label", "string").alias("node_label"),
        s.getField("path").alias("path"),
    )


def dimension_index(cubes: DataFrame) -> DataFrame:
    """One row per (file_name, dimension, node_id) of passing payloads.

    For an id found twice in one tree, the later node in pre-order wins.
    """
    nodes = dimension_nodes(valid_cubes(cubes)).where(F.col("node_id").isNotNull())
    return nodes.groupBy("file_name", "dimension", "node_id").agg(
        F.max_by(F.struct("node_type", "node_label"), F.col("path")).alias("_n")
    ).select("file_name", "dimension", "node_id", "_n.node_type", "_n.node_label")


def flatten_cubes(cubes: DataFrame) -> DataFrame:
    """One row per cell of each passing payload, with period and territory attributes.

    Cells are exploded on executors; the two dimension lookups are equi-joins on
    (file_name, id). ``value`` is the number exactly as written in the JSON.
    """
    good = latest_per_statistic(valid_cubes(cubes))
    cells = good.select(
        "file_name",
        "stat_id",
        F.col("_snapshot_date").alias("snapshot_date"),
        F.col("_loaded_at").alias("loaded_at"),
        F.explode(F.from_json("payload", _CELLS_SCHEMA).getField("values")).alias("c"),
    ).select(
        "file_name", "stat_id", "snapshot_date", "loaded_at",
        F.col("c.dim0").alias("period_id"),
        F.col("c.dim1").alias("territory_id"),
        F.col("c.value").alias("value"),
    )
    index = dimension_index(good)
    periods = index.where(F.col("dimension") == "dim0").select(
        "file_name", F.col("node_id").alias("period_id"), F.col("node_type").alias("period_type")
    )
    territories = index.where(F.col("dimension") == "dim1").select(
        "file_name",
        F.col("node_id").alias("territory_id"),
        F.col("node_type").alias("territory_type"),
        F.col("node_label").alias("territory_label"),
    )
    return (
        cells.join(periods, ["file_name", "period_id"], "left")
        .join(territories, ["file_name", "territory_id"], "left")
        .select(
            "stat_id", "period_id", "period_type", "territory_id", "territory_type",
            "territory_label", "value", "snapshot_date", "loaded_at",
        )
    )


def stage_rent(rent_rows: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Newest extraction as typed cells with metric names and period start dates.

    The newest extraction is one maximum across all statistics, so a
    half-finished load hides the statistic it has not reached yet.
    """
    newest = rent_rows.agg(F.max("snapshot_date").alias("_newest"))
    latest = rent_rows.join(
        F.broadcast(newest), F.col("snapshot_date") == F.col("_newest"), "left_semi"
    )
    metric = F.col("stat_id")
    for sid, name in market.metric_ids.items():
        metric = F.when(F.col("stat_id") == sid, F.lit(name)).otherwise(metric)
    return latest.select(
        "stat_id",
        metric.alias("metric_name"),
        "period_id",
        "period_type",
        parse_period(F.col("period_id")).alias("period_start"),
        "territory_id",
        "territory_type",
        "territory_label",
        F.col("value").try_cast("double").alias("rent_value"),
        "snapshot_date",
        "loaded_at",
    )
