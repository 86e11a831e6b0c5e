"""Connected components of large graphs by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.storage import Scratch


def _star(edges: DataFrame, least: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the least node around it."""
    found = edges.join(least, "u")
    if larger_only:
        found = found.where("v > u")
    return found.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node either has one link to a smaller node or is only linked to."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        edges.select("v", F.lit(0), F.lit(1))
    )
    seen = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return seen.where("down > 1 or down > 0 and up > 0").isEmpty()


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node`` and ``component``, its group's least node, for every node that a link (a, b) of longs names.

    A large-star step links each node's larger neighbours to the least node in its
    neighbourhood; a small-star step does so with the node and its smaller
    neighbours. They alternate until every group is a star.
    Each step writes its result, so a node with very many links is split over
    tasks by the join and lost executors cost one step at most.
    """
    edges = scratch.keep(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), f"{name}-0"
    )
    step = 0
    while not _all_stars(edges):
        step += 1
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = _star(both, scratch.keep(least, f"{name}-{step}-large-least"), larger_only=True)
        large = scratch.keep(large.distinct(), f"{name}-{step}-large")

        least = scratch.keep(large.groupBy("u").agg(F.min("v").alias("m")), f"{name}-{step}-small-least")
        small = _star(large, least, larger_only=False).union(least.select("u", F.col("m").alias("v")))
        edges = scratch.keep(small.distinct(), f"{name}-{step}")
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
