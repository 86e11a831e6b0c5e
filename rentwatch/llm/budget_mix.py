"""Mixing sources to target weights by fitting each source's documents to a word budget.

Documents of one source and size are interchangeable for a budget, so it is
enough to count them. Whole copies of the source come first; a bounded
knapsack over the sizes then fills what is left of the budget; and the counts it
picks are handed to documents in seeded order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rentwatch.llm.storage import Scratch

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SEED = 17
# Documents of one source and size are drawn in so many slots, so that no group meets in one task.
SLOTS = 4096
# The part of a budget that is filled exactly, in words.
EXACT_WORDS = 1 << 16


def n_words(text: str) -> Column:
    """Number of runs of characters other than ASCII blanks; 0 for NULL."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take for a total as close below ``budget`` as can be.

    Every size gives its even share. What rounding leaves is filled from the largest
    size down to the last ``EXACT_WORDS`` words, which a subset-sum over the documents
    left fills exactly where that is possible.
    """
    total = int(sizes @ counts)
    if budget >= total:
        return counts.copy()
    picks = counts * budget // max(total, 1) if total < 1 << 31 else np.floor(counts * (budget / total)).astype(np.int64)
    rest = budget - int(sizes @ picks)
    for i in np.argsort(-sizes, kind="stable"):
        if rest <= EXACT_WORDS:
            break
        if sizes[i]:
            more = min(int(counts[i] - picks[i]), (rest - 1) // int(sizes[i]), 1)
            picks[i] += more
            rest -= more * int(sizes[i])
    # Bit s of ``sums`` tells whether s words can be reached; each step adds some documents of one size.
    steps, sums, mask = [], 1, (1 << (rest + 1)) - 1
    for i in np.flatnonzero((sizes > 0) & (sizes <= rest) & (counts > picks)):
        left, part = min(int(counts[i] - picks[i]), rest // int(sizes[i])), 1
        while left and not sums >> rest & 1:
            part = min(part, left)
            steps.append((i, part, sums))
            sums |= sums << part * int(sizes[i]) & mask
            left, part = left - part, part * 2
        if sums >> rest & 1:
            break
    reached = sums.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> reached & 1:
            picks[i] += part
            reached -= part * int(sizes[i])
    return picks


def source_targets(sized: DataFrame, scratch: Scratch) -> DataFrame:
    """``mixed``, ``source_size`` and ``target`` for every source.

    Sources in code point order, NULL last, weigh ``WEIGHTS`` in turn. They share the
    words of all sources by weight, none getting more than ``MOST_COPIES`` times its
    own; what is above that is shared again among the others.
    """
    totals = sized.groupBy("mixed", "source").agg(F.sum("size").alias("source_size"))
    ranged = scratch.keep(
        totals.repartitionByRange(F.col("source").isNull(), "source").withColumn("part", F.spark_partition_id()), "totals"
    )
    # Rank within a range of sources, plus the sources of the ranges before it (one row per range).
    within = F.row_number().over(W.partitionBy("part").orderBy(F.col("source").isNull(), "source"))
    ahead = F.coalesce(F.sum("n").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    ranges = ranged.groupBy("part").agg(F.count("*").alias("n")).select("part", ahead.alias("ahead"))
    place = (within + F.col("ahead") - 1) % len(WEIGHTS)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place + 1).cast("int"))
    weighed = scratch.keep(
        ranged.join(ranges, "part").select("mixed", "source_size", weight.alias("weight")), "weighed"
    )
    most = F.lit(MOST_COPIES) * F.col("source_size")
    level = 0.0
    while True:
        full = most <= F.col("weight") * F.lit(level)
        sums = weighed.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(full, most).otherwise(0)).alias("fixed"),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if not sums["weight"]:
            break
        found = (sums["words"] - sums["fixed"]) / sums["weight"]
        if found <= level:
            break
        level = found
    return weighed.select("mixed", "source_size", F.least(F.col("weight") * F.lit(level), most.cast("double")).alias("target"))


def mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` for every row of ``docs``.

    ``size`` is the number of words of the whole text (doc_id, text, source), ``target`` the
    words that its source should give, ``copies`` how often the mix takes the document
    (``MOST_COPIES`` at most) and ``taken`` the words it takes. Equal inputs and seeds give
    equal mixes. Documents without words add none. NULL sources are one source. Rows
    map one to one, repeated ids included; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    draw = F.xxhash64(F.lit(seed), "doc_id")
    sized = scratch.keep(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("mixed"),
            n_words("text").alias("size"),
            draw.alias("draw"),
            F.pmod(draw, F.lit(SLOTS)).cast("int").alias("slot"),
        ),
        "sized",
    )
    targets = scratch.keep(source_targets(sized, scratch), "targets")
    slots = scratch.keep(sized.groupBy("mixed", "size", "slot").agg(F.count("*").alias("n")), "slots")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        target, words = rows["target"].iloc[0], int(rows["source_size"].iloc[0])
        base = min(MOST_COPIES, int(target // max(1, words)))
        budget = round(target) - base * words
        picks = np.zeros(len(rows), dtype=np.int64)
        if budget > 0 and base < MOST_COPIES:
            picks = fit_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), budget)
        return rows[["mixed", "size", "source_size", "target"]].assign(base=base, picks=picks)

    # One row per source and size, whatever the number of documents.
    counted = slots.groupBy("mixed", "size").agg(F.sum("n").alias("n")).join(targets, "mixed")
    picked = scratch.keep(
        counted.groupBy("mixed").applyInPandas(
            fit, "mixed string, size long, source_size long, target double, base int, picks long"
        ),
        "picked",
    )
    before = F.coalesce(F.sum("n").over(W.partitionBy("mixed", "size").orderBy("slot").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    chosen = scratch.keep(
        slots.withColumn("before", before)
        .join(picked, ["mixed", "size"])
        .select("mixed", "size", "slot", "source_size", "target", "base", (F.col("picks") - F.col("before")).alias("more")),
        "chosen",
    )
    turn = F.row_number().over(W.partitionBy("mixed", "size", "slot").orderBy("draw", "doc_id"))
    copies = F.col("base") + (F.col("turn") <= F.col("more")).cast("int")
    return (
        sized.withColumn("turn", turn)
        .join(chosen, ["mixed", "size", "slot"])
        .select("doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
    )
