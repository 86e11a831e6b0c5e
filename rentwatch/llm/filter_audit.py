"""How quality filters interact: what each removes, alone and after others, in every order.

A document's outcome in all orders follows from the set of filters it fails.
Each such set is one wide integer whose fields hold the outcomes of every step
of every order, so a part's counts are a sum of few integers, however many
documents it has.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.storage import Scratch

FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
# A field holds any count of rows that Spark's long can, so fields never run into each other.
FIELD_BYTES = 8


def failures(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id``, ``part`` and ``failed`` (bit i for filter i of ``FILTERS``) of every row of ``docs``.

    A: too few words; B: too few of them distinct; C: too many capitals; D: a character of
    ``#$%&*|``; E: the text of a document of smaller doc_id again.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    found = found.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    n_words, capitals = F.size("words"), F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    own = [
        n_words < LEAST_WORDS,
        100 * F.size(F.array_distinct("words")) < LEAST_DISTINCT_PERCENT * n_words,
        100 * capitals.cast("long") > MOST_CAPITALS_PERCENT * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    bits = sum((f.cast("int") * (1 << i) for i, f in enumerate(own)), F.lit(0))
    judged = scratch.keep(
        found.select("doc_id", "part", bits.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest")), "judged"
    )
    copies = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int") * (1 << len(own))
    # Both sides are plain tables, so a text with very many copies is split over tasks.
    return judged.join(scratch.keep(copies.select("digest", "first"), "copies"), "digest", "left").select(
        "doc_id", "part", (F.col("failed") + again).alias("failed")
    )


def packed_outcomes(filters: str) -> list[int]:
    """One integer per set of failed filters, with a field of 0 or 1 per outcome, order and step."""
    orders = np.array(list(permutations(range(len(filters)))))
    packed = []
    for failed in range(1 << len(filters)):
        fails = failed >> orders & 1
        before = np.cumsum(fails, axis=1) - fails
        outcomes = [
            (before == 0) & (fails == 0),
            (before == 0) & (fails == 1),
            (before > 0) & (fails == 1),
            (fails == 1) & (failed.bit_count() == 1),
        ]
        packed.append(int.from_bytes(np.array(outcomes).astype(f"<i{FIELD_BYTES}").tobytes(), "little"))
    return packed


def interactions(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Counts per part, order of the filters and step, from rows of ``part``, ``failed``, ``good`` and ``toxic``.

    ``kept`` are documents left after the step, ``removed`` those it takes, ``redundant``
    those failing its filter that are gone already, ``unique_fails`` those failing no
    other filter. ``good_lost`` and ``toxic_lost`` count the removed ones so labelled, and
    ``shapley`` sums what the step's filter removes over all orders.
    """
    packed = packed_outcomes(filters)
    names = ["".join(o) for o in permutations(filters)]
    shape = (len(OUTCOMES), len(names), len(filters))

    def total(failed: pd.Series, times: pd.Series) -> np.ndarray:
        wide = sum(packed[f] * int(n) for f, n in zip(failed, times))
        return np.frombuffer(wide.to_bytes(FIELD_BYTES * int(np.prod(shape)), "little"), f"<i{FIELD_BYTES}").reshape(shape)

    def unpack(rows: pd.DataFrame) -> pd.DataFrame:
        counts = dict(zip(OUTCOMES, total(rows["failed"], rows["n"])))
        for label in ("good", "toxic"):
            counts[f"{label}_lost"] = total(rows["failed"], rows[label])[OUTCOMES.index("removed")]
        at = np.array([[filters.index(f) for f in name] for name in names])
        by_filter = np.zeros(len(filters), dtype=np.int64)
        np.add.at(by_filter, at, counts["removed"])
        counts["shapley"] = by_filter[at]
        steps = np.tile(np.arange(1, len(filters) + 1), len(names))
        out = {"part": rows["part"].iloc[0], "filter_order": np.repeat(names, len(filters)), "step": steps}
        return pd.DataFrame(out | {k: v.ravel() for k, v in counts.items()})

    # At most one row per part and set of failed filters, whatever the number of documents.
    counted = judged.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    columns = ", ".join(f"{c} long" for c in (*OUTCOMES, "good_lost", "toxic_lost", "shapley"))
    return counted.groupBy("part").applyInPandas(unpack, f"part string, filter_order string, step int, {columns}")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``interactions`` of the filters of ``failures`` over ``docs`` (doc_id, text, lang), per language.

    A document without language belongs to the part of the empty string. ``labels``
    (doc_id, quality, toxic) may lack documents; of repeated labels the larger counts.
    NULL text is empty. A document without doc_id copies none and has no label.
    Other columns are ignored, and an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession)
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    judged = failures(docs, scratch).join(known, "doc_id", "left")
    return interactions(judged.select("part", "failed", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic")))
