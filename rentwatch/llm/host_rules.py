"""Quality rules for documents and for the hosts they come from.

Each document is measured and held against simple rules. Failures are counted
per host; a host's rate is shrunk towards that of all hosts with a beta prior
fitted to them, so that a few bad pages do not condemn a small host; and hosts
with a high rate lose their documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.storage import Scratch

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
# A host is rejected if, by its shrunk rate, most of its documents fail.
HOST_LIMIT = 0.5
_BLANKS = r"[\x20\x09-\x0D]+"


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the measures of every whole text; NULL text has no words.

    ``n_repeat_words`` counts the words inside ``WINDOW_WORDS``-word windows that occur
    more than once in the text. Windows are compared by 64-bit hash.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", "source", text.alias("text"))
    found = found.withColumn("words", F.array_remove(F.split("text", _BLANKS), ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = found.select(
        "doc_id",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("codes"),
    )
    windows = F.transform(
        F.sequence(F.lit(0), F.size("codes") - WINDOW_WORDS),
        lambda i: F.xxhash64(*[F.get("codes", i + k) for k in range(WINDOW_WORDS)]),
    )
    found = found.withColumn("windows", F.when(F.size("codes") > WINDOW_WORDS, windows))
    again = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    found = found.withColumn("placed", F.when(again, placed))
    same = lambda x, j: x["h"].eqNullSafe(F.get("placed", j)["h"])
    repeated = F.transform("placed", lambda x, j: F.when(same(x, j + 1) | (j > 0) & same(x, F.greatest(j - 1, F.lit(0))), x["i"]))
    found = found.withColumn("at", F.sort_array(F.array_compact(repeated)))
    covered = F.transform(
        "at", lambda p, j: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("at", j + 1) - p, F.lit(WINDOW_WORDS)))
    )
    return found.select(
        "doc_id",
        "source",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda n, c: n + c), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def host_verdicts(measured: DataFrame) -> DataFrame:
    """``host``, ``n_docs``, ``n_failed``, ``failure_rate`` (shrunk) and ``rejected`` for every host.

    The prior's mean and strength follow from the mean and variance of the hosts' own
    rates (method of moments); with fewer than two hosts, or no variance, it weighs
    as much as one hundred documents.
    """
    hosts = measured.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("int")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    spread = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("variance"))
    m, v = F.col("mean"), F.col("variance")
    strength = F.when((v > 0) & (m * (1 - m) > v), m * (1 - m) / v - 1).otherwise(100.0)
    prior = spread.select((m * strength).alias("failures"), strength.alias("strength"))
    shrunk = (F.col("n_failed") + F.col("failures")) / (F.col("n_docs") + F.col("strength"))
    # The prior is a single row.
    return hosts.join(F.broadcast(prior)).select(
        "host", "n_docs", "n_failed", shrunk.alias("failure_rate"), (shrunk > HOST_LIMIT).alias("rejected")
    )


def judge(docs: DataFrame) -> DataFrame:
    """Every document's measures, its own failure, its host's rate, and whether it is kept.

    A document fails with fewer than ``LEAST_WORDS`` words or with more than
    ``MOST_REPEATED_PERCENT`` of them in repeated windows. Its host is its ``source``;
    documents without one form a host of their own. Rows map one to one; other
    columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    host = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    measured = scratch.keep(
        measure(docs).withColumn("base_failed", failed).withColumn("host", host).drop("source"), "measured"
    )
    verdicts = scratch.keep(host_verdicts(measured), "hosts")
    return measured.join(verdicts.select("host", "failure_rate", "rejected"), "host").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~F.col("rejected")).alias("kept"),
        F.col("failure_rate").alias("host_failure_rate"),
    )
