"""Dropping lines that many documents share, such as menus, notices and licence texts.

Lines are compared by the hash of their normalised text. A line found in many
documents stays in one of them only, and the lines left are put together again
by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.storage import Scratch

LEAST_CHARS = 40
LEAST_DOCS = 5
_BLANKS = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_hashes(docs: DataFrame, least_chars: int) -> DataFrame:
    """``doc_id``, ``code`` (the text's hash), ``position`` and ``line`` (the key's hash) of all lines that may be dropped."""
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("code"), F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    key = F.trim(F.col("line"), F.lit(_BLANKS))
    long = lines.withColumn("line", key).where(F.length("line") >= least_chars)
    return long.withColumn("line", F.unhex(F.md5(F.translate("line", _UPPER, _UPPER.lower()))))


def shared_lines(lines: DataFrame, scratch: Scratch, least_docs: int) -> DataFrame:
    """``doc_id``, ``code`` and ``positions`` (ascending) of the lines to drop."""
    # Most lines occur once: counting rows first leaves few for the count of distinct documents.
    often = scratch.keep(lines.groupBy("line").count().where(F.col("count") >= least_docs).select("line"), "often")
    found = scratch.keep(lines.join(often, "line"), "found")
    holders = found.select("line", "doc_id").distinct().groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))
    shared = scratch.keep(holders.where(F.col("n") >= least_docs).select("line", "last"), "shared")
    dropped = found.join(shared, "line").where("doc_id < last")
    return dropped.groupBy("doc_id", "code").agg(F.sort_array(F.collect_set("position")).alias("positions"))


def drop_shared_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``doc_id``, ``text`` without shared lines, ``n_lines`` (before) and ``n_dropped`` for every row of ``docs``.

    A line's key is the line without ASCII blanks at its ends and with A to Z
    lower-cased. Keys of at least ``least_chars`` code points that ``least_docs``
    documents hold lose their lines everywhere but in the document of the largest
    doc_id. NULL text is one empty line. Rows of one doc_id are one document; a row
    without doc_id keeps its lines and does not count. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    dropped = scratch.keep(shared_lines(scratch.keep(line_hashes(texts, least_chars), "lines"), scratch, least_docs), "dropped")
    found = (
        texts.withColumn("code", F.xxhash64("text"))
        .join(dropped, ["doc_id", "code"], "left")
        .select("doc_id", "text", "positions", F.split("text", "\n").alias("lines"))
    )
    # What lies between two dropped lines stays in one piece.
    n_lines = F.size("lines")
    ends = F.concat("positions", F.array(n_lines))
    start = lambda i: F.when(i == 0, 0).otherwise(F.get("positions", i - 1) + 1)
    pieces = F.transform(ends, lambda end, i: F.slice("lines", start(i) + 1, end - start(i)))
    return found.select(
        "doc_id",
        F.when(F.col("positions").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(pieces), "\n")).alias("text"),
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("positions"), F.lit(0)).cast("long").alias("n_dropped"),
    )
