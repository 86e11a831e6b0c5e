"""From raw documents to tokens: filter, de-duplicate, redact, mix and encode.

Each stage takes the session, the documents that the stage before it left, and
the folder of the input tables. ``run`` writes every stage's result to the
session's checkpoint folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.llm import budget_mix, near_duplicates, passage_quality, personal_data, rank_bpe
from rentwatch.llm.queries import tokenizer_file
from rentwatch.llm.storage import Scratch, mark_known, table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a classifier trained on the folder's quality labels accepts.

    NULL and empty texts are scored like all others.
    """
    return passage_quality.keep_good(docs, passage_quality.train(docs, table(spark, sf_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that of the smallest doc_id.

    Of several rows with that doc_id the one of the alphabetically first text stays,
    then of the least other columns. Rows without doc_id stay.
    """
    found = near_duplicates.near_duplicates(docs).where("doc_id is not null").groupBy("doc_id")
    ids = found.agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1")
    # Only documents of these ids are moved; all others stay where they are.
    ids = Scratch(spark).keep(ids, "grouped")
    rows = mark_known(docs.select("doc_id", F.struct("*").alias("row")), ids, "doc_id", "known")
    judged = rows.where("known").join(ids.select("doc_id", "kept"), "doc_id", "left").select("row.*", "kept")
    order = ["text", *[c for c in docs.columns if c != "text"]]
    several = judged.where("kept").groupBy("doc_id").agg(F.min(F.struct(*order)).alias("first")).select("first.*")
    alone = rows.where("not known").select("row.*").union(judged.where("kept is null").drop("kept"))
    return alone.unionByName(several)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; NULL and empty texts stay as they are."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for; a row for each time.

    Rows without doc_id are told apart by their text and source; equal ones are taken equally often.
    """
    key = F.coalesce("doc_id", F.xxhash64("text", "source")).alias("key")
    mixed = budget_mix.mix(docs.select(key.alias("doc_id"), "text", "source"))
    copies = mixed.where("copies > 0").groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies"))
    taken = docs.alias("d").join(copies.alias("c"), key == F.col("c.key"))
    repeated = taken.select("d.*", F.explode(F.array_repeat(F.lit(0), F.col("c.copies"))).alias("_copy"))
    return repeated.drop("_copy")


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text, and the text they decode to: none and an empty text for NULL."""
    path = tokenizer_file("word_bpe_49k.json")
    return rank_bpe.decode(rank_bpe.encode(docs, path), path)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("word BPE", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    scratch, docs = Scratch(spark), table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
