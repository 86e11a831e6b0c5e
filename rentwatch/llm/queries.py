"""The operators applied to whole tables of a folder, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.llm import (
    budget_mix,
    filter_audit,
    fingerprints,
    host_rules,
    language_id,
    line_dedup,
    near_duplicates,
    passage_quality,
    personal_data,
    perspectives,
    rank_bpe,
    token_planes,
)
from rentwatch.llm.storage import Scratch, held_out, table

END_OF_DOCUMENT = 2
QUALITY_FOLDS = (5, 0)
LANGUAGE_FOLDS = (4, 2)


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token folder, read it back, and return each document's place and checksum."""
    path = Scratch(spark).space.path("tokens")
    token_planes.write_tokens(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return token_planes.document_digests(token_planes.read_tokens(spark, path))


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, its edited text and the next document, and compare them."""
    return fingerprints.compare_with_edits(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model trained on the labelled documents outside the held-out fold."""
    docs, fold = table(spark, folder, "documents"), held_out("doc_id", *QUALITY_FOLDS)
    model = passage_quality.train(docs, table(spark, folder, "labels").where(~fold))
    scored = passage_quality.score(docs, model)
    predicted = (F.col("score") >= passage_quality.KEEP_FROM).cast("int")
    return scored.select("doc_id", fold.alias("held_out"), "score", predicted.alias("predicted"), "n_passages")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by their four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), shingle_words=4)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the personal data of every document."""
    return personal_data.span_digests(personal_data.find_spans(table(spark, folder, "documents")))


def word_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with word-level BPE, decode it, and return checksums of both."""
    path = tokenizer_file("word_bpe_49k.json")
    return rank_bpe.code_digests(rank_bpe.decode(rank_bpe.encode(table(spark, folder, "documents"), path), path))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation once for each of its participants."""
    return perspectives.rotate_perspectives(table(spark, folder, "conversations"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained on the documents outside the held-out fold."""
    docs, fold = table(spark, folder, "documents"), held_out("doc_id", *LANGUAGE_FOLDS)
    model = language_id.train(docs.where(~fold))
    return language_id.predict(docs, model).select("doc_id", fold.alias("held_out"), "lang_pred", "score", "accepted")


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its own measures and by its host's failure rate."""
    return host_rules.judge(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents so that each source comes near its target number of words."""
    return budget_mix.mix(table(spark, folder, "documents"))


def lines_left(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that many documents share, and return each document's line counts and a checksum of what is left."""
    left = line_dedup.drop_shared_lines(table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count what each quality filter removes at every step of every order of the filters, per language."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))
