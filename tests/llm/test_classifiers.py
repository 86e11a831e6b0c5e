import os
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentwatch.llm import fingerprints, language_id, passage_quality
from rentwatch.llm.storage import held_out, table


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_language_of_held_out_documents(spark, folder):
    docs, fold = table(spark, folder, "documents"), held_out("doc_id", 4, 2)
    model = language_id.train(docs.where(~fold))
    found = language_id.predict(docs.where(fold), model).join(docs, "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.95


def test_the_language_model_does_not_depend_on_how_the_table_is_stored(spark, folder):
    docs = table(spark, folder, "documents").where("doc_id < 400")
    one, other = (language_id.train(d) for d in (docs.coalesce(1), docs.repartition(5, "text")))
    assert (one.scores == other.scores).all() and (one.bias == other.bias).all() and one.threshold == other.threshold


def test_long_labelled_texts_are_trained_on_in_part(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(passage_quality, "fit", lambda x, bounds, labels: seen.append(bounds.tolist()))
    docs = spark.createDataFrame([(1, "word " * 640_000), (2, "word " * 640)], "doc_id long, text string")
    passage_quality.train(docs, docs.selectExpr("doc_id", "1 as quality"))
    assert seen == [[0, passage_quality.TRAINING_PASSAGES, passage_quality.TRAINING_PASSAGES + 10]]


def test_language_of_odd_rows(spark, odd_docs, no_docs):
    assert language_id.train(no_docs.withColumn("lang", F.lit("en"))) is None
    assert {r["lang_pred"] for r in language_id.predict(odd_docs, None).collect()} == {"und"}
    model = language_id.train(odd_docs.withColumn("lang", F.when(F.col("doc_id") < 7, "en").otherwise("xx")))
    found = {r["doc_id"]: r for r in language_id.predict(odd_docs, model).collect()}
    assert [found[i]["lang_pred"] for i in (3, 4, 5, 9)] == ["und"] * 4
    assert found[1]["lang_pred"] in ("en", "xx") and 0 <= found[1]["score"] <= 1
    other = spark.createDataFrame([(1, "123 — €"), (2, "12 é")], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in language_id.predict(other, model).orderBy("doc_id").collect()] == [True, False]


def test_quality_of_held_out_documents(spark, folder):
    docs, labels, fold = table(spark, folder, "documents"), table(spark, folder, "labels"), held_out("doc_id", 5, 0)
    model = passage_quality.train(docs, labels.where(~fold))
    found = passage_quality.score(docs.where(fold), model).join(labels, "doc_id")
    good = F.col("score") >= passage_quality.KEEP_FROM
    right = found.groupBy("quality").agg(F.avg((good == (F.col("quality") == 1)).cast("int"))).collect()
    assert dict(map(tuple, right))[1] > 0.95 and dict(map(tuple, right))[0] > 0.6


def test_quality_of_odd_rows(odd_docs, no_docs):
    labels = odd_docs.select("doc_id", F.when(F.col("doc_id") < 5, 1).otherwise(0).alias("quality"))
    model = passage_quality.train(odd_docs, labels)
    found = passage_quality.score(odd_docs, model).collect()
    assert len(found) == 11 and all(0 <= r["score"] <= 1 for r in found)
    assert passage_quality.train(odd_docs, labels.limit(0)) is None
    assert passage_quality.score(no_docs, model).count() == 0
    assert passage_quality.keep_good(odd_docs, None).count() == 11


def weights(text):
    words = text.split()
    return Counter(zip(words, words[1:]) if len(words) > 1 else words)


def test_fingerprints_agree_as_often_as_their_texts_are_alike():
    texts = [" ".join(f"w{(i * k) % 211}" for i in range(400)) for k in (1, 1, 2)]
    texts[1] = " ".join(texts[0].split()[:300] + texts[2].split()[:150])
    texts += ["a b a b a b a b c", "a b a b c d", "", " "]
    signed = fingerprints.signatures(pa.array(texts))
    for a in range(5):
        for b in range(5):
            x, y = weights(texts[a]), weights(texts[b])
            alike = sum((x & y).values()) / sum((x | y).values())
            assert abs((signed[a] == signed[b]).mean() - alike) < 0.15
    assert not signed[5:].any()


def test_long_texts_without_a_common_word_pair_are_not_alike():
    once = [" ".join(f"{name}{i}" for i in range(100_000)) for name in "ab"]
    twice = [" ".join(f"{name}{i % 50_000}" for i in range(100_000)) for name in "cd"]
    signed = fingerprints.signatures(pa.array(once + twice))
    for a in range(4):
        for b in range(a):
            assert (signed[a] == signed[b]).mean() < 0.05


def test_edits_follow_descending_ids(spark, odd_docs, no_docs):
    draws = [(i * 7 % 101, "word " * (i % 5) + str(i) * (i % 9)) for i in range(101)]
    docs = spark.createDataFrame(draws, "doc_id long, text string").repartition(7)
    found = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    own = dict(draws)
    single = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprints(docs).collect()}
    import hashlib

    for i, text in own.items():
        changed = fingerprints.edited(text, own[(i - 1) % 101])
        assert found[i]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        assert found[i]["n_chars"] == len(text) and found[i]["fingerprint"] == single[i]
    assert fingerprints.compare_with_edits(odd_docs).count() == 11
    assert fingerprints.compare_with_edits(no_docs).count() == 0
    only = fingerprints.compare_with_edits(docs.where("doc_id = 3")).collect()
    assert len(only) == 1 and only[0]["near_next"] == 1
