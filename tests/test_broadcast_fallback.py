"""Lookups and licence evidence over their broadcast bound join by shuffle with the same result."""

from compare import normalised_rows, spark_rows
from rentwatch.operators import joins, licences
from rentwatch.plans.pipeline import Pipeline


def _rows(spark, folder, model):
    return normalised_rows(spark_rows(getattr(Pipeline(spark, folder), model)))


def test_shuffle_fallback_matches_broadcast(spark, sf0001, monkeypatch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        models = ("facts", "mart", "check_wide", "located")
        broadcast = {m: _rows(spark, sf0001, m) for m in models}
        monkeypatch.setattr(joins, "SMALL_SIDE_ROWS", 0)
        monkeypatch.setattr(licences, "EVIDENCE_BROADCAST_ROWS", 0)
        shuffled = {m: _rows(spark, sf0001, m) for m in models}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    for m in models:
        assert broadcast[m], m
        assert shuffled[m] == broadcast[m], m
