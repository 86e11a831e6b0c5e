"""Register models: placing case files in neighbourhoods and collapsing them to licences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.functions import name_key, name_pattern
from rentwatch.operators.joins import broadcast_if_small


def registry_name_match(staged: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Resolve each distinct register neighbourhood name to one crosswalk neighbourhood.

    A name becomes an anchored pattern where ``?`` stands for one lost letter;
    it is tested against the official names keyed the same way (accents, case,
    spaces and punctuation ignored). The least matching ``barrio_id`` wins.

    The theta join runs over *distinct* names against the fixed 73-row
    crosswalk, broadcast, so its cost does not grow with the register.
    """
    names = staged.where(F.col("nom_barri").isNotNull()).select("nom_barri").distinct()
    patterns = names.select("nom_barri", name_pattern(F.col("nom_barri")).alias("_pattern"))
    keys = crosswalk.select("barrio_id", name_key(F.col("nom_barri_oficial")).alias("_key"))
    return (
        patterns.join(broadcast_if_small(keys), F.expr("regexp_like(_key, _pattern)"))
        .groupBy("nom_barri")
        .agg(F.min("barrio_id").alias("barrio_id"))
    )


def registry_located(staged: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every staged register row with a neighbourhood: by official code, else by name.

    Rows neither resolves keep ``barrio_id`` NULL (reported as a warning by the
    quality checks, not removed).
    """
    by_code = crosswalk.select(
        F.col("codi_barri").alias("_codi"), F.col("barrio_id").alias("_by_code")
    )
    # Most rows carry one of few names, so they are not shuffled on them. The distinct
    # names are stored, then counted and joined.
    by_name = registry_name_match(staged, crosswalk).checkpoint(eager=True).select(
        F.col("nom_barri").alias("_nom"), F.col("barrio_id").alias("_by_name")
    )
    return (
        staged.join(broadcast_if_small(by_code), F.col("codi_barri") == F.col("_codi"), "left")
        .join(broadcast_if_small(by_name), F.col("nom_barri") == F.col("_nom"), "left")
        .select(
            "expediente",
            "snapshot_date",
            "hut_registro",
            "hutb_num",
            "plazas",
            "longitude",
            "latitude",
            F.coalesce(F.col("_by_code"), F.col("_by_name")).alias("barrio_id"),
        )
    )


def registry_licences(located: DataFrame) -> DataFrame:
    """One row per (snapshot_date, hutb_num) with the number of case files sharing it.

    Each attribute is its column's least non-NULL value, chosen column by
    column, so the result is reproducible.
    """
    return (
        located.where(F.col("hutb_num").isNotNull())
        .groupBy("snapshot_date", "hutb_num")
        .agg(
            F.min("hut_registro").alias("hut_registro"),
            F.min("barrio_id").alias("barrio_id"),
            F.min("plazas").alias("plazas"),
            F.min("longitude").alias("longitude"),
            F.min("latitude").alias("latitude"),
            F.count(F.lit(1)).alias("n_expedientes"),
        )
    )


def registry_barrio(located: DataFrame) -> DataFrame:
    """Per located neighbourhood and snapshot: case files, licences and capacity."""
    return (
        located.where(F.col("barrio_id").isNotNull() & (F.col("barrio_id") != ""))
        .groupBy("barrio_id", "snapshot_date")
        .agg(
            F.count_distinct("expediente").alias("expedientes"),
            F.count_distinct("hutb_num").alias("licencias_hutb"),
            F.sum(F.col("plazas").cast("bigint")).alias("plazas"),
        )
    )


def registry_as_of(listing_dates: DataFrame, licences: DataFrame) -> DataFrame:
    """Each listing scrape date with the latest register snapshot on or before it.

    Only register dates that carry at least one licence number are candidates.
    Both inputs are reduced to distinct dates first, so the range join pairs a
    handful of dates, never rows.
    """
    scrapes = listing_dates.select("snapshot_date").distinct()
    registry = licences.select(F.col("snapshot_date").alias("_reg")).distinct()
    return (
        scrapes.join(registry, F.col("_reg") <= F.col("snapshot_date"), "left")
        .groupBy("snapshot_date")
        .agg(F.max("_reg").alias("registry_snapshot"))
    )
