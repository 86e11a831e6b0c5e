"""Declared licences checked against the register in force, and compliance categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.config import DEFAULT_MARKET, IRREGULAR, Market
from rentwatch.operators.joins import broadcast_if_small
from rentwatch.functions import (
    compliance_category,
    great_circle_m,
    license_number,
    license_type,
)

# Rows without a licence number are spread over this many negative join keys,
# which match nothing, instead of all landing in the NULL-key partition.
_NULL_KEY_SPREAD = 4096

# Most (scrape, licence number) evidence rows broadcast to the listing rows.
# Register numbers stay below 80,000, so a scrape adds at most that many keys
# plus the impossible numbers listings declare.
EVIDENCE_BROADCAST_ROWS = 1_000_000

CHECK_COLUMNS = (
    "listing_id", "snapshot_date", "barrio_id", "host_id", "room_type", "accommodates",
    "minimum_nights", "license", "license_type", "hutb_num", "registry_snapshot",
    "hutb_en_registro", "hutb_mismo_barrio", "hutb_distancia_m", "hutb_plazas_registro",
    "n_anuncios_misma_licencia", "n_hosts_misma_licencia",
)

# Listing columns that the check keeps for the reports built on it.
CARRIED_COLUMNS = ("latitude", "longitude", "name", "price")


def licence_type_classes(listings: DataFrame) -> DataFrame:
    """Licence number (first ``HUTB[-]digits`` anywhere) and six-way licence type."""
    num = license_number(F.col("license"), anchored=False)
    return listings.select(
        "listing_id",
        "snapshot_date",
        "license",
        num.alias("hutb_num"),
        license_type(F.col("license"), num).alias("license_type"),
    )


def with_licence(rows: DataFrame) -> DataFrame:
    """Adds ``hutb_num`` and ``license_type`` to any frame with a ``license`` column."""
    num = license_number(F.col("license"), anchored=False)
    return rows.withColumn("hutb_num", num).withColumn(
        "license_type", license_type(F.col("license"), F.col("hutb_num"))
    )


def licence_usage(rows: DataFrame) -> DataFrame:
    """Listings and distinct hosts per (snapshot_date, hutb_num).

    The placeholder number 0 is a hot key; the distinct count is planned as a
    two-level aggregate on (key, host_id) first, so the hot key is spread over
    hosts before the final merge.
    """
    return (
        rows.where(F.col("hutb_num").isNotNull())
        .groupBy("snapshot_date", "hutb_num")
        .agg(
            F.count(F.lit(1)).alias("n_anuncios"),
            F.count_distinct("host_id").alias("n_hosts"),
        )
    )


def listing_licence_check(
    rows: DataFrame, as_of: DataFrame, licences: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Each listing row's declared licence against the register in force.

    ``rows`` are listing facts with ``room_type``, ``name``, ``hutb_num`` and
    ``license_type``. The register evidence and the sharing counts are first
    combined into one table keyed by (snapshot_date, hutb_num), one row per
    key, and joined to the listing rows once, by broadcast while that table is
    within :data:`EVIDENCE_BROADCAST_ROWS`. For the shuffle join beyond it,
    rows without a number get spread negative keys so they neither match nor
    pile into one partition, and the placeholder number is left to adaptive
    skew-join splitting.
    """
    usage = licence_usage(rows)
    # One row per scrape date: a handful of rows, safe to broadcast.
    dates = F.broadcast(as_of)
    reg = licences.select(
        F.col("snapshot_date").alias("registry_snapshot"),
        "hutb_num",
        F.col("barrio_id").alias("_r_barrio"),
        F.col("longitude").alias("_r_lon"),
        F.col("latitude").alias("_r_lat"),
        F.col("plazas").alias("_r_plazas"),
        F.lit(True).alias("_r_found"),
    )
    evidence = (
        usage.join(dates, "snapshot_date", "left")
        .join(reg, ["registry_snapshot", "hutb_num"], "left")
        .select(
            "snapshot_date",
            F.col("hutb_num").alias("_key"),
            "_r_barrio", "_r_lon", "_r_lat", "_r_plazas", "_r_found",
            "n_anuncios", "n_hosts",
        )
    )
    # Stored once, then broadcast when its size checks out: the listing rows
    # are not shuffled and the placeholder number cannot pile into one task.
    # Beyond the bound the join shuffles on the spread key instead, and
    # adaptive skew splitting handles the placeholder.
    evidence = broadcast_if_small(evidence.checkpoint(eager=True), EVIDENCE_BROADCAST_ROWS)
    key = F.coalesce(
        F.col("hutb_num"),
        -1 - F.pmod(F.xxhash64("listing_id"), F.lit(_NULL_KEY_SPREAD)),
    )
    joined = (
        rows.join(dates, "snapshot_date", "left")
        .withColumn("_key", key)
        .join(evidence, ["snapshot_date", "_key"], "left")
    )
    found = F.coalesce(F.col("_r_found"), F.lit(False))
    has_num = F.col("hutb_num").isNotNull()
    return joined.select(
        "listing_id",
        "snapshot_date",
        "barrio_id",
        "host_id",
        "room_type",
        "accommodates",
        "minimum_nights",
        "license",
        "license_type",
        "hutb_num",
        "registry_snapshot",
        F.when(has_num, found).alias("hutb_en_registro"),
        F.when(found, F.col("_r_barrio") == F.col("barrio_id")).alias("hutb_mismo_barrio"),
        F.when(
            found,
            great_circle_m("longitude", "latitude", "_r_lon", "_r_lat", market.earth_radius_m),
        ).alias("hutb_distancia_m"),
        F.when(found, F.col("_r_plazas")).alias("hutb_plazas_registro"),
        F.coalesce(F.col("n_anuncios"), F.lit(0).cast("bigint")).alias("n_anuncios_misma_licencia"),
        F.coalesce(F.col("n_hosts"), F.lit(0).cast("bigint")).alias("n_hosts_misma_licencia"),
        *CARRIED_COLUMNS,
    )


def compliance_categories(check: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """One of five compliance categories per listing row, and whether it is irregular."""
    cat = compliance_category(
        "license_type",
        "hutb_num",
        "hutb_en_registro",
        "hutb_mismo_barrio",
        "license",
        "minimum_nights",
        market,
    )
    return check.withColumn("categoria", cat).withColumn(
        "irregular", F.col("categoria").isin(*IRREGULAR)
    )
