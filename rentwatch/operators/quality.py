"""Data-quality assertions: each returns failure counts; zero means pass.

Row-level checks on one table (not-null, accepted values, ranges) are fused
into a single aggregate per table, so a table is scanned once for all of them.
Uniqueness and grain checks are one ``groupBy`` each; relationships are
``left_anti`` joins against the distinct parent keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwatch.config import FRESHNESS_LIMITS, LICENSE_TYPES, ROOM_TYPES
from rentwatch.functions import day_bit, day_block
from rentwatch.operators.joins import broadcast_if_small

# Columns declared never NULL, per model.
NOT_NULL = (
    ("listing_snapshot_load", "listing_id"),
    ("listing_snapshot_load", "neighbourhood"),
    ("calendar_snapshot_load", "listing_id"),
    ("calendar_snapshot_load", "calendar_date"),
    ("staged_rent", "metric_name"),
    ("staged_rent", "period_id"),
    ("staged_rent", "territory_id"),
    ("staged_registry", "expediente"),
    ("dwelling_count_load", "distrito_ine"),
    ("registry_located", "expediente"),
    ("registry_located", "barrio_id"),
    ("geography_dimension", "barrio_id"),
    ("property_type_dimension", "property_type_id"),
    ("date_dimension", "date_day"),
    ("rent_quarter", "barrio_id"),
    ("listing_facts", "listing_id"),
    ("price_changes", "listing_id"),
    ("price_changes", "changed_at"),
    ("barrio_quarter_mart", "barrio_id"),
    ("registry_licences", "hutb_num"),
    ("registry_licences", "barrio_id"),
    ("listing_licence_check", "listing_id"),
    ("registry_barrio", "barrio_id"),
    ("district_dwellings", "distrito_id"),
    ("rent_district_quarter", "distrito_id"),
    ("area_crosswalk", "airbnb_neighbourhood"),
    ("area_crosswalk", "barrio_id"),
    ("area_crosswalk", "barrio_label"),
    ("area_crosswalk", "distrito_id"),
    ("area_crosswalk", "distrito_label"),
    ("listing_history_replay", "listing_id"),
    ("listing_history_replay", "scd_id"),
)

# Columns declared unique.
UNIQUE = (
    ("geography_dimension", "barrio_id"),
    ("property_type_dimension", "property_type_id"),
    ("date_dimension", "date_day"),
    ("area_crosswalk", "airbnb_neighbourhood"),
    ("area_crosswalk", "barrio_id"),
    ("area_crosswalk", "barrio_label"),
    ("listing_history_replay", "scd_id"),
)

# Declared grains.
GRAIN = (
    ("listing_snapshot_load", ("listing_id", "snapshot_date")),
    ("calendar_snapshot_load", ("listing_id", "calendar_date", "snapshot_date")),
    ("staged_rent", ("stat_id", "period_id", "territory_id")),
    ("dwelling_count_load", ("distrito_ine", "periodo")),
    ("rent_quarter", ("barrio_id", "quarter_start")),
    ("listing_facts", ("listing_id", "snapshot_date")),
    ("price_changes", ("listing_id", "changed_at")),
    ("barrio_quarter_mart", ("barrio_id", "quarter_start")),
    ("registry_licences", ("snapshot_date", "hutb_num")),
    ("listing_licence_check", ("listing_id", "snapshot_date")),
    ("registry_barrio", ("barrio_id", "snapshot_date")),
    ("district_dwellings", ("distrito_id", "periodo")),
    ("rent_district_quarter", ("distrito_id", "quarter_start")),
)

ACCEPTED = (
    ("listing_snapshot_load", "room_type", ROOM_TYPES),
    ("staged_rent", "metric_name", ("rent_price_monthly", "rent_price_per_m2")),
    ("listing_licence_check", "license_type", LICENSE_TYPES),
)

RANGES = (
    ("staged_registry", "longitude", 2.0, 2.3),
    ("staged_registry", "latitude", 41.3, 41.5),
    ("registry_licences", "hutb_num", 1, None),
)

RELATIONSHIPS = (
    ("listing_snapshot_load", "neighbourhood", "area_crosswalk", "airbnb_neighbourhood"),
    ("rent_quarter", "barrio_id", "geography_dimension", "barrio_id"),
    ("listing_facts", "barrio_id", "geography_dimension", "barrio_id"),
    ("listing_facts", "property_type_id", "property_type_dimension", "property_type_id"),
    ("registry_licences", "barrio_id", "geography_dimension", "barrio_id"),
    ("registry_barrio", "barrio_id", "geography_dimension", "barrio_id"),
    ("rent_district_quarter", "distrito_id", "area_crosswalk", "distrito_id"),
)

# Not-null checks that only warn: register rows may lack a neighbourhood.
WARN_ONLY = {
    ("not_null", "registry_located", "barrio_id"),
    ("not_null", "registry_licences", "barrio_id"),
}


def _result(model: str, columns, failures) -> DataFrame:
    """Helper turning a one-row failure aggregate into a result row."""
    return failures.select(
        F.lit(model).alias("model"),
        F.array(*[F.lit(c) for c in columns]).alias("columns"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def _row_checks(
    tables: Mapping[str, DataFrame], checks: dict[str, list[tuple[tuple[str, ...], F.Column]]]
) -> list[DataFrame]:
    """One fused aggregate per table; ``checks`` maps model -> [(columns, failing-row predicate)]."""
    out = []
    for model, items in checks.items():
        agg = tables[model].agg(
            *[F.count_if(pred).alias(f"_f{i}") for i, (_, pred) in enumerate(items)]
        )
        rows = agg.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.array(*[F.lit(c) for c in cols]).alias("columns"),
                            F.col(f"_f{i}").cast("bigint").alias("failures"),
                        )
                        for i, (cols, _) in enumerate(items)
                    ]
                )
            ).alias("_r")
        ).select(F.lit(model).alias("model"), "_r.columns", "_r.failures")
        out.append(rows)
    return out


def _group(pairs) -> dict[str, list]:
    grouped: dict[str, list] = {}
    for model, *rest in pairs:
        grouped.setdefault(model, []).append(rest)
    return grouped


def check_not_null(tables: Mapping[str, DataFrame], declared=NOT_NULL) -> DataFrame:
    """NULL rows per declared column (``''`` is not NULL)."""
    checks = {
        m: [((c,), F.col(c).isNull()) for (c,) in cols] for m, cols in _group(declared).items()
    }
    return reduce(DataFrame.unionByName, _row_checks(tables, checks))


def check_accepted_values(tables: Mapping[str, DataFrame], declared=ACCEPTED) -> DataFrame:
    """Non-NULL values outside the accepted list (exact comparison)."""
    checks = {
        m: [((c,), F.col(c).isNotNull() & ~F.col(c).isin(*vals)) for c, vals in items]
        for m, items in _group(declared).items()
    }
    return reduce(DataFrame.unionByName, _row_checks(tables, checks))


def check_range(tables: Mapping[str, DataFrame], declared=RANGES) -> DataFrame:
    """Non-NULL values outside inclusive bounds; a missing bound is open."""

    def outside(c, lo, hi):
        pred = F.lit(False)
        if lo is not None:
            pred = pred | (F.col(c) < lo)
        if hi is not None:
            pred = pred | (F.col(c) > hi)
        return F.col(c).isNotNull() & pred

    checks = {
        m: [((c,), outside(c, lo, hi)) for c, lo, hi in items]
        for m, items in _group(declared).items()
    }
    return reduce(DataFrame.unionByName, _row_checks(tables, checks))


def _repeats(df: DataFrame, cols, skip_nulls: bool) -> DataFrame:
    rows = df.select(*cols)
    if skip_nulls:
        rows = rows.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    return (
        rows.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("failures"))
    )


def _repeated_days(df: DataFrame, cols, day: str) -> DataFrame:
    """The same for a table with a row per day, whose keys are too many to shuffle one by one.

    They repeat only where a block of days has more rows than days; only there are they counted.
    """
    others = [c for c in cols if c != day]
    crowded = (
        df.groupBy(*others, day_block(day).alias(day))
        .agg(F.count("*").alias("_n"), F.bit_or(day_bit(day)).alias("_days"))
        .where(F.col("_n") > F.bit_count("_days"))
        .select(*[F.col(c).alias(f"_{c}") for c in cols])
        .checkpoint(eager=True)
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in others] + [day_block(day).eqNullSafe(F.col(f"_{day}"))]
    return _repeats(df.select(*cols).join(broadcast_if_small(crowded), same, "left_semi"), cols, False)


def check_unique(tables: Mapping[str, DataFrame], declared=UNIQUE) -> DataFrame:
    """Distinct non-NULL values that occur in more than one row."""
    parts = [_result(m, [c], _repeats(tables[m], [c], True)) for m, c in declared]
    return reduce(DataFrame.unionByName, parts)


def check_grain(tables: Mapping[str, DataFrame], declared=GRAIN) -> DataFrame:
    """Distinct key combinations (NULL a value like any other) occurring more than once."""
    parts = []
    for m, cols in declared:
        daily = "calendar_date" in cols
        found = _repeated_days(tables[m], cols, "calendar_date") if daily else _repeats(tables[m], cols, False)
        parts.append(_result(m, cols, found))
    return reduce(DataFrame.unionByName, parts)


def check_relationships(tables: Mapping[str, DataFrame], declared=RELATIONSHIPS) -> DataFrame:
    """Non-NULL child values with no equal parent value."""
    parts = []
    for child, col, parent, field in declared:
        keys = tables[parent].select(F.col(field).alias("_k")).distinct()
        orphans = (
            tables[child]
            .where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("_k"), "left_anti")
            .agg(F.count(F.lit(1)).alias("failures"))
        )
        parts.append(_result(child, [col], orphans))
    return reduce(DataFrame.unionByName, parts)


def mapping_coverage(latest: DataFrame, crosswalk: DataFrame, max_share: float = 0.01) -> DataFrame:
    """One row when more than ``max_share`` of the newest scrape names an unknown neighbourhood."""
    names = crosswalk.select(F.col("airbnb_neighbourhood").alias("_nb")).distinct()
    marked = latest.join(broadcast_if_small(names), F.col("neighbourhood") == F.col("_nb"), "left")
    stats = marked.agg(
        F.count_if(F.col("neighbourhood").isNotNull() & F.col("_nb").isNull()).alias("unmapped"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("share", F.try_divide(F.col("unmapped").cast("double"), F.col("total")))
    return stats.where(F.col("share") > max_share)


def source_freshness(feeds: Mapping[str, DataFrame], now: dt.datetime) -> DataFrame:
    """Age in days of each raw feed's newest load against its warn and error limits."""
    parts = []
    for name, (warn, error) in FRESHNESS_LIMITS.items():
        col = "modification_time" if name == "registry_files" else "_loaded_at"
        # Load times are wall-clock UTC without a zone; comparing them as
        # zone-less timestamps keeps the age independent of the session zone.
        newest = feeds[name].agg(F.max(F.col(col).cast("timestamp_ntz")).alias("newest_loaded_at"))
        now_ntz = F.lit(now.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
        age = F.timestamp_diff("MICROSECOND", F.col("newest_loaded_at"), now_ntz) / 86_400_000_000.0
        parts.append(
            newest.select(
                F.lit(name).alias("source"),
                "newest_loaded_at",
                age.alias("age_days"),
            ).withColumn(
                "status",
                F.when(F.col("age_days") > error, "error")
                .when(F.col("age_days") > warn, "warn")
                .otherwise("pass"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def quality_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    coverage: DataFrame,
) -> DataFrame:
    """All declared assertions in one table with pass, warn or fail status."""
    kinds: list[tuple[str, Callable[[Mapping[str, DataFrame]], DataFrame]]] = [
        ("not_null", check_not_null),
        ("unique", check_unique),
        ("grain", check_grain),
        ("accepted_values", check_accepted_values),
        ("range", check_range),
        ("relationship", check_relationships),
    ]
    parts = [fn(tables).withColumn("check", F.lit(kind)) for kind, fn in kinds]
    parts.append(
        coverage.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit("listing_snapshot_load").alias("model"),
            F.array(F.lit("neighbourhood")).alias("columns"),
            F.col("failures").cast("bigint").alias("failures"),
            F.lit("mapping_coverage").alias("check"),
        )
    )
    report = reduce(DataFrame.unionByName, parts)
    warn_only = reduce(
        lambda a, b: a | b,
        [
            (F.col("check") == k) & (F.col("model") == m) & (F.element_at("columns", 1) == c)
            for k, m, c in WARN_ONLY
        ],
    )
    status = (
        F.when(F.col("failures") == 0, "pass").when(warn_only, "warn").otherwise("fail")
    )
    return report.select("model", "check", "columns", "failures", status.alias("status"))


def raw_load_audit(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Size, loads and repeated rows of every partition of the raw tables, to find overlapping or wrong loads.

    ``filas_repetidas`` counts rows that an earlier load of the partition brought already,
    equal in all columns but the time of the load and the file's name. Rows that repeat
    within one load do not count, so only partitions loaded more than once have their
    rows compared. ``cambio_pct`` compares with the partition before.
    """
    partition = ["source", "snapshot_date", "stat_id"]

    def keys(source: str, raw: DataFrame) -> list[Column]:
        stat = F.col("stat_id") if "stat_id" in raw.columns else F.lit(None).cast("string")
        return [F.lit(source).alias("source"), F.col("_snapshot_date").alias("snapshot_date"), stat.alias("stat_id")]

    # One row per load of a partition, read twice below.
    loads = (
        reduce(DataFrame.unionByName, [raw.select(*keys(source, raw), "_loaded_at") for source, raw in feeds.items()])
        .groupBy(*partition, "_loaded_at")
        .agg(F.count("*").alias("filas"))
        .checkpoint(eager=True)
    )
    several = broadcast_if_small(
        loads.groupBy(*partition).agg(F.count("_loaded_at").alias("_n")).where("_n > 1").toDF("_source", "_day", "_stat", "_n")
    )
    parts = []
    for source, raw in feeds.items():
        cells = [F.coalesce(F.col(c).cast("string"), F.lit("\x02")) for c in raw.columns if c not in ("_loaded_at", "file_name")]
        _, day, stat = keys(source, raw)
        same = day.eqNullSafe(F.col("_day")) & stat.eqNullSafe(F.col("_stat"))
        parts.append(raw.join(several.where(F.col("_source") == source), same, "left_semi").select(
            *keys(source, raw), F.unhex(F.md5(F.concat_ws("\x01", *cells))).alias("_row"), "_loaded_at"
        ))
    # Rows of a partition are counted by content and load first, so that no partition meets in one task.
    by_load = reduce(DataFrame.unionByName, parts).groupBy(*partition, "_row", "_loaded_at").agg(F.count("*").alias("n"))
    repeated = by_load.groupBy(*partition, "_row").agg((F.sum("n") - F.min_by("n", "_loaded_at")).alias("filas_repetidas"))
    found = loads.withColumn("filas_repetidas", F.lit(0).cast("bigint")).unionByName(repeated.drop("_row"), allowMissingColumns=True)
    found = found.groupBy(*partition).agg(
        F.sum("filas").alias("filas"), F.count("_loaded_at").alias("cargas"), F.sum("filas_repetidas").alias("filas_repetidas")
    )
    before = F.lag("filas").over(Window.partitionBy("source", "stat_id").orderBy("snapshot_date"))
    return found.withColumn("cambio_pct", 100 * (F.col("filas") / before - 1))
