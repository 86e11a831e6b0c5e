"""Batch jobs that write stored tables: loads, published models, history and refresh.

Each job writes under a :class:`~rentwatch.sources.tables.Workspace` folder
and returns what it wrote. Loads replace only the partitions present in their
input, so re-running a job over the same input leaves every stored partition
as it was.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.config import DEFAULT_MARKET, REGISTRY_COLUMNS, Market
from rentwatch.operators import models as M
from rentwatch.operators.history import (
    HISTORY_COLUMNS,
    StaleSnapshotError,
    history_apply,
    history_replay,
)
from rentwatch.operators.quality import (
    check_grain,
    check_not_null,
    check_unique,
    mapping_coverage,
    quality_report,
    source_freshness,
)
from rentwatch.plans.pipeline import STUDY_MODELS, Pipeline
from rentwatch.plans.reports import STUDY
from rentwatch.sources import registry as R
from rentwatch.sources.dwellings import WORKBOOK_COLUMNS, area_features, workbook_dwellings
from rentwatch.sources.history_store import HistoryStore
from rentwatch.sources.listings import latest_snapshot, read_csv_snapshots
from rentwatch.sources.rent import check_cube_contract
from rentwatch.sources.sinks import (
    entries,
    newest_version,
    partition_counts,
    publish,
    read_table,
    replace_files,
    replace_partition,
    replace_partitions,
    version_path,
)
from rentwatch.sources.tables import Workspace, read_reference_csv

FACT_ORDER = ("barrio_id", "snapshot_date", "listing_id")
FEEDS_ORDER = ("listings", "rent", "registry", "dwellings")


class GrainError(ValueError):
    """A table about to be published repeats its declared key."""


class QualityError(RuntimeError):
    """At least one declared assertion failed."""


def verify_grain(model: str, *keys: str) -> Callable[[DataFrame], None]:
    """A check that fails if a key combination repeats."""

    def check(rows: DataFrame) -> None:
        failures = check_grain({model: rows}, [(model, keys)]).first()["failures"]
        if failures:
            raise GrainError(f"{model}: {failures} repeated ({', '.join(keys)}) combinations")

    return check


# --- loads ------------------------------------------------------------------------


def _load(df: DataFrame, path: str, partition_by: list[str], feed: str) -> DataFrame:
    replace_partitions(df, path, partition_by)
    stored = read_table(df.sparkSession, path)
    report = partition_counts(stored.join(df.select(*partition_by).distinct(), partition_by, "left_semi"), partition_by)
    stat = F.col("stat_id") if "stat_id" in partition_by else F.lit(None).cast("string")
    date_col = [c for c in partition_by if c != "stat_id"][0]
    return report.select(
        F.lit(feed).alias("feed"),
        F.col(date_col).alias("snapshot_date"),
        stat.alias("stat_id"),
        "row_count",
    )


def load_listing_table(p: Pipeline, ws: Workspace) -> DataFrame:
    """Stage listings into one partition per scrape, after verifying the grain."""
    # Partitions are replaced in place, so the rows are checked before.
    listings = p.listings.checkpoint(eager=True)
    verify_grain("listing_snapshot_load", "listing_id", "snapshot_date")(listings)
    return _load(listings, ws.path("listing_snapshot_load"), ["snapshot_date"], "listings")


def load_listings(p: Pipeline, ws: Workspace) -> DataFrame:
    """Stage listings, calendar and neighbourhood files; one partition per scrape."""
    a = load_listing_table(p, ws)
    b = _load(p.calendar, ws.path("calendar_snapshot_load"), ["snapshot_date"], "calendar")
    c = _load(
        area_features(p.feeds.area_feature_files),
        ws.path("area_feature_load"),
        ["snapshot_date"],
        "neighbourhoods",
    )
    return a.unionByName(b).unionByName(c)


def load_rent(p: Pipeline, ws: Workspace) -> DataFrame:
    """Flatten valid cubes; one partition per (statistic, extraction day)."""
    publish(check_cube_contract(p.feeds.rent_cubes), ws.path("rent_cube_violations"))
    return _load(p.rent_rows, ws.path("rent_cube_load"), ["stat_id", "snapshot_date"], "rent")


def load_registry(p: Pipeline, ws: Workspace) -> DataFrame:
    """Decode and repair register files; per-file counts kept as a side table."""
    publish(R.ingest_report(p.registry_load[1]), ws.path("registry_ingest_report"))
    return _load(p.registry_rows, ws.path("registry_file_load"), ["snapshot_date"], "registry")


def load_dwellings(p: Pipeline, ws: Workspace) -> DataFrame:
    """Stage dwelling counts; one partition per period."""
    staged = p.staged_dwellings.withColumnRenamed("periodo", "snapshot_date")
    report = _load(staged, ws.path("dwelling_count_load"), ["snapshot_date"], "dwellings")
    return report


def load_landed(spark: SparkSession, landed: str, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Load landed scrape files into a raw table of text columns, one partition per scrape.

    ``landed`` holds a folder of (gzipped) CSV files for each scrape, named after its
    date. Columns that a scrape's files lack are NULL there, and blank cells are ``''``.
    All scrapes are read and written side by side, as a gzipped file keeps only one core busy.
    Each replaces its partition whole, so a load can be repeated; scrapes no longer landed stay.
    """
    scrapes = []
    for name in entries(spark, landed):
        try:
            day = dt.date.fromisoformat(name)
        except ValueError:
            continue
        rows = read_csv_snapshots(spark, [f"{landed}/{name}"])
        have = {c: F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in columns}
        audit = [F.current_timestamp().alias("_loaded_at"), F.lit(day).alias("_snapshot_date")]
        scrapes.append(rows.select(*have.values(), *audit))
    if scrapes:
        replace_partitions(reduce(DataFrame.unionByName, scrapes), path, ["_snapshot_date"])
    return read_table(spark, path).select(*columns, "_snapshot_date", "_loaded_at")


def load_landed_registry(spark: SparkSession, landed: str, ws: Workspace, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Load every register file below the folder ``landed``, at any depth, and return the stored rows.

    A file is known by its path below the folder. Its rows replace those of an earlier
    load, also if its date has changed; files no longer landed keep theirs. Counts per
    file are published in ``registry_ingest_report``.
    """
    files = R.landed_files(spark, landed)
    _, repaired = R.load_registry(files, market)
    table = ws.path("registry_file_load")
    replace_files(R.registry_rows(repaired).checkpoint(eager=True), files.select("path"), table)
    publish(R.ingest_report(repaired), ws.path("registry_ingest_report"))
    return read_table(spark, table).select("path", "snapshot_date", *REGISTRY_COLUMNS)


def load_landed_workbooks(spark: SparkSession, landed: str, path: str) -> DataFrame:
    """Load every workbook of dwelling counts below ``landed`` into a raw table, one partition per period.

    The periods found are replaced whole; those no longer landed stay.
    """
    files = R.landed_files(spark, landed).where(F.col("path").endswith(".xlsx"))
    rows = workbook_dwellings(files).withColumn("_loaded_at", F.current_timestamp())
    replace_partitions(rows, path, ["_snapshot_date"])
    return read_table(spark, path).select(*WORKBOOK_COLUMNS, "file_name", "_snapshot_date", "_loaded_at")


CROSSWALK_SCHEMA = (
    "airbnb_neighbourhood string, barrio_id string, barrio_label string, distrito_id string, "
    "distrito_label string, codi_barri int, nom_barri_oficial string, codi_districte int"
)
CROSSWALK_KEYS = ("airbnb_neighbourhood", "barrio_id", "barrio_label")


def load_crosswalk(spark: SparkSession, csv: str, ws: Workspace) -> DataFrame:
    """Publish the hand-kept neighbourhood crosswalk, and the results of its checks beside it.

    Failed checks are reported in ``crosswalk_checks``; they change no row.
    """
    path = ws.path("area_crosswalk")
    publish(read_reference_csv(spark, csv, CROSSWALK_SCHEMA), path)
    stored = read_table(spark, path)
    tables, name = {"area_crosswalk": stored}, "area_crosswalk"
    unique = check_unique(tables, [(name, c) for c in CROSSWALK_KEYS])
    filled = check_not_null(tables, [(name, c) for c in (*CROSSWALK_KEYS, "distrito_id", "distrito_label")])
    checks = unique.withColumn("rule", F.lit("unique")).unionByName(filled.withColumn("rule", F.lit("not null")))
    publish(checks, ws.path("crosswalk_checks"))
    return stored


_LOADERS = {
    "listings": load_listings,
    "rent": load_rent,
    "registry": load_registry,
    "dwellings": load_dwellings,
}


def ingest(p: Pipeline, ws: Workspace, only: str | None = None) -> DataFrame:
    """Load one named feed, or all four in turn; a failing feed stops the run.

    Returns one row per stored partition written (feed, snapshot_date, stat_id,
    row_count). The reports are small (one row per partition) and are written
    as the run proceeds, so partitions replaced before a failure stay in place.
    """
    feeds = FEEDS_ORDER if only is None else (only,)
    if only is not None and only not in _LOADERS:
        raise ValueError(f"unknown feed {only!r}; expected one of {', '.join(FEEDS_ORDER)}")
    reports = []
    for i, feed in enumerate(feeds):
        path = ws.path(f"_ingest_report/{i:02d}_{feed}")
        publish(_LOADERS[feed](p, ws), path)
        reports.append(read_table(p.spark, path))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# --- published models ----------------------------------------------------------


def publish_facts(p: Pipeline, ws: Workspace) -> DataFrame:
    """Listing facts, partitioned by scrape and sorted for neighbourhood filters."""
    path, check = ws.path("listing_facts"), verify_grain("listing_facts", "listing_id", "snapshot_date")
    publish(p.facts, path, sort_by=FACT_ORDER, partition_by=["snapshot_date"], check=check)
    return read_table(p.spark, path).select(*M.FACT_COLUMNS)


def publish_mart(p: Pipeline, ws: Workspace) -> str:
    """The flagship mart written sorted by (barrio_id, quarter_start); returns its path."""
    keys = ("barrio_id", "quarter_start")
    return publish(p.mart, ws.path("barrio_quarter_mart"), sort_by=keys, check=verify_grain("barrio_quarter_mart", *keys))


MARKET_MART_SCHEMA = (
    "market string, barrio_id string, quarter_start date, "
    "listings_activos bigint, pct_alojamiento_entero double, precio_medio_noche double, "
    "rent_price_monthly double, rent_price_per_m2 double, "
    "var_listings_activos bigint, var_pct_alojamiento_entero double, var_precio_medio_noche double, "
    "var_rent_price_monthly double, var_rent_price_per_m2 double"
)


def load_market_marts(spark: SparkSession, folder: str, markets: Mapping[str, Market], path: str) -> DataFrame:
    """Build the flagship mart of each named market and store it as that market's partition.

    Every market is built on its own by the same models from its own feeds, so equal ids
    in two markets never meet. Its partition is replaced whole; other markets, also those
    stored by earlier runs, stay as they are. Returns the marts of all stored markets.
    """
    check = verify_grain("barrio_quarter_mart", "barrio_id", "quarter_start")
    for name, market in markets.items():
        # Partitions are replaced in place, so the rows are checked before.
        mart = Pipeline(spark, folder, market).mart.checkpoint(eager=True)
        check(mart)
        replace_partition(mart, path, "market", name)
    stored = spark.read.schema(MARKET_MART_SCHEMA).parquet(path)
    return stored.select("market", *[c for c in stored.columns if c != "market"])


def barrio_series(spark: SparkSession, mart_path: str, barrio_id: str) -> DataFrame:
    """One neighbourhood's rows from the stored mart, oldest quarter first.

    The filter is pushed to the Parquet scan; with the mart sorted by
    ``barrio_id`` the row-group statistics skip all other neighbourhoods.
    """
    return (
        read_table(spark, mart_path)
        .where(F.col("barrio_id") == F.lit(barrio_id))
        .orderBy("quarter_start")
    )


def incremental_facts(facts: DataFrame, path: str, full_refresh: bool = False) -> DataFrame:
    """Add only scrapes newer than the stored maximum; explicit full refresh rebuilds.

    ``facts`` are the listing facts built from the current input and ``path``
    the stored fact table. The high-water mark is read from the stored table.
    Late scrapes dated on or before it are not loaded; a warning names them so
    an operator can run a full refresh. The first load and a full refresh write a
    new version of the table at once. Later scrapes are added oldest first, each
    as one partition, so every scrape up to the stored maximum is complete and a
    run stopped midway goes on where it stopped.
    """
    spark = facts.sparkSession
    if full_refresh or newest_version(spark, path) is None:
        publish(facts, path, sort_by=FACT_ORDER, partition_by=["snapshot_date"])
        return read_table(spark, path).select(*M.FACT_COLUMNS)
    late = [r.snapshot_date for r in late_scrapes(facts, path).collect()]
    if late:
        warnings.warn(
            f"scrapes {', '.join(map(str, late))} are not newer than the stored facts and were "
            "not loaded; run with full_refresh=True to take them in",
            stacklevel=2,
        )
    mark = read_table(spark, path).agg(F.max("snapshot_date")).first()[0]
    dates = facts.select("snapshot_date").distinct()
    if mark is not None:
        dates = dates.where(F.col("snapshot_date") > F.lit(mark))
    current = version_path(path, newest_version(spark, path))
    # One row per scrape of the city.
    for row in dates.orderBy("snapshot_date").collect():
        scrape = facts.where(F.col("snapshot_date") == F.lit(row.snapshot_date)).repartitionByRange(*FACT_ORDER)
        replace_partitions(scrape, current, ["snapshot_date"], sort_by=FACT_ORDER)
    return read_table(spark, path).select(*M.FACT_COLUMNS)


def late_scrapes(facts: DataFrame, path: str) -> DataFrame:
    """Scrape dates of ``facts`` missing from the stored table and not newer than its maximum."""
    stored = read_table(facts.sparkSession, path)
    mark = stored.agg(F.max("snapshot_date").alias("_mark"))
    have = stored.select("snapshot_date").distinct()
    return (
        facts.select("snapshot_date").distinct()
        .join(have, "snapshot_date", "left_anti")
        .join(F.broadcast(mark), F.col("snapshot_date") <= F.col("_mark"))
        .select("snapshot_date")
    )


# --- study reports ---------------------------------------------------------------


def publish_study_models(p: Pipeline, ws: Workspace) -> None:
    """Store every model that the study's reports read."""
    publish_facts(p, ws)
    order = {"categories_wide": ["snapshot_date", "listing_id"]}
    for model, table in STUDY_MODELS.items():
        if model != "facts":
            publish(getattr(p, model), ws.path(table), sort_by=order.get(model, ()))


def publish_study_reports(p: Pipeline, ws: Workspace) -> DataFrame:
    """Refresh the study's models, then run each of its reports on them and store it.

    All feeds that the reports need are loaded and all models stored before the first
    report, so the reports agree with one another. Returns the rows of each stored
    report; a rerun replaces them.
    """
    for load in (load_listing_table, load_rent, load_registry, load_dwellings):
        load(p, ws)
    publish_study_models(Pipeline(p.spark, p.folder, p.market).use_stored_staging(ws), ws)
    stored = Pipeline(p.spark, p.folder, p.market).use_stored_models(ws)
    counts = []
    for report in STUDY:
        path = ws.path(f"reports/{report.__name__}")
        publish(report(stored), path)
        counts.append((report.__name__, read_table(p.spark, path).count()))
    return p.spark.createDataFrame(counts, "report string, row_count bigint")


# --- history ------------------------------------------------------------------------


def replay_history(listings: DataFrame, store: HistoryStore) -> DataFrame:
    """Rebuild the whole history from staged listings."""
    store.rebuild(history_replay(listings))
    return store.read(listings.sparkSession).select(*HISTORY_COLUMNS)


def apply_history(listings: DataFrame, store: HistoryStore, at: dt.date | None = None) -> DataFrame:
    """Apply one scrape (default the newest) to the stored history.

    Only open versions are read and written. A scrape older than the newest stored
    ``valid_from`` is refused; rebuilding with :func:`replay_history` is the way to
    take it in. After a failed write the next run starts from the last complete step.
    """
    spark = listings.sparkSession
    if at is None:
        at = listings.agg(F.max("snapshot_date")).first()[0]
    snap = listings.where(F.col("snapshot_date") == F.lit(at).cast("date"))
    if store.current(spark) is None:
        return replay_history(snap, store)
    opened = store.open_versions(spark)
    # A listing's newest version is open, so the newest date is among these.
    newest = opened.agg(F.max("valid_from")).first()[0]
    if newest is not None and at < newest:
        raise StaleSnapshotError(
            f"scrape {at} is older than the stored history ({newest}); run the full history replay"
        )
    store.advance(history_apply(opened, snap, newest))
    return store.read(spark).select(*HISTORY_COLUMNS)


# --- quality and the quarterly run ---------------------------------------------------


def run_quality(p: Pipeline, ws: Workspace, raise_on_failure: bool = True) -> DataFrame:
    """Evaluate every declared assertion, write the report, then fail if any failed."""
    coverage = mapping_coverage(latest_snapshot(p.listings, scrapes=p.scrapes), p.crosswalk)
    report = quality_report(p.spark, p.quality_tables(), coverage)
    path = ws.path("quality_report")
    publish(report, path)
    stored = read_table(p.spark, path)
    if raise_on_failure:
        failed = stored.where(F.col("status") == "fail").count()
        if failed:
            raise QualityError(f"{failed} data assertions failed; see {path}")
    return stored


def store_models(p: Pipeline, ws: Workspace) -> Pipeline:
    """Load all feeds, store every model and the history, and return a pipeline that reads them."""
    ingest(p, ws)
    p = Pipeline(p.spark, p.folder, p.market).use_stored_staging(ws)
    publish_study_models(p, ws)
    publish_mart(p, ws)
    publish(p.located, ws.path("registry_located"))
    publish(p.property_types, ws.path("property_type_dimension"))
    publish(p.price_changes, ws.path("price_changes"))
    replay_history(p.listings, HistoryStore(ws))
    return Pipeline(p.spark, p.folder, p.market).use_stored_staging(ws).use_stored_models(ws)


def quarterly_refresh(p: Pipeline, ws: Workspace, now: dt.datetime, raise_on_failure: bool = True) -> DataFrame:
    """Load all feeds, build every model and the history, then check quality and freshness.

    Returns the freshness table; the quality report is written beside the models.
    """
    stored = store_models(p, ws)
    freshness = source_freshness(
        {name: getattr(p.feeds, name) for name in (
            "listing_snapshots", "calendar_days", "area_feature_files",
            "rent_cubes", "registry_files", "dwelling_counts",
        )},
        now,
    )
    publish(freshness, ws.path("source_freshness"))
    run_quality(stored, ws, raise_on_failure=raise_on_failure)
    return read_table(p.spark, ws.path("source_freshness"))
