"""Named reports: one function per report, each taking (spark, feeds folder).

Each function builds the models it needs from the raw feeds in ``folder`` and
returns a DataFrame with the report's columns. Reports that are defined over
stored tables (loads, published models, history, incremental runs) write them
first, into a fresh run folder under the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rentwatch.operators import analytics as A
from rentwatch.operators import geo as G
from rentwatch.operators import licences as L
from rentwatch.operators import quality as Q
from rentwatch.operators import history as H
from rentwatch.operators import study as ST
from rentwatch.operators.history import HISTORY_COLUMNS
from rentwatch.plans import jobs as J
from rentwatch.plans import reports as RP
from rentwatch.plans.pipeline import Pipeline
from rentwatch.sources import registry as R
from rentwatch.sources import rent as RC
from rentwatch.sources.dwellings import area_features
from rentwatch.sources.listings import LISTING_COLUMNS, latest_snapshot
from rentwatch.sources.sinks import read_table
from rentwatch.sources.tables import Workspace

# Time the freshness report is evaluated at when none is given: the day after
# the last scheduled quarterly run the feeds belong to.
FRESHNESS_NOW = dt.datetime(2026, 7, 1)


def _p(spark: SparkSession, folder: str) -> Pipeline:
    return Pipeline(spark, folder)


# --- loads -----------------------------------------------------------------------


def listing_snapshot_load(spark, folder):
    p, ws = _p(spark, folder), Workspace.fresh(spark)
    J.load_listing_table(p, ws)
    return read_table(spark, ws.path("listing_snapshot_load")).select(*LISTING_COLUMNS)


def calendar_snapshot_load(spark, folder):
    p, ws = _p(spark, folder), Workspace.fresh(spark)
    J._load(p.calendar, ws.path("calendar_snapshot_load"), ["snapshot_date"], "calendar")
    return read_table(spark, ws.path("calendar_snapshot_load")).select(*p.calendar.columns)


def rent_cube_load(spark, folder):
    p, ws = _p(spark, folder), Workspace.fresh(spark)
    J.load_rent(p, ws)
    return read_table(spark, ws.path("rent_cube_load")).select(*p.rent_rows.columns)


def rent_cube_contract_violations(spark, folder):
    return RC.check_cube_contract(_p(spark, folder).feeds.rent_cubes)


def rent_dimension_index(spark, folder):
    return RC.dimension_index(_p(spark, folder).feeds.rent_cubes)


def registry_file_catalogue(spark, folder):
    cat, _ = _p(spark, folder).registry_load
    return cat.drop("glued")


def registry_file_load(spark, folder):
    p, ws = _p(spark, folder), Workspace.fresh(spark)
    J.load_registry(p, ws)
    return read_table(spark, ws.path("registry_file_load")).select(*p.registry_rows.columns)


def registry_ingest_report(spark, folder):
    return R.ingest_report(_p(spark, folder).registry_load[1])


def dwelling_count_load(spark, folder):
    p, ws = _p(spark, folder), Workspace.fresh(spark)
    J.load_dwellings(p, ws)
    return (
        read_table(spark, ws.path("dwelling_count_load"))
        .withColumnRenamed("snapshot_date", "periodo")
        .select(*p.staged_dwellings.columns)
    )


def area_feature_load(spark, folder):
    p, ws = _p(spark, folder), Workspace.fresh(spark)
    feats = area_features(p.feeds.area_feature_files)
    J._load(feats, ws.path("area_feature_load"), ["snapshot_date"], "neighbourhoods")
    return read_table(spark, ws.path("area_feature_load")).select(*feats.columns)


def ingest_entry(spark, folder, only: str | None = None):
    return J.ingest(_p(spark, folder), Workspace.fresh(spark), only)


# --- staging and dimensions --------------------------------------------------------


def latest_listing_snapshot(spark, folder, at=None):
    p = _p(spark, folder)
    return latest_snapshot(p.listings, at=at, scrapes=p.scrapes).select(
        "listing_id", "snapshot_date", "host_id", "neighbourhood", "room_type", "price",
        "minimum_nights", "license",
    )


def staged_rent(spark, folder):
    return _p(spark, folder).staged_rent


def staged_registry(spark, folder):
    return _p(spark, folder).staged_registry


def geography_dimension(spark, folder):
    p = _p(spark, folder)
    for model, col in (("area_crosswalk", "barrio_id"), ("area_crosswalk", "airbnb_neighbourhood")):
        bad = Q.check_unique({model: p.crosswalk}, [(model, col)]).first()["failures"]
        nulls = p.crosswalk.where(F.col(col).isNull()).limit(1).count()
        if bad or nulls:
            raise J.GrainError(f"crosswalk {col} must be unique and never null")
    return p.geography


def property_type_dimension(spark, folder):
    return _p(spark, folder).property_types


def licence_type_classes(spark, folder):
    return _p(spark, folder).licence_classes


def licence_short_text(spark, folder):
    return _p(spark, folder).short_licences()


# --- facts and mart ----------------------------------------------------------------------


def listing_facts(spark, folder):
    return J.publish_facts(_p(spark, folder), Workspace.fresh(spark))


def listing_facts_incremental(spark, folder, full_refresh: bool = False):
    """Runs the incremental load twice over the same input: the second run is a no-op."""
    p, ws = _p(spark, folder), Workspace.fresh(spark)
    path = ws.path("listing_facts")
    J.incremental_facts(p.facts, path, full_refresh=full_refresh)
    return J.incremental_facts(p.facts, path, full_refresh=False)


def listing_kpis(spark, folder):
    return _p(spark, folder).listing_kpis


def rent_quarter(spark, folder):
    return _p(spark, folder).rent_quarter


def rent_district_quarter(spark, folder):
    return _p(spark, folder).rent_district_quarter


def barrio_quarter_spine(spark, folder):
    return _p(spark, folder).spine


def barrio_quarter_mart(spark, folder):
    p, ws = _p(spark, folder), Workspace.fresh(spark)
    return read_table(spark, J.publish_mart(p, ws)).select(*p.mart.columns)


def barrio_series_lookup(spark, folder, barrio_id: str | None = None):
    """Publishes the mart once, then answers one neighbourhood from the stored table.

    Without ``barrio_id`` the crosswalk's first neighbourhood is looked up.
    """
    p, ws = _p(spark, folder), Workspace.fresh(spark)
    path = J.publish_mart(p, ws)
    if barrio_id is None:
        barrio_id = p.crosswalk.agg(F.min("barrio_id")).first()[0]
    return J.barrio_series(spark, path, barrio_id)


# --- register -----------------------------------------------------------------------------


def registry_name_match(spark, folder):
    return _p(spark, folder).name_match


def registry_located(spark, folder):
    return _p(spark, folder).located


def registry_licences(spark, folder):
    return _p(spark, folder).licences


def registry_barrio(spark, folder):
    return _p(spark, folder).registry_barrio


def registry_as_of(spark, folder):
    return _p(spark, folder).as_of


def registry_trend(spark, folder):
    return RP.registry_trend(_p(spark, folder))


def district_dwellings(spark, folder):
    return _p(spark, folder).district_dwellings


# --- licences and compliance ----------------------------------------------------------------


def licence_usage(spark, folder):
    return _p(spark, folder).licence_usage


def listing_licence_check(spark, folder):
    p, ws = _p(spark, folder), Workspace.fresh(spark)
    path = ws.path("listing_licence_check")
    J.publish(p.licence_check, path, sort_by=["snapshot_date", "listing_id"])
    return read_table(spark, path).select(*L.CHECK_COLUMNS)


def compliance_categories(spark, folder):
    return _p(spark, folder).categories


def category_mix(spark, folder):
    return RP.category_mix(_p(spark, folder))


def category_transitions(spark, folder):
    return RP.category_transitions(_p(spark, folder))


def unregistered_licence_summary(spark, folder):
    return A.unregistered_licence_summary(_p(spark, folder).licence_check)


def shared_licence_patterns(spark, folder):
    return RP.shared_licence_patterns(_p(spark, folder))


# --- supply -----------------------------------------------------------------------------------


def supply_summary(spark, folder):
    return RP.supply_summary(_p(spark, folder))


def approx_supply_summary(spark, folder):
    return A.approx_supply_summary(_p(spark, folder).facts)


def host_concentration(spark, folder):
    return RP.host_concentration(_p(spark, folder))


def listing_churn(spark, folder):
    return RP.listing_churn(_p(spark, folder))


# --- scorecards and series --------------------------------------------------------------------


def barrio_scorecard(spark, folder):
    return RP.barrio_scorecard(_p(spark, folder))


def scorecard_rank_correlation(spark, folder):
    return RP.scorecard_rank_correlation(_p(spark, folder))


def district_scorecard(spark, folder):
    return RP.district_scorecard(_p(spark, folder))


def rent_growth_before_after(spark, folder):
    return RP.rent_growth_before_after(_p(spark, folder))


def top_rent_barrios(spark, folder):
    return RP.top_rent_barrios(_p(spark, folder))


def top_seasonal_barrios(spark, folder):
    return RP.top_seasonal_barrios(_p(spark, folder))


def macro_series(spark, folder):
    return RP.macro_series(_p(spark, folder))


def rebased_series(spark, folder):
    return RP.rebased_series(_p(spark, folder))


def series_endpoints(spark, folder):
    return RP.series_endpoints(_p(spark, folder))


def rent_quantile_classes(spark, folder):
    return _p(spark, folder).quantile_classes


# --- map layers ------------------------------------------------------------------------------


def area_geojson(spark, folder):
    return _p(spark, folder).areas


def choropleth_features(spark, folder):
    p, ws = _p(spark, folder), Workspace.fresh(spark)
    feats = RP.choropleth_features(p)
    G.write_area_collections(feats, "tipus", ws.path("choropleth"))
    return feats


def listing_detail(spark, folder):
    return RP.listing_detail(_p(spark, folder))


def listing_point_features(spark, folder, link_base: str = "https://www.airbnb.com/rooms/"):
    """Writes one newline-delimited GeoJSON folder per category and returns the features."""
    p, ws = _p(spark, folder), Workspace.fresh(spark)
    feats = G.listing_point_features(RP.listing_detail(p), link_base)
    G.write_feature_sequence(feats, "layer", ws.path("listing_points"))
    return feats


# --- history ------------------------------------------------------------------------------------


def price_changes(spark, folder):
    return _p(spark, folder).price_changes


def price_change_counts(spark, folder):
    return H.price_change_counts(_p(spark, folder).price_changes)


def listing_history_replay(spark, folder):
    p, ws = _p(spark, folder), Workspace.fresh(spark)
    return J.replay_history(p.listings, J.HistoryStore(ws))


def listing_history_apply(spark, folder):
    """Replays every scrape but the newest, then applies the newest one."""
    p, ws = _p(spark, folder), Workspace.fresh(spark)
    store = J.HistoryStore(ws)
    newest = p.listings.agg(F.max("snapshot_date")).first()[0]
    J.replay_history(p.listings.where(F.col("snapshot_date") < F.lit(newest)), store)
    return J.apply_history(p.listings, store, newest).select(*HISTORY_COLUMNS)


# --- quality --------------------------------------------------------------------------------------


def check_not_null_declared(spark, folder):
    return Q.check_not_null(_p(spark, folder).quality_tables())


def check_unique_declared(spark, folder):
    return Q.check_unique(_p(spark, folder).quality_tables())


def check_grain_declared(spark, folder):
    return Q.check_grain(_p(spark, folder).quality_tables())


def check_accepted_values_declared(spark, folder):
    return Q.check_accepted_values(_p(spark, folder).quality_tables())


def check_range_declared(spark, folder):
    return Q.check_range(_p(spark, folder).quality_tables())


def check_relationships_declared(spark, folder):
    return Q.check_relationships(_p(spark, folder).quality_tables())


def source_freshness(spark, folder, now: dt.datetime = FRESHNESS_NOW):
    p = _p(spark, folder)
    feeds = {
        name: getattr(p.feeds, name)
        for name in ("listing_snapshots", "calendar_days", "area_feature_files",
                     "rent_cubes", "registry_files", "dwelling_counts")
    }
    return Q.source_freshness(feeds, now)


def mapping_coverage(spark, folder):
    p = _p(spark, folder)
    return Q.mapping_coverage(latest_snapshot(p.listings, scrapes=p.scrapes), p.crosswalk)


def raw_load_audit(spark, folder):
    feeds = _p(spark, folder).feeds
    dated = ("listing_snapshots", "calendar_days", "area_feature_files", "rent_cubes", "dwelling_counts")
    return Q.raw_load_audit({name: getattr(feeds, name) for name in dated})


def quality_report(spark, folder):
    """Stores every table that the assertions name and writes the report on them.

    Failures are reported in it rather than raised here.
    """
    ws = Workspace.fresh(spark)
    return J.run_quality(J.store_models(_p(spark, folder), ws), ws, raise_on_failure=False)


def quarterly_refresh(spark, folder, now: dt.datetime = FRESHNESS_NOW):
    return J.quarterly_refresh(_p(spark, folder), Workspace.fresh(spark), now, raise_on_failure=False)


# --- streams --------------------------------------------------------------------------------------


def _feed_glob(folder: str, name: str) -> str:
    """Glob of a feed's landed Parquet files; later files named ``NAME*.parquet`` join the stream."""
    import os

    return os.path.join(folder, f"{name}*.parquet")


def listing_fact_stream(spark, folder):
    """Runs the fact upsert stream over every listing row available, then returns the table."""
    from rentwatch.streaming.listing_facts import (
        STREAM_FACT_COLUMNS,
        listing_stream,
        start_listing_fact_stream,
    )

    p, ws = _p(spark, folder), Workspace.fresh(spark)
    query = start_listing_fact_stream(
        listing_stream(spark, _feed_glob(folder, "listing_snapshots")),
        p.crosswalk,
        ws.path("stream_listing_facts"),
        ws.path("stream_listing_quarantine"),
        ws.path("_checkpoints/listing_facts"),
    )
    query.awaitTermination()
    return read_table(spark, ws.path("stream_listing_facts")).select(*STREAM_FACT_COLUMNS)


def price_change_stream(spark, folder):
    """Runs the price-change stream over every listing row available, then returns the changes."""
    from rentwatch.streaming.listing_facts import listing_stream, read_changes, start_price_change_stream

    ws = Workspace.fresh(spark)
    query = start_price_change_stream(
        listing_stream(spark, _feed_glob(folder, "listing_snapshots")),
        ws.path("stream_price_state"),
        ws.path("stream_price_changes"),
        ws.path("_checkpoints/price_changes"),
    )
    query.awaitTermination()
    return read_changes(spark, ws.path("stream_price_changes"))


def registry_file_stream(spark, folder):
    """Runs the register file stream over every landed file available, then returns the rows."""
    from rentwatch.streaming.registry_files import file_table_stream, start_registry_file_stream

    ws = Workspace.fresh(spark)
    query = start_registry_file_stream(
        file_table_stream(spark, _feed_glob(folder, "registry_files")),
        ws.path("stream_registry_rows"),
        ws.path("stream_registry_report"),
        ws.path("_checkpoints/registry_files"),
    )
    query.awaitTermination()
    return read_table(spark, ws.path("stream_registry_rows")).select(
        "path", "snapshot_date", *R.REGISTRY_COLUMNS
    )


def listing_availability(spark, folder):
    """Share of calendar days open for booking per neighbourhood and scrape (30/90/365 days)."""
    p = _p(spark, folder)
    return A.listing_availability(p.calendar, p.facts)


# --- study questions ------------------------------------------------------------------------------


def rent_cube_violations_history(spark, folder):
    return RC.violations_by_load_day(_p(spark, folder).feeds.rent_cubes)


def registry_growth_by_case_year(spark, folder):
    return ST.registry_growth_by_case_year(_p(spark, folder).staged_registry)


def calendar_night_changes(spark, folder):
    p = _p(spark, folder)
    return ST.calendar_night_changes(p.calendar, p.facts)


def rent_pressure_by_barrio(spark, folder):
    p = _p(spark, folder)
    return ST.rent_pressure_by_barrio(p.rent_quarter, p.registry_barrio)


def inspection_list(spark, folder):
    p = _p(spark, folder)
    return ST.inspection_list(p.categories_wide, p.licences, p.scrapes, p.market)


def seasonal_let_watch(spark, folder):
    return ST.seasonal_let_watch(_p(spark, folder).categories_wide)


def entire_home_density(spark, folder):
    p = _p(spark, folder)
    return ST.entire_home_density(p.facts_wide, p.crosswalk, p.feeds.area_shapes, p.rent_quarter, p.market)


def neighbourhood_by_position(spark, folder):
    p = _p(spark, folder)
    return ST.neighbourhood_by_position(p.facts, p.licences, p.crosswalk, p.feeds.area_shapes)


def study_reports_publish(spark, folder):
    """Runs the whole study on the models of one refresh; the rows of each report it stored."""
    return J.publish_study_reports(_p(spark, folder), Workspace.fresh(spark))
