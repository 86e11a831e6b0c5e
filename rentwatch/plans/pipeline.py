"""The model graph as lazily built DataFrames over one folder of raw feeds.

``Pipeline`` wires sources and operators together. Every attribute is a lazy
DataFrame built once per pipeline object, so a report that needs several
models shares their plans; nothing runs until an action or a write.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.config import DEFAULT_MARKET, Market
from rentwatch.operators import analytics as A
from rentwatch.operators import geo as G
from rentwatch.operators import licences as L
from rentwatch.operators import models as M
from rentwatch.operators import registry_models as RM
from rentwatch.operators.history import history_replay, price_changes
from rentwatch.sources import dwellings as D
from rentwatch.sources import listings as S
from rentwatch.sources import registry as R
from rentwatch.sources import rent as RC
from rentwatch.sources.history_store import HistoryStore
from rentwatch.sources.sinks import is_stored, read_table
from rentwatch.sources.tables import Feeds, checkpoint_root

# The pipeline's attributes that a load or a refresh stores, and their tables.
_STAGED = {
    "listings": "listing_snapshot_load",
    "calendar": "calendar_snapshot_load",
    "rent_rows": "rent_cube_load",
    "registry_rows": "registry_file_load",
    "staged_dwellings": "dwelling_count_load",
}
STUDY_MODELS = {
    "crosswalk": "area_crosswalk",
    "geography": "geography_dimension",
    "facts": "listing_facts",
    "licences": "registry_licences",
    "registry_barrio": "registry_barrio",
    "categories_wide": "listing_licence_check",
    "rent_quarter": "rent_quarter",
    "rent_district_quarter": "rent_district_quarter",
    "district_dwellings": "district_dwellings",
    "areas": "area_geojson",
}
STORED_MODELS = STUDY_MODELS | {
    "mart": "barrio_quarter_mart",
    "located": "registry_located",
    "property_types": "property_type_dimension",
    "price_changes": "price_changes",
}


class Pipeline:
    """All models of one market, built from the raw feeds in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, market: Market = DEFAULT_MARKET):
        self.spark = spark
        self.folder = folder
        self.market = market
        self.feeds = Feeds(spark, folder, market.feeds)
        self.stored_listings = False
        # Shared results are checkpointed; make sure the session names a folder.
        checkpoint_root(spark)

    def use_stored_staging(self, root) -> "Pipeline":
        """Read staged feeds from tables a load already wrote, instead of re-parsing raw feeds.

        ``root`` is a workspace holding ``listing_snapshot_load``,
        ``calendar_snapshot_load``, ``rent_cube_load``, ``registry_file_load``
        and ``dwelling_count_load``. Every model built afterwards starts from
        those columnar tables, so each raw feed is parsed once per run. A feed
        without its table is still staged from its raw rows.
        """
        self._read_stored(root, _STAGED)
        if "staged_dwellings" in self.__dict__:
            self.__dict__["staged_dwellings"] = self.staged_dwellings.withColumnRenamed("snapshot_date", "periodo")
        if "listings" in self.__dict__:
            self.__dict__["listings"] = self.listings.select(*S.LISTING_COLUMNS)
            self.__dict__["scrapes"] = self.listings.select("snapshot_date")
            self.stored_listings = True
        return self

    def use_stored_models(self, root) -> "Pipeline":
        """Read the models that a refresh stored in the workspace ``root``, instead of building them.

        Reports and checks then start from published tables. A model without its
        table is still built.
        """
        self._read_stored(root, STORED_MODELS)
        if (history := HistoryStore(root).read(self.spark)) is not None:
            self.__dict__["history"] = history
        if "facts" in self.__dict__:
            self.__dict__["scrapes"] = self.facts.select("snapshot_date")
        if "categories_wide" in self.__dict__:
            self.__dict__["check_wide"] = self.categories_wide.drop("categoria", "irregular")
        return self

    def _read_stored(self, root, tables: Mapping[str, str]) -> None:
        for attribute, table in tables.items():
            if is_stored(self.spark, root.path(table)):
                self.__dict__[attribute] = read_table(self.spark, root.path(table))

    # --- staging ---------------------------------------------------------------

    @cached_property
    def crosswalk(self) -> DataFrame:
        return self.feeds.area_crosswalk

    @cached_property
    def listings(self) -> DataFrame:
        return S.stage_listings(self.feeds.listing_snapshots)

    @cached_property
    def scrapes(self) -> DataFrame:
        """The scrape date of every listing row, read without staging the listings."""
        return self.feeds.listing_snapshots.select(F.col("_snapshot_date").alias("snapshot_date"))

    @cached_property
    def calendar(self) -> DataFrame:
        return S.stage_calendar(self.feeds.calendar_days)

    @cached_property
    def rent_rows(self) -> DataFrame:
        return RC.flatten_cubes(self.feeds.rent_cubes)

    @cached_property
    def staged_rent(self) -> DataFrame:
        return RC.stage_rent(self.rent_rows, self.market)

    @cached_property
    def registry_load(self) -> tuple[DataFrame, DataFrame]:
        return R.load_registry(self.feeds.registry_files, self.market)

    @cached_property
    def registry_rows(self) -> DataFrame:
        return R.registry_rows(self.registry_load[1])

    @cached_property
    def staged_registry(self) -> DataFrame:
        return R.stage_registry(self.registry_rows)

    @cached_property
    def staged_dwellings(self) -> DataFrame:
        return D.stage_dwellings(self.feeds.dwelling_counts)

    # --- dimensions and facts ----------------------------------------------------

    @cached_property
    def geography(self) -> DataFrame:
        return M.geography_dimension(self.crosswalk, self.market)

    @cached_property
    def property_types(self) -> DataFrame:
        return M.property_type_dimension(self.listings)

    @cached_property
    def dates(self) -> DataFrame:
        return M.date_dimension(self.spark)

    @cached_property
    def facts(self) -> DataFrame:
        return M.listing_facts(self.listings, self.crosswalk)

    @cached_property
    def facts_wide(self) -> DataFrame:
        """Facts with the staged room type and licence classes, for the licence check."""
        return L.with_licence(M.listing_facts(self.listings, self.crosswalk, extra=("room_type", "name")))

    @cached_property
    def checked_rows(self) -> DataFrame:
        """The rows of the licence check, which reads them twice: kept once staging them is not a plain read."""
        return self.facts_wide if self.stored_listings else self.facts_wide.checkpoint(eager=True)

    # --- rent ---------------------------------------------------------------------

    @cached_property
    def rent_quarter(self) -> DataFrame:
        return M.rent_quarter(self.staged_rent)

    @cached_property
    def rent_district_quarter(self) -> DataFrame:
        return M.rent_district_quarter(self.staged_rent)

    @cached_property
    def listing_kpis(self) -> DataFrame:
        return M.listing_kpis(self.facts_wide, self.property_types, self.market)

    @cached_property
    def spine(self) -> DataFrame:
        return M.barrio_quarter_spine(self.listing_kpis, self.rent_quarter)

    @cached_property
    def mart(self) -> DataFrame:
        return M.barrio_quarter_mart(self.spine)

    # --- register -------------------------------------------------------------------

    @cached_property
    def name_match(self) -> DataFrame:
        return RM.registry_name_match(self.staged_registry, self.crosswalk)

    @cached_property
    def located(self) -> DataFrame:
        """Located register rows, checkpointed: every register model and the
        licence check read them, and the decode-repair-locate lineage is long."""
        return RM.registry_located(self.staged_registry, self.crosswalk).checkpoint(eager=True)

    @cached_property
    def licences(self) -> DataFrame:
        return RM.registry_licences(self.located)

    @cached_property
    def registry_barrio(self) -> DataFrame:
        return RM.registry_barrio(self.located)

    @cached_property
    def as_of(self) -> DataFrame:
        """One row per scrape date; checkpointed because the licence check joins it twice."""
        return RM.registry_as_of(self.scrapes, self.licences).checkpoint(eager=True)

    @cached_property
    def district_dwellings(self) -> DataFrame:
        return D.district_dwellings(self.staged_dwellings, self.crosswalk, self.market)

    # --- licences and compliance ---------------------------------------------------

    @cached_property
    def licence_classes(self) -> DataFrame:
        return L.licence_type_classes(self.listings)

    @cached_property
    def licence_usage(self) -> DataFrame:
        return L.licence_usage(self.facts_wide)

    @cached_property
    def check_wide(self) -> DataFrame:
        """Licence check rows plus the listing's coordinates, name and price."""
        return L.listing_licence_check(self.checked_rows, self.as_of, self.licences, self.market)

    @cached_property
    def licence_check(self) -> DataFrame:
        return self.check_wide.select(*L.CHECK_COLUMNS)

    @cached_property
    def categories_wide(self) -> DataFrame:
        return L.compliance_categories(self.check_wide, self.market)

    @cached_property
    def categories(self) -> DataFrame:
        return self.categories_wide.select("listing_id", "snapshot_date", "categoria", "irregular")

    # --- analytics --------------------------------------------------------------------

    @cached_property
    def scorecard(self) -> DataFrame:
        return A.barrio_scorecard(
            self.categories_wide, self.geography, self.rent_quarter, self.licences, self.market
        )

    @cached_property
    def growth(self) -> DataFrame:
        return A.rent_growth_before_after(self.rent_quarter, self.geography, self.market)

    @cached_property
    def macro(self) -> DataFrame:
        return A.macro_series(self.rent_quarter, self.registry_barrio, self.district_dwellings)

    @cached_property
    def quantile_classes(self) -> DataFrame:
        return A.rent_quantile_classes(
            self.rent_quarter, self.rent_district_quarter, self.crosswalk,
            self.market.scorecard_rent_quarter,
        )

    @cached_property
    def price_changes(self) -> DataFrame:
        return price_changes(self.listings)

    @cached_property
    def history(self) -> DataFrame:
        return history_replay(self.listings)

    @cached_property
    def areas(self) -> DataFrame:
        return G.area_geojson(self.feeds.area_shapes)

    def short_licences(self) -> DataFrame:
        from rentwatch.functions import short_license

        return self.listings.select(
            "listing_id", "snapshot_date", short_license(F.col("license")).alias("licencia_corta")
        )

    # --- quality ------------------------------------------------------------------------

    def quality_tables(self) -> Mapping[str, DataFrame]:
        """Every table named by the declared assertions, built when it is first asked for."""
        return _Tables(self)


# Tables that assertions name, and the pipeline's attributes that build them.
_CHECKED = {
    "listing_snapshot_load": "listings",
    "calendar_snapshot_load": "calendar",
    "staged_rent": "staged_rent",
    "staged_registry": "staged_registry",
    "dwelling_count_load": "staged_dwellings",
    "registry_located": "located",
    "geography_dimension": "geography",
    "property_type_dimension": "property_types",
    "date_dimension": "dates",
    "rent_quarter": "rent_quarter",
    "listing_facts": "facts",
    "price_changes": "price_changes",
    "barrio_quarter_mart": "mart",
    "registry_licences": "licences",
    "listing_licence_check": "licence_check",
    "registry_barrio": "registry_barrio",
    "district_dwellings": "district_dwellings",
    "rent_district_quarter": "rent_district_quarter",
    "area_crosswalk": "crosswalk",
    "listing_history_replay": "history",
}


class _Tables(Mapping):
    def __init__(self, pipeline: Pipeline):
        self._pipeline = pipeline

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self._pipeline, _CHECKED[name])

    def __iter__(self) -> Iterator[str]:
        return iter(_CHECKED)

    def __len__(self) -> int:
        return len(_CHECKED)
