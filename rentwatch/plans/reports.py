"""The study's reports, each a function of the models in a :class:`Pipeline`.

The pipeline decides where models come from: built from the raw feeds, or read from
the tables that a refresh stored (:meth:`Pipeline.use_stored_models`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rentwatch.operators import analytics as A
from rentwatch.operators import geo as G
from rentwatch.plans.pipeline import Pipeline


def supply_summary(p: Pipeline) -> DataFrame:
    return A.supply_summary(p.facts)


def host_concentration(p: Pipeline) -> DataFrame:
    return A.host_concentration(p.facts)


def listing_churn(p: Pipeline) -> DataFrame:
    return A.listing_churn(p.facts, p.scrapes)


def category_mix(p: Pipeline) -> DataFrame:
    return A.category_mix(p.categories)


def category_transitions(p: Pipeline) -> DataFrame:
    return A.category_transitions(p.spark, p.categories)


def shared_licence_patterns(p: Pipeline) -> DataFrame:
    return A.shared_licence_patterns(p.check_wide, p.scrapes)


def registry_trend(p: Pipeline) -> DataFrame:
    return A.registry_trend(p.registry_barrio)


def macro_series(p: Pipeline) -> DataFrame:
    return p.macro


def rebased_series(p: Pipeline) -> DataFrame:
    return A.rebased_series(p.macro)


def series_endpoints(p: Pipeline) -> DataFrame:
    return A.series_endpoints(p.macro)


def rent_growth_before_after(p: Pipeline) -> DataFrame:
    return p.growth


def top_rent_barrios(p: Pipeline) -> DataFrame:
    return A.top_rent_barrios(p.growth)


def barrio_scorecard(p: Pipeline) -> DataFrame:
    return p.scorecard


def scorecard_rank_correlation(p: Pipeline) -> DataFrame:
    return A.scorecard_rank_correlation(p.scorecard)


def top_seasonal_barrios(p: Pipeline) -> DataFrame:
    return A.top_seasonal_barrios(p.scorecard)


def district_scorecard(p: Pipeline) -> DataFrame:
    return A.district_scorecard(
        p.categories_wide, p.geography, p.rent_district_quarter, p.registry_barrio, p.district_dwellings, p.market
    )


def listing_detail(p: Pipeline) -> DataFrame:
    return A.listing_detail(p.categories_wide, p.geography, p.market.detail_at)


def listing_point_features(p: Pipeline) -> DataFrame:
    return G.listing_point_features(listing_detail(p))


def choropleth_features(p: Pipeline) -> DataFrame:
    return G.choropleth_features(p.areas, p.quantile_classes)


STUDY = (
    supply_summary, host_concentration, listing_churn, category_mix, category_transitions,
    shared_licence_patterns, registry_trend, macro_series, rebased_series, series_endpoints,
    rent_growth_before_after, top_rent_barrios, barrio_scorecard, scorecard_rank_correlation,
    top_seasonal_barrios, district_scorecard, listing_detail, listing_point_features, choropleth_features,
)
