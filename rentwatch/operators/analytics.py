"""Market analytics: supply, churn, host concentration, compliance mixes, scorecards, series.

Every operator aggregates on executors before any join, so the joins that
follow meet one row per scrape, neighbourhood, district or licence, never raw
listing rows. Fixed label lists (categories, measures) are the only literal
tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwatch.config import (
    CAT_SEASONAL,
    CAT_VANISHED,
    CATEGORIES,
    DEFAULT_MARKET,
    PATTERNS,
    SERIES_DWELLINGS,
    SERIES_REGISTRY,
    SERIES_RENT,
    Market,
)
from rentwatch.functions import great_circle_m, growth_pct
from rentwatch.operators.joins import broadcast_if_small
from rentwatch.sources.listings import latest_snapshot

SCORECARD_MEASURES = (
    "anuncios",
    "pct_temporada",
    "pct_irregular",
    "licencias_registro",
    "anuncios_por_licencia",
)


def _date(d) -> F.Column:
    return F.lit(d).cast("date")


# --- supply -----------------------------------------------------------------


def supply_summary(facts: DataFrame) -> DataFrame:
    """Distinct listings and distinct non-NULL hosts per scrape."""
    return facts.groupBy("snapshot_date").agg(
        F.count_distinct("listing_id").alias("anuncios"),
        F.count_distinct("host_id").alias("hosts"),
    )


def approx_supply_summary(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of listings and hosts per scrape.

    With ``rsd=0.01`` the relative standard error is 1 %, so estimates stay well
    inside a 5 % bound while each task keeps a fixed-size sketch instead of the
    distinct values themselves.
    """
    return facts.groupBy("snapshot_date").agg(
        F.approx_count_distinct("listing_id", rsd).cast("double").alias("anuncios_aprox"),
        F.approx_count_distinct("host_id", rsd).cast("double").alias("hosts_aprox"),
    )


def host_concentration(facts: DataFrame, min_listings: int = 10) -> DataFrame:
    """Percentage of each scrape's rows held by hosts with ``min_listings`` or more.

    Rows without a host are left out of both sides; a scrape with no host rows
    gives NULL. The management host is a hot key; partial aggregation collapses
    it to one row per task before the shuffle.
    """
    per_host = (
        facts.where(F.col("host_id").isNotNull())
        .groupBy("snapshot_date", "host_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    share = per_host.groupBy("snapshot_date").agg(
        (
            100.0
            * F.sum(F.when(F.col("n") >= min_listings, F.col("n")).otherwise(0))
            / F.sum("n")
        ).alias("pct_hosts_grandes")
    )
    dates = facts.select("snapshot_date").distinct()
    return dates.join(share, "snapshot_date", "left")


def neighbouring_dates(df: DataFrame) -> DataFrame:
    """Each distinct ``snapshot_date`` with the one before and after it; a row per snapshot, so broadcast."""
    order = Window.orderBy("snapshot_date")
    dates = df.select("snapshot_date").distinct()
    return broadcast_if_small(
        dates.select(
            "snapshot_date",
            F.lag("snapshot_date").over(order).alias("_before"),
            F.lead("snapshot_date").over(order).alias("_after"),
        )
    )


def listing_churn(facts: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Listings added and removed between consecutive scrapes; NULL for the first.

    One window over each listing's scrapes finds, for every presence, whether
    the listing was present in the scrape before (else an addition) and in the
    scrape after (else a removal in that next scrape). A returning listing
    counts as removed, then added. ``scrapes`` names all scrape dates.
    """
    dates = neighbouring_dates(scrapes)
    own = Window.partitionBy("listing_id").orderBy("snapshot_date")
    seen = facts.select("listing_id", "snapshot_date").distinct().select(
        "snapshot_date",
        F.lag("snapshot_date").over(own).alias("_last"),
        F.lead("snapshot_date").over(own).alias("_next"),
    )
    event = lambda at, added, removed: F.struct(at.alias("at"), added.alias("added"), removed.alias("removed"))
    added = (~F.col("_last").eqNullSafe(F.col("_before"))).cast("int")
    removed = (~F.col("_next").eqNullSafe(F.col("_after"))).cast("int")
    events = seen.join(dates, "snapshot_date").select(
        F.explode(F.array(event(F.col("snapshot_date"), added, F.lit(0)), event(F.col("_after"), F.lit(0), removed))).alias("e")
    )
    counts = events.where("e.at is not null").groupBy(F.col("e.at").alias("snapshot_date")).agg(
        F.sum("e.added").alias("altas"), F.sum("e.removed").alias("bajas")
    )
    compared = F.col("_before").isNotNull()
    return counts.join(dates, "snapshot_date").select(
        "snapshot_date", *[F.when(compared, F.col(c)).alias(c) for c in ("altas", "bajas")]
    )


# --- compliance --------------------------------------------------------------


def category_mix(categories: DataFrame) -> DataFrame:
    """Rows per (scrape, category) and each category's percentage of its scrape."""
    counts = categories.groupBy("snapshot_date", "categoria").agg(
        F.count(F.lit(1)).alias("anuncios")
    )
    total = F.sum("anuncios").over(Window.partitionBy("snapshot_date"))
    return counts.withColumn("pct", 100.0 * F.col("anuncios") / total)


def category_transitions(
    spark: SparkSession,
    categories: DataFrame,
    desde: dt.date = DEFAULT_MARKET.transitions_from,
    hasta: dt.date = DEFAULT_MARKET.transitions_to,
) -> DataFrame:
    """5 x 6 matrix of listings moving between categories from ``desde`` to ``hasta``.

    Listings absent at ``hasta`` are ``Desaparecido``; listings only at
    ``hasta`` are ignored. Cells without listings are 0.
    """
    a = categories.where(F.col("snapshot_date") == _date(desde)).select(
        "listing_id", F.col("categoria").alias("categoria_desde")
    )
    b = categories.where(F.col("snapshot_date") == _date(hasta)).select(
        "listing_id", F.col("categoria").alias("_hasta")
    )
    counts = (
        a.join(b, "listing_id", "left")
        .groupBy(
            "categoria_desde",
            F.coalesce(F.col("_hasta"), F.lit(CAT_VANISHED)).alias("categoria_hasta"),
        )
        .agg(F.count(F.lit(1)).alias("anuncios"))
    )
    grid = spark.createDataFrame(
        [(d, h) for d in CATEGORIES for h in (*CATEGORIES, CAT_VANISHED)],
        "categoria_desde string, categoria_hasta string",
    )
    return grid.join(counts, ["categoria_desde", "categoria_hasta"], "left").select(
        "categoria_desde",
        "categoria_hasta",
        F.coalesce(F.col("anuncios"), F.lit(0).cast("bigint")).alias("anuncios"),
    )


def unregistered_licence_summary(check: DataFrame) -> DataFrame:
    """Per scrape: rows declaring a licence number, and how many the register has or lacks."""
    return check.groupBy("snapshot_date").agg(
        F.count_if(F.col("hutb_num").isNotNull()).alias("con_hutb"),
        F.count_if(F.col("hutb_en_registro")).alias("en_registro"),
        F.count_if(~F.col("hutb_en_registro")).alias("no_en_registro"),
    )


def licence_patterns(rows: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """``hutb_num``, its listings ``n`` and sharing ``patron`` for each licence that several rows of one scrape declare.

    ``rows`` are licence check rows with the listing coordinates. ``dist`` is the
    diagonal of the listings' bounding box in metres.
    """
    per = (
        rows.where(F.col("license_type") == "hutb").groupBy("hutb_num")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("host_id").alias("hosts"),
            F.count_if(F.col("room_type") == market.entire_home).alias("enteros"),
            F.min("longitude").alias("_lon0"),
            F.min("latitude").alias("_lat0"),
            F.max("longitude").alias("_lon1"),
            F.max("latitude").alias("_lat1"),
        )
        .where(F.col("n") > 1)
    )
    dist = great_circle_m("_lon0", "_lat0", "_lon1", "_lat1", market.earth_radius_m)
    num, hosts, ent = F.col("hutb_num"), F.col("hosts"), F.col("enteros")
    patron = (
        F.when((num == 0) | (num > market.max_valid_hutb), PATTERNS[0])
        .when((hosts > 1) & (dist > 1000), PATTERNS[1])
        .when((hosts == 1) & (dist <= 350) & (ent >= 2), PATTERNS[2])
        .when((hosts > 1) & (dist <= 350), PATTERNS[3])
        .when(ent <= 1, PATTERNS[4])
        .otherwise(PATTERNS[5])
    )
    return per.select("hutb_num", "n", patron.alias("patron"))


def shared_licence_patterns(check: DataFrame, scrapes: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Licences declared by two or more listings in the newest of all ``scrapes``, counted per pattern."""
    return (
        licence_patterns(latest_snapshot(check, scrapes=scrapes), market).groupBy("patron")
        .agg(F.count(F.lit(1)).alias("licencias"), F.sum("n").alias("anuncios"))
        .orderBy("patron")
    )


# --- scorecards --------------------------------------------------------------


def barrio_scorecard(
    categories: DataFrame,
    geo: DataFrame,
    rent_q: DataFrame,
    licences: DataFrame,
    market: Market = DEFAULT_MARKET,
    min_listings: int = 30,
) -> DataFrame:
    """Neighbourhoods with at least ``min_listings`` listings at the scorecard scrape."""
    rows = categories.where(F.col("snapshot_date") == _date(market.scorecard_listings_at))
    agg = rows.groupBy("barrio_id").agg(
        F.count(F.lit(1)).alias("anuncios"),
        F.count_if(F.col("categoria") == CAT_SEASONAL).alias("_seasonal"),
        F.count_if(F.col("irregular")).alias("_irregular"),
    )
    reg = (
        licences.where(F.col("snapshot_date") == _date(market.scorecard_registry_at))
        .groupBy("barrio_id")
        .agg(F.count(F.lit(1)).alias("_lic"))
    )
    rent = rent_q.where(F.col("quarter_start") == _date(market.scorecard_rent_quarter)).select(
        "barrio_id", F.col("rent_price_per_m2").alias("eur_m2")
    )
    labels = geo.select("barrio_id", "barrio_label")
    lic = F.coalesce(F.col("_lic"), F.lit(0).cast("bigint"))
    return (
        agg.where(F.col("anuncios") >= min_listings)
        .join(broadcast_if_small(labels), "barrio_id", "left")
        .join(rent, "barrio_id", "left")
        .join(reg, "barrio_id", "left")
        .select(
            "barrio_id",
            "barrio_label",
            "eur_m2",
            "anuncios",
            (100.0 * F.col("_seasonal") / F.col("anuncios")).alias("pct_temporada"),
            (100.0 * F.col("_irregular") / F.col("anuncios")).alias("pct_irregular"),
            lic.alias("licencias_registro"),
            F.try_divide(F.col("anuncios").cast("double"), F.nullif(lic, F.lit(0))).alias(
                "anuncios_por_licencia"
            ),
        )
    )


def rank_correlation(rows: DataFrame, by: str) -> DataFrame:
    """Spearman correlation ``rho`` of ``x`` and ``y`` for each value of the column ``by``.

    Only rows with both values count; tied values share the mean of their ranks. NULL
    with fewer than two such rows or a constant side.
    """
    pairs = rows.where(F.col("x").isNotNull() & F.col("y").isNotNull())

    def avg_rank(c: str) -> F.Column:
        order = Window.partitionBy(by).orderBy(c)
        ties = Window.partitionBy(by, c)
        return F.rank().over(order) + (F.count(F.lit(1)).over(ties) - 1) / 2.0

    ranked = pairs.select(by, avg_rank("x").alias("rx"), avg_rank("y").alias("ry"))
    varied = (F.count(F.lit(1)) >= 2) & (F.stddev_pop("rx") > 0) & (F.stddev_pop("ry") > 0)
    return ranked.groupBy(by).agg(F.when(varied, F.corr("rx", "ry")).alias("rho"))


def scorecard_rank_correlation(scorecard: DataFrame) -> DataFrame:
    """Spearman correlation of each scorecard measure with rent per m2, to two decimals.

    Ranks are taken per measure over rows where both values are present, ties
    sharing the mean of their ranks; rho is the Pearson correlation of ranks.
    """
    long = scorecard.select(
        "eur_m2",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x"))
                    for m in SCORECARD_MEASURES
                ]
            )
        ).alias("_m"),
    ).select("_m.measure", "_m.x", F.col("eur_m2").alias("y"))
    stats = rank_correlation(long, "measure").withColumn("rho", F.round("rho", 2))
    measures = scorecard.sparkSession.createDataFrame(
        [(m,) for m in SCORECARD_MEASURES], "measure string"
    )
    return measures.join(stats, "measure", "left").select("measure", "rho")


def district_scorecard(
    categories: DataFrame,
    geo: DataFrame,
    rent_dq: DataFrame,
    reg_barrio: DataFrame,
    dwellings: DataFrame,
    market: Market = DEFAULT_MARKET,
) -> DataFrame:
    """Ten measures per district from listings, rent, register and dwelling counts."""
    t0, t1, t2 = market.growth_anchors
    districts = geo.select("distrito_id", F.col("distrito_label").alias("distrito")).distinct()
    barrio_to_district = broadcast_if_small(geo.select("barrio_id", "distrito_id"))

    def at(col: str, when_col: str, d) -> F.Column:
        return F.max(F.when(F.col(when_col) == _date(d), F.col(col)))

    rent = rent_dq.groupBy("distrito_id").agg(
        at("rent_price_per_m2", "quarter_start", t0).alias("_r0"),
        at("rent_price_per_m2", "quarter_start", t1).alias("_r1"),
        at("rent_price_per_m2", "quarter_start", t2).alias("_r2"),
    )
    listings = (
        categories.where(F.col("snapshot_date") == _date(market.scorecard_listings_at))
        .join(barrio_to_district, "barrio_id")
        .groupBy("distrito_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(F.col("categoria") == CAT_SEASONAL).alias("_seasonal"),
            F.count_if(F.col("irregular")).alias("_irregular"),
        )
    )
    reg = (
        reg_barrio.where(F.col("snapshot_date") == _date(market.scorecard_registry_at))
        .join(barrio_to_district, "barrio_id")
        .groupBy("distrito_id")
        .agg(F.sum("expedientes").alias("_reg"))
    )
    ine = dwellings.groupBy("distrito_id").agg(
        at("viviendas_turisticas", "periodo", market.dwellings_at).alias("viviendas_ine"),
        at("pct_viviendas_turisticas", "periodo", market.dwellings_at).alias("pct_parque_ine"),
        at("viviendas_turisticas", "periodo", market.dwellings_base).alias("_ine0"),
    )
    n = F.coalesce(F.col("_n"), F.lit(0).cast("bigint"))
    out = (
        districts.join(rent, "distrito_id", "left")
        .join(listings, "distrito_id", "left")
        .join(reg, "distrito_id", "left")
        .join(ine, "distrito_id", "left")
        .select(
            "distrito_id",
            "distrito",
            F.col("_r2").alias("eur_m2"),
            growth_pct("_r0", "_r1").alias("crec_anual_22_24"),
            growth_pct("_r1", "_r2").alias("crec_anual_24_26"),
            n.alias("anuncios_airbnb"),
            F.coalesce(100.0 * F.col("_seasonal") / F.nullif(n, F.lit(0)), F.lit(0.0)).alias("pct_temporada"),
            F.coalesce(100.0 * F.col("_irregular") / F.nullif(n, F.lit(0)), F.lit(0.0)).alias("pct_irregular"),
            F.coalesce(F.col("_reg"), F.lit(0).cast("bigint")).alias("licencias_registro"),
            "viviendas_ine",
            "pct_parque_ine",
            F.when(
                (F.col("_ine0") != 0) & (F.col("viviendas_ine") != 0),
                (F.col("viviendas_ine") / F.col("_ine0") - 1) * 100,
            ).alias("var_ine_2020"),
        )
    )
    return out.orderBy(F.col("eur_m2").desc_nulls_last(), "distrito_id")


def rent_growth_before_after(
    rent_q: DataFrame, geo: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Annualised rent-per-m2 growth before and after 2024, per neighbourhood and city."""
    t0, t1, t2 = market.growth_anchors
    rows = rent_q.where(F.col("rent_price_per_m2").isNotNull())

    def anchors(df: DataFrame, keys: list[str], value: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[
                F.max(F.when(F.col("quarter_start") == _date(t), F.col(value))).alias(f"_v{i}")
                for i, t in enumerate((t0, t1, t2))
            ]
        )

    def measures() -> list[F.Column]:
        return [
            F.col("_v2").alias("eur_m2"),
            growth_pct("_v0", "_v1").alias("crec_22_24"),
            growth_pct("_v1", "_v2").alias("crec_24_26"),
        ]

    per_barrio = (
        anchors(rows, ["barrio_id"], "rent_price_per_m2")
        .join(broadcast_if_small(geo.select("barrio_id", "barrio_label")), "barrio_id", "left")
        .select(F.lit("barrio").alias("scope"), "barrio_id", "barrio_label", *measures())
        .where(
            F.col("eur_m2").isNotNull()
            & F.col("crec_22_24").isNotNull()
            & F.col("crec_24_26").isNotNull()
        )
    )
    city_mean = rows.groupBy("quarter_start").agg(F.avg("rent_price_per_m2").alias("_mean"))
    city = anchors(city_mean, [], "_mean").select(
        F.lit("ciudad").alias("scope"),
        F.lit(None).cast("string").alias("barrio_id"),
        F.lit(None).cast("string").alias("barrio_label"),
        *measures(),
    )
    return per_barrio.unionByName(city)


def top_k(df: DataFrame, by: str, k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows by ``by`` descending, ties by ``barrio_id``, with their rank.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged on one task,
    so only ``k`` rows per partition move.
    """
    order = [F.col(by).desc_nulls_last(), F.col("barrio_id").asc()]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *columns)


def top_rent_barrios(growth: DataFrame, k: int = 10) -> DataFrame:
    rows = growth.where(F.col("scope") == "barrio")
    return top_k(rows, "eur_m2", k, ["barrio_id", "barrio_label", "eur_m2", "crec_22_24", "crec_24_26"])


def top_seasonal_barrios(scorecard: DataFrame, k: int = 10) -> DataFrame:
    return top_k(scorecard, "pct_temporada", k, ["barrio_id", "barrio_label", "pct_temporada", "anuncios", "eur_m2"])


# --- city series ---------------------------------------------------------------


def registry_trend(reg_barrio: DataFrame) -> DataFrame:
    """City totals of case files and capacity per register snapshot, oldest first."""
    return (
        reg_barrio.groupBy("snapshot_date")
        .agg(F.sum("expedientes").alias("licencias"), F.sum("plazas").alias("plazas"))
        .orderBy("snapshot_date")
    )


def macro_series(rent_q: DataFrame, reg_barrio: DataFrame, dwellings: DataFrame) -> DataFrame:
    """Three city series: mean rent per m2, register case files, advertised dwellings."""
    rent = (
        rent_q.where(F.col("rent_price_per_m2").isNotNull())
        .groupBy(F.col("quarter_start").alias("fecha"))
        .agg(F.avg("rent_price_per_m2").alias("valor"))
        .select(F.lit(SERIES_RENT).alias("serie"), "fecha", "valor")
    )
    reg = (
        reg_barrio.groupBy(F.col("snapshot_date").alias("fecha"))
        .agg(F.sum("expedientes").cast("double").alias("valor"))
        .select(F.lit(SERIES_REGISTRY).alias("serie"), "fecha", "valor")
    )
    ine = (
        dwellings.groupBy(F.col("periodo").alias("fecha"))
        .agg(F.sum("viviendas_turisticas").cast("double").alias("valor"))
        .select(F.lit(SERIES_DWELLINGS).alias("serie"), "fecha", "valor")
    )
    return rent.unionByName(reg).unionByName(ine)


def rebased_series(series: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Each series divided by its first value inside the base quarter, times 100."""
    in_base = F.col("fecha").between(_date(market.rebase_start), _date(market.rebase_end))
    w = Window.partitionBy("serie")
    base = F.min_by(F.col("valor"), F.when(in_base, F.col("fecha"))).over(w)
    return series.withColumn("_base", base).select(
        "serie",
        "fecha",
        "valor",
        (F.try_divide(F.col("valor"), F.nullif(F.col("_base"), F.lit(0.0))) * 100).alias("indice"),
    )


def series_endpoints(series: DataFrame) -> DataFrame:
    """First and last date and value of each series, values to one decimal."""
    return series.groupBy("serie").agg(
        F.min("fecha").alias("desde"),
        F.round(F.min_by("valor", "fecha"), 1).alias("primer_valor"),
        F.max("fecha").alias("hasta"),
        F.round(F.max_by("valor", "fecha"), 1).alias("ultimo_valor"),
    )


def rent_quantile_classes(
    rent_q: DataFrame,
    rent_dq: DataFrame,
    crosswalk: DataFrame,
    quarter: dt.date = DEFAULT_MARKET.scorecard_rent_quarter,
) -> DataFrame:
    """Shared quintile breaks of neighbourhood and district rents, and each area's class.

    The breaks are one exact, interpolating percentile over both levels.
    """
    q = _date(quarter)
    barris = (
        rent_q.where(F.col("quarter_start") == q)
        .join(broadcast_if_small(crosswalk), "barrio_id")
        .select(
            F.lit("barri").alias("nivel"),
            F.col("codi_barri").cast("string").alias("codi"),
            F.col("barrio_label").alias("nombre"),
            F.col("rent_price_per_m2").alias("eur_m2"),
            F.col("rent_price_monthly").alias("eur_mes"),
        )
    )
    districts = crosswalk.select("distrito_id", "codi_districte", "distrito_label").distinct()
    dists = (
        rent_dq.where(F.col("quarter_start") == q)
        .join(broadcast_if_small(districts), "distrito_id")
        .select(
            F.lit("districte").alias("nivel"),
            F.col("codi_districte").cast("string").alias("codi"),
            F.col("distrito_label").alias("nombre"),
            F.col("rent_price_per_m2").alias("eur_m2"),
            F.col("rent_price_monthly").alias("eur_mes"),
        )
        .distinct()
    )
    areas = barris.unionByName(dists)
    # Areas are bounded by the city's neighbourhoods and districts, so one
    # window over all of them is a single small partition.
    probs = F.array(*[F.lit(p) for p in (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)])
    with_breaks = areas.withColumn(
        "cortes", F.percentile("eur_m2", probs).over(Window.partitionBy())
    )
    inner = F.slice(F.col("cortes"), 2, 4)
    clase = F.when(
        F.col("eur_m2").isNotNull(), F.size(F.filter(inner, lambda b: b <= F.col("eur_m2")))
    )
    return with_breaks.select(
        "nivel", "codi", "nombre", "eur_m2", "eur_mes", clase.cast("int").alias("clase"), "cortes"
    )


# --- detail --------------------------------------------------------------------


def listing_detail(checked: DataFrame, geo: DataFrame, at: dt.date = DEFAULT_MARKET.detail_at) -> DataFrame:
    """One wide row per located listing of the scrape ``at``.

    ``checked`` are licence check rows with their category, one per listing and
    scrape. The scrape's rows are stored once: the listings of each host are counted
    over all of them, and joined back by broadcast while the hosts are few.
    """
    rows = checked.where(F.col("snapshot_date") == _date(at)).checkpoint(eager=True)
    hosts = rows.where(F.col("host_id").isNotNull()).groupBy("host_id").agg(F.count(F.lit(1)).alias("anuncios_host"))
    return (
        rows.where(F.col("latitude").isNotNull())
        .join(broadcast_if_small(geo.select("barrio_id", "barrio_label")), "barrio_id", "left")
        .join(broadcast_if_small(hosts), "host_id", "left")
        .select(
            "listing_id", "latitude", "longitude", "name", "barrio_label", "room_type",
            "accommodates", "minimum_nights", "price", "license", "hutb_num",
            "hutb_en_registro", "hutb_plazas_registro", "hutb_distancia_m",
            "n_anuncios_misma_licencia", "n_hosts_misma_licencia", "host_id",
            "anuncios_host", "categoria",
        )
    )


# --- availability ----------------------------------------------------------------


def listing_availability(calendar: DataFrame, facts: DataFrame, horizons=(30, 90, 365)) -> DataFrame:
    """Share of calendar days open for booking per neighbourhood and scrape.

    For each horizon h, ``pct_disponible_h`` is 100 x available calendar rows /
    calendar rows dated within h days from the scrape, over the scrape's
    listings in the neighbourhood; ``anuncios`` counts listings with calendar
    rows. A listing exporting one row per unit and day counts every unit.

    The calendar is first reduced to one row per (listing, scrape) with
    map-side partial aggregation, so a listing holding a large share of all
    calendar rows never reaches the join as more than a few rows; the join to
    the facts then meets one row per listing and scrape.
    """
    days = F.datediff(F.col("calendar_date"), F.col("snapshot_date"))
    per_listing = calendar.groupBy("listing_id", "snapshot_date").agg(
        *[
            agg
            for h in horizons
            for agg in (
                F.count_if((days >= 0) & (days < h)).alias(f"_n{h}"),
                F.count_if((days >= 0) & (days < h) & F.col("is_available")).alias(f"_a{h}"),
            )
        ]
    )
    placed = per_listing.join(facts.select("listing_id", "snapshot_date", "barrio_id"),
                              ["listing_id", "snapshot_date"])
    return placed.groupBy("barrio_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("anuncios"),
        *[
            F.try_divide(100.0 * F.sum(f"_a{h}"), F.sum(f"_n{h}").cast("double")).alias(f"pct_disponible_{h}")
            for h in horizons
        ],
    )
