"""Questions of the letting study that need several models at once.

Why the register grows, which nights were taken between scrapes, whether rents
follow registered dwellings, which listings to inspect first, and whether
coordinates agree with the neighbourhood on record, where seasonal letting spreads,
and whether rents are higher where entire homes are let more densely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwatch.config import CAT_NONEXISTENT, CAT_SEASONAL, DEFAULT_MARKET, PATTERNS, Market
from rentwatch.functions import day_bit, day_block
from rentwatch.operators.analytics import licence_patterns, neighbouring_dates, rank_correlation
from rentwatch.operators.geo import wkt_polygons
from rentwatch.operators.joins import broadcast_if_small
from rentwatch.operators.licences import EVIDENCE_BROADCAST_ROWS
from rentwatch.sources.listings import latest_snapshot

# Height of the horizontal strips that polygon edges are filed under, in degrees (about 100 m).
STRIP = 0.001
# Points this near an edge, in degrees, belong to the polygon.
EDGE_TOLERANCE = 1e-9


def registry_growth_by_case_year(staged: DataFrame) -> DataFrame:
    """Case files held, added, returned and removed at each register snapshot, by the year they were opened.

    A case file counts once per snapshot. The year is part of its number; numbers of
    another form are a group of their own (NULL). The first snapshot has nothing to
    compare with, so its changes are NULL.
    """
    cases = staged.select("expediente", "snapshot_date").distinct()
    # One row per register snapshot, read twice below.
    dates = neighbouring_dates(cases).checkpoint(eager=True)
    own = Window.partitionBy("expediente").orderBy("snapshot_date")
    year = F.nullif(F.regexp_extract("expediente", r"^[0-9]{2}-([0-9]{4})-[0-9]+\z", 1), F.lit("")).cast("int")
    seen = cases.join(dates, "snapshot_date").select(
        "snapshot_date",
        "_before",
        "_after",
        year.alias("anio"),
        F.lag("snapshot_date").over(own).alias("_last"),
        F.lead("snapshot_date").over(own).alias("_next"),
    )
    new = F.col("_last").isNull()
    held = F.struct(
        F.col("snapshot_date").alias("at"),
        F.lit(1).alias("held"),
        new.cast("int").alias("new"),
        (~new & (F.col("_last") != F.col("_before"))).cast("int").alias("back"),
        F.lit(0).alias("gone"),
    )
    gone = F.struct(
        F.col("_after").alias("at"), F.lit(0).alias("held"), F.lit(0).alias("new"), F.lit(0).alias("back"), F.lit(1).alias("gone")
    )
    leaves = F.col("_after").isNotNull() & ~F.col("_next").eqNullSafe(F.col("_after"))
    events = seen.select("anio", F.explode(F.when(leaves, F.array(held, gone)).otherwise(F.array(held))).alias("e"))
    counts = events.groupBy(F.col("e.at").alias("snapshot_date"), "anio").agg(
        *[F.sum(f"e.{c}").alias(c) for c in ("held", "new", "back", "gone")]
    )
    compared = F.col("_before").isNotNull()
    return counts.join(dates, "snapshot_date").select(
        "snapshot_date",
        "anio",
        F.col("held").alias("expedientes"),
        F.when(compared, F.col("new")).alias("altas"),
        F.when(compared, F.col("back")).alias("reapariciones"),
        F.when(compared, F.col("gone")).alias("bajas"),
    )


def calendar_night_changes(calendar: DataFrame, facts: DataFrame) -> DataFrame:
    """Per neighbourhood and scrape: nights of the scrape before that were closed or reopened since.

    A night is open if any of its calendar rows is available. Nights are packed 64 to a
    row before the shuffle, so scrapes are compared by block, not night by night.
    """
    night = day_bit("calendar_date")
    nights = calendar.groupBy("listing_id", "snapshot_date", day_block("calendar_date").alias("_block")).agg(
        F.bit_or(night).alias("found"), F.bit_or(F.when(F.col("is_available"), night).otherwise(0)).alias("open")
    )
    own = Window.partitionBy("listing_id", "_block").orderBy("snapshot_date")
    both, was_open = F.col("both"), F.col("was_open")
    pairs = (
        nights.withColumns({f"_last_{c}": F.lag(c).over(own) for c in ("snapshot_date", "found", "open")})
        .join(neighbouring_dates(calendar), "snapshot_date")
        .where(F.col("_last_snapshot_date") == F.col("_before"))
        .withColumn("both", F.col("found").bitwiseAND(F.col("_last_found")))
        .withColumn("was_open", both.bitwiseAND(F.col("_last_open")))
        .where(both != 0)
    )
    closed = F.bitwise_not("open")
    per_listing = pairs.groupBy("listing_id", "snapshot_date").agg(
        F.sum(F.bit_count(both)).alias("noches"),
        F.sum(F.bit_count(was_open)).alias("abiertas"),
        F.sum(F.bit_count(was_open.bitwiseAND(closed))).alias("cerradas"),
        F.sum(F.bit_count(both.bitwiseAND(F.bitwise_not("was_open")).bitwiseAND(F.col("open")))).alias("reabiertas"),
    )
    placed = per_listing.join(
        facts.select("listing_id", "snapshot_date", "barrio_id"), ["listing_id", "snapshot_date"], "left"
    )
    sums = placed.groupBy("snapshot_date", F.coalesce("barrio_id", F.lit("")).alias("barrio_id")).agg(
        *[F.sum(c).alias(c) for c in ("noches", "abiertas", "cerradas", "reabiertas")]
    )
    return sums.withColumn("pct_cerradas", F.try_divide(100.0 * F.col("cerradas"), F.col("abiertas").cast("double")))


def rent_pressure_by_barrio(rent_quarter: DataFrame, registry_barrio: DataFrame) -> DataFrame:
    """Whether a neighbourhood's rent, relative to the city's, moved with its registered tourist dwellings.

    A quarter counts if the register has a snapshot in it; the last one stands for it.
    ``pendiente`` is the change of the relative rent (city = 100) per registered dwelling.
    """
    rents = rent_quarter.where("rent_price_per_m2 is not null").select(
        "barrio_id", "quarter_start", F.col("rent_price_per_m2").cast("double").alias("rent")
    )
    city = rents.groupBy("quarter_start").agg(F.avg("rent").alias("city"))
    quarter = F.trunc("snapshot_date", "quarter").alias("quarter_start")
    snapshots = registry_barrio.groupBy(quarter).agg(F.max("snapshot_date").alias("snapshot_date"))
    held = registry_barrio.select("barrio_id", "snapshot_date", "expedientes")
    quarters = (
        rents.join(city.join(snapshots, "quarter_start"), "quarter_start")
        .join(held, ["barrio_id", "snapshot_date"], "left")
        .select(
            "barrio_id",
            (100 * F.col("rent") / F.col("city")).alias("relativo"),
            F.coalesce("expedientes", F.lit(0)).cast("double").alias("viviendas"),
        )
    )
    varies = lambda c: F.min(c) != F.max(c)
    return quarters.groupBy("barrio_id").agg(
        F.count("*").alias("trimestres"),
        F.when(varies("viviendas"), F.regr_slope("relativo", "viviendas")).alias("pendiente"),
        F.when(
            varies("viviendas") & varies("relativo"),
            F.try_divide(F.covar_pop("relativo", "viviendas"), F.stddev_pop("relativo") * F.stddev_pop("viviendas")),
        ).alias("correlacion"),
    )


def inspection_list(categories: DataFrame, licences: DataFrame, scrapes: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Listings of the newest scrape whose licence number is impossible, has lapsed, or is shared by hosts at one site.

    ``categories`` are licence check rows with their compliance category and coordinates;
    ``scrapes`` names all scrape dates.
    """
    rows = latest_snapshot(categories, scrapes=scrapes)
    shared = licence_patterns(rows, market).where(F.col("patron") == PATTERNS[3]).select("hutb_num", F.lit(True).alias("_shared"))
    first_held = licences.groupBy("hutb_num").agg(F.min("snapshot_date").alias("_first_held"))
    # Counted for its size and then joined, so it is stored first.
    evidence = first_held.join(shared, "hutb_num", "full").checkpoint(eager=True)
    flags = {
        "inexistente": F.col("categoria") == CAT_NONEXISTENT,
        "dado_de_baja": ~F.col("hutb_en_registro") & (F.col("_first_held") < F.col("registry_snapshot")),
        "compartido": F.col("_shared"),
    }
    return (
        rows.where("hutb_num is not null")
        .join(broadcast_if_small(evidence, EVIDENCE_BROADCAST_ROWS), "hutb_num", "left")
        .select(
            "listing_id",
            *[F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()],
            "hutb_num", "host_id", "barrio_id", "latitude", "longitude", "n_anuncios_misma_licencia",
        )
        .where("inexistente or dado_de_baja or compartido")
    )


def _strips(low: Column, high: Column) -> Column:
    return F.sequence(F.floor((low - EDGE_TOLERANCE) / STRIP), F.floor((high + EDGE_TOLERANCE) / STRIP))


def areas_of_points(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """``longitude``, ``latitude`` and ``codi`` for every shape that contains a point of ``points``.

    The edges of all polygons are filed under the horizontal strips they cross, so a point
    meets only the few edges at its own height. It lies in a ring if an odd number of them
    are east of it, and in a polygon if it lies in its outer ring and no hole. Points on an
    edge belong to the polygon.
    """
    polygons = shapes.select("codi", F.posexplode(wkt_polygons("geometria_wgs84")).alias("polygon", "rings"))
    rings = polygons.select("codi", "polygon", F.posexplode("rings").alias("ring", "line"))
    ends = F.zip_with(
        F.slice("line", F.lit(1), F.size("line") - 1),
        F.slice("line", F.lit(2), F.size("line") - 1),
        lambda a, b: F.struct(a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2")),
    )
    edges = rings.where(F.size("line") > 1).select("codi", "polygon", "ring", F.explode(ends).alias("e"))
    filed = (
        edges.withColumn("strip", F.explode(_strips(F.least("e.y1", "e.y2"), F.greatest("e.y1", "e.y2"))))
        .groupBy("strip", "codi", "polygon", "ring")
        .agg(F.collect_list("e").alias("edges"))
    )
    x, y = F.col("longitude"), F.col("latitude")

    def east(e: Column) -> Column:
        crosses = (e["y1"] > y) != (e["y2"] > y)
        return crosses & (x < (e["x2"] - e["x1"]) * (y - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"])

    def touches(e: Column) -> Column:
        dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
        along = F.coalesce(F.try_divide((x - e["x1"]) * dx + (y - e["y1"]) * dy, dx * dx + dy * dy), F.lit(0.0))
        along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
        return F.hypot(x - e["x1"] - along * dx, y - e["y1"] - along * dy) <= EDGE_TOLERANCE

    met = points.select("longitude", "latitude").distinct().withColumn("strip", F.floor(y / STRIP))
    found = met.join(broadcast_if_small(filed), "strip").select(
        "longitude",
        "latitude",
        "codi",
        "polygon",
        "ring",
        (F.size(F.filter("edges", east)) % 2 == 1).alias("inside"),
        F.exists("edges", touches).alias("on_edge"),
    )
    inside = F.max(F.col("inside") & (F.col("ring") == 0)) & ~F.max(F.col("inside") & (F.col("ring") > 0))
    per_polygon = found.groupBy("longitude", "latitude", "codi", "polygon").agg((inside | F.max("on_edge")).alias("contained"))
    return per_polygon.where("contained").select("longitude", "latitude", "codi").distinct()


def neighbourhood_by_position(facts: DataFrame, licences: DataFrame, crosswalk: DataFrame, shapes: DataFrame) -> DataFrame:
    """Every located listing and registered licence with the neighbourhood on record and that of its coordinates."""
    row = lambda df, kind, key: df.where("latitude is not null and longitude is not null").select(
        F.lit(kind).alias("fuente"),
        F.col(key).cast("bigint").alias("id"),
        "snapshot_date",
        F.nullif("barrio_id", F.lit("")).alias("barrio_id"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("latitude").cast("double").alias("latitude"),
    )
    rows = row(facts, "anuncio", "listing_id").union(row(licences, "licencia", "hutb_num"))
    names = crosswalk.select(F.col("codi_barri").cast("int").alias("_codi"), F.col("barrio_id").alias("_barrio"))
    areas = areas_of_points(rows, shapes.where("tipus = 'barri'"))
    placed = (
        areas.join(broadcast_if_small(names), F.col("codi").try_cast("int") == F.col("_codi"))
        .groupBy("longitude", "latitude")
        .agg(F.min("_barrio").alias("barrio_id_posicion"))
    )
    return rows.join(placed, ["longitude", "latitude"], "left").select(
        "fuente", "id", "snapshot_date", "barrio_id", "barrio_id_posicion",
        (F.col("barrio_id") == F.col("barrio_id_posicion")).alias("coincide"),
    )


def seasonal_let_watch(categories: DataFrame) -> DataFrame:
    """Seasonal lets per scrape and neighbourhood, by the registration they declare.

    ``categories`` are licence check rows with their compliance category. ``desplazados``
    counts seasonal listings that the scrape before held in another category; it is
    NULL in the first scrape.
    """
    own = Window.partitionBy("listing_id").orderBy("snapshot_date")
    rows = categories.select(
        "snapshot_date",
        F.coalesce("barrio_id", F.lit("")).alias("barrio_id"),
        "license_type",
        (F.col("categoria") == CAT_SEASONAL).alias("seasonal"),
        F.lag("snapshot_date").over(own).alias("_last"),
        (F.lag("categoria").over(own) != CAT_SEASONAL).alias("_other"),
    )
    # Sums without the dates of other scrapes first, so that few rows meet them.
    sums = rows.groupBy("snapshot_date", "barrio_id", "_last").agg(
        F.count("*").alias("anuncios"),
        F.count_if("seasonal").alias("temporada"),
        F.count_if(F.col("seasonal") & (F.col("license_type") == "registro_nacional_no_turistico")).alias("no_turistico"),
        F.count_if(F.col("seasonal") & (F.col("license_type") == "registro_nacional_turistico")).alias("turistico"),
        F.count_if(F.col("seasonal") & F.col("_other")).alias("_moved"),
    ).checkpoint(eager=True)
    moved = F.when(F.col("_before").isNotNull(), F.when(F.col("_last") == F.col("_before"), F.col("_moved")).otherwise(0))
    counts = ("anuncios", "temporada", "no_turistico", "turistico")
    found = sums.join(neighbouring_dates(sums), "snapshot_date").groupBy("snapshot_date", "barrio_id").agg(
        *[F.sum(c).alias(c) for c in counts], F.sum(moved).alias("desplazados")
    )
    return found.select(
        "snapshot_date", "barrio_id", "anuncios", "temporada",
        (100.0 * F.col("temporada") / F.col("anuncios")).alias("pct_temporada"),
        "no_turistico", "turistico",
        (F.col("temporada") - F.col("no_turistico") - F.col("turistico")).alias("sin_registro"),
        "desplazados",
    )


def shape_areas(shapes: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """``km2`` of each ``codi`` of ``shapes``: outer rings less holes, on a sphere.

    Edges are straight in degrees. The area under an edge is its width in longitude
    times the mean sine of its latitudes; over a closed ring these add up to the
    ring's area, whichever constant is taken off the sines.
    """
    rings = shapes.select("codi", F.explode(wkt_polygons("geometria_wgs84")).alias("rings"))
    rings = rings.select("codi", F.posexplode("rings").alias("ring", "line"))
    base = F.sin(F.radians(F.get("line", 0)[1]))

    def under(a: Column, b: Column) -> Column:
        half = F.radians(b[1] - a[1]) / 2
        mean = F.sin(F.radians((a[1] + b[1]) / 2)) * F.when(half == 0, 1.0).otherwise(F.sin(half) / half)
        return F.radians(b[0] - a[0]) * (mean - base)

    strips = F.zip_with(F.slice("line", F.lit(1), F.size("line") - 1), F.slice("line", F.lit(2), F.size("line") - 1), under)
    size = F.abs(F.aggregate(strips, F.lit(0.0), lambda total, s: total + s)) * (market.earth_radius_m / 1000) ** 2
    return rings.groupBy("codi").agg(F.sum(F.when(F.col("ring") == 0, size).otherwise(-size)).alias("km2"))


def entire_home_density(
    facts: DataFrame, crosswalk: DataFrame, shapes: DataFrame, rent_quarter: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """Entire homes let per km2 and rent per m2 of every neighbourhood and quarter, and their rank correlation.

    ``facts`` carry the staged room type. Neighbourhoods without listings have a density of
    zero; without a shape it is NULL.
    """
    quarter = F.trunc("snapshot_date", "quarter").alias("quarter_start")
    homes = facts.groupBy("barrio_id", quarter).agg(
        F.count_distinct(F.when(F.col("room_type") == market.entire_home, F.col("listing_id"))).alias("enteros")
    ).checkpoint(eager=True)
    codes = crosswalk.select("barrio_id", F.col("codi_barri").cast("int").alias("codi")).distinct()
    areas = shape_areas(shapes.where("tipus = 'barri'"), market).withColumn("codi", F.col("codi").try_cast("int"))
    sized = codes.join(areas, "codi", "left").groupBy("barrio_id").agg(F.sum("km2").alias("km2"))
    # One row with the few quarters that have listings.
    quarters = F.broadcast(homes.agg(F.collect_set("quarter_start").alias("quarters")))
    every = sized.join(quarters).select("barrio_id", "km2", F.explode("quarters").alias("quarter_start"))
    count = F.coalesce("enteros", F.lit(0).cast("bigint"))
    rows = (
        every.join(homes, ["barrio_id", "quarter_start"], "left")
        .join(rent_quarter.select("barrio_id", "quarter_start", "rent_price_per_m2"), ["barrio_id", "quarter_start"], "left")
        .select(
            "quarter_start", "barrio_id", count.alias("enteros"), "km2",
            F.round(F.try_divide(count.cast("double"), F.col("km2")), 3).alias("densidad"),
            F.col("rent_price_per_m2").cast("double").alias("rent_price_per_m2"),
        )
        .checkpoint(eager=True)
    )
    both = rows.select("quarter_start", F.col("densidad").alias("x"), F.col("rent_price_per_m2").alias("y"))
    related = rank_correlation(both, "quarter_start").withColumnRenamed("rho", "correlacion")
    return rows.join(related, "quarter_start", "left").select(*rows.columns, "correlacion")
