"""Map layers as GeoJSON text: area polygons with rents, and listing points.

Geometry text is built with string and JSON functions on executors. A WKT
polygon's parentheses already nest like GeoJSON's coordinate arrays, so the
conversion rewrites each ``x y`` pair as ``[x,y]`` and the parentheses as
brackets, then round-trips through a typed array to normalise the numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.functions import format_measure, html_escape, short_license
from rentwatch.operators.joins import broadcast_if_small

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def _wkt_parts(wkt) -> tuple[F.Column, F.Column]:
    """A WKT geometry's kind in capitals and its coordinates as nested JSON arrays."""
    c = F.col(wkt) if isinstance(wkt, str) else wkt
    kind = F.upper(F.regexp_extract(c, r"^\s*([A-Za-z]+)", 1))
    body = F.regexp_replace(c, r"^\s*[A-Za-z]+\s*", "")
    pairs = F.regexp_replace(body, rf"({_NUM})\s+({_NUM})", "[$1,$2]")
    return kind, F.translate(pairs, "()", "[]")


_POLYGON = "array<array<array<double>>>"


def wkt_polygons(wkt) -> F.Column:
    """The polygons of a WKT ``POLYGON`` or ``MULTIPOLYGON``: rings of [x, y] points, the outer one first."""
    kind, nested = _wkt_parts(wkt)
    return F.when(kind == "POLYGON", F.array(F.from_json(nested, _POLYGON))).when(
        kind == "MULTIPOLYGON", F.from_json(nested, f"array<{_POLYGON}>")
    )


def wkt_to_geojson(wkt) -> F.Column:
    """GeoJSON geometry text of a WKT ``POLYGON`` or ``MULTIPOLYGON`` (holes included)."""
    kind, nested = _wkt_parts(wkt)
    polygon = F.to_json(F.from_json(nested, _POLYGON))
    multi = F.to_json(F.from_json(nested, f"array<{_POLYGON}>"))
    return (
        F.when(kind == "POLYGON", F.concat(F.lit('{"type":"Polygon","coordinates":'), polygon, F.lit("}")))
        .when(
            kind == "MULTIPOLYGON",
            F.concat(F.lit('{"type":"MultiPolygon","coordinates":'), multi, F.lit("}")),
        )
    )


def area_geojson(shapes: DataFrame) -> DataFrame:
    """One GeoJSON geometry per neighbourhood or district shape."""
    return shapes.select(
        "tipus", "codi", "nom", wkt_to_geojson("geometria_wgs84").alias("geometry_geojson")
    )


def _props_json(*cols: F.Column) -> F.Column:
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def choropleth_features(geometries: DataFrame, classes: DataFrame) -> DataFrame:
    """One GeoJSON Feature per area with its rents and rent class; areas without data kept.

    ``classes`` is one row per (nivel, codi) and is bounded by the number of
    areas; the shapes join it on the code written without leading zeros.
    """
    rent = classes.select(
        F.col("nivel").alias("_nivel"),
        F.col("codi").alias("_codi"),
        "nombre",
        "eur_m2",
        "eur_mes",
        "clase",
    )
    code = F.col("codi").try_cast("int").cast("string")
    joined = geometries.join(
        broadcast_if_small(rent),
        (F.col("tipus") == F.col("_nivel")) & (code == F.col("_codi")),
        "left",
    )
    props = _props_json(
        F.coalesce(F.col("nombre"), F.lit("—")).alias("Zona"),
        F.when(F.col("eur_m2").isNotNull(), F.format_string("%.1f", F.col("eur_m2")))
        .otherwise(F.lit("—"))
        .alias("€/m²"),
        F.when(F.col("eur_mes").isNotNull(), F.format_number(F.col("eur_mes"), 0))
        .otherwise(F.lit("—"))
        .alias("€/mes"),
        F.col("eur_m2").alias("_v"),
        F.col("clase").alias("clase"),
    )
    feature = F.concat(
        F.lit('{"type":"Feature","geometry":'),
        F.coalesce(F.col("geometry_geojson"), F.lit("null")),
        F.lit(',"properties":'),
        props,
        F.lit("}"),
    )
    return joined.select("tipus", "codi", feature.alias("feature"))


def listing_point_features(detail: DataFrame, link_base: str = "https://www.airbnb.com/rooms/") -> DataFrame:
    """One GeoJSON point per located listing, layered by compliance category.

    Listings with a declared licence number carry five more register properties.
    """
    label = F.coalesce(F.nullif(F.col("name"), F.lit("")), F.col("listing_id").cast("string"))
    anchor = F.concat(
        F.lit("<a href='" + link_base),
        F.col("listing_id").cast("string"),
        F.lit("' target='_blank'>"),
        F.substring(html_escape(label), 1, 60),
        F.lit("</a>"),
    )
    base = [
        anchor.alias("Anuncio"),
        F.col("barrio_label").alias("Barrio"),
        F.col("room_type").alias("Tipo"),
        format_measure("price", " $").alias("Precio/noche"),
        format_measure("minimum_nights").alias("Noches mín."),
        format_measure("accommodates").alias("Plazas"),
        short_license(F.col("license")).alias("Licencia"),
        F.col("categoria").alias("Situación"),
        format_measure("anuncios_host").alias("Anuncios del host"),
    ]
    register = [
        F.when(F.col("hutb_en_registro"), F.lit("sí")).otherwise(F.lit("no")).alias("HUTB en registro"),
        format_measure("hutb_plazas_registro").alias("Plazas registro"),
        format_measure("hutb_distancia_m", " m").alias("Distancia registro"),
        format_measure("n_anuncios_misma_licencia").alias("Anuncios mismo HUTB"),
        format_measure("n_hosts_misma_licencia").alias("Hosts mismo HUTB"),
    ]
    props = F.when(F.col("hutb_num").isNotNull(), _props_json(*base, *register)).otherwise(
        _props_json(*base)
    )
    point = F.to_json(
        F.struct(
            F.lit("Point").alias("type"),
            F.array(F.col("longitude"), F.col("latitude")).alias("coordinates"),
        )
    )
    feature = F.concat(
        F.lit('{"type":"Feature","geometry":'), point, F.lit(',"properties":'), props, F.lit("}")
    )
    return detail.select("listing_id", F.col("categoria").alias("layer"), feature.alias("feature"))


def write_area_collections(features: DataFrame, layer_col: str, path: str) -> None:
    """Write one FeatureCollection file per layer of *area* features.

    Only for layers bounded by the city's areas (a few dozen polygons per
    level): each layer's features are gathered into one document.
    """
    text = features.groupBy(layer_col).agg(
        F.concat(
            F.lit('{"type":"FeatureCollection","features":['),
            F.array_join(F.array_sort(F.collect_list("feature")), ","),
            F.lit("]}"),
        ).alias("value")
    )
    text.coalesce(1).write.mode("errorifexists").partitionBy(layer_col).text(path)


def write_feature_sequence(features: DataFrame, layer_col: str, path: str) -> None:
    """Write point features as newline-delimited GeoJSON, one folder per layer.

    A layer can hold a third of all listings, so its features are never
    gathered into one document or one task: each task writes its share of a
    layer as one feature per line (the GeoJSON text sequence layout).
    """
    features.select(layer_col, F.col("feature").alias("value")).write.mode(
        "errorifexists"
    ).partitionBy(layer_col).text(path)
