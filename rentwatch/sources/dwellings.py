"""Statistics-office dwelling counts and the listing site's neighbourhood GeoJSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.config import DEFAULT_MARKET, Market
from rentwatch.functions import lenient_double, lenient_int
from rentwatch.operators.joins import broadcast_if_small
from rentwatch.sources.workbooks import named_cell, sheet_rows

_FEATURES_SCHEMA = (
    "struct<features: array<struct<geometry: string, "
    "properties: struct<neighbourhood: string, neighbourhood_group: string>>>>"
)


# Text columns of the landed workbooks, in the order the raw table carries them.
WORKBOOK_COLUMNS = (
    "codigo", "nivel", "nota1", "vivienda_turistica", "unidad1", "nota2", "plazas", "unidad2", "nota3",
    "plazas_por_vivienda_turistica", "unidad3", "nota4", "porcentaje_vivienda_turistica", "unidad4",
    "periodo", "prov", "prov_literal", "mun", "mun_literal", "plaza_por_vivienda_turistica",
)
# Headers that newer workbooks use for columns of the older ones.
WORKBOOK_RENAMED = {"cudis": "codigo"}

# Statistics-office workbook month abbreviations (Spanish) and their months.
WORKBOOK_MONTHS = {"FEB": 2, "MAY": 5, "AGO": 8, "NOV": 11}


def workbook_period(file_name) -> F.Column:
    """Period start of a dwelling-count file: ``..._AGO2020.xlsx`` gives 2020-08-01.

    A file whose base name starts with a ``YYYY-MM-DD`` date (extracted rows
    saved as CSV) takes that date. Anything else gives NULL.
    """
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    name = F.element_at(F.split(c, "/"), -1)
    mon = F.regexp_extract(name, r"_([A-Z]{3})(\d{4})\.xlsx$", 1)
    year = F.regexp_extract(name, r"_([A-Z]{3})(\d{4})\.xlsx$", 2)
    month = F.element_at(F.create_map(*[F.lit(x) for kv in WORKBOOK_MONTHS.items() for x in kv]), mon)
    prefix = F.regexp_extract(name, r"^(\d{4}-\d{2}-\d{2})", 1)
    return F.coalesce(
        F.when(month.isNotNull(), F.make_date(year.try_cast("int"), month, F.lit(1))),
        F.when(prefix != "", F.try_to_date(prefix, "yyyy-MM-dd")),
    )


def workbook_dwellings(files: DataFrame) -> DataFrame:
    """Raw dwelling rows of landed workbooks (path, content): the text columns, file name and period.

    The counts are on the second sheet; the first holds a title. A file whose name tells no
    period fails the read, as its rows would belong to no partition.
    """
    period = F.coalesce(
        workbook_period("path"), F.raise_error(F.concat(F.lit("no period in the name of "), "path")).cast("date")
    )
    return sheet_rows(files, 1).select(
        *[named_cell(c, WORKBOOK_RENAMED) for c in WORKBOOK_COLUMNS],
        F.col("path").alias("file_name"),
        period.alias("_snapshot_date"),
    )


def stage_dwellings(raw: DataFrame) -> DataFrame:
    """One typed row per census district and period; note and blank rows skipped.

    ``periodo`` is the period's first day taken from the file, not the text column.
    """
    return raw.where(F.col("codigo").isNotNull() & (F.col("codigo") != "")).select(
        F.col("codigo").alias("distrito_ine"),
        F.col("_snapshot_date").alias("periodo"),
        F.col("mun").alias("municipio_ine"),
        lenient_int(F.col("vivienda_turistica"), "bigint", signed=False).alias("viviendas_turisticas"),
        lenient_int(F.col("plazas"), "bigint", signed=False).alias("plazas"),
        lenient_double(F.col("porcentaje_vivienda_turistica")).alias("pct_viviendas_turisticas"),
        F.col("_loaded_at").alias("loaded_at"),
    )


def district_dwellings(
    staged: DataFrame, crosswalk: DataFrame, market: Market = DEFAULT_MARKET
) -> DataFrame:
    """The city's census-district counts attached to the crosswalk's districts.

    The district code is characters 6-7 of the census code (0 when not digits);
    unmatched rows, code 0 included, are dropped. The crosswalk's distinct
    districts are a ten-row table and are broadcast (after a size check).
    """
    districts = crosswalk.select("codi_districte", "distrito_id").distinct()
    code = F.coalesce(
        lenient_int(F.substring(F.col("distrito_ine"), 6, 2), "int", signed=False), F.lit(0)
    )
    return (
        staged.where(F.col("municipio_ine") == market.municipality)
        .withColumn("_code", code)
        .join(broadcast_if_small(districts), F.col("_code") == F.col("codi_districte"))
        .select(
            "distrito_id", "periodo", "viviendas_turisticas", "plazas", "pct_viviendas_turisticas"
        )
    )


def area_features(files: DataFrame) -> DataFrame:
    """One row per GeoJSON feature: names, geometry type and geometry as JSON text.

    Declaring ``geometry`` as a string makes the JSON reader keep the object's
    raw text, so coordinates are never re-encoded.
    """
    parsed = files.select(
        "file_name",
        F.col("_snapshot_date").alias("snapshot_date"),
        F.col("_loaded_at").alias("loaded_at"),
        F.explode(F.from_json("body", _FEATURES_SCHEMA).getField("features")).alias("f"),
    )
    return parsed.select(
        "file_name",
        F.col("f.properties.neighbourhood").alias("neighbourhood"),
        F.col("f.properties.neighbourhood_group").alias("neighbourhood_group"),
        F.get_json_object(F.col("f.geometry"), "$.type").alias("geometry_type"),
        F.col("f.geometry").alias("geometry_geojson"),
        "snapshot_date",
        "loaded_at",
    )
