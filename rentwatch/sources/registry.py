"""Municipal tourist-dwelling register: landed files to typed case-file rows.

The register arrives as one CSV per quarter whose packaging, encoding,
separator and header drift over time. The job runs in four Spark steps:

1. **decode** - one task per file turns bytes into numbered text lines. This is
   the only Python step: unzipping and charset detection have no Spark
   built-in. Each file is decoded independently, so files spread over tasks.
2. **catalogue** - per file, the header line is split and repaired with array
   expressions; the modal width of the first 500 data lines comes from a
   ``groupBy(path)`` aggregate.
3. **repair** - each data line is split and, if misaligned, re-split into
   candidates, all with array expressions; the first valid candidate wins.
4. **stage** - cells are typed with lenient casts.
"""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.config import DEFAULT_MARKET, REGISTRY_COLUMNS, Market
from rentwatch.functions import lenient_int, license_number, parse_decimal_comma
from rentwatch.operators.joins import broadcast_if_small
from rentwatch.sources.sinks import full_path

_LINES_SCHEMA = (
    "path string, modification_time timestamp, zipped boolean, encoding string, "
    "line_no int, line string"
)
_LATITUDE = "LATITUD_Y"
_FUSED_COORDS = "LONGITUD_X -LATITUD_Y"
_HEADER_RENAMES = {"DISTRICTE": "NOM_DISTRICTE", "BARRI": "NOM_BARRI"}
_MODE_SAMPLE = 500


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` at any depth: ``path`` below it, ``modification_time``, ``length`` and ``content``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    start = len(full_path(spark, folder).rstrip("/")) + 2
    return files.select(
        F.substring("path", start, 1 << 30).alias("path"), F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def _decode_one(content: bytes) -> tuple[bool, str, str]:
    zipped = content[:2] == b"PK"
    if zipped:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            content = z.read(z.namelist()[0])
    try:
        text = content.decode("utf-8")
        encoding = "utf-8"
        if text.startswith("\ufeff"):
            text = text[1:]
    except UnicodeDecodeError:
        text = content.decode("latin-1")
        encoding = "latin-1"
    return zipped, encoding, text


# Lines handed on at once, so that a task holds one file's text and few rows of it.
_LINES_AT_ONCE = 20_000


def _decode_batches(batches):
    for pdf in batches:
        for path, mtime, content in zip(pdf["path"], pdf["modification_time"], pdf["content"]):
            zipped, encoding, text = _decode_one(bytes(content))
            lines = [line for line in text.splitlines() if line.strip()]
            for at in range(0, len(lines), _LINES_AT_ONCE):
                part = lines[at : at + _LINES_AT_ONCE]
                yield pd.DataFrame({
                    "path": path,
                    "modification_time": mtime,
                    "zipped": zipped,
                    "encoding": encoding,
                    "line_no": range(at, at + len(part)),
                    "line": part,
                })


def decode_files(files: DataFrame) -> DataFrame:
    """Numbered non-blank text lines of every landed file.

    Unzips the first member when the bytes start ``PK``; decodes UTF-8 (dropping
    a BOM), else Latin-1. ``line_no`` counts non-blank lines from 0 (the header).
    Files are spread one per row over tasks before decoding.
    """
    # Hash-partition by path so files spread over tasks however the input
    # table was laid out (a single row group would otherwise be one task).
    return (
        files.select("path", "modification_time", "content")
        .repartition("path")
        .mapInPandas(_decode_batches, _LINES_SCHEMA)
    )


def _unquote(c: Column) -> Column:
    inner = F.regexp_extract(c, r'^"(.*)"$', 1)
    return F.when(c.rlike(r'^".*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)


def _split(line: Column, d: str) -> Column:
    # Every cell is matched together with the delimiter before it (one is
    # prepended), so no match is empty and empty leading cells are kept. Possessive
    # quantifiers keep long quoted cells off the matcher's stack.
    pattern = f'{d}("(?:[^"]++|"")*+"(?={d}|$)|[^{d}]*)'
    raw = F.regexp_extract_all(F.concat(F.lit(d), line), F.lit(pattern), 1)
    return F.transform(raw, _unquote)


def csv_cells(line: Column, delimiter: Column) -> Column:
    """CSV cells of ``line`` split on ``delimiter`` (``,`` or ``;``), honouring double quotes."""
    return F.when(delimiter == ";", _split(line, ";")).otherwise(_split(line, ","))


def snapshot_date_of(path: Column, modification_time: Column) -> Column:
    """Last day of quarter Q for a file name holding ``YYYY_QT``, else the modification day."""
    name = F.element_at(F.split(path, "/"), -1)
    year = F.regexp_extract(name, r"(\d{4})_(\d)T", 1)
    quarter = F.regexp_extract(name, r"(\d{4})_(\d)T", 2)
    quarter_end = F.last_day(
        F.make_date(year.try_cast("int"), quarter.try_cast("int") * 3, F.lit(1))
    )
    return F.when(year != "", quarter_end).otherwise(F.to_date(modification_time))


def _rename(h: Column) -> Column:
    def renamed(c: Column) -> Column:
        out = c
        for old, new in _HEADER_RENAMES.items():
            out = F.when(c == old, F.lit(new)).otherwise(out)
        return out

    return F.transform(h, renamed)


def catalogue(lines: DataFrame) -> DataFrame:
    """Per file: snapshot date, packaging, encoding, delimiter and repaired header.

    Also returns ``glued``, the cells of a first data row glued to the header
    (NULL when there is none), for :func:`data_lines`.
    """
    first = lines.where(F.col("line_no") == 0).select(
        "path",
        "modification_time",
        "zipped",
        "encoding",
        F.when(F.instr("line", ";") > 0, F.lit(";")).otherwise(F.lit(",")).alias("delimiter"),
        F.col("line").alias("_first"),
    )
    cells = csv_cells(F.col("_first"), F.col("delimiter"))
    # 1-based position of a cell that starts with LATITUD_Y but is longer (0 if none).
    glued_at = F.array_position(
        F.transform(cells, lambda c: c.startswith(_LATITUDE) & (c != _LATITUDE)), True
    )
    head = F.when(
        glued_at > 0,
        F.concat(F.slice(cells, 1, glued_at - 1), F.array(F.lit(_LATITUDE))),
    ).otherwise(cells)
    glued = F.when(
        glued_at > 0,
        F.concat(
            F.array(F.substring(F.element_at(cells, glued_at.cast("int")), len(_LATITUDE) + 1, 1 << 30)),
            F.slice(cells, glued_at + 1, F.size(cells)),
        ),
    )
    headers = first.select(
        "path", "modification_time", "zipped", "encoding", "delimiter",
        _rename(head).alias("_header"), glued.alias("glued"), "_first",
    )
    # Modal cell count of the first 500 data lines (the glued row is the first).
    sample = lines.where(F.col("line_no") <= _MODE_SAMPLE)
    data = data_lines(sample, headers.select("path", "delimiter", "glued"))
    widths = (
        data.where(F.col("line_no") <= _MODE_SAMPLE - 1)
        .select("path", F.size("cells").alias("w"))
        .groupBy("path")
        .agg(F.mode("w", deterministic=True).alias("w"))
    )
    h = F.col("_header")
    width = F.size(h)
    split_fused = F.flatten(
        F.transform(
            h,
            lambda c: F.when(
                c == _FUSED_COORDS, F.array(F.lit("LONGITUD_X"), F.lit(_LATITUDE))
            ).otherwise(F.array(c)),
        )
    )
    ends_with_coords = (F.element_at(h, -2) == "LONGITUD_X") & (F.element_at(h, -1) == _LATITUDE)
    insert_licence = F.concat(
        F.slice(h, 1, width - 2),
        F.array(
            F.lit("NUMERO_REGISTRE_GENERALITAT"),
            F.lit("NUMERO_PLACES"),
            F.lit("LONGITUD_X"),
            F.lit(_LATITUDE),
        ),
    )
    header = (
        F.when((F.col("w") == width + 1) & F.array_contains(h, _FUSED_COORDS), split_fused)
        .when(
            (F.col("w") == width + 2)
            & ~F.array_contains(h, "NUMERO_REGISTRE_GENERALITAT")
            & F.coalesce(ends_with_coords, F.lit(False)),
            insert_licence,
        )
        .otherwise(h)
    )
    return headers.join(widths, "path", "left").select(
        "path",
        snapshot_date_of(F.col("path"), F.col("modification_time")).alias("snapshot_date"),
        "zipped",
        "encoding",
        "delimiter",
        header.alias("header"),
        "glued",
    )


def data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines with their cells: every line after the header, plus a glued first row.

    ``line_no`` is renumbered from 0 over data lines. ``headers`` carries
    ``path``, ``delimiter`` and ``glued`` per file and is small (one row per file).
    """
    body = lines.where(F.col("line_no") > 0).join(headers, "path").select(
        "path",
        (F.col("line_no") - F.when(F.col("glued").isNull(), 1).otherwise(0)).alias("line_no"),
        "line",
        "delimiter",
        csv_cells(F.col("line"), F.col("delimiter")).alias("cells"),
    )
    glued = headers.where(F.col("glued").isNotNull()).select(
        "path",
        F.lit(0).alias("line_no"),
        F.when(F.col("delimiter") == ";", F.array_join("glued", ";"))
        .otherwise(F.array_join("glued", ","))
        .alias("line"),
        "delimiter",
        F.col("glued").alias("cells"),
    )
    return body.unionByName(glued)


def _cell(header: Column, cand: Column, name: str) -> Column:
    pos = F.array_position(header, name)
    return F.when(pos > 0, F.element_at(cand, pos.cast("int"))).otherwise(F.lit(""))


def _valid(header: Column, cand: Column, market: Market) -> Column:
    """Width matches; licence blank or HUTB[-]digits; coordinates blank or in the city box."""
    lic = _cell(header, cand, "NUMERO_REGISTRE_GENERALITAT")

    def coord_ok(name: str, lo: float, hi: float) -> Column:
        v = _cell(header, cand, name)
        num = parse_decimal_comma(v)
        return (v == "") | F.coalesce(num.between(lo, hi), F.lit(False))

    return (
        (F.size(cand) == F.size(header))
        & F.coalesce(lic.rlike(r"^(HUTB-?[0-9]+)?\z"), F.lit(False))
        & coord_ok("LONGITUD_X", *market.lon_range)
        & coord_ok(_LATITUDE, *market.lat_range)
    )


def _trimmed(cells: Column) -> Column:
    return F.transform(cells, lambda c: F.trim(c))


def repair_lines(data: DataFrame, cat: DataFrame, market: Market = DEFAULT_MARKET) -> DataFrame:
    """Accept or repair each data line: (path, snapshot_date, header, line_no, cells, status).

    A line as wide as the header is kept untouched (``ok``). Otherwise trimmed
    candidates are tried in order: split on ``;``; split on ``,`` and ``;``;
    and, when the quoted split is too wide, the surplus cells rejoined into
    ``NOM_BARRI``. The first valid one is kept (``repaired``); with none the
    line is ``dropped`` (cells NULL).
    """
    df = data.join(broadcast_if_small(cat.select("path", "snapshot_date", "header")), "path")
    h, row, line = F.col("header"), F.col("cells"), F.col("line")
    extra = F.size(row) - F.size(h)
    nb = F.array_position(h, "NOM_BARRI").cast("int")
    # Cells before NOM_BARRI, the surplus rejoined with commas, then the rest.
    rejoined = F.concat(
        F.slice(row, 1, nb - 1),
        F.array(F.array_join(F.slice(row, nb, extra + 1), ",")),
        F.slice(row, nb + extra + 1, F.greatest(F.size(row), F.lit(1))),
    )
    candidates = [
        _trimmed(F.split(line, ";", -1)),
        _trimmed(F.split(line, "[,;]", -1)),
        F.when((extra > 0) & (nb > 0), _trimmed(rejoined)),
    ]
    # The check is written once and applied to each candidate. Spelt out per candidate it
    # makes the generated code so long that the JVM only interprets it.
    chosen = F.get(F.filter(F.array(*candidates), lambda c: F.coalesce(_valid(h, c, market), F.lit(False))), 0)
    exact = F.size(row) == F.size(h)
    return df.select(
        "path",
        "snapshot_date",
        "header",
        "line_no",
        F.when(exact, row).otherwise(chosen).alias("cells"),
        F.when(exact, "ok").when(chosen.isNotNull(), "repaired").otherwise("dropped").alias("status"),
    )


def registry_rows(repaired: DataFrame) -> DataFrame:
    """Accepted lines as named columns; a column the file lacks is NULL, a blank cell ``''``."""
    ok = repaired.where(F.col("status") != "dropped")
    h, cells = F.col("header"), F.col("cells")
    cols = []
    for name in REGISTRY_COLUMNS:
        cols.append(F.get(cells, (F.array_position(h, name) - 1).cast("int")).alias(name))
    return ok.select("path", "snapshot_date", *cols)


def load_registry(files: DataFrame, market: Market = DEFAULT_MARKET) -> tuple[DataFrame, DataFrame]:
    """(catalogue, repaired lines) of every landed register file.

    Decoded lines are read three times (header, modal width, repair), so they
    are checkpointed once to the session's checkpoint directory: the Python
    decoding runs once per file and the lineage is cut before the repair.
    Lines are dealt evenly over tasks first, as the register has few and large files.
    """
    lines = decode_files(files).repartition("path", "line_no").checkpoint(eager=True)
    # One row per file, read by the data-line split and by the repair.
    cat = catalogue(lines).checkpoint(eager=True)
    data = data_lines(lines, broadcast_if_small(cat.select("path", "delimiter", "glued")))
    return cat, repair_lines(data, cat, market)


def ingest_report(repaired: DataFrame) -> DataFrame:
    """Per file: data lines loaded (kept or repaired), repaired and dropped."""
    return repaired.groupBy("path").agg(
        F.count_if(F.col("status") != "dropped").alias("loaded"),
        F.count_if(F.col("status") == "repaired").alias("repaired"),
        F.count_if(F.col("status") == "dropped").alias("dropped"),
    )


def stage_registry(rows: DataFrame) -> DataFrame:
    """Typed register rows; filler rows without a case-file id are dropped."""
    return rows.where(F.col("N_EXPEDIENT").isNotNull() & (F.col("N_EXPEDIENT") != "")).select(
        F.col("N_EXPEDIENT").alias("expediente"),
        "snapshot_date",
        F.col("NUMERO_REGISTRE_GENERALITAT").alias("hut_registro"),
        license_number(F.col("NUMERO_REGISTRE_GENERALITAT"), anchored=True).alias("hutb_num"),
        lenient_int(F.col("CODI_BARRI"), "tinyint", signed=False).alias("codi_barri"),
        F.nullif(F.col("NOM_BARRI"), F.lit("")).alias("nom_barri"),
        lenient_int(F.col("NUMERO_PLACES"), "smallint", signed=False).alias("plazas"),
        parse_decimal_comma(F.col("LONGITUD_X")).alias("longitude"),
        parse_decimal_comma(F.col("LATITUD_Y")).alias("latitude"),
    )
