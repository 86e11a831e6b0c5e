"""Rows of landed XLSX workbooks whose headers change from file to file."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS_SCHEMA = "path string, header array<string>, cells array<string>"
# Rows handed on at once, so that a task holds one file and few rows of it.
_ROWS_AT_ONCE = 5_000
_RELATION_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_STRICT_RELATION_ID = "{http://purl.oclc.org/ooxml/officeDocument/relationships}id"


def _text(node: ElementTree.Element) -> str:
    """A string's text, in one piece or in formatted runs; reading aids are left out."""
    return "".join(t.text or "" for t in (*node.findall("{*}t"), *node.findall("{*}r/{*}t")))


def _sheet_part(book: zipfile.ZipFile, position: int) -> str:
    """The member that holds the sheet shown at ``position``, counted from 0."""
    sheet = ElementTree.fromstring(book.read("xl/workbook.xml")).findall("{*}sheets/{*}sheet")[position]
    wanted = sheet.get(_RELATION_ID) or sheet.get(_STRICT_RELATION_ID)
    relations = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in relations if r.get("Id") == wanted)
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _column(reference: str) -> int:
    """Position of a cell such as ``AB12``, counted from 0."""
    at = 0
    for letter in re.match("[A-Z]+", reference)[0]:
        at = at * 26 + ord(letter) - 64
    return at - 1


def _cell(cell: ElementTree.Element, shared: list[str]) -> str | None:
    if cell.get("t") == "inlineStr":
        return _text(cell.find("{*}is")) or None
    value = cell.findtext("{*}v")
    return (shared[int(value)] if value and cell.get("t") == "s" else value) or None


def _sheet_rows(content: bytes, position: int) -> Iterator[list[str | None]]:
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = "xl/sharedStrings.xml"
        shared = [_text(s) for s in ElementTree.fromstring(book.read(strings))] if strings in book.namelist() else []
        with book.open(_sheet_part(book, position)) as part:
            parents = []
            for event, node in ElementTree.iterparse(part, ("start", "end")):
                if event == "start":
                    parents.append(node)
                    continue
                parents.pop()
                if node.tag.endswith("}row"):
                    row: list[str | None] = []
                    for cell in node.findall("{*}c"):
                        at = _column(cell.get("r")) if cell.get("r") else len(row)
                        row += [None] * (at - len(row)) + [_cell(cell, shared)]
                    yield row
                    parents[-1].clear()


def sheet_rows(files: DataFrame, position: int) -> DataFrame:
    """Rows of one sheet (counted from 0) of every workbook in ``files`` (path, content).

    The sheet's first row is the ``header`` of all its others. ``cells`` are the texts as
    stored, NULL where empty; rows may be shorter than the header. Rows whose first cell is
    empty are left out. Files are spread over tasks.
    """

    def read(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = _sheet_rows(bytes(content), position)
                header, found = next(rows, []), []
                for row in rows:
                    if row and row[0]:
                        found.append(row)
                    if len(found) == _ROWS_AT_ONCE:
                        yield pd.DataFrame({"path": path, "header": [header] * len(found), "cells": found})
                        found = []
                yield pd.DataFrame({"path": path, "header": [header] * len(found), "cells": found})

    return files.select("path", "content").repartition("path").mapInPandas(read, _ROWS_SCHEMA)


def named_cell(name: str, renamed: dict[str, str]) -> Column:
    """The cell under the header ``name``, in any case, with blanks for ``_``; NULL if the sheet has no such column.

    ``renamed`` maps headers of some files to the names that the others use.
    """
    names = [name, *[old for old, new in renamed.items() if new == name]]
    header = F.transform("header", lambda h: F.replace(F.lower(F.trim(h)), F.lit(" "), F.lit("_")))
    position = F.coalesce(*[F.nullif(F.array_position(header, n), F.lit(0)) for n in names])
    return F.get("cells", (position - 1).cast("int")).alias(name)
