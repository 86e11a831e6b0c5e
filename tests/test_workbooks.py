"""Dwelling counts read from workbooks made up for the test, the way spreadsheet programs write them."""

import os
import tempfile
import zipfile

import pytest

from rentwatch.plans import jobs
from rentwatch.sources.dwellings import WORKBOOK_COLUMNS, stage_dwellings

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def land(folder, name, sheet, shared=""):
    """A workbook whose second sheet in order is its first part."""
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{OFFICE}"><sheets><sheet name="Title" r:id="r2"/>'
        '<sheet name="Counts" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="r1" Target="worksheets/sheet1.xml"/><Relationship Id="r2" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN}><sheetData/></worksheet>",
    }
    if shared:
        parts["xl/sharedStrings.xml"] = f"<sst {MAIN}>{shared}</sst>"
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        for part, text in parts.items():
            z.writestr(part, text)


def inline(*texts):
    return f"<row>{''.join(f'<c t="inlineStr"><is><t>{t}</t></is></c>' if t else '<c/>' for t in texts)}</row>"


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="rentwatch-workbooks-", dir="/tmp")


def load(spark, folder):
    rows = jobs.load_landed_workbooks(spark, f"{folder}/landed", f"{folder}/dwelling_counts.parquet")
    assert rows.columns == [*WORKBOOK_COLUMNS, "file_name", "_snapshot_date", "_loaded_at"]
    assert rows.where("_loaded_at IS NULL").isEmpty()
    found = [(str(r["_snapshot_date"]), r["file_name"], r["codigo"], r["mun"], r["plazas"]) for r in rows.collect()]
    return sorted(found, key=str)


def test_headers_that_change_between_periods(spark, folder):
    old = inline(" CODIGO ", "Mun", "Plazas") + inline("0801901", "08019", " 10 ") * 2 + inline("", "08019", "9") + inline("Note")
    land(f"{folder}/landed", "a/counts_AGO2020.xlsx", old)
    # Cells by reference, with gaps; shared and formatted strings; a number; columns in another order.
    new = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c><c r="AA1" t="s"><v>2</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>3</v></c><c r="C3"><v>12</v></c></row>'
        '<row r="4"><c r="A4" t="s"><v>3</v></c><c r="AA4" t="s"><v>4</v></c></row>'
    )
    strings = ["<t>CUDIS</t>", "<t>PLAZAS</t>", "<t>MUN</t>", "<r><t>0801</t></r><r><t>902</t></r><rPh><t>x</t></rPh>", "<t>08019</t>"]
    land(f"{folder}/landed", "b/counts_FEB2023.xlsx", new, "".join(f"<si>{s}</si>" for s in strings))
    expected = [
        ("2020-08-01", "a/counts_AGO2020.xlsx", "0801901", "08019", " 10 "),
        ("2020-08-01", "a/counts_AGO2020.xlsx", "0801901", "08019", " 10 "),
        ("2020-08-01", "a/counts_AGO2020.xlsx", "Note", None, None),
        ("2023-02-01", "b/counts_FEB2023.xlsx", "0801902", "08019", None),
        ("2023-02-01", "b/counts_FEB2023.xlsx", "0801902", None, "12"),
    ]
    expected.sort(key=str)
    assert load(spark, folder) == expected
    assert load(spark, folder) == expected
    assert stage_dwellings(spark.read.parquet(f"{folder}/dwelling_counts.parquet")).count() == 5


def test_a_period_that_lands_again_is_replaced_whole(spark, folder):
    land(f"{folder}/landed", "counts_MAY2021.xlsx", inline("CODIGO", "PLAZAS") + inline("1", "5") + inline("2", "6"))
    land(f"{folder}/landed", "counts_NOV2021.xlsx", inline("CODIGO", "PLAZAS") + inline("1", "7"))
    assert len(load(spark, folder)) == 3
    land(f"{folder}/landed", "counts_MAY2021.xlsx", inline("CODIGO", "PLAZAS") + inline("2", "8"))
    assert [(day, code, beds) for day, _, code, _, beds in load(spark, folder)] == [
        ("2021-05-01", "2", "8"), ("2021-11-01", "1", "7"),
    ]


def test_a_name_without_a_period_fails_the_load(spark, folder):
    land(f"{folder}/landed", "counts.xlsx", inline("CODIGO") + inline("1"))
    with pytest.raises(Exception, match="no period in the name of counts.xlsx"):
        load(spark, folder)
