"""Sources: files built by the tests, read back and compared with their rows."""

from __future__ import annotations

import csv
import io
import math
import os
import tempfile
import zipfile

import pytest

from screenlab.sources.archives import list_archive_members, read_zipped_csv
from screenlab.sources.csv import read_csv
from screenlab.sources.workbooks import read_workbooks

SCHEMA = "name string, n bigint, x double"
# Made-up rows for the test: commas, quotes, white space, tokens and NaN.
ROWS = [
    ["plain", "1", "1.5"],
    ["with, comma", "2", "NaN"],
    ['with "quote"', "", "2.25"],
    [" padded ", "3", ""],
    ["NA", "4", "-0.5"],
    ["n/a ", "5", "1e-3"],
]
EXPECTED = [
    ("plain", 1, 1.5),
    ("with, comma", 2, None),
    ('with "quote"', None, 2.25),
    (" padded ", 3, None),
    (None, 4, -0.5),
    ("n/a ", 5, 0.001),
]


def _csv_text(rows) -> str:
    buf = io.StringIO()
    w = csv.writer(buf)
    w.writerow(["name", "n", "x"])
    w.writerows(rows)
    return buf.getvalue()


def _norm(rows):
    return sorted((tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows), key=str)


def test_csv_folder_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-src-")
    for i, part in enumerate([ROWS[:3], ROWS[3:]]):
        with open(os.path.join(folder, f"part{i}.csv"), "w", newline="") as fh:
            fh.write(_csv_text(part))
    got = read_csv(spark, folder, SCHEMA).collect()
    assert _norm(got) == _norm(EXPECTED)


def test_csv_rejects_non_numbers(spark):
    folder = tempfile.mkdtemp(prefix="csv-bad-")
    with open(os.path.join(folder, "bad.csv"), "w") as fh:
        fh.write("name,n,x\nx,notanumber,1\n")
    with pytest.raises(Exception, match="column n"):
        read_csv(spark, folder, SCHEMA).collect()


def test_zip_reads_first_csv_member_only(spark):
    folder = tempfile.mkdtemp(prefix="zip-src-")
    with zipfile.ZipFile(os.path.join(folder, "one.zip"), "w") as zf:
        zf.writestr("readme.txt", "made up for the test")
        zf.writestr("A.CSV", _csv_text(ROWS[:2]))
        zf.writestr("b.csv", _csv_text(ROWS[2:]))
    with zipfile.ZipFile(os.path.join(folder, "two.zip"), "w") as zf:
        zf.writestr("dir/rest.csv", _csv_text(ROWS[2:]))
    got = read_zipped_csv(spark, folder, SCHEMA).collect()
    assert _norm(got) == _norm(EXPECTED)
    listing = sorted(tuple(r) for r in list_archive_members(spark, folder).collect())
    assert [(os.path.basename(p), i, m) for p, i, m in listing] == [
        ("one.zip", 0, "readme.txt"),
        ("one.zip", 1, "A.CSV"),
        ("one.zip", 2, "b.csv"),
        ("two.zip", 0, "dir/rest.csv"),
    ]
    assert listing[0][0] == os.path.join(folder, "one.zip")


def test_huge_archive_is_opened_in_place(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="zip huge%20-"), "a b.zip")
    with open(path, "wb") as fh:
        fh.truncate(3 << 30)  # a hole that takes no disk, and more than Spark can hold as one value
    with zipfile.ZipFile(path, "a") as zf:
        zf.writestr("a.csv", _csv_text(ROWS))
    assert [tuple(r) for r in list_archive_members(spark, path).collect()] == [(path, 0, "a.csv")]
    assert _norm(read_zipped_csv(spark, path, SCHEMA).collect()) == _norm(EXPECTED)


def test_zip_without_csv_and_non_zip_fail_by_name(spark):
    folder = tempfile.mkdtemp(prefix="zip-bad-")
    with zipfile.ZipFile(os.path.join(folder, "nocsv.zip"), "w") as zf:
        zf.writestr("readme.txt", "made up for the test")
    with pytest.raises(Exception, match="nocsv.zip"):
        read_zipped_csv(spark, folder, SCHEMA).collect()
    other = tempfile.mkdtemp(prefix="zip-not-")
    with open(os.path.join(other, "fake.zip"), "wb") as fh:
        fh.write(b"not an archive")
    with pytest.raises(Exception, match="fake.zip"):
        list_archive_members(spark, other).collect()


def _sheet(rows_xml: str) -> str:
    return (
        '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        f"<sheetData>{rows_xml}</sheetData></worksheet>"
    )


def write_test_workbook(path: str) -> None:
    """A two-sheet workbook, made up for the test: shared and inline strings,
    a blank header cell, missing cells and a blank row."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    first = _sheet(
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>flag</t></is></c></row>'
        '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>1001</v></c><c r="C2" t="inlineStr"><is><t>Y</t></is></c></row>'
        '<row r="3"><c r="A3" t="s"><v>3</v></c><c r="C3" t="s"><v>4</v></c></row>'
        '<row r="4"></row>'
        '<row r="5"><c r="A5" t="s"><v>2</v></c><c r="B5"><v>7.5</v></c></row>'
    )
    second = _sheet(
        '<row r="1"><c r="A1" t="inlineStr"><is><t>code</t></is></c></row>'
        '<row r="2"><c r="A2" t="inlineStr"><is><t>BRCA</t></is></c><c r="B2" t="inlineStr"><is><t>Breast</t></is></c></row>'
    )
    sst = "".join(f"<si><t>{t}</t></si>" for t in ["name", "key", "line one", "line two", "N"])
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="Lines" sheetId="1" r:id="rId1"/>'
            f'<sheet name="Decode" sheetId="2" r:id="rId2"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        )
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{sst}</sst>')
        zf.writestr("xl/worksheets/sheet1.xml", first)
        zf.writestr("xl/worksheets/sheet2.xml", second)


def test_workbook_sheets(spark):
    folder = tempfile.mkdtemp(prefix="xlsx-src-")
    write_test_workbook(os.path.join(folder, "lines.xlsx"))
    first = read_workbooks(spark, folder)
    assert [(f.name, f.dataType.simpleString()) for f in first.schema.fields] == [
        ("name", "string"),
        ("key", "double"),
        ("flag", "string"),
    ]
    assert sorted(first.collect(), key=str) == sorted(
        [("line one", 1001.0, "Y"), ("line two", None, "N"), (None, None, None), ("line one", 7.5, None)], key=str
    )
    decode = read_workbooks(spark, folder, "Decode")
    assert decode.columns == ["code", "UNNAMED_1"]
    assert [tuple(r) for r in decode.collect()] == [("BRCA", "Breast")]
    with pytest.raises(ValueError, match="no workbook .* has a sheet"):
        read_workbooks(spark, folder, "Missing")


def test_workbooks_without_the_named_sheet_add_no_rows(spark):
    folder = tempfile.mkdtemp(prefix="xlsx-some-")
    write_test_workbook(os.path.join(folder, "lines.xlsx"))
    _one_sheet_workbook(os.path.join(folder, "other.xlsx"), [["code"], ["c1"]])
    assert [tuple(r) for r in read_workbooks(spark, folder, "Decode").collect()] == [("BRCA", "Breast")]


def test_empty_rows_before_the_last_cell_stay(spark):
    folder = tempfile.mkdtemp(prefix="xlsx-gaps-")
    _one_sheet_workbook(os.path.join(folder, "a.xlsx"), [["x"], [], ["one"], [], [], ["two"], [], []])
    assert sorted((r["x"] for r in read_workbooks(spark, folder).collect()), key=str) == [None, None, None, "one", "two"]


def _one_sheet_workbook(path: str, rows: list[list[str]]) -> None:
    """A workbook of text cells, made up for the test."""
    cells = lambda row: "".join(f'<c t="inlineStr"><is><t>{x}</t></is></c>' for x in row)
    main, rel = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        zf.writestr("xl/worksheets/sheet1.xml", _sheet("".join(f"<row>{cells(row)}</row>" for row in rows)))


def test_workbook_columns_are_matched_by_name(spark):
    folder = tempfile.mkdtemp(prefix="xlsx-order-")
    _one_sheet_workbook(os.path.join(folder, "a.xlsx"), [["code", "name"], ["c1", "n1"]])
    _one_sheet_workbook(os.path.join(folder, "b.xlsx"), [["name", "code", "note"], ["n2", "c2", "x"]])
    found = read_workbooks(spark, folder).select("code", "name", "note").collect()
    assert sorted(map(tuple, found)) == [("c1", "n1", None), ("c2", "n2", "x")]
    _one_sheet_workbook(os.path.join(folder, "c.xlsx"), [["name", "name"], ["n3", "n3"]])
    with pytest.raises(Exception, match="repeats a column name"):
        read_workbooks(spark, folder).collect()


def test_workbook_cell_kinds(spark):
    """Made up for the test: boolean, formula-string and numeric cells in one text column."""
    folder = tempfile.mkdtemp(prefix="xlsx-kinds-")
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet = _sheet(
        '<row r="1"><c r="A1" t="inlineStr"><is><t>mixed</t></is></c><c r="B1" t="inlineStr"><is><t>num</t></is></c></row>'
        '<row r="2"><c r="A2" t="b"><v>1</v></c><c r="B2"><v>2.5</v></c></row>'
        '<row r="3"><c r="A3" t="str"><f>A1</f><v>from formula</v></c><c r="B3"><v>-1</v></c></row>'
        '<row r="4"><c r="A4"><v>42</v></c></row>'
    )
    with zipfile.ZipFile(os.path.join(folder, "kinds.xlsx"), "w") as zf:
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="Only" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
    df = read_workbooks(spark, folder, 0)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [("mixed", "string"), ("num", "double")]
    assert sorted(df.collect(), key=str) == sorted([("TRUE", 2.5), ("from formula", -1.0), ("42", None)], key=str)


def test_types_are_inferred_without_a_schema(spark):
    """Made-up fields: whole numbers, numbers, text that only looks like a number, and null tokens."""
    folder = tempfile.mkdtemp(prefix="infer-")
    text = "n,x,code,none,big\n1,1.5,3D,NA,1\nNA,2,4,,99999999999999999999\n-7,1e-3,5,null,2\n"
    with open(os.path.join(folder, "a.csv"), "w") as file:
        file.write(text)
    with zipfile.ZipFile(os.path.join(folder, "a.zip"), "w") as zf:
        zf.writestr("a.csv", text)
    for found in (read_csv(spark, os.path.join(folder, "a.csv")), read_zipped_csv(spark, folder)):
        assert [f.dataType.simpleString() for f in found.schema] == ["bigint", "double", "string", "double", "double"]
        assert {tuple(r)[:4] for r in found.collect()} == {(1, 1.5, "3D", None), (None, 2.0, "4", None), (-7, 0.001, "5", None)}
