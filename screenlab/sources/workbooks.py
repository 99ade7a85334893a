"""Spreadsheet workbooks (``.xlsx``) as tables.

Spark has no workbook source, so each workbook is read by the ``binaryFile``
source (one task per file) and parsed inside the task with the standard
library: a workbook is a zip archive of XML parts, and the sheet part is
streamed with ``iterparse`` so that only one row is held at a time.

Row 1 is the header; a blank header cell at 0-based position ``i`` (including
one past the header's last cell when data rows are wider) is named
``UNNAMED_i``.  Every later row up to the last one with a cell is one output row, empty
rows between included, and missing cells are null.  A column whose cells are all numbers is read as double, otherwise
as text.  The types are settled by a first, light job that reads only the
header and the cell kinds; the second job produces the rows.
"""

from __future__ import annotations

import posixpath
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenlab.sources.archives import _archives, _open_archive, _strip_scheme

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)")

# The per-file functions below run inside Spark tasks; ship this module's code
# with them so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def sheet_names(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """``(name, part path)`` of each sheet in workbook order."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for s in wb.iter(f"{_MAIN}sheet"):
        target = targets[s.get(f"{_REL}id")]
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), part))
    return out


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.iter(f"{_MAIN}si")]


def iter_sheet_rows(zf: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[dict[int, tuple[str, object]]]:
    """Rows of a sheet as ``{column index: (kind, value)}``; kind is ``'n'`` for
    numbers (value: the number's text) or ``'s'`` for text.  Empty rows come as well, written
    or left out, but for those after the last cell."""
    number = filled = 0
    with zf.open(part) as fh:
        for _, elem in ET.iterparse(fh, events=("end",)):
            if elem.tag != f"{_MAIN}row":
                continue
            cells: dict[int, tuple[str, object]] = {}
            for position, c in enumerate(elem.iter(f"{_MAIN}c")):
                ref = c.get("r")
                idx = _column_index(ref) if ref else position
                kind = c.get("t", "n")
                v = c.find(f"{_MAIN}v")
                if kind == "inlineStr":
                    is_ = c.find(f"{_MAIN}is")
                    text = "".join(t.text or "" for t in is_.iter(f"{_MAIN}t")) if is_ is not None else None
                    if text is not None:
                        cells[idx] = ("s", text)
                elif v is None or v.text is None:
                    continue
                elif kind == "s":
                    cells[idx] = ("s", shared[int(v.text)])
                elif kind in ("str", "e"):
                    cells[idx] = ("s", v.text)
                elif kind == "b":
                    cells[idx] = ("s", "TRUE" if v.text == "1" else "FALSE")
                else:
                    cells[idx] = ("n", v.text)
            number = int(elem.get("r") or number + 1)
            elem.clear()
            if cells:
                yield from ({} for _ in range(number - filled - 1))
                yield cells
                filled = number


def _select_sheet(zf: zipfile.ZipFile, shown: str, sheet: str | int | None) -> str | None:
    """The part of the first, numbered or named sheet; None if the workbook has none of that name."""
    sheets = sheet_names(zf)
    if not sheets:
        raise ValueError(f"workbook {shown} has no sheets")
    if sheet is None or sheet == 0:
        return sheets[0][1]
    if isinstance(sheet, int):
        return sheets[sheet][1]
    return dict(reversed(sheets)).get(sheet)


def _header(cells: dict[int, tuple[str, object]], width: int) -> list[str]:
    """Header names over ``width`` columns; blank or absent cells become ``UNNAMED_i``."""
    names = []
    for i in range(width):
        cell = cells.get(i)
        text = None if cell is None else str(cell[1])
        names.append(text if text not in (None, "") else f"UNNAMED_{i}")
    return names


def _numbers(text: str) -> float:
    return float(text)


def workbook_schema(spark: SparkSession, paths: str | list[str], sheet=None, pattern: str | None = "*.xlsx") -> T.StructType:
    """Settle the output schema: header names and, per name, double when all
    of its cells are numbers across every workbook, otherwise text.  A sheet name
    that no workbook has fails."""
    given = paths
    schema = T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("name", T.StringType()),
            T.StructField("numeric", T.BooleanType()),
        ]
    )

    def kinds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                shown = _strip_scheme(path, given)
                with _open_archive(shown, content) as zf:
                    part = _select_sheet(zf, shown, sheet)
                    if part is None:
                        continue
                    yield pd.DataFrame({"path": [shown], "position": [-1], "name": [None], "numeric": [None]})
                    rows = iter_sheet_rows(zf, part, _shared_strings(zf))
                    head = next(rows, {})
                    width = max(head) + 1 if head else 0
                    numeric: dict[int, bool] = {}
                    for cells in rows:
                        for i, (kind, _) in cells.items():
                            numeric[i] = numeric.get(i, True) and kind == "n"
                            width = max(width, i + 1)
                    header = _header(head, width)
                    numeric = [numeric.get(i, True) for i in range(width)]
                if header:
                    yield pd.DataFrame(
                        {
                            "path": pd.Series([shown] * len(header), dtype=object),
                            "position": pd.Series(range(len(header)), dtype="int32"),
                            "name": pd.Series(header, dtype=object),
                            "numeric": pd.Series(numeric, dtype=bool),
                        }
                    )

    info = _archives(spark, paths, pattern).mapInPandas(kinds, schema)
    rows = info.groupBy("name").agg(F.min("position").alias("position"), F.min("numeric").alias("numeric")).collect()
    if not rows and sheet is not None:
        raise ValueError(f"no workbook of {paths} has a sheet {sheet!r}")
    rows = sorted((r for r in rows if r["name"] is not None), key=lambda r: (r["position"], r["name"]))
    return T.StructType([T.StructField(r["name"], T.DoubleType() if r["numeric"] else T.StringType(), True) for r in rows])


def read_workbooks(
    spark: SparkSession,
    paths: str | list[str],
    sheet: str | int | None = None,
    schema: T.StructType | None = None,
    pattern: str | None = "*.xlsx",
) -> DataFrame:
    """Read the first (or the named) sheet of every workbook into one table.

    Columns are matched by their header names, so workbooks may order them
    differently; a column that a workbook lacks is null in its rows, and a header
    name that a sheet repeats fails the job.  A first job settles the header and column
    types, unless ``schema`` gives them.  Workbooks without the named sheet add no rows; if
    none has it, the job fails.
    """
    if schema is None or isinstance(sheet, str):
        found = workbook_schema(spark, paths, sheet, pattern)
        schema = schema or found
    given = paths
    names = [f.name for f in schema.fields]
    is_double = [isinstance(f.dataType, (T.DoubleType, T.FloatType)) for f in schema.fields]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                shown = _strip_scheme(path, given)
                with _open_archive(shown, content) as zf:
                    part = _select_sheet(zf, shown, sheet)
                    if part is None:
                        continue
                    it = iter_sheet_rows(zf, part, _shared_strings(zf))
                    head = next(it, {})
                    header = _header(head, max([len(names), *(i + 1 for i in head)]))
                    if len(set(header)) < len(header):
                        raise ValueError(f"workbook {shown} repeats a column name: {header}")
                    place = {name: i for i, name in enumerate(header)}
                    wanted = [(place.get(name, -1), dbl) for name, dbl in zip(names, is_double)]
                    chunk = []
                    for cells in it:
                        rec = []
                        for i, dbl in wanted:
                            cell = cells.get(i)
                            if cell is None:
                                rec.append(None)
                            elif dbl:
                                rec.append(_numbers(cell[1]))
                            else:
                                rec.append(str(cell[1]))
                        chunk.append(rec)
                        if len(chunk) >= 10_000:
                            yield pd.DataFrame(chunk, columns=names, dtype=object)
                            chunk = []
                    if chunk:
                        yield pd.DataFrame(chunk, columns=names, dtype=object)

    return _archives(spark, paths, pattern).mapInPandas(rows, schema)
