"""Helpers shared by the tests: comparing Spark results with expected rows."""

from __future__ import annotations

import math

import duckdb

TABLES = ("screen_raw", "screen_wide", "cell_lines", "tissue_decode", "compounds")


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with each table as a view of its name.

    It has one thread: several add up values in another order each time, which changes last digits.
    """
    con = duckdb.connect(config={"threads": 1})
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def canonical(rows, digits: int = 9):
    """Rows as a sorted list of tuples with floats rounded to ``digits`` significant digits."""
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_rows, ref_rows, digits: int = 9, label: str = ""):
    a, b = canonical(spark_rows, digits), canonical(ref_rows, digits)
    assert len(a) == len(b), f"{label}: {len(a)} rows against {len(b)} expected rows"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{label}: {len(bad)} differing rows, first {bad[:3]}"
