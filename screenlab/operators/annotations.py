"""Annotating screen results with the cell-line and compound sheets, and repairing annotations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenlab.functions.columns import col, is_present
from screenlab.operators.projections import standardize_key
from screenlab.session import broadcast_if_small, materialize


def latest_results(raw: DataFrame, curve: str, release: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Rows with a target that belong to the latest release of their curve, equal rows once.

    Also returns how many rows each rule drops and leaves: (rule, dropped, left).
    """
    present = raw.filter(is_present(raw, target))
    newest = F.max(col(release)).over(Window.partitionBy(col(curve)))
    latest = present.withColumn("_newest", newest).filter(col(release) == F.col("_newest")).drop("_newest")
    kept = materialize(latest.dropDuplicates())
    left, before, rows = [df.count() for df in (present, latest, kept)], raw.count(), []
    for rule, n in zip((f"no {target}", f"earlier {release}", "repeated row"), left):
        rows.append((rule, before - n, n))
        before = n
    return kept, raw.sparkSession.createDataFrame(rows, "rule string, dropped long, left long")


def with_sheet(df: DataFrame, sheet: DataFrame, key: str, sheet_key: str, columns: dict[str, str], absent: dict[str, str] | None = None) -> DataFrame:
    """Add columns of a sheet, named ``{column: sheet column}``, and ``_<key>_known``, whether the sheet has the key.

    Each row stays one row: of sheet rows that repeat a key, one counts.  Where the sheet lacks
    the key, a column takes its text in ``absent``, else null.
    """
    sheet = sheet.filter(col(sheet_key).isNotNull()).dropDuplicates([sheet_key])
    sheet = materialize(sheet.select(col(sheet_key).cast("long").alias("_k"), *[col(s).alias(f"_s{i}") for i, s in enumerate(columns.values())]))
    joined = df.join(broadcast_if_small(sheet, sheet.count()), col(key) == F.col("_k"), "left")
    known = F.col("_k").isNotNull()
    added = [F.when(known, F.col(f"_s{i}")).otherwise(F.lit((absent or {}).get(c))).alias(c) for i, c in enumerate(columns)]
    return joined.select(*[col(c) for c in df.columns], *added, known.alias(f"_{key}_known"))


def absent_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(key, value, rows) of each key that :func:`with_sheet` found no sheet row for."""
    found = [df.filter(~F.col(f"_{k}_known")).groupBy(F.lit(k).alias("key"), col(k).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows")) for k in keys]
    out = found[0]
    for other in found[1:]:
        out = out.unionByName(other)
    return out


def _spelling(value: Column) -> Column:
    """What spellings of one value have in common."""
    return F.upper(F.trim(value))


def _known(value: Column, sentinel: str) -> Column:
    return F.coalesce(_spelling(value) != sentinel, F.lit(False))


def _most_frequent(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Per group the value with most rows, the first in code-point order of equally frequent ones."""
    counted = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy(*by).agg(F.min(F.struct(-F.col("_n"), F.col(value).alias("v"))).alias("_top")).select(*by, F.col("_top.v").alias("_best"))


def repair_annotations(wide: DataFrame, sheet: DataFrame, key: str, sheet_key: str, columns: Sequence[str], sentinel: str = "UNKNOWN") -> DataFrame:
    """Fill unknown annotations from what is known of the same cell line, and unify spellings.

    A value is unknown if it is null or reads ``sentinel``, ignoring case and outer spaces.  It
    becomes the known value of the line's sheet row, else the most frequent known one among the
    line's own rows, else it stays.  Then known values that differ only in case or outer spaces
    take their most frequent spelling.  Each column is repaired by itself, rows never change in number.
    """
    names = [f"_c{i}" for i in range(len(columns))]
    long = wide.select(col(key).alias("_key"), *[col(c).alias(n) for c, n in zip(columns, names)]).unpivot("_key", names, "_column", "_value")
    own = _most_frequent(long.filter(_known(F.col("_value"), sentinel) & F.col("_key").isNotNull()), ["_key", "_column"], "_value")
    own = own.groupBy("_key").agg(*[F.max(F.when(F.col("_column") == n, F.col("_best"))).alias(f"_own{n}") for n in names])
    sheet = standardize_key(sheet, sheet_key)
    filled = with_sheet(wide, sheet, key, sheet_key, {f"_sheet{n}": c for c, n in zip(columns, names)})
    filled = filled.join(own, col(key) == F.col("_key"), "left")
    best = lambda c, n: F.when(_known(col(c), sentinel), col(c)).when(_known(F.col(f"_sheet{n}"), sentinel), F.col(f"_sheet{n}")).otherwise(F.coalesce(f"_own{n}", col(c)))
    filled = materialize(filled.select(*[best(c, names[columns.index(c)]).alias(c) if c in columns else col(c) for c in wide.columns]))
    long = filled.select(*[col(c).alias(n) for c, n in zip(columns, names)]).unpivot([], names, "_column", "_value").filter(_known(F.col("_value"), sentinel))
    spellings = materialize(_most_frequent(long.withColumn("_as", _spelling(F.col("_value"))), ["_column", "_as"], "_value"))
    known = spellings.count()
    for c, n in zip(columns, names):
        same = spellings.filter(F.col("_column") == n).select("_as", "_best")
        filled = filled.join(broadcast_if_small(same, known), _spelling(col(c)) == F.col("_as"), "left").withColumn(c, F.coalesce("_best", col(c))).drop("_as", "_best")
    return filled.select(*[col(c) for c in wide.columns])
