"""Row filters, data checks and the cleaning audit.

Every filter here is a predicate that Catalyst can fuse and push towards the
scan.  Comparisons with sentinels use null-safe equality so that a null
category is never dropped by accident (``NULL <> 'x'`` would be null, and
``filter`` would drop the row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlab.functions.columns import col, is_missing, is_present, percent


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows missing (null, or NaN for floats) any of the listed columns."""
    cond = F.lit(True)
    for c in subset:
        cond = cond & is_present(df, c)
    return df.filter(cond)


def complete_cases(df: DataFrame) -> DataFrame:
    """Keep only rows with no missing value in any column."""
    return drop_missing(df, df.columns)


def exclude_value(df: DataFrame, name: str, value) -> DataFrame:
    """Drop rows whose column equals ``value`` exactly; null rows stay."""
    return df.filter(~col(name).eqNullSafe(F.lit(value)))


def all_sentinel(columns: Sequence[str], value: str = "UNKNOWN", null_is_sentinel: bool = False) -> Column:
    """True where every listed column equals the sentinel (exact text)."""
    cond = F.lit(True)
    for c in columns:
        hit = col(c).eqNullSafe(F.lit(value))
        if null_is_sentinel:
            hit = hit | col(c).isNull()
        cond = cond & hit
    return cond


def drop_all_sentinel(
    df: DataFrame, columns: Sequence[str], value: str = "UNKNOWN", null_is_sentinel: bool = False
) -> DataFrame:
    """Drop rows whose listed columns all hold the sentinel (a failed upstream join).

    A null in any of them keeps the row unless ``null_is_sentinel``.
    """
    return df.filter(~all_sentinel(columns, value, null_is_sentinel))


def slice_stratum(df: DataFrame, name: str, value) -> DataFrame:
    """Rows whose column equals ``value`` exactly; nulls never match."""
    return df.filter(col(name) == F.lit(value))


def clean_lookup(
    df: DataFrame, key: str, label: str, order: str, header_token: str | None = None
) -> DataFrame:
    """A code -> label lookup from a sheet-like table.

    Drops rows with a null key or the embedded header key; a repeated key
    takes the label of its last row by ``order`` (which may be null).
    """
    rows = df.filter(col(key).isNotNull())
    if header_token is not None:
        rows = rows.filter(col(key) != F.lit(header_token))
    last = F.max(F.struct(col(order).alias("o"), col(label).alias("l")))
    return rows.groupBy(col(key)).agg(last.alias("_last")).select(col(key), F.col("_last.l").alias(label))


def cleaning_audit(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows seen, dropped and left by each rule, applied in order, in one scan.

    ``rules`` are ``(label, drop_condition)`` pairs; a null condition keeps the
    row.  Output: ``step`` (1-based), ``rule``, ``rows_before``,
    ``rows_dropped``, ``rows_remaining`` and ``pct_dropped`` (unrounded
    percent of that step's input; null when it received no rows).
    """
    keep = F.lit(True)
    aggs = [F.count(F.lit(1)).alias("_s0")]
    for i, (_, drop) in enumerate(rules, start=1):
        keep = keep & ~F.coalesce(drop, F.lit(False))
        aggs.append(F.sum(F.when(keep, 1).otherwise(0)).alias(f"_s{i}"))
    counts = df.agg(*aggs)
    steps = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("step"),
                F.lit(label).alias("rule"),
                F.coalesce(F.col(f"_s{i - 1}"), F.lit(0)).cast("long").alias("rows_before"),
                F.coalesce(F.col(f"_s{i}"), F.lit(0)).cast("long").alias("rows_remaining"),
            )
            for i, (label, _) in enumerate(rules, start=1)
        ]
    )
    out = counts.select(F.inline(steps))
    return out.select(
        "step",
        "rule",
        "rows_before",
        (F.col("rows_before") - F.col("rows_remaining")).alias("rows_dropped"),
        "rows_remaining",
        percent(F.col("rows_before") - F.col("rows_remaining"), F.col("rows_before")).alias("pct_dropped"),
    )


def check_not_missing(df: DataFrame, name: str, mode: str = "report") -> DataFrame:
    """One row ``(rows, missing)`` counting the rows where ``name`` is missing.

    In ``'enforce'`` mode evaluating the result fails the job, naming the
    column, when any value is missing.
    """
    if mode not in ("report", "enforce"):
        raise ValueError(f"mode must be 'report' or 'enforce', not {mode!r}")
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(is_missing(df, name), 1).otherwise(0)).cast("long").alias("missing"),
    ).select(F.col("rows").cast("long"), F.coalesce(F.col("missing"), F.lit(0)).cast("long").alias("missing"))
    if mode == "report":
        return counts
    fail = F.raise_error(F.concat(F.lit(f"column {name} has "), F.col("missing").cast("string"), F.lit(" missing value(s)")))
    return counts.select(
        F.col("rows"), F.when(F.col("missing") > 0, fail.cast("long")).otherwise(F.col("missing")).alias("missing")
    )


def require_not_missing(df: DataFrame, name: str) -> DataFrame:
    """Pass the rows through, failing the job on the first missing ``name`` value.

    The guard is a row-level assertion inside the same stage, so it costs no
    extra scan and survives column pruning.
    """
    message = F.lit(f"column {name} has a missing value")
    guard = F.when(is_missing(df, name), F.raise_error(message)).otherwise(F.lit(None))
    return df.filter(guard.isNull())


def keep_latest(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the highest ``version``.

    Ties (exact repeats, or equal versions) are broken by the row's other
    values, so the choice never depends on partitioning.  Rows with a null key
    are kept as they are.  Each key's rows are reduced map-side to one
    candidate per task before the shuffle.
    """
    others = [c for c in df.columns if c not in (key, version)]
    best = F.max(F.struct(col(version).alias(version), *[col(c).alias(c) for c in others])).alias("_best")
    keyed = df.filter(col(key).isNotNull()).groupBy(col(key)).agg(best)
    latest = keyed.select(col(key), *[F.col("_best").getField(c).alias(c) for c in [version, *others]])
    unkeyed = df.filter(col(key).isNull())
    return latest.select(*[col(c) for c in df.columns]).unionByName(unkeyed)
