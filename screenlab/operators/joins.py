"""Joins: table merges, lookup decoding and semi-join filters on top sets.

Top-k sets are bounded by ``k`` and are broadcast; lookups are broadcast only
when their measured size allows; large-to-large joins are left to Spark's
planner and adaptive execution (which also splits skewed partitions).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlab.functions.columns import col, is_present, require_columns
from screenlab.operators.projections import missing_indicators, standardize_key
from screenlab.session import broadcast_if_small, materialize


def merge_tables(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_df", "_df2"),
    null_safe: bool = True,
) -> DataFrame:
    """Inner equi-join on a composite key; every matching pair is one row.

    Keys must exist on both sides (checked before any job runs).  Only
    overlapping non-key columns get the suffixes.  With ``null_safe`` a null
    key matches a null key, as in a dataframe merge.
    """
    keys = list(keys)
    require_columns(left, keys, "left input")
    require_columns(right, keys, "right input")
    overlap = [c for c in left.columns if c in right.columns and c not in keys]
    lren = left.withColumnsRenamed({c: c + suffixes[0] for c in overlap})
    rren = right.withColumnsRenamed({c: c + suffixes[1] for c in overlap})
    rkeys = {k: f"_rk{i}" for i, k in enumerate(keys)}
    rren = rren.withColumnsRenamed(rkeys)
    cond = [
        (col(k).eqNullSafe(col(rkeys[k])) if null_safe else col(k) == col(rkeys[k])) for k in keys
    ]
    joined = lren.join(rren, on=cond, how="inner")
    lcols = [c for c in lren.columns]
    rcols = [c for c in rren.columns if c not in rkeys.values()]
    ordered = keys + [c for c in lcols if c not in keys] + rcols
    return joined.select(*[col(c) for c in ordered])


def decode_labels(
    df: DataFrame, lookup: DataFrame, key: str, label: str, out: str, lookup_key: str | None = None
) -> DataFrame:
    """Add ``out``: the lookup label of ``key``, else the code itself; null stays null.

    The lookup is a small code table; it is broadcast after its size is checked.
    """
    lookup_key = lookup_key or key
    lk = lookup.select(col(lookup_key).alias("_lk"), col(label).alias("_ll"))
    n = lk.count()
    joined = df.join(broadcast_if_small(lk, n), on=col(key) == F.col("_lk"), how="left")
    return joined.select(*[col(c) for c in df.columns], F.coalesce(F.col("_ll"), col(key)).alias(out))


def top_values(df: DataFrame, name: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null values with their counts and 1-based rank.

    Count ties go to the value first in code-point order.
    """
    counts = df.filter(col(name).isNotNull()).groupBy(col(name)).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), col(name).asc()).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("count").desc(), col(name).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def keep_top_categories(df: DataFrame, name: str, k: int = 15) -> DataFrame:
    """Rows whose value is among the ``k`` most frequent non-null values."""
    top = top_values(df, name, k).select(col(name))
    return df.join(F.broadcast(top), on=name, how="left_semi").select(*[col(c) for c in df.columns])


def keep_top_cross(df: DataFrame, row: str, column: str, k_row: int = 5, k_col: int = 8) -> DataFrame:
    """Rows in both top sets, each ranked on the unfiltered table."""
    top_r = top_values(df, row, k_row).select(col(row))
    top_c = top_values(df, column, k_col).select(col(column))
    kept = df.join(F.broadcast(top_r), on=row, how="left_semi").join(F.broadcast(top_c), on=column, how="left_semi")
    return kept.select(*[col(c) for c in df.columns])


def keep_supported(
    df: DataFrame,
    stratum: str,
    feature: str,
    target: str,
    min_total: int = 2000,
    min_per_cat: int = 50,
    top_k: int | None = None,
) -> DataFrame:
    """Input rows whose stratum and feature category are large enough.

    Rows missing the stratum, feature or target are dropped; the support rules
    are those of the stratified ANOVA (optionally only the ``top_k`` largest
    categories per stratum).  Surviving rows pass unchanged.
    """
    from screenlab.operators.screening import feature_long_form, supported_cells

    base = df.filter(is_present(df, stratum) & is_present(df, feature) & is_present(df, target))
    long = feature_long_form(base, stratum, [feature], target)
    cells = materialize(supported_cells(long, min_total, min_per_cat, top_k).select(
        F.col("stratum").alias("_ks"), F.col("category").alias("_kc")
    ))
    cond = (col(stratum) == F.col("_ks")) & (col(feature).cast("string") == F.col("_kc"))
    return base.join(broadcast_if_small(cells, cells.count()), on=cond, how="left_semi")


def join_missing_indicators(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    suffixes: tuple[str, str] = ("_rd1", "_rd4"),
) -> DataFrame:
    """Join the missing-value flags of two tables on their real key.

    The right key is standardised to a 64-bit integer (a fractional value
    fails the job).  Inner join; null keys match nothing; every matching pair
    of rows is one row.  Output: one boolean per non-key column of each side,
    left first, shared names suffixed.
    """
    right = standardize_key(right, right_key)
    lnames = [c for c in left.columns if c != left_key]
    rnames = [c for c in right.columns if c != right_key]
    shared = set(lnames) & set(rnames)
    lout = {c: (c + suffixes[0] if c in shared else c) for c in lnames}
    rout = {c: (c + suffixes[1] if c in shared else c) for c in rnames}
    li = missing_indicators(left, keep=[left_key]).select(
        col(left_key).cast("long").alias("_jk"), *[col(c).alias(lout[c]) for c in lnames]
    )
    ri = missing_indicators(right, keep=[right_key]).select(
        col(right_key).alias("_jk"), *[col(c).alias(rout[c]) for c in rnames]
    )
    joined = li.filter(F.col("_jk").isNotNull()).join(ri.filter(F.col("_jk").isNotNull()), on="_jk", how="inner")
    return joined.select(*[col(lout[c]) for c in lnames], *[col(rout[c]) for c in rnames])


def annotate(
    df: DataFrame, lookup: DataFrame, key: str, columns: Sequence[str], prefix: str = "", flag: str = "annotated"
) -> DataFrame:
    """Left-join lookup columns onto every row by ``key``, with a ``flag`` telling
    whether the key was found.  Lookup keys must be unique; the lookup is
    broadcast after its size is checked.
    """
    lk = lookup.select(col(key).alias("_ak"), *[col(c).alias(prefix + c) for c in columns]).withColumn("_hit", F.lit(True))
    n = lk.count()
    joined = df.join(broadcast_if_small(lk, n), on=col(key) == F.col("_ak"), how="left")
    return joined.select(
        *[col(c) for c in df.columns],
        *[col(prefix + c) for c in columns],
        F.coalesce(F.col("_hit"), F.lit(False)).alias(flag),
    )
