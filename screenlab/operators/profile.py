"""Table and column profiles: shapes, missing values, moments, percent points,
category frequencies, rare categories and per-group response summaries.

Many-column profiles unpivot the columns into a long ``(column, value)`` form so
that one scan and one aggregate serve every column.  Exact quantiles go through
:mod:`screenlab.operators.quantiles`, which stays distributed when one group
(such as the control compound) holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenlab.functions.columns import (
    clean_double,
    col,
    is_missing,
    is_numeric_type,
    percent,
    round_half_even,
    string_columns,
    type_name,
)
from screenlab.functions.stats import corrected_kurtosis, corrected_skewness
from screenlab.operators import quantiles as Q
from screenlab.operators.joins import top_values
from screenlab.operators.projections import unpivot_columns
from screenlab.session import materialize

#: Percent points of the response profile.
TARGET_PERCENTILES = {"p01": 0.01, "p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


# ---------------------------------------------------------------- table shape


def table_info(df: DataFrame) -> DataFrame:
    """Per column: name, 0-based position, Spark type, non-missing count; plus
    the row and column counts of the table on every row.  One scan."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.sum(F.when(is_missing(df, f.name), 0).otherwise(1)).alias(f"_c{i}") for i, f in enumerate(fields)
    ]
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(i).cast("int").alias("position"),
                F.lit(type_name(f.dataType)).alias("data_type"),
                F.coalesce(F.col(f"_c{i}"), F.lit(0)).cast("long").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows), F.col("_rows").cast("long").alias("rows")).select(
        "column", "position", "data_type", "non_null", "rows", F.lit(len(fields)).cast("int").alias("columns")
    )


def complete_cases_shape(df: DataFrame) -> DataFrame:
    """Shape and per-column non-missing counts before ('all') and after
    ('complete') dropping every row with a missing value; one scan."""
    fields = df.schema.fields
    complete = F.lit(True)
    for f in fields:
        complete = complete & ~is_missing(df, f.name)
    aggs = [
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(complete, 1).otherwise(0)).alias("_crows"),
    ] + [F.sum(F.when(is_missing(df, f.name), 0).otherwise(1)).alias(f"_c{i}") for i, f in enumerate(fields)]
    counts = df.agg(*aggs)

    def stage(name: str, rows: str, per_col) -> list:
        return [
            F.struct(
                F.lit(name).alias("stage"),
                F.lit(f.name).alias("column"),
                F.lit(i).cast("int").alias("position"),
                F.lit(type_name(f.dataType)).alias("data_type"),
                F.coalesce(F.col(rows), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(per_col(i), F.lit(0)).cast("long").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]

    rows = F.array(*stage("all", "_rows", lambda i: F.col(f"_c{i}")), *stage("complete", "_crows", lambda i: F.col("_crows")))
    return counts.select(F.inline(rows))


def missing_summary(df: DataFrame, only_missing: bool = True) -> DataFrame:
    """Missing count and percent (2 decimals, ties to even) per column, most
    missing first (pct desc, count desc, name), with a 1-based ``rank``."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.sum(F.when(is_missing(df, f.name), 1).otherwise(0)).alias(f"_m{i}") for i, f in enumerate(fields)
    ]
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(f.name).alias("column"), F.coalesce(F.col(f"_m{i}"), F.lit(0)).cast("long").alias("missing"))
            for i, f in enumerate(fields)
        ]
    )
    out = counts.select(F.inline(rows), F.col("_rows"))
    if only_missing:
        out = out.filter(F.col("missing") > 0)
    out = out.withColumn("pct", round_half_even(F.col("missing"), F.col("_rows"), 100.0, 2))
    w = Window.orderBy(F.col("pct").desc(), F.col("missing").desc(), F.col("column").asc())
    return out.select("column", "missing", "pct", F.row_number().over(w).cast("int").alias("rank"))


def column_coverage(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Populated (non-null) count and unrounded percent per listed column."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(col(c)).alias(f"_p{i}") for i, c in enumerate(columns)]
    counts = df.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"_p{i}").cast("long").alias("populated")) for i, c in enumerate(columns)]
    )
    return counts.select(F.inline(rows), "_rows").select(
        "column", "populated", percent(F.col("populated"), F.col("_rows")).alias("pct")
    )


def cardinality(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-null values per column (exact strings), in one scan."""
    columns = string_columns(df) if columns is None else list(columns)
    long = unpivot_columns(df, columns, "string").filter(F.col("value").isNotNull())
    counts = long.groupBy("column").agg(F.count_distinct("value").alias("distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(counts, on="column", how="left").select(
        "column", F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct")
    )


# ------------------------------------------------------------- numeric moments


def _moments(values: DataFrame, by: Sequence[str]) -> DataFrame:
    return values.groupBy(*[col(b) for b in by]).agg(
        F.count("_v").alias("count"),
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("std"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    )


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None, **quantile_kwargs) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of numeric columns.

    One unpivoted scan for the moments and one distributed quantile job for
    the quartiles of every column at once.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    columns = list(columns)
    long = unpivot_columns(df, columns, "double")
    vals = long.select("column", F.col("value").alias("_v"))
    mom = _moments(vals, ["column"])
    quart = Q.quantile_columns(long, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, ["column"], **quantile_kwargs)
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _pos int")
    out = names.join(mom, on="column", how="left").join(quart, on="column", how="left")
    return out.orderBy("_pos").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def describe_target(
    df: DataFrame, name: str, percentiles: dict[str, float] | None = None, **quantile_kwargs
) -> DataFrame:
    """Count, mean, sample std, min, percent points and max of one column."""
    percentiles = TARGET_PERCENTILES if percentiles is None else percentiles
    vals = df.select(clean_double(df, name).alias("_v"))
    mom = vals.agg(
        F.count("_v").alias("count"),
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("std"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
        F.lit(0).alias("_g"),
    )
    qs = Q.quantile_columns(df.withColumn("_g", F.lit(0)), name, percentiles, ["_g"], **quantile_kwargs)
    out = mom.join(qs, on="_g", how="left")
    return out.select(
        F.col("count").cast("long"), "mean", "std", "min", *percentiles.keys(), "max"
    )


def distribution_shape(df: DataFrame, name: str) -> DataFrame:
    """``n`` with bias-corrected skewness and excess kurtosis.

    Spark's ``skewness`` and ``kurtosis`` are the population statistics g1 and
    g2 (computed with stable central-moment updates); the sample corrections
    are applied on top.  0 when all values are equal; null below 3 (skewness)
    or 4 (kurtosis) values.
    """
    vals = df.select(clean_double(df, name).alias("_v"))
    agg = vals.agg(
        F.count("_v").alias("n"),
        F.skewness("_v").alias("_g1"),
        F.kurtosis("_v").alias("_g2"),
        F.var_pop("_v").alias("_m2"),
    )
    zero = F.col("_m2") == 0
    return agg.select(
        F.col("n").cast("long"),
        corrected_skewness(F.col("n"), F.col("_g1"), zero).alias("skewness"),
        corrected_kurtosis(F.col("n"), F.col("_g2"), zero).alias("kurtosis"),
    )


def target_range(df: DataFrame, name: str) -> DataFrame:
    """Rows, missing count, min, max, mean and sample std of one column."""
    v = clean_double(df, name)
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum(F.when(is_missing(df, name), 1).otherwise(0)).cast("long").alias("missing"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
    ).select("rows", F.coalesce(F.col("missing"), F.lit(0)).cast("long").alias("missing"), "min", "max", "mean", "std")


def target_profile(df: DataFrame, name: str, **quantile_kwargs) -> DataFrame:
    """Range, summary, percent points and shape of one column in one row."""
    v = clean_double(df, name)
    base = df.select(v.alias("_v"), is_missing(df, name).alias("_miss"))
    agg = base.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum(F.when(F.col("_miss"), 1).otherwise(0)).cast("long").alias("missing"),
        F.count("_v").cast("long").alias("count"),
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("std"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
        F.skewness("_v").alias("_g1"),
        F.kurtosis("_v").alias("_g2"),
        F.var_pop("_v").alias("_m2"),
        F.lit(0).alias("_g"),
    )
    qs = Q.quantile_columns(df.withColumn("_g", F.lit(0)), name, TARGET_PERCENTILES, ["_g"], **quantile_kwargs)
    zero = F.col("_m2") == 0
    out = agg.join(qs, on="_g", how="left")
    return out.select(
        "rows",
        F.coalesce(F.col("missing"), F.lit(0)).cast("long").alias("missing"),
        "count",
        "mean",
        "std",
        "min",
        *TARGET_PERCENTILES.keys(),
        "max",
        corrected_skewness(F.col("count"), F.col("_g1"), zero).alias("skewness"),
        corrected_kurtosis(F.col("count"), F.col("_g2"), zero).alias("kurtosis"),
    )


# ------------------------------------------------------------ category counts


def value_counts(df: DataFrame, name: str, fill: str | None = "MISSING") -> DataFrame:
    """Count and unrounded percent of rows per category (null as ``fill``)."""
    c = col(name).cast("string")
    cat = F.coalesce(c, F.lit(fill)) if fill is not None else c
    counts = df.select(cat.alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("count"))
    counts = materialize(counts)
    total = F.lit(_total(counts))
    if fill is None:
        counts = counts.filter(F.col("category").isNotNull())
    return counts.select("category", F.col("count").cast("long"), percent(F.col("count"), total).alias("pct"))


def _total(counts: DataFrame, name: str = "count") -> int:
    """Sum of a count column of a small, materialised table, as a number."""
    value = counts.agg(F.sum(name)).first()[0]
    return int(value or 0)


def _filled_counts(df: DataFrame, columns: Sequence[str], fill: str) -> DataFrame:
    """Category counts per column (null as ``fill``) with each column's total
    row count ``_n``; the totals are a one-row-per-column table joined back."""
    long = unpivot_columns(df, columns, "string")
    long = long.select("column", F.coalesce(F.col("value"), F.lit(fill)).alias("category"))
    counts = long.groupBy("column", "category").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("column").agg(F.sum("count").alias("_n"))
    return counts.join(F.broadcast(totals), on="column")


def rare_category_profile(
    df: DataFrame, name: str, rare_n: int = 50, rare_pct: float = 0.5, fill: str = "MISSING"
) -> DataFrame:
    """Categories, rare categories and the rows they hold, for one column.

    A category is rare when its count is below ``rare_n`` or its percent of
    all rows below ``rare_pct``.
    """
    c = _filled_counts(df, [name], fill).withColumn("_pct", percent(F.col("count"), F.col("_n")))
    rare = (F.col("count") < rare_n) | (F.col("_pct") < rare_pct)
    agg = c.groupBy("column").agg(
        F.first("_n").alias("rows"),
        F.count(F.lit(1)).alias("categories"),
        F.sum(F.when(rare, 1).otherwise(0)).alias("rare_categories"),
        F.sum(F.when(rare, F.col("count")).otherwise(0)).alias("rare_rows"),
    )
    return agg.select(
        "column",
        F.col("rows").cast("long"),
        F.col("categories").cast("long"),
        F.col("rare_categories").cast("long"),
        F.col("rare_rows").cast("long"),
        percent(F.col("rare_rows"), F.col("rows")).alias("rare_rows_pct"),
    )


def categorical_overview(
    df: DataFrame, columns: Sequence[str], rare_n: int = 50, rare_pct: float = 0.5, fill: str = "MISSING"
) -> DataFrame:
    """Per column: distinct categories (null as ``fill``), rare categories and
    the percent of rows in them; ``rank`` by categories desc, then name."""
    c = _filled_counts(df, columns, fill).withColumn("_pct", percent(F.col("count"), F.col("_n")))
    rare = (F.col("count") < rare_n) | (F.col("_pct") < rare_pct)
    agg = c.groupBy("column").agg(
        F.first("_n").alias("_n"),
        F.count(F.lit(1)).alias("unique"),
        F.sum(F.when(rare, 1).otherwise(0)).alias("rare_categories"),
        F.sum(F.when(rare, F.col("count")).otherwise(0)).alias("_rr"),
    )
    w = Window.orderBy(F.col("unique").desc(), F.col("column").asc())
    return agg.select(
        "column",
        F.col("unique").cast("long"),
        F.col("rare_categories").cast("long"),
        percent(F.col("_rr"), F.col("_n")).alias("rare_rows_pct"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def top_categories(df: DataFrame, name: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null values with count and 1-based rank."""
    return top_values(df, name, k).select(col(name), F.col("count").cast("long"), "rank")


def rarest_categories(df: DataFrame, name: str, k: int = 10, fill: str = "MISSING") -> DataFrame:
    """The ``k`` least frequent categories (null as ``fill``) with count and
    percent rounded to 3 decimals (ties to even); ties by category."""
    cat = F.coalesce(col(name).cast("string"), F.lit(fill))
    counts = materialize(df.select(cat.alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("count")))
    total = F.lit(_total(counts))
    w = Window.orderBy(F.col("count").asc(), F.col("category").asc())
    low = counts.orderBy(F.col("count").asc(), F.col("category").asc()).limit(k)
    return low.select(
        "category",
        F.col("count").cast("long"),
        round_half_even(F.col("count"), total, 100.0, 3).alias("pct"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def top_categories_by_column(
    df: DataFrame, columns: Sequence[str] | None = None, k: int = 15, min_cardinality: int = 0
) -> DataFrame:
    """The ``k`` most frequent non-null values of each column, with the
    column's cardinality; only columns with at least ``min_cardinality``
    distinct values.  The per-column limit is applied before the final
    shuffle (window group limit), so no column's full vocabulary is sorted."""
    columns = string_columns(df) if columns is None else list(columns)
    long = unpivot_columns(df, columns, "string").filter(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    card = counts.groupBy("column").agg(F.count(F.lit(1)).alias("cardinality"))
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    out = ranked.join(card, on="column").filter(F.col("cardinality") >= min_cardinality)
    return out.select(
        "column", F.col("rank").cast("int"), "value", F.col("count").cast("long"), F.col("cardinality").cast("long")
    )


# --------------------------------------------------------- per-group summaries


def _group_counts(df: DataFrame, by: str) -> DataFrame:
    return df.filter(col(by).isNotNull()).groupBy(col(by)).agg(F.count(F.lit(1)).alias("n"))


def _top_groups(df: DataFrame, by: str, k: int) -> DataFrame:
    """The ``k`` largest non-null groups (all rows counted), ties by name."""
    counts = _group_counts(df, by)
    return counts.orderBy(F.col("n").desc(), col(by).asc()).limit(k)


def group_quartiles(
    df: DataFrame, by: str, target: str, top: int = 15, stats: Sequence[str] = ("n", "median", "mean", "q25", "q75"), **quantile_kwargs
) -> DataFrame:
    """Response quartiles of the ``top`` largest groups, ordered by median.

    ``n`` counts every row of the group (missing responses included); the
    statistics use non-missing values.  ``rank`` is 1-based by median, then name.
    """
    groups = materialize(_top_groups(df, by, top))
    sub = df.join(F.broadcast(groups.select(col(by))), on=by, how="left_semi")
    mean = sub.select(col(by), clean_double(sub, target).alias("_v")).groupBy(col(by)).agg(F.avg("_v").alias("mean"))
    qs = Q.quantile_columns(sub, target, {"median": 0.5, "q25": 0.25, "q75": 0.75}, [by], **quantile_kwargs)
    out = groups.join(mean, on=by, how="left").join(qs, on=by, how="left")
    w = Window.orderBy(F.col("median").asc_nulls_last(), col(by).asc())
    out = out.withColumn("rank", F.row_number().over(w).cast("int"))
    return out.select(col(by), F.col("n").cast("long"), *[c for c in stats if c != "n"], "rank")


def group_summary(df: DataFrame, by: str, target: str, limit: int = 20, **quantile_kwargs) -> DataFrame:
    """Count, mean, median and sample std of the response for the ``limit``
    largest groups, largest first (ties by name), with ``rank``."""
    groups = materialize(_top_groups(df, by, limit))
    sub = df.join(F.broadcast(groups.select(col(by))), on=by, how="left_semi")
    mom = sub.select(col(by), clean_double(sub, target).alias("_v")).groupBy(col(by)).agg(
        F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("std")
    )
    med = Q.median_column(sub, target, [by], **quantile_kwargs)
    out = groups.join(mom, on=by, how="left").join(med, on=by, how="left")
    w = Window.orderBy(F.col("n").desc(), col(by).asc())
    return out.select(
        col(by), F.col("n").cast("long"), "mean", "median", "std", F.row_number().over(w).cast("int").alias("rank")
    )


def rank_groups(
    df: DataFrame, by: str, target: str, top: int = 10, stat: str = "median", **quantile_kwargs
) -> DataFrame:
    """The ``top`` largest groups ordered by their median (or mean) response,
    most sensitive first; ties by name; a group without values last."""
    if stat not in ("median", "mean"):
        raise ValueError(f"stat must be 'median' or 'mean', not {stat!r}")
    groups = materialize(_top_groups(df, by, top))
    sub = df.join(F.broadcast(groups.select(col(by))), on=by, how="left_semi")
    if stat == "median":
        value = Q.median_column(sub, target, [by], **quantile_kwargs)
    else:
        value = sub.select(col(by), clean_double(sub, target).alias("_v")).groupBy(col(by)).agg(F.avg("_v").alias("mean"))
    out = groups.join(value, on=by, how="left")
    w = Window.orderBy(F.col(stat).asc_nulls_last(), col(by).asc())
    return out.select(col(by), F.col("n").cast("long"), stat, F.row_number().over(w).cast("int").alias("rank"))


def preview(df: DataFrame, n: int = 5, order_by: list[tuple[str, bool]] | None = None) -> DataFrame:
    """The first ``n`` rows after a multi-key sort, with a 1-based ``rank``.

    ``order_by`` lists ``(column, ascending)`` pairs; nulls sort last in every
    key.  Each task keeps its own top ``n`` before the final merge, so the
    table is never fully sorted.  Without ``order_by`` any ``n`` rows are taken.
    """
    if not order_by:
        return df.limit(n)
    keys = [col(c).asc_nulls_last() if asc else col(c).desc_nulls_last() for c, asc in order_by]
    top = df.orderBy(*keys).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*keys)).cast("int"))


def median_pivot(
    df: DataFrame, row: str, column: str, target: str, k_row: int = 5, k_col: int = 8, **quantile_kwargs
) -> DataFrame:
    """Median response for every pair of the top ``k_row`` row values and top
    ``k_col`` column values (each ranked on the whole table); all pairs are
    present, with a null median where no row has both values.  Long form."""
    top_r = [r[0] for r in top_values(df, row, k_row).select(col(row)).collect()]
    top_c = [r[0] for r in top_values(df, column, k_col).select(col(column)).collect()]
    spark = df.sparkSession
    rtype = df.schema[row].dataType.simpleString()
    ctype = df.schema[column].dataType.simpleString()
    grid = spark.createDataFrame(
        [(a, b) for a in top_r for b in top_c], f"`{row}` {rtype}, `{column}` {ctype}"
    )
    sub = df.filter(col(row).isin(top_r) & col(column).isin(top_c))
    med = Q.median_column(sub, target, [row, column], **quantile_kwargs)
    return grid.join(med, on=[row, column], how="left").select(col(row), col(column), "median")


def pivot_wide(long: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """Pivot a long ``(row, column, value)`` table; the column values are
    collected first (a bounded header), so the pivot needs no extra job."""
    heads = [r[0] for r in long.select(col(column)).distinct().orderBy(col(column)).collect()]
    return long.groupBy(col(row)).pivot(column, heads).agg(F.first(col(value)))


def category_signal(df: DataFrame, name: str, target: str, fill: str = "MISSING", **quantile_kwargs) -> DataFrame:
    """Per category (null as ``fill``): median response, row count and percent."""
    cat = F.coalesce(col(name).cast("string"), F.lit(fill))
    base = df.select(cat.alias("category"), clean_double(df, target).alias("_y"))
    counts = materialize(base.groupBy("category").agg(F.count(F.lit(1)).alias("count")))
    counts = counts.withColumn("pct", percent(F.col("count"), F.lit(_total(counts))))
    med = Q.median_column(base, "_y", ["category"], name="median_ln_ic50", **quantile_kwargs)
    return counts.join(med, on="category", how="left").select(
        "category", "median_ln_ic50", F.col("count").cast("long"), "pct"
    )


def extreme_categories(signal: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` lowest- and ``k`` highest-median categories of a
    :func:`category_signal` table; ties by category, null medians excluded."""
    s = signal.filter(F.col("median_ln_ic50").isNotNull())
    lw = Window.orderBy(F.col("median_ln_ic50").asc(), F.col("category").asc())
    hw = Window.orderBy(F.col("median_ln_ic50").desc(), F.col("category").asc())
    low = s.orderBy(F.col("median_ln_ic50").asc(), F.col("category").asc()).limit(k)
    high = s.orderBy(F.col("median_ln_ic50").desc(), F.col("category").asc()).limit(k)
    low = low.withColumn("rank", F.row_number().over(lw)).withColumn("side", F.lit("lowest"))
    high = high.withColumn("rank", F.row_number().over(hw)).withColumn("side", F.lit("highest"))
    return low.unionByName(high).select(
        "side", "category", F.col("rank").cast("int"), "median_ln_ic50", "count", "pct"
    )


def group_shares_with_box(df: DataFrame, by: str, target: str, **quantile_kwargs) -> DataFrame:
    """Per non-null group: rows, percent of all rows (null groups in the total),
    non-missing count, mean and box statistics of the response."""
    from screenlab.operators.distributions import box_stats

    counts = materialize(df.groupBy(col(by)).agg(F.count(F.lit(1)).alias("rows")))
    counts = counts.withColumn("pct", percent(F.col("rows"), F.lit(_total(counts, "rows"))))
    counts = counts.filter(col(by).isNotNull())
    vals = df.select(col(by), clean_double(df, target).alias("_v"))
    mean = vals.groupBy(col(by)).agg(F.count("_v").alias("_cnt"), F.avg("_v").alias("mean"))
    box = box_stats(df.filter(col(by).isNotNull()), target, [by], **quantile_kwargs).drop("n")
    out = counts.join(mean, on=by, how="left").join(box, on=by, how="left")
    return out.select(
        col(by),
        F.col("rows").cast("long"),
        "pct",
        F.coalesce(F.col("_cnt"), F.lit(0)).cast("long").alias("n"),
        "mean",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        F.when(F.col("_cnt") > 0, F.col("outliers")).cast("long").alias("outliers"),
    )


__all__ = [
    "table_info",
    "complete_cases_shape",
    "missing_summary",
    "column_coverage",
    "cardinality",
    "describe_numeric",
    "describe_target",
    "distribution_shape",
    "target_range",
    "target_profile",
    "value_counts",
    "rare_category_profile",
    "categorical_overview",
    "top_categories",
    "rarest_categories",
    "top_categories_by_column",
    "group_quartiles",
    "group_summary",
    "rank_groups",
    "median_pivot",
    "pivot_wide",
    "category_signal",
    "extreme_categories",
    "group_shares_with_box",
]


def replicate_summary(df: DataFrame, keys: Sequence[str], target: str) -> DataFrame:
    """Per key combination: how many curves it has and how far their responses
    spread (count of non-missing values, mean, sample std, min, max, range).

    Sizes replicate groups before a join on these keys multiplies them.
    """
    v = clean_double(df, target)
    cond = F.lit(True)
    for k in keys:
        cond = cond & col(k).isNotNull()
    agg = df.filter(cond).groupBy(*[col(k) for k in keys]).agg(
        F.count(F.lit(1)).cast("long").alias("curves"),
        F.count(v).cast("long").alias("responses"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    return agg.withColumn("range", F.col("max") - F.col("min"))
