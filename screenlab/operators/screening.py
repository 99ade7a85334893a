"""Screening categorical features against a numeric response.

The central question: *within each stratum (cancer type), how much of the
variation in response does a categorical feature explain?*  The answer is a
one-way ANOVA per stratum and feature, expressed entirely through cell
statistics (count, mean and population variance per stratum x category), so
the raw rows are aggregated once, map-side, and everything after that runs on
the small cell table.  Many features are screened in one scan by unpivoting
them into a long ``(feature, category)`` form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenlab.functions.columns import clean_double, col, present_columns
from screenlab.functions.stats import f_test_p_value
from screenlab.operators import quantiles as Q
from screenlab.operators.distributions import box_stats
from screenlab.session import broadcast_if_small, materialize


def feature_long_form(
    df: DataFrame, stratum: str, features: Sequence[str], target: str
) -> DataFrame:
    """``(feature, stratum, category, y)`` rows, one per input row and feature.

    Features are cast to string; rows missing the stratum, the category or the
    target are dropped per feature, not across features.
    """
    base = df.select(
        col(stratum).alias("_s"),
        clean_double(df, target).alias("_y"),
        *[col(f).cast("string").alias(f"_f{i}") for i, f in enumerate(features)],
    )
    long = base.unpivot(
        ids=["_s", "_y"],
        values=[f"_f{i}" for i in range(len(features))],
        variableColumnName="_fi",
        valueColumnName="category",
    )
    names = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f"_f{i}"), F.lit(f))])
    long = long.select(
        names[F.col("_fi")].alias("feature"), F.col("_s").alias("stratum"), "category", F.col("_y").alias("y")
    )
    return long.filter(
        F.col("stratum").isNotNull() & F.col("category").isNotNull() & F.col("y").isNotNull()
    )


def supported_cells(long: DataFrame, min_total: int, min_per_cat: int, top_k: int | None = None) -> DataFrame:
    """Cells (feature, stratum, category) that take part in the comparison.

    A stratum needs ``min_total`` rows (counted before categories are
    filtered); a category needs ``min_per_cat`` rows in its stratum; a stratum
    then needs at least two categories left.  With ``top_k`` only the ``top_k``
    largest categories of each stratum (ties by category) take part.  Returns
    per kept cell its count ``n``, ``mean``, population variance ``var`` and range ``lo`` to ``hi``.
    """
    cells = long.groupBy("feature", "stratum", "category").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), F.var_pop("y").alias("var"), F.min("y").alias("lo"), F.max("y").alias("hi")
    )
    per_stratum = Window.partitionBy("feature", "stratum")
    cells = cells.withColumn("_total", F.sum("n").over(per_stratum))
    cells = cells.filter((F.col("_total") >= min_total) & (F.col("n") >= min_per_cat))
    if top_k is not None:
        by_size = per_stratum.orderBy(F.col("n").desc(), F.col("category").asc())
        cells = cells.withColumn("_r", F.row_number().over(by_size)).filter(F.col("_r") <= top_k).drop("_r")
    cells = cells.withColumn("k", F.count(F.lit(1)).over(per_stratum))
    return cells.filter(F.col("k") >= 2).drop("_total")


def _anova_from_cells(cells: DataFrame, medians: DataFrame) -> DataFrame:
    per_stratum = Window.partitionBy("feature", "stratum")
    c = cells.withColumn("_ntot", F.sum("n").over(per_stratum))
    c = c.withColumn("_grand", F.sum(F.col("n") * F.col("mean")).over(per_stratum) / F.col("_ntot"))
    c = c.join(medians, on=["feature", "stratum", "category"], how="left")
    agg = c.groupBy("feature", "stratum").agg(
        F.first("_ntot").alias("N_used"),
        F.count(F.lit(1)).alias("k_categories"),
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("_grand"), 2)).alias("ssb"),
        F.sum(F.col("n") * F.col("var")).alias("ssw"),
        (F.min("lo") < F.max("hi")).alias("_varies"),
        F.min(F.struct(F.col("median"), F.col("category"))).alias("_lo"),
        F.min(F.struct((-F.col("median")).alias("m"), F.col("category"))).alias("_hi"),
        (F.max("median") - F.min("median")).alias("median_range"),
    )
    sst = F.col("ssb") + F.col("ssw")
    # Means of equal values differ by rounding, so a constant response is told by its range.
    eta2 = F.when(F.col("_varies") & (sst > 0), F.col("ssb") / sst)
    p = F.when(F.col("_varies"), f_test_p_value(F.col("ssb"), F.col("ssw"), F.col("N_used"), F.col("k_categories")))
    return agg.select(
        "feature",
        "stratum",
        F.col("N_used").cast("long"),
        F.col("k_categories").cast("long"),
        eta2.alias("eta2"),
        p.alias("p_value"),
        "median_range",
        F.col("_lo.category").alias("lowest_median_cat"),
        F.col("_hi.category").alias("highest_median_cat"),
    )


def screen_features(
    df: DataFrame,
    stratum: str,
    features: Sequence[str],
    target: str,
    min_total: int = 2000,
    min_per_cat: int = 50,
    on_missing: str = "warn",
    **quantile_kwargs,
) -> DataFrame:
    """Stratified one-way ANOVA of every feature, all results in one table.

    Per (feature, stratum): ``N_used`` rows and ``k_categories`` categories
    left after the support rules of :func:`supported_cells`; ``eta2 =
    SSB/SST`` (null when ``SST = 0``); ``p_value``, the upper tail of
    ``F(k-1, N-k)`` (0 when ``SSW = 0 < SSB``); ``median_range``, the highest
    minus the lowest category median, and the categories holding them (ties to
    the first in code-point order).  The stratum column keeps its name.
    Absent feature columns are skipped with a warning.
    """
    features = present_columns(df, list(features), on_missing=on_missing, what="screening input")
    if stratum not in df.columns or target not in df.columns:
        raise ValueError(f"screening input needs columns {stratum!r} and {target!r}")
    spark = df.sparkSession
    schema = (
        f"feature string, `{stratum}` string, N_used bigint, k_categories bigint, eta2 double, "
        "p_value double, median_range double, lowest_median_cat string, highest_median_cat string"
    )
    if not features:
        return spark.createDataFrame([], schema)
    long = feature_long_form(df, stratum, features, target)
    # Few strata hold most rows, so rows are not shuffled on them: the kept cells are
    # measured and go to the rows.
    cells = materialize(supported_cells(long, min_total, min_per_cat))
    keys = broadcast_if_small(cells.select("feature", "stratum", "category"), cells.count())
    kept = long.join(keys, on=["feature", "stratum", "category"], how="left_semi")
    medians = Q.median_column(kept, "y", ["feature", "stratum", "category"], **quantile_kwargs)
    res = _anova_from_cells(cells, medians)
    return res.select(
        "feature",
        F.col("stratum").cast("string").alias(stratum),
        "N_used",
        "k_categories",
        "eta2",
        "p_value",
        "median_range",
        "lowest_median_cat",
        "highest_median_cat",
    )


def stratified_anova(
    df: DataFrame,
    stratum: str,
    feature: str,
    target: str,
    min_total: int = 2000,
    min_per_cat: int = 50,
    **quantile_kwargs,
) -> DataFrame:
    """One-way ANOVA of ``target`` on ``feature`` inside each ``stratum``."""
    return screen_features(df, stratum, [feature], target, min_total, min_per_cat, **quantile_kwargs)


def sort_screening(results: DataFrame, stratum: str) -> DataFrame:
    """Strongest first: eta2 desc, median_range desc, p_value asc, then keys; nulls last."""
    return results.orderBy(
        F.col("eta2").desc_nulls_last(),
        F.col("median_range").desc_nulls_last(),
        F.col("p_value").asc_nulls_last(),
        F.col("feature").asc_nulls_last(),
        col(stratum).asc_nulls_last(),
    )


def preview_ranked(results: DataFrame, stratum: str, n: int = 5) -> DataFrame:
    """The first ``n`` screening rows in strength order, with a 1-based ``rank``."""
    from screenlab.operators.profile import preview

    order = [("eta2", False), ("median_range", False), ("p_value", True), ("feature", True), (stratum, True)]
    return preview(results, n, order)


def feature_signal_summary(results: DataFrame, stratum: str, alpha: float = 0.001) -> DataFrame:
    """Per feature: how often and how strongly it separates the response.

    ``strata_tested`` distinct strata; mean, median and max of non-null eta2;
    mean and max median range; ``share_significant``, the fraction of rows
    with ``p_value < alpha`` (null p counts as not significant); ``rank`` by
    max eta2 desc, max median range desc, then feature.
    """
    agg = results.groupBy("feature").agg(
        F.count_distinct(col(stratum)).alias("strata_tested"),
        F.avg("eta2").alias("mean_eta2"),
        F.median("eta2").alias("median_eta2"),
        F.max("eta2").alias("max_eta2"),
        F.avg("median_range").alias("mean_median_range"),
        F.max("median_range").alias("max_median_range"),
        F.avg(F.when(F.col("p_value") < alpha, 1.0).otherwise(0.0)).alias("share_significant"),
    )
    w = Window.orderBy(
        F.col("max_eta2").desc_nulls_last(),
        F.col("max_median_range").desc_nulls_last(),
        F.col("feature").asc_nulls_last(),
    )
    return agg.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "feature",
        F.col("strata_tested").cast("long"),
        "mean_eta2",
        "median_eta2",
        "max_eta2",
        "mean_median_range",
        "max_median_range",
        "share_significant",
        "rank",
    )


def signal_drilldown(
    df: DataFrame,
    results: DataFrame,
    stratum: str,
    target: str,
    features: Sequence[str],
    top_pairs: int = 6,
    min_per_cat: int = 50,
    top_k: int = 8,
    **quantile_kwargs,
) -> DataFrame:
    """Box statistics of the main categories of the strongest screening pairs.

    Takes the ``top_pairs`` strongest (feature, stratum) pairs over the whole
    result, then per pair the categories with at least ``min_per_cat`` rows,
    the ``top_k`` largest of them (ties by category); pairs left with fewer
    than two categories are skipped.  One row per pair and category with box
    statistics and ``rank`` by median, then category, within the pair.
    """
    pairs = sort_screening(results, stratum).limit(top_pairs).select(
        "feature", col(stratum).alias("stratum")
    )
    pairs = materialize(pairs)
    empty = (
        f"feature string, `{stratum}` string, category string, n bigint, q1 double, median double, "
        "q3 double, whisker_low double, whisker_high double, outliers bigint, rank int"
    )
    feats = [f for f in features if f in df.columns]
    if not feats:
        return df.sparkSession.createDataFrame([], empty)
    long = feature_long_form(df, stratum, feats, target)
    # at most ``top_pairs`` rows: a proven bound, so the pairs are broadcast
    long = long.join(F.broadcast(pairs), on=["feature", "stratum"], how="left_semi")
    cells = long.groupBy("feature", "stratum", "category").agg(F.count(F.lit(1)).alias("_cnt"))
    cells = cells.filter(F.col("_cnt") >= min_per_cat)
    pw = Window.partitionBy("feature", "stratum")
    cells = cells.withColumn(
        "_r", F.row_number().over(pw.orderBy(F.col("_cnt").desc(), F.col("category")))
    ).filter(F.col("_r") <= top_k)
    cells = cells.withColumn("_k", F.count(F.lit(1)).over(pw)).filter(F.col("_k") >= 2)
    # at most ``top_pairs * top_k`` cells: broadcast without measuring
    cells = materialize(cells.select("feature", "stratum", "category"))
    kept = long.join(F.broadcast(cells), on=["feature", "stratum", "category"], how="left_semi")
    stats = box_stats(kept, "y", ["feature", "stratum", "category"], **quantile_kwargs)
    ranked = stats.withColumn(
        "rank",
        F.row_number().over(pw.orderBy(F.col("median").asc_nulls_last(), F.col("category"))).cast("int"),
    )
    return ranked.select(
        "feature",
        F.col("stratum").alias(stratum),
        "category",
        F.col("n").cast("long"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "outliers",
        "rank",
    )
