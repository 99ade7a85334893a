"""Distribution tables: the numbers behind histograms, density curves and box
plots, computed as Spark aggregates instead of being drawn."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlab.functions.columns import clean_double, col
from screenlab.operators import quantiles as Q
from screenlab.session import broadcast_if_small, materialize


def box_stats(df: DataFrame, value: str, by: Sequence[str] = (), **quantile_kwargs) -> DataFrame:
    """Box-plot statistics of ``value`` per group.

    Returns the group columns plus ``n`` (non-missing values), ``q1``,
    ``median``, ``q3`` (linear interpolation), ``whisker_low`` (smallest value
    at or above ``q1 - 1.5 IQR``), ``whisker_high`` (largest value at or below
    ``q3 + 1.5 IQR``) and ``outliers`` (values beyond the whiskers).  Groups
    without values produce no row.

    The quartiles come from the distributed exact selection; the whiskers from
    a second pass that joins each value to its group's fences, aggregated
    map-side.
    """
    by = list(by)
    ungrouped = not by
    if ungrouped:
        df = df.withColumn("_g", F.lit(0))
        by = ["_g"]
    keys = [col(b) for b in by]
    quart, n_groups = Q.quantile_columns(
        df, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by, with_groups=True, **quantile_kwargs
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(
        *keys,
        "q1",
        "median",
        "q3",
        (F.col("q1") - 1.5 * iqr).alias("_lf"),
        (F.col("q3") + 1.5 * iqr).alias("_hf"),
    )
    vals = df.select(*keys, clean_double(df, value).alias("_v")).filter(F.col("_v").isNotNull())
    for b in by:
        vals = vals.filter(col(b).isNotNull())
    joined = vals.join(broadcast_if_small(fences, n_groups), on=by)
    v = F.col("_v")
    agg = joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("_lf"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hf"), v)).alias("whisker_high"),
        F.sum(F.when((v < F.col("_lf")) | (v > F.col("_hf")), 1).otherwise(0)).cast("long").alias("outliers"),
    )
    out_keys = [] if ungrouped else keys
    return agg.select(*out_keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram over ``[min, max]`` per group, empty bins kept.

    Bin ``i`` holds values with ``floor((x - lo) / w) = i``; the maximum (and
    any index past the end from rounding) falls into the last bin.  A constant
    column spans ``[x - 0.5, x + 0.5]``.  Returns the group columns, ``bin``,
    ``lower``, ``upper`` and ``count``.
    """
    by = list(by)
    ungrouped = not by
    if ungrouped:
        df = df.withColumn("_g", F.lit(0))
        by = ["_g"]
    keys = [col(b) for b in by]
    vals = df.select(*keys, clean_double(df, value).alias("_v")).filter(F.col("_v").isNotNull())
    for b in by:
        vals = vals.filter(col(b).isNotNull())
    rng = vals.groupBy(*keys).agg(F.min("_v").alias("_mn"), F.max("_v").alias("_mx"))
    same = F.col("_mn") == F.col("_mx")
    rng = rng.select(
        *keys,
        F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    rng = materialize(rng)
    n_groups = rng.count()
    joined = vals.join(broadcast_if_small(rng, n_groups), on=by)
    idx = F.least(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")), F.lit(bins - 1)).cast("int")
    counts = joined.groupBy(*keys, idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*keys, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, on=[*by, "bin"], how="left")
    return out.select(
        *([] if ungrouped else keys),
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


#: Half the width of a bin in units of the kernel, and the terms of its series: together exact to about 1e-16.
REACH, TERMS = 0.2, 16


def density_curve(df: DataFrame, value: str, grid: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density over ``grid`` points from the minimum to the maximum.

    The bandwidth is ``s * n^(-1/5)`` with ``s`` the sample standard deviation
    (Scott's rule).  ``scaled_count`` rescales the density to the counts of a
    ``bins``-bin histogram: ``density * n * (max - min) / bins``.  No rows when
    fewer than two values or zero spread.

    The work per value does not depend on the grid.  With ``t`` and ``s`` the distances of a
    point and of a value from the centre of the value's bin, the kernel is
    ``exp(-t^2) * exp(-s^2) * exp(2ts)``.  The last factor is a short power series, so one
    aggregate sums the powers of ``s`` per bin, and the curve is computed from the bins.
    """
    vals = df.select(clean_double(df, value).alias("_v")).filter(F.col("_v").isNotNull())
    stats = vals.agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("_v").alias("s"),
        F.min("_v").alias("mn"),
        F.max("_v").alias("mx"),
    ).first()
    n, s, mn, mx = stats["n"], stats["s"], stats["mn"], stats["mx"]
    spark = df.sparkSession
    schema = "point int, x double, density double, scaled_count double"
    if n is None or n < 2 or s is None or s == 0 or (isinstance(s, float) and math.isnan(s)):
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    unit, step = math.sqrt(2) * h, (mx - mn) / (grid - 1)
    centre = F.lit(mn) + (F.col("_b") + 0.5) * (2 * REACH * unit)
    placed = vals.withColumn("_b", F.floor((F.col("_v") - mn) / (2 * REACH * unit)))
    placed = placed.select("_b", ((F.col("_v") - centre) / unit).alias("_s")).withColumn("_p0", F.exp(-F.col("_s") * F.col("_s")))
    for k in range(1, TERMS):
        placed = placed.withColumn(f"_p{k}", F.col("_p0") * F.pow("_s", F.lit(k)))
    sums = placed.groupBy("_b").agg(*[(F.sum(f"_p{k}") * (2.0**k / math.factorial(k))).alias(f"_a{k}") for k in range(TERMS)])
    # Beyond seven units a kernel is less than 1e-21.
    first, last = ((centre + side * 7 * unit - mn) / step for side in (-1, 1))
    first, last = F.greatest(F.lit(0), F.ceil(first)), F.least(F.lit(grid - 1), F.floor(last))
    near = sums.withColumn("point", F.explode(F.when(first <= last, F.sequence(first, last))))
    near = near.withColumn("_t", (F.lit(mn) + F.col("point") * step - centre) / unit)
    series = F.col(f"_a{TERMS - 1}")
    for k in reversed(range(TERMS - 1)):
        series = series * F.col("_t") + F.col(f"_a{k}")
    curve = near.groupBy("point").agg(F.sum(F.exp(-F.col("_t") * F.col("_t")) * series).alias("_k"))
    points = spark.range(grid).select(F.col("id").alias("point")).join(F.broadcast(curve), "point", "left")
    density = F.coalesce("_k", F.lit(0.0)) / (n * h * math.sqrt(2 * math.pi))
    return points.select(
        F.col("point").cast("int").alias("point"),
        F.when(F.col("point") == grid - 1, F.lit(mx)).otherwise(F.lit(mn) + F.col("point") * F.lit(step)).alias("x"),
        density.alias("density"),
        (density * F.lit(n * (mx - mn) / bins)).alias("scaled_count"),
    )
