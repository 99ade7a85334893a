"""Correlation of missing-value patterns.

Pearson correlation between every pair of 0/1 missingness indicators is a
function of three sums: ``n``, ``s_a = sum(a)`` and ``s_ab = sum(a*b)``:
``corr = (n s_ab - s_a s_b) / sqrt(s_a (n - s_a) s_b (n - s_b))``.  The rows are
first collapsed to their distinct missingness *patterns* with counts (a
partial aggregate; real tables have few patterns).  Each pattern then emits
its pairs of missing columns with the pattern's weight, and one small
aggregate gives every ``s_ab``.  A constant indicator (denominator 0) or an
empty input gives a null correlation instead of an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlab.functions.columns import col
from screenlab.session import materialize


def indicator_correlation(indicators: DataFrame) -> DataFrame:
    """``(col_a, col_b, corr)`` for every ordered pair of indicator columns."""
    names = list(indicators.columns)
    spark = indicators.sparkSession
    mask = F.filter(
        F.array(*[F.when(col(c), F.lit(i)) for i, c in enumerate(names)]), lambda x: x.isNotNull()
    )
    patterns = materialize(indicators.select(mask.alias("_m")).groupBy("_m").agg(F.count(F.lit(1)).alias("_w")))
    total = patterns.agg(F.sum("_w")).first()[0] or 0
    pairs = (
        patterns.select("_w", F.explode("_m").alias("_i"), "_m")
        .select("_w", "_i", F.explode("_m").alias("_j"))
        .groupBy("_i", "_j")
        .agg(F.sum("_w").alias("_s"))
    )
    singles = pairs.filter(F.col("_i") == F.col("_j")).select("_i", F.col("_s").alias("_si"))
    grid = spark.createDataFrame(
        [(i, a, j, b) for i, a in enumerate(names) for j, b in enumerate(names)],
        "_i int, col_a string, _j int, col_b string",
    )
    sa = singles.select(F.col("_i"), F.col("_si").alias("_sa"))
    sb = singles.select(F.col("_i").alias("_j"), F.col("_si").alias("_sb"))
    out = (
        grid.join(F.broadcast(pairs), on=["_i", "_j"], how="left")
        .join(F.broadcast(sa), on="_i", how="left")
        .join(F.broadcast(sb), on="_j", how="left")
    )
    nn = F.lit(float(total))
    s_a = F.coalesce(F.col("_sa"), F.lit(0)).cast("double")
    s_b = F.coalesce(F.col("_sb"), F.lit(0)).cast("double")
    s_ab = F.coalesce(F.col("_s"), F.lit(0)).cast("double")
    den = F.sqrt(s_a * (nn - s_a) * s_b * (nn - s_b))
    corr = F.when((nn > 0) & (den > 0), (nn * s_ab - s_a * s_b) / den)
    return out.select("col_a", "col_b", corr.cast("double").alias("corr"))
