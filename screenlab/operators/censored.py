"""Mean and spread of responses of which some are only known to lie beyond the tested range."""

from __future__ import annotations

from math import erfc, log, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlab.functions.columns import clean_double, col


def _tail(x: float) -> tuple[float, float]:
    """Logarithm of the normal distribution function at x, and its slope."""
    if x > -25:
        share = erfc(-x / sqrt(2)) / 2
        return log(share), np.exp(-x * x / 2) / sqrt(2 * pi) / share
    series = 1 - 1 / x**2 + 3 / x**4 - 15 / x**6
    return -x * x / 2 - log(-x * sqrt(2 * pi)) + log(series), -x / series


def censored_normal(n: float, mean: float, var: float, beyond: list[tuple[float, int, float]]) -> tuple[float, float]:
    """Mean and standard deviation of the most likely normal distribution.

    ``n`` values are known, by mean and population variance; ``beyond`` has (limit, side, count)
    of values known to lie above (side 1) or below (-1) a limit.  In 1 / sd and mean / sd the
    likelihood has one maximum, which Newton's method finds.
    """
    beyond = [((limit - mean) * side, side, count) for limit, side, count in beyond]

    def likelihood(t: float, d: float) -> float:
        return n * log(t) - n * (var * t * t + d * d) / 2 + sum(w * _tail(s * d - t * c)[0] for c, s, w in beyond)

    t, d = 1 / sqrt(var), 0.0
    for _ in range(200):
        slope, curve = np.array([n / t - n * var * t, -n * d]), np.array([[n / t**2 + n * var, 0.0], [0.0, float(n)]])
        for c, s, w in beyond:
            x = s * d - t * c
            rate = _tail(x)[1]
            way = np.array([-c, s])
            slope += w * rate * way
            curve += w * rate * (x + rate) * np.outer(way, way)
        step, size, now = np.linalg.solve(curve, slope), 1.0, likelihood(t, d)
        while size > 1e-12 and (t + size * step[0] <= 0 or likelihood(t + size * step[0], d + size * step[1]) < now - 1e-12 * abs(now)):
            size /= 2
        t, d = t + size * step[0], d + size * step[1]
        if abs(step[0]) <= 1e-13 * t and abs(step[1]) <= 1e-13 * (1 + abs(d)):
            break
    return mean + d / t, 1 / t


def censored_responses(df: DataFrame, by: str, target: str, low: str, high: str) -> DataFrame:
    """Per group, rows inside, above and below the tested range, and the normal distribution that fits them.

    ``target`` is the logarithm of a concentration; ``low`` and ``high`` are the tested
    concentrations.  A row outside counts with the probability of lying beyond its limit, however
    far out it was extrapolated.  Rows with a missing group, target or limit, or a limit that is not positive,
    are left out.  Mean and sd are null with fewer than two different values inside.

    Tasks fit groups from their counts per limit, so a compound with very many rows is a few numbers.
    """
    rows = df.select(col(by), *[clean_double(df, c).alias(n) for c, n in ((target, "y"), (low, "lo"), (high, "hi"))])
    rows = rows.filter(col(by).isNotNull() & F.col("y").isNotNull() & (F.col("lo") > 0) & (F.col("hi") > 0))
    above, below = F.col("y") > F.ln("hi"), F.col("y") < F.ln("lo")
    rows = rows.select(col(by), "y", F.when(above, 1).when(below, -1).otherwise(0).alias("side"), F.when(above, F.ln("hi")).when(below, F.ln("lo")).alias("beyond"))
    inside = F.when(F.col("side") == 0, F.col("y"))
    counted = rows.groupBy(col(by), "side", "beyond").agg(F.count(F.lit(1)).alias("n"), F.avg(inside).alias("m"), F.var_pop(inside).alias("v"), (F.min(inside) < F.max(inside)).alias("varies"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        known = group[group["side"] == 0]
        mean = sd = None
        if len(known) and known["varies"].iloc[0]:
            out = group[group["side"] != 0]
            mean, sd = censored_normal(*(float(known[c].iloc[0]) for c in ("n", "m", "v")), list(zip(out["beyond"], out["side"], out["n"])))
        n = [int(group["n"][group["side"] == side].sum()) for side in (0, 1, -1)]
        return pd.DataFrame({by: [group[by].iloc[0]], "n_inside": n[0], "n_above": n[1], "n_below": n[2], "mean": pd.Series([mean], dtype=float), "sd": pd.Series([sd], dtype=float)})

    kind = df.schema[by].dataType.simpleString()
    return counted.groupBy(col(by)).applyInPandas(fit, f"`{by}` {kind}, n_inside long, n_above long, n_below long, mean double, sd double").replace(float("nan"), None, ["mean", "sd"])
