"""Exact quantiles against NumPy, including the refinement path under a hot group."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from screenlab.operators import quantiles as Q


def _frame(spark, rows):
    return spark.createDataFrame(rows, "g string, v double")


def _expected(values, q):
    vals = sorted(values)
    if not vals:
        return None
    h = (len(vals) - 1) * q
    lo = math.floor(h)
    hi = min(lo + 1, len(vals) - 1)
    return vals[lo] + (h - lo) * (vals[hi] - vals[lo])


def _rows_with_hot_group(seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        rows.append(("hot", float(rng.gauss(0, 1))))
    for i in range(1500):
        rows.append(("hot", 0.25))  # a block of equal values inside the hot group
    for g in ["a", "b", "c"]:
        for _ in range(rng.randint(1, 40)):
            rows.append((g, float(rng.randint(-5, 5))))
    rows += [("a", None), ("b", float("nan")), (None, 1.0), ("solo", 3.5), ("allnan", float("nan"))]
    return rows


@pytest.mark.parametrize("window_rows", [1_000_000, 200, 1])
def test_grouped_quantiles_match_numpy(spark, window_rows):
    rows = _rows_with_hot_group()
    df = _frame(spark, rows).repartition(7)
    fr = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r["g"], r["quantile"]): r["value"] for r in Q.quantiles(df, "v", fr, ["g"], window_rows=window_rows, bins=8).collect()}
    groups = {}
    for g, v in rows:
        if g is not None and v is not None and not math.isnan(v):
            groups.setdefault(g, []).append(v)
    assert {g for g, _ in got} == set(groups)
    for g, vals in groups.items():
        for q in fr:
            assert got[(g, q)] == pytest.approx(_expected(vals, q), rel=1e-12, abs=1e-12), (g, q)
            assert got[(g, q)] == pytest.approx(float(np.quantile(vals, q)), rel=1e-9, abs=1e-12)


def test_ungrouped_quantiles_of_a_hand_computed_column(spark):
    df = _frame(spark, [("x", float(v)) for v in [1, 2, 3, 4, 10, -7.5]])
    got = {r["quantile"]: r["value"] for r in Q.quantiles(df, "v", [0.25, 0.5]).collect()}
    assert got[0.5] == pytest.approx(2.5)
    assert got[0.25] == pytest.approx(1.25)


def test_refined_selection_gives_the_same_ranks(spark):
    rng = random.Random(3)
    vals = [float(rng.randint(0, 50)) for _ in range(5000)] + [1e300, -1e300, 0.0, -0.0]
    df = _frame(spark, [("g", v) for v in vals])
    exact = Q.quantiles(df, "v", [0.1, 0.5, 0.9]).collect()
    refined = Q.quantiles(df, "v", [0.1, 0.5, 0.9], window_rows=10, bins=4).collect()
    assert sorted(map(tuple, exact)) == sorted(map(tuple, refined))


def test_approximate_quantiles_stay_within_rank_error(spark):
    rng = random.Random(11)
    vals = [rng.random() for _ in range(20000)]
    df = _frame(spark, [("g", v) for v in vals])
    s = sorted(vals)
    n = len(s)
    for r in Q.approx_quantiles(df, "v", [0.01, 0.5, 0.99], ["g"], accuracy=10_000).collect():
        target = math.ceil(r["quantile"] * n)
        lo = s.index(r["value"]) + 1
        assert abs(lo - target) <= 0.001 * n
