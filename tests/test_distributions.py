"""Histograms, box statistics, density and missingness correlation against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from screenlab.operators import distributions
from screenlab.operators.missingness import indicator_correlation


def test_histogram_bins_and_constant_column(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 5.0, 10.0]], "x double")
    rows = distributions.histogram(df, "x", 5).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 0, 1, 0, 1]
    const = spark.createDataFrame([(1.0,)] * 5, "x double")
    rows = distributions.histogram(const, "x", 3).orderBy("bin").collect()
    assert rows[0]["lower"] == pytest.approx(0.5) and rows[-1]["upper"] == pytest.approx(1.5)
    assert sum(r["count"] for r in rows) == 5


def test_box_statistics(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 100.0, None]], "x double")
    r = distributions.box_stats(df, "x").collect()[0]
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["whisker_low"], r["whisker_high"], r["outliers"]) == (1.0, 4.0, 1)


def test_density_matches_direct_sum(spark):
    rng = random.Random(5)
    vals = [rng.gauss(1, 2) for _ in range(300)] + [1.0] * 20
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = distributions.density_curve(df, "x", 200, 50).orderBy("point").collect()
    x = np.array(vals)
    n, s = len(x), x.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 200)
    dens = np.exp(-((grid[:, None] - x[None, :]) ** 2) / (2 * h * h)).sum(1) / (n * h * math.sqrt(2 * math.pi))
    assert len(got) == 200
    assert np.allclose([r["density"] for r in got], dens, rtol=1e-10)
    assert got[10]["scaled_count"] == pytest.approx(dens[10] * n * (x.max() - x.min()) / 50)
    assert distributions.density_curve(spark.createDataFrame([(1.0,)] * 3, "x double"), "x").count() == 0


def test_missingness_correlation_against_numpy(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(400):
        a = rng.random() < 0.3
        b = a if rng.random() < 0.8 else not a
        rows.append((a, b, rng.random() < 0.5, False))
    df = spark.createDataFrame(rows, "a boolean, b boolean, c boolean, k boolean")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in indicator_correlation(df).collect()}
    m = np.array(rows, dtype=float)
    ref = np.corrcoef(m[:, :3].T)
    for i, x in enumerate("abc"):
        for j, y in enumerate("abc"):
            assert got[(x, y)] == pytest.approx(ref[i, j], rel=1e-9)
    assert got[("a", "k")] is None and got[("k", "k")] is None
    assert len(got) == 16


def test_density_of_separate_groups(spark):
    values = [float(v) for v in [0, 0.01, 0.02] * 5000 + [1000]]
    found = distributions.density_curve(spark.createDataFrame([(v,) for v in values], "x double"), "x").orderBy("point").collect()
    h = np.std(values, ddof=1) * len(values) ** -0.2
    grid = np.linspace(0, 1000, 200)
    exact = np.exp(-((grid[:, None] - values) ** 2) / (2 * h * h)).sum(1) / (len(values) * h * math.sqrt(2 * math.pi))
    assert len(found) == 200 and np.allclose([r["density"] for r in found], exact, rtol=1e-9, atol=1e-15)
