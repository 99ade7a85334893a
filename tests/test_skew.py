"""One compound holding a third of all rows: group summaries stay exact when
the hot group is answered by distributed selection instead of one buffer."""

from __future__ import annotations

import random

import numpy as np
import pytest

from screenlab.operators import distributions, profile


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(21)
    rows = []
    for i in range(3000):
        rows.append(("control", float(rng.gauss(2.0, 1.5)) if i % 50 else None))
    for d in range(40):
        for _ in range(rng.randint(20, 120)):
            rows.append((f"drug{d:02d}", float(rng.gauss(d / 10, 1.0))))
    rows += [("control", float("nan")), (None, 1.0)]
    return spark.createDataFrame(rows, "drug string, y double").repartition(6), rows


def _clean(rows, name):
    return [y for d, y in rows if d == name and y is not None and y == y]


def test_group_summary_with_a_hot_group(spark, skewed):
    df, rows = skewed
    out = {r["drug"]: r for r in profile.group_summary(df, "drug", "y", 5, window_rows=100, bins=16).collect()}
    assert list(sorted(out, key=lambda k: out[k]["rank"]))[0] == "control"
    for name, r in out.items():
        vals = _clean(rows, name)
        assert r["median"] == pytest.approx(float(np.median(vals)), rel=1e-12)
        assert r["std"] == pytest.approx(float(np.std(vals, ddof=1)), rel=1e-9)
    assert out["control"]["n"] == 3001


def test_box_statistics_with_a_hot_group(spark, skewed):
    df, rows = skewed
    got = {r["drug"]: r for r in distributions.box_stats(df, "y", ["drug"], window_rows=64, bins=8).collect()}
    for name in ("control", "drug07"):
        vals = np.array(_clean(rows, name))
        q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[name]
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3), rel=1e-12)
        assert r["whisker_low"] == vals[vals >= lo].min() and r["whisker_high"] == vals[vals <= hi].max()
        assert r["outliers"] == int(((vals < lo) | (vals > hi)).sum())
