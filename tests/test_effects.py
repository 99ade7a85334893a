"""The response model against a ridge regression solved directly."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenlab.operators import effects
from screenlab.plans import pipelines


def test_effects_and_errors_of_a_ridge_regression(spark):
    rng = random.Random(8)
    rows = [(rng.choice("abcd"), rng.choice("xyz"), 3.0) for _ in range(200)]
    rows = [(f, g, 5 + 2 * (f == "a") - (g == "y") + rng.gauss(0, 1)) for f, g, _ in rows]
    model = effects.fit_effects(spark.createDataFrame(rows + [("a", "x", None)], "f string, g string, y double"), ["f", "g"], "y", 3.0)
    columns = [("f", c) for c in "abcd"] + [("g", c) for c in "xyz"]
    x = np.array([[1.0] + [float(r[n == "g"] == c) for n, c in columns] for r in rows])
    penalty = np.diag([0.0] + [3.0] * 7)
    solved = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([r[2] for r in rows]))
    assert [model.intercept, *model.effects["f"], *model.effects["g"]] == pytest.approx(solved.tolist(), rel=1e-6)

    asked = spark.createDataFrame([("a", "y", 1.0), ("new", "y", 2.0)], "f string, g string, y double")
    found = model.predict(asked, ["f", "y"])
    expected = {"a": solved[[0, 1, 6]].sum(), "new": solved[[0, 6]].sum()}
    assert {r["f"]: r["prediction"] for r in found.collect()} == pytest.approx(expected)
    errors = np.array([1 - expected["a"], 2 - expected["new"]])
    assert list(effects.error_metrics(found, "y").first()) == pytest.approx([2, np.sqrt((errors**2).mean()), np.abs(errors).mean(), 1 - (errors**2).sum() / 0.5])
    ranked = model.importance(found).orderBy("rank").collect()
    assert [r["feature"] for r in ranked] == ["f", "g"] and ranked[0]["importance"] == pytest.approx(abs(solved[1]) / 2)


@pytest.mark.parametrize("n", [0, 1, 7])
def test_held_out_rows_of_small_tables(spark, n):
    rows = [("T", "a" if i % 2 else None, 2.0) for i in range(n)] + [("UNCLASSIFIED", "a", 1.0), (None, "a", 1.0), ("T", "UNKNOWN", 1.0)]
    result = pipelines.response_model(spark.createDataFrame(rows, "s string, f string, y double"), "s", ["f"], ["s", "f"], "y")
    found = result.data.collect()
    assert len(found) == -(-n // 5) and all(r["prediction"] == (2.0 if n > 1 else 0.0) for r in found)


def test_gains_match_models_fitted_without_each_group(spark):
    rng = random.Random(2)
    rows = [(g, rng.choice("ab"), rng.choice("xyz") if g else "only", rng.choice("pq")) for g in range(3) for _ in range(40)]
    rows = [(g, a, x, p, 100 + (a == "a") + 2 * (x == "y") + rng.gauss(0, 1)) for g, a, x, p in rows]
    schema = "g long, a string, x string, p string, y double"
    found = effects.feature_gains(spark.createDataFrame(rows, schema), F.col("g"), ["a"], ["x", "p"], "y").collect()
    y = np.array([r[4] for r in rows])
    expected = []
    for name, used in (("base", [1]), ("x", [1, 2]), ("p", [1, 3]), ("all", [1, 2, 3])):
        columns = sorted({(i, r[i]) for r in rows for i in used})
        x = np.array([[1.0] + [float(r[i] == c) for i, c in columns] for r in rows])
        errors = []
        for g in range(3):
            out = np.array([r[0] == g for r in rows])
            fitted = np.linalg.solve(x[~out].T @ x[~out] + np.diag([0.0] + [1.0] * len(columns)), x[~out].T @ y[~out])
            errors += (y[out] - x[out] @ fitted).tolist()
        expected.append((name, 120, np.sqrt(np.mean(np.square(errors))), 1 - np.square(errors).sum() / np.square(y - y.mean()).sum()))
    assert [r[0] for r in found] == [e[0] for e in expected]
    assert [tuple(r)[1:] for r in found] == [pytest.approx(e[1:]) for e in expected]
    one = effects.feature_gains(spark.createDataFrame(rows[:5], schema), F.col("g"), ["a"], [], "y").collect()
    assert [tuple(r) for r in one] == [("base", 5, None, None), ("all", 5, None, None)]
    none = effects.feature_gains(spark.createDataFrame([], schema), F.col("g"), ["a"], [], "y").collect()
    assert tuple(none[0]) == ("base", 0, None, None)
