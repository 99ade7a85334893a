"""Annotation repair, additive responses and censored means against plain computations."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from screenlab.operators import additive, annotations, censored

WIDE = "id long, a string, b string, y double"


def test_unknown_annotations_are_filled_and_spellings_unified(spark):
    rows = [(1, None, "x", 0.0), (1, " unknown", "X ", 1.0), (2, "UNKNOWN", None, 2.0), (2, "q", None, 3.0), (2, "p", None, 3.0), (2, "p", None, 3.0)]
    rows += [(3, None, "x", 4.0), (None, None, "y", 5.0), (4, "Q", "UNKNOWN", 6.0), (5, "Q", "z", 7.0)]
    sheet = spark.createDataFrame([(1.0, "s", "sheet"), (2.0, "Unknown", None), (9.0, "t", "t"), (None, "u", "u"), (4.0, None, "x")], "key double, a string, b string")
    repaired = annotations.repair_annotations(spark.createDataFrame(rows, WIDE), sheet, "id", "key", ["a", "b"])
    expected = [(1, "s", "x", 0.0), (1, "s", "x", 1.0), (2, "p", None, 2.0), (2, "Q", None, 3.0), (2, "p", None, 3.0), (2, "p", None, 3.0)]
    expected += [(3, None, "x", 4.0), (None, None, "y", 5.0), (4, "Q", "x", 6.0), (5, "Q", "z", 7.0)]
    assert sorted(map(str, map(tuple, repaired.collect()))) == sorted(map(str, expected))
    again = annotations.repair_annotations(repaired, sheet, "id", "key", ["a", "b"])
    assert sorted(map(str, again.collect())) == sorted(map(str, repaired.collect()))


def test_additive_numbers_are_the_least_squares(spark):
    rng = random.Random(3)
    cells = {(i, j): rng.gauss(i * 0.1 + j, 1) for i in range(30) for j in range(9) if rng.random() < 0.4}
    cells |= {(100 + i, 100 + j): rng.random() for i in range(3) for j in range(2)}  # shares nothing with the rest
    means = spark.createDataFrame([(*k, y) for k, y in cells.items()], "line long, drug long, y double")
    lines, drugs = (sorted({k[side] for k in cells}) for side in (0, 1))
    x = np.array([[float(i == line) for line in lines] + [float(j == drug) for drug in drugs] for i, j in cells])
    fitted = x @ np.linalg.lstsq(x, np.array(list(cells.values())), rcond=None)[0]
    found = {(r["line"], r["drug"]): r for r in additive.specific_responses(means, "line", "drug", "y").collect()}
    assert found.keys() == cells.keys()
    assert [found[k]["expected"] for k in cells] == pytest.approx(fitted.tolist(), abs=1e-10)
    assert all(r["specific"] == pytest.approx(r["y"] - r["expected"]) for r in found.values())
    pairs = additive.untested_pairs(means, "line", "drug", "y").collect()
    assert {(r["line"], r["drug"]) for r in pairs} == {(i, j) for i in lines for j in drugs} - cells.keys()
    assert len(pairs) == len(lines) * len(drugs) - len(cells) and all(math.isfinite(r["prediction"]) for r in pairs)
    assert additive.specific_responses(means.limit(0), "line", "drug", "y").collect() == additive.untested_pairs(means.limit(0), "line", "drug", "y").collect() == []


def test_censored_mean_is_the_most_likely(spark):
    rng = random.Random(5)
    low, high = math.exp(-1), math.exp(1.5)
    rows = [(1, rng.gauss(1, 1.2), low, high) for _ in range(400)] + [(2, rng.gauss(0, 0.2), low, high) for _ in range(50)]
    rows += [(3, 0.1, low, high)] * 3 + [(3, 9.0, low, high), (4, -9.0, low, high), (5, 0.0, 0.0, high), (5, None, low, high)]
    found = {r[0]: r for r in censored.censored_responses(spark.createDataFrame(rows, "d long, y double, lo double, hi double"), "d", "y", "lo", "hi").collect()}
    assert {d: tuple(r)[1:4] for d, r in found.items() if d > 1} == {2: (50, 0, 0), 3: (3, 1, 0), 4: (0, 0, 1)}
    assert [found[d][k] for d in (3, 4) for k in ("mean", "sd")] == [None] * 4
    plain = [r[1] for r in rows if r[0] == 2]
    assert (found[2]["mean"], found[2]["sd"]) == pytest.approx((np.mean(plain), np.std(plain)))

    def likelihood(mean, sd):
        total = 0.0
        for d, y, *_ in rows:
            if d == 1:
                beyond = 1.5 if y > 1.5 else -1.0 if y < -1 else None
                side = 1 if y > 1.5 else -1
                total += -(((y - mean) / sd) ** 2) / 2 - math.log(sd * math.sqrt(2 * math.pi)) if beyond is None else math.log(math.erfc(side * (beyond - mean) / sd / math.sqrt(2)) / 2)
        return total

    mean, sd = found[1]["mean"], found[1]["sd"]
    best = likelihood(mean, sd)
    assert all(likelihood(mean + a, sd + b) < best for a, b in ((1e-3, 0), (-1e-3, 0), (0, 1e-3), (0, -1e-3)))
    assert (mean, sd) == pytest.approx((1, 1.2), abs=0.2)
