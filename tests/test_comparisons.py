"""Corrected comparisons against plain computations in Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from screenlab.operators import comparisons, similarity

RESPONSE = "drug long, kind string, line long, y double"


def _t_tail(t: float, freedom: float) -> float:
    """Two-sided tail of Student's t by integrating its density over a bounded variable."""
    edge = math.atan(abs(t) / math.sqrt(freedom))
    angle = np.linspace(edge, math.pi / 2, 200_001)
    f = np.cos(angle) ** (freedom - 1)
    area = ((f[1:] + f[:-1]) / 2).sum() * (angle[1] - angle[0])
    return 2 * area * math.exp(math.lgamma((freedom + 1) / 2) - math.lgamma(freedom / 2)) / math.sqrt(math.pi)


def _adjusted(p: list[float]) -> list[float]:
    order = sorted(range(len(p)), key=p.__getitem__)
    out, least = [0.0] * len(p), 1.0
    for rank in range(len(p), 0, -1):
        least = min(least, p[order[rank - 1]] * len(p) / rank)
        out[order[rank - 1]] = least
    return out


def _responses(seed):
    rng = random.Random(seed)
    rows = [(d, rng.choice("ABC"), i, rng.gauss(d, 1) + 0.1) for d in range(6) for i in range(rng.randrange(3, 30)) for _ in range(rng.randrange(1, 4))]
    kinds = {}
    rows = [(d, kinds.setdefault(i, k), i, y) for d, k, i, y in rows]
    return rows + [(0, "A", 3, None), (0, "A", 3, float("nan")), (0, None, 900, 1.0), (None, "A", 1, 1.0)]


def test_group_against_rest(spark, monkeypatch):
    monkeypatch.setattr(comparisons, "RANKS", 4)
    rows = _responses(1)
    rows += [(50, k, i, 0.1) for i, k in enumerate("AAABBBCCC") for _ in range(i + 1)]  # never varies, with unlike numbers of repeats
    found = comparisons.group_against_rest(spark.createDataFrame(rows, RESPONSE).repartition(5), "drug", "kind", "line", "y").collect()
    values = defaultdict(lambda: defaultdict(list))
    for d, k, i, y in rows:
        if None not in (d, k, y) and y == y:
            values[d][k, i].append(y)
    expected = {}
    for d, lines in values.items():
        for kind in {k for k, _ in lines}:
            a, b = ([np.mean(ys) for (k, _), ys in lines.items() if (k == kind) == own] for own in (True, False))
            if min(len(a), len(b)) >= 2:
                e, f = np.var(a, ddof=1) / len(a), np.var(b, ddof=1) / len(b)
                p = None if d == 50 else _t_tail((np.mean(a) - np.mean(b)) / math.sqrt(e + f), (e + f) ** 2 / (e**2 / (len(a) - 1) + f**2 / (len(b) - 1)))
                expected[d, kind] = [len(a), len(b), np.mean(a) - np.mean(b), p]
    tested = [k for k, v in expected.items() if v[3] is not None]
    q = dict(zip(tested, _adjusted([expected[k][3] for k in tested])))
    assert {(r[0], r[1]) for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        *numbers, p = expected[r[0], r[1]]
        assert list(r)[2:5] == pytest.approx(numbers, abs=1e-12)
        if p is None:
            assert r["p_value"] is None and r["q_value"] is None and r["difference"] == 0
        else:
            assert (r["p_value"], r["q_value"]) == pytest.approx((p, q[r[0], r[1]]), rel=1e-6, abs=1e-12)
            assert r["p_value"] <= r["q_value"] <= 1


def test_carriers_against_others(spark):
    rng = random.Random(4)
    rows = [("S", rng.sample("abcd", rng.randrange(0, 4)), float(rng.randrange(6))) for _ in range(40)]
    rows += [("flat", ["a"] if i % 2 else ["b"], 1.0) for i in range(8)]
    found = comparisons.carriers_against_others(spark.createDataFrame(rows, "s string, labels array<string>, v double"), "s", "labels", "v").collect()
    assert len(found) == 6
    for r in found:
        own = [(l, v) for s, l, v in rows if s == r["s"] and l]
        a, b = [v for l, v in own if r["labels"] in l], [v for l, v in own if r["labels"] not in l]
        lower = sum((x < y) + (x == y) / 2 for x in a for y in b) / len(a) / len(b)
        assert (r["n_with"], r["n_without"], r["lower_share"]) == (len(a), len(b), pytest.approx(lower))
        if r["s"] == "flat":
            assert r["p_value"] is None
            continue
        n = len(own)
        ties = sum(t**3 - t for t in np.unique([v for _, v in own], return_counts=True)[1].tolist())
        sd = math.sqrt(len(a) * len(b) / 12 * (n + 1 - ties / (n * (n - 1))))
        assert r["p_value"] == pytest.approx(math.erfc(abs(lower - 0.5) * len(a) * len(b) / sd / math.sqrt(2)), rel=1e-9)


def test_agreement_turns_its_sign_with_the_tables(spark):
    a, b = (spark.createDataFrame(_responses(seed), RESPONSE) for seed in (1, 2))
    one, other = ({r["drug"]: r for r in comparisons.table_agreement(*tables, "drug", "line", "y").collect()} for tables in ((a, b), (b, a)))
    assert one.keys() == other.keys() and len(one) == 6
    for d, r in one.items():
        assert r["mean_difference"] == pytest.approx(-other[d]["mean_difference"])
        assert list(r)[3:] == pytest.approx(list(other[d])[3:])
    flat = spark.createDataFrame([(1, "A", i, 0.1) for i in range(5) for _ in range(i + 1)], RESPONSE)
    assert comparisons.table_agreement(flat, flat, "drug", "line", "y").collect()[0]["correlation"] is None
    assert list(comparisons.table_agreement(flat.limit(1), flat, "drug", "line", "y").collect()[0])[3:] == [None, None]


def test_profile_correlations_over_blocks(spark):
    rng = np.random.default_rng(6)
    profiles = {d: {i: float(rng.normal() * 0.01 + 1e4 * d) for i in range(60) if rng.random() < 0.5} for d in range(12)}
    profiles[12] = {i: 0.1 for i in range(60)}
    profiles[13] = {i: 0.1 if i < 30 else 0.7 for i in range(60)}
    profiles[14] = {i: float(i) for i in range(20, 25)}
    rows = [(d, i, y) for d, p in profiles.items() for i, y in p.items() for _ in range(1 + (d + i) % 3)]
    found = similarity.profile_correlations(spark.createDataFrame(rows, "d long, i long, y double"), "d", "i", "y", subjects=5, units=16).collect()
    expected = {}
    for a in profiles:
        for b in profiles:
            shared = sorted(profiles[a].keys() & profiles[b].keys())
            if a < b and len(shared) >= 3:
                x, y = ([profiles[d][i] for i in shared] for d in (a, b))
                expected[a, b] = (len(shared), None if len(set(x)) == 1 or len(set(y)) == 1 else np.corrcoef(x, y)[0, 1])
    assert len(found) == len(expected)
    for r in found:
        n, c = expected[r["subject_a"], r["subject_b"]]
        assert r["n_shared"] == n and r["correlation"] == (None if c is None else pytest.approx(c, abs=1e-6))


def test_no_rows(spark):
    none = spark.createDataFrame([], RESPONSE)
    assert comparisons.group_against_rest(none, "drug", "kind", "line", "y").collect() == []
    assert comparisons.table_agreement(none, none, "drug", "line", "y").collect() == []
    assert similarity.profile_correlations(none, "drug", "line", "y").collect() == []
