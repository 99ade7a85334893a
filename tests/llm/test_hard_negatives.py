"""Hard negatives against a direct search, and exact scores from residues."""

from __future__ import annotations

import numpy as np
import pytest

from screenlab.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<float>"


def _expected(rows, every):
    rows = [(i, label, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int)) for i, label, v in rows if label is not None and v and None not in v and np.isfinite(v).all()]
    out = []
    for a, label, x in rows:
        if a % every:
            continue
        scored = sorted((-int(x @ y), i, other) for i, other, y in rows if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:5]:
            fits = [r for r in scored if r[2] != label and -30 * s <= -100 * r[0] <= -90 * s]
            out += [(a, p, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(fits[:10])]
    return sorted(out)


@pytest.mark.parametrize("slab_rows", [1000, 4])
def test_same_as_a_direct_search(spark, monkeypatch, slab_rows):
    monkeypatch.setattr(hn, "RUN_ROWS", 60)
    monkeypatch.setattr(hn, "TILE_SCORES", 300)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(3, 6))
    rows = [(i, int(i % 3 if i % 7 else (i + 1) % 3), np.round(centres[i % 3] + rng.normal(size=6), 1).tolist()) for i in range(300)]
    rows += [(1000 + i, 1, rows[20][2]) for i in range(150)]  # ties
    rows += [(2000, None, rows[0][2]), (2010, 1, None), (2020, 1, [None] * 6), (2030, 1, [float("nan")] * 6), (2040, 9, rows[0][2])]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), 10, slab_rows=slab_rows)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 10)


def test_no_rows(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
    assert hn.hard_negatives(spark.createDataFrame([(100, 1, [1.0])], SCHEMA)).collect() == []


def test_scores_are_exact_beyond_single_precision():
    rng = np.random.default_rng(2)
    for components, size in ((64, 256), (2000, 5000), (3, 10**6)):
        a, b = rng.integers(-size, size + 1, (2, 20, components))
        assert (hn.exact_scores(a, b) == a @ b.T).all()
