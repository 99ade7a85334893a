"""Vector codes against a direct computation in whole numbers."""

from __future__ import annotations

import hashlib

import numpy as np

from screenlab.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def _expected(rows, size=256, rounds=4, parts=4):
    kept = sorted((i, v, label) for i, v, label in rows if v is not None and None not in v and np.isfinite(v).all())
    x = np.floor(np.array([v for _, v, _ in kept], np.float32).astype(float) * 1024).astype(np.int64)
    width = x.shape[1] // parts
    codes, errors, books = [], 0, []
    for p in range(parts):
        part = x[:, p * width : (p + 1) * width]
        book = part[:size].copy()
        for r in range(rounds + 1):
            distances = ((part[:, None] - book) ** 2).sum(axis=2)
            code = distances.argmin(axis=1)
            if r < rounds:
                for e in set(code.tolist()):
                    book[e] = part[code == e].sum(axis=0) // (code == e).sum()
        codes.append(code)
        errors = errors + distances.min(axis=1)
        books += book.ravel().tolist()
    total = {}
    for (_, _, label), e in zip(kept, errors):
        total[label] = total.get(label, 0) + e
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    return [(i, bytes(c).hex(), e, total[label], digest) for (i, _, label), c, e in zip(kept, np.array(codes).T.tolist(), errors.tolist())]


def test_codes_errors_and_codebooks(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(700, 8)), 1).astype(np.float32)  # rounded, so that parts share their first components
    rows = [(i, v.tolist(), int(i % 3) if i % 50 else None) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[5][1], 1) for i in range(300)]  # one vector very often
    rows += [(-1, None, 1), (-2, [None] * 8, 1), (-3, [float("nan")] * 8, 1), (-4, [float("inf")] + [0.0] * 7, 1), (-5, [], 1)]
    found = vector_codes.code_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).orderBy("vec_id").collect()
    assert [tuple(r) for r in found] == _expected([r for r in rows if r[1] != []])


def test_fewer_vectors_than_entries_and_none(spark):
    rows = [(2, [0.5, -0.5, 0.25, 0.0], 1), (1, [0.5, -0.5, 0.25, 0.0], 1)]
    found = vector_codes.code_report(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id").collect()
    assert [tuple(r) for r in found] == _expected(rows)
    assert vector_codes.code_report(spark.createDataFrame([(1, None, 1)], SCHEMA)).collect() == []
    assert vector_codes.code_report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_ties_go_to_the_first_entry():
    codes, errors = vector_codes.nearest_entries(np.array([[0.0, 1.0], [0.0, 2.0], [4.0, 2.0]]), np.array([[1.0, 1.0], [-1.0, 1.0], [4.0, 2.0]]))
    assert codes.tolist() == [0, 0, 2] and errors.tolist() == [1, 2, 0]
