"""Copied runs of lines against a plain search."""

from __future__ import annotations

import random

import pytest

from screenlab.llm.repeated_lines import line_report, remove_copied_runs


def plain(rows, m):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        lines = (text or "").split("\n")
        at = [k for k, x in enumerate(lines) if x.strip(" \t\n\x0b\x0c\r")]
        gone = set()
        for k in range(len(at)):
            for n in range(1, min(m, len(at) - k) + 1):
                run = tuple(lines[j] for j in at[k : k + n])
                if run in seen and (n == m or len(" ".join(run).split()) >= 50):
                    gone |= set(at[k : k + n])
                seen.add(run)
        out[i] = (len(gone), None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone))
    return out


@pytest.mark.parametrize("m", [1, 2, 3, 5])
def test_removed_lines_match_plain_search(documents, m):
    rng = random.Random(m)
    passages = [[f"line {rng.randrange(40)}" for _ in range(rng.randrange(1, 9))] for _ in range(6)]
    texts = [None, "", "\n\n", "a\na\na\na\na\na", " a\na \r\na"]
    for _ in range(60):
        lines = [x for _ in range(rng.randrange(5)) for x in (rng.choice(passages) if rng.random() < 0.6 else [f"own {rng.random()}", ""])]
        texts.append("\n".join(lines))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    found = {r.doc_id: (r.n_removed_lines, r.text) for r in remove_copied_runs(documents(rows), m).collect()}
    assert found == plain(rows, m)


def test_long_passages_on_few_lines_are_removed(documents):
    words = lambda n, name: " ".join(f"{name}{i}" for i in range(n))
    whole, half, rest, short = words(50, "a"), words(30, "b"), words(20, "c"), words(49, "d")
    rows = [(1, f"{whole}\nx\n{half}\n{rest}\ny\n{short}"), (2, f"{whole}\np"), (3, f"q\n{half}\n\n{rest}"), (4, f"{short}\nr"), (5, f"{half}\ns\n{rest}")]
    rows += [(6, f"{words(17, 'e')}\n{words(17, 'f')}\n{words(17, 'g')}\nt"), (7, f"{words(17, 'e')}\n{words(17, 'f')}\n{words(17, 'g')}\nu")]
    for m in (3, 5):
        found = {r.doc_id: (r.n_removed_lines, r.text) for r in remove_copied_runs(documents(rows), m).collect()}
        assert found == plain(rows, m)
        assert [found[i][0] for i in range(1, 8)] == [0, 1, 2, 0, 0, 0, 3]


def test_odd_rows(spark, documents):
    docs = documents([(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "a\nb\nc\nd")]).selectExpr("*", "1 doc", "2 at", "3 rank")
    assert sorted((r.doc_id, r.text) for r in line_report(docs).collect()) == [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "d")]
    assert remove_copied_runs(docs).columns == [*docs.columns, "n_removed_lines"]
    assert line_report(docs.limit(0)).count() == 0
