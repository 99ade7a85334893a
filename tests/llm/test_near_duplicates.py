"""Near-duplicate groups against all pairs of small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from screenlab.llm import near_duplicates
from screenlab.llm.components import components
from screenlab.llm.near_duplicates import duplicate_groups, duplicate_report


def plain_groups(rows, size, percent=80):
    """Smallest reachable doc_id by comparing every pair of shingle sets."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                linked = sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
                if linked and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return {(i, len(sets[i]), group[i]) for i in sets}


def varied_copies(seed, families=12, copies=9):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    passage = rng.choices(vocabulary, k=40)
    texts = []
    for _ in range(families):
        base = passage + rng.choices(vocabulary, k=rng.choice([20, 60, 200]))
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(words) // 20)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    return texts


ODD = [None, "", " \n ", "one", "One", "a b c", "A B\tc", "a b c d", "a b c d e", "a b c d e f g h i j", "Ä b c d", "ä b c d", "x " * 5000]


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 300])
def test_groups_match_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = list(enumerate(varied_copies(3) + ODD))
    random.Random(1).shuffle(rows)
    found = duplicate_groups(documents(rows), size=4).collect()
    assert {tuple(r) for r in found} == plain_groups(rows, 4)


def test_large_group_of_near_copies_is_sent_once(documents, monkeypatch):
    sent, links = [], near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", lambda docs, members, *rest: sent.append(sum(len(r.cells) for r in members.collect())) or links(docs, members, *rest))
    monkeypatch.setattr(near_duplicates, "BLOCK", 2000)
    base = [f"w{i}" for i in range(100)]
    for n in (200, 400):
        texts = [" ".join(base[:k] + [f"own{i}"] + base[k + 1 :]) for i in range(n) for k in [i % 100]]
        assert {r.component_id for r in duplicate_groups(documents(texts), size=4).collect()} == {0}
    blocks = [n * 97 // 2000 + 1 for n in (200, 400)]
    assert sent == [n + (b - 1) * min(b, near_duplicates.PIVOTS) for n, b in zip((200, 400), blocks)]


def test_report_keeps_one_of_each_group(documents):
    rows = duplicate_report(documents([(7, "a b c d e"), (3, "a b c d e"), (9, "other words than these")])).collect()
    assert {(r.doc_id, r.kept) for r in rows} == {(7, False), (3, True), (9, True)}


def test_empty_table_repeated_rows_and_other_columns(documents):
    docs = documents([(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")]).selectExpr("*", "1 cluster", "2 node")
    assert sorted(tuple(r) for r in duplicate_groups(docs).collect()) == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (201, 200), (200, 201)]
    found = dict(tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)} | {200: 200, 201: 200}
