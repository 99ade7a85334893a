"""Leaked benchmark items against exact search over every place of small made-up texts."""

from __future__ import annotations

import random

from screenlab.llm import contamination
from screenlab.llm.contamination import allowed_edits, least_edits, leaked_items

RANDOM = random.Random(8)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=4)) for _ in range(300)]


def plain_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, start=1):
        new = [i]
        for j, b in enumerate(text, start=1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(words, edits):
    words = list(words)
    for _ in range(edits):
        at = RANDOM.randrange(len(words))
        kind = RANDOM.randrange(3)
        words[at : at + (kind != 0)] = [] if kind == 2 else [RANDOM.choice(WORDS)]
    return words


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_edit_distance_matches_table():
    for _ in range(300):
        item, text = (RANDOM.choices("abcd", k=RANDOM.randrange(1, 90)) for _ in range(2))
        assert least_edits([ord(x) for x in item], [ord(x) for x in text])[0] == plain_edits(item, text)


def test_finds_edited_items_and_leaves_clean_texts(spark, documents):
    items = [RANDOM.choices(WORDS, k=RANDOM.randrange(6, 150)) for _ in range(40)]
    texts, leaks = [], set()
    for i in range(400):
        text = RANDOM.choices(WORDS, k=RANDOM.randrange(0, 200))
        if i % 2:  # made-up leaks with up to as many edits as allowed
            k = RANDOM.randrange(len(items))
            at = RANDOM.randrange(len(text) + 1)
            text[at:at] = edited(items[k], RANDOM.randrange(allowed_edits(len(items[k])) + 1))
        texts.append(text)
        leaks |= {(i, k) for k, item in enumerate(items) if plain_edits(item, text) <= allowed_edits(len(item))}
    docs = documents([" ".join(t).upper() for t in texts])
    found = {(r.doc_id, r.item_id) for r in leaked_items(docs, benchmark(spark, map(" ".join, items))).collect()}
    assert found <= leaks
    assert len(found) >= 0.99 * len(leaks) > 150


def test_odd_rows_and_several_passes(spark, documents, monkeypatch):
    item = " ".join(WORDS[:20])
    monkeypatch.setattr(contamination, "ITEM_BYTES", 50)
    docs = documents([None, "", item, (2, item), item[:40], "x " * 9000 + item]).selectExpr("*", "1 item_id")
    found = leaked_items(docs, benchmark(spark, [item, None, "", "too short", item + " more"])).collect()
    assert {(r.item_words, r.n_edits) for r in found} == {(20, 0), (21, 1)}
    assert sorted((r.doc_id, r.item_id) for r in found) == [(2, 0), (2, 0), (2, 4), (2, 4), (5, 0), (5, 4)]
    assert leaked_items(docs.limit(0), benchmark(spark, [item])).count() == 0
    assert leaked_items(docs, benchmark(spark, [])).count() == 0


def test_short_items_and_repeated_words(spark, documents):
    texts = ["one two", "two one", "b a a a a a a a b", "a " * 70000 + "one"]
    found = leaked_items(documents(texts), benchmark(spark, ["one", "one two", "a " * 6, "a " * 40, "b a a"])).collect()
    assert {(r.doc_id, r.item_id, r.n_edits) for r in found} == {
        (0, 0, 0), (1, 0, 0), (3, 0, 0), (0, 1, 0), (2, 2, 0), (3, 2, 0), (3, 3, 0), (2, 4, 0)
    }


def test_every_walk_finds_most_leaks():
    """Walks from every word agree with an item that has all edits allowed so often that together they miss next to none."""
    agreed = []
    for _ in range(300):
        words = RANDOM.choices(WORDS, k=RANDOM.randrange(15, 60))
        text = RANDOM.choices(WORDS, k=20) + edited(words, allowed_edits(len(words))) + RANDOM.choices(WORDS, k=20)
        items = contamination.Items([(0, " ".join(words))])
        run = next(contamination.word_runs([" ".join(text)]))
        hits, every = 0, items.index
        for k in range(contamination.WALKS):
            items.index = [plans if i == k else [] for i, plans in enumerate(every)]
            start = contamination._agreements(run.hashes, items)[1]
            hits += bool((abs(start - 20) <= allowed_edits(len(words))).any())
        agreed.append(hits)
    assert sum(n > 0 for n in agreed) >= 0.99 * len(agreed)
    assert sum(agreed) > contamination.WALKS * len(agreed) / 2
