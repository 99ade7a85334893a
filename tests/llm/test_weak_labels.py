"""The weakly supervised classifier on made-up good and bad texts with known classes."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from screenlab.llm.weak_labels import RULES, SLOTS, good_chances, quality_scores

RANDOM = random.Random(4)


def prose(n):
    return " ".join("".join(RANDOM.choices(["lo", "mi", "ra", "tes", "un", "el"], k=RANDOM.randrange(1, 4))) for _ in range(n)) + "."


def junk(n):
    kind = RANDOM.randrange(3)
    if kind == 0:
        return prose(n).upper().replace(" ", "!! ")
    if kind == 1:
        return " ".join(x for w in prose(n // 10).split() for x in [w] * 10)
    return " ".join(w + RANDOM.choice(["###", "%%%", "&&&"]) for w in prose(n).split())


def test_scores_separate_classes_it_never_saw(documents):
    texts = [junk(RANDOM.randrange(60, 300)) if i % 5 == 0 else prose(RANDOM.randrange(60, 300)) for i in range(600)]
    rows = quality_scores(documents(texts)).collect()
    right = [r.kept == (r.doc_id % 5 != 0) for r in rows]
    assert len(rows) == 600 and sum(right) / 600 > 0.97
    assert all(r.kept for r in rows if r.doc_id % 5)


@pytest.mark.parametrize("fault", ["symbols", "table"])
def test_texts_with_a_single_fault_are_rejected(documents, fault):
    def faulty(n):  # made-up junk that only the rule on symbols can tell from prose
        if fault == "symbols":
            return " ".join(w + RANDOM.choice(["%%%", "&&&"]) for w in prose(n).split())
        return "\n".join("| " + " | ".join(prose(5).split()) + " |" for _ in range(n // 5))

    # Texts that repeat few words fail several rules at once.
    repeated = lambda n: " ".join(x for w in prose(n // 10).split() for x in [w] * 10)
    makers = [faulty, repeated, *[prose] * 12]
    texts = [makers[i % 14](RANDOM.randrange(60, 200)) for i in range(700)]
    rows = quality_scores(documents(texts)).collect()
    assert all(r.kept == (r.doc_id % 14 > 1) for r in rows)


def plain_pattern(text):
    """The votes on one text, from its characters and words."""
    words, data = text.encode().lower().split(), text.encode()
    n, letters = max(len(words), 1), [c for c in text if c.isascii() and c.isalpha()]
    pairs = {*zip(words, words[1:]), *words[-1:]}
    measures = {
        "symbols": sum(c in "!#*$%&|<>{}[]\\^~=+@_" for c in text) / len(data),
        "capitals": sum(c.isupper() for c in letters) / max(len(letters), 1),
        "word_length": len(data) / n,
        "same_as_before": sum(a == b for a, b in zip(words, words[1:])) / n,
        "distinct_words": len(set(words)) / n,
        "repeated_pairs": 1 - len(pairs) / n,
    }
    pattern = 0
    for name, (bad, good) in RULES.items():
        side = 1 if bad > good else -1
        pattern = pattern * 3 + (1 if side * measures[name] > side * bad else 2 if side * measures[name] <= side * good else 0)
    return pattern


def plain_shares(text):
    """The share of each slot in one text; words equal to the one before count in the last slot too."""
    data, words = text.encode() + b"\0\0", text.encode().lower().split()
    shares = Counter()
    for i in range(len(data) - 2):
        shares[(int.from_bytes(data[i : i + 3]) * 2654435769 % 2**32 >> 18) % (SLOTS - 1)] += 1 / (len(data) - 2)
    shares[SLOTS - 1] += sum(a == b for a, b in zip(words, words[1:])) / max(len(words), 1)
    return shares


def test_labels_and_scores_match_plain_version(documents):
    texts = [junk(RANDOM.randrange(10, 60)) if i % 4 == 0 else prose(RANDOM.randrange(1, 60)) for i in range(120)]
    texts += ["a", "ab", "ab", "same same", "same", "É é é", " \n ", "x | y"]
    chances = good_chances(Counter(map(plain_pattern, texts)))
    totals = [[1e-3] * SLOTS for _ in range(2)]
    for text in texts:
        good = chances[plain_pattern(text)]
        for slot, share in plain_shares(text).items():
            totals[0][slot] += (1 - good) * share
            totals[1][slot] += good * share
    bad, good = (sum(t[:-1]) for t in totals)
    weights = [math.log(g / good) - math.log(b / bad) for b, g in zip(*totals)]
    rows = {r.doc_id: r for r in quality_scores(documents(texts)).collect()}
    for i, text in enumerate(texts):
        assert rows[i].label == pytest.approx(chances[plain_pattern(text)])
        assert rows[i].score == pytest.approx(sum(weights[slot] * share for slot, share in plain_shares(text).items()), abs=1e-9)


def test_empty_null_and_repeated_rows(documents):
    docs = documents([(1, None), (2, ""), (3, "short"), (3, "short"), (4, prose(80))]).selectExpr("*", "1 label", "2 score")
    rows = quality_scores(docs).collect()
    assert len(rows) == 5 and all(r.kept and r.score == 0 and r.label == 0.5 for r in rows if r.doc_id < 3)
    assert quality_scores(docs.limit(0)).count() == 0
