"""The language model against plain counts, and against simpler models on held-out texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from screenlab.llm import blocks
from screenlab.llm.language_model import BUCKETS, STEPS, language_scores, mixture_weights


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")), None]


def held(i):
    return zlib.crc32(str(i).encode()) % 7 == 2


def made_up(n, seed=2):
    """Texts in which each word mostly has one of two followers."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        word, words = rng.randrange(60), []
        for _ in range(rng.randrange(1, 80)):
            words.append(f"W{word}")
            word = rng.choice([(word * 7 + 1) % 60, (word * 7 + 2) % 60]) if rng.random() < 0.9 else rng.randrange(70)
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("size", [blocks.BLOCK_BYTES, 3000])
def test_counts_and_base_scores_match_plain_version(documents, monkeypatch, size):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", size)
    rows = list(enumerate([*made_up(80), None, "", " \n", "Ünseen É unseen\x0bX"], start=5))
    counts = Counter(t for i, text in rows if not held(i) for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in language_scores(documents(rows)).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        r, own = found[i], tokens(text)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(i), len(own), sum(counts[t] > 0 for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
        assert r.score < 0


def test_model_beats_word_frequencies_on_held_out_texts(documents):
    rows = [r for r in language_scores(documents(made_up(400))).collect() if r.held_out]
    assert len(rows) > 20
    assert sum(r.score for r in rows) > 0.7 * sum(r.base_score for r in rows)


def test_weights_follow_what_predicts():
    code = lambda bucket, pair, word: (bucket * STEPS + pair) * STEPS + word
    weights = mixture_weights([(code(1, 0, 5), 1000, 1000 * 0.01, 0.0), (code(9, 20, 5), 1000, 1000 * 0.01, 1000 * 0.5)], 1e-6)
    assert weights.shape == (BUCKETS, 3) and np.allclose(weights.sum(axis=1), 1)
    assert weights[1].argmax() == 1 and weights[9].argmax() == 0


def test_empty_table_and_repeated_rows(documents):
    docs = documents([(1, "a b"), (1, "a b"), (4, "a")]).selectExpr("*", "1 block", "2 score")
    assert sorted((r.doc_id, r.n_tokens) for r in language_scores(docs).collect()) == [(1, 3), (1, 3), (4, 2)]
    assert language_scores(docs.limit(0)).count() == 0
