"""Repeated strings against a plain search over small made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from screenlab.llm import blocks
from screenlab.llm import repeated_text
from screenlab.llm.repeated_text import LENGTH, _ask, _send, repetition_report, sorted_strings


def plain(rows):
    first = {}
    data = {i: (text or "").encode() for i, text in rows}
    for i in sorted(data):
        for k in range(len(data[i]) - LENGTH + 1):
            first.setdefault(data[i][k : k + LENGTH], i)
    out = set()
    for i, text in data.items():
        gone = bytearray(len(text))
        for k in range(len(text) - LENGTH + 1):
            if first[text[k : k + LENGTH]] < i:
                gone[k : k + LENGTH] = b"\1" * LENGTH
        spans = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(gone)))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.add((i, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up(seed):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choices("abcdé \n", k=n))
    shared = [text(rng.choice([48, 49, 50, 51, 80, 200])) for _ in range(8)]
    rows = ["", None, "x" * 300, "x" * 70, "x" * 49, "ab" * 60, "ba" * 40, text(49), text(50), "é" * 60]
    for _ in range(60):
        pieces = [text(rng.randrange(120)) if rng.random() < 0.5 else rng.choice(shared) for _ in range(rng.randrange(6))]
        rows.append("".join(pieces))
    rows += rows[20:26]
    ids = rng.sample(range(-50, 1000), len(rows))
    return list(zip(ids, rows))


@pytest.mark.parametrize("size", [blocks.BLOCK_BYTES, 2000])
def test_removed_strings_match_plain_search(documents, monkeypatch, size):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", size)
    if size == 2000:  # several pieces for a text, and splitters for so few of them
        monkeypatch.setattr(repeated_text, "_RUN", 90)
        monkeypatch.setattr(repeated_text, "SAMPLED", (1, 2))
    rows = made_up(size)
    assert {tuple(r) for r in repetition_report(documents(rows)).collect()} == plain(rows)


def test_empty_table_and_repeated_rows(documents):
    docs = documents([(1, "y" * 60), (1, "y" * 60), (2, "y" * 60)]).selectExpr("*", "1 block", "2 part")
    found = sorted((r.doc_id, r.n_removed) for r in repetition_report(docs).collect())
    assert found == [(1, 0), (1, 0), (2, 60)]
    assert repetition_report(docs.limit(0)).count() == 0


def test_a_passage_in_many_documents_is_sent_once_per_block():
    passage = "".join(random.Random(1).choices("abcdefgh ", k=400))
    sent = []
    for n in (2, 200):
        texts = pa.table({"doc_id": pa.array(range(n), pa.int64()), "text": [passage] * n})
        shared = _ask(1)((pa.scalar(0),), texts)
        sent.append(_send(np.empty(0, "S20"))((pa.scalar(0),), texts, shared).to_pylist())
    assert sent[0] == sent[1] and len(sent[0]) == 1


def test_strings_are_sorted_by_all_their_bytes():
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", k=3)) * 30 for _ in range(20)] + ["x" * 80] * 3
    data = "".join(texts).encode()
    at, new = sorted_strings(np.frombuffer(data, np.uint8), np.arange(len(data) - LENGTH + 1))
    strings = [data[i : i + LENGTH] for i in at]
    assert strings == sorted(strings) and sorted(at.tolist()) == list(range(len(at)))
    assert new.tolist() == [i == 0 or strings[i] != strings[i - 1] for i in range(len(at))]
