"""A quality classifier trained without labels.

Several rough rules each vote good, bad or nothing on a text.  How often they agree reveals how
reliable each is: expectation-maximisation over the counts of vote patterns estimates
every rule's behaviour on good texts and on each kind of bad ones, and with it the chance
that a text with given votes is good.  These chances then train a linear scorer on hashed character
triples, which also judges texts on which the rules say little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlab.llm.words import Words, encoded_slices, word_runs

NONE, BAD, GOOD = 0, 1, 2
#: Slots that character triples are hashed to; the last one is for words equal to the one before.
SLOTS = 1 << 14
ROUNDS = 200
#: A rule votes bad on at most this share of good texts.
MAX_FALSE_ALARMS = 0.02

#: A rule votes bad beyond its first bound and good within its second, on the side given by their order.
RULES = {
    "symbols": (0.05, 0.005),
    "capitals": (0.5, 0.15),
    "word_length": (15.0, 9.0),
    "same_as_before": (0.2, 0.03),
    "distinct_words": (0.3, 0.5),
    "repeated_pairs": (0.5, 0.2),
}


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _distinct(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.array([len(np.unique(values[a:b])) for a, b in zip(bounds[:-1], bounds[1:])], dtype=np.float64)


def _same_as_before(words: Words) -> np.ndarray:
    """Whether each word equals the one before it in its text."""
    same = np.append(False, words.hashes[1:] == words.hashes[:-1])[: len(words.hashes)]
    same[words.bounds[:-1][words.counts > 0]] = False
    return same


def _measures(buffer: np.ndarray, bounds: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    """What the rules judge, per text, from its bytes and its words."""
    size, count = np.maximum(np.diff(bounds), 1), np.maximum(words.counts, 1)
    symbol = np.zeros(256, dtype=bool)
    symbol[list(b"!#*$%&|<>{}[]\\^~=+@_")] = True
    upper, lower = (buffer >= 65) & (buffer <= 90), (buffer >= 97) & (buffer <= 122)
    capitals = _sums(upper, bounds)
    pairs = words.hashes.copy()
    pairs[:-1] = pairs[:-1] * np.uint64(3) + words.hashes[1:]
    last = words.bounds[1:][words.counts > 0] - 1
    pairs[last] = words.hashes[last]
    return {
        "symbols": _sums(symbol[buffer], bounds) / size,
        "capitals": capitals / np.maximum(capitals + _sums(lower, bounds), 1),
        "word_length": size / count,
        "same_as_before": _sums(_same_as_before(words), words.bounds) / count,
        "distinct_words": _distinct(words.hashes, words.bounds) / count,
        "repeated_pairs": 1 - _distinct(pairs, words.bounds) / count,
    }


def _votes(measures: dict[str, np.ndarray]) -> np.ndarray:
    """Each text's votes as one number in base 3."""
    pattern = 0
    for name, (bad, good) in RULES.items():
        value, side = measures[name], np.sign(bad - good)
        vote = np.where(side * value > side * bad, BAD, np.where(side * value <= side * good, GOOD, NONE))
        pattern = pattern * 3 + vote
    return pattern


def _judged(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, Words]]:
    """Runs of texts: first index, their bytes end to end, bounds and words."""
    for (first, run), words in zip(encoded_slices(texts), word_runs(texts)):
        yield first, np.frombuffer(b"".join(run), dtype=np.uint8), np.cumsum([0, *(len(x) for x in run)]), words


def _repeated_bytes(words: Words, size: np.ndarray) -> np.ndarray:
    """About how many bytes of each text lie in words equal to the one before."""
    return _sums(_same_as_before(words), words.bounds) / np.maximum(words.counts, 1) * size


def _slots(buffer: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashed slot of the triple that begins at each byte; zeros follow the end of a text."""
    last = bounds[1:][np.diff(bounds) > 0] - 1
    first = buffer.astype(np.uint32)
    second, third = np.zeros_like(first), np.zeros_like(first)
    second[:-1] = first[1:]
    second[last] = 0
    third[:-1] = second[1:]
    third[last] = 0
    triple = first << np.uint32(16) | second << np.uint32(8) | third
    return (triple * np.uint32(2654435769) >> np.uint32(18)) % np.uint32(SLOTS - 1)


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, buffer, bounds, words in _judged(batch.column(0).to_pylist()):
            some = np.diff(bounds) > 0
            patterns, n = np.unique(_votes(_measures(buffer, bounds, words))[some], return_counts=True)
            yield pa.record_batch([pa.array(patterns.astype(np.int32)), pa.array(n.astype(np.int64))], names=["pattern", "n"])


def good_chances(counts: dict[int, int]) -> np.ndarray:
    """For every vote pattern the chance that its text is good, by expectation-maximisation.

    Texts are good or fail in one of several ways, one for each rule, which votes bad on
    all of them.  So a text with a single fault is not taken for good because all other
    rules find nothing wrong.  Within a class, rules are taken to err independently.
    """
    k = len(RULES)
    votes = np.stack([np.arange(3**k) // 3 ** (k - 1 - i) % 3 for i in range(k)], axis=1)
    n = np.array([counts.get(i, 0) for i in range(3**k)], dtype=float)
    possible = np.column_stack([votes == BAD, np.ones(3**k, dtype=bool)])  # the last class is the good one
    shares = possible * np.append(np.ones(k), 0.1)
    shares /= shares.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        logs = np.where(possible, 0.0, -np.inf)
        for side in range(k + 1):
            weight = n * shares[:, side]
            logs[:, side] += np.log(weight.sum() + 1)
            for i in range(k):
                table = np.bincount(votes[:, i], weights=weight, minlength=3) + 1
                table /= table.sum()
                if side == k:
                    table[BAD] = min(table[BAD], MAX_FALSE_ALARMS)
                logs[:, side] += np.log(table)[votes[:, i]]
        shares = np.exp(logs - logs.max(axis=1, keepdims=True))
        shares /= shares.sum(axis=1, keepdims=True)
    return shares[:, -1]


def _learner(chances: np.ndarray):
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The task's expected number of each slot in good and in bad texts; each text counts the same."""
        total = np.zeros((2, SLOTS))
        for batch in batches:
            for _, buffer, bounds, words in _judged(batch.column(0).to_pylist()):
                size = np.diff(bounds)
                good = chances[_votes(_measures(buffer, bounds, words))]
                slots = _slots(buffer, bounds)
                for side, share in enumerate((1 - good, good)):
                    share = share / np.maximum(size, 1)
                    total[side] += np.bincount(slots, weights=np.repeat(share, size), minlength=SLOTS)
                    total[side, -1] += (_repeated_bytes(words, size) * share).sum()
        yield pa.record_batch([pa.array(np.arange(SLOTS, dtype=np.int32)), pa.array(total[0]), pa.array(total[1])], names=["slot", "bad", "good"])

    return learn


def _scorer(chances: np.ndarray, weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, buffer, bounds, words in _judged(batch.column(1).to_pylist()):
                size = np.diff(bounds)
                value = _sums(weights[_slots(buffer, bounds)], bounds) + _repeated_bytes(words, size) * weights[-1]
                value = value / np.maximum(size, 1)
                good = np.where(size > 0, chances[_votes(_measures(buffer, bounds, words))], 0.5)
                yield pa.record_batch([batch.column(0).slice(first, len(size)), pa.array(good), pa.array(value), pa.array(value >= 0)], names=["doc_id", "label", "score", "kept"])

    return score


def quality_scores(docs: DataFrame, text: str = "text") -> DataFrame:
    """Train on all of `docs` and judge each of its rows.

    Returns doc_id, label (the chance of a good text given the rules' votes), score (the
    linear scorer's mean log odds per byte) and kept (a score of 0 or more).  An empty or
    null text teaches nothing, has an even chance, scores 0 and is kept.
    """
    texts = docs.select(F.col(text).alias("text"))
    counted = texts.mapInArrow(_patterns, "pattern int, n long").groupBy("pattern").agg(F.sum("n")).collect()  # at most 3^rules rows
    chances = good_chances({r[0]: r[1] for r in counted})
    learned = texts.mapInArrow(_learner(chances), "slot int, bad double, good double").groupBy("slot").agg(F.sum("bad"), F.sum("good"))
    totals = np.full((2, SLOTS), 1e-3)
    for slot, bad, good in learned.collect():  # one row for each slot
        totals[:, slot] += bad, good
    shares = totals / totals[:, :-1].sum(axis=1, keepdims=True)
    weights = np.log(shares[1] / shares[0])
    return docs.select(F.col("doc_id").cast("long"), F.col(text)).mapInArrow(_scorer(chances, weights), "doc_id long, label double, score double, kept boolean")
