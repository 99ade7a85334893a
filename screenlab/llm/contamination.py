"""Benchmark items that leaked into texts, found despite small edits.

An item counts as leaked where some stretch of a text turns into it with at most
`MAX_EDITS` word edits per word.  The search has two steps:

1.  Items and texts are embedded by random walks (CGK): at each step a random bit of the
    current word decides whether to move on.  After an edit two walks soon fall into step
    again, so a small edit distance becomes a small Hamming distance, and a few sampled
    steps often read the same words.  Walks start at every word of a text and take as many
    steps as an item of each size class needs.  Several samples of several walks raise the
    share of leaks that agree in at least one of them.
2.  Around each agreement the exact edit distance decides.

Walks that meet go on together, so after t steps only about one in the square root of t
starts is still a walk of its own.  That keeps windows at every word affordable.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlab.llm.words import mix, word_runs

MAX_EDITS = 0.2
#: Walks with coins of their own, samples taken of each for a size class, and words in a sample.
WALKS, REPEATS, SAMPLES = 5, 6, 4
#: Words from which on an item's samples skip steps and must read several places.
LONG = 8
#: Bytes of benchmark text held by the tasks at once; a larger benchmark takes several passes.
ITEM_BYTES = 32 << 20
#: Walks followed at once.
_STARTS = 1 << 16

MATCHES = "doc_id long, item_id long, start_word long, n_edits int, item_words int"

_SEEDS = mix(np.arange(1, WALKS + 1, dtype=np.uint64))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def allowed_edits(n_words: int) -> int:
    return int(MAX_EDITS * n_words + 1e-9)


class Walks:
    """Random walks over a sequence of words; walks with the same seed toss the same coins."""

    def __init__(self, words: np.ndarray, seed: np.uint64):
        self.words, self.seed, self.coins = np.append(words, np.uint64(0)), seed, {}

    def move(self, at: np.ndarray, step: int) -> np.ndarray:
        """Places after one more step; the end of the sequence is never left."""
        block, bit = divmod(step, 64)
        if block not in self.coins:
            self.coins.pop(block - 2, None)
            self.coins[block] = mix(self.words + (self.seed + np.uint64(block)))
            self.coins[block][-1] = 0
        return at + ((self.coins[block][at] >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)

    def sample(self, at: np.ndarray, step: int, samples: int, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words read at `samples` steps from here on as one key, the places of the last, and how often the place changed."""
        keys, moves = self.words[at], np.zeros(len(at), np.int64)
        for _ in range(samples - 1):
            before = at
            for _ in range(stride):
                at = self.move(at, step)
                step += 1
            keys = keys * _FACTOR + self.words[at]
            moves += at != before
        return keys, at, moves


def sampled_steps(size: int, walk: int) -> tuple[list[int], int, int]:
    """(first steps, words read from each on, stride) in one of the walks for items of `size` words or more.

    A walk needs about two steps for each word.  All walks together spread their samples
    evenly over that length.  Short items are read step by step, so that some samples always
    end within them.
    """
    samples, stride = min(SAMPLES, size), 2 if size >= LONG else 1
    length = 2 * size - stride * (samples - 1) if size >= SAMPLES else 1
    return sorted({0} | {length * (walk + k * WALKS) // (WALKS * REPEATS) for k in range(REPEATS)}), samples, stride


def least_edits(item: list[int], text: list[int]) -> tuple[int, int]:
    """Fewest word edits between the item and any stretch of the text, and where that stretch ends.

    Bit-parallel: each big integer holds one column of the edit table (Myers).
    """
    n, full = len(item), (1 << len(item)) - 1
    equal: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        equal[word] |= 1 << i
    up, down, score = full, 0, n
    best = (n, 0)
    for j, word in enumerate(text, start=1):
        match = equal.get(word, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up, right_down = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(right_up >> (n - 1) & 1) - bool(right_down >> (n - 1) & 1)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | (full & ~(diagonal | right_up)), right_up & diagonal
        best = min(best, (score, j))
    return best


class Items:
    """Benchmark items with an index of the words that their walks read."""

    def __init__(self, rows: list[tuple[int, str | None]]):
        self.ids, self.words = [], []
        for run in word_runs([text for _, text in rows]):
            for k in np.flatnonzero(run.counts):
                self.ids.append(rows[run.first + k][0])
                self.words.append(run.hashes[run.bounds[k] : run.bounds[k + 1]])
        self.sizes = np.array([len(x) for x in self.words], dtype=np.int64)
        classes = np.array([1 << (n.bit_length() - 1) for n in self.sizes.tolist()], dtype=np.int64)
        self.index = [[] for _ in range(WALKS)]
        for size in np.unique(classes).tolist():
            members = np.flatnonzero(classes == size)
            stops = np.cumsum(self.sizes[members])
            starts, words = stops - self.sizes[members], np.concatenate([self.words[i] for i in members])
            for walk in range(WALKS):
                steps, *how = sampled_steps(size, walk)
                walks, at, step = Walks(words, _SEEDS[walk]), starts, 0
                for first in steps:
                    for step in range(step, first):
                        at = walks.move(at, step)
                    step = first
                    keys, last, moves = walks.sample(at, first, *how)
                    # A walk that rests on one word would agree with every place of that word.
                    useful = np.flatnonzero((last < stops) & (moves >= (2 if size >= LONG else 0)))
                    order = useful[np.argsort(keys[useful], kind="stable")]
                    self.index[walk].append((first, how, words[at[order]], keys[order], members[order], (last - starts)[order]))
        for plans in self.index:
            plans.sort(key=lambda plan: plan[0])


def _leading_bits(keys: np.ndarray) -> tuple[np.ndarray, np.uint64]:
    """A table that tells for most keys by their leading bits that they are not among these, and the shift to those bits."""
    bits = min(len(keys).bit_length() + 7, 24)
    known, shift = np.zeros(1 << bits, dtype=bool), np.uint64(64 - bits)
    known[keys >> shift] = True
    return known, shift


def _agreements(words: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(item, start, at) wherever a walk over the words reads what an item's walk reads.

    The item would begin at `start`, which can lie before the words; `at` is the last word read.
    """
    found = [np.empty((3, 0), np.int64)]
    reach = max((first + how[0] * how[1] for plans in items.index for first, how, *_ in plans), default=0)
    for seed, plans in zip(_SEEDS, items.index):
        filters = [_leading_bits(heads) for _, _, heads, *_ in plans]
        for offset in range(0, len(words), _STARTS):
            part = words[offset : offset + _STARTS + reach]
            walks, at, step = Walks(part, seed), np.arange(min(_STARTS, len(part))), 0
            for (first, how, _, keys, item, place), (known, shift) in zip(plans, filters):
                for step in range(step, first):
                    at = walks.move(at, step)
                    if step < 4 or step % 4 == 0:
                        at = at[np.append(True, at[1:] != at[:-1])]
                step = first
                read, last, _ = walks.sample(at[known[walks.words[at] >> shift]], first, *how)
                low, high = np.searchsorted(keys, read, side="left"), np.searchsorted(keys, read, side="right")
                counts = high - low
                which = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - low, counts)
                there = np.repeat(last, counts) + offset
                found.append(np.stack([item[which], there - place[which], there]))
    return tuple(np.concatenate(found, axis=1))


def _stretches(words: np.ndarray, bounds: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, begin, end) of the stretches that can hold a leak; those that overlap are joined."""
    item, start, at = _agreements(words, items)
    size = items.sizes[item]
    spare = (MAX_EDITS * size + 1e-9).astype(np.int64)
    text = np.searchsorted(bounds, at, side="right") - 1
    begin, end = np.maximum(start - spare, bounds[text]), np.minimum(start + size + spare, bounds[text + 1])
    order = np.lexsort((begin, item, text))
    text, item, begin, end = text[order], item[order], begin[order], end[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (begin[1:] > end[:-1])
    first = np.flatnonzero(new)
    if len(first):
        yield from zip(text[first].tolist(), item[first].tolist(), begin[first].tolist(), np.maximum.reduceat(end, first).tolist())


def _leaks(items: Items):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            out = {}
            for run in word_runs(batch.column(1).to_pylist()):
                for text, item, begin, end in _stretches(run.hashes, run.bounds, items):
                    size = int(items.sizes[item])
                    edits, stop = least_edits(items.words[item].tolist(), run.hashes[begin:end].tolist())
                    if edits <= allowed_edits(size):
                        key = (ids[run.first + text], items.ids[item])
                        match = (edits, max(int(begin + stop - size - run.bounds[text]), 0), size)
                        out[key] = min(out.get(key, match), match)
            rows = [(d, i, place, edits, n) for (d, i), (edits, place, n) in out.items()]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
            yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=["doc_id", "item_id", "start_word", "n_edits", "item_words"])

    return search


def leaked_items(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """A row for each text and benchmark item (item_id, text) that leaked into it.

    Returns doc_id, item_id, start_word (about where the best match begins), n_edits and
    item_words.  Texts without leaks have no row.  Words are runs without ASCII white
    space, A-Z lower-cased.  Null texts contain nothing; items that are null or have no word
    are not searched for.  Items of less than five words must occur as they are; ordinary
    texts contain such by chance, so callers may want to judge by `item_words`.  Repeated
    rows give repeated matches.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col(text).alias("text"))
    benchmark = benchmark.filter("text is not null").select(F.col("item_id").cast("long"), "text")
    passes = 1 + int(benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    found = None
    for k in range(passes):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        matches = docs.mapInArrow(_leaks(Items([tuple(r) for r in rows])), MATCHES)
        found = matches if found is None else found.unionByName(matches)
    return found
