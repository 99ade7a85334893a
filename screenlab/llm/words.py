"""Words of many texts at once, as arrays of 64-bit hashes.

A word is a run of bytes other than the ASCII white space (0x20, 0x09-0x0D), with
A-Z lower-cased.  Texts are laid end to end in one buffer and a rolling polynomial
hash gives the hash of any stretch of it from two prefix sums, so a task works on
whole arrays instead of single words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finisher); a bijection."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


#: Bytes hashed at once.  A power of the hash base is the product of one for the part and one within it.
_PART = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_BACK = pow(_BASE, -1, 1 << 64)
_WITHIN, _WITHIN_BACK = _powers(_BASE, _PART), _powers(_BACK, _PART)
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))


class RollingHash:
    """Hashes of stretches [start, end) of one byte buffer."""

    def __init__(self, buffer: np.ndarray):
        parts = len(buffer) // _PART + 1
        self._back = _powers(pow(_BACK, _PART, 1 << 64), parts)
        self._sums = np.zeros(len(buffer) + 1, dtype=np.uint64)
        for k, power in enumerate(_powers(pow(_BASE, _PART, 1 << 64), parts)):
            values = _LETTERS[buffer[k * _PART : (k + 1) * _PART]]
            values *= _WITHIN[: len(values)] * power
            out = self._sums[k * _PART + 1 : k * _PART + 1 + len(values)]
            np.cumsum(values, out=out)
            out += self._sums[k * _PART]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _WITHIN_BACK[starts % _PART] * self._back[starts // _PART]
        return mix((self._sums[ends] - self._sums[starts]) * back + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a run of texts: their hashes, and where each text's words begin.

    `bounds` has one entry more than there are texts: text i has the words
    bounds[i] to bounds[i + 1].  `first` is the index of the run's first text.
    """

    first: int
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def encoded_slices(texts: Sequence[str | None], size: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 (null: empty) in runs of about `size` bytes; a longer text is a run of its own."""
    first, held, run = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        if run and held + len(data) > size:
            yield first, run
            first, held, run = i, 0, []
        run.append(data)
        held += len(data) + 1
    if run:
        yield first, run


def word_runs(texts: Sequence[str | None], size: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of all texts, run by run."""
    for first, run in encoded_slices(texts, size):
        buffer = np.frombuffer(b" " + b" ".join(run).lower() + b" ", dtype=np.uint8)
        space = (buffer == 32) | ((buffer >= 9) & (buffer <= 13))
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        offsets = np.cumsum([1, *(len(data) + 1 for data in run)])
        hashes = RollingHash(buffer).of(starts, ends)
        yield Words(first, hashes, np.searchsorted(starts, offsets))


_TURNS = mix(np.arange(101, 133, dtype=np.uint64)) | np.uint64(1)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct `size`-word shingles of each text, and their bounds per text.

    A text with fewer words, but at least one, has its whole sequence as its only
    shingle; a text without words has none.  Each text's hashes are sorted.
    """
    counts = words.counts
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), made)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(made) - made, made) + words.bounds[text]
    length = np.minimum(counts, size)[text]
    hashes = length.astype(np.uint64)
    padded = np.append(words.hashes, np.zeros(size, dtype=np.uint64))
    for k in range(size):
        hashes += np.where(k < length, padded[begin + k] * _TURNS[k], np.uint64(0))
    hashes = mix(hashes)
    bounds = np.concatenate([[0], np.cumsum(made)])
    for a, b in zip(bounds[:-1], bounds[1:]):
        hashes[a:b].sort()
    new = np.ones(len(text), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]
