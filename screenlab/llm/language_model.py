"""Scoring texts with a word-pair model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: the pair's relative
frequency, the word's relative frequency, and a uniform share for unseen words.  How far
the pair can be trusted depends on how often its first word was seen, so the mixture
weights belong to buckets of that frequency.  They are learned by
expectation-maximisation on the counts of documents that were deleted from the training
counts for this purpose; the final counts include them again.

A text's tokens are its words, A-Z lower-cased, and one end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlab.llm.blocks import BLOCK_BYTES, count_blocks, ordered
from screenlab.llm.words import mix, word_runs
from screenlab.session import materialize

#: Documents are dealt to folds by the CRC-32 of their id: one fold is never learned from,
#: one learns the mixture weights.
FOLDS, HELD_OUT, TUNING = 7, 2, 3
END, START = np.uint64(0x1F83D9ABFB41BD6B), np.uint64(0x5BE0CD19137E2179)
#: Buckets of a context's frequency, by powers of two, and steps of the probabilities that tuning counts keep apart.
BUCKETS, STEPS = 34, 32
ROUNDS = 60

BLOCKS = "block long, tuning boolean, texts binary"
ASKED = "block long, tuning boolean, part long, words binary, words_n binary, pairs binary, pairs_n binary"
TOLD = "block long, tuning boolean, part long, words binary, words_fit binary, pairs binary, pairs_fit binary, sizes array<bigint>"
TUNED = "code int, n long, word double, pair double"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % FOLDS


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed tables of some documents each; those of the tuning fold have blocks of their own."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        tunes = np.array([fold(i) == TUNING for i in batch.column(0).to_pylist()], dtype=bool)
        for tuning in (False, True):
            rows = batch.filter(pa.array(tunes == tuning))
            ends = np.cumsum(pc.fill_null(pc.binary_length(rows.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            starts = np.unique(ends // BLOCK_BYTES, return_index=True)[1]
            for a, b in zip(starts, np.append(starts[1:], len(ends))):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(rows.slice(a, b - a))
                yield pa.record_batch([pa.array([block]), pa.array([tuning]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "tuning", "texts"])
                block += 1


@dataclass
class Tokens:
    """Tokens of a block: their hashes, those of the pairs they end, and where documents begin."""

    ids: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, block: bytes) -> Tokens:
        ids, texts = ordered(pa.ipc.open_stream(block).read_all())
        words, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for run in word_runs(texts):
            words.append(np.insert(run.hashes, run.bounds[1:], END))
            counts.append(run.counts + 1)
        words, bounds = np.concatenate(words), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        before = np.append(START, words[:-1])[: len(words)]
        before[bounds[:-1]] = START
        return cls(ids, words, mix(before * np.uint64(3) + words), bounds)


def _squeezed(values: np.ndarray) -> bytes:
    """Compressed whole numbers, all first bytes before all second ones, so that small values cost little."""
    planes = np.ascontiguousarray(values, dtype=np.uint64).view(np.uint8).reshape(-1, 8).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _restored(column: pa.ChunkedArray) -> list[np.ndarray]:
    planes = [np.frombuffer(pa.decompress(x[8:], 8 * int.from_bytes(x[:8], "little"), "zstd"), np.uint8) for x in column.to_pylist()]
    return [np.ascontiguousarray(x.reshape(8, -1).T).view(np.uint64).ravel() for x in planes]


def _asker(parts: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's distinct words and pairs with their training counts, for every part that has any of them.

        Sorted keys travel as differences.
        """
        for batch in batches:
            for block, tuning, texts in zip(*(column.to_pylist() for column in batch.columns)):
                tokens = Tokens.of(texts)
                trains = np.repeat([fold(i) != HELD_OUT for i in tokens.ids.tolist()], np.diff(tokens.bounds))
                found = []
                for hashes in (tokens.words, tokens.pairs):
                    keys, which = np.unique(hashes, return_inverse=True)
                    part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
                    found.append((keys, np.bincount(which[trains], minlength=len(keys)), part))
                present = np.union1d(found[0][2], found[1][2])
                columns = [pa.array([block] * len(present)), pa.array([tuning] * len(present)), pa.array(present.astype(np.int64))]
                for keys, counts, part in found:
                    cuts = np.searchsorted(part, present[1:])
                    columns.append(pa.array([_squeezed(np.diff(x, prepend=np.uint64(0))) for x in np.split(keys, cuts)], pa.binary()))
                    columns.append(pa.array([_squeezed(x) for x in np.split(counts, cuts)], pa.binary()))
                yield pa.record_batch(columns, names=["block", "tuning", "part", "words", "words_n", "pairs", "pairs_n"])

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """For each block the corpus-wide counts of its words and pairs, in the order of their hashes.

    Tuning blocks also get the counts without the tuning fold.  `sizes` has the part's
    tokens and distinct words without that fold, then with it.
    """
    tuning = table.column("tuning").to_pylist()
    told = {name: table.column(name) for name in ("block", "tuning", "part")}
    for name in ("words", "pairs"):
        asked = [np.cumsum(x, dtype=np.uint64) for x in _restored(table.column(name))]
        lengths = [len(x) for x in asked]
        keys, which = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.concatenate(_restored(table.column(f"{name}_n")))
        fits = np.repeat(~np.array(tuning, dtype=bool), lengths)
        every, fit = (np.bincount(which, weights=x, minlength=len(keys)).astype(np.int64) for x in (counts, counts * fits))
        uses = np.split(which, np.cumsum(lengths)[:-1])
        told[name] = pa.array([_squeezed(every[x]) for x in uses], pa.binary())
        told[f"{name}_fit"] = pa.array([_squeezed(fit[x]) if tunes else None for x, tunes in zip(uses, tuning)], pa.binary())
        if name == "words":
            sizes = [int(f(x)) for x in (fit, every) for f in (np.sum, np.count_nonzero)]
    return pa.table(told | {"sizes": pa.array([sizes] * len(table), pa.list_(pa.int64()))})


def _estimates(tokens: Tokens, told: pa.Table, use: str, total: int) -> tuple[np.ndarray, ...]:
    """Per token: its count, the bucket of its context, and the shares of its pair and of its word."""
    told = told.sort_by("part")
    counts = {}
    for name in ("words", "pairs"):
        _, which = np.unique(getattr(tokens, name), return_inverse=True)
        counts[name] = np.concatenate(_restored(told.column(name + use))).astype(np.int64)[which]
    words, pairs = counts["words"], counts["pairs"]
    before = np.append(0, words[:-1])[: len(words)]
    before[tokens.bounds[:-1]] = words[tokens.bounds[1:] - 1]  # every text has one start and one end
    bucket = np.minimum(np.ceil(np.log2(before + 1)).astype(np.int64), BUCKETS - 1)
    return words, bucket, pairs / np.maximum(before, 1), words / max(total, 1)


def _step(shares: np.ndarray) -> np.ndarray:
    """0 for a share of 0, else 1 to STEPS - 1 by its logarithm."""
    with np.errstate(divide="ignore"):
        return np.where(shares > 0, np.clip(STEPS - 1 + np.log2(shares), 1, STEPS - 1), 0).astype(np.int64)


def _tuner(total: int):
    def tune(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        """Counts of a tuning block's tokens by context bucket and by both shares."""
        _, bucket, pair, word = _estimates(Tokens.of(left.column("texts")[0].as_py()), right, "_fit", total)
        codes, which, n = np.unique((bucket * STEPS + _step(pair)) * STEPS + _step(word), return_inverse=True, return_counts=True)
        sums = [np.bincount(which, weights=x, minlength=len(codes)) for x in (word, pair)]
        return pa.table([pa.array(codes.astype(np.int32)), pa.array(n), *map(pa.array, sums)], names=["code", "n", "word", "pair"])

    return tune


def mixture_weights(rows: list[tuple[int, int, float, float]], unseen: float) -> np.ndarray:
    """Weights of pair, word and uniform share for each bucket, by expectation-maximisation.

    `rows` has (code, tokens, sum of word shares, sum of pair shares).  One token of each
    kind is added to each bucket, so buckets without tokens get equal weights.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    if not rows:
        return weights
    code, n, word, pair = (np.array(x, dtype=float) for x in zip(*rows))
    bucket = (code // STEPS**2).astype(int)
    shares = np.stack([pair / n, word / n, np.full(len(n), unseen)], axis=1)
    for _ in range(ROUNDS):
        parts = weights[bucket] * shares
        expected = np.ones((BUCKETS, 3))
        np.add.at(expected, bucket, n[:, None] * parts / parts.sum(axis=1, keepdims=True))
        weights = expected / expected.sum(axis=1, keepdims=True)
    return weights


def _scorer(total: int, distinct: int, weights: np.ndarray):
    def score(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        tokens = Tokens.of(left.column("texts")[0].as_py())
        count, bucket, pair, word = _estimates(tokens, right, "", total)
        mixed = weights[bucket]
        chance = mixed[:, 0] * pair + mixed[:, 1] * word + mixed[:, 2] / (distinct + 1)
        sums = lambda x: np.add.reduceat(x, tokens.bounds[:-1]) if len(x) else x
        ids = tokens.ids.tolist()
        return pa.table(
            {
                "doc_id": pa.array(ids, pa.int64()),
                "held_out": pa.array([fold(i) == HELD_OUT for i in ids], pa.bool_()),
                "n_tokens": pa.array(np.diff(tokens.bounds)),
                "n_known": pa.array(sums((count > 0).astype(np.int64))),
                "base_score": pa.array(sums(np.log10((count + 1) / (total + distinct + 1)))),
                "score": pa.array(sums(np.log10(chance))),
            }
        )

    return score


def language_scores(docs: DataFrame, text: str = "text") -> DataFrame:
    """Score every text by a model of the corpus without its held-out fold.

    Returns per row of `docs`: doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (add-one word frequencies) and score, both log10
    probabilities of the whole text.  A null or empty text has only its end.  Rows
    that repeat a doc_id count and are scored one by one; rows without a doc_id
    are left out.
    """
    parts = count_blocks(docs, text)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text")).filter("doc_id is not null")
    # Written once and compressed, blocks are not put together again for each pass.
    texts = materialize(docs.mapInArrow(_blocks, BLOCKS))
    told = materialize(texts.mapInArrow(_asker(parts), ASKED).groupBy("part").applyInArrow(_answer, TOLD))
    sizes = told.select("part", "sizes").distinct().agg(*[F.sum(F.get("sizes", F.lit(i))) for i in range(4)]).first()
    fit_total, fit_distinct, total, distinct = (int(x or 0) for x in sizes)

    tuned = texts.filter("tuning").groupBy("block").cogroup(told.filter("tuning").select("block", "part", "words_fit", "pairs_fit").groupBy("block"))
    tuned = tuned.applyInArrow(_tuner(fit_total), TUNED).groupBy("code").agg(F.sum("n"), F.sum("word"), F.sum("pair"))
    weights = mixture_weights([tuple(r) for r in tuned.collect()], 1 / (fit_distinct + 1))  # at most BUCKETS * STEPS^2 rows

    scores = texts.groupBy("block").cogroup(told.select("block", "part", "words", "pairs").groupBy("block")).applyInArrow(_scorer(total, distinct, weights), SCORES)
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
