"""Hard negatives: for each anchor and positive, the rows of other labels that score highest
without coming too close to the positive.

Scores are inner products of whole numbers and exact.  Tasks multiply the matrices in
single precision, once for each of several small primes: residues of components are so
small that no sum is rounded, and the Chinese remainder theorem gives the signed score
back from its residues.  Anchors go to all tasks in slabs of bounded size, so that the
vectors are never shuffled; a task passes on only the best rows it has for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenlab.llm.vectors import in_runs, whole_vectors
from screenlab.session import materialize

#: Anchors that every task holds at a time.
SLAB_ROWS = 1 << 15
#: Vectors, and scores, that are computed together.
RUN_ROWS, TILE_SCORES = 1 << 13, 1 << 21
NONE = np.iinfo(np.int64).min


def primes_for(components: int, bound: int) -> list[int]:
    """Odd primes whose balanced residues fit in a byte, whose sums of products stay exact in
    single precision, and whose product tells all scores from -bound to bound apart."""
    top = min(255, 2 * int((2**24 / max(components, 1)) ** 0.5) + 1)
    found, product = [], 1
    for p in range(top, 2, -2):
        if product > 2 * bound:
            break
        if all(p % q for q in range(3, int(p**0.5) + 1, 2)):
            found, product = [*found, p], product * p
    if product <= 2 * bound or product >= 2**62:
        raise ValueError(f"scores of up to {bound} over {components} components can't be held exactly")
    return found


def balanced(x: np.ndarray, p: int) -> np.ndarray:
    """Residues from -(p - 1) / 2 to (p - 1) / 2."""
    return (x + p // 2) % p - p // 2


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of `a` with all rows of `b`, both of whole numbers."""
    longest = [int(np.ceil(np.sqrt((x.astype(float) ** 2).sum(axis=1).max(initial=0)))) for x in (a, b)]
    scores, product = np.zeros((len(a), len(b)), np.int64), 1
    for p in primes_for(a.shape[1], longest[0] * longest[1] + 1):
        residues = balanced(a, p).astype(np.float32) @ balanced(b, p).astype(np.float32).T
        # The next digit of the score in the mixed base of the primes so far.
        digit = balanced((residues.astype(np.int64) - scores) % p * pow(product, -1, p), p)
        scores += product * digit
        product *= p
    return scores


@dataclass
class Best:
    """The best rows so far for each of `n` searches: by score, then by smaller id."""

    n: int
    k: int

    def __post_init__(self):
        self.scores = np.full((self.n, self.k), NONE)
        self.ids = np.zeros((self.n, self.k), np.int64)

    def add(self, rows: slice | np.ndarray, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """Consider the columns of `scores` where `fits`; `ids` are theirs, in ascending order."""
        width, k = len(ids), min(self.k, len(ids))
        # Ties go to the smaller id, which is further left.
        keys = np.where(fits, scores * width + np.arange(width)[::-1], NONE)
        keys = np.partition(keys, width - k, axis=1)[:, width - k :]
        found = np.where(keys == NONE, NONE, keys // width)
        both = np.concatenate([self.scores[rows], found], axis=1)
        both_ids = np.concatenate([self.ids[rows], ids[width - 1 - keys % width]], axis=1)
        order = np.lexsort((both_ids, ~both), axis=1)[:, : self.k]
        self.scores[rows], self.ids[rows] = (np.take_along_axis(x, order, axis=1) for x in (both, both_ids))

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the search, id and score of each row found."""
        search, place = np.nonzero(self.scores != NONE)
        return search, self.ids[search, place], self.scores[search, place]


def _searched(vectors: DataFrame, anchors: tuple[np.ndarray, np.ndarray, np.ndarray], scale: int, best: Callable[[], Best], consider: Callable) -> DataFrame:
    """(search, other_id, score) of the best rows of each partition.

    `consider(best, rows, scores, same_label, other, ids)` is given the scores of the anchors
    `rows` with a run of vectors.
    """
    anchor_ids, anchor_labels, matrix = anchors

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = best()
        for batch in in_runs(batches, RUN_ROWS):
            kept, values = whole_vectors(batch, scale)
            if not len(kept):
                continue
            ids = kept.column("vec_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, labels, values = ids[order], kept.column("label").to_numpy(zero_copy_only=False)[order], values[order].astype(np.int64)
            step = max(1, TILE_SCORES // len(ids))
            for at in range(0, len(anchor_ids), step):
                rows = slice(at, at + step)
                same = anchor_labels[rows, None] == labels
                other = anchor_ids[rows, None] != ids
                consider(held, rows, exact_scores(matrix[rows], values), same, other, ids)
        yield pa.record_batch([pa.array(x) for x in held.found()], names=["search", "other_id", "score"])

    return vectors.mapInArrow(search, "search long, other_id long, score long")


def _first(found: DataFrame, k: int) -> DataFrame:
    """The first k rows of each search over all partitions, with their rank."""
    order = Window.partitionBy("search").orderBy(F.col("score").desc(), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256, slab_rows: int = SLAB_ROWS
) -> DataFrame:
    """Mine (vec_id, label, vector) for the anchors, the rows whose vec_id is divisible by `anchor_every`.

    An anchor's positives are the `positives` other rows of its label with the highest
    scores.  For each of them, the `negatives` highest-scoring rows of other labels are
    returned whose score is `least` to `most` percent of the positive's.  Scores are inner
    products of floor(scale * x); ties go to the smaller vec_id.

    Rows without a vec_id, a label or a complete vector take no part.  An anchor that is
    given several times counts once, with its smallest label and vector; other repeated
    rows are rows of their own, and no row with the anchor's vec_id is its positive.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "vector").filter("vec_id is not null and label is not null")

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield whole_vectors(batch, scale)[0]

    anchors = vectors.filter(F.col("vec_id") % anchor_every == 0).mapInArrow(complete, vectors.schema)
    anchors = materialize(anchors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector"))
    slabs = 1 + anchors.count() // slab_rows
    slab = F.pmod(F.xxhash64("vec_id"), F.lit(slabs))
    parts = [_mined(vectors, anchors.filter(slab == i), positives, negatives, least, most, scale) for i in range(slabs)]
    return reduce(DataFrame.unionAll, parts)


def _mined(vectors: DataFrame, anchors: DataFrame, positives: int, negatives: int, least: int, most: int, scale: int) -> DataFrame:
    """The negatives of one slab of anchors."""
    table = anchors.toArrow().combine_chunks()
    held = [whole_vectors(b, scale) for b in table.to_batches()] or [(table, np.empty((0, 0)))]
    kept, matrix = held[0]
    ids, labels, matrix = kept.column("vec_id").to_numpy(), kept.column("label").to_numpy(zero_copy_only=False), matrix.astype(np.int64)

    def nearest(best: Best, rows: slice, scores: np.ndarray, same: np.ndarray, other: np.ndarray, found: np.ndarray) -> None:
        best.add(rows, scores, same & other, found)

    close = _searched(vectors, (ids, labels, matrix), scale, lambda: Best(len(ids), positives), nearest)
    # At most `positives` rows for each anchor of the slab.
    close = _first(close, positives).select("search", "other_id", "score").toArrow().sort_by([("search", "ascending"), ("other_id", "ascending")])
    anchor, positive, score = (close.column(c).to_numpy() for c in ("search", "other_id", "score"))

    def below(best: Best, rows: slice, scores: np.ndarray, same: np.ndarray, other: np.ndarray, found: np.ndarray) -> None:
        first, last = np.searchsorted(anchor, [rows.start, rows.stop])
        turn = np.arange(first, last) - np.searchsorted(anchor, anchor[first:last])
        for i in range(positives):  # the i-th positive of every anchor at once
            pairs = first + np.flatnonzero(turn == i)
            if len(pairs):
                at = anchor[pairs] - rows.start
                hundredfold, limit = 100 * scores[at], score[pairs, None]
                best.add(pairs, scores[at], ~same[at] & (least * limit <= hundredfold) & (hundredfold <= most * limit), found)

    mined = _first(_searched(vectors, (ids, labels, matrix), scale, lambda: Best(len(anchor), negatives), below), negatives)
    pairs = pa.table([np.arange(len(anchor)), ids[anchor], positive, score], names=["search", "anchor_id", "positive_id", "positive_score"])
    pairs = vectors.sparkSession.createDataFrame(pairs)
    return mined.join(pairs, "search").select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
