"""Product codes for vectors: each vector as a few bytes that name the nearest codebook entries of its parts.

Codebooks are learned in whole numbers, so the result does not depend on how the rows are
partitioned.  A task takes its vectors in runs and sorts the distinct parts of each run,
which makes them the leaves of a trie over their components.  A depth-first walk computes
the distances from a prefix to all entries once for all parts below it; the leaves take
the nearest entry and add to its weighted sum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlab.llm.vectors import in_runs, whole_vectors
from screenlab.session import materialize

#: Vectors whose distinct parts form a trie.
RUN_ROWS = 1 << 15


@dataclass
class Codebooks:
    """Entries by part, entry and component; vectors are compared as floor(scale * x)."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """SHA-256 of all components in order, written as decimal numbers and joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.astype(int).ravel().tolist())).encode()).hexdigest()


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry, the first of equally near ones, and its squared distance.

    `parts` are distinct and in lexicographic order.  All values are whole numbers that
    leave the distances exact.
    """
    depth_of_parts = parts.shape[1]
    codes, errors = np.empty(len(parts), np.int64), np.empty(len(parts))
    norms = np.array([(entries[:, d:] ** 2).sum(axis=1) for d in range(depth_of_parts + 1)])
    branches = [(0, len(parts), 0, np.zeros(len(entries)))] if len(parts) else []
    while branches:
        first, last, depth, above = branches.pop()
        values = parts[first:last, depth]
        starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        ends = np.append(starts[1:], last - first)
        distances = above + (values[starts, None] - entries[:, depth]) ** 2
        single = ends - starts == 1
        leaves = first + starts[single]
        rest = parts[leaves, depth + 1 :]  # components that no other part shares
        total = distances[single] + norms[depth + 1] - 2 * (rest @ entries[:, depth + 1 :].T)
        codes[leaves] = total.argmin(axis=1)
        errors[leaves] = total.min(axis=1) + (rest**2).sum(axis=1)
        branches += [(first + starts[i], first + ends[i], depth + 1, distances[i]) for i in np.flatnonzero(~single)]
    return codes, errors


def _coded_parts(vectors: np.ndarray, books: Codebooks) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """By part: distinct parts, how often each occurs, code and error of each, and which one each vector has."""
    n, _, width = books.entries.shape
    if not len(vectors):
        return
    if vectors.shape[1] != n * width:
        raise ValueError(f"vectors have {vectors.shape[1]} components, not {n * width}")
    largest = max(np.abs(vectors).max(initial=0), np.abs(books.entries).max(initial=0))
    if 4 * width * largest**2 >= 2**53:
        raise ValueError(f"components of {largest / books.scale:.4g} are too large for exact distances at a scale of {books.scale}")
    for part, entries in enumerate(books.entries):
        rows = vectors[:, part * width : (part + 1) * width]
        order = np.lexsort(rows.T[::-1])
        rows = rows[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
        which = np.empty(len(rows), np.int64)
        which[order] = np.cumsum(new) - 1
        distinct = rows[new]
        yield distinct, np.bincount(which, minlength=len(distinct)), *nearest_entries(distinct, entries), which


def _improved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean of the parts nearest to it, rounded down; unused ones stay."""
    n, size, width = books.entries.shape
    sums = [f"s{i}" for i in range(width)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros((n, size)), np.zeros((n, size, width))
        for batch in in_runs(batches, RUN_ROWS):
            for part, (rows, weights, codes, _, _) in enumerate(_coded_parts(whole_vectors(batch, books.scale)[1], books)):
                counts[part] += np.bincount(codes, weights, size)
                for i in range(width):
                    totals[part, :, i] += np.bincount(codes, weights * rows[:, i], size)
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *totals[part, entry].T]
        yield pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], names=["part", "entry", "n", *sums])

    rows = vectors.select("vector").mapInArrow(add_up, ", ".join(f"{c} long" for c in ["part", "entry", "n", *sums]))
    entries = books.entries.copy()
    for part, entry, count, *total in rows.groupBy("part", "entry").agg(*[F.sum(c) for c in ["n", *sums]]).collect():
        entries[part, entry] = [x // count for x in total]
    return Codebooks(entries, books.scale)


def learn_codebooks(vectors: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4, scale: int = 1024) -> Codebooks | None:
    """Codebooks for (vec_id, vector); None if there is no complete vector.

    They start with the `size` smallest vec_ids, which is all that the driver ever sees of
    the vectors, and are improved `rounds` times over all rows.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, values = whole_vectors(batch, scale)
            yield pa.record_batch([kept.column("vec_id"), pa.array(list(values), pa.list_(pa.float64()))], names=["vec_id", "vector"])

    first = vectors.select("vec_id", "vector").mapInArrow(whole, "vec_id long, vector array<double>").orderBy("vec_id", "vector").limit(size).collect()
    if not first:
        return None
    start = np.array([r["vector"] for r in first])
    if start.shape[1] % parts:
        raise ValueError(f"{start.shape[1]} components do not make {parts} equal parts")
    books = Codebooks(start.reshape(len(first), parts, -1).transpose(1, 0, 2), scale)
    for _ in range(rounds):
        books = _improved(vectors, books)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """(vec_id, label, code, error): a byte for each part, and the squared distance to the entries they name."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_runs(batches, RUN_ROWS):
            kept, values = whole_vectors(batch, books.scale)
            codes, errors = np.empty((len(values), len(books.entries)), np.uint8), np.zeros(len(values))
            for part, (_, _, code, error, which) in enumerate(_coded_parts(values, books)):
                codes[:, part] = code[which]
                errors += error[which]
            columns = [kept.column("vec_id"), kept.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors.astype(np.int64))]
            yield pa.record_batch(columns, names=["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "vector").mapInArrow(encode, f"vec_id long, label {label}, code binary, error long")


def code_report(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Code and error of every vector, the error of its label, and a digest of the codebooks.

    Rows without a vec_id or a complete vector are left out; repeated rows count each; null
    labels count as one label.  Other columns are ignored.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col(vector).alias("vector")).filter("vec_id is not null")
    books = learn_codebooks(vectors)
    if books is None:
        books = Codebooks(np.empty((4, 0, 0)), 1)
        coded = vectors.limit(0).select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
    else:
        coded = materialize(encode_vectors(vectors, books))
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    coded = coded.join(labels, F.col("label").eqNullSafe(F.col("_label")))
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
