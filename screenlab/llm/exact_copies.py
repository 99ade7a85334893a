"""Exact copies: documents whose texts are equal but for white space.

Each partition sorts the digests of its texts into a run that holds every distinct digest
once, with its smallest doc_id and its number of rows.  The runs are then merged along a
binomial tree over the leading bits of the digests: in each round, partitions whose numbers
differ only in the round's bits exchange the stretches of their runs, so that each goes on
with its own share of the digests.  After the last round every digest lies in one run.
A text that very many documents share is one entry of each run, and no run grows beyond
its share of the digests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlab.session import materialize

#: Documents in a run, about.
RUN_DOCS = 1 << 17
#: Bits that a round decides: eight runs are merged at a time.
ROUND_BITS = 3
#: A digest as four whole numbers, leading one first.
ENTRY = np.dtype([("digest", "<u8", 4), ("keep", "<i8"), ("count", "<i8")])
RUNS = "slot long, run binary"


def merged(runs: Iterable[np.ndarray]) -> np.ndarray:
    """Sorted runs as one, in which each digest keeps its smallest id and the sum of its counts.

    Entries are joined only if all 256 bits of their digests agree.
    """
    entries = np.concatenate([np.empty(0, ENTRY), *runs])
    words = entries["digest"]
    order = np.lexsort((entries["keep"], *words.T[::-1]))
    entries, words = entries[order], words[order]
    new = np.ones(len(entries), bool)
    new[1:] = (words[1:] != words[:-1]).any(axis=1)
    starts = np.flatnonzero(new)
    out = entries[starts]
    if len(starts):
        out["count"] = np.add.reduceat(entries["count"], starts)
    return out


def exchanged(run: np.ndarray, slot: int, decided: int, bits: int) -> pa.RecordBatch:
    """A run's stretches for the partitions that differ from `slot` in the bits of this round only.

    `decided` is the number of leading bits that all digests of the run share with `slot`,
    `bits` the number of all bits that are decided in the end.
    """
    width = min(ROUND_BITS, bits - decided)
    share = (run["digest"][:, 0] >> np.uint64(64 - decided - width)).astype(np.int64) & ((1 << width) - 1)
    cuts = np.searchsorted(share, np.arange((1 << width) + 1))
    below = bits - decided - width
    rest = slot & ~(((1 << width) - 1) << below)
    full = [j for j in range(1 << width) if cuts[j] < cuts[j + 1]]
    slots = pa.array([rest | j << below for j in full], pa.int64())
    return pa.record_batch([slots, pa.array([run[cuts[j] : cuts[j + 1]].tobytes() for j in full], pa.binary())], names=["slot", "run"])


def shared_digests(digests: DataFrame, bits: int) -> DataFrame:
    """(digest, keep_id, group_size) of each digest that several rows of (doc_id, digest) have.

    The digests are merged in 2 ** `bits` partitions.
    """

    def first_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, slot = [], 0, TaskContext.get().partitionId()
        for batch in batches:
            run = np.empty(len(batch), ENTRY)
            run["digest"] = np.frombuffer(b"".join(batch.column("digest").to_pylist()), ">u8").reshape(-1, 4)
            run["keep"], run["count"] = batch.column("doc_id").to_numpy(), 1
            held, size = [*held, run], size + len(run)
            if size >= RUN_DOCS:
                yield exchanged(merged(held), slot % (1 << bits), 0, bits)
                held, size, slot = [], 0, slot + 1
        if held:
            yield exchanged(merged(held), slot % (1 << bits), 0, bits)

    def runs_of(table: pa.Table) -> np.ndarray:
        return merged(np.frombuffer(x, ENTRY) for x in table.column("run").to_pylist())

    def exchange(decided: int):
        def one_round(table: pa.Table) -> pa.Table:
            return pa.Table.from_batches([exchanged(runs_of(table), table.column("slot")[0].as_py(), decided, bits)])

        return one_round

    def copies(table: pa.Table) -> pa.Table:
        run = runs_of(table)
        run = run[run["count"] > 1]
        digests = [x.tobytes() for x in run["digest"].astype(">u8")]
        return pa.table([pa.array(digests, pa.binary()), pa.array(run["keep"]), pa.array(run["count"])], names=["digest", "keep_id", "group_size"])

    runs = digests.mapInArrow(first_runs, RUNS)
    for decided in range(ROUND_BITS, bits, ROUND_BITS):
        runs = runs.groupBy("slot").applyInArrow(exchange(decided), RUNS)
    return runs.groupBy("slot").applyInArrow(copies, "digest binary, keep_id long, group_size long")


def copy_groups(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document its group of equal texts: (doc_id, digest, keep_id, group_size).

    Texts are equal if they are identical once each run of white space is one space; a null
    text is empty.  `digest` is the SHA-256 of that text and keep_id the smallest doc_id of
    the group.  group_size counts rows, so those that repeat a doc_id count each.  Rows
    without a doc_id are left out, as no result could name them.
    Other columns are ignored.
    """
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    digests = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(plain.cast("binary"), 256)).alias("digest"))
    digests = materialize(digests.filter("doc_id is not null"))
    bits = max(ROUND_BITS, (digests.count() // RUN_DOCS).bit_length())
    groups = digests.join(shared_digests(digests, bits), "digest", "left")
    return groups.select("doc_id", "digest", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))


def drop_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents without those whose text another one with a smaller doc_id has; all columns stay."""
    copies = copy_groups(docs, text).filter("doc_id != keep_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")


def copy_report(docs: DataFrame) -> DataFrame:
    """Per document the one that stays of its group of copies, the group's size and the text's digest."""
    kept = F.col("doc_id") == F.col("keep_id")
    return copy_groups(docs).select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
