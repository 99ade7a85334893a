"""Near-duplicate texts through a multi-index join of MinHash signatures.

Texts are linked when the Jaccard similarity of their sets of word shingles reaches a
threshold.  The work goes from cheap and wide to exact and narrow:

1.  Each distinct shingle set gets a signature of `SIGNATURE` MinHash values, b bits each.
    Texts with equal sets are one node from here on.
2.  The signature is split into chunks.  By the pigeonhole principle, two signatures
    that differ in fewer than 2 x `CHUNKS` values have a chunk with at most one error.
    Each chunk is indexed once for every position the error may take, so all those pairs
    meet under an equal key.  Pairs with more differences meet as well unless every chunk
    has two errors; at a similarity of 0.8 one pair in a million is missed.
3.  Texts that share a key are gathered around pivots by their signature distance.  This
    keeps a number of edges linear in the group and separates texts that merely
    share a passage.
4.  Inside each gathered cluster the similarity is computed on the full sets, in blocks
    of bounded size, and the links found give the final groups.  Every block of a large cluster
    also gets one set from each of up to `PIVOTS` blocks, which join groups across
    blocks.  Only sets that are still outside the cluster's main group are then compared with all
    other blocks, so a large group of near copies costs time in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenlab.llm.components import components, joined
from screenlab.llm.words import mix, shingles, word_runs
from screenlab.session import broadcast_if_small, id_set, materialize

CHUNKS, CHUNK = 16, 7
SIGNATURE = CHUNKS * CHUNK
#: Share of equal signature values from which a pivot stands for a text, and from which
#: the two belong to one cluster.  If a pivot stands for a text, every text linked to
#: that text (at a distance of 0.2 or less) is still in the pivot's cluster.
CLOSE, NEAR = 0.72, 0.38
#: Shingles of one block of a cluster.
BLOCK = 500_000
#: Sets that all blocks of a cluster are compared with first.
PIVOTS = 16

_MULTIPLIERS = (mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The low 16 bits of each set's `SIGNATURE` smallest hash values; no set may be empty."""
    high, low = (hashes >> np.uint64(32)).astype(np.uint32), hashes.astype(np.uint32)
    out = np.empty((len(bounds) - 1, SIGNATURE), dtype=np.uint16)
    for k, multiplier in enumerate(_MULTIPLIERS):
        values = (high * multiplier) ^ low
        values *= np.uint32(0x85EBCA6B)
        values ^= values >> np.uint32(15)
        out[:, k] = np.minimum.reduceat(values, bounds[:-1])
    return out


def _signed(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for words in word_runs(batch.column(1).to_pylist()):
                hashes, bounds = shingles(words, size)
                counts = np.diff(bounds)
                some = np.flatnonzero(counts)
                signs = np.zeros((len(counts), SIGNATURE), dtype=np.uint16)
                digests = np.zeros((len(counts), 2), dtype=np.uint64)
                if len(some):
                    starts = np.append(bounds[some], bounds[-1])
                    signs[some] = signatures(hashes, starts)
                    digests[some, 0] = np.add.reduceat(hashes, starts[:-1])
                    digests[some, 1] = np.add.reduceat(mix(hashes + np.uint64(1)), starts[:-1])
                yield pa.record_batch(
                    [
                        ids.slice(words.first, len(counts)),
                        pa.array(counts),
                        pa.array([d.tobytes() for d in digests], pa.binary()),
                        pa.array([s.tobytes() for s in signs], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "same", "signature"],
                )

    return sign


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text, chunk and place of the allowed error."""
    for batch in batches:
        signs = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint16).reshape(-1, SIGNATURE)
        places = np.arange(1, SIGNATURE + 1, dtype=np.uint64) << np.uint64(16)
        parts = mix(signs + places).reshape(-1, CHUNKS, CHUNK)
        keys = mix(parts.sum(axis=2, keepdims=True) - parts + places.reshape(CHUNKS, CHUNK)).reshape(-1)
        which = np.repeat(np.arange(len(signs)), SIGNATURE)
        yield pa.record_batch([pa.array(keys.view(np.int64)), batch.column(0).take(pa.array(which))], names=["key", "node"])


def _around_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from pivots to the near members of each run of rows with one key.

    A run cut by the end of a batch is continued with its open pivots only.
    """
    key, pivots, pivot_ids = None, np.empty((0, SIGNATURE), np.uint16), []
    for batch in batches:
        keys, ids = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        signs = np.frombuffer(b"".join(batch.column(2).to_pylist()), dtype=np.uint16).reshape(-1, SIGNATURE)
        cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        edges = set()
        for a, b in zip(cuts, np.append(cuts[1:], len(keys))):
            if keys[a] != key:
                key, pivots, pivot_ids = keys[a], np.empty((0, SIGNATURE), np.uint16), []
            rest = np.arange(a, b)
            for sign, pivot in zip(pivots, pivot_ids):
                same = (signs[rest] == sign).mean(axis=1)
                edges.update((ids[i], pivot) for i in rest[same >= NEAR])
                rest = rest[same < CLOSE]
            while len(rest):
                sign, pivot = signs[rest[0]], ids[rest[0]]
                pivots, pivot_ids = np.vstack([pivots, sign]), [*pivot_ids, pivot]
                same = (signs[a:b] == sign).mean(axis=1)
                edges.update((ids[a + i], pivot) for i in np.flatnonzero(same >= NEAR))
                rest = rest[same[rest - a] < CLOSE]
        # Texts of one cluster meet under many keys; joined here, they leave one edge each.
        edges = joined(edges)
        yield pa.record_batch([pa.array([x for x, _ in edges], pa.int64()), pa.array([y for _, y in edges], pa.int64())], names=["a", "b"])


def _links_within(threshold: float):
    """Links that hold each block pair's groups together, by similarity of the full sets."""

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_pylist()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table.column("hashes").to_pylist()]
        order = sorted(range(len(ids)), key=lambda i: len(sets[i]))
        ids, sets = [ids[i] for i in order], [sets[i] for i in order]
        sizes = np.array([len(x) for x in sets])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        vocabulary, terms = np.unique(np.concatenate(sets), return_inverse=True)
        here = np.zeros(len(vocabulary), dtype=bool)
        free, found = np.ones(len(ids), dtype=bool), []
        for root in range(len(ids)):
            waiting = [root] if free[root] else []
            free[root] = False
            while waiting:
                i = waiting.pop()
                low = np.searchsorted(sizes, int(np.ceil(threshold * sizes[i] - 1e-6)), side="left")
                high = np.searchsorted(sizes, int(sizes[i] / threshold + 1e-6), side="right")
                if not free[low:high].any():
                    continue
                mine = terms[starts[i] : starts[i + 1]]
                here[mine] = True
                common = np.add.reduceat(here[terms[starts[low] : starts[high]]], starts[low:high] - starts[low], dtype=np.int64)
                here[mine] = False
                union = sizes[low:high] + sizes[i] - common
                new = low + np.flatnonzero((100 * common >= round(100 * threshold) * union) & free[low:high])
                free[new] = False
                waiting += new.tolist()
                found += [(ids[i], ids[j]) for j in new]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return link


def _sets(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [batch.column(c) for c in ("doc_id", "cluster", "cells")]
            for words in word_runs(batch.column("text").to_pylist()):
                hashes, bounds = shingles(words, size)
                sets = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                yield pa.record_batch([*(c.slice(words.first, len(sets)) for c in kept), sets], names=["doc_id", "cluster", "cells", "hashes"])

    return cut


def _blocks(shingles: Column) -> Column:
    return F.ceil(F.sum(shingles) / BLOCK).cast("int")


def _block(blocks: str) -> Column:
    """The block of a set, when its cluster has so many."""
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")


def _all(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def _links(docs: DataFrame, members: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links between the sets that share a cell; `members` has doc_id, cluster and the set's cells."""
    sets = docs.join(members.select("doc_id", "cluster", "cells"), "doc_id")
    sets = sets.mapInArrow(_sets(size), "doc_id long, cluster long, cells array<struct<x:int,y:int>>, hashes binary")
    sets = sets.select("doc_id", "cluster", "hashes", F.explode("cells").alias("cell"))
    return sets.groupBy("cluster", "cell").applyInArrow(_links_within(threshold), "a long, b long")


def _cell(x: Column, y: Column) -> Column:
    return F.struct(x.cast("int").alias("x"), y.cast("int").alias("y"))


def _groups_within(docs: DataFrame, members: DataFrame, size: int, threshold: float) -> DataFrame:
    """(node, component) of all linked sets, from the members (doc_id, cluster, n_shingles) of each cluster."""
    blocks = members.groupBy("cluster").agg(_blocks(F.col("n_shingles")).alias("blocks"))
    members = materialize(members.join(blocks, "cluster").withColumn("block", _block("blocks")))
    large = members.filter("blocks > 1")
    docs = docs.join(id_set(members.select("doc_id")), "doc_id", "left_semi")

    one_each = large.groupBy("cluster", "block").agg(F.min("doc_id").alias("doc_id"))
    nth = F.row_number().over(Window.partitionBy("cluster").orderBy("block"))
    pivots = one_each.select("cluster", "doc_id", nth.alias("nth")).filter(F.col("nth") <= PIVOTS).select("cluster", "doc_id", F.lit(True).alias("pivot"))
    places = F.when(F.col("pivot"), _all("blocks")).otherwise(F.array("block"))
    first = members.join(pivots, ["cluster", "doc_id"], "left").withColumn("cells", F.transform(places, lambda y: _cell(F.lit(0), y)))
    links = materialize(_links(docs, first, size, threshold))
    groups = materialize(components(links))

    roots = large.join(groups.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left").withColumn("root", F.coalesce("component", "doc_id"))
    sizes = roots.groupBy("cluster", "root").agg(F.sum("n_shingles").alias("n"))
    main = sizes.groupBy("cluster").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("groups")).filter("groups > 1")
    roots = roots.join(main, "cluster").withColumn("outside", F.col("root") != F.col("main"))
    outside = roots.filter("outside").groupBy("cluster").agg(_blocks(F.col("n_shingles")).alias("columns"))
    # Sets outside the main group form columns, all sets form rows; each pair of them shares a cell.
    row = F.transform(_all("columns"), lambda x: _cell(x, F.col("block")))
    column = F.when(F.col("outside"), F.transform(_all("blocks"), lambda y: _cell(_block("columns"), y))).otherwise(F.array().cast("array<struct<x:int,y:int>>"))
    second = materialize(roots.join(outside, "cluster").select("doc_id", "cluster", F.array_union(row, column).alias("cells")))
    n = second.count()
    if n == 0:
        return groups
    return components(links.unionByName(_links(docs, broadcast_if_small(second, n), size, threshold)))


def duplicate_groups(docs: DataFrame, size: int = 5, threshold: float = 0.8, text: str = "text") -> DataFrame:
    """Group texts whose sets of `size`-word shingles are similar, directly or through others.

    Returns (doc_id, n_shingles, component_id) with one row for each row of `docs`;
    component_id is the smallest doc_id of the group.  Words are runs without ASCII white
    space, A-Z lower-cased.  A text with fewer words is one shingle; a null text or one
    without words has no shingles and stays alone.  Rows that repeat a doc_id
    stand for one text each and share a group; rows without a doc_id are left out.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col(text).alias("text"))
    signed = materialize(docs.mapInArrow(_signed(size), "doc_id long, n_shingles long, same binary, signature binary"))
    some = signed.filter("n_shingles > 0")
    nodes = some.groupBy("same").agg(F.min("doc_id").alias("node"), F.min("n_shingles").alias("n_shingles"), F.min_by("signature", "doc_id").alias("signature"))
    nodes = materialize(nodes)

    keys = nodes.select("node", "signature").mapInArrow(_keys, "key long, node long")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    meeting = keys.join(shared, "key").join(nodes.select("node", "signature"), "node")
    meeting = meeting.select("key", "node", "signature").repartition("key").sortWithinPartitions("key", "node")
    clusters = materialize(components(meeting.mapInArrow(_around_pivots, "a long, b long")))

    members = clusters.join(nodes, "node").select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "n_shingles")
    groups = _groups_within(docs, members, size, threshold).withColumnRenamed("component", "root")
    nodes = nodes.join(groups, "node", "left").select("same", F.coalesce("root", "node").alias("root"))
    found = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("same")).alias("same")).join(nodes, "same", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def duplicate_report(docs: DataFrame) -> DataFrame:
    """Groups by four-word shingles, with the document that each group keeps."""
    return duplicate_groups(docs, size=4).select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))
