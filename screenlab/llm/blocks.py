"""Documents in blocks of bounded size that put questions about many keys to the whole corpus.

A block holds the texts of some documents and a part holds a range of 64-bit keys.
Every block sends each part one message with all its keys of that range; the part sees
the keys of all blocks and sends an answer back.  Messages are packed arrays, so a
shuffle moves a few large rows instead of one for each word, and a key that is everywhere
costs each block one entry.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block, about.
BLOCK_BYTES = 6 << 20


def count_blocks(docs: DataFrame, text: str = "text") -> int:
    total = docs.agg(F.sum(F.octet_length(F.col(text)) + F.lit(16))).first()[0]
    return 1 + int(total or 0) // BLOCK_BYTES


def in_blocks(docs: DataFrame, blocks: int, text: str = "text") -> DataFrame:
    """(block, doc_id, text); which block a document is in depends on its id alone.

    Rows without a doc_id are left out, as no result could name them.
    """
    ids = F.col("doc_id").cast("long")
    return docs.filter(ids.isNotNull()).select(F.pmod(F.xxhash64(ids), F.lit(blocks)).cast("int").alias("block"), ids.alias("doc_id"), F.col(text).alias("text"))


def ordered(table: pa.Table) -> tuple[np.ndarray, list[str | None]]:
    """A block's document ids and texts, by id."""
    table = table.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return table.column("doc_id").to_numpy(), table.column("text").to_pylist()


def cut(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where sorted keys pass from one part's range to the next: parts + 1 positions."""
    edges = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The values between successive bounds, each as the bytes of one array."""
    return pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())


def unpacked(column: pa.ChunkedArray, dtype) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=dtype) for x in column.to_pylist()]
