"""Vectors of a table as matrices of whole numbers, for work on blocks of them inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole_vectors(batch: pa.RecordBatch, scale: int, vector: str = "vector") -> tuple[pa.RecordBatch, np.ndarray]:
    """The rows with a complete vector, and floor(scale * x) of their components.

    Rows whose vector is null or empty, or has a component that is null, infinite or not
    a number, are left out.  Vectors of different lengths fail the job.
    """
    lists = batch.column(vector)
    batch = batch.filter(pc.greater(pc.fill_null(pc.list_value_length(lists), 0), 0))
    lists = batch.column(vector)
    sizes = np.unique(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    if len(sizes) > 1:
        raise ValueError(f"vectors with {sizes[0]} and with {sizes[1]} components")
    values = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = np.floor(values * scale).reshape(len(batch), sizes[0] if len(sizes) else 0)
    full = np.isfinite(values).all(axis=1)
    return batch.filter(pa.array(full)), values[full]


def in_runs(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """A partition's batches as record batches of about `rows` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)
