"""Arrow batches of texts in pieces of bounded size, for ``mapInArrow``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes that one step holds as Python objects, beside the Arrow batch.
STEP_BYTES = 4 << 20


def text_steps(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``max_bytes`` of text each (a longer text comes alone).

    Python workers outlive their tasks, so memory that Arrow keeps for reuse is
    given back at the end.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        first, before = 0, 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(first, last - first)
            first, before = last, int(ends[last - 1])
    pa.default_memory_pool().release_unused()


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's texts, with an empty one for null."""
    return [t or "" for t in batch.column(column).to_pylist()]
