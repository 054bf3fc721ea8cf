"""Parts of Arrow batches that bound how much text a task works on at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of at most ``limit`` bytes of texts in ``column``; a longer text gets a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        used = int(ends[first - 1]) if first else 0
        last = max(int(np.searchsorted(ends, used + limit, side="right")), first + 1)
        yield batch.slice(first, last - first)
        first = last
