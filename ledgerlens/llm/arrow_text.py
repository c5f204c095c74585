"""Views of Arrow string columns as flat UTF-8 bytes, for vectorised text work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes that one vectorised step works on at most (a single longer text is a step of its own).
STEP_BYTES = 8 << 20


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the ``n + 1`` offsets of the rows; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def steps(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the ``text`` column of each holds about ``max_bytes`` at most."""
    for batch in batches:
        _, ends = flat_text(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last
