"""Batch many small groups into one kernel call, which is far cheaper than one call per group."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

ColumnArrays = dict[str, np.ndarray]
# A kernel takes the rows of complete groups and a mask marking the first row of each group.
Kernel = Callable[[ColumnArrays, np.ndarray], ColumnArrays]


def to_numpy_columns(table: pa.Table | pa.RecordBatch) -> ColumnArrays:
    """Convert an Arrow table or record batch to one NumPy array per column."""
    return {
        name: table.column(name).to_numpy(zero_copy_only=False)
        for name in table.column_names
    }


def last_flagged_index(mask: np.ndarray) -> np.ndarray:
    """For each row, return the index of the last flagged row at or before it."""
    return np.maximum.accumulate(np.where(mask, np.arange(len(mask)), 0))


def next_flagged_index(mask: np.ndarray) -> np.ndarray:
    """For each row, return the index of the first flagged row at or after it."""
    return len(mask) - 1 - last_flagged_index(mask[::-1])[::-1]


def group_start_mask(
    table: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    """Return a mask marking the first row and each row whose ``keys`` differ from the previous row's."""
    key_changes = [
        values[1:] != values[:-1]
        for values in to_numpy_columns(table.select(keys)).values()
    ]
    return np.r_[True, np.logical_or.reduce(key_changes)]


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = np.flatnonzero(group_start_mask(batch, keys))[-1]
        if last_group_start:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def apply_to_groups(
    kernel: Kernel, keys: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``kernel`` to batches sorted by ``keys``, never splitting a group across calls."""
    for table in _iter_complete_groups(batches, keys):
        yield pa.record_batch(
            kernel(to_numpy_columns(table), group_start_mask(table, keys))
        )
