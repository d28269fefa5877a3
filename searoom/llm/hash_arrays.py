"""Count tables stored as sorted hash arrays, and the packed row format used to shuffle their shards.

A packed row stores delta-encoded keys and their counts as varints. This takes about five bytes per entry, compared
with twenty when shuffling one row per entry.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from searoom.llm.arrays import sizes_to_offsets

# The first two columns identify the table.
PACKED_SCHEMA = (
    "kind STRING, n BIGINT, shard BIGINT, entries BIGINT, keys BINARY, counts BINARY"
)
SHARD_KEY = ("kind", "n", "shard")

TableKey = tuple[str, int]

_ARROW_SCHEMA = pa.schema(
    {"kind": pa.string()}
    | dict.fromkeys(["n", "shard", "entries"], pa.int64())
    | dict.fromkeys(["keys", "counts"], pa.binary())
)


def _encode_varints(values: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    """Varint-encode each slice between ``boundaries`` as one binary value (7 bits per byte plus a continuation bit)."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= np.uint64(1 << bits)
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        values = values[has_more] >> np.uint64(7)
        positions = positions[has_more] + 1
    buffers = [
        None,
        pa.py_buffer(offsets[boundaries].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)


def _decode_varints(encoded: pa.ChunkedArray) -> np.ndarray:
    data = np.frombuffer(b"".join(encoded.to_pylist()), np.uint8)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        positions = positions - 1
        has_more = data[positions] > 127
        pending = pending[has_more]
        positions = positions[has_more]
        values[pending] = (values[pending] << np.uint64(7)) | (data[positions] & 127)
    return values


def unpack_keys(rows: pa.Table) -> np.ndarray:
    """Decode the keys of one or more packed rows, concatenated in row order."""
    entry_counts = rows["entries"].to_numpy()
    keys = np.cumsum(_decode_varints(rows["keys"]))
    keys[entry_counts[0] :] -= np.repeat(
        keys[np.cumsum(entry_counts[:-1]) - 1], entry_counts[1:]
    )
    return keys


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])
    )


@dataclass(frozen=True)
class HashArray:
    """Distinct 64-bit ``keys`` in ascending order, with one row of ``counts`` per key."""

    keys: np.ndarray
    counts: np.ndarray

    @staticmethod
    def tally(keys: np.ndarray) -> HashArray:
        """Count the occurrences of each key."""
        unique_keys, counts = np.unique(keys, return_counts=True)
        return HashArray(unique_keys, counts[:, None])

    @staticmethod
    def summed(keys: np.ndarray, counts: np.ndarray) -> HashArray:
        """Sum the rows of ``counts`` by key."""
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        group_starts = _run_starts(keys)
        return HashArray(
            keys[group_starts], np.add.reduceat(counts[order], group_starts)
        )

    @staticmethod
    def unpack(rows: pa.Table) -> HashArray:
        """Decode the packed rows of one table and sum their counts by key."""
        keys = unpack_keys(rows)
        return HashArray.summed(
            keys, _decode_varints(rows["counts"]).view(np.int64).reshape(len(keys), -1)
        )

    def pack(self, table_key: TableKey, shard_ids: np.ndarray) -> pa.RecordBatch:
        """Encode one packed row per non-empty shard, given the shard id of each key."""
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))),
            kind="stable",
        )
        keys = self.keys[order]
        shard_starts = _run_starts(shard_ids[order])
        boundaries = np.append(shard_starts, len(keys))
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[shard_starts] = keys[shard_starts]
        counts = _encode_varints(
            self.counts[order].ravel().view(np.uint64),
            boundaries * self.counts.shape[1],
        )
        table_key_columns = ([part] * len(shard_starts) for part in table_key)
        return pa.record_batch(
            [
                *table_key_columns,
                shard_ids[order[shard_starts]],
                np.diff(boundaries),
                _encode_varints(deltas, boundaries),
                counts,
            ],
            _ARROW_SCHEMA,
        )

    def where(self, mask: np.ndarray) -> HashArray:
        """Return the entries selected by ``mask``."""
        return HashArray(self.keys[mask], self.counts[mask])

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up the counts for each key by binary search, returning zeros for missing keys."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        indices = np.minimum(
            np.searchsorted(self.keys, unique_keys), len(self.keys) - 1
        )
        return (self.counts[indices] * (self.keys[indices] == unique_keys)[:, None])[
            inverse
        ]


def to_packed_table(batches: Iterable[pa.RecordBatch]) -> pa.Table:
    """Combine batches of packed rows into one Arrow table, preserving the schema even if there are none."""
    return pa.Table.from_batches(batches, _ARROW_SCHEMA)


def unpack_tables(rows: pa.Table) -> dict[TableKey, HashArray]:
    """Group packed rows by table key and decode each group into a count table."""
    indices_by_table: dict[TableKey, list[int]] = {}
    for index, table_key in enumerate(
        zip(rows["kind"].to_pylist(), rows["n"].to_pylist())
    ):
        indices_by_table.setdefault(table_key, []).append(index)
    return {
        table_key: HashArray.unpack(rows.take(indices))
        for table_key, indices in indices_by_table.items()
    }
