"""Traverse chains of accepted points through track blocks, vectorised across all chains and blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from searoom.kernels.batches import (
    ColumnArrays,
    to_numpy_columns,
    next_flagged_index,
    last_flagged_index,
    group_start_mask,
)
from searoom.kernels.sphere import distance_km, speed_in_knots

_BLOCK_KEY = ("mmsi", "block")
_POINT_COLUMNS = ("second", "latitude", "longitude")
_MAX_COMPARISONS = 1 << 20


class _ChainConstraints:
    """Speed and time-gap constraints on which point may follow another, over the sorted rows of multiple blocks.

    Rows carried over from an earlier batch (``is_carryover``) can have successors but cannot be successors themselves.
    """

    def __init__(
        self,
        max_knots: float,
        max_gap_s: int,
        rows: ColumnArrays,
        is_start: np.ndarray,
        is_carryover: np.ndarray,
    ) -> None:
        self.max_knots = max_knots
        self.max_gap_s = max_gap_s
        self.second, self.latitude, self.longitude = (
            rows[name] for name in _POINT_COLUMNS
        )
        is_end = np.roll(is_start, -1)
        index = np.arange(len(is_start))
        self.block_end = next_flagged_index(is_end)
        self.run_end = next_flagged_index(
            is_end
            | np.roll(is_carryover, -1)
            | ~self.accepts(index, np.roll(index, -1))
        )
        is_group_end = np.where(
            is_carryover,
            ~np.roll(is_carryover, -1),
            self.second != np.roll(self.second, -1),
        )
        self.second_end = next_flagged_index(is_end | is_group_end)

    def accepts(self, anchor: np.ndarray, point: np.ndarray) -> np.ndarray:
        elapsed_s = self.second[point] - self.second[anchor]
        km = distance_km(
            self.latitude[anchor],
            self.longitude[anchor],
            self.latitude[point],
            self.longitude[point],
        )
        return (speed_in_knots(km, elapsed_s) <= self.max_knots) | (
            elapsed_s > self.max_gap_s
        )

    def successors(self, anchors: np.ndarray) -> np.ndarray:
        """Return the index of the next point each anchor accepts within its block, or -1 if there is none."""
        successor_idx = np.full(len(anchors), -1)
        last_scanned = self.second_end[anchors]
        pending, window_size = np.arange(len(anchors)), 4
        while len(pending):
            anchor = anchors[pending, None]
            candidates = np.minimum(
                last_scanned[pending, None] + 1 + np.arange(window_size),
                self.block_end[anchor],
            )
            accepted = self.accepts(anchor, candidates)
            has_match = accepted.any(axis=1)
            successor_idx[pending[has_match]] = candidates[
                has_match, accepted[has_match].argmax(axis=1)
            ]
            last_scanned[pending] = candidates[:, -1]
            pending = pending[
                ~has_match & (candidates[:, -1] < self.block_end[anchor[:, 0]])
            ]
            window_size = max(
                4, min(4 * window_size, _MAX_COMPARISONS // (len(pending) + 1))
            )
        return successor_idx

    def follow(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the chain from each start. Return each chain's last index and a mask of all visited points."""
        ends = starts.copy()
        pending = np.arange(len(starts))
        coverage_deltas = np.zeros(len(self.second) + 1, dtype=np.int64)
        while len(pending):
            np.add.at(coverage_deltas, ends[pending], 1)
            ends[pending] = self.run_end[ends[pending]]
            np.add.at(coverage_deltas, ends[pending] + 1, -1)
            anchors, inverse_idx = np.unique(ends[pending], return_inverse=True)
            successor_idx = self.successors(anchors)[inverse_idx]
            pending = pending[successor_idx >= 0]
            ends[pending] = successor_idx[successor_idx >= 0]
        return ends, np.cumsum(coverage_deltas[:-1]) > 0


def _select_rows(rows: ColumnArrays, indexer: np.ndarray) -> ColumnArrays:
    return {name: values[indexer] for name, values in rows.items()}


def _prepend_carryover(
    carryover: ColumnArrays, rows: ColumnArrays
) -> tuple[ColumnArrays, np.ndarray, np.ndarray]:
    """Prepend ``carryover`` to ``rows``. Return the combined rows, a block-start mask and a carryover mask."""
    combined = {
        name: np.concatenate([carryover.get(name, values[:0]), values])
        for name, values in rows.items()
    }
    is_start = group_start_mask(pa.record_batch(combined), _BLOCK_KEY)
    return combined, is_start, np.arange(len(is_start)) < len(carryover.get("own", ()))


def outcomes(
    max_knots: float, max_gap_s: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's exit anchor for every possible entry anchor.

    Rows with ``own`` false are lookback rows from just before the block. One can be the last accepted point only if it
    accepts no other lookback row. Any older anchor accepts the block's first point; that entry is marked ``fresh``.
    The only state kept between batches is the entries of the incomplete block, each with its current anchor.
    """
    carryover: ColumnArrays = {}
    for batch in filter(len, batches):
        rows = to_numpy_columns(batch)
        rows |= {
            "fresh": np.zeros(len(batch), bool),
            **{f"entry_{name}": rows[name] for name in _POINT_COLUMNS},
        }
        rows, is_start, is_carryover = _prepend_carryover(carryover, rows)
        chains = _ChainConstraints(max_knots, max_gap_s, rows, is_start, is_carryover)
        in_block = rows["own"]
        lookback_idx = np.flatnonzero(~in_block)
        successor_idx = chains.successors(lookback_idx)
        rows["fresh"] |= in_block & ~is_carryover & (is_start | ~np.roll(in_block, 1))
        entries = np.r_[
            np.flatnonzero(rows["fresh"] | (in_block & is_carryover)),
            lookback_idx[(successor_idx < 0) | in_block[successor_idx]],
        ]
        exits, _ = chains.follow(entries)
        ends = chains.block_end[entries]
        transitions = (
            _select_rows(rows, entries)
            | {name: rows[name][exits] for name in _POINT_COLUMNS}
            | {"own": in_block[ends]}
        )
        carryover = _select_rows(transitions, ends == len(in_block) - 1)
        yield pa.record_batch(
            _select_rows(transitions, in_block[ends] & (ends < len(in_block) - 1))
        )
    if carryover:
        yield pa.record_batch(_select_rows(carryover, carryover["own"]))


def true_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve each block's actual entry anchor from outcomes sorted by vessel and block, ``fresh`` entry first."""
    current_mmsi = entry_anchor = exit_anchor = None
    for batch in batches:
        rows = batch.to_pydict()
        entries, exits = (
            zip(*(rows[prefix + name] for name in _POINT_COLUMNS))
            for prefix in ("entry_", "")
        )
        resolved = []
        for mmsi, block, fresh, entry, exit_point in zip(
            rows["mmsi"], rows["block"], rows["fresh"], entries, exits
        ):
            if fresh:
                current_mmsi, entry_anchor = mmsi, (
                    exit_anchor if mmsi == current_mmsi else None
                )
                resolved += [(mmsi, block, *entry_anchor)] if entry_anchor else []
            if fresh or entry == entry_anchor:
                exit_anchor = exit_point
        if resolved:
            yield pa.record_batch(list(zip(*resolved)), [*_BLOCK_KEY, *_POINT_COLUMNS])


def verdicts(
    max_knots: float, max_gap_s: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Accept or reject each point. Each block must start with its resolved anchor or its vessel's first point."""
    carryover: ColumnArrays = {}
    for batch in filter(len, batches):
        rows, is_start, is_carryover = _prepend_carryover(
            carryover, to_numpy_columns(batch)
        )
        _, accepted = _ChainConstraints(
            max_knots, max_gap_s, rows, is_start, is_carryover
        ).follow(np.flatnonzero(is_start))
        last_accepted = last_flagged_index(accepted)
        anchors = {
            f"anchor_{name}": rows[name][np.roll(last_accepted, 1)]
            for name in _POINT_COLUMNS
        }
        yield pa.record_batch(
            _select_rows(
                rows | anchors | {"has_anchor": ~is_start, "accepted": accepted},
                rows["own"],
            )
        )
        carryover = _select_rows(rows, last_accepted[-1:]) | {"own": np.zeros(1, bool)}
