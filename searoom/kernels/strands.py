"""Assign the points of a shared MMSI to strands (per-vessel tracks) in a single streaming pass."""

from __future__ import annotations

import math
from collections import OrderedDict
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa

from searoom.kernels.batches import to_numpy_columns
from searoom.kernels.sphere import EARTH_RADIUS_KM, KM_PER_NAUTICAL_MILE

# Search radius of the finest grid, and the ratio between the radii of successive grids.
_MIN_GRID_RADIUS_KM = 0.25
_GRID_GROWTH_FACTOR = 4

# Earth-centred Cartesian coordinates (x, y, z) in kilometres.
Position = list[float]


class _GridIndex:
    """Spatial index for finding strands whose latest point may be within ``radius_km`` of a position."""

    def __init__(self, radius_km: float) -> None:
        self.radius_km = radius_km
        self._members: dict[tuple, set[int]] = {}
        self._cells: dict[int, tuple] = {}

    def add(self, strand_id: int, position: Position) -> None:
        cell = self._cells[strand_id] = tuple(
            coord // (2 * self.radius_km) for coord in position
        )
        self._members.setdefault(cell, set()).add(strand_id)

    def discard(self, strand_id: int) -> None:
        if cell := self._cells.pop(strand_id, None):
            self._members[cell].remove(strand_id)
            if not self._members[cell]:
                del self._members[cell]

    def near(self, position: Position) -> Iterator[int]:
        min_cell = [
            (coord - self.radius_km) // (2 * self.radius_km) for coord in position
        ]
        for cell in product(*((index, index + 1) for index in min_cell)):
            yield from self._members.get(cell, ())


class _ActiveStrandIndex:
    """Multi-resolution grid index of the latest point of each active strand.

    A strand is added to a coarser grid only once it has been idle long enough to have moved beyond the previous
    grid's radius. This keeps the number of candidates per point small, regardless of the number of vessels.
    """

    def __init__(self, max_knots: float, max_gap_s: int) -> None:
        self._km_per_s = max_knots * KM_PER_NAUTICAL_MILE / 3600
        self._grids = [_GridIndex(_MIN_GRID_RADIUS_KM)]
        self._ages = [1]
        while self._grids[-1].radius_km < self._km_per_s * max_gap_s:
            self._ages.append(max(1, int(self._grids[-1].radius_km / self._km_per_s)))
            self._grids.append(
                _GridIndex(_GRID_GROWTH_FACTOR * self._grids[-1].radius_km)
            )
        self._ages.append(max_gap_s + 1)
        # One FIFO queue per grid for strands awaiting insertion, plus a final queue for strands awaiting expiry.
        self._queues: list[OrderedDict[int, None]] = [OrderedDict() for _ in self._ages]
        self._latest: dict[int, tuple[int, Position]] = {}
        self._opened = 0

    def _forget(self, strand_id: int) -> None:
        del self._latest[strand_id]
        for queue in self._queues:
            queue.pop(strand_id, None)
        for grid in self._grids:
            grid.discard(strand_id)

    def _age(self, time_s: int) -> None:
        for level, (queue, min_age_s) in enumerate(zip(self._queues, self._ages)):
            while (
                queue
                and time_s - self._latest[strand_id := next(iter(queue))][0]
                >= min_age_s
            ):
                if level == len(self._grids):
                    self._forget(strand_id)
                else:
                    self._queues[level + 1][strand_id] = queue.pop(strand_id)
                    self._grids[level].add(strand_id, self._latest[strand_id][1])

    def _nearest(self, time_s: int, position: Position) -> int:
        """Return the nearest reachable strand, or 0 if none. Ties at millimetre precision go to the lowest ID."""
        best = (math.inf, 0)
        for grid in self._grids:
            for strand_id in grid.near(position):
                last_time_s, last_position = self._latest[strand_id]
                distance_km = (
                    2
                    * EARTH_RADIUS_KM
                    * math.asin(
                        min(
                            math.dist(position, last_position) / (2 * EARTH_RADIUS_KM),
                            1,
                        )
                    )
                )
                if distance_km <= self._km_per_s * (time_s - last_time_s):
                    best = min(best, (int(distance_km * 1e6 + 0.5), strand_id))
            if best[0] + 1 < grid.radius_km * 1e6:
                break
        return best[1]

    def assign(self, time_s: int, position: Position) -> int:
        """Assign a point to the nearest reachable strand, or start a new one, and return the strand ID."""
        self._age(time_s)
        if strand_id := self._nearest(time_s, position):
            self._forget(strand_id)
        else:
            strand_id = self._opened = self._opened + 1
        self._latest[strand_id], self._queues[0][strand_id] = (time_s, position), None
        return strand_id


def assign_strands(
    max_knots: float, max_gap_s: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``strand`` column, numbered from 1 within each ``group``. Input must be sorted by group and time."""
    current_key, strand_index = None, None
    for batch in batches:
        columns = to_numpy_columns(batch)
        lat = np.radians(columns["latitude"])
        lon = np.radians(columns["longitude"])
        positions = (
            EARTH_RADIUS_KM
            * np.c_[np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )
        group_keys = zip(*(columns[name].tolist() for name in ("mmsi", "day", "group")))
        strand_ids = []
        for group_key, time_s, position in zip(
            group_keys, columns["second"].tolist(), positions.tolist()
        ):
            if group_key != current_key:
                current_key = group_key
                strand_index = _ActiveStrandIndex(max_knots, max_gap_s)
            strand_ids.append(strand_index.assign(time_s, position))
        yield batch.append_column("strand", pa.array(strand_ids, pa.int32()))
