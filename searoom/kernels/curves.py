"""Track smoothing and simplification, vectorised across chunks."""

from __future__ import annotations

import numpy as np

from searoom.kernels.batches import ColumnArrays, next_flagged_index, last_flagged_index
from searoom.kernels.sphere import distance_km, wrap_degrees

_FIX_COLUMNS = ("mmsi", "second", "segment_second")


def _offsets_from_start(rows: ColumnArrays, start: np.ndarray) -> np.ndarray:
    """Return offsets in degrees north and east of each chunk's first point, unwrapped across the antimeridian."""
    latitude = rows["latitude"]
    longitude = rows["longitude"]
    wraps = np.cumsum(np.floor((np.diff(longitude, prepend=longitude[0]) + 180) / 360))
    return np.stack(
        [
            latitude - latitude[start],
            longitude - longitude[start] - 360 * (wraps - wraps[start]),
        ],
        axis=1,
    )


def _solve_block_tridiagonal(
    diagonal: np.ndarray, upper: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a symmetric block-tridiagonal system by cyclic reduction. ``upper[i]`` couples unknowns i and i + 1."""
    size = len(diagonal)
    if size == 1:
        return np.linalg.solve(diagonal, rhs)
    if size % 2:
        padded = zip(
            (diagonal, upper, rhs), (np.eye(2), np.zeros((2, 2)), np.zeros((2, 2)))
        )
        return _solve_block_tridiagonal(
            *(np.concatenate([blocks, [padding]]) for blocks, padding in padded)
        )[:size]

    inverse = np.linalg.inv(diagonal[1::2])
    left_coeff = inverse @ upper[::2].mT
    right_coeff = inverse @ upper[1::2]
    odd_rhs = inverse @ rhs[1::2]
    even = _solve_block_tridiagonal(
        diagonal[::2]
        - upper[::2] @ left_coeff
        - np.roll(upper[1::2].mT @ right_coeff, 1, axis=0),
        -upper[::2] @ right_coeff,
        rhs[::2] - upper[::2] @ odd_rhs - np.roll(upper[1::2].mT @ odd_rhs, 1, axis=0),
    )
    odd = odd_rhs - left_coeff @ even - right_coeff @ np.roll(even, -1, axis=0)
    return np.stack([even, odd], axis=1).reshape(rhs.shape)


def smooth(stiffness: float, rows: ColumnArrays, opens: np.ndarray) -> ColumnArrays:
    """Fit a cubic smoothing spline to each chunk and evaluate it at the points flagged ``own``.

    The unknowns are the spline's value and slope at each point. The bending energy of each cubic segment
    couples only its two endpoints, so the system is block-tridiagonal.
    """
    start = last_flagged_index(opens)
    is_end = np.roll(opens, -1)
    inv_dt = np.where(is_end, 0.0, 1 / np.maximum(np.diff(rows["second"], append=0), 1))

    def build_penalty_blocks(a: int, b: int, c: int, d: int) -> np.ndarray:
        return stiffness * np.stack(
            [a * inv_dt**3, b * inv_dt**2, c * inv_dt**2, d * inv_dt], axis=1
        ).reshape(-1, 2, 2)

    diagonal = build_penalty_blocks(12, 6, 6, 4) + np.roll(
        build_penalty_blocks(12, -6, -6, 4), 1, axis=0
    )
    diagonal[:, 0, 0] += 1
    diagonal[opens & is_end, 1, 1] = 1
    rhs = np.zeros_like(diagonal)
    rhs[:, 0] = _offsets_from_start(rows, start)
    north, east = _solve_block_tridiagonal(
        diagonal, build_penalty_blocks(-12, 6, -6, 2), rhs
    )[:, 0].T

    too_short = next_flagged_index(is_end) - start < 2
    smoothed = {
        **{name: rows[name] for name in _FIX_COLUMNS},
        "latitude": np.where(
            too_short, rows["latitude"], rows["latitude"][start] + north
        ),
        "longitude": np.where(
            too_short, rows["longitude"], wrap_degrees(rows["longitude"][start] + east)
        ),
    }
    return {name: values[rows["own"]] for name, values in smoothed.items()}


def simplify(tolerance_m: float, rows: ColumnArrays, opens: np.ndarray) -> ColumnArrays:
    """Simplify each chunk with Douglas-Peucker until no point's time-interpolation error exceeds ``tolerance_m``."""
    second = rows["second"]
    latitude = rows["latitude"]
    longitude = rows["longitude"]
    keep_mask = opens | np.roll(opens, -1)
    point_idx = np.flatnonzero(~keep_mask)
    left = last_flagged_index(keep_mask)[point_idx]
    right = next_flagged_index(keep_mask)[point_idx]
    while len(point_idx):
        fraction = (second[point_idx] - second[left]) / (second[right] - second[left])
        error_m = 1000 * distance_km(
            latitude[point_idx],
            longitude[point_idx],
            latitude[left] + (latitude[right] - latitude[left]) * fraction,
            longitude[left]
            + wrap_degrees(longitude[right] - longitude[left]) * fraction,
        )
        is_span_start = np.diff(left, prepend=-1) != 0
        span = np.cumsum(is_span_start) - 1
        span_starts = np.flatnonzero(is_span_start)
        max_error_m = np.maximum.reduceat(error_m, span_starts)[span]
        split_idx = np.minimum.reduceat(
            np.where(error_m == max_error_m, point_idx, len(keep_mask)), span_starts
        )[span]
        keep_mask[split_idx[max_error_m > tolerance_m]] = True
        left = np.where(point_idx > split_idx, split_idx, left)
        right = np.where(point_idx < split_idx, split_idx, right)
        is_pending = (max_error_m > tolerance_m) & (point_idx != split_idx)
        point_idx = point_idx[is_pending]
        left = left[is_pending]
        right = right[is_pending]
    return {
        name: rows[name][keep_mask & rows["own"]]
        for name in (*_FIX_COLUMNS, "latitude", "longitude")
    }
