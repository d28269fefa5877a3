"""Spatial and temporal range joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import Period
from searoom.functions.geo import cartesian_m
from searoom.operators.grid import (
    CELL_COLUMN,
    MARGIN_M,
    Extent,
    Position,
    explode_to_cells,
)
from searoom.operators.joins import probe_join, spread_join
from searoom.workspace import propagate_size_bound

Join = Callable[[DataFrame, DataFrame, Sequence[str], Column], DataFrame]

TRACK_CELL_S = 1200


@dataclass(frozen=True)
class Axis:
    """A grid dimension on which each side of the join is a point or a ``(low, high)`` interval."""

    cell_size: float
    left: Extent
    right: Extent


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    axes: Sequence[Axis],
    condition: Column,
    on: Sequence[str] = (),
    join: Join = spread_join,
) -> DataFrame:
    """Join rows that match on the ``on`` keys and satisfy ``condition``, returning each pair exactly once.

    ``condition`` must imply that the two rows overlap on every axis; only rows that share a grid cell are compared.
    """
    left = explode_to_cells(
        left, [(axis.cell_size, axis.left) for axis in axes], "_left_continued"
    )
    right = explode_to_cells(
        right, [(axis.cell_size, axis.right) for axis in axes], "_right_continued"
    )
    if any(
        isinstance(axis.left, tuple) and isinstance(axis.right, tuple) for axis in axes
    ):
        condition = F.expr("_left_continued & _right_continued = 0") & condition
    return join(left, right, [*on, CELL_COLUMN], condition).drop(
        CELL_COLUMN, "_left_continued", "_right_continued"
    )


def spatial_join_axes(
    left: Position, right: Position, radius_m: float | Column, cell_m: float
) -> list[Axis]:
    """Build axes on which two positions overlap whenever they are at most ``radius_m`` apart, anywhere on Earth.

    The radius is evaluated on the right side and may vary per row.
    """
    padded_radius_m = radius_m + MARGIN_M
    return [
        Axis(cell_m, point, (centre - padded_radius_m, centre + padded_radius_m))
        for point, centre in zip(cartesian_m(*left), cartesian_m(*right))
    ]


def join_points_in_periods(
    points: DataFrame,
    periods: DataFrame,
    start_s: Column,
    end_s: Column,
    on: Sequence[str] = ("mmsi",),
    join: Join = probe_join,
) -> DataFrame:
    """Join each period to its vessel's points with ``ts`` between ``start_s`` and ``end_s``, inclusive.

    ``points`` must have at most one row per vessel and second.
    """
    point_s = F.unix_seconds("ts")
    axis = Axis(TRACK_CELL_S, point_s, (start_s, end_s))
    periods = periods.where(start_s <= end_s)
    return overlap_join(
        points, periods, [axis], point_s.between(start_s, end_s), on, join
    )


def join_points_around_events(
    points: DataFrame,
    events: DataFrame,
    ts_column: str,
    window_s: int | Column,
    on: Sequence[str] = ("mmsi",),
    within: Period | None = None,
) -> DataFrame:
    """Join each event to its vessel's points within ``window_s`` of ``ts_column`` and add ``offset_seconds``.

    For data-driven windows, set ``within`` to a period containing all points. Windows are clamped to it, so an
    arbitrarily large window costs no more than one that covers the period.
    """
    event_s = F.unix_seconds(ts_column)
    start_s = event_s - window_s
    end_s = event_s + window_s
    if within is not None:
        start_s = F.greatest(start_s, F.unix_seconds(F.lit(within.start)))
        end_s = F.least(end_s, F.unix_seconds(F.lit(within.end)))

    def join(
        df: DataFrame, probes: DataFrame, join_keys: Sequence[str], condition: Column
    ) -> DataFrame:
        if isinstance(window_s, int):
            probes = propagate_size_bound(
                probes, events, 2 * (2 * window_s // TRACK_CELL_S + 2)
            )
        return probe_join(df, probes, join_keys, condition)

    joined = join_points_in_periods(
        points, events.where(F.isnotnull(ts_column)), start_s, end_s, on, join
    )
    return joined.withColumn("offset_seconds", F.unix_seconds("ts") - event_s)
