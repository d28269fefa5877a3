"""Sort and deduplicate raw reports along each vessel's track in a single shuffle.

Tracks are partitioned into time blocks. A narrow hash aggregate first computes each block's row count and its first
and last timestamps. Points at those timestamps are copied to the adjacent blocks as seed rows, so a per-block window
sees the same neighbours as a window over the whole track. The row counts identify skewed blocks that are too large for
one task, whether from duplicate reports or from an MMSI shared by thousands of vessels. Only those blocks are
deduplicated up front and split into smaller ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searoom.functions.clock import MINUTE_S
from searoom.operators.joins import apply_bloom_filter, fits_broadcast, lookup_join
from searoom.operators.positions import POINT_COLUMNS, get_tiebreak_columns
from searoom.operators.ranking import first_per_group
from searoom.operators.timeline import (
    BLOCK_COLUMN,
    BLOCK_S,
    block_start_second,
    lag_struct,
)
from searoom.workspace import propagate_size_bound, materialize, get_metric

MAX_BLOCK_ROWS = 50_000
SKEWED_BLOCK_S = MINUTE_S


def _report_order(positions: DataFrame) -> list[Column | str]:
    return [
        *POINT_COLUMNS,
        *(F.asc_nulls_last(column) for column in get_tiebreak_columns(positions)),
    ]


def compute_block_extents(blocked: DataFrame, track_keys: Sequence[str]) -> DataFrame:
    """Compute each block's row count (``size``) and its ``first`` and ``last`` timestamps."""
    return blocked.groupBy(BLOCK_COLUMN, *track_keys).agg(
        *map(F.expr, ("count(*) AS size", "min(ts) AS first", "max(ts) AS last"))
    )


def _assign_blocks(
    positions: DataFrame, track_keys: Sequence[str], dedup_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return positions in blocks small enough for one task to sort, plus each block's extent and adjacent blocks."""
    blocked = positions.withColumn(BLOCK_COLUMN, block_start_second("ts", BLOCK_S))
    is_skewed = f"size > {MAX_BLOCK_ROWS}"
    across_blocks = Window.partitionBy(*track_keys).orderBy(BLOCK_COLUMN)
    adjacent_blocks = {
        "before": F.lag(BLOCK_COLUMN).over(across_blocks),
        "after": F.lead(BLOCK_COLUMN).over(across_blocks),
    }
    extents = materialize(
        compute_block_extents(blocked, track_keys).withColumns(adjacent_blocks),
        crowded=f"count_if({is_skewed})",
    )
    if not get_metric(extents, "crowded"):
        return blocked, extents

    block_keys = [*track_keys, BLOCK_COLUMN]
    skewed_blocks = materialize(extents.where(is_skewed).select(*block_keys))
    skewed_rows, non_skewed_rows = (
        lookup_join(blocked, skewed_blocks, block_keys, how=how)
        for how in ("left_semi", "left_anti")
    )
    deduplicated = first_per_group(
        skewed_rows, [*track_keys, *dedup_keys], _report_order(positions)
    )
    deduplicated = materialize(
        deduplicated.withColumn(BLOCK_COLUMN, block_start_second("ts", SKEWED_BLOCK_S))
    )
    extents = (
        extents.where(f"NOT {is_skewed}")
        .drop(*adjacent_blocks)
        .union(compute_block_extents(deduplicated, track_keys))
    )
    return non_skewed_rows.unionByName(deduplicated), materialize(
        extents.withColumns(adjacent_blocks)
    )


def _get_boundary_points(
    blocked: DataFrame, extents: DataFrame, track_keys: Sequence[str]
) -> DataFrame:
    """Return seed rows: each block's earliest points for the previous block, and its latest points for the next."""
    boundaries = extents.selectExpr(
        *track_keys, f"stack(2, first, before, last, after) AS (ts, {BLOCK_COLUMN})"
    )
    boundaries = propagate_size_bound(
        boundaries.where(F.isnotnull(BLOCK_COLUMN)), extents, 2
    )
    points = blocked.select(*track_keys, *POINT_COLUMNS)
    join_keys = [*track_keys, "ts"]
    if not fits_broadcast(boundaries):
        points = materialize(apply_bloom_filter(points, boundaries, join_keys))
    return lookup_join(points, boundaries, join_keys).withColumn(
        "_is_seed", F.lit(True)
    )


def with_adjacent_points(
    positions: DataFrame, dedup_keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate reports by vessel and ``dedup_keys``, and add the adjacent points as structs ``prev`` and ``next``.

    ``dedup_keys`` is ``POINT_COLUMNS`` to keep every distinct position, or ``("ts",)`` to keep one per second. Among
    duplicates, the first by latitude, longitude and ``TIEBREAK_ORDER`` is kept. Beyond the ends of a track,
    the fields of ``prev`` and ``next`` are null. ``positions`` is scanned once in full and twice for its keys only.

    The result stays partitioned and sorted by vessel and ``BLOCK_COLUMN``, so downstream windows need no shuffle.
    """
    track_keys = [*by, "mmsi"]
    blocked, extents = _assign_blocks(positions, track_keys, dedup_keys)
    block_window = Window.partitionBy(*track_keys, BLOCK_COLUMN).orderBy(
        *_report_order(positions)
    )
    is_duplicate = " AND ".join(
        f"{column} <=> _before.{column}" for column in dedup_keys
    )
    # When deduplicating on all point columns, the preceding row is already the previous point, which saves a window.
    previous_point = (
        F.col("_before")
        if tuple(dedup_keys) == POINT_COLUMNS
        else lag_struct(POINT_COLUMNS, 1, block_window)
    )
    return (
        blocked.unionByName(
            _get_boundary_points(blocked, extents, track_keys), allowMissingColumns=True
        )
        .withColumn("_before", lag_struct(dedup_keys, 1, block_window))
        .where(f"NOT ({is_duplicate})")
        .withColumns(
            {
                "prev": previous_point,
                "next": lag_struct(POINT_COLUMNS, -1, block_window),
            }
        )
        .where("_is_seed IS NULL")
        .selectExpr(*positions.columns, "prev", "next", BLOCK_COLUMN)
    )
