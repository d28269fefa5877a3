"""Spatiotemporal self-join used by every search to pair nearby rows from different vessels.

Each row gets a bounding box extending half the radius and half the tolerance in each direction, and is replicated to
the grid cells the box overlaps (fewer than two on average). Rows are counted per cell before shuffling any wide rows:

* A cell with a single vessel cannot produce a pair. Its rows are pruned map-side by broadcasting the remaining cells
  or, if there are too many, a Bloom filter of them. In open water this removes nearly all rows.
* A skewed cell is hashed into slices, and each pair of slices forms a separate tile. This limits each join key to
  about two slices of rows, even in a busy harbour.

Both sides of the join are the same DataFrame, so Spark shuffles it once and reuses the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.functions.clock import seconds_between
from searoom.functions.geo import cartesian_m, distance_m
from searoom.operators import joins
from searoom.operators.grid import (
    CELL_COLUMN,
    CELLS_PER_RADIUS,
    CELLS_PER_TOLERANCE,
    MARGIN_M,
    Extent,
    explode_to_cells,
    within_metres,
)
from searoom.workspace import materialize, get_metric

SIDES = ("a", "b")
VESSEL_PAIR_KEY = ("mmsi_a", "mmsi_b")
PAIR_POSITION_COLUMNS = (("lat_a", "lon_a"), ("lat_b", "lon_b"))

_SHORT_NAMES = {"latitude": "lat", "longitude": "lon", "vessel_name": "name"}


def _side_column_name(column: str, side: str) -> str:
    return f"{_SHORT_NAMES.get(column, column)}_{side}"


def with_side_suffix(df: DataFrame, side: str) -> DataFrame:
    """Rename all columns for one side of a pair, e.g. ``mmsi_a``, ``ts_a``, ``lat_a``."""
    return df.toDF(*(_side_column_name(column, side) for column in df.columns))


def unpivot_pairs(pairs: DataFrame, *base_names: str) -> DataFrame:
    """Unpivot each pair into one row per vessel, adding ``side``, ``mmsi`` and that side's ``base_names`` columns."""
    side_structs = (
        f"struct('{side}' AS side, {', '.join(f'{name}_{side} AS {name}' for name in ('mmsi', *base_names))})"
        for side in SIDES
    )
    return pairs.selectExpr("*", f"inline(array({', '.join(side_structs)}))")


def _replicate_to_tiles(cell_rows: DataFrame, hash_columns: Sequence[str]) -> DataFrame:
    """Hash each row into one of its cell's slices and replicate it to every tile that includes that slice.

    ``_half`` is -1 or 1 for the two slices of a tile, and 0 when a slice is paired with itself.
    """
    # Derive the slice only from row values so a retried task assigns its rows to the same slices.
    return (
        cell_rows.withColumn("_slice", F.pmod(F.hash(*hash_columns), "_slices"))
        .selectExpr("*", "explode(sequence(0L, _slices - 1)) AS _other")
        .selectExpr(
            "*", "least(_slice, _other) * _slices + greatest(_slice, _other) AS _tile"
        )
        .withColumn("_half", F.expr("int(sign(_slice - _other))"))
        .drop("_slice", "_other")
    )


def pair_join(
    df: DataFrame,
    axes: Sequence[tuple[float, Extent]],
    condition: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Self-join ``df`` on ``by`` and ``condition``, returning each pair with ``mmsi_a < mmsi_b`` exactly once.

    Each axis is a ``(cell_size, extent)`` tuple. ``condition`` must imply that the two rows overlap on every axis.
    """
    join_keys = [*by, CELL_COLUMN]
    cell_rows = explode_to_cells(materialize(df), axes, "_continued")
    shared_cells = materialize(
        cell_rows.groupBy(*join_keys)
        .agg(
            F.expr(
                f"if(min(mmsi) < max(mmsi), ceil(count(*) / {joins.PAIRING_SLICE_ROWS}), 0) AS _slices"
            )
        )
        .where("_slices > 0"),
        crowded="count_if(_slices > 1)",
    )
    if joins.fits_broadcast(shared_cells):
        cell_rows = cell_rows.join(F.broadcast(shared_cells), join_keys)
    else:
        cell_rows = joins.apply_bloom_filter(cell_rows, shared_cells, join_keys)
        if get_metric(shared_cells, "crowded"):
            cell_rows = joins.lookup_join(
                cell_rows, shared_cells.where("_slices > 1"), join_keys, how="left"
            ).fillna(1, ["_slices"])

    dedup_condition = "mmsi_a < mmsi_b AND _continued_a & _continued_b = 0"
    if get_metric(shared_cells, "crowded"):
        join_keys.append("_tile")
        cell_rows = joins.spread_out(
            _replicate_to_tiles(cell_rows, df.columns), *join_keys
        )
        dedup_condition += " AND _half_a + _half_b = 0"
    left, right = (with_side_suffix(cell_rows, side) for side in SIDES)
    keys_match = " AND ".join(f"{key}_a = {key}_b" for key in join_keys)
    pairs = left.join(
        right.hint("merge"), F.expr(f"{keys_match} AND {dedup_condition}") & condition
    )
    suffixed_columns = (
        _side_column_name(column, side)
        for side in SIDES
        for column in df.columns
        if column not in by
    )
    return pairs.selectExpr(*(f"{key}_a AS {key}" for key in by), *suffixed_columns)


def spatial_pair_axes(radius_m: float) -> list[tuple[float, Extent]]:
    """Build grid axes on which two rows overlap whenever they are at most ``radius_m`` apart, anywhere on Earth."""
    padded_radius_m = radius_m + MARGIN_M
    centres = cartesian_m("latitude", "longitude")
    return [
        (
            CELLS_PER_RADIUS * padded_radius_m,
            (centre - padded_radius_m / 2, centre + padded_radius_m / 2),
        )
        for centre in centres
    ]


def find_nearby_pairs(
    points: DataFrame, radius_m: float, tolerance_s: int, by: Sequence[str] = ()
) -> DataFrame:
    """Find pairs of points at most ``radius_m`` and ``tolerance_s`` apart, with their separation and time gap."""
    epoch_s = F.unix_seconds("ts")
    gap_s = F.abs(seconds_between("ts_a", "ts_b"))
    time_axis = (
        max(CELLS_PER_TOLERANCE * tolerance_s, 1),
        (epoch_s - tolerance_s / 2, epoch_s + tolerance_s / 2),
    )
    is_nearby = (gap_s <= tolerance_s) & within_metres(*PAIR_POSITION_COLUMNS, radius_m)
    return pair_join(
        points, [time_axis, *spatial_pair_axes(radius_m)], is_nearby, by
    ).withColumns(
        {
            "time_gap_seconds": gap_s,
            "separation_m": distance_m("lat_a", "lon_a", "lat_b", "lon_b"),
        }
    )
