"""Grid index that turns a proximity join into an equi-join by comparing only rows that share a cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.functions.geo import METRES_PER_ARC_DEGREE, distance_m

# A row's extent on one axis: a single value or a ``(low, high)`` interval.
Extent = Column | tuple[Column, Column]
Position = tuple[str, str]

CELL_COLUMN = "_cell"
# Cells are wider than a row's extent, so most rows overlap a single cell on each axis.
CELLS_PER_RADIUS = 8
CELLS_PER_TOLERANCE = 4
# Added to every grid radius to absorb floating-point error. The exact join condition does not use this margin.
MARGIN_M = 0.01


def explode_to_cells(
    df: DataFrame, axes: Sequence[tuple[float, Extent]], mask_column: str
) -> DataFrame:
    """Explode each row into one row per cell it overlaps, given the cell size and the row's extent on each axis.

    ``CELL_COLUMN`` packs the low bits of the cell coordinates into one bigint, the key type Spark sorts and hashes
    fastest. Keys collide only for cells thousands of cells apart, so the exact join condition rejects those matches.

    ``mask_column`` is a bitmask with a bit set for each axis on which the row starts in an earlier cell. It is used
    to deduplicate pairs: two rows may share several cells, but their masks are disjoint in exactly one of them.
    """
    bits_per_axis = 62 // len(axes)
    bounds, interval_axes = {}, []
    for axis, (cell_size, extent) in enumerate(axes):
        if isinstance(extent, tuple):
            interval_axes.append(axis)
            bounds[f"_low{axis}"], bounds[f"_high{axis}"] = (
                F.floor(endpoint / cell_size) for endpoint in extent
            )
        else:
            bounds[f"_at{axis}"] = F.floor(extent / cell_size)
    exploded = df.withColumns(bounds)
    for axis in interval_axes:
        exploded = exploded.selectExpr(
            "*", f"explode(sequence(_low{axis}, _high{axis})) AS _at{axis}"
        )
    cell_key_sql = " | ".join(
        f"shiftleft(_at{axis} & {2**bits_per_axis - 1}L, {axis * bits_per_axis})"
        for axis in range(len(axes))
    )
    mask_sql = " | ".join(
        ["0", *(f"if(_at{axis} > _low{axis}, {2**axis}, 0)" for axis in interval_axes)]
    )
    return exploded.selectExpr(
        *df.columns, f"{cell_key_sql} AS {CELL_COLUMN}", f"{mask_sql} AS {mask_column}"
    )


def within_metres(
    first: Position, second: Position, radius_m: float | Column
) -> Column:
    """Check whether two positions are at most ``radius_m`` apart. A latitude prefilter rejects most non-matches."""
    latitudes_close = (
        F.expr(f"abs({first[0]} - {second[0]})")
        <= (radius_m + MARGIN_M) / METRES_PER_ARC_DEGREE
    )
    return latitudes_close & (distance_m(*first, *second) <= radius_m)
