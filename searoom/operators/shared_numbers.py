"""Detect MMSIs used by several vessels at once, which makes their tracks jump between distant positions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.config import Cleaning
from searoom.functions.clock import DAY_S, time_bucket, to_utc_date
from searoom.functions.geo import KNOT_IN_METRES_PER_SECOND, cartesian_m
from searoom.kernels.strands import assign_strands
from searoom.operators.cleaning import STEP_COLUMNS
from searoom.operators.components import connected_components, with_component
from searoom.operators.joins import lookup_join, spread_out
from searoom.operators.positions import POSITION_KEY
from searoom.operators.ranking import with_row_number
from searoom.workspace import materialize

# A flip is an impossible jump over MIN_FLIP_KM. A shared-MMSI day has at least MIN_FLIPS, and one per five points.
MIN_FLIP_KM = 5
MIN_FLIPS = 10
MAX_POINTS_PER_FLIP = 5

_VESSEL_DAY_KEY = ("mmsi", "day")


def detect_shared_mmsi_days(diagnostics: DataFrame, rules: Cleaning) -> DataFrame:
    """Return the MMSIs and UTC days whose distinct points flip too often to come from a single vessel."""
    is_flip = f"step_km > {MIN_FLIP_KM} AND (dt_prev = 0 OR implied_sog > {rules.max_implied_knots})"
    return (
        diagnostics.withColumn("flip_km", F.expr(f"if({is_flip}, step_km, NULL)"))
        .groupBy("mmsi", to_utc_date("ts").alias("report_date"))
        .agg(
            F.count("*").alias("n_points"),
            F.count("flip_km").alias("n_flips"),
            F.max("flip_km").alias("max_flip_km"),
        )
        .where(
            f"n_flips >= {MIN_FLIPS} AND {MAX_POINTS_PER_FLIP} * n_flips >= n_points"
        )
    )


def _with_reachability_group(points: DataFrame, rules: Cleaning) -> DataFrame:
    """Add a ``group`` column such that no strand spans more than one group.

    Grid cells span the maximum time gap and the distance a vessel can travel in that time. A group is a connected
    component of adjacent occupied cells for one MMSI and day.
    """
    max_distance_m = (
        rules.max_implied_knots * KNOT_IN_METRES_PER_SECOND * rules.max_gap_s + 1
    )
    axes = {
        axis: F.floor(value / max_distance_m)
        for axis, value in zip("xyz", cartesian_m("latitude", "longitude"))
    }
    axes["t"] = F.floor(F.col("second") / max(rules.max_gap_s, 1))
    cell_id = F.xxhash64(*_VESSEL_DAY_KEY, *axes)
    gridded_points = materialize(points.withColumns(axes).withColumn("cell", cell_id))
    neighbour_cells = occupied_cells = materialize(
        gridded_points.select(*_VESSEL_DAY_KEY, *axes, "cell").distinct()
    )
    for axis in axes:
        neighbour_cells = neighbour_cells.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        )
    edges = neighbour_cells.select(
        F.col("cell").alias("beside"), cell_id.alias("cell")
    ).join(occupied_cells, "cell", "left_semi")
    grouped = with_component(
        gridded_points, connected_components(edges, "cell", "beside"), "cell"
    )
    return grouped.select(*points.columns, F.col("component").alias("group"))


def split_into_strands(diagnostics: DataFrame, rules: Cleaning) -> DataFrame:
    """Return the points of shared-MMSI days, each labelled with the number and size of its strand (sub-track).

    A point extends the nearest strand that could have reached it, or else starts a new one. Each assignment depends on
    earlier ones within range, so a day is partitioned into groups that are mutually unreachable in space or time.
    Each group is streamed through one task, which keeps only the open strands as state.
    """
    points = materialize(diagnostics.select(*POSITION_KEY, *STEP_COLUMNS))
    shared_days = detect_shared_mmsi_days(points, rules).selectExpr(
        "mmsi", "bigint(unix_date(report_date)) AS day"
    )
    points_with_day = points.select(
        "mmsi",
        time_bucket("ts", DAY_S).alias("day"),
        F.unix_seconds("ts").alias("second"),
        "latitude",
        "longitude",
    )
    group_keys = [*_VESSEL_DAY_KEY, "group"]
    sort_keys = ["second", "latitude", "longitude"]
    grouped = _with_reachability_group(
        lookup_join(points_with_day, shared_days, _VESSEL_DAY_KEY), rules
    )
    kernel = partial(assign_strands, rules.max_implied_knots, rules.max_gap_s)
    sorted_points = spread_out(grouped, *group_keys).sortWithinPartitions(
        *group_keys, *sort_keys
    )
    labelled_points = materialize(
        sorted_points.mapInArrow(kernel, f"{grouped.schema.toDDL()}, strand INT")
    )
    strands = labelled_points.groupBy(*group_keys, "strand").agg(
        F.min(F.struct(*sort_keys)).alias("opening"),
        F.count("*").alias("strand_points"),
    )
    return lookup_join(
        labelled_points,
        with_row_number(strands, ["opening"], "place", _VESSEL_DAY_KEY),
        [*group_keys, "strand"],
    ).selectExpr(
        "mmsi",
        "timestamp_seconds(second) AS ts",
        "latitude",
        "longitude",
        "int(place) AS strand_no",
        "strand_points",
    )
