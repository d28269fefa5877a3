"""Traffic aggregations over grid cells in the search area's local planar projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.config import Area, Search
from searoom.functions.clock import time_bucket, to_utc_date
from searoom.functions.geo import east_km, north_km, grid_cell_columns
from searoom.operators.cleaning import filter_moving_points, with_step_metrics
from searoom.operators.positions import POINT_COLUMNS
from searoom.operators.range_joins import Axis, overlap_join
from searoom.operators.sequencing import with_adjacent_points
from searoom.workspace import materialize

BUCKET_COLUMNS = ("bucket_t", "bucket_x", "bucket_y")
BUCKET_S = 60
BUCKET_KM = 0.125
# Sketches have 2 ** 14 registers: at most 16 kB, with a standard error below 1%.
SKETCH_PRECISION = 14


def space_time_cells(
    points: DataFrame,
    area: Area,
    bucket_s: int = BUCKET_S,
    bucket_km: float = BUCKET_KM,
) -> DataFrame:
    """Add each point's local planar coordinates, ``x_km`` and ``y_km``, and its ``BUCKET_COLUMNS``."""
    x_km, y_km = east_km(area), north_km(area)
    return points.withColumns(
        {
            "x_km": x_km,
            "y_km": y_km,
            "bucket_t": time_bucket("ts", bucket_s),
            "bucket_x": F.floor(x_km / bucket_km),
            "bucket_y": F.floor(y_km / bucket_km),
        }
    )


def neighbourhood_traffic(bucketed_points: DataFrame) -> DataFrame:
    """Count points and vessels in each occupied cell and in its 3x3x3 neighbourhood, including the cell itself.

    Points are pre-aggregated by cell and vessel. The counts are then joined to the occupied cells on a grid six
    times as coarse, which replicates each cell two or three times instead of 27.
    """
    point_counts = materialize(
        bucketed_points.groupBy(*BUCKET_COLUMNS, "mmsi").agg(
            F.count("*").alias("points")
        )
    )
    occupied_cells = point_counts.groupBy(*BUCKET_COLUMNS).agg(
        F.sum("points").alias("n_points"), F.count("*").alias("n_vessels")
    )
    neighbour_counts = point_counts.withColumnsRenamed(
        {bucket: f"near_{bucket}" for bucket in BUCKET_COLUMNS}
    )
    axes = [
        Axis(6, F.col(f"near_{bucket}"), (F.col(bucket) - 1, F.col(bucket) + 1))
        for bucket in BUCKET_COLUMNS
    ]
    is_adjacent = F.expr(
        " AND ".join(f"abs(near_{bucket} - {bucket}) <= 1" for bucket in BUCKET_COLUMNS)
    )
    return (
        overlap_join(neighbour_counts, occupied_cells, axes, is_adjacent)
        .groupBy(*occupied_cells.columns)
        .agg(
            F.sum("points").alias("near_points"),
            F.count_distinct("mmsi").alias("near_vessels"),
        )
    )


def encounter_hotspots(
    points: DataFrame, episodes: DataFrame, area: Area, cell_km: float = 1.0
) -> DataFrame:
    """Compute traffic counts, episode counts and episodes per 100 vessel-days for each cell."""
    cell_columns = grid_cell_columns(area, cell_km)
    traffic = (
        points.withColumns(cell_columns)
        .groupBy(*cell_columns, "mmsi", to_utc_date("ts"))
        .count()
        .groupBy(*cell_columns)
        .agg(
            F.sum("count").alias("n_points"),
            F.count_distinct("mmsi").alias("n_vessels"),
            F.count("*").alias("n_vessel_days"),
        )
    )
    episode_counts = (
        episodes.withColumns(cell_columns)
        .groupBy(*cell_columns)
        .agg(F.count("*").alias("n_episodes"))
    )
    return (
        traffic.join(episode_counts, list(cell_columns), "full")
        .fillna(0)
        .withColumn(
            "episodes_per_100_vessel_days",
            F.expr("try_divide(100 * n_episodes, n_vessel_days)"),
        )
    )


def _grid_crossings_sql(start: str, end: str) -> str:
    """Build SQL for the fractions along the path from ``start`` to ``end`` where it crosses an integer grid line."""
    first_line = f"floor(least({start}, {end})) + 1"
    last_line = f"floor(greatest({start}, {end}))"
    fractions = f"transform(sequence({first_line}, {last_line}), line -> (line - {start}) / ({end} - {start}))"
    return f"if({first_line} <= {last_line}, {fractions}, array())"


def search_coverage(
    positions: DataFrame, search: Search, cell_km: float = 10.0
) -> DataFrame:
    """Compute the distance sailed in each cell and the fraction of it where an encounter was detectable.

    A step is the straight line to a moving point from the previous point, regardless of the time gap. A passing
    vessel is only detected within the radius and time tolerance of a report, so only that portion at each end of a
    step counts as covered. Steps are split at cell boundaries, and each part is attributed to its own cell.
    """
    area, thresholds = search.area, search.thresholds
    sequenced_points = with_adjacent_points(positions, POINT_COLUMNS).withColumn(
        "start", F.col("prev")
    )
    steps = filter_moving_points(
        with_step_metrics(sequenced_points), search.cleaning
    ).withColumns(
        {
            "x0": east_km(area, "start.longitude") / cell_km,
            "y0": north_km(area, "start.latitude") / cell_km,
            "x1": east_km(area) / cell_km,
            "y1": north_km(area) / cell_km,
            "in_sight": F.least(
                F.lit(0.5),
                F.try_divide(F.lit(thresholds.radius_m / 1000), "step_km"),
                F.try_divide(F.lit(thresholds.tolerance_s), "dt_prev"),
            ),
        }
    )
    split_points_sql = f"sort_array(concat(array(0D, 1D), {_grid_crossings_sql('x0', 'x1')}, {_grid_crossings_sql('y0', 'y1')})) AS cuts"
    coverage_sql = "greatest(least(leaves, in_sight) - enters, 0) + greatest(leaves - greatest(enters, 1 - in_sight), 0)"
    return (
        steps.where("dt_prev IS NOT NULL")
        .selectExpr("*", split_points_sql)
        .selectExpr(
            "*",
            "inline(transform(cuts, (cut, at) -> struct(cut AS enters, get(cuts, at + 1) AS leaves)))",
        )
        .where("enters < leaves")
        .groupBy(
            *(
                F.expr(
                    f"floor({axis}0 + ({axis}1 - {axis}0) * (enters + leaves) / 2) AS cell_{axis}"
                )
                for axis in "xy"
            )
        )
        .agg(
            F.count("*").alias("n_steps"),
            F.avg("dt_prev").alias("mean_interval_s"),
            F.expr("sum(step_km * (leaves - enters)) AS sailed_km"),
            F.expr(f"sum(step_km * ({coverage_sql})) AS watched_km"),
        )
        .withColumn("watched_share", F.try_divide("watched_km", "sailed_km"))
    )


def build_vessel_sketches(
    positions: DataFrame, area: Area, cell_km: float = 10.0
) -> DataFrame:
    """Count reports and build a HyperLogLog sketch of the vessels for each cell and UTC day.

    Sketches are mergeable, so different runs can append rows for the same cell and day.
    """
    cell_columns = grid_cell_columns(area, cell_km)
    return (
        positions.withColumns(cell_columns)
        .groupBy(*cell_columns, to_utc_date("ts").alias("day"), "mmsi")
        .count()
        .groupBy(*cell_columns, "day")
        .agg(
            F.sum("count").alias("n_reports"),
            F.hll_sketch_agg("mmsi", SKETCH_PRECISION).alias("vessels"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into report counts and distinct vessel estimates by cell and day, by cell, by day and overall."""
    return (
        sketches.selectExpr(
            "concat(cell_x, ',', cell_y) AS cell",
            "string(day) AS report_day",
            "n_reports",
            "vessels",
        )
        .cube("cell", "report_day")
        .agg(
            F.expr("sum(n_reports) AS n_reports"),
            F.expr("hll_sketch_estimate(hll_union_agg(vessels)) AS n_vessels"),
        )
        .fillna("all", ["cell", "report_day"])
    )
