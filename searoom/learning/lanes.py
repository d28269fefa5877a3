"""Learn the network of shipping lanes from tracks.

Waypoints are evenly spaced over high-traffic grid cells, busiest first, and each of those cells is assigned to its
nearest waypoint. A directed lane connects two waypoints if enough distinct vessels moved directly from the cells of
one into the cells of the other. A junction is a waypoint with lanes to three or more others.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import Area
from searoom.functions.clock import seconds_between
from searoom.functions.geo import (
    distance_km,
    distance_km_from,
    speed_in_knots,
    grid_cell_columns,
)
from searoom.operators.joins import lookup_join
from searoom.operators.positions import in_area
from searoom.operators.ranking import with_row_number
from searoom.workspace import materialize, get_metric, rename_materialized

CELL_KM = 1.0
SPACING_CELLS = 4
# Slower vessels are fishing, manoeuvring or drifting rather than following a lane.
MIN_TRANSIT_KNOTS = 6.0
MIN_JUNCTION_LANES = 3


class LaneNetwork(NamedTuple):
    """Waypoints, and the directed lanes between them."""

    waypoints: DataFrame
    lanes: DataFrame

    def as_one_table(self) -> DataFrame:
        """Denormalize the network to one row per directed lane, with its length and both waypoints' attributes."""
        table = self.lanes
        attribute_columns = [
            column for column in self.waypoints.columns if column != "waypoint"
        ]
        for prefix in ("from", "to"):
            endpoints = self.waypoints.toDF(
                *(f"{prefix}_{name}" for name in self.waypoints.columns)
            )
            table = table.join(endpoints, f"{prefix}_waypoint")
        length_km = distance_km(
            "from_latitude", "from_longitude", "to_latitude", "to_longitude"
        ).alias("length_km")
        endpoint_columns = (
            f"{prefix}_{name}"
            for prefix in ("from", "to")
            for name in attribute_columns
        )
        return table.select(*self.lanes.columns, length_km, *endpoint_columns)


def _grid_cell(area: Area, prefix: str = "") -> Column:
    cell_columns = grid_cell_columns(
        area, CELL_KM, f"{prefix}latitude", f"{prefix}longitude"
    )
    return F.struct(
        cell_columns["cell_x"].alias("x"), cell_columns["cell_y"].alias("y")
    )


def _assign_cell_centres(cells: DataFrame) -> DataFrame:
    """Map each ``cell`` to its nearest ``centre``. Centres are over ``SPACING_CELLS`` apart and cover all cells within that radius.

    Centres form a maximal independent set (Luby, 1986): in each iteration, a cell becomes a centre if it outranks all
    uncovered neighbours. Cells are ranked by the order of magnitude of their traffic, with a hash as tie-breaker, so
    that a lane is not processed sequentially from one end.
    """
    offsets = f"sequence(-{SPACING_CELLS}, {SPACING_CELLS})"
    candidate_pairs = (
        cells.selectExpr(
            "cell AS other",
            "struct(floor(log2(n_vessels)), xxhash64(cell), cell) AS rank",
        )
        .selectExpr("*", f"explode({offsets}) AS dx")
        .selectExpr("*", f"explode({offsets}) AS dy")
        .selectExpr(
            "other",
            "rank",
            "struct(other.x + dx AS x, other.y + dy AS y) AS cell",
            "hypot(dx, dy) AS apart",
        )
        .where(f"apart <= {SPACING_CELLS}")
    )
    neighbours = uncovered = materialize(
        candidate_pairs.join(cells, "cell", "left_semi")
    )
    centres = []
    while not centres or get_metric(uncovered, "rows"):
        top_ranked = uncovered.groupBy("cell").agg(F.max("rank")["cell"].alias("other"))
        centres.append(materialize(top_ranked.where("cell = other").select("other")))
        covered = neighbours.join(centres[-1], "other", "left_semi").select("cell")
        uncovered = uncovered.join(covered, "cell", "left_anti").join(
            covered.toDF("other"), "other", "left_anti"
        )
        uncovered = materialize(uncovered)
    nearby_centres = neighbours.join(
        reduce(DataFrame.union, centres), "other", "left_semi"
    )
    return nearby_centres.groupBy("cell").agg(
        F.min(F.struct("apart", "other"))["other"].alias("centre")
    )


def learn_lanes(
    fixes: DataFrame, episodes: DataFrame, area: Area, min_vessels: int = 2
) -> LaneNetwork:
    """Build the lane network in ``area``. Each fix must have the previous fix of its segment as ``prev``.

    Waypoints include their position, traffic, lane count and episode count. Lanes include their traffic statistics.
    """
    transits = materialize(
        fixes.withColumn(
            "knots",
            speed_in_knots(distance_km_from("prev"), seconds_between("prev.ts", "ts")),
        )
        .where(in_area(area) & (F.col("knots") >= MIN_TRANSIT_KNOTS))
        .groupBy(
            "mmsi",
            _grid_cell(area, "prev.").alias("last_cell"),
            _grid_cell(area).alias("cell"),
        )
        .agg(
            F.count("*").alias("n"),
            *(F.avg(name).alias(name) for name in ("knots", "latitude", "longitude")),
        )
    )
    traffic = transits.groupBy("cell").agg(F.count_distinct("mmsi").alias("n_vessels"))
    cell_assignments = materialize(
        _assign_cell_centres(
            materialize(traffic.where(F.col("n_vessels") >= min_vessels))
        )
    )
    waypoint_ids = with_row_number(
        cell_assignments.select("centre").distinct(), ["centre"], "waypoint"
    )
    cell_assignments = materialize(
        cell_assignments.join(waypoint_ids, "centre").select("cell", "waypoint")
    )

    waypoint_transits = lookup_join(transits, cell_assignments, ["cell"])
    lanes = materialize(
        lookup_join(
            waypoint_transits,
            rename_materialized(cell_assignments, "last_cell", "from_waypoint"),
            ["last_cell"],
        )
        .where("from_waypoint != waypoint")
        .groupBy("from_waypoint", F.col("waypoint").alias("to_waypoint"))
        .agg(
            F.count_distinct("mmsi").alias("n_vessels"),
            F.sum("n").alias("n_passages"),
            F.expr("sum(n * knots) / sum(n)").alias("mean_knots"),
        )
        .where(F.col("n_vessels") >= min_vessels)
    )
    degrees = (
        lanes.selectExpr(
            "stack(2, from_waypoint, to_waypoint, to_waypoint, from_waypoint) AS (waypoint, other)"
        )
        .groupBy("waypoint")
        .agg(F.count_distinct("other").alias("n_lanes"))
    )
    episode_counts = materialize(
        episodes.groupBy(_grid_cell(area).alias("cell")).count()
    )
    mean_position = [F.avg(name).alias(name) for name in ("latitude", "longitude")]
    waypoints = (
        waypoint_transits.groupBy("waypoint", "mmsi")
        .agg(*mean_position)
        .groupBy("waypoint")
        .agg(*mean_position, F.count("*").alias("n_vessels"))
        .join(degrees, "waypoint")
        .join(
            episode_counts.join(cell_assignments, "cell")
            .groupBy("waypoint")
            .agg(F.sum("count").alias("n_episodes")),
            "waypoint",
            "left",
        )
        .fillna(0, ["n_episodes"])
        .withColumn("is_junction", F.col("n_lanes") >= MIN_JUNCTION_LANES)
    )
    return LaneNetwork(materialize(waypoints), lanes)
