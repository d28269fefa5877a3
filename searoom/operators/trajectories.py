"""Trajectories of both vessels around an encounter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.functions.text import name_or_unknown
from searoom.operators.pairing import unpivot_pairs
from searoom.operators.range_joins import join_points_around_events
from searoom.workspace import propagate_size_bound

TRAJECTORY_COLUMNS = (
    "mmsi",
    "vessel_name",
    "ts",
    "latitude",
    "longitude",
    "sog",
    "cog",
)


def candidate_trajectories(
    candidates: DataFrame, points: DataFrame, window_s: int
) -> DataFrame:
    """Return both vessels' points within ``window_s`` of each candidate's event time."""
    vessels = propagate_size_bound(
        unpivot_pairs(candidates).select(
            "candidate_id", "side", "mmsi", "event_timestamp"
        ),
        candidates,
        4,
    )
    event_points = join_points_around_events(
        points.select(*TRAJECTORY_COLUMNS), vessels, "event_timestamp", window_s
    )
    return event_points.select(
        "candidate_id", "side", *TRAJECTORY_COLUMNS, "offset_seconds"
    )


def track_label() -> Column:
    """Build a track's chart label from the MMSI and the vessel name reported with the point."""
    return F.concat_ws(
        " - ", F.col("mmsi").cast("string"), name_or_unknown("vessel_name")
    )


def track_endpoints(trajectories: DataFrame) -> DataFrame:
    """Return the first and last position for each candidate and track label."""
    return trajectories.groupBy(
        "candidate_id", track_label().alias("label"), "mmsi"
    ).agg(
        F.count("*").alias("n_points"),
        F.min("ts").alias("first_ts"),
        F.min_by("latitude", "ts").alias("first_lat"),
        F.min_by("longitude", "ts").alias("first_lon"),
        F.max("ts").alias("last_ts"),
        F.max_by("latitude", "ts").alias("last_lat"),
        F.max_by("longitude", "ts").alias("last_lon"),
    )
