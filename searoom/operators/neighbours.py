"""Find vessels near a moving point, an encounter or a stopped vessel."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.functions.clock import HOUR_S, seconds_between
from searoom.functions.geo import (
    METRES_PER_NAUTICAL_MILE,
    distance_m,
    round_to_millimetre,
)
from searoom.operators.episodes import EPISODE_KEY
from searoom.operators.grid import MARGIN_M, within_metres
from searoom.operators.joins import PAIRING_SLICE_ROWS, lookup_join
from searoom.operators.pairing import (
    PAIR_POSITION_COLUMNS,
    VESSEL_PAIR_KEY,
    spatial_pair_axes,
    find_nearby_pairs,
    pair_join,
)
from searoom.operators.range_joins import Axis, spatial_join_axes, overlap_join
from searoom.operators.ranking import top_n
from searoom.workspace import materialize


def _distance_sort_key(
    metres: Column, tiebreaker: Column, tiebreaker_limit: int
) -> Column:
    """Build a bigint that sorts by distance in millimetres, then by a ``tiebreaker`` in ``[0, tiebreaker_limit)``.

    A numeric minimum can use hash aggregation, whereas the minimum of a struct would make Spark sort all pairs.
    """
    return F.floor(metres * 1000 + 0.5) * tiebreaker_limit + tiebreaker


def nearest_vessel(
    points: DataFrame, tolerance_s: int, radius_m: float = 500.0
) -> DataFrame:
    """For each point, count the other vessels in range and find the nearest of their points.

    Map-side aggregation reduces each point's pairs to one row per neighbouring vessel.
    """
    points = materialize(points)
    symmetric_pairs_sql = "stack(2, mmsi_a, ts_a, mmsi_b, ts_b, mmsi_b, ts_b, mmsi_a, ts_a) AS (mmsi, ts, other, other_ts)"
    time_tiebreaker = F.expr("2 * time_gap_seconds + int(other_ts > ts)")
    sort_key = _distance_sort_key(
        F.col("separation_m"), time_tiebreaker, 2 * tolerance_s + 2
    )
    neighbour_sql = "struct(nearness div 2, other AS nearest_mmsi, other_ts AS nearest_ts, separation_m)"
    nearest = (
        find_nearby_pairs(points, radius_m, tolerance_s)
        .selectExpr("separation_m", "time_gap_seconds", symmetric_pairs_sql)
        .withColumn("nearness", sort_key)
        .groupBy("mmsi", "ts", "other")
        .agg(
            *(
                F.min_by(name, "nearness").alias(name)
                for name in ("nearness", "other_ts", "separation_m")
            )
        )
        .groupBy("mmsi", "ts")
        .agg(
            F.count("*").alias("n_near_vessels"),
            F.min(F.expr(neighbour_sql)).alias("nearest"),
        )
        .select(
            "mmsi",
            "ts",
            "n_near_vessels",
            "nearest.nearest_mmsi",
            "nearest.nearest_ts",
            "nearest.separation_m",
        )
    )
    return (
        points.select("mmsi", "ts")
        .join(nearest, ["mmsi", "ts"], "left")
        .fillna(0, ["n_near_vessels"])
    )


def encounter_witnesses(
    episodes: DataFrame,
    fixes: DataFrame,
    limit: int = 3,
    radius_m: float = METRES_PER_NAUTICAL_MILE,
    tolerance_s: int = 120,
) -> DataFrame:
    """Find the ``limit`` other vessels nearest to each episode's closest approach, each with its nearest fix."""
    witness_fixes = materialize(fixes).selectExpr(
        "mmsi AS witness_mmsi", "ts AS witness_ts", "latitude", "longitude"
    )
    events = episodes.selectExpr(
        *EPISODE_KEY, "closest_ts", "latitude AS event_lat", "longitude AS event_lon"
    )
    fix_position = ("latitude", "longitude")
    event_position = ("event_lat", "event_lon")
    fix_epoch_s = F.unix_seconds("witness_ts")
    closest_epoch_s = F.unix_seconds("closest_ts")
    # There are far fewer episodes than fixes, so replicating them across many small cells is cheap.
    axes = [
        Axis(
            max(2 * tolerance_s, 1),
            fix_epoch_s,
            (closest_epoch_s - tolerance_s, closest_epoch_s + tolerance_s),
        ),
        *spatial_join_axes(
            fix_position, event_position, radius_m + MARGIN_M, cell_m=3 * radius_m
        ),
    ]
    is_third_party = F.expr("witness_mmsi NOT IN (mmsi_a, mmsi_b)")
    join_condition = (
        is_third_party
        & (F.abs(fix_epoch_s - closest_epoch_s) <= tolerance_s)
        & within_metres(fix_position, event_position, radius_m + MARGIN_M)
    )
    sort_key = _distance_sort_key(
        F.col("distance_m"),
        fix_epoch_s - closest_epoch_s + tolerance_s,
        2 * tolerance_s + 1,
    )
    witnesses = (
        overlap_join(
            witness_fixes,
            events,
            axes,
            join_condition,
            join=partial(lookup_join, slice_rows=PAIRING_SLICE_ROWS),
        )
        .withColumn(
            "distance_m",
            round_to_millimetre(distance_m(*event_position, *fix_position)),
        )
        .where(F.col("distance_m") <= radius_m)
        .groupBy(*EPISODE_KEY, "witness_mmsi")
        .agg(
            F.min("distance_m").alias("distance_m"),
            F.min_by("witness_ts", sort_key).alias("witness_ts"),
        )
    )
    ranked = top_n(
        witnesses, limit, ["distance_m", "witness_mmsi"], "witness_rank", by=EPISODE_KEY
    )
    return ranked.select(
        *EPISODE_KEY, "witness_rank", "witness_mmsi", "witness_ts", "distance_m"
    )


def find_rendezvous(
    stops: DataFrame, radius_m: float = 500.0, min_overlap_s: int = 1200
) -> DataFrame:
    """Find pairs of stops by different vessels within ``radius_m`` that overlap for at least ``min_overlap_s``."""
    eligible_stops = stops.where(
        seconds_between("stop_start", "stop_end") >= min_overlap_s
    )
    time_extent = (
        F.unix_seconds("stop_start"),
        F.unix_seconds("stop_end") - min_overlap_s,
    )
    overlap_s = seconds_between(
        "greatest(stop_start_a, stop_start_b)", "least(stop_end_a, stop_end_b)"
    )
    join_condition = (overlap_s >= min_overlap_s) & within_metres(
        *PAIR_POSITION_COLUMNS, radius_m
    )
    return pair_join(
        eligible_stops,
        [(2 * HOUR_S, time_extent), *spatial_pair_axes(radius_m)],
        join_condition,
    ).select(
        *VESSEL_PAIR_KEY,
        "stop_start_a",
        "stop_start_b",
        F.greatest("stop_start_a", "stop_start_b").alias("overlap_start"),
        overlap_s.alias("overlap_seconds"),
        distance_m("lat_a", "lon_a", "lat_b", "lon_b").alias("distance_m"),
    )
