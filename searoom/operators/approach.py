"""Closest point of approach of vessels, interpolated between reports or predicted from constant course and speed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import Area
from searoom.functions.clock import MINUTE_S, seconds_between, time_bucket, to_utc_date
from searoom.functions.geo import (
    KNOT_IN_METRES_PER_SECOND,
    METRES_PER_ARC_DEGREE,
    METRES_PER_NAUTICAL_MILE,
    cartesian_m,
    distance_m,
    east_km,
    north_km,
    round_to_millimetre,
    valid_direction_or_null,
    velocity_components,
    wrap_degrees,
)
from searoom.operators.grid import MARGIN_M
from searoom.operators.pairing import VESSEL_PAIR_KEY, pair_join
from searoom.operators.positions import POINT_COLUMNS
from searoom.operators.ranking import first_per_group
from searoom.operators.timeline import Timeline

# Positions are not interpolated across reporting gaps longer than this.
MAX_LEG_S = 180
# Legs are split into pieces that fit within one time slot and are at most PIECE_M long.
PIECE_SLOT_S = 64
PIECE_M = 500.0
WARNING_HORIZON_S = 600


def _split_legs_into_pieces(points: DataFrame, max_leg_s: int) -> DataFrame:
    """Split tracks into short linear pieces that cover each second with a known position exactly once.

    For each ``second`` from ``first`` to ``last``, the position is ``latitude, longitude`` plus the fraction
    ``(second - origin) / duration`` of the displacement ``northward, eastward``.
    """
    duration = seconds_between("ts", "next.ts")
    can_interpolate = duration <= max_leg_s
    legs = (
        Timeline()
        .with_neighbours(points, POINT_COLUMNS)
        .select(
            "mmsi",
            "latitude",
            "longitude",
            F.unix_seconds("ts").alias("origin"),
            F.when(can_interpolate, duration).otherwise(1).alias("duration"),
            F.when(can_interpolate, F.expr("next.latitude - latitude"))
            .otherwise(0.0)
            .alias("northward"),
            F.when(can_interpolate, wrap_degrees(F.expr("next.longitude - longitude")))
            .otherwise(0.0)
            .alias("eastward"),
        )
    )
    max_longitude_scale = "cos(radians(greatest(abs(latitude) - abs(northward), 0)))"
    top_speed = f"{METRES_PER_ARC_DEGREE}D * hypot(northward, eastward * {max_longitude_scale}) / duration"
    # Use a power of two so that pieces never cross a slot boundary.
    piece_s = f"bigint(pow(2, floor(log2(least({PIECE_SLOT_S}, greatest(1, {PIECE_M} / (top_speed + 1e-9)))))))"
    return (
        legs.selectExpr("*", f"{top_speed} AS top_speed")
        .selectExpr("*", f"{piece_s} AS piece_s")
        .selectExpr(
            "*",
            "explode(sequence(origin - pmod(origin, piece_s), origin + duration - 1, piece_s)) AS start",
        )
        .selectExpr(
            *legs.columns,
            "top_speed",
            "greatest(start, origin) AS first",
            "least(start + piece_s, origin + duration) - 1 AS last",
        )
    )


def _interpolate_position_sql(side: str, second: str) -> tuple[str, str]:
    fraction = f"(({second}) - origin_{side}) / duration_{side}"
    return (
        f"lat_{side} + northward_{side} * ({fraction})",
        f"lon_{side} + eastward_{side} * ({fraction})",
    )


def closest_approach(
    points: DataFrame, radius_m: float, max_leg_s: int = MAX_LEG_S
) -> DataFrame:
    """Compute the closest approach and the seconds spent within ``radius_m`` for each vessel pair and UTC day.

    Track pieces are joined on their bounding boxes, and only those candidate pairs are interpolated at every second.
    """
    half_width = F.expr(f"(top_speed * (last - first) + {radius_m + MARGIN_M}) / 2")
    mid_fraction = "((first + last) / 2 - origin) / duration"
    midpoint = cartesian_m(
        f"latitude + northward * {mid_fraction}",
        f"longitude + eastward * {mid_fraction}",
    )
    bbox = [
        (3 * (PIECE_M + radius_m), (centre - half_width, centre + half_width))
        for centre in midpoint
    ]

    def distance_m_at(second: str) -> Column:
        return distance_m(
            *_interpolate_position_sql("a", second),
            *_interpolate_position_sql("b", second),
        )

    overlap_start = "greatest(first_a, first_b)"
    overlap_end = "least(last_a, last_b)"
    search_radius_m = F.expr(
        f"(top_speed_a + top_speed_b) * ({overlap_end} - {overlap_start}) / 2 + {radius_m + MARGIN_M}"
    )
    is_candidate = F.expr(f"{overlap_start} <= {overlap_end}") & (
        distance_m_at(f"({overlap_start} + {overlap_end}) / 2") <= search_radius_m
    )
    return (
        pair_join(
            _split_legs_into_pieces(points, max_leg_s),
            [(PIECE_SLOT_S, F.col("first")), *bbox],
            is_candidate,
        )
        .selectExpr("*", f"explode(sequence({overlap_start}, {overlap_end})) AS second")
        .withColumns(
            {
                "metres": round_to_millimetre(distance_m_at("second")),
                "ts": F.timestamp_seconds("second"),
            }
        )
        .where(F.col("metres") <= radius_m)
        .groupBy(*VESSEL_PAIR_KEY, to_utc_date("ts").alias("event_date"))
        .agg(
            F.min(F.struct("metres", "ts"))["ts"].alias("closest_ts"),
            F.min("metres").alias("min_distance_m"),
            F.count("*").alias("seconds_within"),
        )
    )


def _extrapolate_minute_states(points: DataFrame, area: Area) -> DataFrame:
    """Extrapolate each vessel's latest known state in every minute to the end of that minute, in metres and seconds."""
    with_velocity = points.where(
        F.isnotnull("sog") & F.isnotnull(valid_direction_or_null("cog"))
    )
    minute_end = F.timestamp_seconds((time_bucket("ts", MINUTE_S) + 1) * MINUTE_S)
    latest = first_per_group(
        with_velocity.withColumn("minute_ts", minute_end),
        ["mmsi", "minute_ts"],
        [F.desc("ts")],
    )
    vx, vy = velocity_components(f"sog * {KNOT_IN_METRES_PER_SECOND}D", "cog")
    extrapolation_s = seconds_between("ts", "minute_ts")
    return latest.select(
        "minute_ts",
        "mmsi",
        (east_km(area) * 1000 + vx * extrapolation_s).alias("x"),
        (north_km(area) * 1000 + vy * extrapolation_s).alias("y"),
        vx.alias("vx"),
        vy.alias("vy"),
    )


def collision_course_warnings(
    points: DataFrame,
    area: Area,
    radius_m: float,
    max_range_m: float = METRES_PER_NAUTICAL_MILE,
    horizon_s: int = WARNING_HORIZON_S,
) -> DataFrame:
    """Find, per minute, vessel pairs within ``max_range_m`` predicted to pass within ``radius_m`` in ``horizon_s``.

    ``tcpa_seconds`` and ``dcpa_m`` are the time to, and the distance at, the closest point of approach.
    """
    half_width = (max_range_m + MARGIN_M) / 2
    bbox = [
        (4 * max_range_m, (F.col(axis) - half_width, F.col(axis) + half_width))
        for axis in "xy"
    ]
    in_range = F.expr(f"sqrt(pow(x_b - x_a, 2) + pow(y_b - y_a, 2)) <= {max_range_m}")
    return (
        pair_join(
            _extrapolate_minute_states(points, area), bbox, in_range, by=["minute_ts"]
        )
        .selectExpr(
            "minute_ts",
            *VESSEL_PAIR_KEY,
            *(f"{name}_b - {name}_a AS {name}" for name in ("x", "y", "vx", "vy")),
        )
        .selectExpr(
            "*",
            "hypot(x, y) AS range_m",
            "try_divide(-(x * vx + y * vy), vx * vx + vy * vy) AS tcpa_seconds",
        )
        .where(f"tcpa_seconds > 0 AND tcpa_seconds <= {horizon_s}")
        .withColumn(
            "dcpa_m",
            round_to_millimetre(
                F.expr("hypot(x + vx * tcpa_seconds, y + vy * tcpa_seconds)")
            ),
        )
        .where(F.col("dcpa_m") <= radius_m)
        .select("minute_ts", *VESSEL_PAIR_KEY, "range_m", "tcpa_seconds", "dcpa_m")
    )
