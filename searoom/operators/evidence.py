"""Enrich episodes with encounter geometry, vessel reactions, reporting gaps and matching incident reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import Cleaning
from searoom.functions.geo import (
    angle_between,
    distance_km,
    is_valid_position,
    valid_direction_or_null,
    velocity_components,
)
from searoom.operators.cleaning import nullify_implausible_speed
from searoom.operators.episodes import EPISODE_KEY
from searoom.operators.pairing import SIDES, unpivot_pairs
from searoom.operators.range_joins import (
    join_points_around_events,
    join_points_in_periods,
)
from searoom.operators.ranking import first_per_group
from searoom.workspace import materialize

# Fields of the ``closest`` struct required by :func:`with_geometry`.
MOTION_COLUMNS = ("sog_a", "cog_a", "sog_b", "cog_b")
# Course difference thresholds, in degrees, that separate same-way from crossing and crossing from head-on.
SAME_COURSE_THRESHOLD_DEG = 67.5
HEAD_ON_THRESHOLD_DEG = 170
# A vessel approaching from more than this many degrees off another's bow is overtaking it.
OVERTAKING_THRESHOLD_DEG = 112.5
ENCOUNTER_INCIDENT_TYPES = ("collision", "near miss")


def with_geometry(episodes: DataFrame) -> DataFrame:
    """Add ``course_diff_deg``, ``situation`` and ``relative_speed_kn`` from the motion at the closest approach."""
    course_diff = F.round(
        angle_between(
            valid_direction_or_null("closest.cog_a"),
            valid_direction_or_null("closest.cog_b"),
        ),
        1,
    )
    east_a, north_a = velocity_components("closest.sog_a", "closest.cog_a")
    east_b, north_b = velocity_components("closest.sog_b", "closest.cog_b")
    situation_sql = f"""CASE WHEN course_diff_deg IS NULL THEN 'unknown'
                         WHEN course_diff_deg < {SAME_COURSE_THRESHOLD_DEG} THEN 'same_way'
                         WHEN course_diff_deg > {HEAD_ON_THRESHOLD_DEG} THEN 'head_on' ELSE 'crossing' END"""
    relative_speed = F.when(
        F.isnotnull("course_diff_deg"),
        F.round(F.hypot(east_a - east_b, north_a - north_b), 3),
    )
    return episodes.withColumn("course_diff_deg", course_diff).withColumns(
        {"situation": F.expr(situation_sql), "relative_speed_kn": relative_speed}
    )


def assign_give_way_roles(episodes: DataFrame) -> DataFrame:
    """Determine each episode's steering ``rule`` for power-driven vessels and its give-way vessel.

    Vessels this close have approached along their relative velocity vector, which gives the relative bearing of each
    from the other, measured clockwise from the observer's course. In a head-on situation, both must give way.
    """
    east_a, north_a = velocity_components("closest.sog_a", "closest.cog_a")
    east_b, north_b = velocity_components("closest.sog_b", "closest.cog_b")
    direction_to_b = F.degrees(F.atan2(east_a - east_b, north_a - north_b))

    def relative_bearing(direction: Column, side: str) -> Column:
        centidegrees = F.pmod(
            F.floor((direction - F.col(f"closest.cog_{side}")) * 100 + 0.5), 36_000
        )
        return F.when(F.col("relative_speed_kn") > 0, centidegrees / 100)

    astern_of_a, astern_of_b = (
        f"abs(bearing_{side}_deg - 180) < {180 - OVERTAKING_THRESHOLD_DEG}"
        for side in SIDES
    )
    b_comes_from_starboard = "pmod(closest.cog_a - closest.cog_b, 360) < 180"
    rule_sql = f"""CASE WHEN bearing_a_deg IS NULL THEN 'unknown' WHEN situation = 'head_on' THEN 'head_on'
                    WHEN {astern_of_a} OR {astern_of_b} THEN 'overtaking' ELSE 'crossing' END"""
    give_way_sql = f"""CASE WHEN rule = 'overtaking' THEN if({astern_of_a}, mmsi_b, mmsi_a)
                         WHEN rule = 'crossing' THEN if({b_comes_from_starboard}, mmsi_a, mmsi_b) END"""
    return (
        with_geometry(episodes)
        .withColumns(
            {
                "bearing_a_deg": relative_bearing(direction_to_b, "a"),
                "bearing_b_deg": relative_bearing(direction_to_b + 180, "b"),
            }
        )
        .withColumn("rule", F.expr(rule_sql))
        .selectExpr(
            *EPISODE_KEY,
            "bearing_a_deg",
            "bearing_b_deg",
            "rule",
            f"{give_way_sql} AS give_way_mmsi",
        )
    )


def encounter_reactions(
    episodes: DataFrame, fixes: DataFrame, rules: Cleaning, window_s: int = 600
) -> DataFrame:
    """Compute each vessel's fix count and mean speed before and after an episode's closest approach, and its turn.

    The turn is the largest angle between the last course before the approach and any course after it. At most
    ``window_s`` courses are collected per vessel and episode.
    """
    vessels = unpivot_pairs(materialize(episodes).select(*EPISODE_KEY, "closest_ts"))
    motion = fixes.select(
        "mmsi",
        "ts",
        nullify_implausible_speed(rules).alias("sog"),
        valid_direction_or_null("cog").alias("cog"),
    )
    before_filter = "FILTER (WHERE offset_seconds < 0)"
    after_filter = "FILTER (WHERE offset_seconds > 0)"
    aggregations = (
        f"count(*) {before_filter} AS n_before",
        f"count(*) {after_filter} AS n_after",
        f"avg(sog) {before_filter} AS sog_before",
        f"avg(sog) {after_filter} AS sog_after",
        f"max_by(cog, if(cog IS NOT NULL, ts, NULL)) {before_filter} AS course_before",
        f"collect_set(cog) {after_filter} AS courses_after",
    )
    keys = [*EPISODE_KEY, "mmsi"]
    turn_angles = F.transform(
        "courses_after", lambda course: angle_between(course, F.col("course_before"))
    )
    reactions = (
        join_points_around_events(motion, vessels, "closest_ts", window_s)
        .groupBy(*keys)
        .agg(*map(F.expr, aggregations))
        .withColumn("turn_deg", F.round(F.array_max(turn_angles), 1))
        .drop("course_before", "courses_after")
    )
    return (
        vessels.select(*keys)
        .join(reactions, keys, "left")
        .fillna(0, ["n_before", "n_after"])
    )


def silence_after_encounter(
    episodes: DataFrame, gaps: DataFrame, within_s: int = 120
) -> DataFrame:
    """Find vessels whose reporting gap starts at an episode's closest approach or up to ``within_s`` after it."""
    vessels = unpivot_pairs(
        episodes.select(*EPISODE_KEY, "closest_ts", "min_separation_m")
    )
    gap_starts = gaps.selectExpr("mmsi", "gap_start AS ts", "gap_end", "gap_seconds")
    closest_epoch_s = F.unix_seconds("closest_ts")
    return join_points_in_periods(
        gap_starts, vessels, closest_epoch_s, closest_epoch_s + within_s
    ).selectExpr(
        *EPISODE_KEY,
        "mmsi AS silent_mmsi",
        "min_separation_m",
        "ts AS gap_start",
        "gap_end",
        "gap_seconds",
    )


def incident_corroboration(
    incidents: DataFrame, episodes: DataFrame, tolerance_s: int = 1800
) -> DataFrame:
    """Match each reported collision or near miss to its vessels' nearest episode in time, if any.

    A report may identify one vessel or both, so each episode is keyed by its vessel pair and by each vessel alone.
    """
    join_keys = ["low", "high"]
    encounter_incidents = incidents.where(
        F.trim(F.lower("incident_kind")).isin(*ENCOUNTER_INCIDENT_TYPES)
    )
    reports = encounter_incidents.select(
        "incident_id",
        "occurred_at",
        F.least("mmsi_1", "mmsi_2").alias("low"),
        F.greatest("mmsi_1", "mmsi_2").alias("high"),
        F.when(is_valid_position(), F.struct("latitude", "longitude")).alias("place"),
    )
    keyed_episodes = episodes.selectExpr(
        *EPISODE_KEY,
        "min_separation_m",
        "latitude",
        "longitude",
        "closest_ts AS ts",
        "stack(3, mmsi_a, mmsi_b, mmsi_a, mmsi_a, mmsi_b, mmsi_b) AS (low, high)",
    )
    deduplicated_episodes = first_per_group(
        keyed_episodes, [*join_keys, "ts"], EPISODE_KEY
    )
    candidate_matches = join_points_around_events(
        deduplicated_episodes, reports, "occurred_at", tolerance_s, join_keys
    )
    matches = first_per_group(
        candidate_matches, ["incident_id"], [F.abs("offset_seconds"), *EPISODE_KEY]
    )
    return (
        encounter_incidents.select("incident_id")
        .join(matches, "incident_id", "left")
        .select(
            "incident_id",
            F.isnotnull("start_ts").alias("matched"),
            *EPISODE_KEY,
            "min_separation_m",
            (-F.col("offset_seconds")).alias("time_error_seconds"),
            distance_km(
                "place.latitude", "place.longitude", "latitude", "longitude"
            ).alias("place_error_km"),
        )
    )
