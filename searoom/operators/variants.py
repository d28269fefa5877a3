"""Run multiple searches in one job, driven by a table of areas or a table of thresholds."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import Cleaning, Period, Thresholds
from searoom.functions.geo import (
    EARTH_RADIUS_M,
    METRES_PER_ARC_DEGREE,
    METRES_PER_NAUTICAL_MILE,
)
from searoom.operators.cleaning import extract_moving_points
from searoom.operators.encounters import (
    SUMMARY_COLUMNS,
    RANKING_TIEBREAKERS,
    encounter_pairs,
    rank_encounters,
)
from searoom.operators.grid import MARGIN_M, within_metres
from searoom.operators.joins import lookup_join
from searoom.operators.pairing import VESSEL_PAIR_KEY
from searoom.operators.positions import POSITION_KEY, has_valid_position
from searoom.operators.range_joins import Axis, spatial_join_axes, overlap_join
from searoom.operators.support import (
    candidate_support,
    count_candidate_support,
    is_supported,
    selected_event,
)
from searoom.workspace import materialize


def _in_latitude_bands(bands: list[list[int]]) -> Column:
    """Check whether the latitude falls in any of the bands, each given as its first and last whole degree."""
    degrees = {degree for first, last in bands for degree in range(first, last + 1)}
    starts, ends = (
        sorted(degree for degree in degrees if degree + offset not in degrees)
        for offset in (-1, 1)
    )
    predicates = (
        F.col("latitude").between(first, last + 1) for first, last in zip(starts, ends)
    )
    return reduce(operator.or_, predicates, F.lit(False))


def assign_areas(reports: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each valid report to every area whose circle and period contain it, adding ``area_id``.

    Filters on the areas' combined time range and latitude bands are pushed down to the scan.
    """
    position = ("latitude", "longitude")
    centre = ("center_lat", "center_lon")
    radius_m = F.least(
        F.col("radius_nm") * METRES_PER_NAUTICAL_MILE,
        F.lit(2 * math.pi * EARTH_RADIUS_M),
    )
    radius_deg = (radius_m + MARGIN_M) / METRES_PER_ARC_DEGREE
    lat_bounds = (
        F.floor(
            F.greatest(
                F.least(F.col("center_lat") + sign * radius_deg, F.lit(90)), F.lit(-90)
            )
        )
        for sign in (-1, 1)
    )
    mean_radius_m, max_radius_m, min_start_s, max_end_s, bands = areas.agg(
        F.avg(radius_m),
        F.max(radius_m),
        F.min(F.unix_seconds("start_ts")),
        F.max(F.unix_seconds("end_ts")),
        F.collect_set(F.array(*lat_bounds)),
    ).first()
    axes = spatial_join_axes(
        position,
        centre,
        radius_m,
        cell_m=max(2 * (mean_radius_m or 1.0), (max_radius_m or 1.0) / 8),
    )
    join_condition = F.expr("ts >= start_ts AND ts < end_ts") & within_metres(
        position, centre, radius_m
    )
    in_time_range = F.col("ts").between(
        *(F.timestamp_seconds(F.lit(epoch_s)) for epoch_s in (min_start_s, max_end_s))
    )
    prefiltered_reports = reports.where(
        has_valid_position() & in_time_range & _in_latitude_bands(bands)
    )
    area_reports = overlap_join(
        prefiltered_reports, areas, axes, join_condition, join=lookup_join
    )
    return area_reports.select("area_id", *reports.columns)


def multi_area_search(
    reports: DataFrame, areas: DataFrame, rules: Cleaning, thresholds: Thresholds
) -> DataFrame:
    """Return each area's moving point count, encounter count and selected event, scanning the reports only once."""
    by = ["area_id"]
    area_reports = materialize(assign_areas(reports, areas))
    points = materialize(
        extract_moving_points(area_reports, rules, by).select(*by, *POSITION_KEY, "sog")
    )
    pairs = materialize(
        encounter_pairs(points, thresholds, by).select(
            *by, "separation_m", *RANKING_TIEBREAKERS
        )
    )
    candidates = rank_encounters(pairs, thresholds.max_candidates, by)
    events = selected_event(candidate_support(candidates, points, thresholds, by), by)
    return (
        areas.select(*by)
        .join(
            points.groupBy(*by).agg(F.count("*").alias("n_moving_points")), by, "left"
        )
        .join(pairs.groupBy(*by).agg(F.count("*").alias("n_encounters")), by, "left")
        .fillna(0)
        .join(events.select(*by, "candidate_id", *SUMMARY_COLUMNS), by, "left")
    )


def threshold_sweep(
    points: DataFrame, settings: DataFrame, period: Period
) -> DataFrame:
    """Return the encounter count, supported candidate count and selected event for each set of thresholds.

    Points are paired once at the maximum radius and tolerance, and the pairs are then filtered for each setting.
    """
    by = ["setting_id"]
    points = materialize(points)
    limits = settings.agg(
        *(
            F.max(name).alias(name)
            for name in ("radius_m", "tolerance_s", "max_candidates")
        )
    )
    max_thresholds = Thresholds(**limits.fillna(0).first().asDict())
    pairs = materialize(
        encounter_pairs(points, max_thresholds).select(
            "separation_m", *RANKING_TIEBREAKERS
        )
    )
    matched_pairs = overlap_join(
        pairs,
        settings,
        [
            Axis(
                max_thresholds.radius_m / 8 or 1,
                F.col("separation_m"),
                (F.lit(0), F.col("radius_m")),
            ),
            Axis(
                max_thresholds.tolerance_s / 8 or 1,
                F.col("time_gap_seconds"),
                (F.lit(0), F.col("tolerance_s")),
            ),
        ],
        F.expr("separation_m <= radius_m AND time_gap_seconds <= tolerance_s"),
        join=lookup_join,
    )
    totals = matched_pairs.groupBy(*by).agg(
        F.count("*").alias("n_encounters"),
        F.count_distinct(*VESSEL_PAIR_KEY).alias("n_vessel_pairs"),
    )
    candidates = rank_encounters(
        matched_pairs, max_thresholds.max_candidates, by
    ).where("candidate_id <= max_candidates")
    events = (
        count_candidate_support(
            candidates, points, F.expr("window_minutes * 60L"), by, period
        )
        .where(
            is_supported(F.col("min_points"), F.col("min_before"), F.col("min_after"))
        )
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_supported"),
            F.min(F.struct("candidate_id", *SUMMARY_COLUMNS)).alias("event"),
        )
    )
    count_columns = ["n_encounters", "n_vessel_pairs", "n_supported"]
    results = settings.select(*by).join(totals, by, "left").join(events, by, "left")
    return results.fillna(0, count_columns).select(*by, *count_columns, "event.*")
