"""Filter raw position reports down to plausible positions of moving vessels.

``by`` lists additional grouping columns, such as an area; tracks are cleaned separately within each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import Cleaning
from searoom.functions.clock import seconds_between
from searoom.functions.geo import distance_km_from, speed_in_knots
from searoom.functions.text import contains_any
from searoom.operators.positions import POINT_COLUMNS
from searoom.operators.sequencing import with_adjacent_points
from searoom.operators.timeline import BLOCK_COLUMN

# Columns the cleaning rules read in addition to vessel, time and position.
RULE_INPUT_COLUMNS = ("sog", "nav_status")
STEP_COLUMNS = ("dt_prev", "step_km", "implied_sog")
QUALITY_FLAGS = (
    "plausible_sog",
    "plausible_step",
    "stationary_status",
    "moving_by_sog",
    "moving_by_step",
    "kept",
)


def nullify_implausible_speed(rules: Cleaning, sog: str = "sog") -> Column:
    """Return the reported speed if it is within the plausible range, otherwise null."""
    return F.expr(f"if({sog} BETWEEN 0 AND {rules.max_reported_knots}, {sog}, NULL)")


def deduplicate_positions(positions: DataFrame) -> DataFrame:
    """Deterministically deduplicate reports by vessel, time and position. Rows keep their ``BLOCK_COLUMN``."""
    return with_adjacent_points(positions, POINT_COLUMNS).drop("prev", "next")


def with_step_metrics(points: DataFrame) -> DataFrame:
    """Replace the ``prev`` and ``next`` structs with the columns described in :func:`track_diagnostics`."""
    dt_prev = seconds_between("prev.ts", "ts")
    step_km = distance_km_from("prev")
    metrics = {
        "prev_ts": F.col("prev.ts"),
        "next_ts": F.col("next.ts"),
        "dt_prev": dt_prev,
        "step_km": step_km,
    }
    return points.withColumns(
        metrics | {"implied_sog": speed_in_knots(step_km, dt_prev)}
    ).drop("prev", "next", BLOCK_COLUMN)


def track_diagnostics(positions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate ``positions`` and compute step metrics relative to each vessel's previous point.

    Adds ``prev_ts``, ``next_ts``, ``dt_prev`` (seconds), ``step_km`` and ``implied_sog`` (knots).
    """
    return with_step_metrics(with_adjacent_points(positions, POINT_COLUMNS, by))


def with_quality_flags(diagnostics: DataFrame, rules: Cleaning) -> DataFrame:
    """Add the non-null ``QUALITY_FLAGS`` columns: one per rule, plus ``kept`` for the combined result."""
    checks = {
        "plausible_sog": F.expr(
            f"sog IS NULL OR sog BETWEEN 0 AND {rules.max_reported_knots}"
        ),
        "plausible_step": F.expr(
            f"dt_prev IS NULL OR implied_sog <= {rules.max_implied_knots}"
        ),
        "stationary_status": contains_any("nav_status", rules.stationary_statuses),
        "moving_by_sog": F.expr(f"sog >= {rules.min_moving_knots} AND NOT isnan(sog)"),
        "moving_by_step": F.expr(
            f"dt_prev <= {rules.max_gap_s} AND step_km >= {rules.min_step_km}"
        ),
    }
    keep_condition = "plausible_sog AND NOT stationary_status AND (moving_by_sog OR moving_by_step) AND plausible_step"
    flags = {name: F.coalesce(check, F.lit(False)) for name, check in checks.items()}
    return diagnostics.withColumns(flags).withColumn("kept", F.expr(keep_condition))


def filter_moving_points(diagnostics: DataFrame, rules: Cleaning) -> DataFrame:
    """Return the points in ``diagnostics`` that pass the cleaning rules, at most one per vessel and second."""
    return with_quality_flags(diagnostics, rules).where("kept").drop(*QUALITY_FLAGS)


def extract_moving_points(
    positions: DataFrame, rules: Cleaning, by: Sequence[str] = ()
) -> DataFrame:
    """Drop duplicates, implausible speeds, position jumps and stationary vessels.

    Each point is validated against its predecessor even if that one is dropped, so a jump also removes the valid
    point that follows it.
    """
    return filter_moving_points(track_diagnostics(positions, by), rules)
