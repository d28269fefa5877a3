"""Track support: an encounter is supported if both vessels have enough track points before and after it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searoom.config import Period, Thresholds
from searoom.functions.clock import HOUR_S, format_utc_timestamp
from searoom.functions.text import name_or_unknown
from searoom.operators.pairing import SIDES, VESSEL_PAIR_KEY, unpivot_pairs
from searoom.operators.range_joins import join_points_around_events
from searoom.operators.ranking import first_per_group
from searoom.workspace import propagate_size_bound, materialize

SUPPORT_COUNTS = ("points", "before", "after")
SUPPORT_METRICS = (*SUPPORT_COUNTS, "avg_sog")
SUPPORT_COLUMNS = tuple(
    f"{metric}_{side}" for side in SIDES for metric in SUPPORT_METRICS
)


def is_supported(
    min_points: int | Column, min_before: int | Column, min_after: int | Column
) -> Column:
    """Check that both vessels have enough points in the window, strictly before the event and strictly after it."""
    return (
        (F.least("points_a", "points_b") >= min_points)
        & (F.least("before_a", "before_b") >= min_before)
        & (F.least("after_a", "after_b") >= min_after)
    )


def _with_supported_flag(df: DataFrame, thresholds: Thresholds) -> DataFrame:
    supported = is_supported(
        thresholds.min_points, thresholds.min_before, thresholds.min_after
    )
    return df.withColumn("supported", supported)


def count_candidate_support(
    candidates: DataFrame,
    points: DataFrame,
    window_s: int | Column,
    by: Sequence[str] = (),
    within: Period | None = None,
) -> DataFrame:
    """Add ``SUPPORT_COLUMNS`` to a small set of candidates, joined to the points without shuffling the points.

    ``candidate_id`` must be unique within ``by``. Any ``by`` columns also present in ``points`` are used as join keys.
    """
    candidates = materialize(candidates)
    candidate_keys = [*by, "candidate_id"]
    track_keys = [*(column for column in by if column in points.columns), "mmsi"]
    vessel_events = unpivot_pairs(
        candidates.select(
            *candidate_keys,
            *VESSEL_PAIR_KEY,
            "event_timestamp",
            F.lit(window_s).alias("_window_s"),
        )
    )
    speeds = points.select(*track_keys, "ts", "sog")
    event_window_s = window_s if isinstance(window_s, int) else F.col("_window_s")
    window_points = join_points_around_events(
        speeds,
        propagate_size_bound(vessel_events, candidates, 4),
        "event_timestamp",
        event_window_s,
        track_keys,
        within,
    )
    metric_exprs = {
        "points": "count(*)",
        "before": "count_if(offset_seconds < 0)",
        "after": "count_if(offset_seconds > 0)",
        "avg_sog": "avg(sog)",
    }
    support = window_points.groupBy(*candidate_keys).agg(
        *(
            F.expr(f"{metric_expr} FILTER (WHERE side = '{side}')").alias(
                f"{name}_{side}"
            )
            for side in SIDES
            for name, metric_expr in metric_exprs.items()
        )
    )
    return candidates.join(support, candidate_keys, "left").fillna(
        0, [f"{name}_{side}" for side in SIDES for name in SUPPORT_COUNTS]
    )


def candidate_support(
    candidates: DataFrame,
    points: DataFrame,
    thresholds: Thresholds,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``SUPPORT_COLUMNS`` and the ``supported`` flag to ranked candidates."""
    return _with_supported_flag(
        count_candidate_support(candidates, points, thresholds.window_s, by), thresholds
    )


def _compute_support_metrics(
    vessel_events: DataFrame, points: DataFrame, window_s: int
) -> DataFrame:
    """Compute ``SUPPORT_METRICS`` for distinct ``mmsi, event_timestamp`` rows as differences of running totals.

    Events and points are sorted together within time blocks. Points near a block boundary are replicated to the
    adjacent block, so each event's block contains its entire window.
    """
    block_s = max(6 * HOUR_S, 8 * window_s)
    combined = points.selectExpr(
        "mmsi",
        "unix_seconds(ts) AS second",
        "1 AS point",
        "sog",
        f"explode(sequence(floor((unix_seconds(ts) - {window_s}) / {block_s}),"
        f" floor((unix_seconds(ts) + {window_s}) / {block_s}))) AS block",
    ).unionByName(
        vessel_events.selectExpr(
            "*",
            "unix_seconds(event_timestamp) AS second",
            f"floor(unix_seconds(event_timestamp) / {block_s}) AS block",
        ),
        allowMissingColumns=True,
    )
    block_window = Window.partitionBy("mmsi", "block").orderBy("second")

    def aggregate_range(agg_expr: Column, start_offset: int, end_offset: int) -> Column:
        total_through_end, total_before_start = (
            F.coalesce(
                agg_expr.over(
                    block_window.rangeBetween(Window.unboundedPreceding, offset)
                ),
                F.lit(0),
            )
            for offset in (end_offset, start_offset - 1)
        )
        return total_through_end - total_before_start

    return combined.select(
        "mmsi",
        "event_timestamp",
        aggregate_range(F.count("point"), -window_s, window_s).alias("points"),
        aggregate_range(F.count("point"), -window_s, -1).alias("before"),
        aggregate_range(F.count("point"), 1, window_s).alias("after"),
        F.try_divide(
            aggregate_range(F.sum("sog"), -window_s, window_s),
            aggregate_range(F.count("sog"), -window_s, window_s),
        ).alias("avg_sog"),
    ).where("event_timestamp IS NOT NULL")


def encounter_support(
    pairs: DataFrame, points: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Add ``SUPPORT_COLUMNS`` and the ``supported`` flag to an arbitrarily large set of encounters.

    The cost is linear in encounters plus points, because encounters are never joined to the points in their windows.
    """
    pairs = materialize(pairs)
    vessel_events = unpivot_pairs(pairs).select("mmsi", "event_timestamp").distinct()
    support = materialize(
        _compute_support_metrics(vessel_events, points, thresholds.window_s)
    )
    for side in SIDES:
        side_support = support.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("mmsi", *SUPPORT_METRICS)}
        )
        pairs = pairs.join(side_support, [f"mmsi_{side}", "event_timestamp"])
    return _with_supported_flag(pairs, thresholds)


def selected_event(candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the top-ranked supported candidate, overall or per group, or no row if none is supported."""
    supported = candidates.where("supported").drop("supported")
    return (
        first_per_group(supported, by, ["candidate_id"])
        if by
        else supported.orderBy("candidate_id").limit(1)
    )


def summarize_events(events: DataFrame) -> DataFrame:
    """Format support-checked candidates for reporting: vessels, time, location and separation."""
    return events.select(
        "mmsi_a",
        name_or_unknown("name_a").alias("vessel_name_a"),
        "mmsi_b",
        name_or_unknown("name_b").alias("vessel_name_b"),
        format_utc_timestamp("event_timestamp").alias("timestamp_utc"),
        F.col("event_latitude").alias("latitude"),
        F.col("event_longitude").alias("longitude"),
        F.col("separation_m").alias("distance_meters"),
        "time_gap_seconds",
        F.col("points_a").alias("trajectory_points_a"),
        F.col("points_b").alias("trajectory_points_b"),
    )
