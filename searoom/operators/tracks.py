"""Worldwide vessel tracks, including stationary positions: fixes, segments and reporting gaps."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searoom.config import Cleaning, Period
from searoom.functions.clock import MINUTE_S, seconds_between
from searoom.functions.geo import (
    distance_km,
    distance_km_from,
    speed_in_knots,
    interpolate_position,
)
from searoom.operators.cleaning import nullify_implausible_speed
from searoom.operators.positions import POINT_COLUMNS
from searoom.operators.range_joins import (
    join_points_around_events,
    join_points_in_periods,
)
from searoom.operators.sequencing import with_adjacent_points
from searoom.operators.timeline import BLOCK_COLUMN, Timeline, as_of_join, lag_struct
from searoom.workspace import materialize

SEGMENT_KEY = ("mmsi", "segment_start")
MIN_STOP_S = 600
DEFAULT_REQUEST_MINUTES = 10
# Consecutive runs are detected within chunks of this many fixes, then merged across chunks.
RUN_CHUNK_FIXES = 8192


def _exceeds_max_speed(first: str, second: str, rules: Cleaning) -> Column:
    """Check whether the implied speed between two points exceeds the limit.

    ``first`` and ``second`` are column prefixes, such as ``"prev."`` or ``""``.
    """
    step_km = distance_km(
        f"{first}latitude",
        f"{first}longitude",
        f"{second}latitude",
        f"{second}longitude",
    )
    return (
        speed_in_knots(step_km, seconds_between(f"{first}ts", f"{second}ts"))
        > rules.max_implied_knots
    )


def is_same_segment(first: str, second: str, rules: Cleaning) -> Column:
    """Check whether two consecutive fixes, given as column prefixes, share a segment. False if either is null."""
    within_max_gap = seconds_between(f"{first}ts", f"{second}ts") <= rules.max_gap_s
    return F.coalesce(
        within_max_gap & ~_exceeds_max_speed(first, second, rules), F.lit(False)
    )


def track_fixes(positions: DataFrame, rules: Cleaning) -> DataFrame:
    """Deduplicate positions by vessel and second, and drop spikes (implausible speed to both adjacent points)."""
    is_spike = F.coalesce(
        _exceeds_max_speed("prev.", "", rules) & _exceeds_max_speed("", "next.", rules),
        F.lit(False),
    )
    return with_adjacent_points(positions, ["ts"]).where(~is_spike).drop("prev", "next")


def _endpoint_agg(agg_name: str) -> Column:
    """Build an aggregate for a group's earliest (``min``) or latest (``max``) fix that avoids a sort."""
    fields = f"{agg_name}(ts) AS ts, {agg_name}_by(latitude, ts) AS latitude, {agg_name}_by(longitude, ts) AS longitude"
    return F.expr(f"struct({fields})")


def with_segments(fixes: DataFrame, rules: Cleaning) -> DataFrame:
    """Split tracks into segments wherever the reporting gap or implied speed exceeds its limit.

    Adds ``segment_start``, the per-vessel sequence numbers ``segment_no`` and ``fix_no``, and the struct ``prev``
    (the previous fix in the segment, or null). Each time block is segmented independently and aggregated to one
    summary row. A window over the summaries computes the state carried into each block from earlier blocks.
    """
    timeline = Timeline()
    starts_segment = ~is_same_segment("prev.", "", rules)
    block_fixes = (
        timeline.blocked(fixes)
        .withColumn("prev", lag_struct(POINT_COLUMNS, 1, timeline.within_block))
        .withColumn(
            "opening", F.when(F.isnotnull("prev.ts") & starts_segment, F.col("ts"))
        )
    )

    across_blocks = timeline.across_blocks
    through_current, before_current = (
        across_blocks.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    first_segment_start = F.greatest(
        F.max("opening").over(through_current), F.max("last_inner").over(before_current)
    )
    cumulative_segments = F.expr("sum(n_inner + int(opening IS NOT NULL))").over(
        through_current
    )
    block_state = (
        block_fixes.groupBy("mmsi", BLOCK_COLUMN)
        .agg(
            _endpoint_agg("min").alias("first"),
            _endpoint_agg("max").alias("last"),
            *map(
                F.expr,
                (
                    "count(*) AS n_fixes",
                    "count(opening) AS n_inner",
                    "max(opening) AS last_inner",
                ),
            ),
        )
        .select("*", "first.*", F.lag("last").over(across_blocks).alias("prev"))
        .withColumn("opening", F.when(starts_segment, F.col("ts")))
        .select(
            "mmsi",
            BLOCK_COLUMN,
            F.expr("if(opening IS NULL, prev, NULL) AS _first_prev"),
            first_segment_start.alias("_first_start"),
            (cumulative_segments - F.col("n_inner")).alias("_first_no"),
            (F.sum("n_fixes").over(through_current) - F.col("n_fixes")).alias(
                "_fixes_before"
            ),
        )
    )

    running_window = timeline.within_block.rowsBetween(Window.unboundedPreceding, 0)
    running_aggs = {
        "_start": F.max("opening"),
        "_openings": F.count("opening"),
        "_fixes": F.count("*"),
    }
    return (
        block_fixes.withColumns(
            {name: agg.over(running_window) for name, agg in running_aggs.items()}
        )
        .join(block_state.hint("merge"), ["mmsi", BLOCK_COLUMN])
        .selectExpr(
            *(column for column in fixes.columns if column != BLOCK_COLUMN),
            "coalesce(_start, _first_start) AS segment_start",
            "_first_no + _openings AS segment_no",
            "_fixes_before + _fixes AS fix_no",
            "CASE WHEN prev.ts IS NULL THEN _first_prev WHEN opening IS NULL THEN prev END AS prev",
        )
    )


def track_segments(segmented_fixes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per segment, with its length, the structs ``first`` and ``last``, and any ``extra_aggs``."""
    segments = segmented_fixes.groupBy(*SEGMENT_KEY, "segment_no").agg(
        F.max("ts").alias("segment_end"),
        F.count("*").alias("n_fixes"),
        F.coalesce(F.sum(distance_km_from("prev")), F.lit(0.0)).alias("distance_km"),
        _endpoint_agg("min").alias("first"),
        _endpoint_agg("max").alias("last"),
        *extra_aggs,
    )
    return segments.withColumn(
        "direct_km",
        distance_km(
            "first.latitude", "first.longitude", "last.latitude", "last.longitude"
        ),
    )


def aggregate_consecutive_runs(
    fixes: DataFrame,
    measures: Mapping[str, tuple[Callable[[Column], Column], Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each maximal run of consecutive ``fix_no`` values within a segment (gaps and islands).

    Each measure pairs ``F.min``, ``F.max`` or ``F.sum`` with an input column. The function must support two-stage
    aggregation: it is applied to each chunk of a run, then to the partial results.
    """
    group_keys = [*by, *SEGMENT_KEY]
    within_chunk = Window.partitionBy(*group_keys, "_chunk").orderBy("fix_no")
    across_chunks = Window.partitionBy(*group_keys).orderBy("fix_no")
    # The cumulative count of excluded fixes is constant within a run, so it serves as the run key.
    return (
        fixes.withColumn("_chunk", F.floor(F.col("fix_no") / RUN_CHUNK_FIXES))
        .withColumn("_left_out", F.col("fix_no") - F.row_number().over(within_chunk))
        .groupBy(*group_keys, "_chunk", "_left_out")
        .agg(
            F.max("fix_no").alias("fix_no"),
            F.count("*").alias("_members"),
            *(
                aggregate(value).alias(name)
                for name, (aggregate, value) in measures.items()
            ),
        )
        .withColumn(
            "_left_out", F.col("fix_no") - F.sum("_members").over(across_chunks)
        )
        .groupBy(*group_keys, "_left_out")
        .agg(
            *(
                aggregate(F.col(name)).alias(name)
                for name, (aggregate, _) in measures.items()
            )
        )
        .drop("_left_out")
    )


def vessel_stops(
    segmented_fixes: DataFrame, rules: Cleaning, min_duration_s: int = MIN_STOP_S
) -> DataFrame:
    """Find stops: runs of fixes with a reported speed below the moving threshold, located at their first fix.

    Fixes without a plausible speed neither end a stop nor count towards it.
    """
    is_stationary = nullify_implausible_speed(rules) < rules.min_moving_knots
    runs = aggregate_consecutive_runs(
        segmented_fixes.where(F.coalesce(is_stationary, F.lit(True))),
        {
            "first": (F.min, F.when(is_stationary, F.struct(*POINT_COLUMNS))),
            "stop_end": (F.max, F.when(is_stationary, F.col("ts"))),
            "n_fixes": (F.sum, is_stationary.cast("int")),
        },
    )
    return runs.where(seconds_between("first.ts", "stop_end") >= min_duration_s).select(
        "mmsi",
        F.col("first.ts").alias("stop_start"),
        "stop_end",
        "n_fixes",
        "first.latitude",
        "first.longitude",
    )


def with_drift(stops: DataFrame, fixes: DataFrame, rules: Cleaning) -> DataFrame:
    """Add ``drift_m``: the vessel's maximum distance from the stop's first fix during the stop."""
    stop_columns = ["mmsi", "stop_start", "stop_end", "n_fixes"]
    periods = materialize(
        stops.select(*stop_columns, F.struct("latitude", "longitude").alias("first"))
    )
    stationary_fixes = fixes.where(
        nullify_implausible_speed(rules) < rules.min_moving_knots
    ).select("mmsi", *POINT_COLUMNS)
    return (
        join_points_in_periods(
            stationary_fixes,
            periods,
            F.unix_seconds("stop_start"),
            F.unix_seconds("stop_end"),
        )
        .groupBy(*stop_columns, "first")
        .agg(F.max(distance_km_from("first") * 1000).alias("drift_m"))
        .select(*stop_columns, "first.*", "drift_m")
    )


def reporting_gaps(positions: DataFrame, period: Period, min_gap_s: int) -> DataFrame:
    """Find reporting gaps longer than ``min_gap_s``. A vessel's final gap is measured to the end of the period."""
    gap_seconds = F.coalesce(
        F.unix_seconds("next.ts"), F.unix_seconds(F.lit(period.end))
    ) - F.unix_seconds("ts")
    return (
        with_adjacent_points(positions.select("mmsi", *POINT_COLUMNS), ["ts"])
        .where(gap_seconds > min_gap_s)
        .select(
            "mmsi",
            F.col("ts").alias("gap_start"),
            F.col("next.ts").alias("gap_end"),
            gap_seconds.alias("gap_seconds"),
            "latitude",
            "longitude",
            distance_km_from("next").alias("distance_km"),
        )
    )


def resampled_tracks(segmented_fixes: DataFrame) -> DataFrame:
    """Resample each segment to whole minutes. Each fix generates the samples since the previous fix."""
    first_minute = F.expr(
        f"ceil(coalesce(unix_seconds(prev.ts) + 1, unix_seconds(ts)) / {MINUTE_S})"
    )
    last_minute = F.expr(f"floor(unix_seconds(ts) / {MINUTE_S})")
    minutes = F.when(first_minute <= last_minute, F.sequence(first_minute, last_minute))
    latitude, longitude = interpolate_position("prev", "fix", "minute_ts")
    is_interpolated = F.expr("minute_ts < ts")
    return (
        segmented_fixes.withColumn("minute", F.explode(minutes))
        .withColumns(
            {
                "minute_ts": F.timestamp_seconds(F.col("minute") * MINUTE_S),
                "fix": F.struct(*POINT_COLUMNS),
            }
        )
        .select(
            "mmsi",
            "minute_ts",
            "segment_start",
            F.when(is_interpolated, latitude)
            .otherwise(F.col("latitude"))
            .alias("latitude"),
            F.when(is_interpolated, longitude)
            .otherwise(F.col("longitude"))
            .alias("longitude"),
            is_interpolated.alias("interpolated"),
        )
    )


def requested_trajectories(
    requests: DataFrame, fixes: DataFrame, period: Period
) -> DataFrame:
    """Join each request to its vessel's fixes within ``window_minutes`` of ``event_ts``, adding ``offset_seconds``."""
    window_s = F.expr(
        f"bigint(coalesce(window_minutes, {DEFAULT_REQUEST_MINUTES})) * {MINUTE_S}"
    )
    return join_points_around_events(
        fixes, requests, "event_ts", window_s, within=period
    )


def position_at_time(
    requests: DataFrame, fixes: DataFrame, rules: Cleaning, ts_column: str = "event_ts"
) -> DataFrame:
    """Add the struct ``position``: the vessel's location at ``ts_column``, its ``basis`` and the age of the fix.

    The basis is ``reported``, ``interpolated`` (within a segment), ``last_known`` (after a segment ends) or ``none``.
    """
    legs = Timeline().with_neighbours(fixes, POINT_COLUMNS)
    legs = materialize(
        legs.select(
            "mmsi",
            *POINT_COLUMNS,
            F.when(is_same_segment("", "next.", rules), F.col("next")).alias("next"),
        )
    )
    basis = F.expr(
        f"""CASE WHEN leg IS NULL THEN 'none' WHEN leg.ts = {ts_column} THEN 'reported'
                 WHEN leg.next IS NOT NULL THEN 'interpolated' ELSE 'last_known' END"""
    )
    latitude, longitude = interpolate_position("leg", "leg.next", ts_column)
    position = F.struct(
        basis.alias("basis"),
        F.when(basis == "interpolated", latitude)
        .otherwise(F.col("leg.latitude"))
        .alias("latitude"),
        F.when(basis == "interpolated", longitude)
        .otherwise(F.col("leg.longitude"))
        .alias("longitude"),
        seconds_between("leg.ts", ts_column).alias("age_seconds"),
    )
    return (
        as_of_join(requests, legs, ts_column, "leg")
        .withColumn("position", position)
        .drop("leg")
    )
