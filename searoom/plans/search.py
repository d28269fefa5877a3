"""Jobs for each stage of the closest-encounter search over the position feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searoom.config import DEFAULT_SEARCH, Search
from searoom.operators import (
    charts,
    cleaning,
    funnel,
    positions,
    support,
    trajectories,
    variants,
)
from searoom.operators.cleaning import RULE_INPUT_COLUMNS, STEP_COLUMNS, QUALITY_FLAGS
from searoom.operators.encounters import ENCOUNTER_COLUMNS, ENCOUNTER_DETAILS
from searoom.operators.pairing import VESSEL_PAIR_KEY
from searoom.operators.positions import POSITION_KEY, REPORT_COLUMNS
from searoom.operators.support import SUPPORT_COLUMNS
from searoom.operators.trajectories import TRAJECTORY_COLUMNS
from searoom.plans.stages import PipelineStages
from searoom.sources import exports
from searoom.workspace import materialize, new_output_folder


def valid_positions(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return the period's reports with an MMSI and valid coordinates, without area filtering or deduplication."""
    return PipelineStages(spark, data_dir, search).valid(*REPORT_COLUMNS)


def area_points(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return valid reports inside the search area, with their distance from its centre."""
    return positions.filter_to_area(
        valid_positions(spark, data_dir, search), search.area
    )


def track_diagnostics(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return the area's deduplicated points, with time, distance and speed since the vessel's previous point."""
    return PipelineStages(spark, data_dir, search).diagnosed(*REPORT_COLUMNS)


def cleaning_verdicts(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return each point's data quality flags, to explain why a position was dropped."""
    diagnostics = PipelineStages(spark, data_dir, search).diagnosed(*RULE_INPUT_COLUMNS)
    return cleaning.with_quality_flags(diagnostics, search.cleaning).select(
        *POSITION_KEY, *QUALITY_FLAGS
    )


def moving_points(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return the cleaned positions of moving vessels in the area, used as input to encounter detection."""
    columns = (*REPORT_COLUMNS, *STEP_COLUMNS)
    return PipelineStages(spark, data_dir, search).moving(*columns).select(*columns)


def encounter_pairs(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Find all point pairs where two moving vessels were within the encounter radius and time tolerance."""
    stages = PipelineStages(spark, data_dir, search)
    return stages.pairs(stages.moving(*ENCOUNTER_DETAILS)).select(*ENCOUNTER_COLUMNS)


def ranked_encounters(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the closest encounters in rank order and write them to the candidate table."""
    stages = PipelineStages(spark, data_dir, search)
    candidates = stages.candidates(stages.moving(*ENCOUNTER_DETAILS))
    candidates = materialize(candidates.select("candidate_id", *ENCOUNTER_COLUMNS))
    exports.write_candidates(
        candidates, output_dir or new_output_folder(spark, "search")
    )
    return candidates


def _get_candidates_with_support(
    stages: PipelineStages, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates with their track support, and the moving points they were derived from."""
    points = stages.stored_moving("sog", *columns)
    return (
        support.candidate_support(
            stages.candidates(points), points, stages.search.thresholds
        ),
        points,
    )


def candidate_support(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Measure both vessels' track support around each candidate event and flag whether it is sufficient."""
    candidates, _ = _get_candidates_with_support(
        PipelineStages(spark, data_dir, search)
    )
    return candidates.select(
        "candidate_id",
        *VESSEL_PAIR_KEY,
        "event_timestamp",
        *SUPPORT_COLUMNS,
        "supported",
    )


def selected_event(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """The best candidate with enough track support, if there is one. Its summary is also written as JSON."""
    candidates, _ = _get_candidates_with_support(
        PipelineStages(spark, data_dir, search), *ENCOUNTER_DETAILS
    )
    event = materialize(
        support.selected_event(candidates).select(
            "candidate_id", *ENCOUNTER_COLUMNS, *SUPPORT_COLUMNS
        )
    )
    exports.EventExports(
        event, output_dir or new_output_folder(spark, "search")
    ).write_summary()
    return event


def selected_trajectory(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Return both vessels' tracks around the selected event and write them to a single CSV file."""
    candidates, points = _get_candidates_with_support(
        PipelineStages(spark, data_dir, search), *TRAJECTORY_COLUMNS
    )
    event = materialize(support.selected_event(candidates))
    trajectory = trajectories.candidate_trajectories(
        event, points, search.thresholds.window_s
    )
    trajectory = materialize(trajectory.select(*TRAJECTORY_COLUMNS))
    exports.EventExports(
        event, output_dir or new_output_folder(spark, "search")
    ).write_trajectory(trajectory)
    return trajectory


def _get_supported_trajectories(stages: PipelineStages) -> tuple[DataFrame, DataFrame]:
    """Return the supported candidates and their trajectories."""
    candidates, points = _get_candidates_with_support(stages, *TRAJECTORY_COLUMNS)
    supported = materialize(candidates.where("supported"))
    return supported, trajectories.candidate_trajectories(
        supported, points, stages.search.thresholds.window_s
    )


def candidate_trajectories(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Return both vessels' tracks around each supported candidate and write them to a CSV directory."""
    _, tracks = _get_supported_trajectories(PipelineStages(spark, data_dir, search))
    tracks = materialize(tracks.hint("rebalance", "candidate_id"))
    exports.write_csv(
        tracks,
        output_dir or new_output_folder(spark, "search"),
        exports.CANDIDATE_TRAJECTORIES,
    )
    return tracks


def track_endpoints(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return the label and the first and last positions of each supported candidate's tracks."""
    _, tracks = _get_supported_trajectories(PipelineStages(spark, data_dir, search))
    return trajectories.track_endpoints(tracks)


def trajectory_charts(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Render an SVG map of each supported candidate for analyst review."""
    return charts.render_trajectory_charts(
        *_get_supported_trajectories(PipelineStages(spark, data_dir, search))
    )


def stage_counts(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Count the rows and vessels remaining after each stage of the search."""
    stages = PipelineStages(spark, data_dir, search)
    points = stages.stored_moving()
    return funnel.compute_stage_counts(
        funnel.flag_stages(stages.reports(), search), points, stages.candidates(points)
    )


def multi_area_search(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Search each circular area and period in ``search_areas``, with the same results as separate runs."""
    stages = PipelineStages(spark, data_dir, search)
    reports = stages.reports(*RULE_INPUT_COLUMNS)
    areas = stages.table("search_areas")
    return variants.multi_area_search(
        reports, areas, search.cleaning, search.thresholds
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Run the search with each set of thresholds in ``search_settings`` as a sensitivity analysis."""
    stages = PipelineStages(spark, data_dir, search)
    return variants.threshold_sweep(
        stages.moving("sog"), stages.table("search_settings"), search.period
    )
