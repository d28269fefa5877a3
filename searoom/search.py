"""End-to-end search job: read a directory of CSV files, find the closest supported encounter and export it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from searoom.config import DEFAULT_SEARCH, Search
from searoom.operators.charts import render_trajectory_charts
from searoom.operators.cleaning import extract_moving_points
from searoom.operators.encounters import encounter_pairs, rank_encounters
from searoom.operators.funnel import (
    preaggregate_stage_flags,
    flag_stages,
    compute_stage_counts,
)
from searoom.operators.positions import prune_report_columns
from searoom.operators.support import (
    candidate_support,
    summarize_events,
    selected_event,
)
from searoom.operators.trajectories import TRAJECTORY_COLUMNS, candidate_trajectories
from searoom.sources import exports
from searoom.sources.csv_archive import load_period
from searoom.workspace import materialize

log = logging.getLogger(__name__)


def search_archive(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    search: Search = DEFAULT_SEARCH,
) -> DataFrame:
    """Run :func:`search_reports` on the CSV files under ``archive_dir``, parsing them only once."""
    return search_reports(
        load_period(spark, archive_dir, search.period), output_dir, search
    )


def search_reports(
    reports: DataFrame, output_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Find the closest encounter between two moving vessels that both have enough track support.

    Returns the event summary: one row, or no rows if no candidate is supported. Stage counts and ranked candidates
    are written first so that an empty result can be debugged, followed by the event's trajectory, chart and
    summary. ``reports`` is scanned once, and rows outside the area are retained only as aggregate counts.
    """
    thresholds = search.thresholds
    reports = prune_report_columns(reports, *TRAJECTORY_COLUMNS)
    flagged_reports = materialize(
        preaggregate_stage_flags(flag_stages(reports, search))
    )
    positions = flagged_reports.where("area > 0").select(*reports.columns)
    points = materialize(
        extract_moving_points(positions, search.cleaning).select(*TRAJECTORY_COLUMNS)
    )
    candidates = materialize(
        rank_encounters(encounter_pairs(points, thresholds), thresholds.max_candidates)
    )
    exports.write_candidates(candidates, output_dir)

    counts = materialize(compute_stage_counts(flagged_reports, points, candidates))
    exports.write_csv(counts, output_dir, exports.STAGE_COUNTS)
    for stage, n_rows, n_vessels in counts.collect():
        log.info(
            "stage %s: %d rows%s",
            stage,
            n_rows,
            "" if n_vessels is None else f", {n_vessels} vessels",
        )

    event = materialize(
        selected_event(candidate_support(candidates, points, thresholds))
    )
    trajectory = materialize(candidate_trajectories(event, points, thresholds.window_s))
    event_exports = exports.EventExports(event, output_dir)
    event_exports.write_trajectory(trajectory)
    event_exports.write_chart(render_trajectory_charts(event, trajectory))
    event_exports.write_summary()
    return summarize_events(event)
