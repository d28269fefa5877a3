"""Streaming jobs run against a replay of the recorded feed. Each returns its output table when the replay ends."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from searoom.config import DEFAULT_SEARCH, Search
from searoom.operators.positions import prune_report_columns
from searoom.sources.tables import read_table
from searoom.streaming.feed import Feed
from searoom.streaming.monitors import (
    AreaTraffic,
    DistinctReports,
    FeedJob,
    LatestPositions,
    SilenceAlerts,
)
from searoom.streaming.search import (
    CandidateLeaderboard,
    EncounterAlerts,
    EncounterEpisodes,
    MovingPoints,
)
from searoom.workspace import new_output_folder, new_scratch_folder

# How far past the period end the replay advances event time, so that all windows, reporting gaps and episodes close.
WATERMARK_FLUSH_OFFSET = timedelta(days=365)


def _replay_feed(
    kind: type[FeedJob],
    spark: SparkSession,
    data_dir: str,
    search: Search,
    output_dir: str | None,
) -> DataFrame:
    """Replay the feed through a job, stopping it after each batch and resuming from its checkpoint for the next."""
    feed = Feed(spark, new_scratch_folder(spark, "feed"))
    job = kind(feed.read(), output_dir or new_output_folder(spark, "stream"), search)
    reports = prune_report_columns(
        read_table(spark, data_dir, "ais_reports"), *kind.NEEDS
    )
    for _ in feed.replay(reports, search.period.end + WATERMARK_FLUSH_OFFSET):
        job.catch_up()
    return job.read()


def stream_dedupe_reports(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate on-time positions and route late-arriving reports to a separate table."""
    return _replay_feed(DistinctReports, spark, data_dir, search, output_dir)


def stream_moving_points(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean the feed incrementally, validating each point against its predecessor in event time."""
    return _replay_feed(MovingPoints, spark, data_dir, search, output_dir)


def stream_encounter_alerts(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit one alert per encounter found in the on-time reports."""
    return _replay_feed(EncounterAlerts, spark, data_dir, search, output_dir)


def stream_encounter_episodes(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit each episode once, after the two vessels have separated."""
    return _replay_feed(EncounterEpisodes, spark, data_dir, search, output_dir)


def stream_candidate_board(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the closest candidates and the selected event as reports arrive."""
    return _replay_feed(CandidateLeaderboard, spark, data_dir, search, output_dir)


def stream_area_traffic(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate traffic in the search area over 20-minute sliding windows."""
    return _replay_feed(AreaTraffic, spark, data_dir, search, output_dir)


def stream_latest_positions(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest known position of each vessel."""
    return _replay_feed(LatestPositions, spark, data_dir, search, output_dir)


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit an alert when a vessel that was under way has not reported for 30 minutes."""
    return _replay_feed(SilenceAlerts, spark, data_dir, search, output_dir)
