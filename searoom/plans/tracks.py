"""Jobs that process individual vessel tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searoom.config import DEFAULT_SEARCH, Search
from searoom.operators import anchoring, shaping, similarity, tracks, zones
from searoom.operators.positions import POSITION_KEY
from searoom.operators.timeline import BLOCK_COLUMN
from searoom.plans.stages import PipelineStages
from searoom.workspace import materialize


def track_fixes(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return worldwide fixes, including stationary ones, dropping each isolated outlier but not the next point."""
    return (
        PipelineStages(spark, data_dir, search)
        .fixes("nav_status", "sog", "cog")
        .drop(BLOCK_COLUMN)
    )


def track_segments(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return each track's continuous segments, with the distance sailed and the direct start-to-end distance."""
    segments = tracks.track_segments(
        PipelineStages(spark, data_dir, search).segmented()
    )
    return segments.select(
        *tracks.SEGMENT_KEY,
        "segment_end",
        "segment_no",
        "n_fixes",
        "distance_km",
        "direct_km",
    )


def reporting_gaps(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Find intervals with no reports from a vessel, during which an encounter may have been missed."""
    return PipelineStages(spark, data_dir, search).gaps()


def resampled_tracks(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Resample all tracks to a common one-minute time grid."""
    return tracks.resampled_tracks(PipelineStages(spark, data_dir, search).segmented())


def vessel_stops(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Find vessel stops of at least ten minutes, with the drift distance during each stop."""
    rules = search.cleaning
    fixes = materialize(PipelineStages(spark, data_dir, search).fixes("sog"))
    return tracks.with_drift(
        tracks.vessel_stops(tracks.with_segments(fixes, rules), rules), fixes, rules
    )


def zone_visits(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return each vessel's entry and exit times for each charted zone."""
    stages = PipelineStages(spark, data_dir, search)
    return zones.zone_visits(stages.segmented(), stages.table("sea_zones"))


def harbour_flows(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Compute the trip count and typical duration for each origin-destination pair of harbours."""
    stages = PipelineStages(spark, data_dir, search)
    return zones.compute_zone_flows(
        zones.zone_visits(
            stages.segmented(),
            zones.filter_zones_by_kind(stages.table("sea_zones"), "harbour"),
        )
    )


def requested_trajectories(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return the track around the requested timestamp for each request in ``track_requests``."""
    stages = PipelineStages(spark, data_dir, search)
    requests = stages.table("track_requests")
    trajectories = tracks.requested_trajectories(
        requests, stages.fixes("sog", "cog", of=requests), search.period
    )
    return trajectories.select(
        "request_id", *POSITION_KEY, "sog", "cog", "offset_seconds"
    )


def position_at_time(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return each requested vessel's position at the requested timestamp, with the freshness of the data."""
    stages = PipelineStages(spark, data_dir, search)
    requests = stages.table("track_requests")
    positions = tracks.position_at_time(
        requests, stages.fixes(of=requests), search.cleaning
    )
    return positions.select("request_id", "position.*")


def reanchored_tracks(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Validate each point in the area against the last accepted point.

    This rejects a run of consecutive outliers without rejecting the valid point that follows it.
    """
    points = PipelineStages(spark, data_dir, search).in_area().distinct()
    return anchoring.validate_against_anchors(points, search.cleaning)


def smoothed_tracks(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Smooth tracks to reduce receiver noise, making distances of a few metres more reliable."""
    return shaping.smooth_tracks(PipelineStages(spark, data_dir, search).segmented())


def simplified_tracks(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Simplify tracks with a 25 m error tolerance, for storage and charting."""
    return shaping.simplify_tracks(PipelineStages(spark, data_dir, search).segmented())


def similar_tracks(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Match each segment to another vessel's segment with a similar spatial footprint."""
    return similarity.find_similar_tracks(
        similarity.compute_footprints(
            PipelineStages(spark, data_dir, search).segmented(), search.area
        )
    )
