"""Machine learning jobs. Supervised models train on data before ``split`` and score the data after it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from searoom.config import DEFAULT_SEARCH, Search, utc_midnight
from searoom.learning import (
    anomalies,
    dark,
    faults,
    forecast,
    lanes,
    risk,
    routes,
    ship_types,
)
from searoom.operators import cleaning, tracks
from searoom.plans.stages import PipelineStages

TRAIN_TEST_CUTOFF = utc_midnight(2021, 12, 22)


def faulty_fix_classifier(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    split: datetime = TRAIN_TEST_CUTOFF,
) -> DataFrame:
    """Predict the probability that each position is faulty, training on analyst labels from ``fix_reviews``."""
    stages = PipelineStages(spark, data_dir, search)
    points = cleaning.deduplicate_positions(
        stages.valid("sog", "cog").drop("nav_status", "vessel_name")
    )
    return faults.score_faults(
        points, stages.table("fix_reviews"), search.cleaning, split
    )


def ship_type_classifier(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    split: datetime = TRAIN_TEST_CUTOFF,
) -> DataFrame:
    """Predict the ship type of vessels that are new or have no declared type, using only movement features."""
    stages = PipelineStages(spark, data_dir, search)
    fixes = tracks.track_fixes(
        stages.valid(*ship_types.INPUT_COLUMNS).select(
            "mmsi", *ship_types.INPUT_COLUMNS
        ),
        search.cleaning,
    )
    return ship_types.predict_ship_types(
        fixes, stages.directory(), search.cleaning, split
    )


def position_forecast(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    split: datetime = TRAIN_TEST_CUTOFF,
) -> DataFrame:
    """Forecast the vessel's position five minutes after each moving point."""
    return forecast.forecast_positions(
        PipelineStages(spark, data_dir, search).moving("sog", "cog"),
        search.cleaning,
        split,
    )


def incident_risk_model(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    split: datetime = TRAIN_TEST_CUTOFF,
) -> DataFrame:
    """Predict the probability that each episode is reported as an incident, to prioritize review."""
    stages = PipelineStages(spark, data_dir, search)
    episodes = stages.episodes_with_motion()
    return risk.score_risk(
        episodes,
        stages.fixes("sog", "cog"),
        stages.table("incident_reports"),
        search.cleaning,
        split,
    )


def route_clusters(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Cluster the area's longer segments into at most 20 routes by their start and end positions."""
    return routes.cluster_routes(
        PipelineStages(spark, data_dir, search).segmented(), search.area
    )


def anomalous_tracks(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Score each segment's deviation from the typical speed and course for its location and vessel type."""
    stages = PipelineStages(spark, data_dir, search)
    return anomalies.score_track_anomalies(
        stages.segmented("sog", "cog"), stages.directory(), search.area, search.cleaning
    )


def lane_network(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Infer the area's shipping lanes, one row per direction, with their end junctions and associated episodes."""
    stages = PipelineStages(spark, data_dir, search)
    return lanes.learn_lanes(
        stages.segmented(), stages.episodes(), search.area
    ).as_one_table()


def dark_encounter_likelihood(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    min_likelihood: float = dark.MIN_LIKELIHOOD,
) -> DataFrame:
    """Find likely unobserved encounters in each reporting gap, and report how much of the gap cannot be assessed."""
    return dark.find_dark_encounters(
        PipelineStages(spark, data_dir, search).fixes("sog", "cog"),
        search,
        min_likelihood,
    )
