"""Jobs that profile vessels and vessel types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searoom.config import DEFAULT_SEARCH, Search
from searoom.operators import cleaning, echoes, shared_numbers, vessels
from searoom.operators.pairing import VESSEL_PAIR_KEY
from searoom.plans.stages import PipelineStages


def vessel_directory(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Resolve one name and type per vessel by majority vote over its noisy reports."""
    return PipelineStages(spark, data_dir, search).directory()


def vessel_noise_profile(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Summarize report rejection reasons per vessel, to identify faulty transponders and incorrect statuses."""
    stages = PipelineStages(spark, data_dir, search)
    flagged_points = cleaning.with_quality_flags(
        stages.diagnosed(*cleaning.RULE_INPUT_COLUMNS), search.cleaning
    )
    return vessels.compute_noise_profile(stages.in_area(), flagged_points)


def vessel_exposure(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Compute each vessel's episode count relative to its distance sailed."""
    stages = PipelineStages(spark, data_dir, search)
    points = stages.stored_moving("dt_prev", "step_km")
    return vessels.vessel_exposure(points, stages.episodes(points), search.cleaning)


def ship_type_matrix(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Aggregate episode counts and separation distances for each pair of ship types."""
    stages = PipelineStages(spark, data_dir, search)
    return vessels.ship_type_matrix(
        stages.episodes().select(*VESSEL_PAIR_KEY, "min_separation_m"),
        stages.directory(),
    )


def approx_track_quantiles(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Estimate speed and reporting interval quantiles per vessel type, to help evaluate the cleaning rules."""
    stages = PipelineStages(spark, data_dir, search)
    return vessels.compute_track_quantiles(stages.diagnosed("sog"), stages.directory())


def shared_mmsi_days(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Find the days on which multiple vessels used the same MMSI concurrently."""
    diagnostics = cleaning.track_diagnostics(
        PipelineStages(spark, data_dir, search).valid()
    )
    return shared_numbers.detect_shared_mmsi_days(diagnostics, search.cleaning)


def split_shared_mmsi(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Split the points from shared-MMSI days into strands, each a plausible track for a single vessel."""
    diagnostics = cleaning.track_diagnostics(
        PipelineStages(spark, data_dir, search).valid()
    )
    return shared_numbers.split_into_strands(diagnostics, search.cleaning)


def echo_numbers(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Detect corrupted MMSIs that only duplicate another vessel's positions, causing false close encounters."""
    return echoes.detect_echo_mmsis(PipelineStages(spark, data_dir, search).fixes())
