"""Jobs that aggregate traffic in the search area on spatial grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searoom.config import DEFAULT_SEARCH, Search
from searoom.operators import traffic
from searoom.operators.cleaning import RULE_INPUT_COLUMNS
from searoom.plans.stages import PipelineStages
from searoom.workspace import new_output_folder


def space_time_cells(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Project moving points to local planar coordinates (km) and bucket them by minute and 125 m cell."""
    return traffic.space_time_cells(
        PipelineStages(spark, data_dir, search).moving(), search.area
    ).drop("latitude", "longitude")


def neighbourhood_traffic(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Measure traffic density by counting points and vessels in each occupied cell and its neighbours."""
    return traffic.neighbourhood_traffic(space_time_cells(spark, data_dir, search))


def encounter_hotspots(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Compute traffic volume and episode rate on a 1 km grid."""
    stages = PipelineStages(spark, data_dir, search)
    points = stages.stored_moving()
    return traffic.encounter_hotspots(points, stages.episodes(points), search.area)


def search_coverage(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Identify where reports are too sparse to detect encounters, so low coverage is not mistaken for low risk."""
    return traffic.search_coverage(
        PipelineStages(spark, data_dir, search).in_area(*RULE_INPUT_COLUMNS), search
    )


def approx_vessel_counts(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write vessel sketches, then roll them up into approximate counts per 10 km cell and day, with all totals."""
    path = f"{output_dir or new_output_folder(spark, 'traffic')}/vessel_sketches"
    sketches = traffic.build_vessel_sketches(
        PipelineStages(spark, data_dir, search).in_area(), search.area
    )
    sketches.write.mode("overwrite").parquet(path)
    return traffic.roll_up_sketches(spark.read.schema(sketches.schema).parquet(path))
