"""Count the rows and vessels remaining after each stage of a search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.config import Search
from searoom.functions.clock import is_in_period
from searoom.functions.projection import with_columns_once
from searoom.operators.positions import has_valid_position, in_area

# Funnel stages in order, mapped to whether the stage reports a vessel count.
STAGES = {
    "month": True,
    "valid": False,
    "area": True,
    "moving": True,
    "candidates": False,
}


def flag_stages(reports: DataFrame, search: Search) -> DataFrame:
    """Filter reports to the search period and add 0/1 flags for the ``month``, ``valid`` and ``area`` stages."""
    conditions = {
        "month": F.lit(True),
        "valid": has_valid_position(),
        "area": has_valid_position() & in_area(search.area),
    }
    flags = {
        stage: F.when(condition, 1).otherwise(0)
        for stage, condition in conditions.items()
    }
    return with_columns_once(reports.where(is_in_period(search.period)), flags)


def preaggregate_stage_flags(flagged: DataFrame) -> DataFrame:
    """Deduplicate in-area reports and collapse all other reports to one row per vessel, summing the stage flags."""
    detail_columns = [
        column for column in flagged.columns if column not in ("mmsi", *STAGES)
    ]
    masked_columns = (
        F.when(F.col("area") > 0, F.col(column)).alias(column)
        for column in detail_columns
    )
    stage_sums = (
        F.sum(stage).alias(stage) for stage in STAGES if stage in flagged.columns
    )
    return flagged.groupBy("mmsi", *masked_columns).agg(*stage_sums)


def compute_stage_counts(
    flagged: DataFrame, points: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute one row of counts per stage in a single pass over flagged reports, moving points and ranked candidates.

    All reports with a null MMSI count as one vessel.
    """
    for stage_df in (
        points.selectExpr("mmsi", "1 AS moving"),
        candidates.selectExpr("1 AS candidates"),
    ):
        flagged = flagged.unionByName(stage_df, allowMissingColumns=True)
    counts_by_vessel = flagged.groupBy("mmsi").agg(
        *(F.sum(stage).alias(stage) for stage in STAGES)
    )
    totals = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.coalesce(F.sum(stage), F.lit(0)).alias("n_rows"),
            (
                F.count_if(F.col(stage) > 0)
                if counts_vessels
                else F.lit(None).cast("bigint")
            ).alias("n_vessels"),
        )
        for stage, counts_vessels in STAGES.items()
    ]
    return counts_by_vessel.agg(F.array(*totals).alias("stages")).select(
        F.inline("stages")
    )
