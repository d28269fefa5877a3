"""Alternative encounter rankings: per day, per vessel pair, and excluding routine close approaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.config import Thresholds
from searoom.functions.clock import to_utc_date
from searoom.operators.encounters import SUMMARY_COLUMNS, ranking_struct, ranking_order
from searoom.operators.pairing import VESSEL_PAIR_KEY
from searoom.operators.ranking import with_row_number, top_n
from searoom.operators.support import encounter_support
from searoom.operators.vessels import with_pair_vessel_details
from searoom.operators.zones import filter_zones_by_kind, filter_outside_zones
from searoom.workspace import materialize

# Zone kinds and vessel types for which close approaches are routine.
SHELTERED_ZONES = ("harbour", "anchorage")
SERVICE_TYPES = ("tug", "pilot", "sar")


def daily_closest_events(encounters: DataFrame) -> DataFrame:
    """Return the encounter count, supported count and top-ranked supported encounter for each UTC day."""
    return (
        encounters.groupBy(to_utc_date("event_timestamp").alias("event_date"))
        .agg(
            F.count("*").alias("n_encounters"),
            F.count_if("supported").alias("n_supported"),
            F.min(F.when(F.col("supported"), ranking_struct(*SUMMARY_COLUMNS))).alias(
                "best"
            ),
        )
        .select(
            "event_date",
            "n_encounters",
            "n_supported",
            *(f"best.{column}" for column in SUMMARY_COLUMNS),
        )
    )


def closest_vessel_pairs(pairs: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` distinct vessel pairs, ranked by their closest encounter."""
    best_per_pair = (
        pairs.groupBy(*VESSEL_PAIR_KEY, to_utc_date("event_timestamp"))
        .agg(
            F.min(ranking_struct(*SUMMARY_COLUMNS)).alias("best"),
            F.count("*").alias("n_encounters"),
        )
        .groupBy(*VESSEL_PAIR_KEY)
        .agg(
            F.min("best").alias("best"),
            F.sum("n_encounters").alias("n_encounters"),
            F.count("*").alias("n_days"),
        )
        .select("best.*", "n_encounters", "n_days")
    )
    return top_n(best_per_pair, n, ranking_order(), "pair_rank").select(
        "pair_rank", *SUMMARY_COLUMNS, "n_encounters", "n_days"
    )


def open_water_encounters(
    episodes: DataFrame,
    points: DataFrame,
    vessel_directory: DataFrame,
    zones: DataFrame,
    thresholds: Thresholds,
) -> DataFrame:
    """Rank all supported episodes by closest approach, excluding sheltered zones and service vessels."""
    open_water = filter_outside_zones(
        materialize(episodes), filter_zones_by_kind(zones, *SHELTERED_ZONES)
    ).select("start_ts", "closest.*")
    non_service = with_pair_vessel_details(open_water, vessel_directory).where(
        ~F.col("type_a").isin(*SERVICE_TYPES) & ~F.col("type_b").isin(*SERVICE_TYPES)
    )
    supported = encounter_support(non_service, points, thresholds).where("supported")
    return with_row_number(supported, ranking_order(), "episode_rank").selectExpr(
        "episode_rank",
        *VESSEL_PAIR_KEY,
        "start_ts",
        "name_a",
        "name_b",
        "event_timestamp AS closest_ts",
        "separation_m AS min_separation_m",
    )
