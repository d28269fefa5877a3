"""Sessionize encounters into episodes, with one row per run of encounters between two vessels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from searoom.functions.clock import time_bucket
from searoom.operators.encounters import ranking_struct
from searoom.operators.pairing import VESSEL_PAIR_KEY

# Session timeout: an episode ends when a vessel pair has no encounter for longer than this.
EPISODE_GAP_S = 600
EPISODE_KEY = (*VESSEL_PAIR_KEY, "start_ts")
EPISODE_COLUMNS = (
    *EPISODE_KEY,
    "end_ts",
    "n_pairs",
    "closest_ts",
    "min_separation_m",
    "latitude",
    "longitude",
)


def is_after_gap(window: WindowSpec, gap_s: int) -> Column:
    """Check whether a period's ``start_ts`` is more than ``gap_s`` after the ``end_ts`` of all preceding periods."""
    max_previous_end = F.max(F.unix_seconds("end_ts")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(
        F.unix_seconds("start_ts") - max_previous_end > gap_s, F.lit(True)
    )


def to_episode_fragments(
    pairs: DataFrame, detail_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert each encounter to a single-encounter episode fragment for :func:`merge_fragments`."""
    return pairs.select(
        *VESSEL_PAIR_KEY,
        F.col("event_timestamp").alias("start_ts"),
        F.col("event_timestamp").alias("end_ts"),
        F.lit(1).cast("bigint").alias("n_pairs"),
        ranking_struct(
            "separation_m", "event_latitude", "event_longitude", *detail_columns
        ).alias("closest"),
    )


def merge_fragments(fragments: DataFrame, gap_s: int = EPISODE_GAP_S) -> DataFrame:
    """Merge each vessel pair's fragments that are at most ``gap_s`` apart. The result can be merged again.

    Fragments that start in the same ``gap_s`` time bucket always belong to one episode. They are pre-aggregated
    before the shuffle, so the window processes only one row per bucket even for vessels that stay close indefinitely.
    """
    aggregations = (
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("n_pairs").alias("n_pairs"),
        F.min("closest").alias("closest"),
    )
    pair_window = Window.partitionBy(*VESSEL_PAIR_KEY).orderBy("start_ts")
    return (
        fragments.groupBy(
            *VESSEL_PAIR_KEY, time_bucket("start_ts", gap_s).alias("slot")
        )
        .agg(*aggregations)
        .withColumn("opens", is_after_gap(pair_window, gap_s))
        .withColumn("episode_no", F.count_if("opens").over(pair_window))
        .groupBy(*VESSEL_PAIR_KEY, "episode_no")
        .agg(*aggregations)
        .drop("episode_no")
    )


def with_closest_approach(episodes: DataFrame) -> DataFrame:
    """Add the timestamp, separation and position of the closest approach."""
    return episodes.selectExpr(
        "*",
        "closest.event_timestamp AS closest_ts",
        "closest.separation_m AS min_separation_m",
        "closest.event_latitude AS latitude",
        "closest.event_longitude AS longitude",
    )


def encounter_episodes(
    pairs: DataFrame, detail_columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``EPISODE_COLUMNS`` and a ``closest`` struct with the top-ranked encounter and its ``detail_columns``."""
    return with_closest_approach(
        merge_fragments(to_episode_fragments(pairs, detail_columns))
    )
