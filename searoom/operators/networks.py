"""Group vessels and episodes into connected components of the encounter graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searoom.functions.clock import time_bucket
from searoom.operators.components import connected_components, with_component
from searoom.operators.episodes import EPISODE_GAP_S, EPISODE_KEY, is_after_gap
from searoom.operators.joins import lookup_join
from searoom.operators.pairing import SIDES, VESSEL_PAIR_KEY, unpivot_pairs
from searoom.workspace import materialize, rename_materialized


def find_encounter_groups(pairs: DataFrame) -> DataFrame:
    """Return the partner count and group of each vessel in ``pairs``. A group's ID is its smallest MMSI."""
    edges = materialize(pairs.select(*VESSEL_PAIR_KEY).distinct())
    labels = connected_components(edges, *VESSEL_PAIR_KEY)
    groups = labels.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    partner_counts = (
        unpivot_pairs(edges).groupBy("mmsi").agg(F.count("*").alias("n_partners"))
    )
    members = lookup_join(
        labels.withColumnRenamed("node", "mmsi"), groups, ["component"]
    )
    return members.join(partner_counts, "mmsi").drop("component")


def _sessionize_episodes(episodes: DataFrame, gap_s: int) -> DataFrame:
    """Sessionize each vessel's episodes and return ``mmsi, slot, spell``, where ``spell`` is the session ID.

    A vessel's episodes that start in the same ``gap_s`` time bucket (``slot``) always share a session, so the window
    processes only one row per bucket.
    """
    buckets = materialize(
        unpivot_pairs(episodes)
        .groupBy("mmsi", "slot")
        .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
        .withColumn("slot_id", F.monotonically_increasing_id())
    )
    vessel_window = Window.partitionBy("mmsi").orderBy("slot")
    flagged_buckets = buckets.withColumn(
        "opening", F.when(is_after_gap(vessel_window, gap_s), F.col("slot_id"))
    )
    return materialize(
        flagged_buckets.select(
            "mmsi",
            "slot",
            F.last("opening", ignorenulls=True).over(vessel_window).alias("spell"),
        )
    )


def find_multi_vessel_situations(
    episodes: DataFrame, min_vessels: int = 3, gap_s: int = EPISODE_GAP_S
) -> DataFrame:
    """Find chains of episodes that share a vessel and are at most ``gap_s`` apart, keyed by their first episode.

    To avoid a self-join on episodes, each episode is treated as an edge between the sessions of its two vessels.
    """
    edges = materialize(episodes.withColumn("slot", time_bucket("start_ts", gap_s)))
    sessions = _sessionize_episodes(edges, gap_s)
    for side in SIDES:
        edges = lookup_join(
            edges,
            rename_materialized(sessions, f"mmsi_{side}", "slot", f"spell_{side}"),
            [f"mmsi_{side}", "slot"],
        )
    edges = materialize(edges)
    return (
        unpivot_pairs(
            with_component(
                edges, connected_components(edges, "spell_a", "spell_b"), "spell_a"
            )
        )
        .groupBy("component")
        .agg(
            F.min(F.struct("start_ts", *VESSEL_PAIR_KEY)).alias("first"),
            F.max("end_ts").alias("end_ts"),
            F.expr("count_if(side = 'a')").alias("n_episodes"),
            F.count_distinct("mmsi").alias("n_vessels"),
            F.min("min_separation_m").alias("min_separation_m"),
        )
        .where(F.col("n_vessels") >= min_vessels)
        .select(
            *(f"first.{column}" for column in EPISODE_KEY),
            "end_ts",
            "n_episodes",
            "n_vessels",
            "min_separation_m",
        )
    )
