"""Detect echo MMSIs: corrupted identifiers that duplicate another vessel's positions and look like collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.operators.joins import lookup_join
from searoom.operators.pairing import VESSEL_PAIR_KEY, find_nearby_pairs
from searoom.operators.positions import POSITION_KEY
from searoom.operators.ranking import first_per_group
from searoom.workspace import propagate_size_bound, materialize, rename_materialized

# Maximum distance between matching fixes in the same second, and minimum fraction of an MMSI's fixes that must match.
ECHO_RADIUS_M = 30.0
MIN_ECHO_SHARE = 0.75


def detect_echo_mmsis(
    fixes: DataFrame, radius_m: float = ECHO_RADIUS_M, min_share: float = MIN_ECHO_SHARE
) -> DataFrame:
    """Return MMSIs whose fixes mostly coincide with those of a single vessel with more fixes, given in ``echo_of``."""
    fixes = materialize(propagate_size_bound(fixes.select(*POSITION_KEY), fixes, 1))
    fix_counts = materialize(fixes.groupBy("mmsi").agg(F.count("*").alias("n_fixes")))
    pair_stats = (
        find_nearby_pairs(fixes, radius_m, tolerance_s=0)
        .groupBy(*VESSEL_PAIR_KEY)
        .agg(
            F.count("*").alias("n_echoes"),
            F.avg("separation_m").alias("mean_offset_m"),
            F.min("ts_a").alias("first_ts"),
            F.max("ts_a").alias("last_ts"),
        )
        .selectExpr("*", "stack(2, mmsi_a, mmsi_b, mmsi_b, mmsi_a) AS (mmsi, echo_of)")
    )
    candidates = lookup_join(pair_stats, fix_counts, ["mmsi"]).where(
        f"n_echoes >= {min_share} * n_fixes"
    )
    echoes = lookup_join(
        candidates,
        rename_materialized(fix_counts, "echo_of", "n_original"),
        ["echo_of"],
    ).where("n_original > n_fixes")
    return first_per_group(
        echoes, ["mmsi"], [F.desc("n_echoes"), F.desc("n_original"), "echo_of"]
    ).select(
        "mmsi", "echo_of", "n_fixes", "n_echoes", "mean_offset_m", "first_ts", "last_ts"
    )
