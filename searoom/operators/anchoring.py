"""Reject position jumps by comparing each point with the last accepted point (its anchor), not the previous one.

Each decision depends on the preceding one along the whole track. Three steps parallelise this while keeping the result
exact. First, each time block is evaluated for every possible initial anchor; usually there is only one. Next, these
few outcomes per block are chained per vessel to resolve the actual initial anchors. Finally, each block is validated
from its resolved anchor. All three steps stream their rows, so no block is ever held in memory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.config import Cleaning
from searoom.functions.clock import HOUR_S
from searoom.functions.geo import distance_km, speed_in_knots
from searoom.kernels import anchors
from searoom.operators.groups import repartition_and_sort
from searoom.workspace import materialize


def _point_schema(prefix: str = "") -> str:
    return f"{prefix}second BIGINT, {prefix}latitude DOUBLE, {prefix}longitude DOUBLE"


def validate_against_anchors(
    points: DataFrame, rules: Cleaning, block_s: int = 2 * HOUR_S
) -> DataFrame:
    """Return each distinct point with its anchor's timestamp, the implied speed from it, and an ``accepted`` flag.

    A point is accepted if it is later than its anchor and either implies a plausible speed or follows a long
    reporting gap.
    """
    limits = (rules.max_implied_knots, rules.max_gap_s)
    partition_keys = ["mmsi", "block"]
    sort_keys = ["second", "latitude", "longitude"]
    points = materialize(
        points.selectExpr("mmsi", "unix_seconds(ts) AS second", "latitude", "longitude")
    )
    block_sql = f"floor(second / {block_s})"

    with_lookback = points.selectExpr(
        "*",
        f"explode(sequence({block_sql}, floor((second + {rules.max_gap_s}) / {block_s}))) AS block",
    ).selectExpr("*", f"block = {block_sql} AS own")
    row_schema = f"mmsi BIGINT, {_point_schema()}, block BIGINT, own BOOLEAN"
    outcomes = repartition_and_sort(
        with_lookback, partition_keys, sort_keys
    ).mapInArrow(
        partial(anchors.outcomes, *limits),
        f"{row_schema}, fresh BOOLEAN, {_point_schema('entry_')}",
    )
    initial_anchors = repartition_and_sort(
        outcomes, ["mmsi"], ["block", F.desc("fresh")]
    ).mapInArrow(anchors.true_anchors, f"mmsi BIGINT, block BIGINT, {_point_schema()}")
    with_anchor = points.selectExpr(
        "*", f"{block_sql} AS block", "true AS own"
    ).unionByName(initial_anchors.selectExpr("*", "false AS own"))
    validated = repartition_and_sort(with_anchor, partition_keys, sort_keys).mapInArrow(
        partial(anchors.verdicts, *limits),
        f"{row_schema}, {_point_schema('anchor_')}, has_anchor BOOLEAN, accepted BOOLEAN",
    )

    anchor_second = F.when(F.col("has_anchor"), F.col("anchor_second"))
    anchor_distance_km = distance_km(
        "anchor_latitude", "anchor_longitude", "latitude", "longitude"
    )
    return validated.select(
        "mmsi",
        F.timestamp_seconds("second").alias("ts"),
        "latitude",
        "longitude",
        F.timestamp_seconds(anchor_second).alias("anchor_ts"),
        speed_in_knots(anchor_distance_km, F.col("second") - anchor_second).alias(
            "anchor_sog"
        ),
        "accepted",
    )
