"""Predict a vessel's type from its movement features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.config import Cleaning
from searoom.functions.clock import seconds_between
from searoom.functions.geo import (
    angle_between,
    distance_km_from,
    speed_in_knots,
    valid_direction_or_null,
)
from searoom.functions.text import UNKNOWN_TYPE
from searoom.learning.forests import ForestClassifier
from searoom.operators.cleaning import nullify_implausible_speed
from searoom.operators.positions import POINT_COLUMNS
from searoom.operators.timeline import Timeline
from searoom.operators.tracks import is_same_segment
from searoom.workspace import materialize

# The only fix columns the model may use. Names, statuses and declared types would cause label leakage.
INPUT_COLUMNS = (*POINT_COLUMNS, "sog", "cog", "heading")
MIN_FIXES = 20


def build_movement_profiles(fixes: DataFrame, rules: Cleaning) -> DataFrame:
    """Aggregate speed, course, position and reporting-interval features per vessel with at least ``MIN_FIXES`` fixes."""
    lagged_fixes = Timeline().with_neighbours(fixes, [*POINT_COLUMNS, "cog"])
    lagged_fixes = lagged_fixes.withColumn(
        "prev", F.when(is_same_segment("prev.", "", rules), F.col("prev"))
    )
    interval = seconds_between("prev.ts", "ts")
    speed = F.coalesce(
        nullify_implausible_speed(rules),
        speed_in_knots(distance_km_from("prev"), interval),
    )
    is_under_way = F.col("speed") >= 2 * rules.min_moving_knots
    course = valid_direction_or_null("cog")
    metrics = {
        "cruising": F.when(is_under_way, F.col("speed")),
        "turn": F.when(
            is_under_way,
            F.log1p(angle_between(course, valid_direction_or_null("prev.cog"))),
        ),
        "leeway": F.when(
            is_under_way,
            F.log1p(angle_between(course, valid_direction_or_null("heading"))),
        ),
        "interval": F.when(is_under_way, F.log(interval)),
        "latitude": F.col("latitude"),
        "longitude": F.col("longitude"),
    }
    return (
        lagged_fixes.withColumn("speed", speed)
        .withColumns(metrics)
        .groupBy("mmsi")
        .agg(
            F.count("*").alias("n_fixes"),
            (F.count("cruising") / F.count("*")).alias("share_under_way"),
            (F.count(valid_direction_or_null("heading")) / F.count("*")).alias(
                "share_with_heading"
            ),
            F.max(nullify_implausible_speed(rules)).alias("top_speed"),
            *(F.avg(name).alias(f"mean_{name}") for name in metrics),
            *(F.stddev_pop(name).alias(f"spread_{name}") for name in metrics),
        )
        .where(F.col("n_fixes") >= MIN_FIXES)
    )


def predict_ship_types(
    fixes: DataFrame, vessel_directory: DataFrame, rules: Cleaning, split_ts: datetime
) -> DataFrame:
    """Train on vessels of known type first seen before ``split_ts`` and predict the type of the rest."""
    profiles = build_movement_profiles(fixes, rules)
    feature_columns = [column for column in profiles.columns if column != "mmsi"]
    is_train = (F.col("first_ts") < F.lit(split_ts)) & (
        F.col("vessel_type") != UNKNOWN_TYPE
    )
    labels = vessel_directory.select(
        "mmsi", F.col("vessel_type").alias("declared_type"), is_train.alias("teaches")
    )
    vessels = materialize(profiles.join(labels, "mmsi"))
    forest = ForestClassifier(
        vessels.where("teaches"), feature_columns, "declared_type"
    )
    predictions = forest.with_prediction(
        vessels.where("NOT teaches"), UNKNOWN_TYPE, "predicted_type"
    )
    return predictions.select("mmsi", "declared_type", "predicted_type")
