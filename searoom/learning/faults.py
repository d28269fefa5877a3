"""Train a classifier on analyst labels to detect faulty positions, including jumps too small for the speed filter."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import Cleaning
from searoom.functions import motion
from searoom.functions.clock import seconds_between
from searoom.functions.projection import with_columns_once
from searoom.learning.forests import ForestClassifier
from searoom.operators.joins import lookup_join
from searoom.operators.positions import POINT_COLUMNS, POSITION_KEY
from searoom.operators.timeline import Timeline
from searoom.workspace import materialize

# Consecutive faulty positions can be mutually consistent, so each point is also compared with more distant neighbours.
_NEIGHBOUR_PAIRS = (
    ("prev", "next"),
    ("prev2", "next2"),
    ("prev3", "next3"),
    ("prev4", "next4"),
)


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_faulty`` label for each reviewed position."""
    labelled_reviews = reviews.where("is_faulty IS NOT NULL")
    return labelled_reviews.groupBy(*POSITION_KEY).agg(
        F.max_by("is_faulty", "review_id").alias("is_faulty")
    )


def _relative_to_point(neighbour: str) -> Column:
    """Return a neighbour's time and position offsets, with the point's reported velocity or else the neighbour's."""
    return F.struct(
        seconds_between("ts", f"{neighbour}.ts").alias("seconds"),
        motion.offset_m("", f"{neighbour}.").alias("offset"),
        F.coalesce("velocity", f"{neighbour}.velocity").alias("velocity"),
    )


def _vector_norm_sql(component_template: str) -> str:
    """Build the SQL for a vector's norm from a component template, where ``{way}`` stands for east or north."""
    return f"hypot({component_template.format(way='east')}, {component_template.format(way='north')})"


def _residual_expressions() -> dict[str, str]:
    """Return SQL expressions for a point's residuals relative to its ``before`` and ``after`` neighbours."""
    sides = ("before", "after")
    dead_reckoning_errors = ", ".join(
        _vector_norm_sql(f"{s}.offset.{{way}} - {s}.velocity.{{way}} * {s}.seconds")
        for s in sides
    )
    implied_speeds = ", ".join(
        _vector_norm_sql(f"{s}.offset.{{way}}") + f" / (abs({s}.seconds) + 0.5D)"
        for s in sides
    )
    scaled_interpolation_error = _vector_norm_sql(
        "before.offset.{way} * after.seconds - after.offset.{way} * before.seconds"
    )
    return {
        "least_unexplained": f"least({dead_reckoning_errors})",
        "most_unexplained": f"greatest({dead_reckoning_errors})",
        "least_speed": f"least({implied_speeds})",
        "off_line": f"try_divide({scaled_interpolation_error}, after.seconds - before.seconds)",
    }


def _with_features(points: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add features to points that have the ``_NEIGHBOUR_PAIRS`` columns. Return the DataFrame and the feature names."""
    base_features = {
        "reported_speed": motion.vector_norm("velocity"),
        "seconds_to_nearest": F.least(
            seconds_between("prev.ts", "ts"), seconds_between("ts", "next.ts")
        ),
        "seconds_to_farthest": F.greatest(
            seconds_between("prev.ts", "ts"), seconds_between("ts", "next.ts")
        ),
    }
    features_df = points.withColumns(base_features)
    feature_columns = list(base_features)
    for lag, (before, after) in enumerate(_NEIGHBOUR_PAIRS, start=1):
        neighbour_columns = {
            "before": _relative_to_point(before),
            "after": _relative_to_point(after),
        }
        residuals = {
            f"{name}_{lag}": F.expr(expression)
            for name, expression in _residual_expressions().items()
        }
        features_df = with_columns_once(
            features_df.withColumns(neighbour_columns), residuals
        )
        feature_columns += residuals
    return features_df, feature_columns


def score_faults(
    points: DataFrame, reviews: DataFrame, rules: Cleaning, split_ts: datetime
) -> DataFrame:
    """Train on the labelled points before ``split_ts``, and return all later points with their label and ``fault_score``."""
    is_before_split = F.col("ts") < F.lit(split_ts)
    points = points.withColumn("velocity", motion.reported_velocity(rules))
    points = lookup_join(points, get_latest_labels(reviews), POSITION_KEY, how="left")
    with_neighbours = Timeline(order=POINT_COLUMNS).with_neighbours(
        points, [*POINT_COLUMNS, "velocity"], reach=len(_NEIGHBOUR_PAIRS)
    )
    features_df, feature_columns = _with_features(
        with_neighbours.where(~is_before_split | F.isnotnull("is_faulty"))
    )
    features_df = materialize(
        features_df.select(*POSITION_KEY, "is_faulty", *feature_columns)
    )
    classifier = ForestClassifier(
        features_df.where(is_before_split), feature_columns, "is_faulty"
    )
    scored = classifier.with_probability(
        features_df.where(~is_before_split), True, "fault_score"
    )
    return scored.select(*POSITION_KEY, "is_faulty", "fault_score")
