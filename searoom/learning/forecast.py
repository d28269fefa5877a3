"""Forecast the position of a moving vessel a few minutes ahead.

Each point has several velocity estimates: the reported velocity, its rolling mean, and rolling means of the velocity
derived from positions. Rolling means work best on a steady course, and the latest report works best in a turn. Points
are therefore bucketed into regimes by how much the estimates disagree, and blend weights are fitted per regime.
"""

from __future__ import annotations

from datetime import datetime
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searoom.config import Cleaning
from searoom.functions import motion
from searoom.functions.clock import HOUR_S, seconds_between, add_seconds
from searoom.functions.geo import KNOT_IN_METRES_PER_SECOND
from searoom.operators.positions import POINT_COLUMNS, POSITION_KEY
from searoom.workspace import materialize

HORIZON_S = 300
# Maximum time by which a training example may exceed the horizon.
HORIZON_SLACK_S = 60
VELOCITY_ESTIMATE_COLUMNS = (
    "reported",
    "reported_lately",
    "sailed_lately",
    "sailed_longer",
)
# Short and long lookback windows, and the maximum time between points from which a velocity is derived.
LATELY_S, LONGER_S, MAX_STEP_S = 60, 180, 600
# Regime boundaries for the difference between reported and derived velocity, in metres per second.
DISAGREEMENT_THRESHOLDS = (0.1, 0.2, 0.4, 0.8, 2.0)
# Two extra regimes cover points where the reported or the derived velocity is missing.
NUM_REGIMES = len(DISAGREEMENT_THRESHOLDS) + 3
FIT_ITERATIONS = 4

_COMPONENTS = ("east", "north")
_BLOCK_S = 6 * HOUR_S
# Default weights for a regime without training examples, and the strength of regularization towards them.
_PRIOR = np.eye(len(VELOCITY_ESTIMATE_COLUMNS))[0]
_PRIOR_WEIGHT = 5.0


def estimate_velocities(
    points: DataFrame, rules: Cleaning, horizon_s: int
) -> DataFrame:
    """Return each point's key, ``regime`` and non-null ``VELOCITY_ESTIMATE_COLUMNS``, computed without lookahead.

    The ``origin`` struct holds the same values for the vessel's point about ``horizon_s`` earlier, if there is one.
    Together, the two points form a training example.
    """
    window = Window.partitionBy("mmsi", "block").orderBy("second")

    def rolling_sum(lookback_s: int, expression: str) -> Column:
        frames = (
            window.rangeBetween(Window.unboundedPreceding, end)
            for end in (0, -lookback_s)
        )
        current_sum, lagged_sum = (
            F.coalesce(F.sum(F.expr(expression)).over(frame), F.lit(0.0))
            for frame in frames
        )
        return current_sum - lagged_sum

    def rolling_mean(vector: str, weight: str, lookback_s: int) -> Column:
        total_weight = rolling_sum(lookback_s, f"if({vector} IS NULL, 0D, {weight})")
        means = (
            (
                rolling_sum(lookback_s, f"{vector}.{axis} * {weight}") / total_weight
            ).alias(axis)
            for axis in _COMPONENTS
        )
        return F.when(total_weight > 0, F.struct(*means))

    source_block = f"floor(unix_seconds(ts) / {_BLOCK_S})"
    last_block = f"floor((unix_seconds(ts) + {horizon_s + HORIZON_SLACK_S + LONGER_S + MAX_STEP_S}) / {_BLOCK_S})"
    max_speed = rules.max_implied_knots * KNOT_IN_METRES_PER_SECOND
    is_valid_step = (F.col("step_s") <= MAX_STEP_S) & (
        motion.vector_norm("sailed") <= max_speed
    )
    estimates = (
        points.select(*POSITION_KEY, motion.reported_velocity(rules).alias("reported"))
        .selectExpr(
            "*",
            "unix_seconds(ts) AS second",
            f"explode(sequence({source_block}, {last_block})) AS block",
        )
        .withColumn("prev", F.lag(F.struct(*POINT_COLUMNS)).over(window))
        .withColumns(
            {
                "sailed": motion.velocity_between("prev.", ""),
                "step_s": F.expr("second - unix_seconds(prev.ts)"),
            }
        )
        .withColumn("sailed", F.when(is_valid_step, F.col("sailed")))
        .withColumns(
            {
                "reported_lately": rolling_mean("reported", "1", LATELY_S),
                "sailed_lately": rolling_mean("sailed", "step_s", LATELY_S),
                "sailed_longer": rolling_mean("sailed", "step_s", LONGER_S),
            }
        )
    )
    disagreement = motion.vector_distance("reported", "sailed_longer")
    regime = (
        F.when(F.isnull("reported"), NUM_REGIMES - 1)
        .when(F.isnull("sailed_longer"), NUM_REGIMES - 2)
        .otherwise(
            sum(
                (disagreement > threshold).cast("int")
                for threshold in DISAGREEMENT_THRESHOLDS
            )
        )
    )
    filled = (
        F.coalesce(name, *VELOCITY_ESTIMATE_COLUMNS, motion.zero_velocity()).alias(name)
        for name in VELOCITY_ESTIMATE_COLUMNS
    )
    origin_window = window.rangeBetween(Window.unboundedPreceding, -horizon_s)
    is_recent = seconds_between("origin.ts", "ts") <= horizon_s + HORIZON_SLACK_S
    return (
        estimates.select(
            *POSITION_KEY, "block", "second", regime.alias("regime"), *filled
        )
        .withColumn(
            "origin",
            F.last(F.struct(*POINT_COLUMNS, "regime", *VELOCITY_ESTIMATE_COLUMNS)).over(
                origin_window
            ),
        )
        .where(f"block = {source_block}")
        .select(
            *POSITION_KEY,
            "regime",
            *VELOCITY_ESTIMATE_COLUMNS,
            F.when(is_recent, F.col("origin")).alias("origin"),
        )
    )


def _with_blended_velocity(estimates: DataFrame, weights: np.ndarray) -> DataFrame:
    sums = (
        " + ".join(
            f"_weights[{i}] * {name}.{axis}"
            for i, name in enumerate(VELOCITY_ESTIMATE_COLUMNS)
        )
        for axis in _COMPONENTS
    )
    weighted = estimates.withColumn(
        "_weights", F.array(*map(F.lit, weights))[F.col("regime")]
    )
    return weighted.withColumn(
        "blend", F.expr("struct({} AS east, {} AS north)".format(*sums))
    ).drop("_weights")


def fit_blend_weights(examples: DataFrame) -> np.ndarray:
    """Fit per-regime weights that minimise the error between the blended and the ``actual`` velocity.

    The loss sums distances rather than squared distances, so that unpredictable manoeuvres do not dominate. Each step
    of iteratively reweighted least squares (IRLS) runs one aggregation, then solves a small linear system per regime.
    """
    n_estimates = len(VELOCITY_ESTIMATE_COLUMNS)
    dot_products = F.array(
        *(
            F.expr(
                f"sum(trust * ({left}.east * {right}.east + {left}.north * {right}.north))"
            )
            for left, right in product(
                VELOCITY_ESTIMATE_COLUMNS, (*VELOCITY_ESTIMATE_COLUMNS, "actual")
            )
        )
    )
    sample_weight = 1 / (motion.vector_distance("blend", "actual") + 0.03)
    weights = np.tile(_PRIOR, (NUM_REGIMES, 1))
    for _ in range(FIT_ITERATIONS):
        weighted_examples = _with_blended_velocity(examples, weights).withColumn(
            "trust", sample_weight
        )
        for regime, sums in (
            weighted_examples.groupBy("regime").agg(dot_products).collect()
        ):
            equations = (
                np.reshape(sums, (n_estimates, n_estimates + 1))
                + _PRIOR_WEIGHT * np.c_[np.eye(n_estimates), _PRIOR]
            )
            weights[regime] = np.linalg.solve(
                equations[:, :n_estimates], equations[:, n_estimates]
            )
    return weights


def forecast_positions(
    points: DataFrame, rules: Cleaning, split_ts: datetime, horizon_s: int = HORIZON_S
) -> DataFrame:
    """Train on the points before ``split_ts``, and return a forecast for each moving point at or after it."""
    estimates = materialize(estimate_velocities(points, rules, horizon_s))
    is_before_split = F.col("ts") < F.lit(split_ts)
    examples = estimates.where(is_before_split & F.isnotnull("origin")).select(
        *(f"origin.{name}" for name in ("regime", *VELOCITY_ESTIMATE_COLUMNS)),
        motion.velocity_between("origin.", "").alias("actual"),
    )
    forecast_inputs = estimates.where(~is_before_split).withColumn(
        "target_ts", add_seconds("ts", horizon_s)
    )
    blended = _with_blended_velocity(
        forecast_inputs, fit_blend_weights(materialize(examples))
    )
    latitude, longitude = motion.offset_position(
        *(F.col(f"blend.{axis}") * horizon_s for axis in _COMPONENTS)
    )
    return blended.select(
        "mmsi",
        "ts",
        "target_ts",
        latitude.alias("forecast_lat"),
        longitude.alias("forecast_lon"),
    )
