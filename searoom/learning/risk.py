"""Train a risk model on reported incidents and use it to score encounter episodes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.config import Cleaning
from searoom.learning.forests import ForestClassifier
from searoom.operators import evidence
from searoom.operators.episodes import EPISODE_KEY
from searoom.workspace import materialize


def build_risk_features(
    episodes: DataFrame, fixes: DataFrame, rules: Cleaning
) -> DataFrame:
    """Return each episode's key, encounter geometry, and changes in vessel speed, course and reporting rate."""
    geometry_features = evidence.with_geometry(episodes).selectExpr(
        *EPISODE_KEY,
        "min_separation_m",
        "n_pairs",
        "unix_seconds(end_ts) - unix_seconds(start_ts) AS duration_s",
        "closest.time_gap_seconds",
        "course_diff_deg",
        "relative_speed_kn",
    )
    reaction_exprs = {
        "speed_before": "sog_before",
        "speed_after": "sog_after",
        "speed_kept": "sog_after / (sog_before + 0.5)",
        "fixes_kept": "n_after / (n_before + 1)",
        "turn": "turn_deg",
    }
    agg_exprs = (
        f"{agg}({expr}) AS {agg}_{name}"
        for name, expr in reaction_exprs.items()
        for agg in ("min", "max")
    )
    reaction_features = (
        evidence.encounter_reactions(episodes, fixes, rules)
        .groupBy(*EPISODE_KEY)
        .agg(*map(F.expr, agg_exprs))
    )
    return geometry_features.join(reaction_features, list(EPISODE_KEY))


def score_risk(
    episodes: DataFrame,
    fixes: DataFrame,
    incidents: DataFrame,
    rules: Cleaning,
    split_ts: datetime,
) -> DataFrame:
    """Train on episodes that start before ``split_ts`` and return ``reported`` and ``risk_score`` for the rest.

    Each episode's closest pair must include the columns in :data:`searoom.operators.evidence.MOTION_COLUMNS`.
    """
    episodes = materialize(episodes)
    features_df = build_risk_features(episodes, fixes, rules)
    feature_columns = [
        column for column in features_df.columns if column not in EPISODE_KEY
    ]
    matches = evidence.incident_corroboration(incidents, episodes).where("matched")
    reported = matches.select(
        *EPISODE_KEY, F.col("matched").alias("reported")
    ).distinct()
    labelled = materialize(
        features_df.join(reported, list(EPISODE_KEY), "left").fillna(
            False, ["reported"]
        )
    )
    is_train = F.col("start_ts") < F.lit(split_ts)
    forest = ForestClassifier(labelled.where(is_train), feature_columns, "reported")
    scored = forest.with_probability(labelled.where(~is_train), True, "risk_score")
    return scored.select(*EPISODE_KEY, "reported", "risk_score")
