"""Vessel attributes and metrics derived from the AIS feed: name, type, transponder data quality and exposure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import Cleaning
from searoom.functions.clock import HOUR_S
from searoom.functions.text import (
    UNKNOWN_NAME,
    UNKNOWN_TYPE,
    clean_name,
    clean_ship_type,
)
from searoom.kernels.sphere import KM_PER_NAUTICAL_MILE
from searoom.operators.joins import lookup_join
from searoom.operators.pairing import SIDES, VESSEL_PAIR_KEY, unpivot_pairs
from searoom.operators.ranking import exact_median
from searoom.workspace import materialize, rename_materialized

# The rank error of a quantile is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000


def vessel_directory(positions: DataFrame) -> DataFrame:
    """Select each vessel's most frequent cleaned name and type, breaking ties by the smallest value."""
    report_aggs = (
        F.sum("n").alias("n"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    value_counts = (
        positions.selectExpr(
            "mmsi",
            "vessel_name",
            "ship_type",
            "1 AS n",
            "ts AS first_ts",
            "ts AS last_ts",
        )
        .groupBy("mmsi", "vessel_name", "ship_type")
        .agg(*report_aggs)
        .withColumns(
            {"name": clean_name("vessel_name"), "type": clean_ship_type("ship_type")}
        )
        .unpivot(
            ["mmsi", "n", "first_ts", "last_ts"], ["name", "type"], "field", "text"
        )
        .groupBy("mmsi", "field", "text")
        .agg(*report_aggs)
    )

    def get_most_frequent(field: str, default: str) -> Column:
        mode_sql = f"min(struct(-n, text)) FILTER (WHERE field = '{field}' AND text IS NOT NULL)"
        return F.coalesce(F.expr(mode_sql)["text"], F.lit(default))

    return value_counts.groupBy("mmsi").agg(
        get_most_frequent("name", UNKNOWN_NAME).alias("vessel_name"),
        F.expr("count(text) FILTER (WHERE field = 'name')").alias("n_names"),
        get_most_frequent("type", UNKNOWN_TYPE).alias("vessel_type"),
        F.expr("sum(n) FILTER (WHERE field = 'name')").alias("n_reports"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def with_vessel_types(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``vessel_type`` from the directory, joining on ``mmsi``."""
    return lookup_join(df, directory.select("mmsi", "vessel_type"), ["mmsi"])


def with_pair_vessel_details(pairs: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``name_a``, ``type_a``, ``name_b`` and ``type_b`` from the directory."""
    directory = materialize(directory.select("mmsi", "vessel_name", "vessel_type"))
    for side in SIDES:
        pairs = lookup_join(
            pairs,
            rename_materialized(
                directory, f"mmsi_{side}", f"name_{side}", f"type_{side}"
            ),
            [f"mmsi_{side}"],
        )
    return pairs


def compute_noise_profile(positions: DataFrame, flagged_points: DataFrame) -> DataFrame:
    """Count each vessel's reports by cleaning outcome. Each distinct point counts under its first matching reason."""
    reasons = {
        "n_same_second": "dt_prev = 0",
        "n_jumps": "NOT plausible_step",
        "n_bad_sog": "NOT plausible_sog",
        "n_stationary_status": "stationary_status",
        "n_still": "NOT kept",
        "n_moving": "kept",
    }
    first_reason = F.expr(
        f"CASE {' '.join(f'WHEN {predicate} THEN {name!r}' for name, predicate in reasons.items())} END"
    )
    has_status_conflict = F.expr(
        "reason = 'n_stationary_status' AND (moving_by_sog OR moving_by_step)"
    )
    reason_counts = (
        flagged_points.withColumn("reason", first_reason)
        .groupBy("mmsi")
        .agg(
            F.count("*").alias("n_points"),
            *(F.count_if(F.col("reason") == name).alias(name) for name in reasons),
            F.count_if(has_status_conflict).alias("n_status_conflicts"),
        )
    )
    report_counts = positions.groupBy("mmsi").agg(F.count("*").alias("n_reports"))
    return report_counts.join(reason_counts, "mmsi").selectExpr(
        "mmsi",
        "n_reports",
        "n_reports - n_points AS n_repeats",
        *reasons,
        "n_status_conflicts",
    )


def vessel_exposure(
    points: DataFrame, episodes: DataFrame, rules: Cleaning
) -> DataFrame:
    """Compute each moving vessel's episodes per 100 nautical miles sailed, excluding distance across reporting gaps."""
    gap_filter = f"FILTER (WHERE dt_prev <= {rules.max_gap_s})"
    movement_totals = points.groupBy("mmsi").agg(
        F.expr(
            f"coalesce(sum(step_km) {gap_filter}, 0) / {KM_PER_NAUTICAL_MILE}"
        ).alias("distance_nm"),
        F.expr(f"coalesce(sum(dt_prev) {gap_filter}, 0) / {HOUR_S}").alias(
            "hours_moving"
        ),
    )
    min_separation = F.min("min_separation_m").alias("min_separation_m")
    episode_stats = (
        unpivot_pairs(
            episodes.groupBy(*VESSEL_PAIR_KEY).agg(
                F.count("*").alias("n_episodes"), min_separation
            )
        )
        .groupBy("mmsi")
        .agg(
            F.sum("n_episodes").alias("n_episodes"),
            F.count("*").alias("n_partners"),
            min_separation,
        )
    )
    return (
        movement_totals.join(episode_stats, "mmsi", "left")
        .fillna(0, ["n_episodes", "n_partners"])
        .withColumn(
            "episodes_per_100_nm", F.expr("try_divide(100 * n_episodes, distance_nm)")
        )
    )


def ship_type_matrix(episodes: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute episode, vessel pair and vessel counts and the exact median separation per unordered pair of types."""
    type_columns = ["type_low", "type_high"]
    ordered_type_exprs = (
        "least(type_a, type_b) AS type_low",
        "greatest(type_a, type_b) AS type_high",
    )
    typed_episodes = materialize(
        with_pair_vessel_details(episodes, directory).selectExpr(
            *ordered_type_exprs, *VESSEL_PAIR_KEY, "min_separation_m"
        )
    )
    counts = (
        unpivot_pairs(typed_episodes.groupBy(*type_columns, *VESSEL_PAIR_KEY).count())
        .groupBy(*type_columns)
        .agg(
            F.expr("sum(if(side = 'a', count, 0))").alias("n_episodes"),
            F.expr("count_if(side = 'a')").alias("n_vessel_pairs"),
            F.count_distinct("mmsi").alias("n_vessels"),
        )
    )
    return counts.join(
        exact_median(
            typed_episodes,
            type_columns,
            "min_separation_m",
            0.01,
            "median_separation_m",
        ),
        type_columns,
    )


def compute_track_quantiles(step_metrics: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute approximate speed and reporting interval quantiles per vessel type, using bounded-size summaries."""
    summaries = []
    for metric in ("sog", "implied_sog", "dt_prev"):
        finite_value = F.expr(
            f"if(abs({metric}) < double('inf'), double({metric}), NULL)"
        )
        quantiles = F.percentile_approx(
            finite_value, [0.5, 0.95, 0.99], QUANTILE_ACCURACY
        )
        n_values = F.count(finite_value).alias("n_values")
        summaries.append(
            F.struct(F.lit(metric).alias("metric"), n_values, quantiles.alias("q"))
        )
    return (
        with_vessel_types(step_metrics, directory)
        .groupBy("vessel_type")
        .agg(F.array(*summaries).alias("summaries"))
        .select("vessel_type", F.inline("summaries"))
        .where("n_values > 0")
        .selectExpr(
            "vessel_type",
            "metric",
            "n_values",
            "q[0] AS p50",
            "q[1] AS p95",
            "q[2] AS p99",
        )
    )
