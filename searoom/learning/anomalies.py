"""Score segments by how anomalous their speed and course are for the location and vessel type.

The baseline is a histogram per grid cell and vessel type. Each vessel contributes a total weight (``vote``) of 1, so
frequent visitors such as ferries cannot dominate it. Scoring is leave-one-out: a vessel's own weight is excluded.
Sparse per-type histograms are smoothed towards the cell's overall histogram, and that towards a uniform prior.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searoom.config import Area, Cleaning
from searoom.functions import motion
from searoom.functions.geo import KNOT_IN_METRES_PER_SECOND, grid_cell_columns
from searoom.operators.joins import lookup_join
from searoom.operators.tracks import SEGMENT_KEY
from searoom.operators.vessels import with_vessel_types
from searoom.workspace import materialize

# Speed and course use the same number of bins. The last speed bin is open-ended.
NUM_BINS = 12
SPEED_BIN_KNOTS = 3.0
# Smoothing pseudocounts: the uniform prior's weight in a cell histogram, and the cell's weight in a per-type one.
EVEN_VOTES, CELL_VOTES = 1.0, 2.0


def _count_fixes_by_bin(
    segmented_fixes: DataFrame, area: Area, rules: Cleaning, cell_km: float
) -> DataFrame:
    """Count fixes per segment, cell, ``aspect`` (speed or course) and ``bin``. Course only counts when under way."""
    knots = F.expr(
        f"hypot(velocity.east, velocity.north) / {KNOT_IN_METRES_PER_SECOND}D"
    )
    course_bin = F.expr(
        f"pmod(floor(atan2(velocity.east, velocity.north) / (2 * pi()) * {NUM_BINS} + 0.5), {NUM_BINS})"
    )
    cell_columns = grid_cell_columns(area, cell_km)
    speed_bin = F.least(F.floor(knots / SPEED_BIN_KNOTS), F.lit(NUM_BINS - 1))
    bin_columns = {
        "speed": speed_bin,
        "course": F.when(knots >= SPEED_BIN_KNOTS, course_bin),
    }
    return (
        segmented_fixes.withColumn(
            "velocity",
            F.coalesce(
                motion.reported_velocity(rules), motion.velocity_between("prev.", "")
            ),
        )
        .where("velocity IS NOT NULL")
        .withColumns(cell_columns | bin_columns)
        .unpivot(
            [*SEGMENT_KEY, "ts", *cell_columns], list(bin_columns), "aspect", "bin"
        )
        .where("bin IS NOT NULL")
        .groupBy(*SEGMENT_KEY, *cell_columns, "aspect", "bin")
        .agg(F.count("*").alias("n"), F.min("ts").alias("ts"))
    )


def score_track_anomalies(
    segmented_fixes: DataFrame,
    vessel_directory: DataFrame,
    area: Area,
    rules: Cleaning,
    cell_km: float = 4.0,
) -> DataFrame:
    """Return the mean speed and course surprisal in bits, and their sum, for each segment with a known velocity.

    Surprisal is relative to a uniform distribution: 0 where a cell has no data, negative for common behaviour and
    positive for rare behaviour. ``worst_ts`` is the time of the segment's highest surprisal, and ``mean_peers`` is
    the mean number of other vessels in its baseline.
    """
    histogram_key = ["cell_x", "cell_y", "aspect"]
    bin_counts = materialize(_count_fixes_by_bin(segmented_fixes, area, rules, cell_km))
    weights = bin_counts.groupBy("mmsi", *histogram_key, "bin").agg(
        F.sum("n").alias("n")
    )
    weights = weights.withColumn(
        "vote", F.col("n") / F.sum("n").over(Window.partitionBy("mmsi", *histogram_key))
    ).drop("n")
    weights = materialize(with_vessel_types(weights, vessel_directory))
    total_windows = {
        "of_type": Window.partitionBy(*histogram_key, "vessel_type"),
        "in_bin": Window.partitionBy(*histogram_key, "bin"),
        "of_all": Window.partitionBy(*histogram_key),
    }
    baseline = materialize(
        weights.groupBy(*histogram_key, "vessel_type", "bin")
        .agg(F.sum("vote").alias("of_type_in_bin"))
        .repartition(*histogram_key)
        .withColumns(
            {
                name: F.sum("of_type_in_bin").over(window)
                for name, window in total_windows.items()
            }
        )
    )
    cell_probability = (
        f"(in_bin - vote + {EVEN_VOTES / NUM_BINS}D) / (of_all - 1 + {EVEN_VOTES})"
    )
    type_probability = f"(of_type_in_bin - vote + {CELL_VOTES} * {cell_probability}) / (of_type - 1 + {CELL_VOTES})"
    surprisals = lookup_join(
        weights, baseline, [*histogram_key, "vessel_type", "bin"]
    ).selectExpr(
        "mmsi",
        "vessel_type",
        *histogram_key,
        "bin",
        f"-log2({NUM_BINS} * {type_probability}) AS bits",
        "of_all - 1 AS peers",
    )

    def weighted_mean_sql(column: str, aspect: str) -> str:
        return f"coalesce(sum(if(aspect = '{aspect}', n * {column}, NULL)) / sum(if(aspect = '{aspect}', n, NULL)), 0)"

    return (
        bin_counts.join(surprisals, ["mmsi", *histogram_key, "bin"])
        .groupBy(*SEGMENT_KEY, "vessel_type")
        .agg(
            F.expr("sum(if(aspect = 'speed', n, 0)) AS n_fixes"),
            F.expr(f"round({weighted_mean_sql('peers', 'speed')}, 1) AS mean_peers"),
            F.expr(f"round({weighted_mean_sql('bits', 'speed')}, 4) AS speed_surprise"),
            F.expr(
                f"round({weighted_mean_sql('bits', 'course')}, 4) AS course_surprise"
            ),
            F.expr("min(struct(-round(bits, 4), ts)).ts AS worst_ts"),
        )
        .withColumn("anomaly_score", F.expr("speed_surprise + course_surprise"))
    )
