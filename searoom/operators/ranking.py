"""First-row, top-k, row-number and median operators that avoid shuffling a whole group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searoom.operators.joins import lookup_join
from searoom.workspace import materialize

Order = Sequence[Column | str]


def first_per_group(rows: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Return the first row per group. Spark applies the limit map-side, so large groups shuffle only a few rows."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")


def top_n(
    rows: DataFrame, n: int, order: Order, output_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows, overall or per group, with a 1-based integer rank in ``output_column``."""
    group_limit_threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > group_limit_threshold:
        ranked = with_row_number(rows, order, output_column, by)
    else:
        rows = rows if by else rows.orderBy(*order).limit(n)
        ranked = rows.withColumn(
            output_column, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    return ranked.where(F.col(output_column) <= n).withColumn(
        output_column, F.col(output_column).cast("int")
    )


def with_row_number(
    rows: DataFrame, order: Order, output_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based bigint row number, overall or per group, as ``output_column``.

    Uses a distributed sort, then a cumulative sum over just one row count per partition and group.
    """
    sorted_rows = materialize(
        materialize(rows)
        .repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_rows.groupBy(*by, "_part").agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    last_row_number = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_part"))
    offsets = materialize(
        partition_stats.select(
            *by, "_part", (last_row_number - F.col("_last_id")).alias("_shift")
        )
    )
    return lookup_join(sorted_rows, offsets, [*by, "_part"]).select(
        *rows.columns, F.expr("_id + _shift").alias(output_column)
    )


def exact_median(
    rows: DataFrame,
    by: Sequence[str],
    value_column: str,
    bin_width: float,
    output_column: str,
) -> DataFrame:
    """Compute the median of a bounded ``value_column`` per group, averaging the middle two values for even counts.

    A histogram with bins of ``bin_width`` locates the bins containing the median, so only their values are sorted.
    """
    value_counts = materialize(
        rows.groupBy(*by, value_column)
        .count()
        .withColumn("_band", F.floor(F.col(value_column) / bin_width))
    )
    group_window = Window.partitionBy(*by)
    contains_median = (
        "_below + count >= floor((_total + 1) / 2) AND _below < ceil((_total + 1) / 2)"
    )
    median_bins = materialize(
        value_counts.groupBy(*by, "_band")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "_below",
            F.sum("count").over(group_window.orderBy("_band")) - F.col("count"),
        )
        .withColumn("_total", F.sum("count").over(group_window))
        .where(contains_median)
        .drop("count")
    )
    bin_window = Window.partitionBy(*by, "_band").orderBy(value_column)
    return (
        lookup_join(value_counts, median_bins, [*by, "_band"])
        .withColumn(
            "_below", F.col("_below") + F.sum("count").over(bin_window) - F.col("count")
        )
        .where(contains_median)
        .groupBy(*by)
        .agg(F.avg(value_column).alias(output_column))
    )
