"""A store that upserts incoming reports, keeping one row per vessel, timestamp and position."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searoom.functions.clock import to_utc_date
from searoom.functions.ordering import nulls_last_sort_key
from searoom.operators.positions import POSITION_KEY, REPORT_SCHEMA, TIEBREAK_ORDER
from searoom.stores.table import PartitionedTable, partition_by_day

# Approximate row limit per merge task, small enough to sort in memory.
MERGE_TASK_ROWS = 500_000


def _count_rows_per_day(df: DataFrame) -> Counter:
    return Counter(dict(df.groupBy(to_utc_date("ts")).count().collect()))


def _balanced_partition_id(daily_counts: Counter, num_partitions: int) -> Column:
    """Assign partition IDs by splitting the rows, ordered by day, into ``num_partitions`` equal ranges.

    A key hash sets each row's offset within its day, so skewed days are split too. Null days may go to any partition.
    """
    days = sorted(day for day in daily_counts if day is not None)
    total_rows = daily_counts.total()
    row_counts = [daily_counts[day] for day in days]

    def lookup_by_day(values: list[int]) -> Column:
        lookup = F.map_from_arrays(F.lit(days).cast("ARRAY<DATE>"), F.lit(values))
        return F.coalesce(lookup[to_utc_date("ts")], F.lit(total_rows))

    day_size = lookup_by_day(row_counts)
    end_offset = lookup_by_day(list(accumulate(row_counts)))
    row_offset = end_offset - day_size + F.pmod(F.xxhash64(*POSITION_KEY), day_size)
    return F.floor(row_offset / math.ceil(total_rows / num_partitions)).cast("int")


class PositionStore:
    """Positions partitioned by UTC day. Merges use only min and max, so they are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            f"{REPORT_SCHEMA}, first_received_at TIMESTAMP, last_received_at TIMESTAMP"
        )
        self._table = PartitionedTable(spark, path, schema, partition_by_day())

    def read(self) -> DataFrame:
        """Read the stored positions."""
        return self._table.read()

    def merge(self, positions: DataFrame) -> None:
        """Upsert positions, rewriting only the day partitions present in the batch.

        A single shuffle into contiguous day ranges co-locates rows by both key and day. The ranges are derived from
        the daily row counts, because range partitioning would need another full scan to find the boundaries.
        """
        daily_counts = _count_rows_per_day(positions)
        if not daily_counts:
            return
        received_at_columns = dict.fromkeys(
            ("first_received_at", "last_received_at"), F.col("received_at")
        )
        existing = self._table.read(list(daily_counts))
        daily_counts += Counter(
            {day: self._table.row_count(day) for day in daily_counts}
        )
        num_partitions = math.ceil(daily_counts.total() / MERGE_TASK_ROWS)
        num_partitions = max(
            num_partitions, positions.sparkSession.sparkContext.defaultParallelism
        )
        merged = (
            existing.union(
                positions.withColumns(received_at_columns).select(*existing.columns)
            )
            .withColumn("_task", _balanced_partition_id(daily_counts, num_partitions))
            .repartitionById(num_partitions, "_task")
            .groupBy(*POSITION_KEY, "_task")
            .agg(
                F.min(nulls_last_sort_key(*TIEBREAK_ORDER)).alias("report"),
                F.min("first_received_at").alias("first_received_at"),
                F.max("last_received_at").alias("last_received_at"),
            )
        )
        self._table.replace(merged.select("*", "report.*"), is_clustered=True)
