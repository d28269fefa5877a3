"""Skew-resistant window functions over vessel tracks that avoid shuffling a whole track to a single task.

A plain window partitioned by ``mmsi`` would sort a hot key (a busy ferry, or an MMSI shared by thousands of vessels)
on a single core. Instead, tracks are partitioned into time blocks. Windows run within each block, and only one or two
rows per block are shuffled again to connect the blocks. Results are identical to a window over the whole track.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from searoom.functions.clock import HOUR_S

BLOCK_COLUMN = "_block"
BLOCK_S = 6 * HOUR_S


def block_start_second(ts_column: str, block_s: int) -> Column:
    """Return the start of the block containing ``ts_column``, in Unix epoch seconds."""
    # Keep this non-nullable. Otherwise a join on it would push a null check into one branch and prevent shuffle reuse.
    return F.expr(
        f"coalesce(unix_seconds({ts_column}) - pmod(unix_seconds({ts_column}), {block_s}), 0)"
    )


def lag_struct(columns: Sequence[str], offset: int, window: WindowSpec) -> Column:
    """Return a struct of ``columns`` lagged by ``offset`` rows. Its fields are null if there is no such row."""
    return F.struct(
        *(F.lag(column, offset).over(window).alias(column) for column in columns)
    )


@dataclass(frozen=True)
class Timeline:
    """Partitions rows by ``keys`` and sorts them by ``order``, which must start with a timestamp and have no ties."""

    keys: Sequence[str] = ("mmsi",)
    order: Sequence[str] = ("ts",)
    block_s: int = BLOCK_S

    def blocked(self, df: DataFrame) -> DataFrame:
        """Add ``BLOCK_COLUMN`` if it is missing. Existing blocks and their partitioning are preserved."""
        return (
            df
            if BLOCK_COLUMN in df.columns
            else df.withColumn(
                BLOCK_COLUMN, block_start_second(self.order[0], self.block_s)
            )
        )

    @property
    def within_block(self) -> WindowSpec:
        """Window over the rows of each block, for DataFrames returned by :meth:`blocked`."""
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(*self.order)

    @property
    def across_blocks(self) -> WindowSpec:
        """Window over the blocks of each track, for DataFrames with one row per block."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)

    def with_neighbours(
        self, df: DataFrame, columns: Sequence[str], reach: int = 1
    ) -> DataFrame:
        """Add ``prev`` and ``next`` structs with ``columns`` from the adjacent rows, regardless of the time gap.

        A ``reach`` above 1 also adds ``prev2``, ``next2`` and so on. The structs are null beyond the track's ends.
        """
        offsets = {"prev": 1, "next": -1}
        for distance in range(2, reach + 1):
            offsets |= {f"prev{distance}": distance, f"next{distance}": -distance}
        *_, farthest_prev, farthest_next = offsets

        block_window = self.within_block
        track_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        with_block_neighbours = (
            self.blocked(df)
            .withColumn("_row", F.struct(*columns))
            .withColumns(
                {
                    name: F.lag("_row", offset).over(block_window)
                    for name, offset in offsets.items()
                }
            )
        )
        is_boundary = F.expr(f"{farthest_prev} IS NULL OR {farthest_next} IS NULL")
        boundary_rows = with_block_neighbours.where(is_boundary).withColumns(
            {
                name: F.coalesce(name, F.lag("_row", offset).over(track_window))
                for name, offset in offsets.items()
            }
        )
        return (
            with_block_neighbours.where(~is_boundary)
            .unionByName(boundary_rows)
            .drop(BLOCK_COLUMN, "_row")
        )


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    ts_column: str,
    output_column: str,
    on: Sequence[str] = ("mmsi",),
) -> DataFrame:
    """Add the struct ``output_column`` to each probe: the latest fact with ``ts`` at or before ``ts_column``, or null.

    ``facts`` must be unique by ``on`` and ``ts``. Probes and facts are unioned and sorted rather than joined, and
    each block containing a probe is seeded with the last fact before it. Both inputs are scanned twice.
    """
    probes = probes.drop(BLOCK_COLUMN)
    timeline = Timeline(on, ("_moment", "_is_probe"))
    fact_struct = F.struct(
        "ts", *(column for column in facts.columns if column not in (*on, "ts"))
    )
    combined = timeline.blocked(
        probes.withColumns(
            {"_moment": F.col(ts_column), "_is_probe": F.lit(True)}
        ).unionByName(
            facts.select(
                *on,
                F.col("ts").alias("_moment"),
                F.lit(False).alias("_is_probe"),
                fact_struct.alias(output_column),
            ),
            allowMissingColumns=True,
        )
    )
    latest_fact = F.last(output_column, ignorenulls=True)
    seed_rows = (
        combined.groupBy(*on, BLOCK_COLUMN)
        .agg(
            F.max(output_column).alias(output_column),
            F.max("_is_probe").alias("_is_wanted"),
        )
        .withColumn(
            output_column,
            latest_fact.over(
                timeline.across_blocks.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where("_is_wanted")
        .drop("_is_wanted")
    )
    return (
        combined.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            output_column,
            latest_fact.over(
                timeline.within_block.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .where("_is_probe")
        .select(*probes.columns, output_column)
    )
