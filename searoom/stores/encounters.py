"""A persistent encounter table that is updated incrementally for late-arriving reports."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searoom.config import DEFAULT_SEARCH, Period, Search, utc_midnight
from searoom.functions.clock import DAY_S, HOUR_S, is_in_period, to_utc_date
from searoom.operators.cleaning import extract_moving_points
from searoom.operators.encounters import (
    ENCOUNTER_COLUMNS,
    ENCOUNTER_DETAILS,
    ENCOUNTER_KEY,
    ENCOUNTER_SCHEMA,
    encounter_pairs,
)
from searoom.operators.positions import (
    POSITION_KEY,
    prune_report_columns,
    filter_search_positions,
)
from searoom.stores.table import PartitionedTable, partition_by_day
from searoom.workspace import materialize


def _pack_encounter_struct(pairs: DataFrame, struct_name: str) -> DataFrame:
    return pairs.select(*ENCOUNTER_KEY, F.struct(*ENCOUNTER_COLUMNS).alias(struct_name))


def _in_padded_day_ranges(days: Sequence[date], before_s: int, after_s: int) -> Column:
    """Check whether ``ts`` is in the padded ``days``, merged into a few simple ranges for predicate pushdown."""
    intervals: list[list[datetime]] = []
    for day in sorted(days):
        midnight = utc_midnight(day.year, day.month, day.day)
        start = midnight - timedelta(seconds=before_s)
        end = midnight + timedelta(days=1, seconds=after_s)
        if intervals and start <= intervals[-1][1]:
            intervals[-1][1] = end
        else:
            intervals.append([start, end])
    return reduce(
        operator.or_,
        (is_in_period(Period(*interval)) for interval in intervals),
        F.lit(False),
    )


class EncounterStore:
    """Stores all encounters for a search, partitioned by UTC event date."""

    def __init__(
        self, spark: SparkSession, path: str, search: Search = DEFAULT_SEARCH
    ) -> None:
        self._table = PartitionedTable(
            spark, path, ENCOUNTER_SCHEMA, partition_by_day("event_timestamp")
        )
        self._search = search
        # Maximum lookback. After a gap this long, any displacement within the area is plausible and none counts as
        # movement, so an older previous point is equivalent to having no previous point.
        crossing_s = (
            2 * search.area.radius_nm / search.cleaning.max_implied_knots * HOUR_S
        )
        self._memory_s = max(search.cleaning.max_gap_s, math.ceil(crossing_s)) + 1

    def read(self) -> DataFrame:
        """Read the stored encounters."""
        return self._table.read()

    def _encounters(self, reports: DataFrame) -> DataFrame:
        positions = filter_search_positions(
            prune_report_columns(reports, *ENCOUNTER_DETAILS), self._search
        )
        points = extract_moving_points(positions, self._search.cleaning).select(
            *POSITION_KEY, *ENCOUNTER_DETAILS
        )
        return encounter_pairs(points, self._search.thresholds)

    def fill(self, reports: DataFrame) -> None:
        """Overwrite the entire store with the encounters found in ``reports``."""
        self._table.replace(
            self._encounters(reports), covering=self._table.partitions_of(self.read())
        )

    def changes(self, reports: DataFrame, late_reports: DataFrame) -> DataFrame:
        """Diff the stored encounters against those in ``reports``, of which only ``late_reports`` are new to the store.

        Returns the encounter key, ``change_kind``, and the ``before`` and ``after`` structs. Only the days that a
        late report can affect are read, recomputed and compared.
        """
        tolerance_s = self._search.thresholds.tolerance_s
        first_day, last_day = (
            f"floor((unix_seconds(ts) + {s}) / {DAY_S})"
            for s in (-tolerance_s, self._memory_s)
        )
        affected_days = self._table.partitions_of(
            filter_search_positions(late_reports, self._search)
            .selectExpr(f"explode(sequence({first_day}, {last_day})) AS day")
            .selectExpr(f"timestamp_seconds(day * {DAY_S}) AS event_timestamp")
        )
        recomputed = self._encounters(
            reports.where(
                _in_padded_day_ranges(affected_days, self._memory_s, tolerance_s)
            )
        )
        before = _pack_encounter_struct(self._table.read(affected_days), "before")
        after = _pack_encounter_struct(
            recomputed.where(to_utc_date("event_timestamp").isin(affected_days)),
            "after",
        )

        change_kind_sql = "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END"
        diff_df = before.join(after, list(ENCOUNTER_KEY), "full").where(
            "NOT before <=> after"
        )
        return materialize(diff_df.withColumn("change_kind", F.expr(change_kind_sql)))

    def apply(self, changes: DataFrame) -> None:
        """Apply the result of :meth:`changes` to the affected day partitions. This operation is idempotent."""
        days = self._table.partitions_of(
            changes.select(F.least("ts_a", "ts_b").alias("event_timestamp"))
        )
        if days:
            unchanged = self._table.read(days).join(
                changes, list(ENCOUNTER_KEY), "left_anti"
            )
            self._table.replace(
                unchanged.unionByName(
                    changes.where("after IS NOT NULL").select("after.*")
                ),
                days,
            )
