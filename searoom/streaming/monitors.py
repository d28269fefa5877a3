"""Live feed jobs that do not need cleaned tracks: deduplication, traffic, silence alerts and latest positions."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from searoom.config import DEFAULT_SEARCH, Search
from searoom.functions.clock import is_in_period, add_seconds
from searoom.operators.cleaning import nullify_implausible_speed
from searoom.operators.positions import (
    POSITION_KEY,
    TIEBREAK_ORDER,
    has_valid_position,
    in_area,
    get_tiebreak_columns,
)
from searoom.operators.ranking import first_per_group
from searoom.sources.parquet import read_parquet
from searoom.stores.segments import SegmentedTable
from searoom.streaming.feed import is_on_time, filter_and_watermark
from searoom.streaming.job import StreamingJob


class FeedJob(StreamingJob):
    """Base class for jobs that consume a stream with the schema of :meth:`searoom.streaming.feed.Feed.read`."""

    # Report columns the job requires in addition to MMSI, timestamp and position.
    NEEDS: tuple[str, ...] = TIEBREAK_ORDER

    def __init__(
        self, feed: DataFrame, output_dir: str, search: Search = DEFAULT_SEARCH
    ) -> None:
        super().__init__(feed.sparkSession, output_dir)
        self.feed = feed
        self.search = search

    def is_valid(self) -> Column:
        """Return whether a report is within the search period and has an MMSI and a valid position."""
        return is_in_period(self.search.period) & has_valid_position()

    def is_in_area(self) -> Column:
        """Return whether a report is valid and inside the search area."""
        return self.is_valid() & in_area(self.search.area)


class AppendingJob(FeedJob):
    """Base class for jobs that append finalized rows to ``table`` exactly once, using Spark's file sink."""

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the stream of finalized rows."""

    def sink(self, df: DataFrame, table_name: str) -> DataStreamWriter:
        """Return a stream writer that appends ``df`` to ``table_name``."""
        return df.writeStream.format("parquet").option("path", self.output / table_name)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"table": self.sink(self.rows(), "table")}

    def read(self) -> DataFrame:
        return read_parquet(
            self.spark, self.output / "table", self.rows().schema.toDDL()
        )


class DistinctReports(AppendingJob):
    """Deduplicates on-time positions. Valid reports that arrive late or early go to the ``off_time`` table.

    A position is evicted from state once the watermark passes it, since no duplicate can be on time after that.
    """

    def rows(self) -> DataFrame:
        positions = filter_and_watermark(self.feed, self.is_valid()).select(
            *POSITION_KEY, "sog", "cog", "nav_status"
        )
        # Reference the event time so that predicate pushdown cannot drop heartbeats before they advance the watermark.
        is_report = F.expr("ts IS NULL OR mmsi IS NOT NULL")
        return positions.where(is_report).dropDuplicates(list(POSITION_KEY))

    def _off_time(self) -> DataFrame:
        return self.feed.where(self.is_valid() & ~is_on_time()).drop("is_heartbeat")

    def writers(self) -> dict[str, DataStreamWriter]:
        return super().writers() | {"off_time": self.sink(self._off_time(), "off_time")}

    def read_off_time(self) -> DataFrame:
        """Return the valid reports that were excluded for arriving late or early."""
        return read_parquet(
            self.spark, self.output / "off_time", self._off_time().schema
        )


class AreaTraffic(AppendingJob):
    """Computes report count, vessel count and mean speed in the search area over sliding windows.

    Windows are 20 minutes long and slide every 10 minutes. Two chained aggregations give an exact distinct vessel
    count without storing a set of vessels in any state row.
    """

    NEEDS = ("sog",)

    def rows(self) -> DataFrame:
        sog = nullify_implausible_speed(self.search.cleaning)
        return (
            filter_and_watermark(self.feed, self.is_in_area())
            .groupBy(F.window("ts", "20 minutes", "10 minutes"), "mmsi")
            .agg(
                F.count("mmsi").alias("n_reports"),
                F.sum(sog).alias("sog_sum"),
                F.count(sog).alias("sog_count"),
            )
            .groupBy("window")
            .agg(
                F.sum("n_reports").alias("n_reports"),
                F.count("mmsi").alias("n_vessels"),
                F.try_divide(F.sum("sog_sum"), F.sum("sog_count")).alias("avg_sog"),
            )
            .where("n_reports > 0")
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "n_reports",
                "n_vessels",
                "avg_sog",
            )
        )


class SilenceAlerts(AppendingJob):
    """Emits an alert when a vessel that was under way at its last report exceeds the maximum reporting gap.

    Each vessel's reports form a session window, which the watermark closes even if the vessel never reports again.
    """

    NEEDS = ("sog",)

    def rows(self) -> DataFrame:
        rules = self.search.cleaning
        is_under_way = F.coalesce(
            nullify_implausible_speed(rules) >= rules.min_moving_knots, F.lit(False)
        )
        # The minimum is a report from the latest second. Ties prefer under-way reports, then the lowest latitude.
        sort_key = F.struct(
            -F.unix_seconds("ts"),
            (~is_under_way).alias("idle"),
            "latitude",
            "longitude",
        )
        return (
            filter_and_watermark(self.feed, self.is_valid())
            .groupBy("mmsi", F.session_window("ts", f"{rules.max_gap_s} seconds"))
            .agg(
                F.max(F.unix_seconds("ts")).alias("last_second"),
                F.min(sort_key).alias("last"),
            )
            .where("NOT last.idle")
            .withColumn("last_ts", F.timestamp_seconds("last_second"))
            .withColumn("alert_ts", add_seconds("last_ts", rules.max_gap_s))
            .where(is_in_period(self.search.period, "alert_ts"))
            .select("mmsi", "last_ts", "alert_ts", "last.latitude", "last.longitude")
        )

    def settings(self) -> dict[str, str]:
        """Merge sessions before the shuffle to avoid skew from vessels with many reports."""
        return super().settings() | {
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
        }


class LatestPositions(FeedJob):
    """Maintains a table of the latest valid report for each vessel, including late and early arrivals."""

    NEEDS = ("sog", "cog", "nav_status", "vessel_name")

    def __init__(
        self, feed: DataFrame, output_dir: str, search: Search = DEFAULT_SEARCH
    ) -> None:
        super().__init__(feed, output_dir, search)
        self._positions = feed.where(self.is_valid()).select(*POSITION_KEY, *self.NEEDS)
        self._table = SegmentedTable(
            self.spark, self.output / "table", self._positions.schema, self._newest
        )

    @staticmethod
    def _newest(positions: DataFrame) -> DataFrame:
        tiebreakers = ("latitude", "longitude", *get_tiebreak_columns(positions))
        return first_per_group(
            positions,
            ["mmsi"],
            [F.desc("ts"), *(F.asc_nulls_last(col) for col in tiebreakers)],
        )

    def upsert(self, positions: DataFrame) -> None:
        """Upsert one row per vessel in the batch. The latest report is kept, so replaying a batch is idempotent."""
        self._table.add(self._newest(positions))

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "table": self._positions.writeStream.foreachBatch(
                lambda batch_df, _: self.upsert(batch_df)
            )
        }

    def read(self) -> DataFrame:
        return self._table.read()
