"""Streaming search over the live feed: moving points, alerts, episodes and the candidate leaderboard.

Reports arrive out of order, but each point must be validated against its predecessor in event time. Each micro-batch
therefore buffers its last hour of reports for the next batch, since an earlier on-time report could still arrive. The
feed is released in consecutive event-time intervals. Only the buffered reports are kept as state for this reordering.

Each interval is processed by the same operators as the batch search, along with a small amount of state carried over
from earlier batches: the last few minutes of points, each vessel's preceding point, open episodes and the leaderboard.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from searoom.functions.ordering import nulls_last_sort_key
from searoom.operators import episodes
from searoom.operators.cleaning import (
    RULE_INPUT_COLUMNS,
    STEP_COLUMNS,
    track_diagnostics,
    with_quality_flags,
)
from searoom.operators.encounters import (
    RANKING_TIEBREAKERS,
    encounter_pairs,
    rank_encounters,
)
from searoom.operators.positions import (
    POSITION_KEY,
    prune_report_columns,
    get_tiebreak_columns,
)
from searoom.operators.support import candidate_support
from searoom.sources.folders import Folder
from searoom.sources.parquet import parquet_writer, read_parquet
from searoom.streaming.feed import WATERMARK_DELAY_S, filter_on_time
from searoom.streaming.monitors import FeedJob
from searoom.workspace import propagate_size_bound, is_reported, materialize

# The commit marker is stored in the state table that is written first, so it is removed as soon as an overwrite starts.
_FINISHED_PATH = "points/_finished"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of finalized points, after epoch second ``since`` and up to and including the watermark ``until``.

    State alternates between two folders. Each batch reads one and overwrites the other, so a batch retried after a
    restart sees the same input and old state does not accumulate.
    """

    batch_id: int
    since: int
    until: int
    inherited: str
    handed_on: str

    def with_inherited(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the previous batch's state table ``name``."""
        return df.union(
            read_parquet(df.sparkSession, f"{self.inherited}/{name}", df.schema)
        )

    def hand_on(self, name: str, df: DataFrame) -> None:
        """Save ``df`` as the state table ``name`` for the next batch."""
        df.hint("rebalance").write.mode("overwrite").parquet(f"{self.handed_on}/{name}")


class MicroBatchJob(FeedJob):
    """Base class for jobs that process moving points from on-time reports in micro-batches and write to ``table``."""

    SCHEMA: str
    NEEDS = RULE_INPUT_COLUMNS
    # Moving point columns passed to :meth:`process` in addition to MMSI, timestamp and position.
    POINT_COLUMNS: tuple[str, ...] = ()

    @property
    def overlap_s(self) -> int:
        """The lookback, in seconds, for which points from earlier batches are included again."""
        return self.search.thresholds.tolerance_s

    @abstractmethod
    def process(self, points: DataFrame, batch: MicroBatch) -> None:
        """Process the moving points of one micro-batch and its lookback window."""

    def writers(self) -> dict[str, DataStreamWriter]:
        positions = prune_report_columns(
            filter_on_time(self.feed, self.is_in_area()), *self.NEEDS
        )
        positions = positions.select(*POSITION_KEY, *get_tiebreak_columns(positions))
        return {"table": positions.writeStream.foreachBatch(self._on_batch)}

    def settings(self) -> dict[str, str]:
        """Write timestamps with Parquet statistics so that scans for a batch's last hour can skip the other data."""
        return super().settings() | {
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
        }

    def _finished_slices(self) -> list[tuple[int, int, int]]:
        """Return the batch ID, watermark and folder index of each committed state snapshot, oldest first."""
        markers = (
            (name, slot)
            for slot in (0, 1)
            for name in self.output.names(f"carry/{slot}/{_FINISHED_PATH}")
        )
        return sorted((*map(int, name.split("_")), slot) for name, slot in markers)

    def _stored(self, batch_df: DataFrame) -> tuple[DataFrame, int | None]:
        """Stage a batch as Parquet and return it with its maximum epoch second, observed during the write."""
        observation = Observation()
        max_second = F.max(F.unix_seconds("ts")).alias("latest")
        # Staging evaluates the feed filter only once, however many times the batch is read afterwards.
        parquet_writer(batch_df.observe(observation, max_second)).mode(
            "overwrite"
        ).save(self.output / "slice")
        staged_df = read_parquet(
            self.spark, self.output / "slice", batch_df.schema.toDDL()
        )
        metrics = (
            observation.get
            if is_reported(observation)
            else staged_df.agg(max_second).first()
        )
        return staged_df, metrics["latest"]

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        staged_df, max_second = self._stored(batch_df)
        if max_second is None:
            return
        prior_commits = [
            commit for commit in self._finished_slices() if commit[0] < batch_id
        ]
        _, since, slot = (
            prior_commits[-1]
            if prior_commits
            else (None, int(self.search.period.start.timestamp()) - 1, 1)
        )
        until = max(since, max_second - WATERMARK_DELAY_S)
        batch = MicroBatch(
            batch_id,
            since,
            until,
            self.output / f"carry/{slot}",
            self.output / f"carry/{1 - slot}",
        )
        reports = batch.with_inherited(
            "waiting",
            staged_df.where(f"mmsi IS NOT NULL AND unix_seconds(ts) > {since}"),
        )
        # Compare the column directly so that the predicate is pushed down to the Parquet scan.
        is_finalized = F.col("ts") < F.timestamp_seconds(F.lit(until + 1))
        self.process(self._moving_points(reports.where(is_finalized), batch), batch)
        batch.hand_on("waiting", reports.where(~is_finalized))
        Folder(self.spark, batch.handed_on).touch(
            f"{_FINISHED_PATH}/{batch_id}_{until}"
        )

    def _moving_points(self, reports: DataFrame, batch: MicroBatch) -> DataFrame:
        flagged_df = with_quality_flags(
            track_diagnostics(batch.with_inherited("points", reports)),
            self.search.cleaning,
        )
        routing_flags = {
            "is_given": F.expr(
                f"kept AND unix_seconds(ts) > {batch.since - self.overlap_s}"
            ),
            "is_carried": F.expr(
                f"next_ts IS NULL OR unix_seconds(next_ts) > {batch.until - self.overlap_s}"
            ),
        }
        columns = dict.fromkeys((*reports.columns, *self.POINT_COLUMNS, *routing_flags))
        points = materialize(
            flagged_df.withColumns(routing_flags)
            .where("is_given OR is_carried")
            .select(*columns)
        )
        batch.hand_on("points", points.where("is_carried").select(*reports.columns))
        return propagate_size_bound(
            points.where("is_given").select(*POSITION_KEY, *self.POINT_COLUMNS),
            points,
            1,
        )

    def new_encounters(self, points: DataFrame, batch: MicroBatch) -> DataFrame:
        """Return the encounters whose later point falls in this micro-batch."""
        pairs = encounter_pairs(points, self.search.thresholds)
        return pairs.where(F.unix_seconds(F.greatest("ts_a", "ts_b")) > batch.since)

    def write(self, df: DataFrame, relative_path: str) -> None:
        """Conform ``df`` to ``SCHEMA`` and overwrite ``relative_path`` in the output folder."""
        parquet_writer(df.to(StructType.fromDDL(self.SCHEMA))).mode("overwrite").save(
            self.output / relative_path
        )

    def append(self, df: DataFrame, batch: MicroBatch) -> None:
        """Write the batch's rows to their own table partition, which is overwritten on retry."""
        self.write(df, f"table/batch={batch.batch_id}")

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.output / "table", self.SCHEMA).drop(
            "batch"
        )


class MovingPoints(MicroBatchJob):
    """Appends each moving point once no on-time report can change it."""

    SCHEMA = """mmsi BIGINT, ts TIMESTAMP, latitude DOUBLE, longitude DOUBLE, sog DOUBLE, cog DOUBLE, dt_prev BIGINT,
        step_km DOUBLE, implied_sog DOUBLE"""
    NEEDS = (*RULE_INPUT_COLUMNS, "cog")
    POINT_COLUMNS = ("sog", "cog", *STEP_COLUMNS)

    @property
    def overlap_s(self) -> int:
        return 0

    def process(self, points: DataFrame, batch: MicroBatch) -> None:
        self.append(points, batch)


class EncounterAlerts(MicroBatchJob):
    """Appends an alert for each encounter. Alerts are never duplicated or retracted."""

    SCHEMA = """mmsi_a BIGINT, mmsi_b BIGINT, ts_a TIMESTAMP, ts_b TIMESTAMP, event_timestamp TIMESTAMP,
        event_latitude DOUBLE, event_longitude DOUBLE, time_gap_seconds BIGINT, separation_m DOUBLE"""

    def process(self, points: DataFrame, batch: MicroBatch) -> None:
        self.append(self.new_encounters(points, batch), batch)


class EncounterEpisodes(MicroBatchJob):
    """Appends each episode once no further encounter can extend it."""

    SCHEMA = """mmsi_a BIGINT, mmsi_b BIGINT, start_ts TIMESTAMP, end_ts TIMESTAMP, n_pairs BIGINT,
        closest_ts TIMESTAMP, min_separation_m DOUBLE, latitude DOUBLE, longitude DOUBLE"""

    def process(self, points: DataFrame, batch: MicroBatch) -> None:
        fragments = episodes.to_episode_fragments(self.new_encounters(points, batch))
        merged_df = materialize(
            episodes.merge_fragments(batch.with_inherited("open_episodes", fragments))
        )
        # A later batch can still produce an encounter whose earlier point, and thus event time, falls in this batch.
        is_open = (
            F.unix_seconds("end_ts") + episodes.EPISODE_GAP_S
            > batch.until - self.overlap_s
        )
        batch.hand_on("open_episodes", merged_df.where(is_open))
        self.append(episodes.with_closest_approach(merged_df.where(~is_open)), batch)


class CandidateLeaderboard(MicroBatchJob):
    """Maintains the top candidates, their support and the selected event.

    Each batch publishes a new snapshot alongside the previous ones, so the leaderboard stays readable during updates.
    """

    SCHEMA = """candidate_id INT, mmsi_a BIGINT, mmsi_b BIGINT, event_timestamp TIMESTAMP, time_gap_seconds BIGINT,
        separation_m DOUBLE, points_a BIGINT, points_b BIGINT, supported BOOLEAN, selected BOOLEAN"""
    POINT_COLUMNS = ("sog",)

    @property
    def overlap_s(self) -> int:
        return 2 * self.search.thresholds.window_s + self.search.thresholds.tolerance_s

    def process(self, points: DataFrame, batch: MicroBatch) -> None:
        thresholds = self.search.thresholds
        encounter_cols = ["separation_m", *RANKING_TIEBREAKERS]
        null_support = (
            F.lit(None)
            .cast("STRUCT<points_a: BIGINT, points_b: BIGINT, supported: BOOLEAN>")
            .alias("final")
        )
        candidates = batch.with_inherited(
            "board",
            self.new_encounters(points, batch).select(*encounter_cols, null_support),
        )
        support_df = candidate_support(
            rank_encounters(candidates, thresholds.max_candidates), points, thresholds
        )

        # Once a candidate's window closes, its support is final and the window's points can be dropped from state.
        support = F.coalesce("final", F.struct("points_a", "points_b", "supported"))
        is_window_closed = (
            F.unix_seconds("event_timestamp") + thresholds.window_s <= batch.until
        )
        leaderboard = materialize(
            support_df.select("candidate_id", *encounter_cols, support.alias("support"))
        )
        batch.hand_on(
            "board",
            leaderboard.select(
                *encounter_cols,
                F.when(is_window_closed, F.col("support")).alias("final"),
            ),
        )

        best_supported = "min(if(supported, candidate_id, NULL)) OVER ()"
        snapshot_df = leaderboard.select("*", "support.*").withColumn(
            "selected", F.expr(f"candidate_id <=> {best_supported}")
        )
        staging_name = Folder.staging_name()
        snapshot_path = f"table/batch={batch.batch_id:09}"
        if not self.output.exists(snapshot_path):
            self.write(snapshot_df, staging_name)
            self.output.move_in(self.output / staging_name, snapshot_path)

    def read(self) -> DataFrame:
        """Read the latest leaderboard snapshot."""
        latest_snapshot = max(self.output.names("table"), default="")
        return read_parquet(
            self.spark, self.output / f"table/{latest_snapshot}", self.SCHEMA
        )
