"""The live position feed: a file source to which deliveries of reports are published in arrival order."""

from __future__ import annotations

import math
import re
import time
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searoom.functions.clock import HOUR_S, seconds_between
from searoom.session import get_fixed_partition_count
from searoom.sources.folders import Folder, escape_glob_path
from searoom.sources.parquet import parquet_writer
from searoom.sources.tables import SCHEMAS

# A report is on time if it arrives no earlier than its event time and at most this many seconds later.
MAX_DELAY_S = HOUR_S
# Spark drops rows at or behind the watermark, so the delay is one second longer than the allowed lateness.
WATERMARK_DELAY_S = MAX_DELAY_S + 1
FEED_SCHEMA = f"{SCHEMAS['ais_reports']}, is_heartbeat BOOLEAN"

BATCH_BYTES_PER_CORE = 8 << 20
FILE_ROWS = 250_000
# Approximate maximum number of reports sorted per task, regardless of delivery size.
SORT_TASK_ROWS = 900_000

# Spark part file names contain the task's partition ID and a per-task file counter.
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*-c(\d+)\..*parquet")


def is_on_time() -> Column:
    """Return whether a report arrived within ``MAX_DELAY_S`` after its event time."""
    return seconds_between("ts", "received_at").between(0, MAX_DELAY_S)


def filter_on_time(feed: DataFrame, condition: Column) -> DataFrame:
    """Keep all heartbeats and the on-time reports that match ``condition``."""
    return feed.where(F.col("is_heartbeat") | (is_on_time() & condition))


def filter_and_watermark(feed: DataFrame, condition: Column) -> DataFrame:
    """Keep all heartbeats and the on-time reports that match ``condition``, then set a watermark on ``ts``.

    On-time reports never fall behind the watermark, provided deliveries preserve arrival order. Reports with clock
    errors are filtered out before they can advance it. Heartbeats are identified by a null ``mmsi``.
    """
    return filter_on_time(feed, condition).withWatermark(
        "ts", f"{WATERMARK_DELAY_S} seconds"
    )


class Feed:
    """A folder with one subfolder of Parquet files per delivery. Deliveries are published atomically.

    Each file covers a contiguous range of arrival times. Modification times follow arrival order, so Spark reads the
    files in that order. A micro-batch can therefore end after any file, and a backlog is processed in bounded batches.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._clock_ms = 0

    def read(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream the feed in micro-batches of up to ``batch_bytes``. The default scales with the number of cores."""
        self._folder.create("deliveries")
        batch_bytes = (
            batch_bytes
            or BATCH_BYTES_PER_CORE * self._spark.sparkContext.defaultParallelism
        )
        reader = self._spark.readStream.schema(FEED_SCHEMA).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
            escape_glob_path(self._folder / "deliveries")
        )

    def _new_staging(self) -> Folder:
        return Folder(self._spark, self._folder / Folder.staging_name())

    def _staged(self, reports: DataFrame, min_partitions: int = 1) -> list[str]:
        """Write reports to staging files of bounded size and return their paths in arrival order."""
        staging = self._new_staging()
        num_partitions = max(
            min_partitions, math.ceil(reports.count() / SORT_TASK_ROWS)
        )
        sorted_df = reports.repartitionByRange(
            num_partitions, "received_at"
        ).sortWithinPartitions("received_at")
        parquet_writer(sorted_df).option("maxRecordsPerFile", FILE_ROWS).save(
            staging.path
        )
        matches = filter(None, map(_PART_FILE_PATTERN.fullmatch, staging.names()))
        return [
            staging / match[0]
            for match in sorted(
                matches, key=lambda match: (int(match[1]), int(match[2]))
            )
        ]

    def _publish(self, files: Sequence[str]) -> None:
        delivery = self._new_staging()
        for file in files:
            self._clock_ms = max(self._clock_ms + 1, time.time_ns() // 1_000_000)
            delivery.move_in(file, f"{self._clock_ms}.parquet")
            delivery.set_modified(f"{self._clock_ms}.parquet", self._clock_ms)
        self._folder.move_in(delivery.path, f"deliveries/{self._clock_ms}")

    def _heartbeat(self, timestamp: datetime) -> list[str]:
        fields = {
            "ts": F.lit(timestamp),
            "received_at": F.lit(timestamp),
            "is_heartbeat": F.lit(True),
        }
        return self._staged(
            self._spark.range(1, numPartitions=1).withColumns(fields).drop("id")
        )

    def deliver(self, reports: DataFrame) -> None:
        """Publish reports as one delivery. None may have an earlier arrival time than a report already published."""
        self._publish(self._staged(reports))

    def heartbeat(self, timestamp: datetime) -> None:
        """Signal that all reports received before ``timestamp`` are published, advancing an idle feed's watermark."""
        self._publish(self._heartbeat(timestamp))

    def replay(
        self, reports: DataFrame, final_timestamp: datetime, deliveries: int = 2
    ) -> Iterator[int]:
        """Replay a recorded feed in ``received_at`` order, split into at most ``deliveries`` deliveries.

        Yields each delivery's index after publishing it. The last one includes a heartbeat at ``final_timestamp``.
        """
        files = self._staged(
            reports,
            deliveries * math.ceil(get_fixed_partition_count(self._spark) / deliveries),
        )
        chunk_size = math.ceil(len(files) / deliveries)
        chunks = [
            files[offset : offset + chunk_size]
            for offset in range(0, len(files), chunk_size)
        ]
        chunks[-1] += self._heartbeat(final_timestamp)
        for index, chunk in enumerate(chunks):
            self._publish(chunk)
            yield index
