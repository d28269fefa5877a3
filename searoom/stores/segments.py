"""A log-structured table that writes each batch as a new segment, so write cost scales with the size of the change."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searoom.sources.folders import Folder
from searoom.sources.parquet import create_empty_df, parquet_writer, read_parquet

# Compaction merges this many segments into one when they each cover the same number of batches.
FAN_IN = 8

# The first and last batch IDs covered by a segment, inclusive.
Segment = tuple[int, int]


def _name(segment: Segment) -> str:
    return "segments/{:09}-{:09}".format(*segment)


class SegmentedTable:
    """A table of immutable Parquet segments, each published by a rename. Supports one writer at a time.

    ``resolve`` receives rows from multiple segments, where a higher ``segment`` value means newer, and returns the
    current rows. Small segments are compacted into larger ones, so readers scan few segments and a row is rewritten
    only once each time the batch count grows by a factor of ``FAN_IN``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        resolve: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._resolve = resolve
        self._folder = Folder(spark, path)

    def _published(self) -> list[Segment]:
        return [
            tuple(map(int, name.split("-"))) for name in self._folder.names("segments")
        ]

    def _current(self) -> list[Segment]:
        active_segments: list[Segment] = []
        for first, last in sorted(
            self._published(), key=lambda segment: (segment[0], -segment[1])
        ):
            if not active_segments or first > active_segments[-1][1]:
                active_segments.append((first, last))
        return active_segments

    def _resolved(self, segments: list[Segment]) -> DataFrame:
        def read_segment(segment: Segment) -> DataFrame:
            df = read_parquet(self._spark, self._folder / _name(segment), self._schema)
            return df.withColumn("segment", F.lit(segment[1]))

        return self._resolve(reduce(DataFrame.union, map(read_segment, segments))).drop(
            "segment"
        )

    def _publish(self, rows: DataFrame, segment: Segment) -> None:
        staging_path = self._folder / Folder.staging_name()
        parquet_writer(rows.hint("rebalance")).save(staging_path)
        self._folder.move_in(staging_path, _name(segment))

    def read(self) -> DataFrame:
        """Read the current rows, resolved across the active segments."""
        segments = self._current()
        return (
            self._resolved(segments)
            if segments
            else create_empty_df(self._spark, self._schema)
        )

    def add(self, rows: DataFrame) -> None:
        """Publish a batch as a new segment and compact if needed. ``rows`` may be derived from this table."""
        batch_id = max((last + 1 for _, last in self._published()), default=0)
        self._publish(rows, (batch_id, batch_id))
        while (
            len(latest := self._current()[-FAN_IN:]) == FAN_IN
            and len({last - first for first, last in latest}) == 1
        ):
            self._publish(self._resolved(latest), (latest[0][0], batch_id))

    def superseded(self) -> list[str]:
        """Return the paths of segments replaced by compaction. They can be deleted once no reader is using them."""
        return [
            self._folder / _name(segment)
            for segment in sorted(set(self._published()) - set(self._current()))
        ]
