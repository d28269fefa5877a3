"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from searoom.session import get_fixed_partition_count, with_settings
from searoom.sources.folders import Folder

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamingJob(ABC):
    """One or more streaming queries that store their tables, state and checkpoints under ``output_dir``.

    A job restarted with the same folder resumes from its checkpoints.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output = Folder(spark, output_dir)

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, ready to be started."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def settings(self) -> dict[str, str]:
        """Return the Spark config overrides applied when the queries start. State is stored off-heap in RocksDB."""
        return {
            "spark.sql.shuffle.partitions": str(get_fixed_partition_count(self.spark)),
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the queries with the given trigger, such as ``processingTime="1 minute"``."""
        with with_settings(self.spark, self.settings()):
            return [
                writer.option("checkpointLocation", self.output / f"checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self.writers().items()
            ]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
