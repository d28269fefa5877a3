"""A partitioned Parquet table with crash-safe partition overwrites."""

from __future__ import annotations

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searoom.functions.clock import to_utc_date
from searoom.session import with_settings
from searoom.sources.folders import Folder
from searoom.sources.parquet import create_empty_df, parquet_writer, read_parquet

# The partition column name and the expression that computes its value.
Partitioning = tuple[str, Column]

# Table readers ignore folders that start with an underscore.
_STAGING_PATH = "_staging/rows"
# Concurrent file writers let a task skip sorting its rows by partition.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# The setting is session-wide, and a write fails if another thread resets it mid-write.
_WRITE_LOCK = Lock()


def partition_by_day(timestamp_column: str = "ts") -> Partitioning:
    """Return a partition spec based on the UTC date of a timestamp column."""
    return "day", to_utc_date(timestamp_column)


class PartitionedTable:
    """A plain Parquet table that works with any reader and supports one writer at a time.

    Spark overwrites a partition by deleting the old files first, so a crash mid-write would lose data. New data is
    therefore fully written to a staging folder first. If publishing is interrupted, the next access completes it.
    New partitions are published by moving their folders, without rereading the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: Partitioning,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._column, self._value = partitioning
        self._empty = create_empty_df(spark, schema)
        self._schema = self._partitioned(self._empty).schema

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return df.select(*self._empty.columns, self._value.alias(self._column))

    def _clustered(self, df: DataFrame) -> DataFrame:
        return self._partitioned(df).hint("rebalance", self._column)

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``."""
        return [value for (value,) in df.select(self._value).distinct().collect()]

    def _where(self, predicate: Column) -> DataFrame:
        self._publish()
        return (
            read_parquet(self._spark, self._folder.path, self._schema)
            .where(predicate)
            .drop(self._column)
        )

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the given partitions, or the entire table by default."""
        return self._where(
            F.lit(True) if partitions is None else F.col(self._column).isin(partitions)
        )

    def since(self, start_partition: Column) -> DataFrame:
        """Read all partitions at or after ``start_partition``."""
        return self._where(F.col(self._column) >= start_partition)

    def row_count(self, partition: object) -> int:
        """Count the rows in a partition using Parquet footer metadata."""
        self._publish()
        partition_dir = f"{self._column}={partition}"
        data_files = (
            name
            for name in self._folder.names(partition_dir)
            if not name.startswith(("_", "."))
        )
        return sum(
            self._folder.parquet_rows(f"{partition_dir}/{name}") for name in data_files
        )

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        with _WRITE_LOCK, with_settings(self._spark, _CONCURRENT_WRITERS_CONF):
            writer.partitionBy(self._column).save(path)

    def _write(self, partitioned_df: DataFrame, mode: str) -> None:
        writer = parquet_writer(partitioned_df).option(
            "partitionOverwriteMode", "dynamic"
        )
        self._save(writer.mode(mode), self._folder.path)

    def _stage(self, partitioned_df: DataFrame) -> None:
        writer = parquet_writer(partitioned_df).option(
            "partitionOverwriteMode", "static"
        )
        self._save(writer.mode("overwrite"), self._folder / _STAGING_PATH)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._publish()
        self._write(self._clustered(df), "append")

    def replace(
        self, df: DataFrame, covering: Sequence = (), is_clustered: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df``, which may be derived from this table.

        Partitions in ``covering`` that receive no rows are truncated. All others are left untouched. Set
        ``is_clustered`` to skip a shuffle when each task already holds rows from only a few partitions.
        """
        self._publish()
        self._stage(self._partitioned(df) if is_clustered else self._clustered(df))
        if covering:
            for partition in set(covering) - set(self.partitions_of(self._staged())):
                self._folder.touch(f"{_STAGING_PATH}/_emptied/{partition}")
        self._folder.touch(f"{_STAGING_PATH}/_complete")
        self._publish()

    def _staged(self) -> DataFrame:
        return read_parquet(self._spark, self._folder / _STAGING_PATH, self._schema)

    def _publish(self) -> None:
        if not self._folder.exists(f"{_STAGING_PATH}/_complete") or self._folder.exists(
            f"{_STAGING_PATH}/_published"
        ):
            return
        for name in self._folder.names(_STAGING_PATH):
            if name.startswith(f"{self._column}=") and not self._folder.exists(name):
                self._folder.move_in(self._folder / f"{_STAGING_PATH}/{name}", name)
        replacements = self._staged()
        if replacements.inputFiles():
            self._write(replacements, "overwrite")
        for partition in self._folder.names(f"{_STAGING_PATH}/_emptied"):
            self._empty.write.mode("overwrite").parquet(
                self._folder / f"{self._column}={partition}"
            )
        self._folder.touch(f"{_STAGING_PATH}/_published")
