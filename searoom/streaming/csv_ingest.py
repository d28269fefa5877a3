"""Incrementally ingest CSV files from a watched folder into typed tables, exactly once per file.

The streaming source is a journal of file names rather than file contents, because each file must be parsed with its
own header and because Spark's file listing skips names that start with ``_`` or ``.``. The checkpoint maps each
journal manifest to a micro-batch. Tables are partitioned by UTC day and then by micro-batch, and each batch overwrites
its own partitions, so retrying it after a restart is idempotent.
"""

from __future__ import annotations

import json
from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from searoom.config import DEFAULT_SEARCH, Search
from searoom.functions.clock import to_utc_date
from searoom.functions.geo import is_valid_position
from searoom.operators.positions import (
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    in_area,
    valid_positions,
)
from searoom.sources.csv_archive import (
    Headers,
    list_csv_files,
    parse_fields,
    read_raw_fields,
    read_headers,
)
from searoom.sources.folders import Folder, escape_glob_path
from searoom.sources.parquet import parquet_writer, read_parquet
from searoom.streaming.job import StreamingJob
from searoom.workspace import materialize, new_scratch_folder

FILES_PER_BATCH = 2000


class FolderIngest(StreamingJob):
    """Base class for jobs that ingest new CSV files under ``archive_dir`` and append reports to ``table``."""

    def __init__(
        self,
        spark: SparkSession,
        archive_dir: str,
        output_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> None:
        super().__init__(spark, output_dir)
        self.archive = Folder(spark, archive_dir)
        self._files_per_batch = files_per_batch

    @abstractmethod
    def load(self, headers: Headers, batch_id: int) -> None:
        """Load the files of one micro-batch."""

    def _note_arrivals(self) -> None:
        """Record new files in the journal, writing one manifest atomically for each batch of files."""
        self.archive.create()
        self.output.create("journal")
        manifests = self.output.names("journal")
        known_files = {
            name
            for manifest in manifests
            for name in json.loads(self.output.first_line(f"journal/{manifest}"))
        }
        new_files = [
            name for name in list_csv_files(self.archive) if name not in known_files
        ]
        for manifest_id, offset in enumerate(
            range(0, len(new_files), self._files_per_batch), start=len(manifests)
        ):
            staging_name = Folder.staging_name()
            self.output.write_text(
                staging_name,
                json.dumps(new_files[offset : offset + self._files_per_batch]),
            )
            self.output.move_in(
                self.output / staging_name, f"journal/{manifest_id:09}.json"
            )

    def _on_batch(self, manifests_df: DataFrame, batch_id: int) -> None:
        file_names = [
            name
            for (manifest,) in manifests_df.collect()
            for name in json.loads(manifest)
        ]
        self.load(read_headers(self.archive, file_names), batch_id)

    def writers(self) -> dict[str, DataStreamWriter]:
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=1, maxFileAge="36500d"
        )
        return {
            "table": reader.text(
                escape_glob_path(self.output / "journal")
            ).writeStream.foreachBatch(self._on_batch)
        }

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start ingestion. Unless ``availableNow`` is set, a second query polls for new files on every trigger."""
        self._note_arrivals()
        queries = super().start(**trigger)
        if not trigger.get("availableNow"):
            poller = (
                self.spark.readStream.format("rate")
                .load()
                .writeStream.trigger(**trigger)
            )
            poller = poller.option(
                "checkpointLocation", new_scratch_folder(self.spark, "clock")
            )
            queries.append(
                poller.foreachBatch(lambda *_: self._note_arrivals()).start()
            )
        return queries

    def write_batch(
        self, df: DataFrame, table_name: str, partition_col: str, batch_id: int
    ) -> None:
        """Write a batch's partitions to ``table_name``, overwriting those from any previous attempt."""
        writer = parquet_writer(
            df.hint("rebalance", partition_col).withColumn("batch", F.lit(batch_id))
        )
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_col, "batch").save(self.output / table_name)

    def append(self, reports: DataFrame, batch_id: int) -> None:
        """Append a batch's reports to the table, partitioned by day."""
        dated_df = reports.select(
            "file_path", *REPORT_COLUMNS, to_utc_date("ts").alias("day")
        )
        self.write_batch(dated_df, "table", "day", batch_id)

    def read(self) -> DataFrame:
        schema = f"file_path STRING, {REPORT_SCHEMA}"
        return read_parquet(self.spark, self.output / "table", schema).drop(
            "day", "batch"
        )


class AreaIngest(FolderIngest):
    """Ingests valid positions within the search period and area."""

    def __init__(
        self,
        spark: SparkSession,
        archive_dir: str,
        output_dir: str,
        search: Search = DEFAULT_SEARCH,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> None:
        super().__init__(spark, archive_dir, output_dir, files_per_batch)
        self._search = search

    def load(self, headers: Headers, batch_id: int) -> None:
        reports = parse_fields(read_raw_fields(self.spark, self.archive, headers))
        self.append(
            valid_positions(reports, self._search.period).where(
                in_area(self._search.area)
            ),
            batch_id,
        )


class ArchiveIngest(FolderIngest):
    """Ingests lines with a valid timestamp, MMSI and position, and writes the rest to the ``quarantine`` table."""

    def load(self, headers: Headers, batch_id: int) -> None:
        outcome = (
            F.when(F.isnull("ts"), "bad_time")
            .when(F.isnull("mmsi"), "bad_mmsi")
            .when(is_valid_position(), "loaded")
            .otherwise("bad_position")
        )
        parsed_df = parse_fields(
            read_raw_fields(self.spark, self.archive, headers)
        ).withColumn("outcome", outcome)
        lines_df = materialize(
            parsed_df.withColumn(
                "line_text", F.expr("if(outcome = 'loaded', NULL, line_text)")
            )
        )
        self.append(lines_df.where("outcome = 'loaded'"), batch_id)
        rejected_df = lines_df.where("outcome != 'loaded'").select(
            "file_path", "line_text", "ts", "outcome"
        )
        self.write_batch(rejected_df, "quarantine", "outcome", batch_id)

    def read_quarantine(self) -> DataFrame:
        """Return the quarantined lines with their source file and rejection reason."""
        schema = "file_path STRING, line_text STRING, ts TIMESTAMP, outcome STRING"
        return read_parquet(self.spark, self.output / "quarantine", schema).drop(
            "batch"
        )

    def tally(self) -> DataFrame:
        """Return line counts and time ranges by file and outcome, read from the output and quarantine tables."""
        loaded_df = self.read().selectExpr("file_path", "ts", "'loaded' AS outcome")
        return (
            loaded_df.union(self.read_quarantine().select(*loaded_df.columns))
            .groupBy("file_path", "outcome")
            .agg(
                F.count("*").alias("n_lines"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )
