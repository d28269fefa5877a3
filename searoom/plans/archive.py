"""CSV archive jobs. Each first unpacks the ``ais_files`` and ``ais_lines`` tables into a directory of files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from searoom.config import DEFAULT_SEARCH, Search, utc_midnight
from searoom.search import search_archive
from searoom.sources.csv_archive import load_period
from searoom.sources.csv_audit import build_quality_report
from searoom.sources.packed_archive import PackedArchive
from searoom.sources.tables import read_table
from searoom.streaming.csv_ingest import ArchiveIngest, AreaIngest, FolderIngest
from searoom.workspace import new_output_folder, new_scratch_folder

# Scheduled ingest times. One final run always follows the last file delivery.
INGEST_RUN_TIMES = (utc_midnight(2021, 12, 16),)


def _load_packed_archive(spark: SparkSession, data_dir: str) -> PackedArchive:
    return PackedArchive(
        read_table(spark, data_dir, "ais_files"),
        read_table(spark, data_dir, "ais_lines"),
    )


def _unpack_archive(spark: SparkSession, data_dir: str) -> str:
    archive_dir = new_scratch_folder(spark, "archive")
    _load_packed_archive(spark, data_dir).deliver(archive_dir)
    return archive_dir


def _replay_deliveries(
    ingest: FolderIngest, data_dir: str, runs: Sequence[datetime]
) -> None:
    packed_archive = _load_packed_archive(ingest.spark, data_dir)
    for run_time in (*runs, None):
        packed_archive.deliver(ingest.archive.path, before=run_time)
        ingest.catch_up()


def closest_encounter_search(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the end-to-end search for the closest credible encounter in the raw CSV files and write all outputs."""
    return search_archive(
        spark,
        _unpack_archive(spark, data_dir),
        output_dir or new_output_folder(spark, "search"),
        search,
    )


def load_month(
    spark: SparkSession, data_dir: str, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Load the search period's reports with a typed schema, handling each file's header and timestamp format."""
    return load_period(spark, _unpack_archive(spark, data_dir), search.period)


def csv_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing header columns and empty or unparseable values for each archive file and field."""
    return build_quality_report(spark, _unpack_archive(spark, data_dir))


def archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[datetime] = INGEST_RUN_TIMES,
) -> DataFrame:
    """Ingest arriving files into a day-partitioned table and a quarantine, and return per-file counts for both."""
    ingest = ArchiveIngest(
        spark,
        new_scratch_folder(spark, "archive"),
        output_dir or new_output_folder(spark, "ingest"),
    )
    _replay_deliveries(ingest, data_dir, runs)
    return ingest.tally()


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    search: Search = DEFAULT_SEARCH,
    output_dir: str | None = None,
    runs: Sequence[datetime] = INGEST_RUN_TIMES,
) -> DataFrame:
    """Stream files from the archive directory as they arrive, appending positions in the search area to a table."""
    ingest = AreaIngest(
        spark,
        new_scratch_folder(spark, "archive"),
        output_dir or new_output_folder(spark, "ingest"),
        search,
    )
    _replay_deliveries(ingest, data_dir, runs)
    return ingest.read()
