"""Data quality metrics for a CSV archive, per file and field."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searoom.sources.csv_archive import (
    HEADER_ALIASES,
    Headers,
    field_names,
    file_path_of,
    read_raw_fields,
    read_headers,
    parse_column,
)
from searoom.sources.folders import Folder


def _compute_header_coverage(spark: SparkSession, headers: Headers) -> DataFrame:
    """For each file and report column, flag whether the header contains one of the column's aliases."""
    fields_by_file = {
        file_path_of(name): field_names(header) for name, header in headers.items()
    }
    rows = [
        {
            "file_path": path,
            "field_name": column,
            "in_header": any(alias in header_fields for alias in aliases),
        }
        for path, header_fields in fields_by_file.items()
        for column, aliases in HEADER_ALIASES.items()
    ]
    schema = pa.schema(
        {"file_path": pa.string(), "field_name": pa.string(), "in_header": pa.bool_()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def build_quality_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report header coverage and counts of missing and unparsable values per file and report column."""
    folder = Folder(spark, archive_dir)
    headers = read_headers(folder)
    parse_flags = {
        f"{column}_is_typed": F.isnotnull(parse_column(column))
        for column in HEADER_ALIASES
    }
    metrics_sql = ", ".join(
        f"""struct('{column}' AS field_name, count(*) AS n_lines, count(*) - count({column}) AS n_missing,
                   count({column}) - count_if({column}_is_typed) AS n_unparsable)"""
        for column in HEADER_ALIASES
    )
    counts = (
        read_raw_fields(spark, folder, headers)
        .withColumns(parse_flags)
        .groupBy("file_path")
        .agg(F.expr(f"array({metrics_sql}) AS tallies"))
        .select("file_path", F.inline("tallies"))
    )
    return (
        _compute_header_coverage(spark, headers)
        .join(counts, ["file_path", "field_name"], "left")
        .fillna(0)
    )
