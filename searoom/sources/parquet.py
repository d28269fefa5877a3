"""Helpers for reading and writing the jobs' Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DoubleType, StructType, TimestampType

from searoom.sources.folders import Folder, escape_glob_path


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the Parquet dataset at ``path``, or return an empty DataFrame if the path does not exist."""
    if not Folder(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(escape_glob_path(path))


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that skips dictionary encoding for timestamp and double columns, which have high cardinality."""
    columns = (
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (DoubleType, TimestampType))
    )
    return rows.write.format("parquet").options(
        **{f"parquet.enable.dictionary#{name}": False for name in columns}
    )
