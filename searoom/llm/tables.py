"""Schemas and reader for the text tables, stored as ``<table>.parquet`` files or directories in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    # Quality labels for a subset of the documents: 1 for good, 0 for bad.
    "labels": {"doc_id": "bigint", "quality": "int"},
    # Evaluation items that must be excluded from the training data.
    "benchmark": {"item_id": "string", "text": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select only the columns in the table's schema and cast each to its declared type, including all-null columns."""
    return df.select(
        *(
            df[column].cast(data_type)
            for column, data_type in TABLE_SCHEMAS[table_name].items()
        )
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` and conform it to its schema."""
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet"), table_name
    )
