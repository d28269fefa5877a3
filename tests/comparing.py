"""Helpers for comparing a job's result with its reference SQL or with another result."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from searoom.plans import sql


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(data_dir, name):
    return run_sql(data_dir, sql.build_query(name))


def _normalize_result(result):
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = {field.name: str(field.type).partition("[")[0] for field in table.schema}
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return types, list(zip(*(column.to_pylist() for column in columns)))


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=1e-9, abs_tol=1e-7
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order. Accepts DataFrames or Arrow tables."""
    (actual_types, actual_rows), (expected_types, expected_rows) = _normalize_result(
        actual
    ), _normalize_result(expected)
    assert list(actual_types.items()) == list(expected_types.items())
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    column_types = list(actual_types.values())
    sort_indices = sorted(
        range(len(column_types)), key=lambda i: column_types[i] == "double"
    )

    def sort_key(row):
        values = (row[i] for i in sort_indices)
        return [
            (0, 0) if value is None else (2, 0) if value != value else (1, value)
            for value in values
        ]

    for actual_row, expected_row in zip(
        sorted(actual_rows, key=sort_key), sorted(expected_rows, key=sort_key)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def executed_plan(df):
    """Execute the query and return its final physical plan as text."""
    df.collect()
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]
