"""Sort keys for aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a struct of ``columns`` that sorts by each in order, with nulls last. A plain struct sorts nulls first."""
    return F.expr(
        f"struct({', '.join(f'{column} IS NULL AS no_{column}, {column}' for column in columns)})"
    )
