"""A projection that avoids re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once. They come last in the result.

    Spark inlines a plain projection into every downstream filter, and fuses chained projections into one Java method
    that can exceed the JIT compiler's size limit. Wrapping the expressions in a generator prevents both.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), F.inline(F.array(values))
    )
