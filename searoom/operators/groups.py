"""Apply NumPy kernels to sorted groups of a Spark DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from searoom.kernels.batches import Kernel, apply_to_groups


def repartition_and_sort(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Repartition ``df`` by ``keys`` and sort each partition by ``keys``, then ``order``."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to complete groups from :func:`repartition_and_sort`.

    Groups must be bounded in size and contain no nulls.
    """
    return repartition_and_sort(df, keys, order).mapInArrow(
        partial(apply_to_groups, kernel, list(keys)), schema
    )
