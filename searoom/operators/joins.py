"""Equi-joins that keep partitions balanced when join keys are skewed.

The two sides of a join must share their key column names and no others. Broadcasts never rely on size estimates:
a side is materialized and measured first, and shuffled if it exceeds ``BROADCAST_BYTES``.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.session import get_fixed_partition_count
from searoom.workspace import materialize, get_metric

BROADCAST_BYTES = 32 << 20
# Target rows per task for a single key: for high fan-out joins, and for lookups with about one match per row.
PAIRING_SLICE_ROWS = 1_000
LOOKUP_SLICE_ROWS = 250_000


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Check whether a materialized DataFrame is small enough to broadcast."""
    return get_metric(materialized_df, "bytes") <= BROADCAST_BYTES


def spread_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores before a step that is compute-heavy relative to its input size.

    Adaptive query execution (AQE) only considers bytes and would coalesce such a step into a few tasks.
    """
    return rows.repartition(get_fixed_partition_count(rows.sparkSession), *keys)


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join on equal ``keys`` and an optional extra ``condition``, keeping the left side's key columns."""
    if condition is None:
        return left.join(right, list(keys), how)
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    keys_match = reduce(
        operator.and_,
        (F.expr(f"{key} = {alias}") for key, alias in right_key_aliases.items()),
    )
    return left.join(
        right.withColumnsRenamed(right_key_aliases), keys_match & condition, how
    ).drop(*right_key_aliases.values())


def spread_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
    how: str = "inner",
    slice_rows: int | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting the keys that are skewed in ``left``.

    The left rows of a skewed key are hashed into slices of about ``slice_rows``, and its right rows are replicated to
    every slice, so each pair is still produced exactly once. AQE skew handling is not enough: it splits partitions
    by byte size, and one key can produce billions of pairs from a few megabytes. ``left`` is read twice.
    """
    salt_count = F.expr(
        f"int(ceil(count(*) / {slice_rows or PAIRING_SLICE_ROWS})) AS _salts"
    )
    skewed_keys = materialize(left.groupBy(*keys).agg(salt_count).where("_salts > 1"))
    if not get_metric(skewed_keys, "rows"):
        return equi_join(left, right.hint("merge"), keys, condition, how)
    skewed_keys = (
        F.broadcast(skewed_keys)
        if fits_broadcast(skewed_keys)
        else skewed_keys.hint("merge")
    )

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return rows.join(skewed_keys, list(keys), "left").select(
            *rows.columns, salt.alias("_salt")
        )

    # Derive the salt only from row values so a retried task assigns its rows to the same slices.
    salted_left = add_salt(
        left, F.pmod(F.hash(*left.columns), F.expr("coalesce(_salts, 1)"))
    )
    replicated_right = add_salt(
        right, F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    )
    return equi_join(
        salted_left, replicated_right.hint("merge"), [*keys, "_salt"], condition, how
    ).drop("_salt")


def apply_bloom_filter(
    rows: DataFrame,
    materialized_df: DataFrame,
    keys: Sequence[str],
    how: str = "left_semi",
) -> DataFrame:
    """Keep ``rows`` whose keys occur in ``materialized_df``, plus some false positives; ``left_anti`` keeps the rest.

    Each key sets three bits in one word of a Bloom filter. The filter can be broadcast regardless of the key count,
    and stays selective up to about twenty times as many keys as could be broadcast directly.
    """
    word_count = max(
        1, min(get_metric(materialized_df, "rows") // 4, BROADCAST_BYTES // 32)
    )
    word_index = F.pmod(F.xxhash64(*keys), F.lit(word_count)).alias("_word")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, hash({seed}, {', '.join(keys)}))" for seed in range(3)
        )
    )
    bloom_filter = materialized_df.groupBy(word_index).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = F.col("_bits").bitwiseAND(bitmask) == bitmask
    return equi_join(
        rows.select("*", word_index),
        F.broadcast(bloom_filter),
        ["_word"],
        might_contain,
        how,
    ).drop("_word")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
    how: str = "inner",
    slice_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a much smaller table, using a broadcast join if it fits and a salted shuffle join otherwise."""
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return equi_join(rows, F.broadcast(lookup), keys, condition, how)
    return spread_join(
        rows, lookup, keys, condition, how, slice_rows or LOOKUP_SLICE_ROWS
    )


def probe_join(
    rows: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Inner join like :func:`lookup_join`, for when ``rows`` has few rows per key and ``probes`` may be skewed."""
    probes = materialize(probes)
    if fits_broadcast(probes):
        return equi_join(rows, F.broadcast(probes), keys, condition)
    return spread_join(probes, rows, keys, condition)
