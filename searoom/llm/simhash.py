"""Group near-duplicate documents by SimHash (Charikar, STOC 2002) and keep one document per group.

Exact duplicates share a fingerprint, so an aggregation collapses any number of them to one point before the neighbour
search in :mod:`searoom.llm.vantage`. Only ids and fingerprints are shuffled to find the groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.llm.arrays import sizes_to_segment_ids, concat_ranges
from searoom.llm.rows import annotate, wrap_rows_in_struct, row_key
from searoom.llm.texts import TextBatch
from searoom.llm.vantage import build_hamming_edges
from searoom.operators.components import connected_components, with_component
from searoom.operators.joins import lookup_join
from searoom.workspace import materialize, get_metric

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _fingerprints(shingle_words: int, texts: TextBatch) -> tuple[np.ndarray]:
    words = texts.lowered().words().joined()
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    shingle_starts = concat_ranges(words.first[:-1], shingle_counts)
    byte_ranges = zip(
        words.starts[shingle_starts].data,
        words.ends[
            shingle_starts + np.repeat(shingle_lengths, shingle_counts) - 1
        ].data,
    )
    data, digest = words.data, xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[start:end], HASH_SEED) for start, end in byte_ranges),
        "<u8",
        len(shingle_starts),
    )

    bin_offsets = 256 * sizes_to_segment_ids(shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
        ).view("<i8"),
    )


def fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and its SimHash ``fingerprint`` as a signed bigint.

    Shingles are n-grams of whitespace-delimited words, ASCII-lowercased and joined by spaces. A bit is set if it is
    set in more than half of their XXH64 hashes, so a tie gives 0. A text with fewer than ``shingle_words`` words is a
    single shingle, and null or blank text has fingerprint 0.
    """
    return annotate(
        docs, partial(_fingerprints, shingle_words), "fingerprint BIGINT", keep
    )


def _with_component_representative(
    fingerprints_df: DataFrame, order_col: str, max_distance: int
) -> DataFrame:
    """Add ``leader``, the minimum ``order_col`` value in each connected component of similar fingerprints."""
    fingerprints_df = materialize(fingerprints_df)
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(order_col).alias("least"), F.count("*").alias("copies")
        )
    )
    component_labels = connected_components(
        build_hamming_edges(distinct_df, max_distance), "one", "other"
    )
    members = materialize(with_component(distinct_df, component_labels, "fingerprint"))
    # Most groups are singletons, which need no entry in the lookup table that is joined back.
    groups = members.groupBy("component").agg(
        F.min("least").alias("leader"), F.sum("copies").alias("size")
    )
    representatives = lookup_join(
        members, groups.where("size > 1").drop("size"), ["component"]
    ).select("fingerprint", "leader")
    return lookup_join(
        fingerprints_df, representatives, ["fingerprint"], how="left"
    ).withColumn("leader", F.coalesce("leader", order_col))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row, including duplicates.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest
    id in the component, and is null only if all its ids are null. Null and blank texts are duplicates of each other.
    """
    grouped_df = _with_component_representative(
        fingerprints(docs, shingle_words), "doc_id", max_distance
    )
    return grouped_df.select(
        "doc_id", "fingerprint", F.col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return exactly one row, with all columns, for each group from :func:`find_near_duplicate_groups`.

    Keeps the row with the smallest id, nulls last. If that row is duplicated, only one copy is kept.
    """
    fingerprints_df = fingerprints(
        docs.select(row_key("text"), "text"), shingle_words, keep=["key"]
    )
    flagged_df = _with_component_representative(
        fingerprints_df, "key", max_distance
    ).select("key", (F.col("key") == F.col("leader")).alias("leads"))
    duplicate_keys = (
        flagged_df.groupBy("key", "leads")
        .count()
        .where("NOT leads OR count > 1")
        .drop("count")
    )
    duplicate_keys = materialize(duplicate_keys, repeated_leaders="count_if(leads)")
    keyed_df = wrap_rows_in_struct(docs, row_key("text"))
    deduplicated_df = lookup_join(
        keyed_df, duplicate_keys, ["key"], how="left_anti"
    ).select("row")
    if get_metric(duplicate_keys, "repeated_leaders"):
        duplicate_representatives = lookup_join(
            keyed_df, duplicate_keys.where("leads"), ["key"], how="left_semi"
        )
        deduplicated_df = deduplicated_df.union(
            duplicate_representatives.groupBy("key")
            .agg(F.min_by("row", F.to_json("row")))
            .drop("key")
        )
    return deduplicated_df.select("row.*")
