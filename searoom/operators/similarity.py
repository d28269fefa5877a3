"""For each track segment, find the most similar segment from another vessel.

A segment's footprint is the set of grid cells that it touches, and footprints are compared by Jaccard similarity.
In a busy shipping lane nearly all footprints are similar, so an all-pairs comparison is avoided. Instead:

1. Identical footprints are deduplicated into one shape. If two vessels share it, all its segments have an exact match.
2. Every other shape is paired with two representatives from each of its MinHash LSH buckets, and is compared with the
   few it collides with most often. The work per shape is constant, regardless of traffic density.
3. Optionally, a shape whose match could still be improved by more than ``slack`` is looked up in an exact prefix
   index (Xiao, Wang, Lin and Yu, WWW 2008). This step is quadratic in the traffic in the same area.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searoom.config import Area
from searoom.functions.geo import grid_cell_columns
from searoom.functions.projection import with_columns_once
from searoom.operators.joins import lookup_join, spread_join, spread_out
from searoom.operators.ranking import top_n
from searoom.operators.tracks import SEGMENT_KEY
from searoom.workspace import materialize

# MinHash values per LSH band: wide bands find near-duplicates, narrow bands find less similar matches.
BAND_WIDTHS = (2, 3, 3, 4, 4, 6, 8, 12) * 4
SIGNATURE_HASHES = 64
CANDIDATES_PER_SHAPE = 5
_EPSILON = 1e-9


def compute_footprints(
    segmented: DataFrame, area: Area, cell_km: float = 1.0, min_cells: int = 10
) -> DataFrame:
    """Return the sorted ``cells`` of each segment with at least ``min_cells``. Its speed limit bounds the array size."""
    cell = grid_cell_columns(area, cell_km)
    return (
        segmented.select(
            *SEGMENT_KEY,
            (F.shiftleft(cell["cell_x"], 32) + cell["cell_y"]).alias("cell"),
        )
        .distinct()
        .groupBy(*SEGMENT_KEY)
        .agg(F.sort_array(F.collect_list("cell")).alias("cells"))
        .where(F.size("cells") >= min_cells)
    )


def _find_lsh_candidates(shapes: DataFrame, query_shapes: DataFrame) -> DataFrame:
    """Return ``shape, other`` pairs: each query shape with the other vessels' shapes that most often represent its buckets.

    A bucket's representatives are the shapes of its first and last vessels in a bucket-specific hash order.
    """
    min_hash = "array_min(transform(cells, cell -> xxhash64(cell, seed)))"
    bands = (
        Random(band).sample(range(SIGNATURE_HASHES), width)
        for band, width in enumerate(BAND_WIDTHS)
    )
    bucket_exprs = (
        f"xxhash64({', '.join(f'signature[{index}]' for index in band)})"
        for band in bands
    )
    signature = F.expr(
        f"transform(sequence(1, {SIGNATURE_HASHES}), seed -> {min_hash})"
    )
    bucketed_shapes = materialize(
        with_columns_once(shapes, {"signature": signature}).selectExpr(
            "shape",
            "low.mmsi != high.mmsi AS is_shared",
            f"explode(array({', '.join(bucket_exprs)})) AS bucket",
        )
    )
    member = F.struct(
        F.xxhash64("bucket", "shape.mmsi"), F.col("shape").alias("other"), "is_shared"
    )
    representatives = bucketed_shapes.groupBy("bucket").agg(
        F.array(F.min(member), F.max(member)).alias("delegates")
    )
    query_buckets = bucketed_shapes.join(query_shapes, "shape", "left_semi").drop(
        "is_shared"
    )
    collision_counts = (
        lookup_join(
            query_buckets,
            representatives.where("delegates[0] != delegates[1]"),
            ["bucket"],
        )
        .select("shape", F.inline("delegates"))
        .where("is_shared OR other.mmsi != shape.mmsi")
        .groupBy("shape", "other")
        .count()
    )
    return top_n(
        collision_counts,
        CANDIDATES_PER_SHAPE,
        [F.desc("count"), "other"],
        "place",
        ["shape"],
    ).select("shape", "other")


def _find_prefix_candidates(
    shapes: DataFrame, targets: DataFrame, min_similarity: float
) -> DataFrame:
    """Return a superset of the ``shape, other`` pairs that reach the shape's ``target`` similarity in ``targets``.

    Uses prefix filtering: with cells sorted rarest first, a pair must share one early enough to reach the needed overlap.
    """
    mmsi_exprs = ("low.mmsi AS low", "high.mmsi AS high")
    cells = shapes.selectExpr(
        "shape", *mmsi_exprs, "size(cells) AS n", "explode(cells) AS cell"
    )
    cell_counts = materialize(cells.groupBy("cell").count())
    frequency_window = Window.partitionBy("shape").orderBy("count", "cell")
    prefix_index = materialize(
        lookup_join(cells, cell_counts, ["cell"])
        .withColumn("rest", F.col("n") - F.row_number().over(frequency_window) + 1)
        .where(f"rest >= n * {min_similarity} - {_EPSILON}")
        .drop("count")
    )
    probes = prefix_index.join(targets, "shape").where(
        f"rest >= n * target - {_EPSILON}"
    )
    postings = prefix_index.toDF(
        *(name if name == "cell" else f"other_{name}" for name in prefix_index.columns)
    )
    can_reach_target = F.expr(
        f"""(other_low != low OR other_high != low)
            AND least(rest, other_rest) >= target / (1 + target) * (n + other_n) - {_EPSILON}"""
    )
    return spread_join(postings, probes, ["cell"], can_reach_target).select(
        "shape", F.col("other_shape").alias("other")
    )


def _prefer_other_vessel_segment(mmsi_column: str) -> Column:
    """Select segment ``low`` or ``high``, preferring one whose MMSI differs from ``mmsi_column``."""
    return F.expr(f"if(low.mmsi != {mmsi_column}, low, high)")


def _select_best_matches(candidates: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return ``shape, match``: each shape's best candidate from another vessel, with its exact Jaccard similarity."""
    query_shapes = shapes.selectExpr(
        "shape", "low.mmsi AS own_mmsi", "cells AS own_cells"
    )
    pairs = lookup_join(materialize(candidates.distinct()), query_shapes, ["shape"])
    return (
        lookup_join(pairs, shapes.withColumnRenamed("shape", "other"), ["other"])
        .withColumns(
            {
                "owner": _prefer_other_vessel_segment("own_mmsi"),
                "both": F.size(F.array_intersect("own_cells", "cells")),
            }
        )
        .where("owner.mmsi != own_mmsi")
        .selectExpr(
            "shape",
            "struct(both / (size(own_cells) + size(cells) - both) AS similarity, owner) AS match",
        )
        .groupBy("shape")
        .agg(F.max("match").alias("match"))
    )


def find_similar_tracks(
    segments: DataFrame, min_similarity: float = 0.5, slack: float | None = None
) -> DataFrame:
    """Return the best match found for each row of :func:`compute_footprints`, if it reaches ``min_similarity``.

    Well over 90% of segments with a match of similarity 0.6 get one within 0.1 of their true best. If ``slack`` is
    set, every segment with a match is guaranteed one within ``slack`` of its true best.
    """
    segments = materialize(segments)
    segment_key = F.struct(*SEGMENT_KEY)
    shapes = materialize(
        segments.groupBy("cells")
        .agg(F.min(segment_key).alias("low"), F.max(segment_key).alias("high"))
        .withColumn("shape", F.col("low"))
        .transform(spread_out, "shape")
    )
    query_shapes = shapes.where("low.mmsi = high.mmsi").select("shape")
    meets_threshold = f"match.similarity >= {min_similarity}"
    best_matches = materialize(
        _select_best_matches(_find_lsh_candidates(shapes, query_shapes), shapes).where(
            meets_threshold
        )
    )
    if slack is not None:
        targets = (
            query_shapes.join(best_matches, "shape", "left")
            .selectExpr(
                "shape",
                f"coalesce(match.similarity + {slack}, {min_similarity}) AS target",
            )
            .where("target < 1")
        )
        prefix_matches = _select_best_matches(
            _find_prefix_candidates(shapes, targets, min_similarity), shapes
        )
        best_matches = (
            best_matches.union(prefix_matches)
            .groupBy("shape")
            .agg(F.max("match").alias("match"))
        )

    identical_match = F.struct(
        F.lit(1.0).alias("similarity"),
        _prefer_other_vessel_segment("mmsi").alias("owner"),
    )
    return (
        lookup_join(segments, shapes.join(best_matches, "shape", "left"), ["cells"])
        .withColumn(
            "match",
            F.when(F.expr("low.mmsi != high.mmsi"), identical_match).otherwise(
                F.col("match")
            ),
        )
        .where(meets_threshold)
        .select(*SEGMENT_KEY, "match.*")
        .selectExpr(
            *SEGMENT_KEY,
            "owner.mmsi AS match_mmsi",
            "owner.segment_start AS match_start",
            "similarity",
        )
    )
