"""Track smoothing and simplification. Segments of any length are split into overlapping chunks of bounded size."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.functions.geo import distance_m, interpolate_position
from searoom.kernels import curves
from searoom.kernels.batches import Kernel
from searoom.operators.groups import map_sorted_groups
from searoom.operators.joins import lookup_join
from searoom.operators.positions import POINT_COLUMNS
from searoom.workspace import materialize, get_metric

CHUNK_FIXES = 16_384
# Smoothing penalty: weight of the squared second derivative relative to the squared residuals, with time in seconds.
STIFFNESS = 2500.0
# The maximum-error fix may repeatedly fall near a span's end, so split at the midpoint periodically to bound the depth.
STEPS_PER_HALVING = 8

_SPAN_KEY = ("mmsi", "chunk")


def _map_chunks(chunks: DataFrame, kernel: Kernel) -> DataFrame:
    """Run ``kernel`` on each ``chunk`` of a segment. Its input may include overlap fixes, for which ``own`` is false."""
    kernel_input = chunks.selectExpr(
        "mmsi",
        "unix_seconds(segment_start) AS segment_second",
        "chunk",
        "unix_seconds(ts) AS second",
        "latitude",
        "longitude",
        "own",
    )
    schema = "mmsi BIGINT, second BIGINT, segment_second BIGINT, latitude DOUBLE, longitude DOUBLE"
    return map_sorted_groups(
        kernel_input, ["mmsi", "segment_second", "chunk"], ["second"], kernel, schema
    ).selectExpr(
        "mmsi",
        "timestamp_seconds(second) AS ts",
        "latitude",
        "longitude",
        "timestamp_seconds(segment_second) AS segment_start",
    )


def smooth_tracks(
    segmented: DataFrame, stiffness: float = STIFFNESS, chunk_fixes: int = CHUNK_FIXES
) -> DataFrame:
    """Fit a cubic smoothing spline to each segment and return the smoothed position of every fix.

    Even at one fix per second, a fix's influence decays by a factor of e every ``(4 * stiffness) ** 0.25`` fixes.
    Chunks overlap by 25 times that, keeping the result within a millimetre of a spline fitted to the whole segment.
    """
    overlap = int(25 * max((4 * stiffness) ** 0.25, 1))
    first_chunk = f"floor((fix_no - {overlap}) / {chunk_fixes})"
    last_chunk = f"(fix_no + {overlap}) div {chunk_fixes}"
    chunks = segmented.selectExpr(
        "*", f"explode(sequence({first_chunk}, {last_chunk})) AS chunk"
    ).where("chunk >= 0")
    chunks = chunks.selectExpr("*", f"chunk = fix_no div {chunk_fixes} AS own")
    smoothed = _map_chunks(chunks, partial(curves.smooth, stiffness))
    return smoothed.selectExpr(
        "mmsi",
        "ts",
        "segment_start",
        "latitude AS smooth_lat",
        "longitude AS smooth_lon",
    )


def _find_oversized_spans(fixes: DataFrame, chunk_fixes: int) -> DataFrame:
    """Return the ``first`` and ``last`` fix of each span that exceeds the kernel's chunk size."""
    fix = F.struct(*POINT_COLUMNS, "fix_no")
    spans = fixes.groupBy(*_SPAN_KEY).agg(
        F.min(fix).alias("first"), F.max(fix).alias("last"), F.count("*").alias("n")
    )
    return materialize(spans.where(F.col("n") > max(chunk_fixes, 2)).drop("n"))


def _split_spans(
    fixes: DataFrame, tolerance_m: float, split_at_midpoint: bool
) -> DataFrame:
    """Reduce spans within tolerance to their endpoints, and split the rest at the maximum-error fix or the midpoint."""
    latitude, longitude = interpolate_position("first", "last", "ts")
    error_m = distance_m("latitude", "longitude", "due_latitude", "due_longitude")
    centrality = F.expr("-abs(2 * fix_no - first.fix_no - last.fix_no)")
    split_priority = F.struct(
        centrality if split_at_midpoint else error_m, centrality, "fix_no"
    )
    split_points = (
        fixes.where("fix_no NOT IN (first.fix_no, last.fix_no)")
        .withColumns({"due_latitude": latitude, "due_longitude": longitude})
        .groupBy(*_SPAN_KEY)
        .agg(
            F.when(F.max(error_m) > tolerance_m, F.max_by("ts", split_priority)).alias(
                "cut"
            )
        )
    )
    # Produce both halves in a single pass. A union would double the partition count on every iteration.
    return (
        lookup_join(fixes, split_points, _SPAN_KEY)
        .withColumn("is_later", F.expr("explode(array(false, true))"))
        .where(
            "if(is_later, ts >= cut, coalesce(ts <= cut, fix_no IN (first.fix_no, last.fix_no)))"
        )
        .withColumn("chunk", F.expr("if(is_later, unix_seconds(cut), chunk)"))
        .withColumn("own", F.expr("own AND (NOT is_later OR ts > cut)"))
        .drop("first", "last", "cut", "is_later")
    )


def simplify_tracks(
    segmented: DataFrame, tolerance_m: float = 25.0, chunk_fixes: int = CHUNK_FIXES
) -> DataFrame:
    """Return a subset of fixes from which all others can be interpolated in time to within ``tolerance_m``.

    Uses the Douglas-Peucker algorithm with time-synchronized distances. Spark runs the top levels of the recursion
    until every span fits in a chunk, and the kernel runs the rest. Adjacent spans share one fix.
    """
    initial_span_exprs = ("unix_seconds(segment_start) AS chunk", "true AS own")
    fixes = materialize(
        segmented.selectExpr(
            "mmsi", *POINT_COLUMNS, "segment_start", "fix_no", *initial_span_exprs
        )
    )
    ready_chunks: list[DataFrame] = []
    while get_metric(spans := _find_oversized_spans(fixes, chunk_fixes), "rows"):
        ready_chunks.append(lookup_join(fixes, spans, _SPAN_KEY, how="left_anti"))
        split_at_midpoint = len(ready_chunks) % STEPS_PER_HALVING == 0
        # Rebalance: oversized spans hold a small share of the fixes and need fewer partitions than the full dataset.
        fixes = materialize(
            _split_spans(
                lookup_join(fixes, spans, _SPAN_KEY), tolerance_m, split_at_midpoint
            ).hint("rebalance")
        )
    return _map_chunks(
        reduce(DataFrame.unionByName, ready_chunks, fixes),
        partial(curves.simplify, tolerance_m),
    )
