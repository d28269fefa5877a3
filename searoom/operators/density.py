"""Exact density-based clustering (DBSCAN) of geographic points, avoiding pairwise comparisons in dense regions.

Space is divided into grid cells small enough that all points in a cell are neighbours (Gan and Tao, SIGMOD 2015). A
cell with enough rows therefore contains only core points, and all core points in a cell share a cluster. Only the few
points in sparse cells need a neighbour search, and clusters are the connected components of a graph of cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.functions.geo import (
    EARTH_RADIUS_M,
    cartesian_m,
    distance_m,
    round_to_millimetre,
)
from searoom.operators.components import connected_components, with_component
from searoom.operators.joins import equi_join, lookup_join
from searoom.operators.pairing import SIDES, with_side_suffix
from searoom.operators.range_joins import Axis, spatial_join_axes, overlap_join
from searoom.operators.ranking import with_row_number
from searoom.workspace import materialize, get_metric

LOCATION_COLUMNS = ("latitude", "longitude")
_XYZ = ("x", "y", "z")
# Boxes shrink by this factor at each level. The last level is finer than double precision can resolve.
_REFINEMENT_FACTOR = 4
_LEVELS = 20


def _pair_distance_m() -> Column:
    return round_to_millimetre(distance_m("lat_a", "lon_a", "lat_b", "lon_b"))


def _join_neighbours(
    query_points: DataFrame, candidates: DataFrame, radius_m: float
) -> DataFrame:
    """Join points in sparse cells (side ``a``) to their neighbours (side ``b``), salting skewed cells on side ``b``."""
    axes = spatial_join_axes(
        ("lat_b", "lon_b"), ("lat_a", "lon_a"), radius_m, cell_m=2 * radius_m
    )
    return overlap_join(
        with_side_suffix(candidates, "b"),
        with_side_suffix(query_points, "a"),
        axes,
        _pair_distance_m() <= radius_m,
    )


def _compute_bounding_boxes(core_points: DataFrame, level: int) -> DataFrame:
    """Compute the bounds and a representative point of each non-empty box at ``level``. Level 0 is the grid cells."""

    def box_key(box_level: int) -> Column:
        return F.struct(
            *(
                F.floor(F.col(axis) * float(_REFINEMENT_FACTOR) ** box_level).alias(
                    axis
                )
                for axis in _XYZ
            )
        )

    bounds = [
        F.expr(f"{agg}({axis}) AS {axis}_{agg}")
        for axis in _XYZ
        for agg in ("min", "max")
    ]
    boxes = core_points.groupBy(
        "cell", box_key(level - 1).alias("parent"), box_key(level).alias("box")
    )
    return (
        boxes.agg(F.min(F.struct(*LOCATION_COLUMNS)).alias("member"), *bounds)
        .select("*", "member.*")
        .drop("member")
    )


def _find_linked_cells(
    core_points: DataFrame, radius_m: float, cell_m: float
) -> DataFrame:
    """Return ``cell_a, cell_b`` for every pair of cells with neighbouring core points.

    A pair of boxes links its cells if their representative points are neighbours, and is pruned if their bounds are too
    far apart. Pairs of single-point boxes are always resolved. The remaining pairs are refined at the next level unless
    their cells are already linked.
    """
    max_chord_m = (
        2 * EARTH_RADIUS_M * math.sin((radius_m + 0.0005) / (2 * EARTH_RADIUS_M)) + 1e-7
    )
    squared_gap = " + ".join(
        f"pow(greatest(0, {c}_min_a - {c}_max_b, {c}_min_b - {c}_max_a), 2)"
        for c in _XYZ
    )
    is_candidate = F.expr(f"sqrt({squared_gap}) <= {max_chord_m / cell_m}D")
    has_extent = " OR ".join(
        f"{c}_min_{side} < {c}_max_{side}" for c in _XYZ for side in SIDES
    )

    cells = materialize(_compute_bounding_boxes(core_points, 0))
    axes = [
        Axis(5, F.col(f"box_a.{c}"), (F.col(f"box_b.{c}") - 2, F.col(f"box_b.{c}") + 2))
        for c in _XYZ
    ]
    pairs = overlap_join(
        *(with_side_suffix(cells, side) for side in SIDES),
        axes,
        F.expr("cell_a < cell_b"),
        join=equi_join,
    )
    edges = []
    for level in range(1, _LEVELS + 1):
        evaluated = (
            pairs.where(is_candidate)
            .withColumn("linked", _pair_distance_m() <= radius_m)
            .where(f"linked OR {has_extent}")
        )
        evaluated = materialize(
            evaluated.selectExpr(
                "cell_a", "cell_b", "box_a AS parent_a", "box_b AS parent_b", "linked"
            )
        )
        edges.append(evaluated.where("linked").select("cell_a", "cell_b"))
        pairs = materialize(
            evaluated.join(edges[-1], ["cell_a", "cell_b"], "left_anti").select(
                "parent_a", "parent_b"
            )
        )
        if not get_metric(pairs, "rows"):
            return reduce(DataFrame.union, edges)
        child_boxes = _compute_bounding_boxes(core_points, level)
        for side in SIDES:
            pairs = pairs.join(with_side_suffix(child_boxes, side), f"parent_{side}")
    raise ArithmeticError(
        "some places lie too exactly at the radius to tell whether they are neighbours"
    )


def with_density_clusters(
    df: DataFrame, order: Sequence[str], radius_m: float, min_neighbours: int
) -> DataFrame:
    """Cluster rows by latitude and longitude with DBSCAN, adding ``member_kind`` and ``cluster_id``.

    A row with at least ``min_neighbours`` rows within ``radius_m``, including itself, is ``core``. Any other row within
    that radius of a core row is ``border`` and is assigned to the nearest core row's cluster; the rest are ``noise``.
    Clusters are numbered from 1 by their first core row in ``order``.
    """
    cell_m = 0.99 * radius_m / math.sqrt(3)
    cells_per_axis = 2 * math.ceil(EARTH_RADIUS_M / cell_m) + 2
    if cells_per_axis**3 >= 2**63:
        raise ValueError(
            f"a radius of {radius_m} m makes more cells than a bigint can number"
        )
    df = materialize(df)
    points = materialize(
        df.groupBy(*LOCATION_COLUMNS)
        .agg(F.count("*").alias("weight"), F.min(F.struct(*order)).alias("first"))
        .withColumns(
            {
                axis: metres / cell_m
                for axis, metres in zip(_XYZ, cartesian_m(*LOCATION_COLUMNS))
            }
        )
        .withColumn(
            "cell",
            F.expr(
                f"(floor(x) * {cells_per_axis} + floor(y)) * {cells_per_axis} + floor(z)"
            ),
        )
    )

    sparse_cells = materialize(
        points.groupBy("cell")
        .agg(F.sum("weight").alias("n"))
        .where(F.col("n") < min_neighbours)
    )
    non_core_points = materialize(
        _join_neighbours(
            lookup_join(points, sparse_cells, ["cell"]).select(*LOCATION_COLUMNS),
            points.select(*LOCATION_COLUMNS, "weight"),
            radius_m,
        )
        .groupBy(F.col("lat_a").alias("latitude"), F.col("lon_a").alias("longitude"))
        .agg(F.sum("weight_b").alias("n"))
        .where(F.col("n") < min_neighbours)
        .select(*LOCATION_COLUMNS)
    )
    core_points = materialize(
        points.join(non_core_points, list(LOCATION_COLUMNS), "left_anti")
    )

    labels = connected_components(
        _find_linked_cells(core_points, radius_m, cell_m), "cell_a", "cell_b"
    )
    core_points = with_component(core_points, labels, "cell")
    clusters = with_row_number(
        core_points.groupBy("component").agg(F.min("first").alias("first")),
        ["first"],
        "cluster_id",
    )
    clusters = materialize(clusters.select("component", "cluster_id"))
    core_points = materialize(
        lookup_join(core_points, clusters, ["component"]).select(
            *LOCATION_COLUMNS, "cluster_id"
        )
    )

    border_points = (
        _join_neighbours(non_core_points, core_points, radius_m)
        .groupBy("lat_a", "lon_a")
        .agg(F.min(F.struct(_pair_distance_m(), "cluster_id_b"))["cluster_id_b"])
    )
    members = core_points.withColumn("member_kind", F.lit("core")).union(
        border_points.withColumn("member_kind", F.lit("border"))
    )
    return lookup_join(df, members, LOCATION_COLUMNS, how="left").fillna(
        "noise", ["member_kind"]
    )
