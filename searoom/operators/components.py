"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node is relabelled with the ID of the neighbour (including itself) that has the smallest hash.
This removes a constant fraction of the nodes regardless of graph shape, so long chains need only O(log n) iterations,
and high-degree nodes are handled by an ordinary aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.kernels.union_find import label_nodes
from searoom.operators.joins import lookup_join
from searoom.workspace import materialize, get_metric, rename_materialized

# Once the contracted graph has at most this many edges, a single task labels it with union-find.
FINISH_EDGES = 200_000


def _distinct_edges(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    edges = df.select(
        F.least(src_column, dst_column).alias("low"),
        F.greatest(src_column, dst_column).alias("high"),
    )
    return materialize(edges.where("low != high").distinct())


def connected_components(
    df: DataFrame, src_column: str, dst_column: str, finish_edges: int = FINISH_EDGES
) -> DataFrame:
    """Return ``node, component`` for each bigint node with an edge to another. A component's ID is one of its nodes."""
    edges = _distinct_edges(df, src_column, dst_column)
    mappings: list[DataFrame] = []
    while not mappings or get_metric(edges, "rows") > finish_edges:
        mapping = materialize(
            edges.selectExpr(
                "stack(4, low, low, low, high, high, low, high, high) AS (node, near)"
            )
            .groupBy("node")
            .agg(
                F.min_by("near", F.xxhash64("near", F.lit(len(mappings)))).alias("name")
            )
        )
        mappings.append(mapping)
        for endpoint in ("low", "high"):
            edges = lookup_join(
                edges,
                rename_materialized(mapping, endpoint, f"{endpoint}_name"),
                [endpoint],
            )
        edges = _distinct_edges(edges, "low_name", "high_name")

    labels = materialize(
        edges.coalesce(1).mapInArrow(label_nodes, "node BIGINT, component BIGINT")
    )
    for mapping in reversed(mappings):
        labelled = lookup_join(
            mapping,
            rename_materialized(labels, "name", "component"),
            ["name"],
            how="left",
        )
        labels = materialize(
            labelled.select("node", F.coalesce("component", "name").alias("component"))
        )
    return labels


def with_component(df: DataFrame, labels: DataFrame, node_column: str) -> DataFrame:
    """Add the ``component`` of each row's node. Isolated nodes form their own component."""
    labelled = lookup_join(
        df,
        rename_materialized(labels, node_column, "component"),
        [node_column],
        how="left",
    )
    return labelled.withColumn("component", F.coalesce("component", node_column))
