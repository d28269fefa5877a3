"""Label connected components with union-find, after Spark has contracted the graph and checked its size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def label_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute connected components from ``low, high`` edges and yield them as ``node, component`` rows."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for low, high in zip(batch["low"].to_pylist(), batch["high"].to_pylist()):
            parent[find_root(high)] = find_root(low)
    nodes = list(parent)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "component": pa.array(map(find_root, nodes), pa.int64()),
        }
    )
