"""Exact Hamming radius search over 64-bit fingerprints using vantage-point trees.

Each node splits fingerprints by their distance from its vantage point. By the triangle inequality, two fingerprints
within r of each other differ by at most r in that distance, so only those within r of the boundary need to be
replicated to the other branch.

Random fingerprints all lie about 32 bits from any vantage point, so a radius of 4 would replicate most of them.
Instead, the bits are divided into a few fields with one tree each, chosen so that a close pair differs by at most one
bit in some field. A node measures distance on its tree's field with a radius of 1, or on all bits with the full radius
if that prunes more. Candidate pairs are always verified on all bits.

The top levels of each tree are built from a sample, and their leaves define the shards. Spark routes every fingerprint
to its primary shard and replicates it to those whose boundary it overlaps; each shard then builds its own subtree. The
sample only affects shard balance, never which pairs are found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.operators.joins import spread_out
from searoom.workspace import materialize, get_metric

SHARD_ROWS = 50_000
SAMPLE_PER_SHARD = 32
MAX_SAMPLE_SIZE = 2_000_000
LEAF_ROWS = 128
# Limit on the number of fingerprints routed, pairs compared or edges buffered at a time.
BLOCK_SIZE = 1 << 20

_NUM_VANTAGE_CANDIDATES = 3
_EMPTY_ARRAY = np.zeros(0, np.uint64)

# (mask, radius): the bits to compare, and the maximum distance on those bits of a pair the tree must find.
Metric = tuple[int, int]
# (primaries, replicas): the fingerprints assigned to a branch, and those from other branches that may be close to
# one of them. These are shuffled as the "residents" and "visitors" columns.
Branch = tuple[np.ndarray, np.ndarray]


def _hamming_distances(points: np.ndarray, vantage: int, mask: int) -> np.ndarray:
    return np.bitwise_count((points ^ np.uint64(vantage)) & np.uint64(mask)).astype(
        np.int16
    )


@dataclass(frozen=True)
class VantageSplit:
    """A tree node. Fingerprints within ``boundary`` of the vantage point go inside; the rest go outside."""

    vantage: int
    mask: int
    reach: int
    boundary: int

    @staticmethod
    def choose(points: np.ndarray, metrics: list[Metric]) -> VantageSplit:
        """Choose the candidate split that prunes the most pairs. Requires at least two distinct fingerprints."""
        best_split, best_gain = None, 0.0
        for vantage in points[:: -(-len(points) // _NUM_VANTAGE_CANDIDATES)].tolist():
            for mask, radius in metrics:
                inside_counts = np.cumsum(
                    np.bincount(_hamming_distances(points, vantage, mask)), dtype=float
                )
                unreplicated_counts = np.concatenate([np.zeros(radius), inside_counts])[
                    : len(inside_counts)
                ]
                # In a dense cluster there may be nothing to prune; the small term then favours the most balanced split.
                gains = (unreplicated_counts + 0.05 * inside_counts) * (
                    len(points) - inside_counts
                )
                if gains.max() > best_gain:
                    best_split = VantageSplit(
                        vantage, mask, radius, int(gains.argmax())
                    )
                    best_gain = gains.max()
        return best_split

    def branches(
        self, primaries: np.ndarray, replicas: np.ndarray
    ) -> tuple[Branch, Branch]:
        """Split into inside and outside branches. Primaries replicate outwards only, so a pair is compared once."""
        primary_delta, replica_delta = (
            _hamming_distances(points, self.vantage, self.mask) - self.boundary
            for points in (primaries, replicas)
        )
        outside_replicas = np.concatenate(
            [
                replicas[replica_delta > -self.reach],
                primaries[(primary_delta <= 0) & (primary_delta > -self.reach)],
            ]
        )
        return (primaries[primary_delta <= 0], replicas[replica_delta <= self.reach]), (
            primaries[primary_delta > 0],
            outside_replicas,
        )


def get_tree_metrics(radius: int) -> list[list[Metric]]:
    """Return the metrics for each tree.

    By the pigeonhole principle, a pair within ``radius`` differs by at most one bit in some tree's field.
    """
    num_trees = radius // 2 + 1
    field_masks = [
        sum(1 << bit for bit in range(tree, 64, num_trees)) for tree in range(num_trees)
    ]
    return [[(mask, min(radius, 1)), ((1 << 64) - 1, radius)] for mask in field_masks]


def _build_top_splits(
    sample: np.ndarray, metrics: list[Metric]
) -> dict[str, VantageSplit]:
    """Build the splits above the shards, keyed by path from the root (0 for inside, 1 for outside)."""
    splits, stack = {}, [("", sample)]
    while stack:
        path, points = stack.pop()
        if len(points) > SAMPLE_PER_SHARD:
            splits[path] = VantageSplit.choose(points, metrics)
            stack += [
                (path + side, branch[0])
                for side, branch in zip(
                    "01", splits[path].branches(points, _EMPTY_ARRAY)
                )
            ]
    return splits


def _route_to_shards(
    points: np.ndarray, splits: dict[str, VantageSplit]
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    stack = [("", (points, _EMPTY_ARRAY))]
    while stack:
        path, branch = stack.pop()
        if path not in splits:
            yield path, *(part.view(np.int64) for part in branch)
            continue
        children = zip("01", splits[path].branches(*branch))
        stack += [
            (path + side, child) for side, child in children if any(map(len, child))
        ]


def find_close_pairs(
    primaries: np.ndarray, replicas: np.ndarray, metrics: list[Metric], radius: int
) -> Iterator[np.ndarray]:
    """Build a shard's subtree and yield the pairs within ``radius`` in its leaves as arrays of shape ``(2, n)``."""
    stack = [(primaries, replicas)] if len(primaries) else []
    while stack:
        primaries, replicas = stack.pop()
        if len(primaries) > LEAF_ROWS:
            stack += VantageSplit.choose(primaries, metrics).branches(
                primaries, replicas
            )
            continue
        queries = np.concatenate([primaries, replicas])
        for start in range(0, len(queries), BLOCK_SIZE // LEAF_ROWS):
            block = queries[start : start + BLOCK_SIZE // LEAF_ROWS]
            query_indices, primary_indices = np.nonzero(
                np.bitwise_count(block[:, None] ^ primaries) <= radius
            )
            yield np.stack([block[query_indices], primaries[primary_indices]])[
                :, start + query_indices > primary_indices
            ]


def _concat_into_blocks(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays along their last axis into blocks of about ``BLOCK_SIZE``."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += array.shape[-1]
        if size >= BLOCK_SIZE:
            yield np.concatenate(buffer, axis=-1)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer, axis=-1)


def _build_spanning_edges(points: np.ndarray, pairs: Iterable[np.ndarray]) -> pa.Table:
    """Use union-find to build a spanning forest with the same components as ``pairs``. ``points`` must be sorted."""
    roots = np.arange(len(points))
    for block in _concat_into_blocks(pairs):
        endpoints = roots[np.searchsorted(points, block)]
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
            endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(points))
    return pa.table(
        {
            "one": points[has_parent].view(np.int64),
            "other": points[roots[has_parent]].view(np.int64),
        }
    )


def build_hamming_edges(
    fingerprints: DataFrame, radius: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return edges ``one, other`` with the same connected components as the graph of all pairs within ``radius``.

    ``fingerprints`` must have a unique, non-null bigint ``fingerprint`` column. Each shard finds all its pairs but
    emits only a spanning forest, so the edge count of a dense cluster is linear in its size.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    materialized = materialize(fingerprints)
    points = materialized.select("fingerprint")
    sample_modulus = max(
        shard_rows // SAMPLE_PER_SHARD,
        get_metric(materialized, "rows") // MAX_SAMPLE_SIZE + 1,
    )
    sample = (
        points.where(F.xxhash64("fingerprint") % sample_modulus == 0)
        .toArrow()["fingerprint"]
        .to_numpy()
    )
    metrics = get_tree_metrics(radius)
    top_splits = (
        _build_top_splits(np.sort(sample).view(np.uint64), tree_metrics)
        for tree_metrics in metrics
    )
    broadcast_splits = materialized.sparkSession.sparkContext.broadcast(
        [{path: vars(nodes[path]) for path in nodes} for nodes in top_splits]
    )

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [
            {path: VantageSplit(**split) for path, split in nodes.items()}
            for nodes in broadcast_splits.value
        ]
        for block in _concat_into_blocks(
            batch["fingerprint"].to_numpy().view(np.uint64) for batch in batches
        ):
            for tree, splits in enumerate(trees):
                shards, *members = zip(*_route_to_shards(block, splits))
                primaries, replicas = (
                    pa.array(part, pa.list_(pa.int64())) for part in members
                )
                shard_keys = {"tree": [tree] * len(shards), "shard": shards}
                yield pa.record_batch(
                    shard_keys | {"residents": primaries, "visitors": replicas}
                )

    def search_shard(shard: pa.Table) -> pa.Table:
        primaries, replicas = (
            np.sort(shard[column].combine_chunks().flatten().to_numpy().view(np.uint64))
            for column in ("residents", "visitors")
        )
        pairs = find_close_pairs(
            primaries, replicas, metrics[shard["tree"][0].as_py()], radius
        )
        return _build_spanning_edges(
            np.sort(np.concatenate([primaries, replicas])), pairs
        )

    routed = points.mapInArrow(
        route_batches,
        "tree BIGINT, shard STRING, residents ARRAY<BIGINT>, visitors ARRAY<BIGINT>",
    )
    return (
        spread_out(routed, "tree", "shard")
        .groupBy("tree", "shard")
        .applyInArrow(search_shard, "one BIGINT, other BIGINT")
    )
