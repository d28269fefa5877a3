"""Test SimHash fingerprints, vantage-point tree search and near-duplicate groups against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from searoom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from searoom.llm.vantage import find_close_pairs, build_hamming_edges, get_tree_metrics
from tests.building import create_df
from tests.llm.building import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    tally,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    bits = sum(
        int(2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)) << bit
        for bit in range(64)
    )
    return bits - (bits >> 63 << 64)


def all_close_pairs(points, radius):
    unsigned = np.array(points).view(np.uint64)
    within_radius = np.bitwise_count(unsigned[:, None] ^ unsigned) <= radius
    return {
        (points[i], points[j])
        for i, j in zip(*np.nonzero(within_radius))
        if points[i] < points[j]
    }


def connected_components(edges):
    """Map each node in the edge list to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, frozenset([src])) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return components


def generate_fingerprints():
    """Generate random fingerprints, chains with up to six bit flips per step, and one dense cluster."""
    rng = random.Random(5)

    def flip_random_bits(point, n_bits):
        return point ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    points = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(1000))]
    for _ in range(1500):
        points.append(flip_random_bits(rng.choice(points), rng.randint(1, 6)))
    points += [flip_random_bits(points[2], rng.randint(1, 4)) for _ in range(700)]
    return np.unique(np.array(points, np.uint64))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_tree_search_matches_brute_force(radius):
    points = generate_fingerprints()
    blocks = (
        block
        for metrics in get_tree_metrics(radius)
        for block in find_close_pairs(points, points[:0], metrics, radius)
    )
    actual = {tuple(sorted(pair)) for block in blocks for pair in block.T.tolist()}
    assert actual == all_close_pairs(points, radius)


def test_connectivity_is_preserved_across_shard_boundaries(spark):
    points = generate_fingerprints().view(np.int64).tolist()
    edges = build_hamming_edges(
        create_df(spark, zip(points), "fingerprint BIGINT"), 4, shard_rows=100
    ).collect()
    pairs = all_close_pairs(points, 4)
    assert connected_components(edges) == connected_components(pairs)
    assert len(edges) < len(pairs)


@pytest.fixture(scope="module")
def corpus():
    """Return the rows, their fingerprints, and the set of fingerprints in each row's near-duplicate group."""
    rows = [(100 + seed, generate_text(600, seed)) for seed in range(12)]
    rows += [
        (doc_id - 50, f"{text} {' '.join(['more'] * (doc_id % 3))}")
        for doc_id, text in rows
    ]
    rows += [
        (doc_id, "Same  THREE\nwords" if doc_id % 2 else "same three words")
        for doc_id in range(200, 240)
    ]
    rows += [
        (300, "one two three four five"),
        (None, generate_text(600, 0)),
        *make_edge_case_rows(),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = connected_components(all_close_pairs(fingerprints, 4))
    assert components
    return (
        rows,
        fingerprints,
        [
            components.get(fingerprint, frozenset([fingerprint]))
            for fingerprint in fingerprints
        ],
    )


def min_ids_by_group(rows, groups):
    sorted_ids = sorted(
        (doc_id, i) for i, (doc_id, _) in enumerate(rows) if doc_id is not None
    )
    return dict.fromkeys(groups) | {
        groups[i]: doc_id for doc_id, i in reversed(sorted_ids)
    }


def test_component_id_is_min_doc_id_in_group(spark, corpus):
    rows, fingerprints, groups = corpus
    min_ids = min_ids_by_group(rows, groups)
    expected = Counter(
        (doc_id, fingerprint, min_ids[group])
        for (doc_id, _), fingerprint, group in zip(rows, fingerprints, groups)
    )
    assert (
        tally(
            find_near_duplicate_groups(create_documents_df(spark, rows)),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark, corpus, cramped):
    rows, _, groups = corpus
    deduplicated_rows = drop_near_duplicates(create_documents_df(spark, rows)).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        min_ids_by_group(rows, groups).values()
    )
    assert all(row[:2] in rows for row in deduplicated_rows)
    assert_extra_columns_preserved(deduplicated_rows)
