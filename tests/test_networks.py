"""Test connected components, multi-vessel situations and density clusters against pure Python references."""

import random
from collections import Counter
from itertools import combinations, pairwise

from pyspark.sql import functions as F

from searoom.operators import networks
from searoom.operators.components import connected_components
from searoom.operators.density import with_density_clusters
from searoom.plans.encounters import encounter_groups, hotspot_clusters
from tests import brute
from tests.building import (
    CENTRE,
    timestamp_at,
    create_df,
    offset_position,
    collect_rows,
)
from tests.comparing import run_reference_sql


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = list(pairwise(range(60)))
    star = [(100, leaf) for leaf in range(101, 160)]
    edges = [
        *chain,
        *star,
        (200, 201),
        (201, 202),
        (202, 200),
        (201, 200),
        (-(2**63), 2**63 - 1),
    ]
    labels = connected_components(
        create_df(spark, [*edges, (7000, 7000)], "a BIGINT, b BIGINT"),
        "a",
        "b",
        finish_edges=5,
    )
    actual = labels.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, brute.components(edges))
    )


def test_encounter_groups_match_connected_components(spark, tables):
    edges = {
        (row["mmsi_a"], row["mmsi_b"])
        for row in run_reference_sql(tables, "encounter_pairs").to_pylist()
    }
    partner_counts = Counter(mmsi for edge in edges for mmsi in edge)
    expected = [
        (mmsi, min(group), len(group), partner_counts[mmsi])
        for group in brute.components(edges)
        for mmsi in group
    ]
    assert sorted(encounter_groups(spark, tables).collect()) == sorted(expected)


def test_situations_connect_episodes_by_shared_vessel_and_time_proximity(spark):
    rng = random.Random(7)
    episode_keys = {
        (*sorted(rng.sample(range(12), 2)), rng.randrange(2000) * 100)
        for _ in range(200)
    }
    episodes = [
        (a, b, start, start + rng.choice([0, 99, 100, 2500]), rng.uniform(0, 80))
        for a, b, start in episode_keys
    ]
    edges = [
        (left, right)
        for left, right in combinations(episodes, 2)
        if {*left[:2]} & {*right[:2]}
        and left[2] <= right[3] + 600
        and right[2] <= left[3] + 600
    ]
    expected = []
    for group in brute.components(edges):
        start, a, b = min((start, a, b) for a, b, start, _, _ in group)
        mmsis_a, mmsis_b, _, end_times, separations = zip(*group)
        if len({*mmsis_a, *mmsis_b}) >= 3:
            expected.append(
                (
                    a,
                    b,
                    timestamp_at(start),
                    timestamp_at(max(end_times)),
                    len(group),
                    len({*mmsis_a, *mmsis_b}),
                    min(separations),
                )
            )

    schema = "mmsi_a BIGINT, mmsi_b BIGINT, start_ts TIMESTAMP, end_ts TIMESTAMP, min_separation_m DOUBLE"
    episodes_df = create_df(
        spark,
        [
            (a, b, timestamp_at(start), timestamp_at(end), separation_m)
            for a, b, start, end, separation_m in episodes
        ],
        schema,
    )
    actual = [
        tuple(row.values())
        for row in collect_rows(networks.find_multi_vessel_situations(episodes_df))
    ]
    assert len(expected) > 10 and sorted(actual) == sorted(expected)


def test_density_clusters_match_brute_force_dbscan(spark):
    rng = random.Random(8)
    random_points = [
        offset_position(rng.uniform(-5000, 5000), rng.uniform(-5000, 5000), origin)
        for origin in (CENTRE, (0.0, 180.0))
        for _ in range(110)
    ]
    # Three collinear dense groups: the first gap is just inside the DBSCAN radius, the second just outside it.
    dense_points = [
        offset_position(0, 50_000 + north + n)
        for north in (0, 1003.9, 2008)
        for n in range(5)
    ]
    points = [
        *random_points,
        *dense_points,
        *[offset_position(0, -50_000)] * 5,
        *[offset_position(0, -60_000)] * 4,
    ]
    points_df = create_df(
        spark,
        [{"n": n, **p} for n, p in enumerate(points)],
        "n INT, latitude DOUBLE, longitude DOUBLE",
    )
    actual = (
        with_density_clusters(points_df, ["n"], 1000.0, 5)
        .orderBy("n")
        .select("member_kind", "cluster_id")
        .collect()
    )
    assert actual == brute.dbscan(points, 1000, 5)
    assert {kind for kind, _ in actual} == {"core", "border", "noise"}


def test_hotspot_clusters_match_dbscan_on_episodes_ordered_by_start_time(spark, tables):
    sort_columns = ["start_ts", "mmsi_a", "mmsi_b"]
    episodes = (
        run_reference_sql(tables, "encounter_episodes")
        .sort_by([(column, "ascending") for column in sort_columns])
        .to_pylist()
    )
    actual = (
        hotspot_clusters(spark, tables)
        .orderBy(*sort_columns)
        .select("member_kind", "cluster_id")
        .collect()
    )
    assert actual == brute.dbscan(episodes, 1000, 5)
