"""Tests for the grid self-join: results against a brute-force comparison, and physical query plans."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from searoom.config import DEFAULT_SEARCH, Thresholds
from searoom.operators import joins
from searoom.operators.encounters import ENCOUNTER_KEY, encounter_pairs, rank_encounters
from searoom.operators.funnel import preaggregate_stage_flags, flag_stages
from searoom.operators.positions import POSITION_KEY
from searoom.operators.sequencing import compute_block_extents
from searoom.operators.timeline import Timeline
from searoom.operators.variants import assign_areas
from searoom.plans import search
from searoom.session import with_settings
from searoom.sources.tables import SCHEMAS, read_table
from searoom.workspace import materialize
from tests import brute
from tests.building import (
    CENTRE,
    METRES_PER_DEGREE,
    timestamp_at,
    create_df,
    make_report,
    collect_rows,
)
from tests.comparing import executed_plan

# The search area centre, the antimeridian, (0, 0), a high latitude, and 150 m from the North Pole.
ORIGINS = [
    CENTRE,
    (-31.0, 180.0),
    (0.0, 0.0),
    (83.0, -20.0),
    (90 - 150 / METRES_PER_DEGREE, 0.0),
]


def create_points_df(spark, reports):
    return create_df(spark, reports).select(*POSITION_KEY)


def make_clustered_reports():
    rng = random.Random(2)
    return [
        make_report(
            10 * cluster + vessel,
            second,
            rng.uniform(-300, 300),
            rng.uniform(-150, 150),
            origin,
        )
        for cluster, origin in enumerate(ORIGINS)
        for vessel in range(5)
        for second in rng.sample(range(-150, 150), 20)
    ]


def assert_all_pairs_are_found_once(spark, thresholds):
    reports = make_clustered_reports()
    expected = [
        (a["mmsi"], b["mmsi"], a["ts"], b["ts"])
        for a, b in combinations(reports, 2)
        if a["mmsi"] < b["mmsi"]
        and abs(brute.elapsed_seconds(a, b)) <= thresholds.tolerance_s
        and brute.haversine_m(a, b) <= thresholds.radius_m
    ]
    actual = collect_rows(
        encounter_pairs(create_points_df(spark, reports), thresholds).select(
            *ENCOUNTER_KEY
        )
    )
    assert expected and sorted(tuple(row.values()) for row in actual) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "radius_m, tolerance_s", [(80, 45), (15, 200), (400, 0), (3e7, 1)]
)
def test_grid_join_finds_each_pair_exactly_once_worldwide(spark, radius_m, tolerance_s):
    assert_all_pairs_are_found_once(spark, Thresholds(radius_m, tolerance_s))


@pytest.mark.parametrize(
    "broadcast_bytes, slice_rows", [(0, 1000), (0, 7), (500, 7), (1 << 20, 7)]
)
def test_pairs_are_unaffected_by_hot_cells_and_broadcast_limit(
    spark, monkeypatch, broadcast_bytes, slice_rows
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "PAIRING_SLICE_ROWS", slice_rows)
    assert_all_pairs_are_found_once(spark, Thresholds())


def test_hot_cell_pairs_are_distributed_across_partitions(spark, cramped):
    colocated_df = create_points_df(
        spark, [make_report(mmsi, 90) for mmsi in range(200)]
    )
    partition_counts = (
        encounter_pairs(colocated_df, Thresholds())
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    counts = [count for _, count in partition_counts]
    assert sum(counts) == 200 * 199 / 2
    assert max(counts) < sum(counts) / 4


def test_shuffle_recomputation_after_executor_loss_is_deterministic(spark, cramped):
    pairs_df = encounter_pairs(
        create_points_df(spark, make_clustered_reports()), Thresholds()
    )
    expected = pairs_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert expected and sorted(pairs_df.collect()) == sorted(expected)


def test_radius_and_tolerance_bounds_are_inclusive(spark):
    other_reports = [
        make_report(2, 45),
        make_report(3, -46),
        make_report(4, 0, north=79.999),
        make_report(5, 0, north=-80.001),
        make_report(1, 1),
    ]
    pairs_df = encounter_pairs(
        create_points_df(spark, [make_report(1, 0), *other_reports]), Thresholds()
    )
    first_point_pairs_df = pairs_df.where(
        (F.col("mmsi_a") == 1) & (F.col("ts_a") == timestamp_at(0))
    )
    assert sorted(row["mmsi_b"] for row in collect_rows(first_point_pairs_df)) == [2, 4]


def test_ranking_breaks_ties_by_gap_then_time_then_vessel(spark):
    reports = [
        make_report(1, 0),
        make_report(2, 5),
        make_report(3, 900),
        make_report(4, 901, north=0.0004),
        make_report(5, 902),
    ]
    ranked_df = rank_encounters(
        encounter_pairs(create_points_df(spark, reports), Thresholds()), 3
    )
    ranks = [
        (row["candidate_id"], row["mmsi_a"], row["mmsi_b"])
        for row in collect_rows(ranked_df)
    ]
    assert sorted(ranks) == [(1, 3, 4), (2, 4, 5), (3, 3, 5)]


def test_join_reuses_exchange_and_ranking_avoids_global_sort(spark):
    plan = executed_plan(
        rank_encounters(
            encounter_pairs(
                create_points_df(spark, make_clustered_reports()), Thresholds()
            ),
            100,
        )
    )
    assert (
        "SortMergeJoin" in plan
        and "ReusedExchange" in plan
        and "TakeOrderedAndProject" in plan
    )
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_scan_pushes_down_time_and_bounding_box_filters_and_prunes_columns(
    spark, small_tables
):
    with with_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = executed_plan(search.cleaning_verdicts(spark, small_tables))
    assert (
        "GreaterThanOrEqual(ts," in plan and "GreaterThanOrEqual(latitude,54.38" in plan
    )
    assert "vessel_name" not in plan and "received_at" not in plan


def test_block_extents_use_hash_aggregate_without_sort(spark, small_tables):
    plan = executed_plan(
        compute_block_extents(
            Timeline().blocked(read_table(spark, small_tables, "ais_reports")), ["mmsi"]
        )
    )
    assert "HashAggregate" in plan and "Sort" not in plan


def test_out_of_area_reports_are_preaggregated_to_one_row_per_vessel(spark):
    aggregated_df = preaggregate_stage_flags(
        flag_stages(create_df(spark, make_clustered_reports()), DEFAULT_SEARCH)
    )
    assert Counter((row.area, row.month) for row in aggregated_df.collect()) == {
        (1, 1): 100,
        (0, 20): 20,
    }


def test_scan_pushes_down_time_and_latitude_filters_for_multiple_areas(
    spark, small_tables
):
    area_rows = [
        (1, 55.5, 14.0, 6.0, timestamp_at(0), timestamp_at(9)),
        (2, -31.5, 0.0, 60.0, timestamp_at(5), timestamp_at(99)),
    ]
    areas_df = create_df(spark, area_rows, SCHEMAS["search_areas"])
    with with_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = executed_plan(
            assign_areas(read_table(spark, small_tables, "ais_reports"), areas_df)
        )
    pushed_filters = plan.partition("PushedFilters")[2].partition("ReadSchema")[0]
    for predicate in (
        "GreaterThanOrEqual(ts,",
        "GreaterThanOrEqual(latitude,55.0)",
        "LessThanOrEqual(latitude,-30.0)",
    ):
        assert predicate in pushed_filters


def test_bloom_filter_prunes_rows_at_ten_times_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 24_000)
    filtered_df = joins.apply_bloom_filter(
        spark.range(200_000), materialize(spark.range(0, 200_000, 20)), ["id"]
    )
    counts = dict(filtered_df.groupBy(F.col("id") % 20 == 0).count().collect())
    assert counts[True] == 10_000 and counts[False] < 0.15 * 190_000
