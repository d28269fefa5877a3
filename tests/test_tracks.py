"""Test track operators against plain Python references, using small blocks and chunks so tracks span many of them."""

import math
import random
from itertools import pairwise, product
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from searoom.config import DEFAULT_SEARCH, Cleaning
from searoom.kernels.strands import assign_strands
from searoom.operators import anchoring, shaping, similarity, tracks
from searoom.operators.positions import POSITION_KEY
from searoom.operators.zones import join_containing_zones
from searoom.plans.catalogue import discover_jobs
from searoom.plans.stages import PipelineStages
from searoom.plans.tracks import similar_tracks
from searoom.plans.vessels import split_shared_mmsi
from searoom.session import with_settings
from searoom.sources.tables import SCHEMAS
from searoom.workspace import materialize
from tests import brute
from tests.building import (
    NAN,
    timestamp_at,
    create_df,
    offset_position,
    make_report,
    collect_rows,
    make_straight_track,
    seconds_since_midnight,
    make_random_track,
    write_tables,
)
from tests.comparing import assert_same_rows, run_reference_sql

RULES = Cleaning()


def segmented(spark, reports):
    return tracks.with_segments(
        tracks.track_fixes(create_df(spark, reports), RULES), RULES
    )


def index_by_vessel_and_time(df):
    rows = collect_rows(df)
    indexed = {(row["mmsi"], row["ts"]): row for row in rows}
    assert len(indexed) == len(rows)
    return indexed


def make_winding_tracks():
    """Build single-segment tracks: two long ones, one crossing the antimeridian, and three with 1 to 3 fixes."""
    return [
        make_random_track(1, 900, seed=1, steps=(1,)),
        make_random_track(2, 400, seed=2, steps=(1, 10, 180, 1800)),
        make_random_track(3, 300, seed=3, origin=(-31.0, 180.0)),
        *(make_random_track(3 + count, count, seed=count) for count in (1, 2, 3)),
    ]


@pytest.mark.parametrize("block_s", [60, 7200])
def test_blockwise_anchor_validation_matches_sequential_scan(spark, block_s):
    rng = random.Random(4)
    clean_track = make_random_track(
        1, 500, seed=4, steps=(1, 5, 30, 30, 400, 1800, 1801)
    )
    track_with_outliers = [
        row | offset_position(north=50_000) if n % 23 < 4 else row
        for n, row in enumerate(clean_track)
    ]
    shared_mmsi_reports = [
        make_report(0, rng.randrange(9000), north=rng.choice([0, 900, 40_000, 80_000]))
        for _ in range(900)
    ]
    reports = [
        *track_with_outliers,
        *shared_mmsi_reports,
        make_report(2, 0),
        make_report(3, 0),
        make_report(3, 0, 1),
    ]

    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        points = create_df(spark, reports).select(*POSITION_KEY).distinct()
        actual = collect_rows(
            anchoring.validate_against_anchors(points, RULES, block_s)
        )
    expected = brute.classify_by_anchor(reports)
    assert len(actual) == len(expected)
    assert {
        brute.point_key(row): (row["anchor_ts"], row["accepted"]) for row in actual
    } == expected
    anchors = {(row["mmsi"], row["ts"]): row for row in actual if row["accepted"]}
    for row in actual:
        if row["anchor_ts"] in (None, row["ts"]):
            assert row["anchor_sog"] is None
        else:
            assert row["anchor_sog"] == pytest.approx(
                brute.speed_knots(anchors[row["mmsi"], row["anchor_ts"]], row)
            )


def test_strands_match_greedy_assignment_and_reset_daily(spark, tmp_path):
    vessel_tracks = [
        make_random_track(
            0, 150, seed, (55.0 + seed / 8, 14.0), -3000, steps=(1, 20, 60, 60, 100)
        )
        for seed in range(4)
    ]
    shared_mmsi_reports = (
        [row for track in vessel_tracks for row in track]
        + vessel_tracks[0][:9]
        + [make_report(0, 30_000), make_report(0, 30_000, 1)]
    )
    rng = random.Random(3)
    shared_mmsi_reports += [
        make_report(
            0, rng.randrange(9000), rng.uniform(0, 150_000), origin=(-31.0, 179.0)
        )
        for _ in range(400)
    ]
    other_reports = [
        *make_random_track(1, 100, seed=9),
        make_report(None, 0),
        make_report(0, 0, latitude=NAN),
    ]
    expected = {}
    for daily_reports in brute.group_tracks(
        shared_mmsi_reports, by=lambda row: row["ts"].date()
    ):
        expected |= brute.strands(daily_reports)
    actual = collect_rows(
        split_shared_mmsi(
            spark,
            write_tables(tmp_path, ais_reports=shared_mmsi_reports + other_reports),
        )
    )
    assert len(actual) == len(expected)
    assert {
        brute.point_key(row): (row["strand_no"], row["strand_points"]) for row in actual
    } == expected


def test_strand_comparisons_scale_linearly_with_vessels_sharing_an_mmsi():
    def count_comparisons(num_vessels):
        """Count the distance calls needed to assign strands to vessels on a 3 km grid, with 20 reports each."""
        starts = [(3000 * (i % 30), 3000 * (i // 30)) for i in range(num_vessels)]
        reports = [
            make_report(0, 30 * step, east + 90 * step, north)
            for step in range(20)
            for east, north in starts
        ]
        rows = [
            row | {"day": 0, "group": 0, "second": seconds_since_midnight(row["ts"])}
            for row in reports
        ]
        with mock.patch("math.dist", wraps=math.dist) as dist_spy:
            (assigned,) = assign_strands(75, 1800, [pa.RecordBatch.from_pylist(rows)])
        assert assigned["strand"].to_pylist() == list(range(1, num_vessels + 1)) * 20
        return dist_spy.call_count

    assert count_comparisons(600) <= 2.2 * count_comparisons(300)


def test_chunked_smoothing_is_within_one_centimetre_of_exact_spline(spark):
    all_fixes = [fix for track in make_winding_tracks() for fix in track]
    smoothed = index_by_vessel_and_time(
        shaping.smooth_tracks(segmented(spark, all_fixes), chunk_fixes=100)
    )
    assert len(smoothed) == len(all_fixes)
    for track in make_winding_tracks():
        times = np.array(
            [seconds_since_midnight(fix["ts"]) for fix in track], dtype=float
        )
        coords = np.unwrap(
            [(fix["latitude"], fix["longitude"]) for fix in track], period=360, axis=0
        )
        expected = (
            coords[0] + brute.smoothing_spline(times, coords - coords[0], 2500)
            if len(track) > 2
            else coords
        )
        for fix, (latitude, longitude) in zip(track, expected):
            row = smoothed[fix["mmsi"], fix["ts"]]
            actual = {"latitude": row["smooth_lat"], "longitude": row["smooth_lon"]}
            assert abs(row["smooth_lon"]) <= 180
            assert (
                brute.haversine_m(
                    actual, {"latitude": latitude, "longitude": longitude}
                )
                < 0.01
            )


@pytest.mark.parametrize("chunk_fixes", [150, shaping.CHUNK_FIXES])
def test_simplified_tracks_are_within_tolerance_and_near_reference_size(
    spark, chunk_fixes
):
    all_fixes = [fix for track in make_winding_tracks() for fix in track]
    simplified = index_by_vessel_and_time(
        shaping.simplify_tracks(segmented(spark, all_fixes), chunk_fixes=chunk_fixes)
    )
    for track in make_winding_tracks():
        retained_indices = [
            n for n, fix in enumerate(track) if (fix["mmsi"], fix["ts"]) in simplified
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(track) - 1)
        for start, end in pairwise(retained_indices):
            for fix in track[start + 1 : end]:
                assert brute.interpolation_error_m(track[start], fix, track[end]) <= 25
    assert len(simplified) <= 1.1 * sum(
        len(brute.simplify_track(track, 25)) for track in make_winding_tracks()
    )


def test_repeated_span_splitting_does_not_increase_partition_count(spark):
    partition_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "own" in materialized_df.columns:
            partition_counts.append(materialized_df.rdd.getNumPartitions())
            assert partition_counts[-1] <= partition_counts[0]
        return materialized_df

    with mock.patch.object(shaping, "materialize", materialize_spy):
        shaping.simplify_tracks(
            segmented(spark, make_random_track(1, 300, seed=1)), chunk_fixes=100
        )
    assert len(partition_counts) > 2


def test_stationary_track_spanning_many_chunks_simplifies_to_two_fixes(spark):
    timestamps = F.explode(
        F.sequence(
            F.lit(timestamp_at(0)),
            F.lit(timestamp_at(49_999)),
            F.expr("INTERVAL 1 SECOND"),
        )
    )
    fixes = tracks.track_fixes(
        create_df(spark, [make_report(1, 0)]).withColumn("ts", timestamps), RULES
    )
    simplified = collect_rows(
        shaping.simplify_tracks(tracks.with_segments(fixes, RULES))
    )
    assert sorted(row["ts"] for row in simplified) == [
        timestamp_at(0),
        timestamp_at(49_999),
    ]


def test_matches_have_exact_jaccard_scores_within_slack_of_best(spark):
    rng = random.Random(6)
    footprints = {}
    for i in range(150):
        first_cell, length = rng.randrange(200), rng.randrange(14, 30)
        footprints[rng.randrange(12), timestamp_at(i)] = {
            first_cell + n for n in range(length) if rng.random() < 0.9
        }
    footprints |= {(mmsi, timestamp_at(-1)): set(range(500, 512)) for mmsi in (1, 2, 3)}
    footprints |= {
        (4, timestamp_at(-second)): set(range(600, 612)) for second in (1, 2)
    }

    def jaccard(left, right):
        return len(footprints[left] & footprints[right]) / len(
            footprints[left] | footprints[right]
        )

    rows = [(*segment, sorted(cells)) for segment, cells in footprints.items()]
    segments = create_df(
        spark, rows, "mmsi BIGINT, segment_start TIMESTAMP, cells ARRAY<BIGINT>"
    )
    matches_df = similarity.find_similar_tracks(segments, slack=0.1)
    matches = index_by_vessel_and_time(
        matches_df.withColumnRenamed("segment_start", "ts")
    )
    for segment in footprints:
        best_score = max(
            jaccard(segment, candidate)
            for candidate in footprints
            if candidate[0] != segment[0]
        )
        assert (segment in matches) == (best_score >= 0.5)
        if match := matches.get(segment):
            assert match["match_mmsi"] != segment[0]
            assert match["similarity"] == pytest.approx(
                jaccard(segment, (match["match_mmsi"], match["match_start"]))
            )
            assert match["similarity"] >= max(0.5, best_score - 0.1 - 1e-9)


def test_minhash_alone_achieves_90_percent_recall_on_strong_matches(
    spark, large_tables
):
    segments = materialize(
        similarity.compute_footprints(
            PipelineStages(spark, large_tables, DEFAULT_SEARCH).segmented(),
            DEFAULT_SEARCH.area,
        )
    )
    footprints = {
        (mmsi, start): set(cells) for mmsi, start, cells in segments.collect()
    }
    matches = {
        row[:2]: row for row in similarity.find_similar_tracks(segments).collect()
    }

    def jaccard(left, right):
        intersection_size = len(footprints[left] & footprints[right])
        return intersection_size / (
            len(footprints[left]) + len(footprints[right]) - intersection_size
        )

    best_scores = {
        segment: max(
            jaccard(segment, candidate)
            for candidate in footprints
            if candidate[0] != segment[0]
        )
        for segment in footprints
    }
    hits = [
        segment in matches and matches[segment].similarity >= best_scores[segment] - 0.1
        for segment in footprints
        if best_scores[segment] >= 0.6
    ]
    assert len(hits) > 100 and sum(hits) >= 0.9 * len(hits)
    assert all(
        row.similarity == jaccard(segment, row[2:4]) and row.mmsi != row.match_mmsi
        for segment, row in matches.items()
    )


def test_similarity_ignores_time_and_direction_and_excludes_short_segments(
    spark, tmp_path
):
    outbound_track = make_straight_track(1, range(0, 3000, 60), (100, 500))
    return_track = make_straight_track(
        2, range(50_000, 53_000, 60), (14_800, 500), (-5, 0), when=50_000
    )
    short_track = make_straight_track(3, range(0, 1500, 60), (100, 500))
    matches_df = similar_tracks(
        spark,
        write_tables(tmp_path, ais_reports=outbound_track + return_track + short_track),
    )
    assert sorted(matches_df.select("mmsi", "match_mmsi", "similarity").collect()) == [
        (1, 2, 1.0),
        (2, 1, 1.0),
    ]


@pytest.mark.parametrize("name", ["track_segments", "vessel_stops", "zone_visits"])
def test_runs_are_merged_across_blocks_and_chunks(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(tracks, "RUN_CHUNK_FIXES", 7)
    speeds = [0.1] * 30 + [None, NAN, 102.3] + [0.0] * 20 + [0.6]
    multi_day_track = [
        make_report(1, n * 900, 10 * (n % 41), 5, sog=speeds[n % len(speeds)])
        for n in range(-100, 200)
    ]
    boundary_spikes = [
        make_report(1, 21_599, north=60_000),
        make_report(1, 21_601, north=60_000),
        make_report(2, 0, 0, 0),
    ]
    outline = [
        offset_position(0, 0),
        offset_position(300, 0),
        offset_position(300, 100),
        offset_position(150, 3),
        offset_position(0, 100),
    ]
    zones = [{"zone_id": 1, "zone_kind": "harbour", "outline": outline}]
    folder = write_tables(
        tmp_path, ais_reports=multi_day_track + boundary_spikes, sea_zones=zones
    )
    expected = run_reference_sql(folder, name)
    assert expected.num_rows > 1
    assert_same_rows(discover_jobs()[name](spark, folder), expected)


@pytest.mark.parametrize("winding", [1, -1])
def test_concave_zone_contains_its_vertices_and_edges(spark, winding):
    vertices = [(0.0, 14.0), (0.0, 18.0), (2.0, 18.0), (1.0, 16.0), (2.0, 14.0)][
        ::winding
    ]
    zone = create_df(
        spark,
        [(1, "lane", [{"latitude": y, "longitude": x} for y, x in vertices])],
        SCHEMAS["sea_zones"],
    )
    grid = list(
        product(np.arange(-0.5, 3, 0.5).tolist(), np.arange(13, 19.5, 0.5).tolist())
    )
    expected = [
        (y, x) for y, x in grid if 14 <= x <= 18 and 0 <= y <= 1 + abs(x - 16) / 2
    ]
    contained_df = join_containing_zones(
        create_df(spark, grid, "latitude DOUBLE, longitude DOUBLE"), zone
    )
    assert sorted(contained_df.select("latitude", "longitude").collect()) == expected


def test_sparse_reports_give_low_coverage_in_every_traversed_cell(spark, tmp_path):
    sparse_reports = [
        row
        for mmsi in range(10)
        for row in make_straight_track(mmsi, (0, 1860), (5000, 5000), (0, 12))
    ]
    dense_reports = make_straight_track(
        10, range(0, 91, 10), (5000, 5000)
    ) + make_straight_track(11, range(0, 91, 10), (-5000, 5000))
    folder = write_tables(tmp_path, ais_reports=sparse_reports + dense_reports)
    cells = {
        row[:2]: row
        for row in discover_jobs()["search_coverage"](spark, folder).collect()
    }
    coverage_by_cell = {
        cell: round(row.watched_share, 2) for cell, row in cells.items()
    }
    assert coverage_by_cell == {(0, 0): 0.02, (0, 1): 0, (0, 2): 0.01, (-1, 0): 1}
    assert sum(row.sailed_km for row in cells.values()) == pytest.approx(
        10 * 22.32 + 2 * 0.45, abs=0.01
    )
