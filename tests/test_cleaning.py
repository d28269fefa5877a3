"""Test the boundary conditions of each cleaning rule, and tracks that span blocks or exceed the block size limit."""

import random
from datetime import timedelta

import pytest

from searoom.config import DEFAULT_SEARCH, Area, Cleaning, Period
from searoom.operators.cleaning import extract_moving_points, track_diagnostics
from searoom.operators.positions import (
    POINT_COLUMNS,
    filter_to_area,
    prune_report_columns,
    valid_positions,
)
from searoom.operators.sequencing import with_adjacent_points
from searoom.operators.timeline import BLOCK_COLUMN
from tests import brute
from tests.building import (
    NAN,
    create_df,
    offset_position,
    make_report,
    collect_rows,
    make_straight_track,
    seconds_since_midnight,
)


def collect_mmsis(df):
    return sorted(row["mmsi"] for row in collect_rows(df))


def kept(spark, reports):
    points = collect_rows(extract_moving_points(create_df(spark, reports), Cleaning()))
    return sorted((row["mmsi"], seconds_since_midnight(row["ts"])) for row in points)


def test_period_includes_start_and_excludes_end(spark):
    period = Period()
    one_second = timedelta(seconds=1)
    timestamps = [
        period.start - one_second,
        period.start,
        period.end - one_second,
        period.end,
        None,
    ]
    reports = [make_report(mmsi, 0, ts=ts) for mmsi, ts in enumerate(timestamps)]
    assert collect_mmsis(valid_positions(create_df(spark, reports), period)) == [1, 2]


def test_drops_invalid_coordinates_and_null_mmsi(spark):
    coordinates = [
        (0.0, 0.0),
        (90.0, 180.0),
        (-90.0, -180.0),
        (91.0, 0.0),
        (0.0, 181.0),
        (NAN, 0.0),
        (0.0, None),
    ]
    reports = [
        make_report(mmsi, 0, latitude=lat, longitude=lon)
        for mmsi, (lat, lon) in enumerate(coordinates)
    ]
    assert collect_mmsis(
        valid_positions(create_df(spark, [*reports, make_report(None, 0)]), Period())
    ) == [0, 1, 2]


def test_area_filter_applies_bounding_box_and_radius(spark):
    in_circle_only = make_report(4, 0, latitude=55.233, longitude=14.245 + 1.4595)
    reports = [
        make_report(1, 0, north=92_599),
        make_report(2, 0, north=92_601),
        make_report(3, 0, 80_000, 80_000),
        in_circle_only,
    ]
    assert brute.haversine_m(offset_position(), in_circle_only) < 92_600
    assert collect_mmsis(
        filter_to_area(create_df(spark, reports), DEFAULT_SEARCH.area)
    ) == [1]


def test_area_filter_handles_antimeridian(spark):
    reports = [
        make_report(mmsi, 0, east, origin=(0, 179.99))
        for mmsi, east in enumerate([-5000, 5000, 25_000])
    ]
    assert collect_mmsis(
        filter_to_area(create_df(spark, reports), Area(0, 179.99, 10))
    ) == [0, 1]


def test_reported_speed_bounds_are_inclusive(spark):
    speeds = [0.6, 75.0, 0.0, 0.5999, 75.0001, -0.1, None, NAN]
    assert kept(
        spark, [make_report(mmsi, 0, sog=sog) for mmsi, sog in enumerate(speeds)]
    ) == [(0, 0), (1, 0)]


def test_status_filter_matches_literal_substrings(spark):
    statuses = [
        None,
        "Undefined",
        "not  defined",
        "At ANCHOR",
        "Unmoored",
        "Aground",
        "Not defined",
    ]
    reports = [
        make_report(mmsi, 0, nav_status=status) for mmsi, status in enumerate(statuses)
    ]
    assert kept(spark, reports) == [(0, 0), (1, 0), (2, 0)]


def test_infers_movement_from_displacement_when_speed_is_null(spark):
    steps = [(1800, 40.01), (1801, 40.01), (1800, 39.99)]
    reports = [make_report(mmsi, 0, sog=None) for mmsi in range(3)]
    reports += [
        make_report(mmsi, second, north=north, sog=None)
        for mmsi, (second, north) in enumerate(steps)
    ]
    assert kept(spark, reports) == [(0, 1800)]


def test_drops_jump_and_next_point_and_deduplicates_by_timestamp(spark):
    reports = [
        *make_straight_track(1, [0, 20, 30, 40]),
        make_report(1, 10, north=9000),
        make_report(1, 40, 200, 1),
    ]
    assert kept(spark, reports) == [(1, 0), (1, 30), (1, 40)]


def test_deduplication_is_independent_of_input_order(spark):
    variants = [
        {"sog": None},
        {"sog": NAN},
        {"vessel_name": None},
        {"vessel_name": "a"},
        {"vessel_name": "B"},
    ]
    for ordering in (variants, variants[::-1]):
        (point,) = collect_rows(
            track_diagnostics(
                create_df(
                    spark, [make_report(1, 0, **overrides) for overrides in ordering]
                )
            )
        )
        assert (point["sog"], point["vessel_name"]) == (10.0, "B")


def test_column_pruning_keeps_tiebreaker_columns(spark):
    dropped = set(create_df(spark, []).columns) - set(
        prune_report_columns(create_df(spark, []), "vessel_name").columns
    )
    assert dropped == {"cog", "heading", "ship_type"}


def make_edge_case_reports():
    """Build reports with a shared MMSI, exact duplicates, timestamp ties at block boundaries and multi-block gaps."""
    rng = random.Random(1)
    boundary_times = [-1, 0, 21_599, 21_600, 500_000]
    shared_mmsi_reports = [
        make_report(0, rng.randrange(-200, 200), rng.randrange(3), rng.randrange(3))
        for _ in range(400)
    ]
    conflicting_reports = [
        make_report(
            mmsi, rng.choice(boundary_times), rng.randrange(2), rng.randrange(2)
        )
        for mmsi in [0, 1, 2] * 20
    ]
    return [
        *shared_mmsi_reports,
        *conflicting_reports,
        *[make_report(2, 77)] * 300,
        make_report(3, 5),
    ]


@pytest.mark.parametrize("unique", [POINT_COLUMNS, ("ts",)])
@pytest.mark.parametrize("limits", ["spark", "cramped"], ids=["usual", "cramped"])
def test_adjacent_points_across_blocks_match_unpartitioned_track(
    request, spark, unique, limits
):
    request.getfixturevalue(limits)
    reports = make_edge_case_reports()
    null_point = dict.fromkeys(POINT_COLUMNS)
    expected = []
    for track in brute.group_tracks(reports):
        first_by_key = {
            tuple(point[column] for column in unique): point
            for point in reversed(track)
        }
        points = [
            {column: point[column] for column in POINT_COLUMNS}
            for point in reversed(first_by_key.values())
        ]
        triples = zip([null_point, *points], points, [*points[1:], null_point])
        expected += [
            {"mmsi": track[0]["mmsi"], **current, "prev": previous, "next": following}
            for previous, current, following in triples
        ]

    actual_df = with_adjacent_points(create_df(spark, reports), unique).select(
        "mmsi", *POINT_COLUMNS, "prev", "next"
    )
    assert sorted(collect_rows(actual_df), key=brute.point_key) == expected


def test_only_skewed_blocks_are_split(spark, cramped):
    reports = [
        *make_straight_track(0, range(600)),
        *make_straight_track(1, range(0, 600, 20)),
    ]
    block_sizes = (
        with_adjacent_points(create_df(spark, reports), POINT_COLUMNS)
        .groupBy("mmsi", BLOCK_COLUMN)
        .count()
    )
    assert sorted((row["mmsi"], row["count"]) for row in collect_rows(block_sizes)) == [
        (0, 60)
    ] * 10 + [(1, 30)]
