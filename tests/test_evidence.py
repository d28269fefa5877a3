"""Test synthetic encounters against hand-calculated results."""

import pytest

from searoom.plans import encounters, vessels
from tests.building import (
    timestamp_at,
    make_report,
    collect_rows,
    make_straight_track,
    write_tables,
)

TIMES = range(-120, 121, 20)


def test_assigns_give_way_role_by_overtaking_and_crossing_rules(spark, tmp_path):
    other_velocities = {10: (-5, 0), 20: (5, 0), 30: (0, 9), 40: (0, -5), 50: (0, 5)}
    reports = []
    for mmsi, velocity in other_velocities.items():
        reports += make_straight_track(
            mmsi, TIMES, (0, 1000 * mmsi), (0, 5)
        ) + make_straight_track(mmsi + 1, TIMES, (10, 1000 * mmsi), velocity)
    roles = encounters.give_way_roles(
        spark, write_tables(tmp_path, ais_reports=reports)
    )
    assert sorted(
        roles.select("mmsi_a", "bearing_a_deg", "rule", "give_way_mmsi").collect()
    ) == [
        (10, 45, "crossing", 10),
        (20, 315, "crossing", 21),
        (30, 180, "overtaking", 31),
        (40, 0, "head_on", None),
        (50, None, "unknown", None),
    ]


def test_echo_detection_flags_corrupted_mmsi_but_not_close_pass(spark, tmp_path):
    reports = (
        make_straight_track(5, TIMES)
        + make_straight_track(4, [0, 60], (0, 8))
        + make_straight_track(6, TIMES[1:], (0, -3), (-5, 0))
    )
    (echo,) = vessels.echo_numbers(
        spark, write_tables(tmp_path, ais_reports=reports)
    ).collect()
    assert echo[:5] == (4, 5, 2, 2, pytest.approx(8))


def test_closest_approach_is_interpolated_per_second_and_split_by_day(spark, tmp_path):
    reports = (
        make_straight_track(1, [-90, 90])
        + make_straight_track(2, [-90, 90], (0, 60), (-5, 0))
        + make_straight_track(3, [-90, 91], (0, -30), (-5, 0))
    )
    folder = write_tables(tmp_path, ais_reports=reports)
    actual = collect_rows(
        encounters.closest_approach(spark, folder).orderBy("event_date")
    )
    approaches = [
        (row["mmsi_b"], row["closest_ts"], row["seconds_within"]) for row in actual
    ]
    assert approaches == [(2, timestamp_at(-1), 5), (2, timestamp_at(0), 6)]
    assert actual[1]["min_distance_m"] == 60


def test_clearance_for_parallel_and_intersecting_hulls(spark, tmp_path):
    hull = {"to_bow": 90, "to_stern": 10, "to_port": 4, "to_starboard": 16}
    static_reports = [
        {"message_id": mmsi, "mmsi": mmsi, "ts": timestamp_at(0), "hull": hull}
        for mmsi in (1, 2)
    ]
    poses = {
        -1000: (50, 0, 0.0),
        0: (50, 0, 0.0),
        1000: (50, 40, 270.0),
        2000: (50, 40, 511.0),
    }
    reports = [make_report(1, second, heading=0.0) for second in poses]
    reports += [
        make_report(2, second, east, north, heading=heading)
        for second, (east, north, heading) in poses.items()
    ]
    actual_df = encounters.hull_clearance(
        spark,
        write_tables(tmp_path, ais_reports=reports, static_reports=static_reports),
    )
    clearance_without_dimensions, *clearances = (
        row.clearance_m for row in actual_df.orderBy("ts_a").collect()
    )
    assert clearance_without_dimensions is None and clearances == pytest.approx(
        [30, 0, 24], abs=0.1
    )
