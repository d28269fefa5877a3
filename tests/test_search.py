"""Tests for track support, event selection and search outputs."""

import csv
import json
from xml.etree import ElementTree

import pytest

from searoom.config import Search, Thresholds
from searoom.operators.encounters import ENCOUNTER_COLUMNS
from searoom.operators.support import (
    SUPPORT_COLUMNS,
    candidate_support,
    encounter_support,
)
from searoom.plans.catalogue import discover_jobs
from searoom.plans.search import trajectory_charts
from searoom.search import search_reports
from searoom.sources import exports
from tests.building import (
    timestamp_at,
    create_df,
    make_report,
    collect_rows,
    make_straight_track,
    write_tables,
)
from tests.comparing import assert_same_rows, run_reference_sql

SVG = "{http://www.w3.org/2000/svg}"
SPECIAL_CHARS_NAME = ' <ÆGIR> & "SON", LTD '


def make_two_encounters():
    """Build reports where vessels 1 and 2 cross 30 m apart. Vessels 3 and 4 come closer, but 4 has only one report."""
    return [
        *make_straight_track(1, range(-700, 701, 100), vessel_name=SPECIAL_CHARS_NAME),
        *make_straight_track(
            2, range(-695, 701, 100), (0, 30), (0, 5), when=5, vessel_name=""
        ),
        *make_straight_track(3, range(-300, 301, 100), (0, 9000)),
        make_report(4, 0, 0, 9001),
    ]


def read_single_csv(directory):
    (path,) = directory.glob("*.csv")
    with path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def test_support_window_is_inclusive_and_event_time_counts_as_neither_before_nor_after(
    spark,
):
    seconds_by_mmsi = {
        1: [-601, -600, 0, 1, 600, 601],
        2: [-3, -2, -1, 1],
        3: [-1, 0, 1],
        4: [-3, -2, -1, 0],
    }
    reports = [
        make_report(mmsi, second, sog=None if mmsi == 2 else 4.0)
        for mmsi in seconds_by_mmsi
        for second in seconds_by_mmsi[mmsi]
    ]
    schema = "candidate_id INT, mmsi_a BIGINT, mmsi_b BIGINT, event_timestamp TIMESTAMP"
    candidates_df = create_df(
        spark,
        [(other_mmsi, 1, other_mmsi, timestamp_at(0)) for other_mmsi in (2, 3, 4, 5)],
        schema,
    )
    for compute_support in (candidate_support, encounter_support):
        support_df = compute_support(
            candidates_df, create_df(spark, reports), Thresholds()
        )
        assert sorted(
            map(
                tuple,
                support_df.select("mmsi_b", *SUPPORT_COLUMNS, "supported").collect(),
            )
        ) == [
            (2, 4, 1, 2, 4.0, 4, 3, 1, None, True),
            (3, 4, 1, 2, 4.0, 3, 1, 1, 4.0, False),
            (4, 4, 1, 2, 4.0, 4, 3, 0, 4.0, False),
            (5, 4, 1, 2, 4.0, 0, 0, 0, None, False),
        ]


def test_search_writes_outputs_and_rerun_clears_stale_results(spark, tmp_path):
    dropped_reports = [
        make_report(5, -900_000),
        make_report(None, 0),
        make_report(6, 0, 99_000),
        make_report(6, 9, 99_000),
        make_report(4, 0, 0, 9001),
    ]
    (event,) = collect_rows(
        search_reports(
            create_df(spark, make_two_encounters() + dropped_reports), str(tmp_path)
        )
    )
    assert (event["vessel_name_a"], event["vessel_name_b"]) == (
        SPECIAL_CHARS_NAME,
        "UNKNOWN",
    )
    assert (event["timestamp_utc"], event["time_gap_seconds"]) == (
        "2021-12-10 00:00:00",
        5,
    )
    assert event["distance_meters"] == pytest.approx(30)
    assert (event["trajectory_points_a"], event["trajectory_points_b"]) == (13, 12)

    (summary_path,) = (tmp_path / exports.EVENT_SUMMARY).glob("*.json")
    assert json.loads(summary_path.read_text(encoding="utf-8")) == event
    candidates = read_single_csv(tmp_path / exports.CANDIDATES)
    assert tuple(candidates[0]) == ENCOUNTER_COLUMNS
    assert [(row["mmsi_a"], row["name_a"]) for row in candidates] == [
        ("3", ""),
        ("1", SPECIAL_CHARS_NAME),
    ]
    trajectory = [
        (row["mmsi"], row["ts"])
        for row in read_single_csv(tmp_path / exports.EVENT_TRAJECTORY)
    ]
    assert len(trajectory) == 25 and trajectory == sorted(trajectory)
    counts = {
        row["stage"]: "{n_rows}/{n_vessels}".format(**row)
        for row in read_single_csv(tmp_path / exports.STAGE_COUNTS)
    }
    assert counts == {
        "month": "41/6",
        "valid": "40/",
        "area": "38/4",
        "moving": "37/4",
        "candidates": "2/",
    }
    chart = ElementTree.parse(tmp_path / exports.EVENT_CHART / "chart.svg")
    assert f"1 - {SPECIAL_CHARS_NAME}" in [
        element.text for element in chart.iter(f"{SVG}text")
    ]

    strict_search = Search(thresholds=Thresholds(min_points=50))
    assert search_reports(
        create_df(spark, make_two_encounters()), str(tmp_path), strict_search
    ).isEmpty()
    assert read_single_csv(tmp_path / exports.EVENT_TRAJECTORY) == []
    assert not any(
        path.read_text() for path in (tmp_path / exports.EVENT_SUMMARY).glob("*.json")
    )
    assert not (tmp_path / exports.EVENT_CHART / "chart.svg").exists()


def test_search_without_supported_candidate_logs_reason_and_writes_no_event(
    spark, tmp_path, caplog
):
    assert search_reports(
        create_df(spark, [make_report(1, 0), make_report(2, 0)]), str(tmp_path)
    ).isEmpty()
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        exports.CANDIDATES,
        exports.STAGE_COUNTS,
    ]
    assert "no candidate has enough track support" in caplog.text


def test_write_trajectory_raises_on_empty_trajectory(spark, tmp_path):
    with pytest.raises(exports.EmptyTrajectoryError):
        exports.EventExports(spark.range(1), str(tmp_path)).write_trajectory(
            create_df(spark, [])
        )


def test_chart_plots_every_point_to_scale_with_north_up(spark, tmp_path):
    (chart,) = collect_rows(
        trajectory_charts(
            spark, write_tables(tmp_path, ais_reports=make_two_encounters())
        )
    )
    polylines = ElementTree.fromstring(chart["svg"]).iter(f"{SVG}polyline")
    eastward, northward = (
        [
            tuple(map(float, point.split(",")))
            for point in polyline.get("points").split()
        ]
        for polyline in polylines
    )
    assert (
        chart["candidate_id"],
        chart["n_points"],
        len(eastward),
        len(northward),
    ) == (2, 25, 13, 12)
    # The event, at pixel (400, 440), is 15 m north of the eastward track. The scale is 320 pixels per 3000 m.
    assert (eastward[0], eastward[6], eastward[-1]) == (
        (80, 441.6),
        (400, 441.6),
        (720, 441.6),
    )
    assert northward[0][1] - northward[-1][1] == pytest.approx(
        5500 / 6000 * 640, abs=0.2
    )


@pytest.mark.parametrize(
    "name",
    ["selected_trajectory", "encounter_witnesses", "zone_visits", "closest_approach"],
)
def test_jobs_match_reference_with_hot_keys_and_no_broadcast(
    spark, small_tables, cramped, name
):
    assert_same_rows(
        discover_jobs()[name](spark, small_tables),
        run_reference_sql(small_tables, name),
    )
