"""Test jobs on two small synthetic fleets against hand-calculated results for boundary conditions."""

import csv
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from searoom.plans.catalogue import discover_jobs
from searoom.sources import exports
from tests.building import (
    CENTRE,
    METRES_PER_DEGREE,
    timestamp_at,
    offset_position,
    make_report,
    collect_rows,
    make_straight_track,
    seconds_since_midnight,
    write_tables,
)

DAY = 86_400
NORTH_OFFSET_SQL = f"(latitude - {CENTRE[0]}) * {METRES_PER_DEGREE}"
MINUTE_OFFSET_SQL = f"bucket_t - {int(timestamp_at(0).timestamp()) // 60}"


def meetings():
    """Build the input tables for the encounter cases.

    In ranking order: vessels 5 and 6 pass at 1 m, but 6 reports only once. Vessels 3 (a tug) and 4 cross 10 m and 45 s
    apart. Vessels 1 and 2 meet head-on at 30 m just as 1 is renamed, and later sail 60 m abreast for five reports.
    """
    moored = {"sog": 0.0, "nav_status": "Moored"}
    reports = [
        *make_straight_track(
            1, range(-700, 0, 100), (400, 500), vessel_name="ANNA", ship_type="Cargo"
        ),
        *make_straight_track(1, range(0, 701, 100), (400, 500), vessel_name="ANNA II"),
        *make_straight_track(
            2, range(-700, 701, 100), (400, 530), (-5, 0), ship_type="Tanker"
        ),
        *make_straight_track(
            1, range(4800, 5201, 100), (400, 500), when=5000, vessel_name="ANNA II"
        ),
        *make_straight_track(2, range(4800, 5201, 100), (400, 560), when=5000),
        *make_straight_track(
            3, range(DAY - 300, DAY + 301, 100), (400, 9500), when=DAY, ship_type="Tug"
        ),
        *make_straight_track(
            4,
            range(DAY - 255, DAY + 346, 100),
            (400, 9510),
            (0, 5),
            when=DAY + 45,
            ship_type="Cargo",
        ),
        *make_straight_track(5, range(2700, 3101, 100), (400, -9500), when=3000),
        make_report(6, 3000, 400, -9499, cog=360.0),
        make_report(7, 120, 400, 1515, **moored),
        make_report(8, 121, 400, 600, **moored),
        make_report(9, 0, 400, 515 - 1853, **moored),
    ]
    incidents = [
        (" Collision ", 1800, 2, None),
        ("near miss", -1801, 1, 2),
        ("grounding", 0, 1, 2),
        ("collision", 3000, 6, 1),
    ]
    areas = [
        (CENTRE, 50.0, -DAY, 2 * DAY),
        (CENTRE, 2.0, 0, 5000),
        ((89.9, 0.0), 50.0, -DAY, 2 * DAY),
    ]
    base_settings = {
        "radius_m": 80.0,
        "tolerance_s": 45,
        "max_candidates": 100,
        "window_minutes": 10,
    }
    base_settings |= {"min_points": 4, "min_before": 1, "min_after": 1}
    lenient = {"radius_m": 20.0, "min_points": 1, "min_before": 0, "min_after": 0}
    return {
        "ais_reports": reports,
        "incident_reports": [
            {
                "incident_id": incident_id,
                "incident_kind": kind,
                "occurred_at": timestamp_at(second),
                "mmsi_1": mmsi_1,
                "mmsi_2": mmsi_2,
            }
            for incident_id, (kind, second, mmsi_1, mmsi_2) in enumerate(incidents)
        ],
        "search_areas": [
            {
                "area_id": area_id,
                "center_lat": centre[0],
                "center_lon": centre[1],
                "radius_nm": radius_nm,
            }
            | {"start_ts": timestamp_at(start), "end_ts": timestamp_at(end)}
            for area_id, (centre, radius_nm, start, end) in enumerate(areas)
        ],
        "search_settings": [
            base_settings | overrides | {"setting_id": setting_id}
            for setting_id, overrides in enumerate(
                [{}, {"tolerance_s": 44}, {"max_candidates": 1}, lenient]
            )
        ],
    }


def voyages():
    """Build the input tables for the voyage cases.

    Vessel 1 has a position outlier and gaps of 1800 and 1801 s. Vessels 2 to 4 are stationary, 5 and 6 travel between
    harbours, 0 and 7 jump between two positions ten and nine times respectively, 8 reports several names, and 20 to 22
    occupy a row of adjacent grid cells."""
    north_offsets = [
        (0, 0),
        (60, 300),
        (60, 300),
        (90, 50_000),
        (120, 600),
        (120, 700),
        (1920, 1800),
        (3721, 2000),
    ]
    speeds = {0: 0.1, 300: None, 1200: 0.59, 1300: 0.6, 1400: 0.0, 1999: 0.0}
    port_calls = [(5, 0, 1), (5, 43_200, 2), (5, 86_401, 1), (6, 0, 1), (6, 1200, 2)]
    names_and_types = [
        ("b", "Undefined"),
        ("a@", "Undefined"),
        (" A ", " Tug "),
        ("B", ""),
        ("@", None),
        (None, None),
    ]
    corners = [(-50, -50), (50, -50), (50, 50), (-50, 50)]
    return {
        "ais_reports": [
            *(make_report(1, second, north=north) for second, north in north_offsets),
            *(
                make_report(2, second, 5000, second / 60, sog=sog)
                for second, sog in speeds.items()
            ),
            *(make_report(3, second, 5000, 499, sog=0.0) for second in (0, 1200)),
            *(make_report(4, second, 5000, -100, sog=0.0) for second in (1, 1200)),
            *(
                make_report(mmsi, second, -10_000 * harbour)
                for mmsi, second, harbour in port_calls
            ),
            *(
                make_report(mmsi, 10 * n, 40_000, n % 2 * 6000)
                for mmsi, count in ((0, 11), (7, 10))
                for n in range(count)
            ),
            *(
                make_report(8, 0, 60_000, vessel_name=name, ship_type=ship_type)
                for name, ship_type in names_and_types
            ),
            *(
                make_report(mmsi, second, east, -20_001)
                for mmsi, second, east in ((20, -1, -1), (21, 0, 1), (22, 60, 130))
            ),
        ],
        "sea_zones": [
            {
                "zone_id": zone,
                "zone_kind": "harbour",
                "outline": [offset_position(x - 10_000 * zone, y) for x, y in corners],
            }
            for zone in (1, 2)
        ],
        "track_requests": [
            {
                "request_id": request_id,
                "mmsi": 1,
                "event_ts": timestamp_at(second),
                "window_minutes": minutes,
            }
            for request_id, (second, minutes) in enumerate(
                [(720, None), (60, 0), (3000, -1), (-1, 1)]
            )
        ],
    }


# Job name -> (select expressions with an optional WHERE clause, expected rows).
ENCOUNTER_CASES = {
    "stream_candidate_board": (
        "candidate_id, mmsi_a, points_b, supported, selected WHERE candidate_id < 5",
        [
            (1, 5, 1, False, False),
            (2, 3, 7, True, True),
            (3, 1, 13, True, False),
            (4, 1, 5, False, False),
        ],
    ),
    "stream_encounter_episodes": (
        "mmsi_a, start_ts, n_pairs",
        [(1, 0, 1), (1, 4800, 5), (3, DAY, 1), (5, 3000, 1)],
    ),
    "stream_encounter_alerts": (
        "mmsi_a, ts_b, separation_m WHERE mmsi_a > 1",
        [(3, DAY + 45, 10), (5, 3000, 1)],
    ),
    "stream_silence_alerts": (
        "mmsi, alert_ts WHERE mmsi IN (1, 6, 7)",
        [(1, 2500), (1, 7000), (6, 4800)],
    ),
    "stream_area_traffic": (
        "window_start, n_reports, n_vessels WHERE n_vessels > 2",
        [(-600, 27, 5), (0, 19, 5)],
    ),
    "selected_event": (
        "candidate_id, mmsi_a, points_a, before_a, after_a, before_b, after_b",
        [(2, 3, 7, 3, 3, 3, 4)],
    ),
    "track_endpoints": (
        "candidate_id, label, n_points, first_ts, last_ts WHERE candidate_id < 5",
        [
            (2, "3 - UNKNOWN", 7, DAY - 300, DAY + 300),
            (2, "4 - UNKNOWN", 7, DAY - 255, DAY + 345),
            (3, "1 - ANNA", 6, -600, -100),
            (3, "1 - ANNA II", 7, 0, 600),
            (3, "2 - UNKNOWN", 13, -600, 600),
        ],
    ),
    "multi_area_search": (
        "area_id, n_moving_points, n_encounters, candidate_id",
        [(0, 60, 8, 2), (1, 19, 3, None), (2, 0, 0, None)],
    ),
    "threshold_sweep": (
        "setting_id, n_encounters, n_vessel_pairs, n_supported, mmsi_a",
        [(0, 8, 3, 5, 3), (1, 7, 2, 4, 1), (2, 8, 3, 0, None), (3, 2, 2, 2, 5)],
    ),
    "daily_closest_events": (
        "day(event_date), n_encounters, n_supported, separation_m",
        [(10, 7, 4, 30), (11, 1, 1, 10)],
    ),
    "closest_vessel_pairs": (
        "pair_rank, mmsi_a, separation_m, n_encounters",
        [(1, 3, 10, 1), (2, 1, 30, 4)],
    ),
    "encounter_episodes": (
        "mmsi_a, start_ts, end_ts, n_pairs, closest_ts, min_separation_m WHERE mmsi_a < 5",
        [(1, 0, 0, 1, 0, 30), (1, 4800, 5200, 5, 4800, 60), (3, DAY, DAY, 1, DAY, 10)],
    ),
    "open_water_encounters": (
        "episode_rank, start_ts, name_a, name_b",
        [(1, 0, "ANNA II", "UNKNOWN")],
    ),
    "collision_course_warnings": (
        "minute_ts, round(tcpa_seconds), round(dcpa_m) WHERE mmsi_a = 1",
        [(-180, 180, 30), (-60, 60, 30)],
    ),
    "nearest_vessel": (
        "mmsi, ts, nearest_mmsi, separation_m WHERE n_near_vessels > 0 AND mmsi > 2",
        [(3, DAY, 4, 10), (4, DAY + 45, 3, 10), (5, 3000, 6, 1), (6, 3000, 5, 1)],
    ),
    "encounter_geometry": (
        "start_ts, course_diff_deg, situation, relative_speed_kn",
        [
            (0, 180, "head_on", 19.438),
            (4800, 0, "same_way", 0),
            (DAY, 90, "crossing", 13.745),
        ]
        + [(3000, None, "unknown", None)],
    ),
    "encounter_reactions": (
        "mmsi, n_before, n_after, turn_deg WHERE mmsi IN (1, 5, 6)",
        [(1, 6, 6, 0), (1, 0, 4, None), (5, 3, 1, 0), (6, 0, 0, None)],
    ),
    "encounter_witnesses": (
        "start_ts, witness_rank, witness_mmsi, witness_ts, distance_m",
        [(0, 1, 7, 120, 1000)],
    ),
    "silence_after_encounter": (
        "silent_mmsi, gap_start, gap_end",
        [(5, 3100, None), (6, 3000, None)],
    ),
    "incident_corroboration": (
        "incident_id, matched, start_ts, time_error_seconds",
        [(0, True, 0, 1800), (1, False, None, None), (3, False, None, None)],
    ),
    "vessel_exposure": (
        "mmsi, round(distance_nm * 1.852), hours_moving, n_episodes, n_partners WHERE mmsi IN (1, 6, 7)",
        [(1, 9, 0.5, 2, 1), (6, 0, 0, 1, 1)],
    ),
    "ship_type_matrix": (
        "*",
        [
            ("cargo", "tanker", 2, 1, 2, 45),
            ("cargo", "tug", 1, 1, 2, 10),
            ("unknown", "unknown", 1, 1, 2, 1),
        ],
    ),
    "encounter_hotspots": (
        "* WHERE cell_x = 0 AND cell_y < 1",
        [(0, 0, 8, 2, 3, 1, 33.333), (0, -10, 3, 2, 2, 1, 50)],
    ),
}
VOYAGE_CASES = {
    "stream_moving_points": (
        "ts, dt_prev WHERE mmsi = 1",
        [(0, None), (60, 60), (1920, 1800), (3721, 1801)],
    ),
    "stream_latest_positions": (
        "mmsi, ts, vessel_name WHERE mmsi IN (1, 8)",
        [(1, 3721, None), (8, 0, " A ")],
    ),
    "track_fixes": (
        f"ts, {NORTH_OFFSET_SQL} WHERE mmsi = 1",
        [(0, 0), (60, 300), (120, 600), (1920, 1800), (3721, 2000)],
    ),
    "track_segments": (
        "* WHERE mmsi = 1",
        [(1, 0, 1920, 1, 4, 1.8, 1.8), (1, 3721, 3721, 2, 1, 0, 0)],
    ),
    "reporting_gaps": (
        "gap_start, gap_end, gap_seconds, distance_km WHERE mmsi = 1",
        [(1920, 3721, 1801, 0.2), (3721, None, 22 * DAY - 3721, None)],
    ),
    "resampled_tracks": (
        f"minute_ts, {NORTH_OFFSET_SQL}, interpolated WHERE mmsi = 1",
        [
            (0, 0, False),
            (60, 300, False),
            *((120 + 60 * n, 600 + 40 * n, 0 < n < 30) for n in range(31)),
        ],
    ),
    "requested_trajectories": (
        "request_id, ts, offset_seconds",
        [(0, 120, -600), (1, 60, 0), (3, 0, 1)],
    ),
    "position_at_time": (
        f"request_id, basis, {NORTH_OFFSET_SQL}, age_seconds",
        [
            (0, "interpolated", 1000, 600),
            (1, "reported", 300, 0),
            (2, "last_known", 1800, 1080),
        ]
        + [(3, "none", None, None)],
    ),
    "vessel_noise_profile": (
        "* WHERE mmsi IN (1, 3)",
        [(1, 8, 1, 1, 2, 0, 0, 0, 4, 0), (3, 2, 0, 0, 0, 0, 0, 2, 0, 0)],
    ),
    "vessel_stops": (
        "stop_start, stop_end, n_fixes, drift_m WHERE mmsi = 2",
        [(0, 1200, 2, 20)],
    ),
    "open_water_rendezvous": (
        "mmsi_a, mmsi_b, overlap_seconds, distance_m",
        [(2, 3, 1200, 499)],
    ),
    "harbour_flows": ("*", [(1, 2, 2, 2, 370)]),
    "shared_mmsi_days": ("mmsi, n_points, n_flips, max_flip_km", [(0, 11, 10, 6)]),
    "vessel_directory": (
        "vessel_name, n_names, vessel_type, n_reports WHERE mmsi = 8",
        [("A", 2, "tug", 6)],
    ),
    "space_time_cells": (
        f"{MINUTE_OFFSET_SQL}, bucket_x, bucket_y WHERE mmsi > 19",
        [(-1, -1, -160), (0, 0, -160), (1, 1, -160)],
    ),
    "neighbourhood_traffic": (
        "bucket_x, near_vessels WHERE bucket_y = -160",
        [(-1, 2), (0, 3), (1, 2)],
    ),
}


def plain(value):
    return (
        seconds_since_midnight(value)
        if isinstance(value, datetime)
        else round(value, 3) if isinstance(value, float) else value
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since small jobs spend most of their time in single-threaded planning."""
    folders = [
        write_tables(tmp_path_factory.mktemp("fleet"), **build_tables())
        for build_tables in (meetings, voyages)
    ]
    tests = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )

    def run_job(name):
        columns, _, condition = (ENCOUNTER_CASES | VOYAGE_CASES)[name][0].partition(
            " WHERE "
        )
        result_df = discover_jobs()[name](spark, folders[name in VOYAGE_CASES]).where(
            condition or "true"
        )
        return [
            tuple(map(plain, row.values()))
            for row in collect_rows(result_df.selectExpr(*columns.split(", ")))
        ]

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_job, name)
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.mark.parametrize("name", [*ENCOUNTER_CASES, *VOYAGE_CASES])
def test_job_matches_hand_calculated_results(results, name):
    assert Counter(results[name].result()) == Counter(
        (ENCOUNTER_CASES | VOYAGE_CASES)[name][1]
    )


def test_returns_and_exports_trajectories_for_all_supported_candidates(spark, tmp_path):
    folder = write_tables(tmp_path, **meetings())
    rows = collect_rows(
        discover_jobs()["candidate_trajectories"](spark, folder, output_dir=folder)
    )
    expected_counts = {2: 7, 3: 13, 5: 5, 6: 5, 7: 5}
    actual_counts = Counter((row["candidate_id"], row["side"]) for row in rows)
    assert actual_counts == {
        (candidate, side): count
        for candidate, count in expected_counts.items()
        for side in "ab"
    }
    assert sorted(row["offset_seconds"] for row in rows if row["mmsi"] == 4) == list(
        range(-255, 346, 100)
    )

    files = (tmp_path / exports.CANDIDATE_TRAJECTORIES).glob("*.csv")
    csv_rows = [
        record
        for path in files
        for record in csv.DictReader(path.read_text().splitlines())
    ]
    columns = ("candidate_id", "side", "mmsi", "offset_seconds")
    exported, returned = (
        sorted([str(row[name]) for name in columns] for row in records)
        for records in (csv_rows, rows)
    )
    assert exported == returned
