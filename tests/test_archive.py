"""Test reading, auditing and ingesting CSV archives, including through the CLI. All data is synthetic."""

import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from searoom import cli
from searoom.config import Period, utc_midnight
from searoom.plans.catalogue import discover_jobs
from searoom.sources import csv_archive
from searoom.sources.csv_archive import load_period
from searoom.sources.csv_audit import build_quality_report
from searoom.sources.packed_archive import PackedArchive
from searoom.sources.tables import SCHEMAS
from searoom.streaming.csv_ingest import ArchiveIngest
from tests.building import (
    timestamp_at,
    create_df,
    make_report,
    collect_rows,
    make_straight_track,
    seconds_since_midnight,
    write_tables,
)
from tests.comparing import assert_same_rows, run_reference_sql
from tests.stopping import raise_after_call

HEADER = "# Timestamp,MMSI,Latitude,Longitude,SOG,Name"


def write_file(folder, name, *lines, ending="\n"):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())


def line_of(row):
    return f"{row['ts']:%d/%m/%Y %H:%M:%S},{row['mmsi']},{row['latitude']},{row['longitude']},{row['sog']},BOAT"


def load_rows_by_mmsi(spark, folder, *columns):
    return {
        row["mmsi"]: tuple(map(row.get, columns))
        for row in collect_rows(load_period(spark, str(folder), Period()))
    }


@pytest.mark.parametrize("files_per_scan", [2, 100])
def test_reads_files_recursively_with_per_file_headers(
    spark, tmp_path, monkeypatch, files_per_scan
):
    monkeypatch.setattr(csv_archive, "FILES_PER_SCAN", files_per_scan)
    write_file(
        tmp_path,
        "top.csv",
        "\ufeff" + HEADER,
        "10/12/2021 00:00:01,1,55,14,3.5,ONE",
        ending="\r\n",
    )
    write_file(
        tmp_path,
        "ø b/100% [x]+{y}#.csv",
        'Name,Extra,"MMSI",Timestamp',
        "TWO,?,2,2021-12-10 00:00:02",
    )
    write_file(
        tmp_path,
        "k=v/deep/both.csv",
        "# Timestamp,Timestamp,MMSI,name",
        ",2021-12-10T00:00:03Z,3,no",
    )
    write_file(tmp_path, "only header.csv", HEADER)
    write_file(tmp_path, "void.csv")
    write_file(
        tmp_path, "upload.csv.tmp", HEADER, "10/12/2021 00:00:04,4,55,14,3.5,FOUR"
    )
    assert load_rows_by_mmsi(spark, tmp_path, "ts", "sog", "vessel_name") == {
        1: (timestamp_at(1), 3.5, "ONE"),
        2: (timestamp_at(2), None, "TWO"),
        3: (timestamp_at(3), None, None),
    }


def test_reads_paths_with_underscore_or_dot_prefix(spark, tmp_path):
    paths = ["a.csv", "_resend.csv", "_relay/b.csv", ".c.csv", ".d e/_100% [f].csv"]
    tracks = [
        make_straight_track(
            1 + file_id // 3,
            range(file_id % 3 * 9 - 90, 91, 30),
            (0, file_id // 3 * 20),
        )
        for file_id in range(len(paths))
    ]
    files = [
        {
            "file_id": file_id,
            "file_path": path,
            "header_line": HEADER,
            "delivered_at": timestamp_at(file_id * 200_000),
        }
        for file_id, path in enumerate(paths)
    ]
    rows = ((file_id, row) for file_id, track in enumerate(tracks) for row in track)
    lines = [
        {"line_id": line_id, "file_id": file_id, "line_text": line_of(row)}
        for line_id, (file_id, row) in enumerate(rows)
    ]
    folder = write_tables(tmp_path, ais_files=files, ais_lines=lines)
    line_counts = dict(zip(paths, map(len, tracks)))

    def run_job(name, *columns):
        return discover_jobs()[name](spark, folder).select(*columns).collect()

    assert len(run_job("load_month", "ts")) == len(lines)
    assert dict(run_job("csv_quality_report", "file_path", "n_lines")) == line_counts
    assert dict(run_job("archive_ingest", "file_path", "n_lines")) == line_counts
    assert (
        Counter(path for (path,) in run_job("stream_csv_ingest", "file_path"))
        == line_counts
    )
    assert sum(
        *run_job(
            "closest_encounter_search", "trajectory_points_a", "trajectory_points_b"
        )
    ) == len(lines)


def test_streaming_ingest_discovers_new_files(spark, tmp_path):
    ingest = ArchiveIngest(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    table_query, clock_query = ingest.start(processingTime="1 second")
    try:
        write_file(tmp_path, "upload", HEADER, line_of(make_report(1, 0)))
        (tmp_path / "upload").rename(tmp_path / "in/_late.csv")
        deadline = time.monotonic() + 60
        while not ingest.output.names("journal") and time.monotonic() < deadline:
            time.sleep(0.2)
        table_query.processAllAvailable()
    finally:
        table_query.stop()
        clock_query.stop()
    assert [row.file_path for row in ingest.read().collect()] == ["_late.csv"]


def test_reader_tolerates_malformed_lines(spark, tmp_path):
    suffixes = [
        '1,55,14,1,"A, ""B"""',
        '2,"55,5",14,1,""',
        "3,55",
        "4,55,14,1, C\\ ,surplus",
        '5,55,14,1,"D",x,y',
    ]
    lines = (f"10/12/2021 00:00:00,{suffix}" for suffix in suffixes)
    write_file(
        tmp_path,
        "day.csv",
        HEADER,
        *lines,
        "",
        "  ",
        HEADER,
        ",,,",
        "30/11/2021 23:59:59,6,55,14,1,OLD",
    )
    expected = {
        1: (55, 'A, "B"'),
        2: (None, None),
        3: (55, None),
        4: (55, " C\\ "),
        5: (55, "D"),
    }
    assert load_rows_by_mmsi(spark, tmp_path, "latitude", "vessel_name") == expected


def test_audit_distinguishes_missing_from_unparseable_values(spark, tmp_path):
    write_file(tmp_path, "a.csv", "MMSI,SOG", "1,fast", "2,", " ", "MMSI,SOG", "3,NaN")
    write_file(tmp_path, "b.csv", "Timestamp")
    audit = {
        (row.file_path, row.field_name): row[2:]
        for row in build_quality_report(spark, str(tmp_path)).collect()
    }
    assert len(audit) == 20
    assert audit["a.csv", "sog"] == (True, 4, 1, 2)
    assert audit["a.csv", "ts"] == (False, 4, 4, 0)
    assert audit["b.csv", "ts"] == (True, 0, 0, 0)


def test_audit_matches_header_names_exactly(spark, tmp_path):
    write_file(
        tmp_path, "a.csv", "Received Timestamp,MMSI,SOG unit,Ship Name,True Heading"
    )
    assert [
        row.field_name
        for row in build_quality_report(spark, str(tmp_path))
        .where("in_header")
        .collect()
    ] == ["mmsi"]


def test_large_file_is_split_into_parts_and_read_as_one_file(spark, tmp_path):
    lines = [line_of(make_report(mmsi, mmsi)) for mmsi in range(50)]
    files_df = create_df(
        spark,
        [
            (1, "x/long.csv", HEADER, timestamp_at(0)),
            (2, "late.csv", HEADER, timestamp_at(9)),
        ],
        SCHEMAS["ais_files"],
    )
    lines_df = create_df(
        spark,
        [(n * n, 1, text) for n, text in enumerate(lines)][::-1],
        SCHEMAS["ais_lines"],
    )
    PackedArchive(files_df, lines_df, lines_per_part=20).deliver(
        str(tmp_path), before=timestamp_at(9)
    )

    parts = [
        path.read_text().splitlines()
        for path in sorted((tmp_path / "x/long.csv").glob("*.csv"))
    ]
    assert len(parts) == 3 and all(part[0] == HEADER for part in parts)
    assert [line for part in parts for line in part[1:]] == lines
    audit = build_quality_report(spark, str(tmp_path)).collect()
    assert {(row.file_path, row.n_lines) for row in audit} == {("x/long.csv", 50)}


def test_packed_archive_rejects_path_traversal(spark):
    files_df = create_df(
        spark,
        [(1, "../out.csv", HEADER, utc_midnight(2021, 12, 1))],
        SCHEMAS["ais_files"],
    )
    with pytest.raises(ValueError, match="leads out"):
        PackedArchive(files_df, create_df(spark, [], SCHEMAS["ais_lines"]))


def test_ingest_is_exactly_once_after_crash_between_table_writes(spark, tmp_path):
    archive = tmp_path / "in box"
    output = tmp_path / "out"
    bad_lines = {
        "bad_time": "soon,1,55,14",
        "bad_mmsi": "2021-12-10,x,55,14",
        "bad_position": "2021-12-10,1,NaN,14",
    }
    write_file(
        archive,
        "first day.csv",
        HEADER,
        *map(line_of, make_straight_track(1, [-1, 0, 0])),
        "",
        *bad_lines.values(),
    )
    ingest = ArchiveIngest(spark, str(archive), str(output))
    with raise_after_call(ArchiveIngest, "append"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        ingest.catch_up()
    write_file(archive, "relay/second.csv", HEADER, line_of(make_report(2, 5)))
    ingest.catch_up()
    cli.main(["ingest", str(archive), str(output)])

    assert sorted(
        (row["file_path"], seconds_since_midnight(row["ts"]))
        for row in collect_rows(ingest.read())
    ) == [
        ("first day.csv", -1),
        ("first day.csv", 0),
        ("first day.csv", 0),
        ("relay/second.csv", 5),
    ]
    quarantined = [
        (row.outcome, row.line_text) for row in ingest.read_quarantine().collect()
    ]
    assert sorted(quarantined) == sorted(bad_lines.items())
    assert sorted(path.name for path in output.glob("table/day=*")) == [
        "day=2021-12-09",
        "day=2021-12-10",
    ]


def test_cli_search_accepts_custom_location_and_thresholds(spark, tmp_path, capsys):
    times, origin = range(-90, 91, 30), (-30, 10)
    reports = make_straight_track(1, times, origin=origin) + make_straight_track(
        2, times, (0, 150), (-5, 0), origin=origin
    )
    write_file(tmp_path, "in/day.csv", HEADER, *map(line_of, reports))
    options = "--latitude -30 --longitude 10 --radius-m 200 --start 2021-12-09 --stationary-statuses moored".split()
    cli.main(["search", str(tmp_path / "in"), str(tmp_path / "out"), *options])
    assert (
        "BOAT (1) and BOAT (2) reported positions 150.00 m and 0 s apart"
        in capsys.readouterr().out
    )


def test_cli_lists_and_runs_jobs(spark, small_tables, tmp_path, capsys):
    cli.main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )
    cli.main(["run", "vessel_directory", small_tables, str(tmp_path)])
    assert_same_rows(
        pq.read_table(tmp_path / "result"),
        run_reference_sql(small_tables, "vessel_directory"),
    )
    with pytest.raises(SystemExit, match="--overwrite"):
        cli.main(["run", "vessel_directory", small_tables, str(tmp_path)])


def test_cli_rejects_invalid_parameters(capsys):
    with pytest.raises(SystemExit):
        cli.main(["search", "in", "out", "--radius-nm", "0"])
    assert "positive radius" in capsys.readouterr().err


def test_cli_reports_missing_archive_path(spark, tmp_path):
    with pytest.raises(SystemExit, match="there is no folder .*nowhere"):
        cli.main(["search", str(tmp_path / "nowhere"), str(tmp_path / "out")])
