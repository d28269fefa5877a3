"""Tests that streaming jobs match their batch definitions regardless of micro-batch boundaries and restarts."""

import math
import random
from datetime import timedelta
from itertools import pairwise
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from searoom import cli
from searoom.config import utc_midnight
from searoom.session import with_settings
from searoom.sources.folders import Folder
from searoom.sources.parquet import parquet_writer, read_parquet
from searoom.streaming.feed import FEED_SCHEMA, Feed
from searoom.streaming.monitors import (
    AreaTraffic,
    DistinctReports,
    LatestPositions,
    SilenceAlerts,
)
from searoom.streaming.search import (
    CandidateLeaderboard,
    EncounterAlerts,
    EncounterEpisodes,
    MovingPoints,
    MicroBatch,
)
from searoom.workspace import is_reported, materialize
from tests import brute
from tests.building import (
    with_read_counter,
    create_df,
    make_report,
    collect_rows,
    make_straight_track,
    seconds_since_midnight,
    write_tables,
)
from tests.comparing import assert_same_rows, run_reference_sql, executed_plan
from tests.stopping import raise_after_call

# Arrival-time cutoff of each batch, chosen so that the watermark, which lags by an hour, falls mid-encounter.
BATCH_CUTOFFS = [3700, 4500, math.inf]


@pytest.fixture(scope="module")
def recording():
    """Return out-of-order reports for two parallel tracks, mixed with duplicates, position jumps, late data and clock skew."""
    rng = random.Random(10)
    times = [*range(-600, 500, 30), *range(1000, 1500, 30), *range(2500, 2600, 30)]
    reports = (
        make_straight_track(1, times)
        + make_straight_track(2, [time + 7 for time in times], (0, 20))
        + make_straight_track(3, range(0, 5000, 50), (0, 9000))
    )
    reports += [row | {"sog": 1.0} for row in rng.sample(reports, 30)]
    reports += [
        make_report(1, 95, north=30_000),
        make_report(4, -90_000),
        make_report(4, 800, north=50),
        make_report(None, 0),
    ]
    delays = [0, 1, 1, 1, 40, 900, 3600, 3601, -5]
    reports = [
        row | {"received_at": row["ts"] + timedelta(seconds=rng.choice(delays))}
        for row in reports
    ]
    silence_boundary_reports = [
        make_report(5, second, north=-9000) for second in (-1000, 800, 2601)
    ]
    return [
        *reports,
        *silence_boundary_reports,
        make_report(6, 0, ts=utc_midnight(2021, 12, 30)),
    ]


@pytest.fixture(scope="module")
def recorded_tables(spark, recording, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("recording"), ais_reports=recording)


def deliver_batches(spark, feed, recording):
    """Deliver the recording in batches, yielding each batch index. A heartbeat with the last batch ends the feed."""
    for batch_index, (start_s, end_s) in enumerate(
        pairwise([-math.inf, *BATCH_CUTOFFS])
    ):
        feed.deliver(
            create_df(
                spark,
                [
                    row
                    for row in recording
                    if start_s < seconds_since_midnight(row["received_at"]) <= end_s
                ],
            )
        )
        if end_s == math.inf:
            feed.heartbeat(utc_midnight(2023, 1, 1))
        yield batch_index


def remove_last_commit(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash just before the last batch is committed."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.mark.parametrize(
    "kind, name, stop",
    [
        (MovingPoints, "stream_moving_points", (MicroBatch, "hand_on")),
        (EncounterAlerts, "stream_encounter_alerts", (EncounterAlerts, "process")),
        (EncounterEpisodes, "stream_encounter_episodes", (Folder, "touch")),
        (
            CandidateLeaderboard,
            "stream_candidate_board",
            (CandidateLeaderboard, "process"),
        ),
    ],
    ids=["points", "alerts", "episodes", "board"],
)
def test_streaming_search_recovers_from_mid_batch_failure(
    spark, tmp_path, recording, recorded_tables, kind, name, stop
):
    feed = Feed(spark, str(tmp_path / "feed"))
    job = kind(feed.read(), str(tmp_path / "job"))
    for batch_index in deliver_batches(spark, feed, recording):
        if batch_index == 1:
            with (
                raise_after_call(*stop),
                pytest.raises(StreamingQueryException, match="Stop"),
            ):
                job.catch_up()
        job.catch_up()
    expected = run_reference_sql(recorded_tables, name)
    assert expected.num_rows > 1
    assert_same_rows(job.read(), expected)


@pytest.mark.parametrize(
    "kind, name",
    [
        (AreaTraffic, "stream_area_traffic"),
        (SilenceAlerts, "stream_silence_alerts"),
        (LatestPositions, "stream_latest_positions"),
    ],
)
def test_monitors_write_incrementally_and_are_idempotent_on_batch_replay(
    spark, tmp_path, recording, recorded_tables, kind, name
):
    feed = Feed(spark, str(tmp_path / "feed"))
    job = kind(feed.read(), str(tmp_path / "job"))
    for _ in deliver_batches(spark, feed, recording):
        job.catch_up()
        assert not job.read().isEmpty()
        remove_last_commit(tmp_path / "job")
    assert_same_rows(job.read(), run_reference_sql(recorded_tables, name))


def test_deduplication_emits_on_time_positions_once_and_evicts_state(
    spark, tmp_path, recording
):
    feed = Feed(spark, str(tmp_path / "feed"))
    job = DistinctReports(feed.read(), str(tmp_path / "job"))
    for _ in deliver_batches(spark, feed, recording):
        cli.main(["watch", "reports", str(tmp_path / "feed"), str(tmp_path / "job")])
        remove_last_commit(tmp_path / "job")
    dedup_query, off_time_query = job.start(availableNow=True)
    dedup_query.awaitTermination()
    off_time_query.awaitTermination()

    valid_reports = [row for row in recording if row["mmsi"] is not None]
    on_time_reports = [
        row
        for row in valid_reports
        if 0 <= (row["received_at"] - row["ts"]).total_seconds() <= 3600
    ]
    emitted_rows = collect_rows(job.read())
    assert sorted(map(brute.point_key, emitted_rows)) == sorted(
        set(map(brute.point_key, on_time_reports))
    )
    assert all(
        any(row.items() <= report.items() for report in on_time_reports)
        for row in emitted_rows
    )
    assert job.read_off_time().count() == len(valid_reports) - len(on_time_reports)
    assert dedup_query.lastProgress["stateOperators"][0]["numRowsTotal"] == 0


def test_episode_is_emitted_after_watermark_passes(spark, tmp_path):
    feed = Feed(spark, str(tmp_path / "feed"))
    job = EncounterEpisodes(feed.read(), str(tmp_path / "job"))
    feed.deliver(
        create_df(
            spark,
            [
                *make_straight_track(1, range(0, 91, 30)),
                *make_straight_track(2, range(0, 91, 30), (0, 20)),
                make_report(3, 36_000),
            ],
        )
    )
    job.catch_up()
    assert [
        (row["mmsi_a"], seconds_since_midnight(row["end_ts"]))
        for row in collect_rows(job.read())
    ] == [(1, 90)]


def test_streaming_search_buffers_only_last_hour_of_batch(spark, tmp_path):
    feed = Feed(spark, str(tmp_path / "feed"))
    job = EncounterEpisodes(feed.read(), str(tmp_path / "job"))
    feed.deliver(
        create_df(
            spark, make_straight_track(1, range(0, 36_001, 600), velocity=(1.0, 0.0))
        )
    )
    (query,) = job.start(availableNow=True)
    query.awaitTermination()
    assert not any(progress["stateOperators"] for progress in query.recentProgress)
    (buffer_path,) = tmp_path.glob("job/carry/*/waiting")
    buffered_seconds = sorted(
        seconds_since_midnight(row["ts"])
        for row in collect_rows(spark.read.parquet(str(buffer_path)))
    )
    assert buffered_seconds == list(range(32_400, 36_001, 600))


def test_micro_batch_is_not_rescanned_for_max_timestamp(spark, tmp_path):
    def read_parquet_with_counter(session, path, schema):
        df, read_counters[path.rpartition("/")[2]] = with_read_counter(
            read_parquet(session, path, schema)
        )
        return df

    feed = Feed(spark, str(tmp_path / "feed"))
    read_counters = {}
    feed.deliver(
        create_df(
            spark, make_straight_track(1, range(0, 30_000, 600), velocity=(1.0, 0.0))
        )
    )
    with (
        mock.patch("searoom.streaming.search.read_parquet", read_parquet_with_counter),
        mock.patch(
            "searoom.streaming.search.is_reported",
            lambda observation: observation.get and is_reported(observation),
        ),
    ):
        MovingPoints(feed.read(), str(tmp_path / "job")).catch_up()
    assert read_counters["slice"].value <= 4 * 50


def test_last_hour_filter_uses_parquet_statistics_and_points_are_materialized_once(
    spark, tmp_path
):
    feed = Feed(spark, str(tmp_path / "feed"))
    feed.deliver(
        create_df(
            spark, make_straight_track(1, range(0, 30_000, 600), velocity=(1.0, 0.0))
        )
    )
    with (
        with_settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}),
        mock.patch.object(CandidateLeaderboard, "process") as mock_process,
        mock.patch.object(MicroBatch, "hand_on") as mock_hand_on,
    ):
        CandidateLeaderboard(feed.read(), str(tmp_path / "job")).catch_up()

    (points_df, _), (state_name, buffered_df) = (
        mock_process.call_args.args,
        mock_hand_on.call_args.args,
    )
    assert materialize(points_df) is points_df
    with with_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert state_name == "waiting" and "GreaterThanOrEqual(ts," in executed_plan(
            buffered_df
        )
    footers = [pq.read_metadata(path) for path in tmp_path.glob("job/slice/*.parquet")]
    assert footers and all(
        footer.row_group(0).column(footer.schema.names.index("ts")).is_stats_set
        for footer in footers
    )


@pytest.mark.parametrize("reported", [True, False], ids=["noted", "metrics lost"])
def test_micro_batches_handle_invalid_reports_and_end_on_whole_seconds(
    spark, tmp_path, reported
):
    feed = Feed(spark, str(tmp_path / "feed"))
    job = MovingPoints(feed.read(), str(tmp_path / "job"))
    invalid_reports = [
        make_report(None, 0),
        make_report(1, 0, ts=None),
        make_report(1, 0, latitude=None),
    ]
    boundary_reports = [
        make_report(1, 99.5),
        make_report(1, 99.5),
        make_report(2, 100, nav_status=None),
        make_report(3, 3700.5),
    ]
    with mock.patch("searoom.streaming.search.is_reported", return_value=reported):
        for reports, expected_mmsis in ((invalid_reports, []), (boundary_reports, [1])):
            feed.deliver(create_df(spark, reports))
            job.catch_up()
            assert [row["mmsi"] for row in collect_rows(job.read())] == expected_mmsis
        feed.heartbeat(utc_midnight(2023, 1, 1))
        job.catch_up()
    assert sorted(row["mmsi"] for row in collect_rows(job.read())) == [1, 2, 3]


def test_backlog_is_processed_in_bounded_batches_with_rocksdb_state_store(
    spark, tmp_path, recording, recorded_tables
):
    feed = Feed(spark, str(tmp_path / "feed"))
    with mock.patch("searoom.streaming.feed.FILE_ROWS", 100):
        list(deliver_batches(spark, feed, recording))
    job = AreaTraffic(feed.read(batch_bytes=1), str(tmp_path / "job"))
    (query,) = job.start(availableNow=True)
    query.awaitTermination()
    assert max(progress["numInputRows"] for progress in query.recentProgress) <= 100
    assert "rocksdbGetCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert_same_rows(
        job.read(), run_reference_sql(recorded_tables, "stream_area_traffic")
    )


def test_replay_delivers_each_report_once_in_arrival_order(spark, tmp_path, recording):
    snapshots = []
    for _ in Feed(spark, str(tmp_path)).replay(
        create_df(spark, recording), utc_midnight(2023, 1, 1), deliveries=5
    ):
        delivered = (
            spark.read.schema(FEED_SCHEMA)
            .parquet(f"{tmp_path}/deliveries/*")
            .where("is_heartbeat IS NULL")
        )
        snapshots.append(sorted(row["received_at"] for row in collect_rows(delivered)))
    arrival_times = sorted(row["received_at"] for row in recording)
    assert len(snapshots) == 5 and snapshots[-1] == arrival_times
    assert all(delivered == arrival_times[: len(delivered)] for delivered in snapshots)


def test_replay_sorts_large_recording_in_bounded_partitions(spark, tmp_path):
    recording = create_df(spark, make_straight_track(1, range(2000)))
    with (
        mock.patch("searoom.streaming.feed.SORT_TASK_ROWS", 100),
        mock.patch(
            "searoom.streaming.feed.parquet_writer", wraps=parquet_writer
        ) as mock_writer,
    ):
        list(Feed(spark, str(tmp_path)).replay(recording, utc_midnight(2023, 1, 1)))
    partition_sizes = [
        size
        for _, size in mock_writer.call_args_list[0]
        .args[0]
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 150
