"""Tests that stores handle out-of-order batches, replayed batches and crash recovery."""

from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date
from functools import partial
from threading import Event
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from searoom.operators.ranking import first_per_group
from searoom.session import with_settings
from searoom.sources.folders import Folder
from searoom.sources.parquet import parquet_writer, read_parquet
from searoom.sources.tables import SCHEMAS
from searoom.stores import segments
from searoom.stores.encounters import EncounterStore
from searoom.stores.positions import PositionStore
from searoom.stores.table import PartitionedTable, partition_by_day
from searoom.stores.vessel_history import VesselHistory
from tests.building import (
    NAN,
    timestamp_at,
    with_read_counter,
    create_df,
    make_report,
    collect_rows,
    seconds_since_midnight,
    write_tables,
)
from tests.comparing import assert_same_rows, run_reference_sql
from tests.stopping import Stop, raise_after_call


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_replace_interrupted_after_staging_is_published_on_next_access(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), "mmsi BIGINT, ts TIMESTAMP", partition_by_day()
    )
    table.append(
        create_df(
            spark, [make_report(1, -1), make_report(2, 0), make_report(3, 86_400)]
        )
    )
    with raise_after_call(
        Folder, "touch", lambda name: name.endswith("_complete")
    ), pytest.raises(Stop):
        table.replace(
            create_df(spark, [make_report(4, 0)]),
            covering=[date(2021, 12, 10), date(2021, 12, 11)],
        )
    assert sorted(row.mmsi for row in table.read().collect()) == [1, 4]


def test_replace_interrupted_between_new_partitions_completes_on_next_access(
    spark, tmp_path
):
    table = PartitionedTable(
        spark, str(tmp_path), "mmsi BIGINT, ts TIMESTAMP", partition_by_day()
    )
    table.append(create_df(spark, [make_report(1, -1), make_report(2, 0)]))
    with raise_after_call(Folder, "move_in"), pytest.raises(Stop):
        table.replace(
            create_df(
                spark,
                [
                    make_report(3, 0),
                    make_report(4, 86_400),
                    make_report(5, 2 * 86_400),
                    make_report(6, 2 * 86_400),
                ],
            )
        )
    assert [table.row_count(date(2021, 12, day)) for day in range(9, 14)] == [
        1,
        1,
        1,
        2,
        0,
    ]
    assert sorted(row.mmsi for row in table.read().collect()) == [1, 3, 4, 5, 6]


def test_replace_handles_duplicates_empty_input_and_null_partition(spark, tmp_path):
    def replace_and_read_mmsis(*reports):
        table.replace(create_df(spark, reports))
        return sorted(row.mmsi for row in table.read().collect())

    table = PartitionedTable(
        spark, str(tmp_path), "mmsi BIGINT, ts TIMESTAMP", partition_by_day()
    )
    with with_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert replace_and_read_mmsis() == []
        assert replace_and_read_mmsis(
            make_report(1, 0), make_report(1, 0), make_report(2, 0, ts=None)
        ) == [1, 1, 2]
        assert replace_and_read_mmsis(make_report(3, 0, ts=None)) == [1, 1, 3]
        assert replace_and_read_mmsis() == [1, 1, 3]


def test_position_merge_is_order_independent_and_skips_unaffected_partitions(
    spark, tmp_path
):
    first_df = create_df(
        spark,
        [
            make_report(1, -5),
            make_report(1, 5, sog=None, delay=10),
            make_report(1, 5, sog=9.0, cog=1.0, delay=20),
        ],
    )
    second_df = create_df(
        spark, [make_report(1, 5, sog=3.0, cog=None, delay=9000), make_report(2, 6)]
    )
    in_order_store = PositionStore(spark, str(tmp_path / "a"))
    out_of_order_store = PositionStore(spark, str(tmp_path / "b"))
    in_order_store.merge(first_df)
    previous_day_mtimes = get_parquet_mtimes(tmp_path / "a/day=2021-12-09")
    in_order_store.merge(second_df)
    for batch_df in (second_df, first_df, second_df):
        out_of_order_store.merge(batch_df)

    assert (
        previous_day_mtimes
        and get_parquet_mtimes(tmp_path / "a/day=2021-12-09") == previous_day_mtimes
    )
    assert_same_rows(out_of_order_store.read(), in_order_store.read())
    (merged_row,) = (
        row
        for row in collect_rows(in_order_store.read())
        if row["ts"] == timestamp_at(5)
    )
    assert (merged_row["sog"], merged_row["cog"]) == (3.0, None)
    assert (merged_row["first_received_at"], merged_row["last_received_at"]) == (
        timestamp_at(15),
        timestamp_at(9005),
    )


def test_merge_shuffles_once_and_writes_few_files_per_partition(
    spark, tmp_path, capsys
):
    def explain_and_create_writer(df):
        df.explain()
        return parquet_writer(df)

    store = PositionStore(spark, str(tmp_path))
    reports = [
        make_report(mmsi, hour * 3600) for mmsi in range(5) for hour in range(10 * 24)
    ]
    with mock.patch("searoom.stores.table.parquet_writer", explain_and_create_writer):
        store.merge(create_df(spark, reports * 2))
    assert capsys.readouterr().out.count("Exchange") == 1
    assert store.read().count() == len(reports)
    assert len(store.read().inputFiles()) < 10 + spark.sparkContext.defaultParallelism


def test_merge_scans_batch_only_for_count_and_shuffle(spark, tmp_path):
    batch_df, read_counter = with_read_counter(
        create_df(
            spark,
            [make_report(mmsi, hour * 3600) for mmsi in range(5) for hour in range(60)],
        )
    )
    PositionStore(spark, str(tmp_path)).merge(batch_df)
    assert read_counter.value == 2 * 300


def test_merge_reads_only_existing_partitions_once_to_merge_and_once_to_replace(
    spark, tmp_path
):
    def read_parquet_with_counter(*args):
        df, read_counter = with_read_counter(read_parquet(*args))
        read_counters.append(read_counter)
        return df

    store = PositionStore(spark, str(tmp_path))
    read_counters = []
    with mock.patch("searoom.stores.table.read_parquet", read_parquet_with_counter):
        store.merge(create_df(spark, [make_report(1, second) for second in range(50)]))
        assert sum(read_counter.value for read_counter in read_counters) == 0
        store.merge(
            create_df(
                spark,
                [
                    make_report(2, 0),
                    *(make_report(1, 86_400 + second) for second in range(200)),
                ],
            )
        )
        assert sum(read_counter.value for read_counter in read_counters) == 50 + 51
    assert store.read().count() == 251


def test_merging_one_late_report_into_skewed_partition_balances_tasks(
    spark, tmp_path, monkeypatch
):
    def record_partition_sizes(_, df, **__):
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )

    store = PositionStore(spark, str(tmp_path))
    partition_sizes = []
    store.merge(
        create_df(spark, [make_report(1, 0, east=metres) for metres in range(4000)])
    )
    monkeypatch.setattr("searoom.stores.positions.MERGE_TASK_ROWS", 200)
    monkeypatch.setattr(PartitionedTable, "replace", record_partition_sizes)
    store.merge(
        create_df(spark, [make_report(2, day * 86_400) for day in range(-5, 5)])
    )
    assert sum(partition_sizes) == 4010 and max(partition_sizes) <= 250


def test_merge_handles_empty_batches_null_keys_and_signed_zeros(spark, tmp_path):
    invalid_key_reports = [
        make_report(None, 0),
        make_report(1, 0, latitude=None),
        make_report(1, 0, latitude=NAN),
        make_report(1, 0, ts=None),
    ]
    signed_zero_reports = [
        make_report(2, 0, latitude=0.0, delay=5),
        make_report(2, 0, latitude=-0.0, delay=9),
    ]
    store = PositionStore(spark, str(tmp_path / "a"))
    null_ts_store = PositionStore(spark, str(tmp_path / "b"))
    for batch in (
        [],
        invalid_key_reports * 2 + signed_zero_reports,
        [],
        invalid_key_reports,
    ):
        store.merge(create_df(spark, batch))
    null_ts_store.merge(
        create_df(spark, [make_report(mmsi, 0, ts=None) for mmsi in (1, 1, 2)])
    )

    assert (store.read().count(), null_ts_store.read().count()) == (5, 2)
    (equator_row,) = collect_rows(store.read().where("mmsi = 2"))
    assert (equator_row["first_received_at"], equator_row["last_received_at"]) == (
        timestamp_at(5),
        timestamp_at(9),
    )


def test_late_messages_split_and_merge_history_versions(spark, tmp_path):
    history = VesselHistory(spark, str(tmp_path))

    def merge_and_read_versions(*messages):
        dimensions = {"to_bow": 10, "to_stern": 5, "to_port": None, "to_starboard": 2}
        rows = [
            (message_id, 1, timestamp_at(second), name, dimensions, timestamp_at(0))
            for message_id, second, name in messages
        ]
        history.merge(create_df(spark, rows, SCHEMAS["static_reports"]))
        return [
            tuple(row.values())[1:]
            for row in collect_rows(history.read().orderBy("valid_from"))
        ]

    single_version = [(timestamp_at(0), None, "ANNA", 15, None)]
    split_versions = [
        (timestamp_at(0), timestamp_at(100), "ANNA", 15, None),
        (timestamp_at(100), timestamp_at(200_000), "BRITTA", 15, None),
        (timestamp_at(200_000), None, "ANNA", 15, None),
    ]
    assert (
        merge_and_read_versions((1, 0, "Anna"), (2, 200_000, "ANNA@@"))
        == single_version
    )
    assert merge_and_read_versions((3, 100, "Britta")) == split_versions
    assert merge_and_read_versions((4, 100, " anna")) == single_version
    assert merge_and_read_versions((3, 100, "Britta")) == single_version


def test_small_history_merge_writes_only_affected_vessels(spark, tmp_path):
    def create_messages_df(mmsis, second, name):
        rows = [
            (
                second + mmsi,
                mmsi,
                timestamp_at(second),
                name,
                None,
                timestamp_at(second),
            )
            for mmsi in mmsis
        ]
        return create_df(spark, rows, SCHEMAS["static_reports"])

    history = VesselHistory(spark, str(tmp_path))
    history.merge(create_messages_df(range(300), 0, "OLD"))
    mtimes_before = get_parquet_mtimes(tmp_path / "history")
    history.merge(create_messages_df(range(3), 200_000, "NEW"))
    mtimes_after = get_parquet_mtimes(tmp_path / "history")
    assert mtimes_before.items() < mtimes_after.items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in mtimes_after.keys() - mtimes_before.keys()
        )
        == 6
    )
    assert history.read().count() == 303


def test_segment_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(segments, "FAN_IN", 2)
    get_latest_records = partial(
        first_per_group, by=["mmsi"], order=[F.desc("segment")]
    )
    table = segments.SegmentedTable(
        spark, str(tmp_path), "mmsi BIGINT, batch INT", get_latest_records
    )
    for batch_id in range(5):
        table.add(
            create_df(
                spark, [(batch_id, batch_id), (9, batch_id)], "mmsi BIGINT, batch INT"
            )
        )
    assert dict(table.read().collect()) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 9: 4}
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    assert len(table.superseded()) == 6


def test_refresh_inserts_updates_and_deletes_encounters_including_across_midnight(
    spark, tmp_path
):
    day_s = 86_400
    on_time_reports = [
        make_report(mmsi, second)
        for mmsi in (1, 2)
        for second in (2000, 3 * day_s + 5, 9 * day_s + 40_000)
    ]
    on_time_reports.append(make_report(1, 6 * day_s - 10))
    late_reports = [
        make_report(1, -100, north=90_000, delay=9000),
        make_report(2, 3 * day_s + 5, sog=1.0, delay=9000),
        make_report(2, 6 * day_s + 10, delay=9000),
    ]
    store = EncounterStore(spark, str(tmp_path / "store"))
    store.fill(create_df(spark, on_time_reports))
    unaffected_mtimes = get_parquet_mtimes(tmp_path / "store/day=2021-12-19")
    changes_df = store.changes(
        create_df(spark, on_time_reports + late_reports), create_df(spark, late_reports)
    )
    change_kinds = {
        seconds_since_midnight(row["ts_a"]): row["change_kind"]
        for row in collect_rows(changes_df)
    }
    assert change_kinds == {
        2000: "removed",
        3 * day_s + 5: "changed",
        6 * day_s - 10: "added",
    }

    expected = run_reference_sql(
        write_tables(tmp_path, ais_reports=on_time_reports + late_reports),
        "encounter_pairs",
    )
    for _ in range(2):
        store.apply(changes_df)
        assert_same_rows(store.read(), expected)
    assert (
        unaffected_mtimes
        and get_parquet_mtimes(tmp_path / "store/day=2021-12-19") == unaffected_mtimes
    )


def test_write_keeps_spark_conf_when_concurrent_write_finishes(spark, tmp_path):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    df = create_df(spark, [make_report(1, 0)])
    first_table, second_table = (
        PartitionedTable(
            spark, str(tmp_path / name), "ts TIMESTAMP", partition_by_day()
        )
        for name in "ab"
    )
    original_value = spark.conf.get(conf_key)
    first_started = Event()
    second_started = Event()
    observed_values = []

    def fake_save(_):
        if first_started.is_set():
            second_started.set()
            wait([first_write])
        else:
            first_started.set()
            second_started.wait(2)
        observed_values.append(spark.conf.get(conf_key))

    with mock.patch.object(
        type(df.write), "save", side_effect=fake_save
    ), ThreadPoolExecutor(1) as pool:
        first_write = pool.submit(first_table.append, df)
        assert first_started.wait(60)
        second_table.append(df)
    assert (
        observed_values == ["16", "16"] and spark.conf.get(conf_key) == original_value
    )
