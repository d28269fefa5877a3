"""Test skew-resistant join, ranking and window operators against their built-in Spark equivalents."""

import random
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from searoom.operators.joins import equi_join, lookup_join
from searoom.operators.ranking import exact_median, with_row_number
from searoom.operators.timeline import Timeline, as_of_join
from searoom.session import with_settings
from searoom.workspace import (
    materialize,
    get_metric,
    new_output_folder,
    get_shared_folder,
)
from tests.building import (
    timestamp_at,
    create_df,
    collect_rows,
    seconds_since_midnight,
    make_random_track,
)
from tests.comparing import assert_same_rows, executed_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where about half of the rows have key 0 and some have a null key."""
    rng = random.Random(3)
    rows = [
        (n, rng.choice([0, 0, 0, 0, 0, 1, 2, 3, 4, None]), rng.randrange(40) / 4)
        for n in range(300)
    ]
    return create_df(spark, rows, "id BIGINT, key BIGINT, value DOUBLE")


def test_materialize_records_metrics_and_is_idempotent(spark):
    materialized_df = materialize(
        create_df(spark, [("x" * 5000,), (None,)], "name STRING"), named="count(name)"
    )
    assert (
        get_metric(materialized_df, "rows"),
        get_metric(materialized_df, "named"),
    ) == (2, 1)
    assert 5000 < get_metric(materialized_df, "bytes") < 5100
    assert materialize(materialized_df) is materialized_df


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_output_folder(
        spark, "anything"
    )


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    def make_mock_session(master):
        context = mock.Mock(master=master, getCheckpointDir=lambda: None)
        return mock.Mock(sparkContext=context, conf={})

    local_session = make_mock_session("local[2]")
    cluster_session = make_mock_session("yarn")
    get_shared_folder(local_session)
    assert local_session.sparkContext.setCheckpointDir.call_args.args[0].startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, cramped, how):
    lookup_df = create_df(
        spark,
        [(0, 2.0), (0, 7.0), (1, 5.0), (9, 1.0), (None, 1.0)],
        "key BIGINT, floor DOUBLE",
    )
    join_condition = F.expr("value > floor")
    salted_df = lookup_join(skewed, lookup_df, ["key"], join_condition, how)
    assert_same_rows(
        salted_df, equi_join(skewed, lookup_df, ["key"], join_condition, how)
    )
    assert "_salt#" in executed_plan(salted_df)


@pytest.mark.parametrize("by", [(), ("key",)])
def test_distributed_row_number_matches_window_row_number(spark, skewed, by):
    df = skewed.dropna()
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*by).orderBy("value", "id"))
        .cast("bigint")
    )
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            with_row_number(df, ["value", "id"], "place", by),
            df.withColumn("place", row_number),
        )


@pytest.mark.parametrize("band_width", [0.01, 3.0])
def test_exact_median_matches_builtin_median(skewed, band_width):
    df = skewed.dropna()
    expected_df = df.groupBy("key").agg(F.median("value").alias("middle"))
    assert_same_rows(
        exact_median(df, ["key"], "value", band_width, "middle"), expected_df
    )


def test_neighbours_match_lag_and_lead_across_sparse_time_blocks(spark):
    reports = make_random_track(1, 80, seed=1, steps=(1, 5, 200)) + make_random_track(
        2, 2, seed=2
    )
    points_df = create_df(spark, reports).select("mmsi", "ts")
    track_window = Window.partitionBy("mmsi").orderBy("ts")
    offsets = {"prev": 1, "next": -1, "prev2": 2, "next2": -2, "prev3": 3, "next3": -3}
    neighbours_df = Timeline(block_s=60).with_neighbours(points_df, ["ts"], reach=3)
    assert_same_rows(
        neighbours_df.withColumns({name: F.col(f"{name}.ts") for name in offsets}),
        points_df.withColumns(
            {
                name: F.lag("ts", offset).over(track_window)
                for name, offset in offsets.items()
            }
        ),
    )


def test_as_of_join_returns_latest_fact_regardless_of_age(spark):
    facts = [
        (1, timestamp_at(0), "a"),
        (1, timestamp_at(50), "b"),
        (2, timestamp_at(9), "c"),
    ]
    facts = create_df(spark, facts, "mmsi BIGINT, ts TIMESTAMP, said STRING")
    expected = {
        (1, -1): None,
        (1, 0): "a",
        (1, 49): "a",
        (1, 50): "b",
        (1, 10**7): "b",
        (3, 60): None,
    }
    probes_df = create_df(
        spark,
        [(mmsi, timestamp_at(second)) for mmsi, second in expected],
        "mmsi BIGINT, asked TIMESTAMP",
    )
    joined_rows = collect_rows(
        as_of_join(probes_df, facts, "asked", "fact").select("*", "fact.said")
    )
    assert {
        (row["mmsi"], seconds_since_midnight(row["asked"])): row["said"]
        for row in joined_rows
    } == expected
