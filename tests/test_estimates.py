"""Test approximate aggregations against exact counts and ranks."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from functools import reduce
from itertools import product

import pytest
from pyspark.sql import DataFrame

from searoom.config import Area
from searoom.operators.traffic import roll_up_sketches, build_vessel_sketches
from searoom.plans.traffic import approx_vessel_counts
from searoom.plans.vessels import approx_track_quantiles
from tests.building import (
    timestamp_at,
    create_df,
    read_tables,
    make_report,
    inject_dirty_data,
    write_tables,
)
from tests.comparing import run_reference_sql


def test_approx_vessel_counts_are_accurate_at_each_rollup_level_and_ignore_duplicates(
    spark, tmp_path
):
    rng = random.Random(9)
    observations = [
        (rng.randrange(20_000), rng.choice([-1, 0]), rng.choice([-1, 0, 3]))
        for _ in range(15_000)
    ] * 2
    reports = [
        make_report(mmsi, second, 10_000 * x + 5000, 5000)
        for mmsi, second, x in observations
    ]
    mmsis_by_group = defaultdict(list)
    for mmsi, second, x in observations:
        for key in product(
            [f"{x},0", "all"], [f"{timestamp_at(second):%Y-%m-%d}", "all"]
        ):
            mmsis_by_group[key].append(mmsi)

    folder = write_tables(
        tmp_path,
        ais_reports=[*reports, make_report(None, 0), make_report(1, 0, north=100_000)],
    )
    actual = approx_vessel_counts(spark, folder).collect()
    assert sorted((row.cell, row.report_day) for row in actual) == sorted(
        mmsis_by_group
    )
    for cell, day, n_reports, n_vessels in actual:
        assert n_reports == len(mmsis_by_group[cell, day])
        assert n_vessels == pytest.approx(len(set(mmsis_by_group[cell, day])), rel=0.03)


def test_sketches_from_separate_runs_are_mergeable(spark):
    fleets = (range(30), range(20, 50))
    sketch_dfs = (
        build_vessel_sketches(
            create_df(spark, [make_report(mmsi, 0) for mmsi in fleet]), Area()
        )
        for fleet in fleets
    )
    assert {
        row[2:]
        for row in roll_up_sketches(reduce(DataFrame.union, sketch_dfs)).collect()
    } == {(60, 50)}


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, tmp_path, tables
):
    folder = write_tables(tmp_path, **inject_dirty_data(read_tables(tables)))
    type_by_mmsi = {
        row["mmsi"]: row["vessel_type"]
        for row in run_reference_sql(folder, "vessel_directory").to_pylist()
    }
    values_by_group = defaultdict(list)
    for point, metric in product(
        run_reference_sql(folder, "track_diagnostics").to_pylist(),
        ("sog", "implied_sog", "dt_prev"),
    ):
        if point[metric] is not None and math.isfinite(point[metric]):
            values_by_group[type_by_mmsi[point["mmsi"]], metric].append(point[metric])

    actual = approx_track_quantiles(spark, folder).collect()
    assert {(row.vessel_type, row.metric): row.n_values for row in actual} == {
        key: len(values_by_group[key]) for key in values_by_group
    }
    for vessel_type, metric, count, *estimates in actual:
        values = sorted(values_by_group[vessel_type, metric])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(values, estimate - 1e-7) + 1
            max_rank = bisect_right(values, estimate + 1e-7)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.002 * count + 1)
                <= quantile * count
                <= max_rank + (0.002 * count + 1)
            )
