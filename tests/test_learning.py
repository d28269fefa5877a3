"""Test ML jobs for accuracy on held-out data and detection of known patterns in synthetic data."""

import math
from collections import Counter
from itertools import product
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from searoom.config import DEFAULT_SEARCH, Cleaning, Search
from searoom.learning import dark
from searoom.learning.dark import find_dark_encounters
from searoom.learning.forests import ForestClassifier
from searoom.operators.tracks import position_at_time
from searoom.plans import encounters, models, sql
from searoom.plans.models import TRAIN_TEST_CUTOFF
from searoom.plans.stages import PipelineStages
from searoom.workspace import materialize
from tests import brute
from tests.building import (
    KNOT,
    create_df,
    offset_position,
    make_report,
    collect_rows,
    make_straight_track,
    seconds_since_midnight,
    make_random_track,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql

SPLIT_SECOND = seconds_since_midnight(TRAIN_TEST_CUTOFF)


def test_faulty_positions_score_above_valid_ones(spark, large_tables):
    scored = models.faulty_fix_classifier(spark, large_tables).toArrow()
    positions_query = f"SELECT DISTINCT mmsi, ts, latitude, longitude FROM ({sql.build_query('valid_positions')})"
    assert (
        scored.num_rows
        == run_sql(
            large_tables, f"{positions_query} WHERE ts >= '{TRAIN_TEST_CUTOFF}'"
        ).num_rows
    )
    assert all(0 <= score <= 1 for score in scored["fault_score"].to_pylist())
    assert (
        brute.area_under_roc(scored.drop_null().to_pylist(), "is_faulty", "fault_score")
        >= 0.9
    )


def test_uses_latest_non_null_label_and_single_class_gives_constant_score(
    spark, tmp_path
):
    train_fix, holdout_fix, unlabelled_fix = make_straight_track(
        1, [SPLIT_SECOND - 10, SPLIT_SECOND, SPLIT_SECOND + 10], when=SPLIT_SECOND
    )
    labels = [
        (train_fix, False),
        (holdout_fix, False),
        (holdout_fix, True),
        (holdout_fix, None),
        (make_report(2, 0), True),
    ]
    reviews = [
        point | {"review_id": n, "is_faulty": label}
        for n, (point, label) in enumerate(labels)
    ]
    folder = write_tables(
        tmp_path,
        ais_reports=[train_fix, holdout_fix, holdout_fix, unlabelled_fix],
        fix_reviews=reviews,
    )
    scored = (
        models.faulty_fix_classifier(spark, folder)
        .orderBy("ts")
        .select("is_faulty", "fault_score")
    )
    assert scored.collect() == [(True, 0.0), (None, 0.0)]


def test_ship_type_classifier_beats_majority_class_baseline(spark, large_tables):
    predictions = (
        models.ship_type_classifier(spark, large_tables)
        .where("declared_type != 'unknown'")
        .collect()
    )
    majority_count = max(Counter(row.declared_type for row in predictions).values())
    assert len(predictions) >= 200
    assert sum(
        row.declared_type == row.predicted_type for row in predictions
    ) - majority_count >= 0.15 * len(predictions)


def dead_reckoning(point):
    has_velocity = (
        point["sog"] is not None
        and point["cog"] is not None
        and 0 <= point["cog"] < 360
    )
    km, course = (
        (point["sog"] * 1.852 / 12, math.radians(point["cog"]))
        if has_velocity
        else (0, 0)
    )
    return {
        "latitude": point["latitude"] + km * math.cos(course) / 110.574,
        "longitude": point["longitude"]
        + km * math.sin(course) / (111.320 * math.cos(math.radians(55.225))),
    }


def test_forecasts_beat_dead_reckoning(spark, large_tables):
    stages = PipelineStages(spark, large_tables, DEFAULT_SEARCH)
    forecasts = models.position_forecast(spark, large_tables).join(
        stages.moving("sog", "cog"), ["mmsi", "ts"]
    )
    evaluation_df = position_at_time(
        materialize(forecasts), stages.fixes(), DEFAULT_SEARCH.cleaning, "target_ts"
    )
    errors = [
        [
            brute.haversine_m(row["position"], prediction)
            for prediction in (
                {"latitude": row["forecast_lat"], "longitude": row["forecast_lon"]},
                dead_reckoning(row),
            )
        ]
        for row in collect_rows(
            evaluation_df.where("position.basis IN ('reported', 'interpolated')")
        )
    ]
    model_errors, baseline_errors = np.percentile(errors, [50, 90], axis=0).T
    assert len(errors) >= 20_000 and all(model_errors <= 0.95 * baseline_errors)


def test_forecast_does_not_leak_future_reports(spark, tmp_path_factory):
    track = make_random_track(1, 300, seed=11, start=SPLIT_SECOND - 1500)
    full_df, truncated_df = (
        models.position_forecast(
            spark, write_tables(tmp_path_factory.mktemp("feed"), ais_reports=reports)
        )
        for reports in (track, track[:220])
    )
    assert not truncated_df.isEmpty()
    assert_same_rows(full_df.where(F.col("ts") <= track[219]["ts"]), truncated_df)


def test_reported_episodes_score_above_unreported_ones(spark, large_tables):
    scored = collect_rows(models.incident_risk_model(spark, large_tables))
    assert all(0 <= row["risk_score"] <= 1 for row in scored)
    assert brute.area_under_roc(scored, "reported", "risk_score") >= 0.75


def test_route_clusters_are_compact_and_assign_segments_to_nearest_centroid(
    spark, large_tables
):
    segments = models.route_clusters(spark, large_tables).toPandas()
    endpoints = segments[["start_x_km", "start_y_km", "end_x_km", "end_y_km"]]
    routes = endpoints.groupby(segments["route_id"])
    assigned_sq_dist = ((endpoints - routes.transform("mean")) ** 2).sum(axis=1)
    nearest_sq_dist = (
        ((endpoints.to_numpy()[:, None] - routes.mean().to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert segments["route_id"].between(1, 20).all()
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-9).mean() >= 0.95
    assert (
        assigned_sq_dist.sum()
        <= 0.15 * ((endpoints - endpoints.mean()) ** 2).to_numpy().sum()
    )


def test_wrong_way_and_speeding_vessels_have_highest_anomaly_scores(spark, tmp_path):
    times = range(-900, 901, 60)
    normal = [
        row
        for mmsi in range(10)
        for row in make_straight_track(
            mmsi, times, (0, 500 + 100 * mmsi), ship_type="Cargo"
        )
    ]
    wrong_way = make_straight_track(20, times, (0, 1000), (-5, 0), ship_type="Cargo")
    speeding = make_straight_track(
        21, range(-300, 301, 20), (0, 1000), (15, 0), sog=None
    )
    folder = write_tables(tmp_path, ais_reports=normal + wrong_way + speeding)
    scores = {row.mmsi: row for row in models.anomalous_tracks(spark, folder).collect()}
    assert scores[20].course_surprise > 0 > scores[20].speed_surprise
    assert scores[21].speed_surprise > 0 > scores[21].course_surprise
    assert min(scores[20].anomaly_score, scores[21].anomaly_score) > max(
        scores[n].anomaly_score for n in range(10)
    )


def test_lane_network_places_junctions_and_encounters_at_crossing(spark, tmp_path):
    crossing, reports = (500, 500), []
    for trip in range(3):
        crossing_time = trip * 20_000
        times = range(crossing_time - 4200, crossing_time + 4201, 60)
        reports += make_straight_track(
            trip, times, crossing, (6, 0), crossing_time
        ) + make_straight_track(10 + trip, times, crossing, (0, 6), crossing_time)
    isolated_track = make_straight_track(
        99, range(0, 4000, 60), (20_000, 20_000), (6, 6)
    )
    lanes = collect_rows(
        models.lane_network(
            spark, write_tables(tmp_path, ais_reports=reports + isolated_track)
        )
    )

    waypoint_fields = ("latitude", "longitude", "is_junction", "n_episodes")
    waypoints = {
        lane[f"{end}_waypoint"]: {
            name: lane[f"{end}_{name}"] for name in waypoint_fields
        }
        for lane, end in product(lanes, ("from", "to"))
    }
    near_crossing = [
        point
        for point in waypoints.values()
        if brute.haversine_m(point, offset_position(*crossing)) < 6000
    ]
    assert (
        len(
            brute.components(
                (lane["from_waypoint"], lane["to_waypoint"]) for lane in lanes
            )
        )
        == 1
    )
    assert (
        0
        < sum(p["is_junction"] for p in near_crossing)
        == sum(p["is_junction"] for p in waypoints.values())
    )
    assert sum(point["n_episodes"] for point in near_crossing) == 3
    assert all(
        lane["mean_knots"] == pytest.approx(6 / KNOT, rel=0.01) for lane in lanes
    )


def test_dark_encounter_likelihood_decreases_with_passing_distance(spark, tmp_path):
    dark_track = make_straight_track(
        1, [*range(-3000, -999, 50), *range(1000, 3001, 50)]
    )
    crossing_track = make_straight_track(2, range(-3000, 3001, 50), velocity=(0, 5))
    passing_track = make_straight_track(3, range(-3000, 3001, 50), (0, 90), (-5, 0))
    distant_track = make_straight_track(4, range(-3000, 3001, 50), (0, 5000), (-5, 0))
    folder = write_tables(
        tmp_path,
        ais_reports=dark_track + crossing_track + passing_track + distant_track,
    )
    actual = collect_rows(
        models.dark_encounter_likelihood(spark, folder).where("gap_end IS NOT NULL")
    )
    by_other_mmsi = {row["other_mmsi"]: row for row in actual}
    assert {row["dark_mmsi"] for row in actual} == {1} and set(by_other_mmsi) == {2, 3}
    assert by_other_mmsi[2]["likelihood"] > 0.9 and by_other_mmsi[3]["likelihood"] < 0.5
    assert abs(seconds_since_midnight(by_other_mmsi[2]["likely_ts"])) <= 15
    assert (
        brute.haversine_m(by_other_mmsi[2], offset_position()) < 80
        and by_other_mmsi[2]["unexamined_minutes"] == 0
    )


def test_dark_path_join_uses_few_legs_and_finds_all_vessels_above_min_likelihood(
    spark, tmp_path
):
    dark_track = make_straight_track(1, range(-1200, 1, 60))
    north_offsets = {mmsi: 100.0 * mmsi for mmsi in range(2, 30)}
    single_reports = [
        make_report(mmsi, 1800, 9000, north, sog=5 / KNOT)
        for mmsi, north in north_offsets.items()
    ]
    folder = write_tables(tmp_path, ais_reports=dark_track + single_reports)
    with (
        mock.patch.object(dark, "learn_wander", return_value=0.02),
        mock.patch.object(dark, "overlap_join", wraps=dark.overlap_join) as join_spy,
    ):
        actual = collect_rows(
            models.dark_encounter_likelihood(spark, folder).where("dark_mmsi = 1")
        )

    steepness = 1.702 / 2 / math.hypot(dark.FIX_ERROR_M, 0.02 * 1800**1.5)
    likelihoods = {
        mmsi: (
            math.tanh(steepness * (north + 80)) - math.tanh(steepness * (north - 80))
        )
        / 2
        for mmsi, north in north_offsets.items()
    }
    expected = {
        mmsi: likelihood
        for mmsi, likelihood in likelihoods.items()
        if likelihood >= dark.MIN_LIKELIHOOD
    }
    assert 0 < len(expected) < len(north_offsets)
    assert {row["other_mmsi"]: row["likelihood"] for row in actual} == pytest.approx(
        expected, rel=1e-3
    )
    assert join_spy.call_args.args[1].count() <= 5 * (1 + len(north_offsets))


def test_dark_encounters_exclude_observed_encounters_and_report_long_gaps_as_unexamined(
    spark, tmp_path
):
    dark_track = make_straight_track(1, range(-3000, 1, 50)) + make_straight_track(
        1, range(600_000, 602_000, 50), (0, 40_000), when=600_000
    )
    crossing_at_gap_start = make_straight_track(
        2, range(-3000, 3001, 50), (50, 0), (0, 5)
    )
    echo_track = make_straight_track(3, range(-2000, -1800, 50))
    folder = write_tables(
        tmp_path, ais_reports=dark_track + crossing_at_gap_start + echo_track
    )
    actual = collect_rows(models.dark_encounter_likelihood(spark, folder))
    assert sorted((row["dark_mmsi"], row["other_mmsi"] or 0) for row in actual) == [
        (1, 0),
        (1, 0),
        (2, 0),
    ]
    (week_long_gap,) = (row for row in actual if row["gap_end"])
    assert 9000 < week_long_gap["unexamined_minutes"] < 9900


def test_recalls_known_encounters_after_masking_one_vessel_for_twenty_minutes(
    spark, large_tables
):
    fixes = materialize(
        PipelineStages(spark, large_tables, DEFAULT_SEARCH).fixes("sog", "cog")
    )
    short_episodes = encounters.encounter_episodes(spark, large_tables).where(
        "end_ts < start_ts + INTERVAL 2 MINUTES"
    )
    known_encounters = short_episodes.selectExpr(
        "mmsi_a AS mmsi", "struct(closest_ts, mmsi_b) AS met"
    )
    time_diff_s = F.expr("abs(unix_seconds(ts) - unix_seconds(met.closest_ts))")
    boundary_fixes = (
        fixes.join(known_encounters, "mmsi")
        .where(time_diff_s.between(610, 800))
        .groupBy("mmsi", "met")
    )
    bracketed_encounters = boundary_fixes.agg(
        F.expr("count(DISTINCT ts > met.closest_ts) AS sides")
    ).where("sides = 2")
    masked_encounters = materialize(
        bracketed_encounters.groupBy("mmsi").agg(F.min("met").alias("met"))
    )
    unmasked_fixes = (
        fixes.join(masked_encounters, "mmsi", "left")
        .where(F.isnull("met") | (time_diff_s >= 610))
        .drop("met")
    )

    actual = (
        find_dark_encounters(unmasked_fixes, Search(cleaning=Cleaning(max_gap_s=1200)))
        .where("other_mmsi IS NOT NULL")
        .collect()
    )
    assert all(
        row.gap_start < row.likely_ts
        and (row.gap_end is None or row.likely_ts < row.gap_end)
        for row in actual
    )

    def is_recalled(mmsi, encounter):
        times = (
            row.likely_ts
            for row in actual
            if (row.dark_mmsi, row.other_mmsi) == (mmsi, encounter.mmsi_b)
        )
        return any(
            abs(time - encounter.closest_ts).total_seconds() < 300 for time in times
        )

    recalled = [is_recalled(*masked_row) for masked_row in masked_encounters.collect()]
    assert len(recalled) > 50 and sum(recalled) > 0.7 * len(recalled)


def test_forest_classifier_supports_more_than_100_classes(spark):
    df = create_df(
        spark,
        [(f"type {n % 105}", float(n % 105)) for n in range(1050)],
        "kind STRING, size DOUBLE",
    )
    forest = ForestClassifier(df, ["size"], "kind")
    assert len(forest.classes) == 105
    assert (
        forest.with_prediction(df, None, "guess")
        .where("abs(int(substr(guess, 6)) - size) > 5")
        .isEmpty()
    )
