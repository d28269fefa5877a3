"""Test column expressions and config parameter validation."""

import math
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from searoom.config import Area, Period, Thresholds, utc_midnight
from searoom.functions import clock, geo, parsing, text
from tests import brute
from tests.building import NAN, timestamp_at, create_df, make_report, collect_rows

latitudes = st.floats(-90, 90)
longitudes = st.floats(-180, 180)


def evaluate_expression(spark, expression, values, data_type="STRING"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [
        row["result"] for row in collect_rows(df.select(expression.alias("result")))
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(latitudes, longitudes, latitudes, longitudes), min_size=1, max_size=40
    )
)
def test_distance_is_symmetric_and_matches_python_reference(spark, point_pairs):
    forward = geo.distance_m("a", "b", "c", "d")
    reverse = geo.distance_m("c", "d", "a", "b")
    distances_df = create_df(
        spark, point_pairs, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"
    ).select("*", forward, reverse)
    for lat_a, lon_a, lat_b, lon_b, forward_m, reverse_m in distances_df.collect():
        expected = brute.haversine_m(
            {"latitude": lat_a, "longitude": lon_a},
            {"latitude": lat_b, "longitude": lon_b},
        )
        assert [forward_m, reverse_m] == pytest.approx(
            [expected, expected], rel=1e-7, abs=1e-6
        )


def test_known_distances(spark):
    point_pairs = [
        (55, 14, 55, 14),
        (0, 0, 1, 0),
        (0, 179.5, 0, -179.5),
        (10, 20, -10, -160),
        ("NULL", 0, 0, 0),
    ]
    *distances, null_distance = (
        spark.range(1).select(*(geo.distance_km(*pair) for pair in point_pairs)).first()
    )
    assert distances == pytest.approx([0, 111.195, 111.195, 20015.114], abs=0.001)
    assert null_distance is None


def test_cell_indices_are_negative_west_and_south_of_centre(spark):
    df = create_df(
        spark, [make_report(1, 0, -1, -1), make_report(1, 1, 1, 1)]
    ).withColumns(geo.grid_cell_columns(Area(), 0.125))
    assert [(row["cell_x"], row["cell_y"]) for row in collect_rows(df)] == [
        (-1, -1),
        (0, 0),
    ]


def test_longitude_midpoint_uses_shorter_arc(spark):
    midpoints = (
        geo.middle_longitude(*pair)
        for pair in [(10, 20), (179, -179), (178, -179), (-178, 179)]
    )
    assert list(spark.range(1).select(*midpoints).first()) == [15, -180, 179.5, -179.5]


def test_dates_and_formatted_timestamps_use_utc_regardless_of_session_timezone(spark):
    timestamps = [timestamp_at(-1), timestamp_at(0)]
    assert evaluate_expression(
        spark, clock.to_utc_date("value"), timestamps, "TIMESTAMP"
    ) == [date(2021, 12, 9), date(2021, 12, 10)]
    formatted = evaluate_expression(
        spark, clock.format_utc_timestamp("value"), timestamps, "TIMESTAMP"
    )
    assert formatted == ["2021-12-09 23:59:59", "2021-12-10 00:00:00"]


def test_parse_time_accepts_supported_formats_and_returns_null_otherwise(spark):
    expected_ts = datetime(2021, 12, 3, 4, 5, 6, tzinfo=timezone.utc)
    valid_cases = {
        "03/12/2021 04:05:06": expected_ts,
        "2021-12-03 04:05:06": expected_ts,
        "2021-12-03T04:05:06": expected_ts,
        "2021-12-03T04:05:06.000Z": expected_ts,
        "2021-12-03T05:35:06+01:30": expected_ts,
        "2021-12-02T23:05:06-05": expected_ts,
        "2021-12-03T04:05": expected_ts.replace(second=0),
        "2021-12-03": utc_midnight(2021, 12, 3),
        "29/02/2020 00:00:00": utc_midnight(2020, 2, 29),
    }
    # Synthetic corrupt values.
    out_of_range = [
        "31/11/2021 00:00:00",
        "29/02/2021 00:00:00",
        "03/12/2021 24:00:00",
        "03/12/2021 10:60:00",
    ]
    invalid_inputs = [
        *out_of_range,
        "2021-13-01 00:00:00",
        "2021",
        "now",
        "04:05:06",
        "# Timestamp",
        "",
        None,
    ]
    parsed = evaluate_expression(
        spark, parsing.parse_time(F.col("value")), [*valid_cases, *invalid_inputs]
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_number_parsing_allows_padding_and_rejects_non_numeric_text(spark):
    float_cases = {
        " -012.50 ": -12.5,
        "+.5": 0.5,
        "7.": 7.0,
        "12d": None,
        "5.1 kn": None,
        "5,1": None,
        "-": None,
    }
    *values, nan_value = evaluate_expression(
        spark, parsing.parse_number(F.col("value")), [*float_cases, "NaN"]
    )
    assert values == list(float_cases.values()) and math.isnan(nan_value)
    integer_cases = {
        " 007 ": 7,
        "-3": -3,
        "+3": 3,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.5": None,
        "abc": None,
    }
    assert evaluate_expression(
        spark, parsing.parse_whole_number(F.col("value")), integer_cases
    ) == list(integer_cases.values())


def test_names_and_types_are_cleaned(spark):
    assert evaluate_expression(
        spark, text.clean_name("value"), [" @straße 1@ @", "@@", None]
    ) == ["STRASSE 1", None, None]
    assert evaluate_expression(
        spark, text.clean_ship_type("value"), [" Tug ", "Undefined", ""]
    ) == ["tug", None, None]
    assert evaluate_expression(
        spark, text.name_or_unknown("value"), [" ", "", None]
    ) == [" ", "UNKNOWN", "UNKNOWN"]


@pytest.mark.parametrize(
    "kind, parameters",
    [
        (Period, {"start": datetime(2021, 12, 1)}),
        (Period, {"end": utc_midnight(2021, 11, 1)}),
        (Area, {"latitude": 91}),
        (Area, {"radius_nm": 0}),
        (Thresholds, {"radius_m": NAN}),
        (Thresholds, {"tolerance_s": -1}),
    ],
)
def test_invalid_parameters_are_rejected(kind, parameters):
    with pytest.raises(ValueError):
        kind(**parameters)
