"""Tests for column expressions, focusing on edge cases where Spark built-ins behave differently."""

import csv
import datetime as dt
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bounceback.functions import demographics, numbers, text, times
from bounceback.sources.tables import create_small_df
from tests.support import at


def evaluate(spark, func, rows, *types):
    """Evaluate a column function on each input: an argument tuple, or a scalar for one argument."""
    schema = {f"argument_{index}": dtype for index, dtype in enumerate(types)}
    df = create_small_df(spark, rows if len(types) > 1 else zip(rows), schema)
    return df.select(func(*schema)).toArrow().column(0).to_pylist()


def assert_maps(spark, func, expected, *types):
    assert (
        dict(zip(expected, evaluate(spark, func, expected, *types), strict=True))
        == expected
    )


def test_length_of_stay_counts_hour_boundaries_crossed(spark):
    expected = {
        (at("2020-01-01 10:50"), at("2020-01-01 11:10")): 1 / 24,
        (at("2020-01-01 11:11"), at("2020-01-01 11:59")): 0.0,
        (at("1969-12-31 23:59"), at("1970-01-01 00:01")): 1 / 24,
        (at("2024-01-02 00:00"), at("2024-01-01 00:00")): -1.0,
        (at("2020-01-01 10:50"), None): None,
    }
    assert_maps(spark, times.length_of_stay_days, expected, "timestamp", "timestamp")


def test_age_is_difference_of_utc_years(spark):
    expected = {
        (dt.date(2000, 12, 31), at("2001-01-01 00:00")): 1,
        (dt.date(2030, 1, 1), at("2020-12-31 23:59")): -10,
        (None, at("2020-01-01")): None,
    }
    assert_maps(spark, times.age_at, expected, "date", "timestamp")


def test_shift_days_uses_24_hour_days_across_dst_change(spark):
    expected = {at("2021-03-01 12:00"): at("2021-03-31 12:00"), None: None}
    assert_maps(
        spark, lambda timestamp: times.shift_days(timestamp, 30), expected, "timestamp"
    )


def test_age_band_covers_all_ages_including_null(spark):
    ages = [-1, 17, 18, 39, 40, 64, 65, None]
    bands = ["0-17", "0-17", "18-39", "18-39", "40-64", "40-64", "65+", "65+"]
    assert evaluate(spark, demographics.age_band, ages, "bigint") == bands


def test_age_group_is_null_for_out_of_range_ages(spark):
    ages = [-1, 0, 18, 35, 50, 65, 199, 200, None]
    groups = [None, "<18", "18-34", "35-49", "50-64", "65+", "65+", None, None]
    assert evaluate(spark, demographics.age_group, ages, "bigint") == groups


def test_round3_rounds_half_to_even(spark):
    assert_maps(
        spark, numbers.round3, {0.0625: 0.062, 0.1875: 0.188, 0.5015: 0.501}, "double"
    )


def test_safe_numeric_parses_only_finite_decimal_numbers(spark):
    valid = {" 7.5 ": 7.5, "7.50e+01": 75.0, "+.5": 0.5, "8.": 8.0}
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "7.5d",
        "0x1p3",
        "7,5",
        "<4.1",
        "5\n",
        "",
        None,
    ]
    assert_maps(spark, numbers.safe_numeric, valid | dict.fromkeys(invalid), "string")


def test_predict_at_and_predict_above_differ_only_at_threshold(spark):
    scores = [0.49, 0.5, 0.51]
    assert evaluate(spark, numbers.predict_at, scores, "double") == [0, 1, 1]
    assert evaluate(spark, numbers.predict_above, scores, "double") == [0, 0, 1]


@pytest.mark.parametrize(
    ("ratio", "undefined"),
    [(numbers.ratio_or_null, None), (numbers.ratio_or_zero, 0.0)],
)
def test_ratios_handle_zero_denominator(spark, ratio, undefined):
    assert_maps(spark, ratio, {(1, 4): 0.25, (0, 0): undefined}, "bigint", "bigint")


def test_parse_instant_accepts_only_valid_iso_utc_timestamps(spark):
    valid = {"2024-02-29T23:59:59Z": at("2024-02-29 23:59:59")}
    invalid = [
        "2023-02-29T00:00:00Z",
        "2021-03-04T24:00:00Z",
        "2021-03-04 09:40:00",
        "2021-03-04",
    ]
    assert_maps(spark, text.parse_instant, valid | dict.fromkeys(invalid), "string")


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é'), min_size=2, max_size=5), min_size=20, max_size=40
    )
)
def test_well_formed_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)

    def parse_fields(line):
        return F.transform(text.csv_fields(line), lambda field: text.unquote(field))

    actual = evaluate(spark, parse_fields, buffer.getvalue().splitlines(), "string")
    assert actual == [[field or None for field in record] for record in records]


def test_csv_fields_is_null_for_malformed_quoting(spark):
    # Deliberately malformed CSV lines.
    malformed = ['a,"open', 'in"side,b', '"a"b,c']
    assert_maps(spark, text.csv_fields, dict.fromkeys(malformed), "string")
