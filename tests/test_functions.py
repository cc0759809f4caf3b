"""Test column expressions against hand-computed values."""

import csv
import io
import math
import sys
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, weekday

from meterspark import schemas
from meterspark.functions import bands, day_types, meters, numeric, text, timestamps
from tests.support import at, frame


def evaluate_column(spark, column, data_type, values):
    """Evaluate ``column`` for each of ``values``, supplied as the input column ``x``."""
    df = frame(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column).collect()]


def assert_column_results(spark, column, data_type, cases):
    assert evaluate_column(spark, column, data_type, cases) == list(cases.values())


def test_meter_type_maps_known_codes_and_returns_null_otherwise(spark):
    cases = {0: "electricity", 1: "chilledwater", 2: "steam", 3: "hotwater"}
    assert_column_results(
        spark, meters.meter_type("x"), "int", cases | {4: None, -1: None, None: None}
    )


def test_unknown_meter_type_raises():
    with pytest.raises(ValueError, match="gas"):
        meters.meter_code("gas")


def test_epoch_hour_round_trip_across_dst_and_before_1970(spark):
    times = [
        datetime(2016, 3, 13, 2, 30),
        datetime(2016, 11, 6, 1, 59),
        datetime(1969, 12, 31, 23, 1),
    ]
    floored = timestamps.from_epoch_hour(timestamps.to_epoch_hour("x"))
    assert_column_results(
        spark, floored, "timestamp_ntz", {t: t.replace(minute=0) for t in times}
    )


def test_is_on_the_hour_has_microsecond_precision(spark):
    cases = {
        at(1): True,
        at(1, microseconds=1): False,
        at(1, minutes=1): False,
        None: None,
    }
    assert_column_results(spark, timestamps.is_on_the_hour("x"), "timestamp_ntz", cases)


def test_microsecond_of_day(spark):
    cases = {at(24): 0, at(24, microseconds=-1): 86_399_999_999}
    assert_column_results(
        spark, timestamps.microsecond_of_day("x"), "timestamp_ntz", cases
    )


def test_is_holiday_includes_observed_dates_and_only_covers_listed_years(spark):
    cases = {
        datetime(2016, 5, 30, 23): 1,
        datetime(2016, 12, 25): 1,
        datetime(2016, 12, 26): 1,
        datetime(2017, 11, 10): 1,
        datetime(2017, 11, 13): 0,
        datetime(2019, 1, 1): 0,
        None: 0,
    }
    assert_column_results(spark, day_types.is_holiday("x"), "timestamp_ntz", cases)


@given(st.integers(1971, 2400))
def test_every_year_has_ten_weekday_holidays(year):
    assert sum(day.weekday() < 5 for day in day_types.federal_holidays([year])) == 10


def test_saturday_new_year_is_observed_in_previous_year():
    assert date(2021, 12, 31) in day_types.federal_holidays([2022])


def test_weekend(spark):
    cases = {at(23): 0, at(24): 1, at(71): 1, at(72): 0, None: None}
    assert_column_results(
        spark, day_types.is_weekend(weekday("x")), "timestamp_ntz", cases
    )


def test_precipitation_bands(spark):
    label = bands.band_label(
        "x", bands.PRECIPITATION_BANDS, missing="unknown", outside=None
    )
    cases = {
        -2: None,
        -1: "-1 error",
        0: "0 mm",
        0.5: None,
        1: "1-19 mm",
        19.9: "1-19 mm",
    }
    assert_column_results(
        spark,
        label,
        "double",
        cases | {20: "20-99 mm", 100: "100+ mm", None: "unknown"},
    )


def test_floor_bands(spark):
    cases = {
        0: "none",
        1: "01 flr",
        4: "02-4 flr",
        5: "05-9 flr",
        19: "10-20 flr",
        20: "20+ flr",
    }
    assert_column_results(
        spark,
        bands.band_label("x", bands.FLOOR_COUNT_BANDS),
        "int",
        cases | {None: "none"},
    )


@pytest.mark.parametrize(
    ("edges", "include_top", "expected"),
    [
        ([1, 3, 5, 7, 9], True, "0 0 0 1 1 2 2 3 3"),
        ([1, 3, 5, 7, 9], False, "0 0 0 1 1 2 2 none none"),
        ([1, 1, 4, 9, 9], False, "0 0 0 0 1 1 1 1 1"),
    ],
)
def test_quantile_bins_are_right_inclusive(spark, edges, include_top, expected):
    labels = evaluate_column(
        spark, bands.quantile_bin("x", edges, include_top), "int", [*range(1, 10), None]
    )
    assert labels == [*expected.split(), "none"]


def test_cyclic_encoding_maps_to_unit_circle(spark):
    points = evaluate_column(
        spark, array(*numeric.cyclic_encoding("x", 24).values()), "int", [0, 6, 12]
    )
    assert sum(points, []) == pytest.approx([0, 1, 1, 0, 0, -1], abs=1e-12)


def test_safe_sqrt_returns_null_for_negative_input(spark):
    assert_column_results(
        spark, numeric.safe_sqrt("x"), "double", {9: 3, 0: 0, -1: None, None: None}
    )


def test_degree_hours(spark):
    cases = {10: [8, 0], 18: [0, 0], 21: [0, 3], None: [None, None]}
    assert_column_results(
        spark, array(*numeric.degree_hours("x").values()), "double", cases
    )


@pytest.mark.parametrize("resolution", [2**5, 2**33])
def test_log_scale_bucket_is_monotonic_over_full_double_range(spark, resolution):
    positive = [
        5e-324,
        1e-300,
        0.5,
        1.0,
        math.nextafter(1, 2),
        2.0,
        1e300,
        sys.float_info.max,
    ]
    values = [*[-value for value in reversed(positive)], -0.0, 0.0, *positive]
    buckets = evaluate_column(
        spark, numeric.log_scale_bucket("x", resolution), "double", values
    )
    assert buckets == sorted(buckets)
    assert len(set(buckets)) == len(values) - 3


def test_csv_round_trip_preserves_fields(spark):
    fragments = ["", "a", " ", ",", '"', '""', "\\", "#", "é", "\t"]
    records = [[a + b, b + a + b, "z"] for a in fragments for b in fragments]
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, quoting=quoting).writerows(records)
    fields = text.split_csv_line("x")
    assert (
        evaluate_column(spark, fields, "string", buffer.getvalue().splitlines())
        == records * 2
    )


def test_split_csv_line_handles_many_fields_and_long_fields(spark):
    lines = [
        '"a",b' + ",x" * 30_000,
        "a,b" + ",x" * 30_000,
        'a,b,"' + 'x""' * 30_000 + '"',
    ]
    first_two = F.slice(text.split_csv_line("x"), 1, 2)
    assert evaluate_column(spark, first_two, "string", lines) == [["a", "b"]] * 3


def test_parse_double_accepts_only_finite_decimals(spark):
    cases = {" -1.5 ": -1.5, "+.5": 0.5, "5.": 5, "1E3": 1000}
    invalid_cases = dict.fromkeys(
        ["NaN", "inf", "1e999", "1d", "0x10", "1\t", "1,5", ""]
    )
    assert_column_results(
        spark, text.parse_as("x", schemas.DOUBLE), "string", cases | invalid_cases
    )


def test_parse_int_accepts_only_integers_in_range(spark):
    cases = {
        " +7 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "7.0": None,
        "1e2": None,
    }
    assert_column_results(spark, text.parse_as("x", schemas.INT), "string", cases)


def test_parse_timestamp_accepts_only_valid_values_in_expected_format(spark):
    invalid_values = [
        "2016-02-30 01:00:00",
        "2016-01-01",
        "2016-01-01 24:00:00",
        "0000-01-01 00:00:00",
    ]
    cases = {"2016-02-29 01:00:00": datetime(2016, 2, 29, 1)} | dict.fromkeys(
        invalid_values
    )
    assert_column_results(
        spark, text.parse_as("x", schemas.TIMESTAMP_NTZ), "string", cases
    )
