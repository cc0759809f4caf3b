"""Test hourly grids, imputation, lags and clock offsets against hand-computed results."""

import pytest
from pyspark.sql.functions import count, count_if

from meterspark.operators.timeseries import (
    add_lags,
    add_missing_hours,
    find_flat_runs,
    find_gaps,
)
from meterspark.plans.weather.preparation import clock_offsets, impute, localize
from meterspark.schemas import SITE_KEY, WEATHER_SCHEMA
from tests.support import at, frame, collect_sorted_tuples


@pytest.fixture
def reports(spark):
    rows = [
        (0, at(0), 10.0),
        (0, at(3), 13.0, 4.0, None, 5.0),
        (1, at(0), 20.0),
        (1, at(0), 19.0),
        (1, at(1.5), 99.0),
        (2, at(2), 30.0),
        (3, None, 99.0),
    ]
    return frame(spark, rows, WEATHER_SCHEMA)


def test_add_missing_hours_fills_grid_per_site_and_keeps_duplicates(reports):
    hourly_df = add_missing_hours(reports, SITE_KEY)
    counts_df = hourly_df.groupBy("site_id").agg(count("*"), count_if("is_observed"))
    assert collect_sorted_tuples(counts_df) == [
        (0, 24, 2),
        (1, 25, 2),
        (2, 24, 1),
        (3, 24, 0),
    ]


def test_impute_forward_fills_from_first_hour_mean(reports):
    hourly_rows = (
        add_lags(impute(reports), SITE_KEY, ["air_temperature"], 1)
        .orderBy("ts")
        .collect()
    )

    def get_first_values(site, column):
        return [row[column] for row in hourly_rows if row.site_id == site][:5]

    assert get_first_values(0, "air_temperature") == [10, 10, 10, 13, 13]
    assert get_first_values(1, "air_temperature") == [20, 20, 20, 20, 20]
    assert get_first_values(2, "air_temperature") == [15, 15, 30, 30, 30]
    assert get_first_values(3, "air_temperature") == [15, 15, 15, 15, 15]
    assert get_first_values(0, "cloud_coverage") == [None, None, None, 4, 4]
    assert get_first_values(0, "precip_depth_1_hr") == [0, 0, 0, 5, 5]
    assert get_first_values(0, "air_temperature_lag_1") == [None, 10, 10, 10, 13]


@pytest.mark.parametrize("column", ["site_id", "ts"])
def test_missing_key_column_raises_error(reports, column):
    with pytest.raises(ValueError, match=column):
        impute(reports.drop(column))
    with pytest.raises(ValueError, match=column):
        add_missing_hours(reports.drop(column), SITE_KEY)


def test_clock_offset_uses_earliest_peak_temperature_hour(spark):
    peak_temps = {(1, 19): 5.0, (2, 0): 5.0, (3, 19): 5.0, (3, 20): 5.0 + 1e-12}
    rows = [
        (site, at(hour), peak_temps.get((site, hour), 1.0))
        for site in (1, 2, 3)
        for hour in range(24)
    ]
    hourly_df = frame(spark, [*rows, (4, at())], WEATHER_SCHEMA)
    assert collect_sorted_tuples(clock_offsets(hourly_df)) == [
        (1, 19, 5),
        (2, 0, -14),
        (3, 19, 5),
    ]
    assert (3, 20, 6) in collect_sorted_tuples(clock_offsets(hourly_df, keep_ties=True))


def test_localize_overwrites_existing_offset(spark):
    df = frame(
        spark,
        [(1, at(2), 99), (2, at(2), 99)],
        "site_id long, ts timestamp_ntz, hour_offset int",
    )
    localized_df = localize(df, frame(spark, [(1, 5)], "site_id long, hour_offset int"))
    assert collect_sorted_tuples(localized_df) == [
        (1, at(2), 5, at(-3), 12, 3, 21),
        (2, at(2), *[None] * 5),
    ]


def test_gaps_are_found_at_every_bitmask_position(spark):
    rows = [
        (key, at(hour)) for key in range(1, 131) for hour in range(132) if hour != key
    ]
    gaps_df = find_gaps(frame(spark, rows, "key int, ts timestamp_ntz"), ["key"])
    assert collect_sorted_tuples(gaps_df) == [
        (key, at(key), at(key), 1) for key in range(1, 131)
    ]


@pytest.mark.parametrize("length", [5, 24])
def test_flat_runs_are_found_at_every_alignment(spark, length):
    rows = [
        (
            start,
            run_length,
            at(hour),
            0.5 if start <= hour < start + run_length else float(hour),
        )
        for start in range(24)
        for run_length in (length - 1, length)
        for hour in range(50)
    ]
    series_df = frame(
        spark, rows, "first int, length int, ts timestamp_ntz, value double"
    )
    assert collect_sorted_tuples(
        find_flat_runs(series_df, ["first", "length"], "value", length)
    ) == [
        (start, length, at(start), at(start + length - 1), length, 0.5)
        for start in range(24)
    ]
