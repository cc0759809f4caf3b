"""Test profiling of arbitrary columns and episode detection against hand-computed results."""

from datetime import date

from pyspark.sql.functions import col

from meterspark.functions.timestamps import day_range_predicate
from meterspark.plans.profiling import daily, rollups
from meterspark.plans.profiling.columns import profile_columns
from meterspark.plans.quality.screening import find_high_usage_episodes
from meterspark.schemas import BUILDINGS_SCHEMA, READINGS_TRAIN_SCHEMA
from tests.support import at, frame, collect_sorted_tuples


def test_profile_columns_supports_any_table_and_per_column_bin_counts(spark):
    rows = [
        (1, 5.0, None, 10.0),
        (2, 5.0, None, None),
        (3, 5.0, None, 30.0),
        (9, None, None, 50.0),
    ]
    df = frame(spark, rows, "value int, flat double, blank double, y double")
    profile_df = profile_columns(
        df, "y", {"value": 2, "flat": 4, "blank": 3}, col("value") != 3
    )
    assert collect_sorted_tuples(profile_df) == [
        ("blank", "none", None, None, 3, 30),
        ("flat", "0", 5, 5, 2, 10),
        ("flat", "none", None, None, 1, 50),
        ("value", "0", 1, 2.5, 2, 10),
        ("value", "1", 2.5, 9, 1, 50),
    ]


def test_daily_means_can_be_binned_by_any_rollup_column(spark):
    readings_df = frame(
        spark, [(n, 0, at(n), float(n)) for n in range(4)], READINGS_TRAIN_SCHEMA
    )
    buildings_df = frame(
        spark, [(n, 1, None, None, None, n) for n in range(4)], BUILDINGS_SCHEMA
    )
    rollup_dfs = rollups.aggregate_by_building_day(
        readings_df, buildings_df
    ), rollups.aggregate_by_site_hour(readings_df, buildings_df)
    assert collect_sorted_tuples(
        daily.compute_means_by_quantile_bin(*rollup_dfs, {"floor_count": 2}, {})
    ) == [
        ("floor_count", "0", date(2016, 1, 1), 0.5),
        ("floor_count", "1", date(2016, 1, 1), 2.5),
    ]


def test_day_without_readings_ends_high_usage_episode(spark):
    baseline_rows = [
        (building, 2, at(days=day), 1.0) for building in (1, 2) for day in range(5)
    ]
    high_usage_rows = [
        (3, 2, at(days=day), value)
        for day, value in ((0, 8.0), (1, 20.0), (3, 9.0), (4, 7.9))
    ]
    buildings_df = frame(
        spark, [(1, 0, None, 10), (2, 0, None, 10), (3, 0, None, 20)], BUILDINGS_SCHEMA
    )
    assert collect_sorted_tuples(
        find_high_usage_episodes(
            frame(spark, baseline_rows + high_usage_rows, READINGS_TRAIN_SCHEMA),
            buildings_df,
        )
    ) == [
        (3, "steam", date(2016, 1, 1), date(2016, 1, 2), 2, 10),
        (3, "steam", date(2016, 1, 4), date(2016, 1, 4), 1, 4.5),
    ]


def test_day_range_predicate_merges_ranges_across_smallest_gaps_only(spark):
    days_df = frame(
        spark,
        [(day, at(23, days=day)) for day in range(20)],
        "day int, ts timestamp_ntz",
    )
    start_epoch_day = (date(2016, 1, 1) - date(1970, 1, 1)).days
    predicate = day_range_predicate(
        [start_epoch_day + day for day in (1, 3, 9, 10, 18)], max_ranges=3
    )
    assert [day for day, _ in collect_sorted_tuples(days_df.filter(predicate))] == [
        1,
        2,
        3,
        9,
        10,
        18,
    ]
    assert days_df.filter(day_range_predicate([])).isEmpty()
