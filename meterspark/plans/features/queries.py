"""Entry points for the feature engineering jobs."""

from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from meterspark.functions.timestamps import is_on_the_hour
from meterspark.operators.meters import clean_rows
from meterspark.operators.reshaping import union_with_label
from meterspark.operators.timeseries import add_lags_across_gaps
from meterspark.plans.datasets.combining import build_wide_table, build_wide_test_table
from meterspark.plans.features import calendars, categories
from meterspark.plans.weather.preparation import LAG_HOURS, estimate_hour_offsets
from meterspark.schemas import METER_KEY
from meterspark.sources.tables import TEST_TABLES, TRAIN_TABLES, Tables

CALENDAR_STEPS = ("time_segments", "cyclic_time", "holiday", "weekend")


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each test row's date, time segments, and weekend and holiday flags from raw ``ts``."""
    timestamps_df = Tables(spark, data_dir).readings("test").select("row_id", "ts")
    return calendars.add_calendar_features(timestamps_df).drop("ts")


def flag_site_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings whose local date is a holiday at their site."""
    tables = Tables(spark, data_dir)
    offsets = estimate_hour_offsets(tables.weather())
    return calendars.add_site_holiday_flag(
        tables.readings(), tables.buildings(), offsets, tables.read("site_holidays")
    )


def hourly_reading_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's hourly consumption with lags of one to three hours."""
    valid_readings = (
        Tables(spark, data_dir).readings().dropna().filter(is_on_the_hour())
    )
    hourly_df = valid_readings.groupBy(*METER_KEY, "ts").agg(
        avg("meter_reading").alias("reading")
    )
    return add_lags_across_gaps(hourly_df, METER_KEY, "reading", LAG_HOURS)


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted levels and integer codes of the buildings' ``primary_use`` column."""
    category_index = categories.build_category_index(
        Tables(spark, data_dir).buildings(), "primary_use"
    )
    return category_index.withColumnRenamed("row_count", "building_count")


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading to one of eight equal-frequency bins by its building's floor area."""
    tables = Tables(spark, data_dir)
    return categories.bin_by_floor_area(
        tables.readings().drop("meter_reading"), tables.buildings()
    )


def _build_clean_training_table(tables: Tables, **options) -> DataFrame:
    readings, buildings, weather = tables.inputs("train")
    return build_wide_table(clean_rows(readings), buildings, weather, **options)
