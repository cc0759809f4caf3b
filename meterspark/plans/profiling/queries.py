"""Profiling jobs that run on a data directory. Each job prepares only the inputs it needs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from meterspark.concurrency import run_concurrently
from meterspark.operators.distributions import estimate_daily_density
from meterspark.operators.meters import is_faulty
from meterspark.operators.reshaping import union_with_label
from meterspark.operators.timeseries import add_lags
from meterspark.plans.datasets.combining import join_weather, build_wide_table
from meterspark.plans.profiling import (
    daily,
    meters,
    rollups,
    shapes,
    sketches,
    weather_effects,
)
from meterspark.plans.profiling.columns import profile_columns
from meterspark.plans.profiling.report import build_profiling_report
from meterspark.plans.weather.preparation import (
    EXPLORED_LAG_MEASURES,
    LAG_HOURS,
    impute,
    estimate_hour_offsets,
)
from meterspark.schemas import (
    BIGINT,
    SITE_KEY,
    SPLITS,
    STRING,
    WEATHER_MEASURES,
    build_schema,
)
from meterspark.sources.storage import materialize, summary_job
from meterspark.sources.summaries import create_summary_df
from meterspark.sources.tables import Tables

PRECIPITATION_COLUMN = "precip_depth_1_hr"
REPORT_SIZES_SCHEMA = build_schema(report=STRING, row_count=BIGINT)


def daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean of the raw and log-transformed readings."""
    return daily.compute_daily_means(Tables(spark, data_dir).readings())


def daily_mean_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean per meter type, with and without faulty meters."""
    return daily.compute_means_by_meter_type(Tables(spark, data_dir).readings())


def daily_mean_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean reading per site, excluding faulty meters."""
    return daily.by_site(_build_building_day_rollup(Tables(spark, data_dir)))


def daily_mean_by_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean of clean readings per meter type and primary use."""
    tables = Tables(spark, data_dir)
    return daily.compute_means_by_primary_use(tables.readings(), tables.buildings())


@summary_job
def daily_mean_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean reading by local hour, weekday and month."""
    tables = Tables(spark, data_dir)
    return daily.compute_means_by_time_segment(
        _build_site_hour_rollup(tables), estimate_hour_offsets(tables.weather())
    )


@summary_job
def daily_mean_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consumption on holidays, weekends and working days, by local date."""
    tables = Tables(spark, data_dir)
    return daily.compute_means_by_day_type(
        _build_site_hour_rollup(tables), estimate_hour_offsets(tables.weather())
    )


@summary_job
def daily_mean_by_quantile_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean reading per quantile bin of the building and weather variables."""
    return daily.compute_means_by_quantile_bin(
        *_materialize_rollups(Tables(spark, data_dir), list(daily.WEATHER_BIN_COUNTS))
    )


@summary_job
def daily_mean_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean reading for fixed bands of floor count and precipitation."""
    tables = Tables(spark, data_dir)
    return daily.compute_means_by_band(
        _build_building_day_rollup(tables),
        _build_weather_hour_rollup(tables, [PRECIPITATION_COLUMN]),
    )


@summary_job
def daily_mean_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of the daily mean for each local hour, weekday and month."""
    return daily.compute_time_segment_densities(daily_mean_by_segment(spark, data_dir))


@summary_job
def daily_mean_density_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of the daily mean in each quantile bin and each band."""
    rollup_dfs = _materialize_rollups(Tables(spark, data_dir), WEATHER_MEASURES)
    means = daily.compute_means_by_quantile_bin(*rollup_dfs).union(
        daily.compute_means_by_band(*rollup_dfs)
    )
    return estimate_daily_density(means, ["variable_name", "bin"], "mean_reading")


@summary_job
def daily_mean_density_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of the daily mean by holiday status and by weekend status."""
    return daily.compute_day_type_densities(daily_mean_by_day_type(spark, data_dir))


@summary_job
def floor_area_by_age_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean floor area per age bin, to check if size explains newer buildings' usage."""
    return daily.compute_floor_area_by_age(
        materialize(_build_building_day_rollup(Tables(spark, data_dir)))
    )


@summary_job
def floor_area_density_by_age_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of the daily mean floor area in each building age bin."""
    return estimate_daily_density(
        floor_area_by_age_bin(spark, data_dir), ["age_bin"], "mean_square_feet"
    )


@summary_job
def profile_numeric_columns(
    spark: SparkSession, data_dir: str, bin_count: int = 8
) -> DataFrame:
    """Compute the mean clean reading per quantile bin of each numeric feature in the wide table."""
    wide_df = build_wide_table(*Tables(spark, data_dir).inputs())
    feature_schema = wide_df.drop("building_id", "site_id", "meter_reading").schema
    bin_counts = {
        field.name: bin_count
        for field in feature_schema
        if isinstance(field.dataType, NumericType)
    }
    return profile_columns(
        wide_df, "meter_reading", bin_counts, counted=~is_faulty(wide_df)
    )


def reading_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms showing the skew of the readings before and after a log transform."""
    return shapes.compute_reading_histograms(Tables(spark, data_dir).readings())


def histogram_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reading histograms per meter type using shared bins."""
    return shapes.compute_meter_type_histograms(Tables(spark, data_dir).readings())


@summary_job
def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of raw and transformed building and weather features of clean readings."""
    return shapes.compute_variable_histograms(
        *_materialize_rollups(Tables(spark, data_dir), WEATHER_MEASURES)
    )


@summary_job
def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each meter type's daily means and for building floor area."""
    tables = Tables(spark, data_dir)
    return shapes.compute_overview_box_stats(
        daily.compute_means_by_meter_type(tables.readings()), tables.buildings()
    )


def building_meter_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the meter types and metadata of each building that has readings."""
    tables = Tables(spark, data_dir)
    return meters.build_meter_inventory(tables.readings(), tables.buildings())


@summary_job
def reading_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's exact median, mean and maximum, plus the median of its meter type."""
    return meters.compute_summary_statistics(Tables(spark, data_dir).readings())


def top_steam_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten buildings with the highest mean steam reading."""
    return meters.get_top_buildings(Tables(spark, data_dir).readings(), "steam")


def large_building_steam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the steam readings of all buildings larger than the suspect building."""
    tables = Tables(spark, data_dir)
    cohort = meters.get_larger_building_readings(tables.readings(), tables.buildings())
    return cohort.select(
        "building_id", "ts", col("meter_reading").alias("steam_reading")
    )


def building_vs_rest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the suspect building's daily steam usage with that of all other buildings."""
    return meters.compare_with_other_meters(Tables(spark, data_dir).readings())


@summary_job
def building_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the suspect building's steam readings with those of its peers by site and size."""
    tables = Tables(spark, data_dir)
    return meters.compare_with_peers(tables.readings(), tables.buildings())


@summary_job
def top_precipitation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten precipitation values by clean reading count, to expose error codes."""
    weather_hours = _build_weather_hour_rollup(
        Tables(spark, data_dir), [PRECIPITATION_COLUMN]
    )
    return weather_effects.find_most_common_values(weather_hours, PRECIPITATION_COLUMN)


@summary_job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of readings, building attributes and weather measures."""
    readings, buildings, weather = Tables(spark, data_dir).inputs()
    return weather_effects.compute_variable_correlations(
        readings, buildings, materialize(impute(weather))
    )


@summary_job
def lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate readings with weather measures lagged by up to three hours."""
    readings, buildings, weather = Tables(spark, data_dir).inputs()
    lagged_weather = _materialize_lagged_weather(weather, EXPLORED_LAG_MEASURES)
    return weather_effects.compute_lag_correlations(readings, buildings, lagged_weather)


@summary_job
def temperature_lag_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each meter's readings with air temperature at each lag."""
    readings, buildings, weather = Tables(spark, data_dir).inputs()
    lagged_weather = _materialize_lagged_weather(weather, ["air_temperature"])
    return weather_effects.compute_temperature_correlations(
        readings, buildings, lagged_weather
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reading percentiles per site and meter type in a single pass."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_site_quantiles(tables.readings(), tables.buildings())


def approx_active_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily rows and approximate buildings and meters per split, to spot coverage changes."""
    tables = Tables(spark, data_dir)
    activity_by_split = {
        split: sketches.estimate_daily_activity(tables.readings(split))
        for split in SPLITS
    }
    return union_with_label("split", activity_by_split)


def approx_frequent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent values per meter type, e.g. zeros, error codes and stuck values."""
    return sketches.find_frequent_values(Tables(spark, data_dir).readings())


@summary_job
def exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all report profiles, resuming any interrupted run, and return their row counts."""
    profiles = build_profiling_report(Tables(spark, data_dir), output)
    labeled_df = union_with_label(
        "report", {name: df.select() for name, df in profiles.items()}
    )
    row_counts = dict(labeled_df.groupBy("report").count().collect())
    return create_summary_df(
        spark,
        [(name, row_counts.get(name, 0)) for name in profiles],
        REPORT_SIZES_SCHEMA,
    )


def _build_building_day_rollup(tables: Tables) -> DataFrame:
    return rollups.aggregate_by_building_day(tables.readings(), tables.buildings())


def _build_site_hour_rollup(tables: Tables) -> DataFrame:
    return rollups.aggregate_by_site_hour(tables.readings(), tables.buildings())


def _build_weather_hour_rollup(tables: Tables, measures: Sequence[str]) -> DataFrame:
    return join_weather(
        _build_site_hour_rollup(tables), materialize(impute(tables.weather(), measures))
    )


def _materialize_rollups(tables: Tables, measures: Sequence[str]) -> list[DataFrame]:
    return run_concurrently(
        tables.spark,
        lambda: materialize(_build_building_day_rollup(tables)),
        lambda: materialize(_build_weather_hour_rollup(tables, measures)),
    )


def _materialize_lagged_weather(
    weather: DataFrame, measures: Sequence[str]
) -> DataFrame:
    return materialize(
        add_lags(impute(weather, measures), SITE_KEY, measures, LAG_HOURS)
    )
