"""Weather jobs that run against a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterspark.concurrency import run_concurrently_by_name
from meterspark.operators.reshaping import union_with_label
from meterspark.operators.timeseries import (
    add_lags,
    add_missing_hours,
    build_hourly_grid,
    get_full_day_span,
)
from meterspark.plans.weather import audits
from meterspark.plans.weather.preparation import (
    EXPLORED_LAG_MEASURES,
    LAGGED_MEASURES,
    LAG_HOURS,
    clock_offsets,
    impute,
    localize,
)
from meterspark.schemas import SITE_KEY, SPLITS
from meterspark.sources.storage import materialize
from meterspark.sources.tables import Tables


def fill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each site's training reports to a full hourly grid, flagging the observed rows."""
    return add_missing_hours(Tables(spark, data_dir).weather(), SITE_KEY)


def lag_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lags to the unimputed training weather on an hourly grid, so gaps never shift a lag."""
    weather = Tables(spark, data_dir).weather()
    grid = build_hourly_grid(
        weather, SITE_KEY, LAGGED_MEASURES, get_full_day_span(weather)
    ).drop("is_observed")
    return add_lags(grid, SITE_KEY, LAGGED_MEASURES, LAG_HOURS)


def impute_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each split's weather to produce a gap-free hourly series per site."""
    return union_with_label("split", _apply_per_split(Tables(spark, data_dir), impute))


def site_clock_offsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each site's clock offset from its temperature peak and save it for use with any split."""
    tables = Tables(spark, data_dir)
    offsets_location = tables.output(output, "weather_train") / "site_offsets"
    return offsets_location.stage(
        lambda: clock_offsets(impute(tables.weather(), ["air_temperature"]))
    )


def localize_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and lag both splits' weather, and add the local time using the training offsets."""
    imputed = _apply_per_split(Tables(spark, data_dir), impute)
    lagged = {
        split: add_lags(hourly_weather, SITE_KEY, EXPLORED_LAG_MEASURES, LAG_HOURS)
        for split, hourly_weather in imputed.items()
    }
    return localize(
        union_with_label("split", lagged), materialize(clock_offsets(imputed["train"]))
    )


def hourly_temperature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's daily temperature curve before and after conversion to local time."""
    return audits.compute_raw_and_local_curves(
        impute(Tables(spark, data_dir).weather(), ["air_temperature"])
    )


def compare_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily mean weather of the training and test periods."""
    return audits.compare_daily_means(_apply_per_split(Tables(spark, data_dir), impute))


def weather_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count and percentage of each raw weather column."""
    return union_with_label(
        "split", _apply_per_split(Tables(spark, data_dir), audits.null_profile)
    )


def weather_coverage_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's report count and time range, to check that coverage is consistent."""
    return audits.compute_site_coverage(Tables(spark, data_dir).weather())


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the imputed weather was observed, and the maximum forward-fill age."""
    return union_with_label(
        "split", _apply_per_split(Tables(spark, data_dir), audits.imputation_sources)
    )


def weather_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift between each site's training and test weather."""
    tables = Tables(spark, data_dir)
    return audits.compute_drift(tables.weather("train"), tables.weather("test"))


def weather_outliers_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the test reports that are outliers relative to their site's training weather."""
    tables = Tables(spark, data_dir)
    return audits.find_outlier_reports(
        tables.weather("test"), baseline=tables.weather("train")
    )


def _apply_per_split(
    tables: Tables, transform: Callable[[DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    return run_concurrently_by_name(
        tables.spark, SPLITS, lambda split: transform(tables.weather(split))
    )
