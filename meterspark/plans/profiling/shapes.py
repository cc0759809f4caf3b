"""Histogram and box plot statistics for exploratory analysis."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log, log1p

from meterspark.functions.meters import is_known_meter
from meterspark.functions.numeric import safe_sqrt
from meterspark.operators.distributions import Bins, compute_histograms, compute_bins
from meterspark.operators.meters import decode_meter
from meterspark.operators.quantiles import compute_box_plot_stats
from meterspark.sources.storage import materialize

# The number of histogram bins for each variable.
READING_BIN_COUNTS = {"meter_reading": 50, "meter_reading_log1p": 50}
BUILDING_BIN_COUNTS = {
    "square_feet": 50,
    "square_feet_log": 50,
    "floor_count": 25,
    "floor_count_log1p": 25,
    "building_age": 20,
}
WEATHER_BIN_COUNTS = {
    "air_temperature": 12,
    "cloud_coverage": 10,
    "dew_temperature": 12,
    "precip_depth_1_hr": 20,
    "sea_level_pressure": 20,
    "wind_direction": 20,
    "wind_speed": 20,
    "wind_speed_sqrt": 25,
}
# Shared bins that make histograms comparable across meter types.
COMMON_BINS = {
    "meter_reading": Bins(14, -20.0, 500.0),
    "meter_reading_log1p": Bins(29, 0.0, 18.0),
}


def compute_reading_histograms(readings: DataFrame) -> DataFrame:
    """Compute histograms of the raw and log-transformed readings, each over its own range."""
    readings_with_log = _add_log_reading(readings)
    return compute_histograms(
        readings_with_log, compute_bins(readings_with_log, READING_BIN_COUNTS)
    )


def compute_meter_type_histograms(readings: DataFrame) -> DataFrame:
    """Compute reading histograms per meter type using shared bins."""
    readings_with_log = _add_log_reading(readings.filter(is_known_meter()))
    return decode_meter(compute_histograms(readings_with_log, COMMON_BINS, ["meter"]))


def compute_variable_histograms(
    building_days: DataFrame,
    weather_hours: DataFrame,
    building_bins: Mapping[str, int] = BUILDING_BIN_COUNTS,
    weather_bins: Mapping[str, int] = WEATHER_BIN_COUNTS,
) -> DataFrame:
    """Compute histograms of the given rollup columns, weighted by the number of clean readings."""
    building_features = building_days.withColumns(
        {
            "square_feet_log": log("square_feet"),
            "floor_count_log1p": log1p("floor_count"),
        }
    )
    weather_features = weather_hours.withColumn(
        "wind_speed_sqrt", safe_sqrt("wind_speed")
    )

    def compute_weighted_histograms(
        rollup: DataFrame, bin_counts: Mapping[str, int]
    ) -> DataFrame:
        clean_df = rollup.filter(col("clean_rows") > 0)
        return compute_histograms(
            clean_df, compute_bins(clean_df, bin_counts), weight="clean_rows"
        )

    histogram_specs = (building_features, building_bins), (
        weather_features,
        weather_bins,
    )
    return reduce(
        DataFrame.union,
        [
            compute_weighted_histograms(rollup, bins)
            for rollup, bins in histogram_specs
            if bins
        ],
    )


def compute_overview_box_stats(
    meter_means: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Compute box plot statistics for each meter type's daily means and for building floor area."""
    daily_means = meter_means.select(
        col("meter_type").alias("series"), col("mean_reading").alias("value")
    )
    floor_areas = buildings.select(lit("square_feet"), "square_feet")
    return compute_box_plot_stats(
        materialize(daily_means.union(floor_areas)), ["series"], "value"
    )


def _add_log_reading(readings: DataFrame) -> DataFrame:
    return readings.withColumn("meter_reading_log1p", log1p("meter_reading"))
