"""Daily mean consumption broken down by each candidate explanatory dimension.

``building_days`` and ``site_hours`` are the rollups returned by ``aggregate_by_building_day`` and
``aggregate_by_site_hour``. ``weather_hours`` is ``site_hours`` joined with the imputed weather.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    log1p,
    try_divide,
    weekday,
    when,
)

from meterspark.functions.bands import (
    FLOOR_COUNT_BANDS,
    PRECIPITATION_PROFILE_BANDS,
    band_label,
    quantile_bin,
)
from meterspark.functions.day_types import is_holiday, is_weekend
from meterspark.functions.meters import is_known_meter
from meterspark.functions.timestamps import date_of
from meterspark.operators.distributions import estimate_daily_density
from meterspark.operators.meters import (
    join_building_metadata,
    clean_rows,
    decode_meter,
    is_faulty,
)
from meterspark.operators.quantiles import compute_quantile_edges
from meterspark.plans.profiling.rollups import (
    compute_clean_means,
    filter_clean_dated_rows,
)
from meterspark.plans.weather.preparation import localize

# The number of equal-frequency bins for each variable.
BUILDING_BIN_COUNTS = {"square_feet": 8, "building_age": 6}
WEATHER_BIN_COUNTS = {
    "air_temperature": 10,
    "cloud_coverage": 4,
    "dew_temperature": 10,
    "sea_level_pressure": 8,
    "wind_direction": 8,
    "wind_speed": 8,
}
TIME_SEGMENT_COLUMNS = ("hour", "dayofweek", "month")
CLEAN_TOTAL_COLUMNS = ["dt", "clean_rows", "clean_count", "clean_sum"]


def compute_daily_means(readings: DataFrame) -> DataFrame:
    """Compute the mean reading and mean log1p reading per date, including faulty meters."""
    return (
        _filter_and_add_date(readings)
        .groupBy("dt")
        .agg(
            avg("meter_reading").alias("mean_reading"),
            avg(log1p("meter_reading")).alias("mean_log1p"),
        )
    )


def compute_means_by_meter_type(readings: DataFrame) -> DataFrame:
    """Compute the daily mean per meter type, with and without faulty meters."""
    clean_reading = when(~is_faulty(readings), col("meter_reading"))
    return decode_meter(
        _filter_and_add_date(readings)
        .filter(is_known_meter())
        .groupBy("meter", "dt")
        .agg(
            avg("meter_reading").alias("mean_reading"),
            avg(clean_reading).alias("mean_clean_reading"),
        )
    )


def compute_means_by_primary_use(
    readings: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Compute the daily mean of clean readings per meter type and primary use."""
    daily_meter_totals = (
        _filter_and_add_date(clean_rows(readings))
        .filter(is_known_meter())
        .groupBy("building_id", "meter", "dt")
        .agg(
            F.sum("meter_reading").alias("total"), count("meter_reading").alias("count")
        )
    )
    return decode_meter(
        join_building_metadata(
            daily_meter_totals,
            buildings.dropna(subset="primary_use"),
            "primary_use",
            how="inner",
        )
        .groupBy("meter", "primary_use", "dt")
        .agg(try_divide(F.sum("total"), F.sum("count")).alias("mean_reading"))
    )


def by_site(building_days: DataFrame) -> DataFrame:
    """Compute the daily mean of clean readings per site."""
    return compute_clean_means(
        building_days.filter(isnotnull("site_id")), "site_id", "dt"
    )


def compute_means_by_time_segment(
    site_hours: DataFrame, offsets: DataFrame
) -> DataFrame:
    """Compute the mean of clean readings per raw date for each local hour, weekday and month."""
    segments_df = _localize_site_hours(site_hours, offsets).unpivot(
        CLEAN_TOTAL_COLUMNS, list(TIME_SEGMENT_COLUMNS), "segment", "segment_value"
    )
    return compute_clean_means(segments_df, "segment", "segment_value", "dt")


def compute_means_by_day_type(site_hours: DataFrame, offsets: DataFrame) -> DataFrame:
    """Compute the mean of clean readings per local date, with holiday and weekend flags."""
    daily_means = compute_clean_means(
        _localize_site_hours(site_hours, offsets),
        date_of("ts_local").alias("local_date"),
    )
    return daily_means.select(
        "local_date",
        is_holiday("local_date").alias("is_holiday"),
        is_weekend(weekday("local_date")).alias("is_weekend"),
        "mean_reading",
    )


def compute_means_by_quantile_bin(
    building_days: DataFrame,
    weather_hours: DataFrame,
    building_bins: Mapping[str, int] = BUILDING_BIN_COUNTS,
    weather_bins: Mapping[str, int] = WEATHER_BIN_COUNTS,
) -> DataFrame:
    """Compute the daily mean of clean readings per equal-frequency bin of the given columns.

    Bin edges are computed from all rows, including faulty ones. Both rollups are scanned more than
    once.
    """
    combined_df = building_days.unionByName(weather_hours, allowMissingColumns=True)
    edges = compute_quantile_edges(
        combined_df, {**building_bins, **weather_bins}, "all_rows"
    )
    binned_dfs = [
        _unpivot_labels(
            rollup,
            "bin",
            {name: quantile_bin(name, edges[name]) for name in bin_counts},
        )
        for rollup, bin_counts in (
            (building_days, building_bins),
            (weather_hours, weather_bins),
        )
        if bin_counts
    ]
    return compute_clean_means(
        reduce(DataFrame.union, binned_dfs), "variable_name", "bin", "dt"
    )


def compute_means_by_band(
    building_days: DataFrame, weather_hours: DataFrame
) -> DataFrame:
    """Compute the daily mean of clean readings per floor count band and per precipitation band."""
    floor_labels = {"floor_count": band_label("floor_count", FLOOR_COUNT_BANDS)}
    rain_labels = {
        "precip_depth_1_hr": band_label(
            "precip_depth_1_hr", PRECIPITATION_PROFILE_BANDS
        )
    }
    banded_df = _unpivot_labels(building_days, "band", floor_labels).union(
        _unpivot_labels(weather_hours, "band", rain_labels)
    )
    return compute_clean_means(banded_df, "variable_name", "band", "dt")


def compute_floor_area_by_age(building_days: DataFrame) -> DataFrame:
    """Compute daily mean floor area per equal-frequency age bin, weighted by clean row count."""
    age_col = "building_age"
    edges = compute_quantile_edges(
        building_days, {age_col: BUILDING_BIN_COUNTS[age_col]}, "all_rows"
    )[age_col]
    weighted_area_sum = F.sum(col("square_feet").cast("double") * col("clean_rows"))
    return (
        filter_clean_dated_rows(building_days)
        .filter(isnotnull("square_feet"))
        .groupBy(quantile_bin(age_col, edges).alias("age_bin"), "dt")
        .agg((weighted_area_sum / F.sum("clean_rows")).alias("mean_square_feet"))
    )


def compute_time_segment_densities(segment_means: DataFrame) -> DataFrame:
    """Estimate the density of ``compute_means_by_time_segment`` per hour, weekday and month."""
    return estimate_daily_density(
        segment_means, ["segment", "segment_value"], "mean_reading"
    )


def compute_day_type_densities(day_type_means: DataFrame) -> DataFrame:
    """Estimate the density of ``compute_means_by_day_type`` per holiday and weekend flag value."""
    flags_df = day_type_means.unpivot(
        "mean_reading", ["is_holiday", "is_weekend"], "flag", "flag_value"
    )
    return estimate_daily_density(flags_df, ["flag", "flag_value"], "mean_reading")


def _filter_and_add_date(readings: DataFrame) -> DataFrame:
    return readings.filter(isnotnull("ts")).withColumn("dt", date_of())


def _localize_site_hours(site_hours: DataFrame, offsets: DataFrame) -> DataFrame:
    return localize(site_hours, offsets).filter(isnotnull("ts_local"))


def _unpivot_labels(
    rollup: DataFrame, label_col: str, labels: Mapping[str, Column]
) -> DataFrame:
    """Unpivot to one row per rollup row and variable, with the label in ``label_col``."""
    return rollup.withColumns(labels).unpivot(
        CLEAN_TOTAL_COLUMNS, list(labels), "variable_name", label_col
    )
