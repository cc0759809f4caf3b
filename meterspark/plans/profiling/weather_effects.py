"""Correlations of consumption with weather and building attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct

from meterspark.functions.meters import is_known_meter
from meterspark.operators.correlation import (
    correlate,
    correlate_with_lookup,
    pearson_aggregates,
)
from meterspark.operators.meters import join_building_metadata, decode_meter
from meterspark.operators.ordering import top_k
from meterspark.operators.timeseries import lag_column_name
from meterspark.plans.datasets.combining import join_weather
from meterspark.plans.weather.preparation import EXPLORED_LAG_MEASURES, LAG_HOURS
from meterspark.schemas import METER_KEY, SITE_HOUR_KEY, WEATHER_MEASURES

BUILDING_MEASURES = ("square_feet", "year_built", "floor_count")
LAGS = range(LAG_HOURS + 1)


def compute_variable_correlations(
    readings: DataFrame, buildings: DataFrame, hourly_weather: DataFrame
) -> DataFrame:
    """Correlate readings, building measures and the materialized ``hourly_weather``."""
    enriched_df = join_building_metadata(
        readings, buildings, "site_id", *BUILDING_MEASURES
    )
    joined_df = join_weather(
        enriched_df, hourly_weather.select(*SITE_HOUR_KEY, *WEATHER_MEASURES)
    )
    return correlate(
        joined_df, ["meter_reading", *BUILDING_MEASURES, *WEATHER_MEASURES]
    )


def compute_lag_correlations(
    readings: DataFrame, buildings: DataFrame, lagged_weather: DataFrame
) -> DataFrame:
    """Correlate readings and the weather measures in ``EXPLORED_LAG_MEASURES`` at each lag."""
    lag_columns = [
        lag_column_name(measure, lag)
        for measure in EXPLORED_LAG_MEASURES
        for lag in LAGS
    ]
    readings_with_site = join_building_metadata(readings, buildings, "site_id")
    return correlate_with_lookup(
        readings_with_site,
        "meter_reading",
        lagged_weather.select(*SITE_HOUR_KEY, *lag_columns),
        SITE_HOUR_KEY,
    )


def compute_temperature_correlations(
    readings: DataFrame, buildings: DataFrame, lagged_weather: DataFrame
) -> DataFrame:
    """Correlate each meter's readings with hourly air temperature at each lag."""
    readings_with_site = join_building_metadata(
        readings.filter(is_known_meter()), buildings, "site_id"
    )
    lag_aggregates = [
        struct(
            lit(lag).alias("lag_hours"),
            *pearson_aggregates(
                "meter_reading", lag_column_name("air_temperature", lag)
            ),
        )
        for lag in LAGS
    ]
    joined_df = join_weather(readings_with_site, lagged_weather, by_site=True)
    meter_correlations = joined_df.groupBy(*METER_KEY).agg(
        array(*lag_aggregates).alias("lags")
    )
    return decode_meter(meter_correlations.select(*METER_KEY, inline("lags")))


def find_most_common_values(
    weather_hours: DataFrame, measure: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` values of a weather measure by number of clean readings."""
    frequencies = (
        weather_hours.filter((col("clean_rows") > 0) & isnotnull(measure))
        .groupBy(measure)
        .agg(F.sum("clean_rows").alias("row_count"))
    )
    return top_k(frequencies, k, col("row_count"), measure)
