"""Convert raw weather reports into gap-free hourly series, and estimate each site's local time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, hour, lit

from meterspark.functions.timestamps import add_hours, timestamp_literal, time_segments
from meterspark.operators.blocks import colocate_small_groups
from meterspark.operators.joins import lookup
from meterspark.operators.timeseries import (
    HourSpan,
    forward_fill,
    build_hourly_grid,
    get_full_day_span,
)
from meterspark.schemas import SITE_KEY, WEATHER_MEASURES, require_columns
from meterspark.sources.storage import materialize

# The measures used as lag features in the model, and the maximum lag.
LAGGED_MEASURES = ("air_temperature", "dew_temperature", "sea_level_pressure")
LAG_HOURS = 3
# The exploratory analysis also lags the wind measures.
EXPLORED_LAG_MEASURES = (*LAGGED_MEASURES, "wind_direction", "wind_speed")

# The local hour at which the air temperature is assumed to peak.
WARMEST_LOCAL_HOUR = 14
# Hourly means within this tolerance of the maximum count as ties.
PEAK_TOLERANCE = 1e-9
# Initial values for measures that no site reports in the first hour: no report means no rain.
DEFAULT_INITIAL_VALUES = {"precip_depth_1_hr": 0.0}


def impute(weather: DataFrame, measures: Sequence[str] = WEATHER_MEASURES) -> DataFrame:
    """Return one row per site and hour over the table's full days, with ``measures`` forward-filled.

    Hours before a site first reports a measure take the value from ``compute_initial_values``.
    """
    require_columns(weather, [*SITE_KEY, "ts", *measures])
    span = get_full_day_span(weather)
    grid = build_hourly_grid(
        colocate_small_groups(weather, SITE_KEY), SITE_KEY, measures, span
    ).drop("is_observed")
    initial_values = compute_initial_values(weather, measures, span)
    return forward_fill(grid, SITE_KEY, measures).withColumns(
        {name: coalesce(name, lit(value)) for name, value in initial_values.items()}
    )


def compute_initial_values(
    weather: DataFrame, measures: Sequence[str], span: HourSpan
) -> dict[str, float]:
    """Return each measure's mean across sites in the span's first hour, else its default, if any."""
    first_hour = weather.filter(col("ts") == timestamp_literal(span.first))
    per_site = first_hour.groupBy(*SITE_KEY).agg(
        *[F.max(name).alias(name) for name in measures]
    )
    means = per_site.agg(*[avg(name) for name in measures]).first()
    defaults = {
        name: value
        for name, value in DEFAULT_INITIAL_VALUES.items()
        if name in measures
    }
    return defaults | {
        name: mean for name, mean in zip(measures, means) if mean is not None
    }


def compute_temperature_curves(imputed: DataFrame) -> DataFrame:
    """Return each site's ``mean_air_temperature`` by ``hour`` of day, with the peak hours flagged."""
    hourly_means = (
        imputed.filter(col("air_temperature").isNotNull())
        .groupBy(*SITE_KEY, hour("ts").alias("hour"))
        .agg(avg("air_temperature").alias("mean_air_temperature"))
    )
    site_max = F.max("mean_air_temperature").over(Window.partitionBy(*SITE_KEY))
    return hourly_means.withColumn(
        "is_peak", col("mean_air_temperature") >= site_max - PEAK_TOLERANCE
    )


def clock_offsets(imputed: DataFrame, keep_ties: bool = False) -> DataFrame:
    """Return each site's warmest hour and its ``hour_offset``, the number of hours after 14:00.

    Ties are broken by the earliest hour. ``keep_ties`` returns all tied hours for inspection;
    joining that result would duplicate rows.
    """
    peaks = compute_temperature_curves(imputed).filter("is_peak")
    if not keep_ties:
        peaks = peaks.groupBy(*SITE_KEY).agg(F.min("hour").alias("hour"))
    return peaks.select(
        *SITE_KEY,
        col("hour").alias("hour_max_temp"),
        (col("hour") - WARMEST_LOCAL_HOUR).alias("hour_offset"),
    )


def estimate_hour_offsets(training_weather: DataFrame) -> DataFrame:
    """Compute the clock offsets from raw training weather and materialize them for lookups."""
    return materialize(clock_offsets(impute(training_weather, ["air_temperature"])))


def add_hour_offset(
    df: DataFrame, offsets: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Add or replace the site's ``hour_offset`` column, which is null for an unknown site."""
    site_offsets = offsets.select(*SITE_KEY, "hour_offset")
    return lookup(df.drop("hour_offset"), site_offsets, SITE_KEY, spread_by=spread_by)


def add_offsets_to_buildings(buildings: DataFrame, offsets: DataFrame) -> DataFrame:
    """Join the offsets to the buildings table, which avoids an extra join on the readings."""
    return add_hour_offset(buildings, offsets, spread_by="building_id")


def add_local_time(df: DataFrame) -> DataFrame:
    """Add ``ts_local`` with its ``month``, ``dayofweek`` and ``hour`` to rows with an offset."""
    with_local_ts = df.withColumn("ts_local", add_hours("ts", -col("hour_offset")))
    return with_local_ts.withColumns(time_segments("ts_local"))


def localize(df: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add the offset and the local time to a table with one row per site and timestamp."""
    return add_local_time(add_hour_offset(df, offsets, spread_by="ts"))
