"""Enrich readings with building metadata, site weather and local time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from meterspark.concurrency import run_concurrently
from meterspark.operators.joins import join_on, lookup
from meterspark.operators.meters import join_building_metadata, decode_meter
from meterspark.operators.sizing import can_broadcast, estimate_size_in_memory
from meterspark.operators.timeseries import add_lags
from meterspark.plans.datasets.site_blocks import (
    NUM_DAY_LANES,
    LANE_COLUMN,
    PARTITION_COLUMNS,
    SiteBlockPartitioner,
)
from meterspark.plans.weather.preparation import (
    LAGGED_MEASURES,
    LAG_HOURS,
    add_local_time,
    clock_offsets,
    impute,
    estimate_hour_offsets,
    add_offsets_to_buildings,
)
from meterspark.schemas import SITE_KEY, SITE_HOUR_KEY
from meterspark.sources.storage import materialize
from meterspark.sources.tables import Tables


def hourly_weather(
    weather: DataFrame,
    lagged: Sequence[str] = LAGGED_MEASURES,
    lag_hours: int = LAG_HOURS,
) -> DataFrame:
    """Impute raw weather and add lags, once per site and hour rather than once per reading."""
    return add_lags(impute(weather), SITE_KEY, lagged, lag_hours)


def join_weather(
    rows: DataFrame, hourly_weather_df: DataFrame, by_site: bool = False
) -> DataFrame:
    """Left join materialized hourly weather on site and exact raw timestamp.

    A small weather table is broadcast, unless ``by_site`` forces the shuffle join used for large
    ones. The shuffle confines each meter to a few tasks, so the partial results of a per-meter
    aggregation scale with the number of meters rather than with meters times tasks.
    """
    if not by_site and can_broadcast(hourly_weather_df):
        return join_on(rows, broadcast(hourly_weather_df), SITE_HOUR_KEY, "left")
    return (
        SiteBlockPartitioner(rows, estimate_size_in_memory(hourly_weather_df))
        .with_weather(hourly_weather_df)
        .drop(*PARTITION_COLUMNS)
    )


def join_dimension_and_weather(
    readings: DataFrame,
    dimension_df: DataFrame,
    on: Sequence[str],
    hourly_weather_df: DataFrame,
    match_nulls: bool = False,
    lane: Column | None = None,
    in_time_order: bool = False,
) -> DataFrame:
    """Join a dimension table with ``building_id`` and ``site_id``, and the site's hourly weather.

    Only ``site_id`` is added to the readings before the weather shuffle; all other columns are
    joined after it. A time-varying ``dimension_df`` must have a ``LANE_COLUMN`` (time bucket), and
    ``lane`` is the expression that derives it from ``ts``.

    Set ``in_time_order`` if the result will be written. Shuffled readings are then clustered by
    site and hour, so their repeated weather values form runs that encode quickly and compactly.
    """
    join_keys = list(on)
    columns = [*readings.columns, *dimension_df.drop(*join_keys, LANE_COLUMN).columns]
    if lane is not None:
        readings = readings.withColumn(LANE_COLUMN, lane)
        join_keys = [*join_keys, LANE_COLUMN]
    if can_broadcast(hourly_weather_df):
        joined_df = lookup(
            readings, dimension_df, join_keys, spread_by="ts", match_nulls=match_nulls
        )
        return join_weather(joined_df.select(columns), hourly_weather_df)

    readings_with_site = join_building_metadata(
        readings, dimension_df.select("building_id", *SITE_KEY).distinct()
    )
    if can_broadcast(dimension_df):
        partitioner = SiteBlockPartitioner(
            readings_with_site,
            estimate_size_in_memory(hourly_weather_df),
            lane,
            in_time_order,
        )
        broadcast_df = broadcast(dimension_df.withColumnRenamed("site_id", "_site"))
        same_site = col("site_id").eqNullSafe(col("_site"))
        joined_df = join_on(
            partitioner.with_weather(hourly_weather_df),
            broadcast_df,
            join_keys,
            "left",
            match_nulls,
            same_site,
        )
    else:
        replicated_bytes = estimate_size_in_memory(dimension_df) * (
            NUM_DAY_LANES if lane is None else 1
        )
        partitioner = SiteBlockPartitioner(
            readings_with_site,
            estimate_size_in_memory(hourly_weather_df) + replicated_bytes,
            lane,
            in_time_order,
        )
        joined_df = partitioner.with_weather_and_building(
            hourly_weather_df, dimension_df, join_keys, match_nulls
        )
    return joined_df.select(*columns, *hourly_weather_df.drop(*SITE_HOUR_KEY).columns)


def enrich_readings(
    readings: DataFrame,
    buildings: DataFrame,
    hourly_weather_df: DataFrame,
    offsets: DataFrame,
    in_time_order: bool = False,
) -> DataFrame:
    """Join buildings and materialized hourly weather and offsets, preserving the row count."""
    building_dim = add_offsets_to_buildings(buildings, offsets)
    wide_df = join_dimension_and_weather(
        readings,
        building_dim,
        ["building_id"],
        hourly_weather_df,
        in_time_order=in_time_order,
    )
    reordered_df = wide_df.select(
        *[name for name in wide_df.columns if name != "hour_offset"], "hour_offset"
    )
    return add_local_time(decode_meter(reordered_df))


def build_wide_table(
    readings: DataFrame,
    buildings: DataFrame,
    weather: DataFrame,
    offsets: DataFrame | None = None,
    lagged: Sequence[str] = LAGGED_MEASURES,
    lag_hours: int = LAG_HOURS,
    in_time_order: bool = False,
) -> DataFrame:
    """Build the wide table for one split from its three raw tables.

    If ``offsets`` is omitted, it is estimated from ``weather``, which is only correct for the
    training split; pass the training offsets for any other split. See
    ``join_dimension_and_weather`` for ``in_time_order``.
    """
    hourly_weather_df = materialize(hourly_weather(weather, lagged, lag_hours))
    if offsets is None:
        offsets = materialize(clock_offsets(hourly_weather_df))
    return enrich_readings(
        readings, buildings, hourly_weather_df, offsets, in_time_order
    )


def build_wide_test_table(tables: Tables, in_time_order: bool = False) -> DataFrame:
    """Build the wide test table from test weather, using hour offsets from the training weather."""
    hourly_weather_df, offsets = run_concurrently(
        tables.spark,
        lambda: materialize(hourly_weather(tables.weather("test"))),
        lambda: estimate_hour_offsets(tables.weather("train")),
    )
    return enrich_readings(
        tables.readings("test"),
        tables.buildings(),
        hourly_weather_df,
        offsets,
        in_time_order,
    )
