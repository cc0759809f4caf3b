"""Calendar features based on public or site-specific holidays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, collect_set, weekday, when

from meterspark.functions.day_types import is_holiday, is_weekend
from meterspark.functions.timestamps import date_of, time_segments
from meterspark.operators.joins import lookup
from meterspark.operators.meters import join_building_metadata
from meterspark.plans.weather.preparation import (
    add_local_time,
    add_offsets_to_buildings,
)
from meterspark.schemas import SITE_KEY
from meterspark.sources.storage import materialize


def add_calendar_features(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add the date ``dt``, time segments, ``is_weekend`` and ``is_holiday`` from ``ts_col``."""
    return df.withColumns(
        {
            "dt": date_of(ts_col),
            **time_segments(ts_col),
            "is_weekend": is_weekend(weekday(ts_col)),
            "is_holiday": is_holiday(ts_col),
        }
    )


def add_site_holiday_flag(
    readings: DataFrame,
    buildings: DataFrame,
    offsets: DataFrame,
    site_holidays: DataFrame,
) -> DataFrame:
    """Add ``site_id``, ``local_date`` and ``is_holiday`` (1 if the site is closed on that date).

    Each site's distinct holidays are collected into an array on the building dimension, so the
    readings are joined only once. The array's size is bounded by the number of calendar days.
    """
    holidays_by_site = site_holidays.groupBy(*SITE_KEY).agg(
        collect_set("holiday_date").alias("closed_on")
    )
    building_dim = add_offsets_to_buildings(
        buildings.select("building_id", *SITE_KEY), offsets
    )
    building_dim = lookup(
        building_dim, materialize(holidays_by_site), SITE_KEY, spread_by="building_id"
    )
    local_date = date_of("ts_local")
    return add_local_time(join_building_metadata(readings, building_dim)).select(
        *readings.columns,
        *SITE_KEY,
        local_date.alias("local_date"),
        when(array_contains("closed_on", local_date), 1)
        .otherwise(0)
        .alias("is_holiday"),
    )
