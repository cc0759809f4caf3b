"""Two compact rollups of the readings that most profiles are derived from.

Building attributes are constant within a day, and weather is the same across a site. Readings are
therefore pre-aggregated by building and date, or by site and timestamp, before being joined to any
wide table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, try_divide, when

from meterspark.functions.numeric import building_age
from meterspark.functions.timestamps import date_of
from meterspark.operators.meters import join_building_metadata, is_faulty


def aggregate_by_building_day(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Aggregate readings by building and date ``dt``, adding the building's site, size and age."""
    daily_totals = readings.groupBy("building_id", date_of().alias("dt")).agg(
        *_rollup_aggregates(readings)
    )
    enriched_df = join_building_metadata(
        daily_totals, buildings, "site_id", "square_feet", "floor_count", "year_built"
    )
    return enriched_df.withColumn("building_age", building_age()).drop("year_built")


def aggregate_by_site_hour(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Aggregate readings by site and timestamp, adding ``dt``. Unknown buildings get a null site."""
    readings_with_site = join_building_metadata(readings, buildings, "site_id")
    return (
        readings_with_site.groupBy("ts", "site_id")
        .agg(*_rollup_aggregates(readings))
        .withColumn("dt", date_of())
    )


def filter_clean_dated_rows(rollup: DataFrame) -> DataFrame:
    """Keep rollup rows with a non-null date and at least one clean reading."""
    return rollup.filter((col("clean_rows") > 0) & isnotnull("dt"))


def compute_clean_means(rollup: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the ``mean_reading`` of clean, timestamped readings for each group in a rollup."""
    mean = try_divide(F.sum("clean_sum"), F.sum("clean_count"))
    return (
        filter_clean_dated_rows(rollup).groupBy(*keys).agg(mean.alias("mean_reading"))
    )


def _rollup_aggregates(readings: DataFrame) -> list[Column]:
    is_clean = ~is_faulty(readings)
    clean_reading = when(is_clean, col("meter_reading"))
    return [
        count("*").alias("all_rows"),
        count_if(is_clean).alias("clean_rows"),
        count(clean_reading).alias("clean_count"),
        F.sum(clean_reading).alias("clean_sum"),
    ]
