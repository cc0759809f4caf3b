"""Entry points for running the streaming jobs on a data directory.

Each processes the files added since its last run on the same ``output`` directory, then stops and
returns its result table. To run a job continuously, call ``start`` on an instance of its class.
``layout`` forwards ``period`` and ``buckets`` to that class; later runs must use the same values.
"""

from pyspark.sql import DataFrame, SparkSession

from meterspark.sources.storage import Location
from meterspark.sources.tables import Tables
from meterspark.streaming.deliveries import DeliveryLoader
from meterspark.streaming.readings import LatestReadingsJob, SiteDailyMeansJob
from meterspark.streaming.updates import EnrichedUpdatesJob, ReadingAlertsJob
from meterspark.streaming.weather import WeatherForwardFillJob, ReadingWeatherJoinJob


def stream_daily_mean(
    spark: SparkSession, data_dir: str, output: str | None = None, **layout: str | int
) -> DataFrame:
    """Maintain the daily mean per site and meter type, including arbitrarily late readings."""
    tables = Tables(spark, data_dir)
    job = SiteDailyMeansJob(
        Location.output(spark, output), tables.buildings(), **layout
    )
    return job.catch_up(tables.stream("readings_train"))


def stream_latest_readings(
    spark: SparkSession, data_dir: str, output: str | None = None, **layout: str | int
) -> DataFrame:
    """Maintain the latest reading per meter from an out-of-order stream."""
    job = LatestReadingsJob(Location.output(spark, output), **layout)
    return job.catch_up(Tables(spark, data_dir).stream("reading_updates"))


def stream_combine_readings(
    spark: SparkSession, data_dir: str, output: str | None = None, **layout: str | int
) -> DataFrame:
    """Deduplicate updates and enrich them with building metadata, weather and local time."""
    tables = Tables(spark, data_dir)
    job = EnrichedUpdatesJob(
        tables.output(output), tables.buildings(), tables.weather(), **layout
    )
    return job.catch_up(tables.stream("reading_updates"))


def stream_reading_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, **layout: str | int
) -> DataFrame:
    """Write one alert for each update outside its meter's Tukey fences."""
    tables = Tables(spark, data_dir)
    job = ReadingAlertsJob(
        Location.output(spark, output), history=tables.readings(), **layout
    )
    return job.catch_up(tables.stream("reading_updates"))


def stream_join_weather(
    spark: SparkSession, data_dir: str, output: str | None = None, **layout: str | int
) -> DataFrame:
    """Join the readings stream to the weather stream on site and timestamp."""
    tables = Tables(spark, data_dir)
    job = ReadingWeatherJoinJob(
        Location.output(spark, output), tables.buildings(), **layout
    )
    return job.catch_up(
        job.interleave(tables.stream("readings_train"), tables.stream("weather_train"))
    )


def stream_fill_weather(
    spark: SparkSession, data_dir: str, output: str | None = None, **layout: str | int
) -> DataFrame:
    """Maintain a forward-filled hourly weather table, correcting it when late reports arrive."""
    job = WeatherForwardFillJob(Location.output(spark, output), **layout)
    return job.catch_up(Tables(spark, data_dir).stream("weather_train"))


def stream_load_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each archived file exactly once, and maintain a ledger of line counts by outcome."""
    job = DeliveryLoader(Location.output(spark, output))
    return job.catch_up(Tables(spark, data_dir).stream("csv_lines"))
