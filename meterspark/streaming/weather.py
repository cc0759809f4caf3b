"""Streaming jobs that process weather reports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, lit, when
from pyspark.sql.types import StructType

from meterspark.concurrency import run_concurrently
from meterspark.functions.timestamps import add_hours, date_of, is_on_the_hour
from meterspark.operators.joins import join_on, lookup, prune_lookup_table
from meterspark.operators.meters import join_building_metadata
from meterspark.operators.ordering import latest_per_key
from meterspark.operators.reshaping import union_with_label
from meterspark.operators.timeseries import forward_fill, build_hourly_grid
from meterspark.schemas import (
    BIGINT,
    DOUBLE,
    READINGS_TRAIN_SCHEMA,
    SITE_KEY,
    SITE_HOUR_KEY,
    TIMESTAMP_NTZ,
    WEATHER_SCHEMA,
    WEATHER_MEASURES,
    build_schema,
)
from meterspark.sources.storage import Location, materialize
from meterspark.sources.versioned import PartitionLayout
from meterspark.streaming.job import StreamJob

READINGS_WITH_SITE_SCHEMA = StructType(
    [*READINGS_TRAIN_SCHEMA, WEATHER_SCHEMA["site_id"]]
)
JOINED_SCHEMA = StructType(
    [*READINGS_WITH_SITE_SCHEMA, *[WEATHER_SCHEMA[name] for name in WEATHER_MEASURES]]
)

# The table stores the raw reported value for the hour alongside each forward-filled measure.
REPORTED_COLUMNS = {name: f"reported_{name}" for name in WEATHER_MEASURES}
FILLED_HOURS_SCHEMA = StructType(
    [
        *WEATHER_SCHEMA,
        *build_schema(**dict.fromkeys(REPORTED_COLUMNS.values(), DOUBLE), batch=BIGINT),
    ]
)
LAST_HOUR_SCHEMA = build_schema(site_id=BIGINT, last_hour=TIMESTAMP_NTZ)


class ReadingWeatherJoinJob(StreamJob):
    """Inner-join readings to raw weather reports on site and timestamp, in any arrival order.

    Both sides are stored as state. Each micro-batch joins its readings to all reports so far, and
    its reports to the readings of earlier batches, so each match is emitted exactly once. It reads
    state only for the dates present in the batch.
    """

    def __init__(self, output: Location, buildings: DataFrame, period: str = "month"):
        super().__init__(output)
        self.buildings = buildings.select("building_id", "site_id")
        layout = PartitionLayout("ts", period)
        self.readings = self.table("readings", READINGS_WITH_SITE_SCHEMA, layout=layout)
        self.reports = self.table("reports", WEATHER_SCHEMA, layout=layout)
        self.pairs = self.table("pairs", JOINED_SCHEMA, layout=layout)

    @staticmethod
    def interleave(readings: DataFrame, reports: DataFrame) -> DataFrame:
        """Union the two streams into this job's input stream, so they share a checkpoint."""
        return union_with_label("side", {"reading": readings, "report": reports})

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = materialize(batch_df.filter(isnotnull("ts")))
        raw_readings = valid_df.filter(col("side") == "reading").select(
            *READINGS_TRAIN_SCHEMA.names
        )
        building_lookup = prune_lookup_table(
            self.buildings, raw_readings, ["building_id"]
        )
        readings = materialize(
            join_building_metadata(
                raw_readings, building_lookup, "site_id", how="inner"
            )
        )
        reports = valid_df.filter(col("side") == "report").select(*WEATHER_SCHEMA.names)

        # Commit the join output first: until it exists, neither state table contains this batch.
        if not self.pairs.has_batch(batch_id):
            join_weather = partial(
                lookup, on=SITE_HOUR_KEY, how="inner", spread_by="meter_reading"
            )
            stored_reports = prune_lookup_table(
                self.reports.read_beside(readings), readings, SITE_HOUR_KEY
            )
            new_reading_matches = join_weather(
                readings, stored_reports.unionByName(reports)
            )
            stored_reading_matches = join_weather(
                self.readings.read_beside(reports), reports
            )
            self.pairs.append(
                new_reading_matches.unionByName(stored_reading_matches), batch_id
            )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.readings.append(readings, batch_id),
            lambda: self.reports.append(reports, batch_id),
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


class WeatherForwardFillJob(StreamJob):
    """Maintain a forward-filled hourly series for each site, from its first report to its last.

    A report affects only its own hour and later ones, so each micro-batch reads a site's bucket
    starting at the last unaffected hour, whose filled values summarize all earlier history. Only
    new or changed hours are written; changes stop once every measure has a later report.
    """

    def __init__(self, output: Location, period: str = "month", buckets: int = 4):
        super().__init__(output)
        self.hours = self.table(
            "filled_weather",
            FILLED_HOURS_SCHEMA,
            layout=PartitionLayout("ts", period, SITE_KEY, buckets),
            resolve=partial(latest_per_key, keys=SITE_HOUR_KEY, order=["batch"]),
        )
        self.ends = self.table(
            "series_ends",
            LAST_HOUR_SCHEMA,
            layout=PartitionLayout(keys=SITE_KEY, buckets=buckets),
            resolve=partial(latest_per_key, keys=SITE_KEY, order=["last_hour"]),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        reports = materialize(batch_df.filter(is_on_the_hour()))
        time_ranges = reports.groupBy(*SITE_KEY).agg(
            F.min("ts").alias("earliest"), F.max("ts").alias("latest")
        )
        # Commit the filled hours first: until they exist, the series ends exclude this batch.
        if not self.hours.has_batch(batch_id):
            start_hours = time_ranges.join(
                self.ends.read_beside(reports), SITE_KEY, "left"
            ).select(
                *SITE_KEY,
                least(add_hours("earliest", lit(-1)), "last_hour").alias("settled"),
            )
            changed_df = self._changed_hours(reports, materialize(start_hours))
            self.hours.append(
                changed_df.withColumn("batch", lit(batch_id).cast(BIGINT)), batch_id
            )
        self.ends.append(time_ranges.withColumnRenamed("latest", "last_hour"), batch_id)

    def result(self) -> DataFrame:
        return self.hours.read().select(*WEATHER_SCHEMA.names)

    def _changed_hours(self, reports: DataFrame, start_hours: DataFrame) -> DataFrame:
        """Return the rows that the reports insert or update, from each site's ``settled`` hour on."""
        start_date = start_hours.agg(F.min(date_of("settled")).cast("string")).first()[
            0
        ]
        buckets = {
            row[0]
            for row in start_hours.select(self.hours.layout.bucket())
            .distinct()
            .collect()
        }
        partitions = [
            name for name in self.hours.sizes() if name.rpartition("_")[2] in buckets
        ]
        stored_df = self.hours.read(
            partitions, col("_day") >= date_of(lit(start_date))
        ).drop("batch")
        ts = col("ts")
        stored_df = lookup(
            stored_df, start_hours, SITE_KEY, "inner", "ts", where=ts >= col("settled")
        )
        stored_df = materialize(stored_df)

        history_df = stored_df.withColumns(
            {
                name: when(ts == col("settled"), col(name)).otherwise(col(reported))
                for name, reported in REPORTED_COLUMNS.items()
            }
        )
        new_df = reports.withColumns(
            {reported: col(name) for name, reported in REPORTED_COLUMNS.items()}
        )
        columns = [*REPORTED_COLUMNS, *REPORTED_COLUMNS.values()]
        grid = build_hourly_grid(
            history_df.drop("settled").unionByName(new_df), SITE_KEY, columns, span=None
        )
        filled_df = forward_fill(grid, SITE_KEY, WEATHER_MEASURES).drop("is_observed")
        return join_on(
            filled_df, stored_df, filled_df.columns, "left_anti", match_nulls=True
        )
