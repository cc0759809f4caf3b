"""Streaming jobs that deduplicate updates, however often or late they are redelivered."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import StructType

from meterspark.operators.joins import lookup, prune_lookup_table
from meterspark.operators.meters import join_building_metadata
from meterspark.operators.quantiles import is_outside_fences, compute_tukey_fences
from meterspark.operators.timeseries import lag_column_name
from meterspark.plans.datasets.combining import enrich_readings, hourly_weather
from meterspark.plans.weather.preparation import (
    LAGGED_MEASURES,
    LAG_HOURS,
    clock_offsets,
)
from meterspark.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    METER_KEY,
    READING_UPDATES_SCHEMA,
    SITE_HOUR_KEY,
    STRING,
    TIMESTAMP_NTZ,
    WEATHER_SCHEMA,
    build_schema,
)
from meterspark.sources.storage import Location, materialize
from meterspark.sources.versioned import PartitionLayout, VersionedTable
from meterspark.streaming.job import StreamJob

ALERTS_SCHEMA = StructType(
    [*READING_UPDATES_SCHEMA, *build_schema(lower_fence=DOUBLE, upper_fence=DOUBLE)]
)
DECODED_UPDATES_SCHEMA = build_schema(
    update_id=BIGINT,
    received_at=TIMESTAMP_NTZ,
    building_id=BIGINT,
    meter_type=STRING,
    ts=TIMESTAMP_NTZ,
    meter_reading=DOUBLE,
)
LAG_COLUMNS = [
    lag_column_name(name, lag + 1)
    for lag in range(LAG_HOURS)
    for name in LAGGED_MEASURES
]
HOURLY_WEATHER_SCHEMA = StructType(
    [*WEATHER_SCHEMA, *build_schema(**dict.fromkeys(LAG_COLUMNS, DOUBLE))]
)
LOCAL_TIME_SCHEMA = build_schema(
    hour_offset=INT, ts_local=TIMESTAMP_NTZ, month=INT, dayofweek=INT, hour=INT
)


class DeduplicatedUpdatesJob(StreamJob):
    """Append the output of ``derive`` for each update whose ``update_id`` is not yet stored.

    A redelivered update is an exact duplicate, so it has the same ``received_at`` date. The table is
    partitioned by that column, and each micro-batch checks IDs only for the dates it contains.
    """

    def __init__(self, output: Location, table: str, schema: StructType, period: str):
        super().__init__(output)
        self.stored = self.table(
            table, schema, layout=PartitionLayout("received_at", period)
        )

    @abstractmethod
    def derive(self, updates_df: DataFrame) -> DataFrame:
        """Return at most one row per update, preserving ``update_id`` and ``received_at``."""

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df.distinct())
        existing_ids_df = prune_lookup_table(
            self.stored.read_beside(batch_df).select("update_id"),
            batch_df,
            ["update_id"],
        )
        new_updates_df = materialize(
            batch_df.join(existing_ids_df, "update_id", "left_anti")
        )
        self.stored.append(self.derive(new_updates_df), batch_id)

    def result(self) -> DataFrame:
        return self.stored.read().drop("received_at")


class EnrichedUpdatesJob(DeduplicatedUpdatesJob):
    """Enrich updates with building metadata, weather and local time. Weather is prepared only once."""

    def __init__(
        self,
        output: Location,
        buildings: DataFrame,
        weather: DataFrame,
        period: str = "month",
    ):
        self.buildings = buildings
        self.hourly = VersionedTable(
            output / "hourly_weather",
            HOURLY_WEATHER_SCHEMA,
            PartitionLayout("ts", period),
        )
        if not self.hourly.has_batch(0):
            self.hourly.append(hourly_weather(weather), batch=0)
        lookup_fields = [
            *buildings.drop("building_id").schema,
            *HOURLY_WEATHER_SCHEMA[len(SITE_HOUR_KEY) :],
        ]
        schema = StructType(
            [*DECODED_UPDATES_SCHEMA, *lookup_fields, *LOCAL_TIME_SCHEMA]
        )
        super().__init__(output, "enriched_updates", schema, period)
        self.offsets = self.fixed(
            "site_offsets", lambda: clock_offsets(self.hourly.read())
        )

    def derive(self, updates_df: DataFrame) -> DataFrame:
        buildings_df = prune_lookup_table(self.buildings, updates_df, ["building_id"])
        with_site_df = join_building_metadata(updates_df, buildings_df, "site_id")
        weather_df = prune_lookup_table(
            self.hourly.read_beside(updates_df), with_site_df, SITE_HOUR_KEY
        )
        return enrich_readings(updates_df, buildings_df, weather_df, self.offsets)


class ReadingAlertsJob(DeduplicatedUpdatesJob):
    """Store updates outside their meter's Tukey fences, computed from ``history`` on first start."""

    def __init__(self, output: Location, history: DataFrame, period: str = "month"):
        def build_fences() -> DataFrame:
            fences_df = compute_tukey_fences(
                history.filter(isnotnull("meter")), METER_KEY, "meter_reading"
            )
            return fences_df.select(*METER_KEY, "lower_fence", "upper_fence")

        super().__init__(output, "alerts", ALERTS_SCHEMA, period)
        self.fences = self.fixed("fences", build_fences)

    def derive(self, updates_df: DataFrame) -> DataFrame:
        fences_df = prune_lookup_table(self.fences, updates_df, METER_KEY)
        joined_df = lookup(
            updates_df, fences_df, METER_KEY, "inner", spread_by="update_id"
        )
        return joined_df.filter(is_outside_fences("meter_reading"))
