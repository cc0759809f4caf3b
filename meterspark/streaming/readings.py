"""Incremental aggregations over a stream of meter readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, try_divide

from meterspark.functions.meters import is_known_meter
from meterspark.functions.timestamps import date_of
from meterspark.operators.joins import prune_lookup_table
from meterspark.operators.meters import join_building_metadata, clean_rows, decode_meter
from meterspark.operators.ordering import latest_per_key
from meterspark.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    METER_KEY,
    READINGS_TRAIN_SCHEMA,
    READING_UPDATES_SCHEMA,
    build_schema,
)
from meterspark.sources.storage import Location, materialize
from meterspark.sources.versioned import PartitionLayout
from meterspark.streaming.job import StreamJob

SITE_DAY_KEY = ["site_id", "meter", "dt"]
DAILY_TOTALS_SCHEMA = build_schema(
    site_id=BIGINT, meter=INT, dt=DATE, reading_count=BIGINT, reading_sum=DOUBLE
)
# Sort order for a meter's updates; the last row is its latest reading.
RECENCY_ORDER = ["ts", "received_at", "update_id"]


class SiteDailyMeansJob(StreamJob):
    """Maintain the daily mean of cleaned readings per site and meter type.

    Each micro-batch appends only its own partial aggregates.
    """

    def __init__(self, output: Location, buildings: DataFrame, period: str = "month"):
        super().__init__(output)
        self.buildings = buildings.select("building_id", "site_id")
        self.totals = self.table(
            "daily_totals",
            DAILY_TOTALS_SCHEMA,
            layout=PartitionLayout("dt", period),
            resolve=_sum_daily_totals,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        meter_daily_df = (
            clean_rows(batch_df)
            .filter(is_known_meter() & isnotnull("ts"))
            .groupBy(*METER_KEY, date_of().alias("dt"))
            .agg(
                count("meter_reading").alias("reading_count"),
                F.sum("meter_reading").alias("reading_sum"),
            )
        )
        meter_daily_df = materialize(meter_daily_df)
        buildings_df = prune_lookup_table(
            self.buildings, meter_daily_df, ["building_id"]
        )
        self.totals.append(
            _sum_daily_totals(
                join_building_metadata(meter_daily_df, buildings_df, how="inner")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        mean_col = try_divide("reading_sum", "reading_count").alias("mean_reading")
        return decode_meter(
            self.totals.read().select(*SITE_DAY_KEY, "reading_count", mean_col)
        )


class LatestReadingsJob(StreamJob):
    """Maintain the latest reading per meter. A late correction to an earlier hour never replaces it.

    Each micro-batch appends only its own latest readings, without reading existing data.
    """

    def __init__(self, output: Location, buckets: int = 8):
        super().__init__(output)
        layout = PartitionLayout(keys=METER_KEY, buckets=buckets)
        self.latest = self.table(
            "latest_readings", READING_UPDATES_SCHEMA, layout=layout, resolve=_latest
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.append(_latest(batch_df.dropna(subset=["meter", "ts"])), batch_id)

    def result(self) -> DataFrame:
        return self.latest.read().select(
            *READINGS_TRAIN_SCHEMA.names, "received_at", "update_id"
        )


def _sum_daily_totals(totals: DataFrame) -> DataFrame:
    sum_cols = [F.sum(name).alias(name) for name in ("reading_count", "reading_sum")]
    return totals.groupBy(*SITE_DAY_KEY).agg(*sum_cols)


def _latest(updates: DataFrame) -> DataFrame:
    return latest_per_key(updates, METER_KEY, RECENCY_ORDER)
