"""Daily means per meter, updated incrementally from monthly batches of corrections."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from meterspark.functions.timestamps import date_of, day_range_predicate
from meterspark.operators.joins import join_on, lookup
from meterspark.operators.ordering import latest_per_key
from meterspark.plans.corrections.upserts import ARRIVAL_ORDER, READING_KEY
from meterspark.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    METER_KEY,
    READING_UPDATES_SCHEMA,
    build_schema,
)
from meterspark.sources.storage import Location, materialize
from meterspark.sources.versioned import PartitionLayout, VersionedTable

METER_DAY_KEY = [*METER_KEY, "dt"]
DAILY_MEANS_SCHEMA = build_schema(
    building_id=BIGINT,
    meter=INT,
    dt=DATE,
    reading_count=BIGINT,
    mean_reading=DOUBLE,
    revision=INT,
)


class DailyMeansTable:
    """Table of ``reading_count`` and ``mean_reading`` by meter and date, partitioned by ``period``.

    A batch consists of the new updates received in one calendar month. Each batch writes only the
    affected meter-days and recomputes them from their readings, so errors do not accumulate.
    Applied updates are also stored, so the source can safely redeliver or drop old updates.
    """

    def __init__(self, location: Location, period: str = "month"):
        deduplicate = partial(latest_per_key, keys=METER_DAY_KEY, order=["revision"])
        self.means = VersionedTable(
            location / "means",
            DAILY_MEANS_SCHEMA,
            PartitionLayout("dt", period),
            deduplicate,
        )
        self.applied = VersionedTable(
            location / "applied", READING_UPDATES_SCHEMA, PartitionLayout("ts", period)
        )

    def refresh(self, readings: DataFrame, updates: DataFrame) -> list[str]:
        """Apply any new ``updates`` and return the months in which they were received.

        The first call writes the aggregates of the original ``readings``. A batch is marked as
        applied only after its aggregates are written, so an interrupted batch is simply reapplied.
        """
        readings = readings.dropna(subset=READING_KEY)
        initial_means = readings.groupBy(*METER_KEY, date_of().alias("dt")).agg(
            F.count("meter_reading").alias("reading_count"),
            avg("meter_reading").alias("mean_reading"),
        )
        self.means.append(initial_means.withColumn("revision", lit(0)), batch=0)
        with Location.scratch_scope():
            new_updates = materialize(self._unseen(updates.dropna(subset=READING_KEY)))
            months = sorted(
                row.batch for row in new_updates.select("batch").distinct().collect()
            )
            if months:
                history_df = readings.unionByName(
                    self.applied.read_beside(new_updates), True
                )
                batch_means = materialize(
                    _compute_daily_means_per_batch(history_df, new_updates)
                )
                for month in months:
                    in_batch, revision = col("batch") == month, lit(
                        self.means.version()
                    )
                    self.means.append(
                        batch_means.filter(in_batch).withColumn("revision", revision)
                    )
                    self.applied.append(new_updates.filter(in_batch))
        return months

    def read(self) -> DataFrame:
        """Return the current daily aggregates."""
        return self.means.read().drop("revision")

    def _unseen(self, updates: DataFrame) -> DataFrame:
        columns = READING_UPDATES_SCHEMA.names
        applied_updates = self.applied.read_beside(updates)
        new_updates = join_on(
            updates.select(columns).distinct(),
            applied_updates,
            columns,
            "left_anti",
            True,
        )
        return new_updates.withColumn(
            "batch", PartitionLayout("received_at", "month").partition()
        )


def _compute_daily_means_per_batch(
    history_df: DataFrame, new_updates: DataFrame
) -> DataFrame:
    """Compute the aggregates of the meter-days affected by each ``batch``, as of that batch.

    All pending batches share a single scan of the readings for the affected dates.
    """
    affected_keys = materialize(
        new_updates.select(*METER_KEY, date_of().alias("dt"), "batch").distinct()
    )
    epoch_days = [
        row[0] for row in affected_keys.select(unix_date("dt")).distinct().collect()
    ]
    records_df = (
        history_df.filter(day_range_predicate(epoch_days))
        .unionByName(new_updates, True)
        .withColumn("dt", date_of())
    )
    records_df = records_df.withColumnRenamed("batch", "arrival")
    is_original = isnull("received_at")
    is_visible_to_batch = isnull("arrival") | (col("arrival") <= col("batch"))
    key_stats = (
        lookup(
            records_df,
            affected_keys,
            METER_DAY_KEY,
            "inner",
            spread_by="ts",
            where=is_visible_to_batch,
        )
        .groupBy("batch", *METER_DAY_KEY, "ts")
        .agg(
            count_if(is_original).alias("stored_rows"),
            F.count("meter_reading").alias("count"),
            F.sum("meter_reading").alias("total"),
            F.max(when(~is_original, struct(*ARRIVAL_ORDER, "meter_reading"))).alias(
                "winner"
            ),
        )
    )
    # Upsert semantics: a correction overwrites every stored row with its key, or inserts one row.
    has_no_update = isnull("winner")
    updated_value = col("winner.meter_reading")
    updated_count = when(updated_value.isNull(), 0).otherwise(
        greatest("stored_rows", lit(1))
    )
    count = F.sum(when(has_no_update, col("count")).otherwise(updated_count))
    total = F.sum(
        when(has_no_update, col("total")).otherwise(updated_count * updated_value)
    )
    return key_stats.groupBy("batch", *METER_DAY_KEY).agg(
        count.alias("reading_count"), try_divide(total, count).alias("mean_reading")
    )
