"""A stored readings table that supports upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, isnotnull, lit, struct
from pyspark.sql.types import StructType

from meterspark.operators.joins import lookup
from meterspark.operators.ordering import latest_per_key
from meterspark.schemas import READINGS_TRAIN_SCHEMA, READING_UPDATES_SCHEMA
from meterspark.sources.storage import Location, materialize
from meterspark.sources.versioned import PartitionLayout, VersionedTable

READING_KEY = ["ts", "building_id", "meter"]
# When a key has multiple updates, the latest by these columns takes precedence.
ARRIVAL_ORDER = ["received_at", "update_id"]
STORED_READINGS_SCHEMA = StructType(
    [*READINGS_TRAIN_SCHEMA, *[READING_UPDATES_SCHEMA[name] for name in ARRIVAL_ORDER]]
)
# Compact a partition once its corrections exceed this fraction of its size and are too large to
# broadcast at read time.
COMPACTION_RATIO = 0.1
COMPACTION_MIN_BYTES = 2**20


class ReadingStore:
    """Merge-on-read table of readings and their latest updates, partitioned by ``period``.

    A merge writes only the incoming updates. Each row records the arrival order of its last update,
    so duplicate updates, out-of-order updates and repeated compaction all produce the same table.
    """

    def __init__(self, location: Location, period: str = "month"):
        layout = PartitionLayout("ts", period)
        self.readings = VersionedTable(
            location / "readings", STORED_READINGS_SCHEMA, layout
        )
        self.corrections = VersionedTable(
            location / "corrections",
            STORED_READINGS_SCHEMA,
            layout,
            _get_latest_updates,
        )

    def load(self, readings: DataFrame) -> None:
        """Write the original readings, unless they have already been loaded."""
        null_arrival_columns = {
            name: lit(None).cast(STORED_READINGS_SCHEMA[name].dataType)
            for name in ARRIVAL_ORDER
        }
        self.readings.append(readings.withColumns(null_arrival_columns), batch=0)

    def merge(self, updates: DataFrame) -> None:
        """Upsert ``updates``: update every stored row with a matching key and insert new keys."""
        partition_sizes = self.readings.sizes()
        self.corrections.append(_get_latest_updates(updates.dropna(subset=READING_KEY)))
        partitions_to_compact = [
            partition
            for partition, size in self.corrections.sizes().items()
            if size
            > max(
                COMPACTION_RATIO * partition_sizes.get(partition, 0),
                COMPACTION_MIN_BYTES,
            )
        ]
        if partitions_to_compact:
            self.fold(partitions_to_compact)

    def fold(self, partitions: Sequence[str]) -> None:
        """Compact corrections into the given partitions, so that reading them needs no join."""
        with Location.scratch_scope():
            self.readings.replace(partitions, self._corrected(partitions))
        self.corrections.replace(partitions, self.corrections.read([]))

    def read(self) -> DataFrame:
        """Return the current readings; ``update_id`` is null for rows that were never updated."""
        pending_partitions = self.corrections.sizes().keys()
        compacted_df = self.readings.read(
            self.readings.sizes().keys() - pending_partitions
        )
        return compacted_df.unionByName(self._corrected(list(pending_partitions))).drop(
            "received_at"
        )

    def _corrected(self, partitions: Sequence[str]) -> DataFrame:
        base_df = self.readings.read(partitions)
        latest_updates = materialize(self.corrections.read(partitions))
        version = struct(*ARRIVAL_ORDER, "meter_reading")
        update_versions = latest_updates.select(*READING_KEY, version.alias("offered"))
        # A building's sub-meters share a key and differ only in value, so salt on the reading.
        joined_df = lookup(
            base_df, update_versions, READING_KEY, spread_by="meter_reading"
        )
        merged_df = joined_df.select(
            *READING_KEY, greatest(version, "offered").alias("latest")
        )
        matched_keys = (
            joined_df.filter(isnotnull("offered")).select(READING_KEY).distinct()
        )
        inserts_df = latest_updates.join(matched_keys, READING_KEY, "left_anti")
        return merged_df.select(*READING_KEY, "latest.*").unionByName(inserts_df)


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    return latest_per_key(updates, READING_KEY, ARRIVAL_ORDER)
