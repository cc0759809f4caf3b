"""Co-partition readings with site weather and building metadata to join them in a single shuffle.

Each site's timeline is split into time buckets (lanes), and each lane maps to one partition
(block). A skewed lane with more than one block's share of the rows is salted across several blocks,
and only then is its weather replicated.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, sequence, when

from meterspark.operators.blocks import (
    BLOCK_COLUMN,
    day_block_id,
    repartition_by_block,
    lookup_in_block,
)
from meterspark.operators.joins import MAX_HASH_BYTES_PER_TASK, salt_count_per_key
from meterspark.schemas import SITE_KEY, SITE_HOUR_KEY

LANE_COLUMN = "_lane"
NUM_DAY_LANES = 16
# Helper columns added when rows are partitioned into blocks.
PARTITION_COLUMNS = (BLOCK_COLUMN, LANE_COLUMN, "_salt")
# Columns hashed to salt rows with the same site and timestamp, such as those with a null timestamp.
SALT_SOURCE_COLUMNS = ("building_id", "row_id", "meter_reading")


class SiteBlockPartitioner:
    """Partitions ``rows`` by site and time for joins to tables totalling ``lookup_bytes``.

    ``lane`` maps a timestamp to its lane number. By default, whole days are assigned round-robin to
    ``NUM_DAY_LANES`` lanes. ``in_time_order`` sorts each block by time and site before any join
    widens its rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        lookup_bytes: int,
        lane: Column | None = None,
        in_time_order: bool = False,
    ):
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self.count = max(
            shuffle_partitions, math.ceil(lookup_bytes / MAX_HASH_BYTES_PER_TASK)
        )
        self.lane = day_block_id(NUM_DAY_LANES) if lane is None else lane
        self.rows = rows.withColumn(LANE_COLUMN, self.lane)
        self.salts = salt_count_per_key(self.rows, [*SITE_KEY, LANE_COLUMN], self.count)
        self.row_hash = F.hash(
            "ts", *[name for name in SALT_SOURCE_COLUMNS if name in rows.columns]
        )
        self.in_time_order = in_time_order

    def with_weather(self, hourly_weather_df: DataFrame) -> DataFrame:
        """Return the rows partitioned into blocks and joined with their hourly weather."""
        return self._meet_weather(pmod(self.row_hash, self.salts), hourly_weather_df)

    def with_weather_and_building(
        self,
        hourly_weather_df: DataFrame,
        dimension_df: DataFrame,
        on: Sequence[str],
        match_nulls: bool = False,
    ) -> DataFrame:
        """Like ``with_weather``, but also join a dimension table on building and site.

        A table without ``LANE_COLUMN`` is replicated to all ``NUM_DAY_LANES`` lanes. Within a lane,
        a building's rows are colocated, so only hot buildings need further replication.
        """
        is_hot_key = salt_count_per_key(self.rows, ["building_id"], self.count) > 1
        building_salt = pmod(F.hash(col("building_id").cast("bigint")), self.salts)
        row_salt = when(is_hot_key, pmod(self.row_hash, self.salts)).otherwise(
            building_salt
        )
        dimension_salts = when(is_hot_key, sequence(lit(0), self.salts - 1)).otherwise(
            array(building_salt)
        )
        if LANE_COLUMN not in dimension_df.columns:
            dimension_df = dimension_df.withColumn(
                LANE_COLUMN, explode(lit(list(range(NUM_DAY_LANES))))
            )
        salted_dimension = self._deal(
            dimension_df, explode(dimension_salts)
        ).withColumnRenamed("site_id", "_site")
        join_keys = list(dict.fromkeys([*on, LANE_COLUMN, "_salt"]))
        same_site = col("site_id").eqNullSafe(col("_site"))
        rows_with_weather = self._meet_weather(row_salt, hourly_weather_df)
        return lookup_in_block(
            rows_with_weather, salted_dimension, join_keys, match_nulls, same_site
        ).drop("_site")

    def _meet_weather(
        self, row_salt: Column, hourly_weather_df: DataFrame
    ) -> DataFrame:
        weather_salts = explode(sequence(lit(0), self.salts - 1))
        salted_weather = self._deal(
            hourly_weather_df.withColumn(LANE_COLUMN, self.lane), weather_salts
        ).drop(LANE_COLUMN, "_salt")
        salted_rows = self._deal(self.rows, row_salt)
        return lookup_in_block(
            salted_rows, salted_weather, SITE_HOUR_KEY, merge=self.in_time_order
        )

    def _deal(self, df: DataFrame, salt: Column) -> DataFrame:
        site_hash = F.hash(col("site_id").cast("bigint")).cast("bigint")
        # An odd stride distributes a site's lanes evenly across all blocks.
        stride = self.count // NUM_DAY_LANES | 1
        block_id = pmod(
            site_hash + col(LANE_COLUMN) * stride + col("_salt"), lit(self.count)
        )
        return repartition_by_block(df.withColumn("_salt", salt), block_id, self.count)
