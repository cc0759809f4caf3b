"""Shuffle a large table once into blocks that subsequent joins and windows can reuse.

A block is a numbered partition. Tables that are co-partitioned by block are joined without another
shuffle, so the columns added by one join are never shuffled for the next.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_date, zeroifnull

from meterspark.functions.timestamps import date_of
from meterspark.operators.joins import join_on

BLOCK_COLUMN = "_block"
# Approximate number of rows that a task can sort or group without spilling.
ROWS_PER_TASK = 1_000_000


def day_block_id(count: int, ts: str = "ts") -> Column:
    """Assign dates round-robin to block ids 0 to ``count - 1``. Null timestamps map to 0."""
    return zeroifnull(pmod(unix_date(date_of(ts)), lit(count)))


def repartition_by_block(df: DataFrame, block: Column, count: int) -> DataFrame:
    """Repartition into ``count`` partitions by ``block`` id, and add the id as ``BLOCK_COLUMN``."""
    return df.withColumn(BLOCK_COLUMN, block.cast("int")).repartitionById(
        count, BLOCK_COLUMN
    )


def colocate_small_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, so that per-group aggregations and windows share one shuffle.

    ``df`` is returned unchanged if any group has more than ``ROWS_PER_TASK`` rows.
    """
    max_group_rows, total_rows = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    if not total_rows or max_group_rows > ROWS_PER_TASK:
        return df
    required_partitions = math.ceil(total_rows / ROWS_PER_TASK)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Without an explicit partition count, AQE may coalesce the partitions down to one per core.
    if required_partitions <= min(
        shuffle_partitions, df.sparkSession.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(max(required_partitions, shuffle_partitions), *keys)


def lookup_in_block(
    facts_df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    match_nulls: bool = False,
    where: Column | None = None,
    merge: bool = False,
) -> DataFrame:
    """Left join ``table`` to ``facts_df``. Both must be partitioned into the same number of blocks.

    ``merge`` uses a sort-merge join instead of a shuffle hash join, and leaves each block sorted
    by ``on``.
    """
    join_condition = col(BLOCK_COLUMN) == col("_table_block")
    if where is not None:
        join_condition &= where
    join_hint = "merge" if merge else "shuffle_hash"
    table = table.withColumnRenamed(BLOCK_COLUMN, "_table_block").hint(join_hint)
    return join_on(facts_df, table, on, "left", match_nulls, join_condition).drop(
        "_table_block"
    )
