"""Row-level and key-level checks of the assumptions that the joins and models rely on."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from meterspark.functions import all_not_null
from meterspark.functions.meters import is_known_meter
from meterspark.functions.timestamps import is_on_the_hour
from meterspark.operators.blocks import ROWS_PER_TASK
from meterspark.operators.joins import salt_count_per_key
from meterspark.operators.meters import join_building_metadata
from meterspark.operators.ordering import repeat_rows
from meterspark.schemas import METER_KEY
from meterspark.sources.storage import Location


def check_key_integrity(
    table: DataFrame, key: Sequence[str], foreign_key: str, referenced_table: DataFrame
) -> DataFrame:
    """Return one row counting a table's rows, null keys, duplicate and conflicting keys and orphans.

    A key conflicts if its rows differ in any column except ``row_id``. A row is an orphan if its
    ``foreign_key`` value does not occur in ``referenced_table``.
    """
    has_conflict = lit(False)
    for name in table.columns:
        if name not in (*key, "row_id"):
            is_partly_null = count(name).between(1, count("*") - 1)
            has_conflict |= is_partly_null | (F.min(name) < F.max(name))
    key_stats = table.groupBy(*key).agg(
        count("*").alias("rows"), has_conflict.alias("conflicts")
    )
    key_not_null = all_not_null(key)
    key_counts = key_stats.agg(
        _total("rows").alias("row_count"),
        _total(when(~key_not_null, col("rows"))).alias("null_key_rows"),
        count_if(key_not_null & (col("rows") > 1)).alias("repeated_keys"),
        count_if(key_not_null & col("conflicts")).alias("conflicting_keys"),
    )
    orphans = (
        table.groupBy(foreign_key)
        .count()
        .join(referenced_table.select(foreign_key).distinct(), foreign_key, "left_anti")
    )
    orphan_count = orphans.agg(_total("count").alias("orphan_rows"))
    metrics = key_counts.unionByName(orphan_count, allowMissingColumns=True)
    return metrics.agg(*[F.max(name).alias(name) for name in metrics.columns])


def split_valid_and_quarantine(
    readings: DataFrame, buildings: DataFrame, output: Location
) -> tuple[DataFrame, DataFrame]:
    """Write the valid readings to ``valid`` and all others, with a ``status``, to ``quarantine``.

    Valid rows are deduplicated: one copy is kept, with the number of copies in ``deliveries``, and
    the rest are quarantined with the status ``repeat``.
    """
    known_buildings = buildings.select("building_id", lit(True).alias("is_registered"))
    checked = join_building_metadata(readings, known_buildings).select(
        *readings.columns, _first_validation_error().alias("status")
    )
    passed = checked.filter(isnull("status"))
    valid = (output / "valid").stage(lambda: _deduplicate_with_counts(passed, readings))

    duplicates = valid.withColumns(
        {"deliveries": col("deliveries") - 1, "status": lit("repeat")}
    )
    rejected = checked.filter(isnotnull("status")).unionByName(
        repeat_rows(duplicates, "deliveries")
    )
    return valid, (output / "quarantine").stage(lambda: rejected)


def count_by_status(valid: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count the valid and quarantined rows by building and status."""
    statuses = valid.select("building_id", lit("valid").alias("status"))
    statuses = statuses.union(quarantine.select("building_id", "status"))
    return statuses.groupBy("building_id", "status").agg(count("*").alias("row_count"))


def _deduplicate_with_counts(passed: DataFrame, readings: DataFrame) -> DataFrame:
    """Deduplicate the ``passed`` subset of ``readings``, counting the copies in ``deliveries``.

    Nearly all rows are distinct, so map-side aggregation would save nothing and hold a whole input
    split in memory. Rows are instead counted after the shuffle, in tasks of bounded size. Only hot
    keys (a meter and timestamp with more than one task's share of the rows) are pre-aggregated.
    """
    key = [*METER_KEY, "ts"]
    columns = readings.columns
    min_partitions = math.ceil(readings.count() / ROWS_PER_TASK)
    num_partitions = max(
        min_partitions, readings.sparkSession.sparkContext.defaultParallelism
    )
    is_hot_key = salt_count_per_key(readings, key, num_partitions) > 1
    subsets = passed.filter(~is_hot_key).repartition(
        num_partitions, *key
    ), passed.filter(is_hot_key)
    regular_counts, hot_counts = (
        df.groupBy(*columns).agg(count("*").alias("deliveries")) for df in subsets
    )
    return regular_counts.union(hot_counts)


def _first_validation_error() -> Column:
    return (
        when(isnull("ts"), "null_time")
        .when(~is_on_the_hour(), "off_hour")
        .when(isnull("meter") | ~is_known_meter(), "unknown_meter")
        .when(isnull("is_registered"), "unknown_building")
        .when(isnull("meter_reading"), "null_reading")
        .when(col("meter_reading") < 0, "negative_reading")
    )


def _total(column: Column | str) -> Column:
    return zeroifnull(F.sum(column))
