"""Row indexing, ranking and sampling without moving a whole table into a single partition."""

from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    date_part,
    explode,
    expr,
    floor,
    hour,
    least,
    lit,
    minute,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from meterspark.functions.timestamps import date_of, timestamp_literal
from meterspark.sources.storage import ensure_checkpoint_dir, materialize

# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
ROW_NUMBER_BITS = 33
# Rows that need more copies than this are replicated across multiple tasks.
COPIES_PER_TASK = 100_000


def with_row_index(
    frame: DataFrame, order: Sequence[str], index_column: str
) -> DataFrame:
    """Sort by ``order``, ascending with nulls last, and prepend a 0-based row index.

    Each range partition numbers its own rows, offset by the row count of all preceding partitions.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    sorted_df = (
        # Break ties by source partition so that many identical rows can span multiple partitions.
        frame.withColumn("_origin", spark_partition_id())
        .orderBy(*[asc_nulls_last(column) for column in order], "_origin")
        .select(*frame.columns, monotonically_increasing_id().alias("_id"))
        # Range bounds are sampled, so checkpoint to count and index the same partitioning.
        .checkpoint()
    )
    partition_id = shiftright("_id", ROW_NUMBER_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(n, 0) for n in range(max(row_counts, default=0))), initial=0
    )
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.select(
        (offset + col("_id") % 2**ROW_NUMBER_BITS).alias(index_column), *frame.columns
    )


def top_k(frame: DataFrame, k: int, score: Column, tie_break: str) -> DataFrame:
    """Return the top ``k`` rows by score with a 1-based ``place``, ties by lowest ``tie_break``."""
    entries_df = frame.select(
        struct(-score, col(tie_break), struct(*frame.columns).alias("row")).alias(
            "entry"
        )
    )
    top_df = (
        entries_df.orderBy("entry")
        .limit(k)
        .agg(sort_array(collect_list("entry")).alias("all"))
    )
    return top_df.select(posexplode("all")).select(
        (col("pos") + 1).alias("place"), "col.row.*"
    )


def deterministic_sample(
    frame: DataFrame, size: int, key: str, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows uniformly by hashing the unique ``key``, whatever the order or layout."""
    key_hash = xxhash64(lit(seed), key)
    # Prefilter to about twice the sample size so one task need not merge every partition's top rows.
    fraction = (2 * size + 100) / max(frame.count(), 1)
    candidates_df = materialize(frame.filter(key_hash / 2.0**64 + 0.5 <= fraction))
    return (
        (candidates_df if candidates_df.count() >= size else frame)
        .orderBy(key_hash, key)
        .limit(size)
    )


def latest_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row by ``order``, with map-side aggregation."""
    other_columns = [name for name in frame.columns if name not in (*keys, *order)]
    latest_df = frame.groupBy(*keys).agg(
        F.max(struct(*order, *other_columns)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*frame.columns)


def repeat_rows(frame: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times and drop that column; large counts span tasks."""
    num_copies = col(count_column)
    chunks_df = frame.filter(num_copies > 0).withColumn(
        "_done", explode(sequence(lit(0), num_copies - 1, lit(COPIES_PER_TASK)))
    )
    partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_size = least(num_copies - col("_done"), lit(COPIES_PER_TASK))
    return (
        chunks_df.repartition(partitions, *chunks_df.columns)
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .drop(count_column, "_done", "_copy")
    )


class RankedTimestamp(NamedTuple):
    """A timestamp from a table, with the number of earlier rows and the total row count."""

    time: datetime | None
    rows_before: int
    row_count: int


def find_timestamp_at_quantile(
    frame: DataFrame, quantile: float, tolerance: float = 0.0
) -> RankedTimestamp:
    """Find the timestamp at position ``quantile`` * n among all n rows in time order, nulls last.

    Falls back to the latest timestamp if that position has none; ``time`` is ``None`` if there are
    no timestamps at all. The result may be earlier by up to a ``tolerance`` fraction of the rows.

    To avoid a sort, this counts rows per day and then drills down into the day, minute and
    millisecond containing the position, so each aggregation returns a bounded number of groups.
    """
    periods = _count_by_time_grain(frame, date_of("ts"))
    row_count = sum(period.size for period in periods)
    periods = [period for period in periods if period.earliest is not None]
    if not periods:
        return RankedTimestamp(None, 0, row_count)
    position = min(
        round(quantile * row_count), sum(period.size for period in periods) - 1
    )
    minute_of_day = hour("ts") * 60 + minute("ts")
    millisecond_of_minute = floor(date_part(lit("SECOND"), "ts") * 1000)
    finer_grains = iter([minute_of_day, millisecond_of_minute, col("ts")])
    rows_before = 0
    while True:
        for period in sorted(periods, key=lambda period: period.earliest):
            if position < rows_before + period.size:
                break
            rows_before += period.size
        if (
            period.earliest == period.latest
            or position - rows_before <= tolerance * row_count
        ):
            return RankedTimestamp(period.earliest, rows_before, row_count)
        in_period = col("ts").between(
            timestamp_literal(period.earliest), timestamp_literal(period.latest)
        )
        periods = _count_by_time_grain(frame.filter(in_period), next(finer_grains))


def _count_by_time_grain(frame: DataFrame, grain: Column) -> list[Row]:
    aggregates = (
        count("*").alias("size"),
        F.min("ts").alias("earliest"),
        F.max("ts").alias("latest"),
    )
    return frame.groupBy(grain).agg(*aggregates).collect()
