"""Operators on hourly time series: resampling, forward fill, lags, gaps and constant-value runs.

A series is the set of rows with the same ``keys``. Each operator that takes raw rows first
aggregates them to one row per series and hour, which parallelizes across the cluster. Subsequent
window functions see at most one row per calendar hour, regardless of the series' input row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
)

from meterspark.functions.timestamps import (
    HOURS_PER_DAY,
    to_epoch_hour,
    from_epoch_hour,
    is_on_the_hour,
    timestamp_literal,
)
from meterspark.operators.joins import lookup
from meterspark.schemas import require_columns
from meterspark.sources.storage import materialize

HOURS_PER_MASK = 64


@dataclass(frozen=True)
class HourSpan:
    """The first and last hour of a grid; both are ``None`` if the table has no timestamps."""

    first: datetime | None
    last: datetime | None


def get_full_day_span(df: DataFrame) -> HourSpan:
    """Return the span from 00:00 on the first date in ``df`` to 23:00 on the last."""
    require_columns(df, ["ts"])
    min_ts, max_ts = df.agg(F.min("ts"), F.max("ts")).first()
    if min_ts is None:
        return HourSpan(None, None)
    return HourSpan(
        datetime.combine(min_ts, time(0)), datetime.combine(max_ts, time(23))
    )


def build_hourly_grid(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], span: HourSpan | None
) -> DataFrame:
    """Resample each series to exactly one row per hour of ``span``, which must cover ``df``.

    Without a span, each series runs from its own first hour to its own last. Each measure is the
    maximum value for the hour, or null, and ``is_observed`` flags hours that had an input row. Rows
    with a null or off-hour timestamp contribute no values, but their series is still included.
    """
    require_columns(df, [*keys, "ts", *measures])
    epoch_hour = when(is_on_the_hour(), to_epoch_hour()).alias("reported")
    hourly_df = df.groupBy(*keys, epoch_hour).agg(
        count("*").alias("reports"), *[F.max(name).alias(name) for name in measures]
    )

    # Explode each observation into the hours up to the next one, so the grid needs no join.
    reported = col("reported")
    first_hour = to_epoch_hour(timestamp_literal(span.first)) if span else reported
    last_hour = to_epoch_hour(timestamp_literal(span.last)) if span else reported
    window = Window.partitionBy(*keys).orderBy(reported)
    ranges_df = hourly_df.withColumns(
        {
            "start": when(row_number().over(window) == 1, first_hour).otherwise(
                reported
            ),
            "stop": coalesce(lead(reported).over(window) - 1, last_hour),
        }
    ).filter(col("start") <= col("stop"))
    # A gap can span centuries, so split it into days first to keep the arrays small.
    days_df = ranges_df.withColumn(
        "day", explode(sequence("start", "stop", lit(HOURS_PER_DAY)))
    )
    hours = sequence("day", least(col("day") + (HOURS_PER_DAY - 1), "stop"))
    is_observed = reported.eqNullSafe(col("grid_hour"))
    return days_df.withColumn("grid_hour", explode(hours)).select(
        *keys,
        from_epoch_hour("grid_hour").alias("ts"),
        *[when(is_observed, col(name)).alias(name) for name in measures],
        is_observed.alias("is_observed"),
    )


def add_missing_hours(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pad every series to the table's full-day span, flagging input rows with ``is_observed``.

    Rows on the hour are kept unchanged, including duplicates; all other rows are dropped.
    """
    grid_df = build_hourly_grid(df, keys, [], get_full_day_span(df))
    observed_df = df.filter(is_on_the_hour()).withColumn("is_observed", lit(True))
    return observed_df.unionByName(
        grid_df.filter(~col("is_observed")), allowMissingColumns=True
    )


def forward_fill(
    grid_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Fill each null measure in an hourly grid with the last non-null value in its series."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return grid_df.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in measures}
    )


def lag_column_name(measure: str, lag_hours: int) -> str:
    """Return the column name for ``measure`` lagged by ``lag_hours``."""
    return f"{measure}_lag_{lag_hours}" if lag_hours else measure


def add_lags(
    grid_df: DataFrame, keys: Sequence[str], measures: Sequence[str], max_lag: int
) -> DataFrame:
    """Add ``<measure>_lag_<k>`` for k from 1 to ``max_lag`` to a gapless hourly grid."""
    window = Window.partitionBy(*keys).orderBy("ts")
    return grid_df.withColumns(
        {
            lag_column_name(name, lag): F.lag(name, lag).over(window)
            for lag in range(1, max_lag + 1)
            for name in measures
        }
    )


def add_lags_across_gaps(
    hourly_df: DataFrame, keys: Sequence[str], measure: str, max_lag: int
) -> DataFrame:
    """Add lag columns to series with at most one row per hour, without filling gaps first.

    If a row exists k hours earlier, it must be among the k preceding rows.
    """
    window = Window.partitionBy(*keys).orderBy("_hour")
    offsets = range(1, max_lag + 1)
    hour_diffs = {
        offset: col("_hour") - F.lag("_hour", offset).over(window) for offset in offsets
    }
    prev_values = {offset: F.lag(measure, offset).over(window) for offset in offsets}
    lag_columns = {
        lag_column_name(measure, lag): coalesce(
            *[
                when(hour_diffs[offset] == lag, prev_values[offset])
                for offset in range(1, lag + 1)
            ]
        )
        for lag in offsets
    }
    return (
        hourly_df.withColumn("_hour", to_epoch_hour())
        .withColumns(lag_columns)
        .drop("_hour")
    )


def find_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each range of missing hours between two observed hours of a series.

    Returns the keys, ``gap_start``, ``gap_end`` and ``missing_hours``. Observed hours are encoded
    as bitmasks, so only one row per 64 hours of a series is shuffled.
    """
    hours_df = df.filter(is_on_the_hour()).select(*keys, to_epoch_hour().alias("hour"))
    masks_df = (
        hours_df.withColumn("bit", pmod("hour", lit(HOURS_PER_MASK)).cast("int"))
        .groupBy(*keys, (col("hour") - col("bit")).alias("first_hour"))
        .agg(bit_or(expr("shiftleft(1L, bit)")).alias("mask"))
    )
    mask = col("mask")
    boundaries_df = (
        masks_df.withColumn("bit", explode(sequence(lit(0), lit(HOURS_PER_MASK - 1))))
        .withColumn(
            "opens", bit_get(mask.bitwiseAND(bitwise_not(shiftleft(mask, 1))), "bit")
        )
        .withColumn(
            "closes",
            bit_get(mask.bitwiseAND(bitwise_not(shiftrightunsigned(mask, 1))), "bit"),
        )
        .filter(col("opens") + col("closes") > 0)
        .withColumn("hour", col("first_hour") + col("bit"))
    )
    prev_hour = F.lag("hour").over(Window.partitionBy(*keys).orderBy("hour"))
    return (
        boundaries_df.withColumn("missing_hours", col("hour") - prev_hour - 1)
        .filter((col("opens") == 1) & (col("missing_hours") > 0))
        .select(
            *keys,
            from_epoch_hour(col("hour") - col("missing_hours")).alias("gap_start"),
            from_epoch_hour(col("hour") - 1).alias("gap_end"),
            "missing_hours",
        )
    )


def find_flat_runs(
    df: DataFrame, keys: Sequence[str], measure: str, min_hours: int
) -> DataFrame:
    """Find each run of at least ``min_hours`` consecutive hours with a constant value.

    Returns the keys, ``run_start``, ``run_end``, ``run_hours`` and ``flat_value``. Any such run
    fully covers a block of half that length, so a first pass finds the constant blocks, and only
    those and their neighbours are checked hour by hour.
    """
    block_hours = (min_hours + 1) // 2
    values_df = (
        df.filter(is_on_the_hour() & isnotnull(measure))
        .select(*keys, to_epoch_hour().alias("hour"), measure)
        .withColumn("block", floor(col("hour") / block_hours))
    )
    is_flat = (F.min(measure) == F.max(measure)) & (count("*") >= block_hours)
    nearby_blocks = sequence(col("block") - 1, col("block") + 1)
    candidates_df = (
        values_df.groupBy(*keys, "block")
        .agg(is_flat.alias("is_flat"))
        .filter("is_flat")
        .select(*keys, explode(nearby_blocks).alias("block"))
        .distinct()
    )
    flat_hours_df = (
        lookup(values_df, materialize(candidates_df), ["block", *keys], "left_semi")
        .groupBy(*keys, "hour")
        .agg(F.min(measure).alias("flat_value"), F.max(measure).alias("highest"))
        .filter(col("flat_value") == col("highest"))
    )
    # Gaps and islands: hour minus row number is constant within a run, so it serves as the run ID.
    window = Window.partitionBy(*keys).orderBy("flat_value", "hour")
    return (
        flat_hours_df.withColumn("run", col("hour") - row_number().over(window))
        .groupBy(*keys, "flat_value", "run")
        .agg(
            from_epoch_hour(F.min("hour")).alias("run_start"),
            from_epoch_hour(F.max("hour")).alias("run_end"),
            count("*").alias("run_hours"),
        )
        .filter(col("run_hours") >= min_hours)
        .select(*keys, "run_start", "run_end", "run_hours", "flat_value")
    )
