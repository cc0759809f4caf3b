"""Approximate profiles that shuffle fixed-size sketches instead of raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from meterspark.functions.timestamps import date_of
from meterspark.operators.meters import (
    join_building_metadata,
    decode_meter,
    filter_valid_readings,
)
from meterspark.schemas import METER_KEY

PERCENTILES = (1, 25, 50, 75, 99)
# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2**14 registers give distinct counts a standard error of 0.8 percent.
HLL_PRECISION = 14
MIN_FREQUENT_SHARE = 0.002
# Per-partition sketches are merged into this many groups, whose estimates are then summed.
SKETCH_GROUPS = 256


def estimate_site_quantiles(
    readings: DataFrame, buildings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate reading percentiles per site and meter type, along with the exact reading count."""
    probabilities = [percentile / 100 for percentile in percentiles]
    aggregated_df = (
        join_building_metadata(
            filter_valid_readings(readings), buildings, "site_id", how="inner"
        )
        .groupBy("site_id", "meter")
        .agg(
            count("*").alias("reading_count"),
            percentile_approx("meter_reading", probabilities, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .withColumn("percent", lit(list(percentiles)))
    )
    exploded_df = aggregated_df.select(
        "site_id", "meter", "reading_count", inline(arrays_zip("percent", "estimate"))
    )
    return decode_meter(
        exploded_df.select("site_id", "meter", "percent", "reading_count", "estimate")
    )


def estimate_daily_activity(readings: DataFrame) -> DataFrame:
    """Compute the exact row count and approximate distinct building and meter counts per date."""
    meter_hash = when(isnotnull("meter"), xxhash64(*METER_KEY))
    return (
        readings.filter(isnotnull("ts"))
        .groupBy(date_of().alias("dt"))
        .agg(
            count("*").alias("row_count"),
            _estimate_distinct_count(col("building_id")).alias("building_estimate"),
            _estimate_distinct_count(meter_hash).alias("meter_estimate"),
        )
    )


def find_frequent_values(
    readings: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of their meter type's readings.

    A heavy-hitter sketch with no false negatives yields at most 2 / ``min_share`` candidates per
    type. A second pass counts only those, so the long tail of rare values is never shuffled.
    """
    reading = col("meter_reading")
    # Adding zero normalizes -0.0 to 0.0; the sketch would otherwise count them separately.
    normalized_df = filter_valid_readings(readings).select(
        "meter", (reading + 0.0).alias("meter_reading")
    )
    candidates = broadcast(_find_heavy_hitters(normalized_df, math.ceil(2 / min_share)))
    # Non-candidate values are grouped under null, so they still count toward the type's total.
    counts = (
        normalized_df.join(candidates, ["meter", "meter_reading"], "left")
        .groupBy("meter", col("candidate").alias("meter_reading"))
        .agg(count("*").alias("count_estimate"))
    )
    total_per_type = F.sum("count_estimate").over(Window.partitionBy("meter"))
    frequent_df = counts.withColumn("needed", min_share * total_per_type).filter(
        reading.isNotNull() & (col("count_estimate") >= col("needed"))
    )
    return decode_meter(frequent_df.drop("needed"))


def _find_heavy_hitters(readings: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` values per meter type, including all with a share of at least 2 / ``k``."""
    sketch = expr(f"approx_top_k(meter_reading, {2 * k}, {10 * k})")
    bucketed_df = readings.withColumn("group", spark_partition_id() % SKETCH_GROUPS)
    group_sketches = bucketed_df.groupBy("meter", "group").agg(sketch.alias("top"))
    top_items = group_sketches.select("meter", inline("top"))
    estimates = top_items.groupBy("meter", "item").agg(F.sum("count").alias("estimate"))
    rank = row_number().over(Window.partitionBy("meter").orderBy(desc("estimate")))
    candidates = estimates.withColumn("place", rank).filter(col("place") <= k)
    return candidates.select(
        "meter", *[col("item").alias(name) for name in ("meter_reading", "candidate")]
    )


def _estimate_distinct_count(column: Column) -> Column:
    sketch = hll_sketch_agg(column, HLL_PRECISION)
    # A merged sketch is estimated from its registers alone, so the self-union makes the result
    # independent of input order.
    return hll_sketch_estimate(hll_union(sketch, sketch))
