"""Histograms, kernel density estimates and the Kolmogorov-Smirnov distance."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from meterspark.functions.numeric import log_scale_bucket
from meterspark.operators.cumulative import with_running_totals

# A value less than this many bin widths below an edge is treated as equal to the edge.
EDGE_TOLERANCE = 1e-9
# High enough to spread even a narrow-range measure like air pressure over hundreds of buckets.
DISTANCE_RESOLUTION = 2**12


@dataclass(frozen=True)
class Bins:
    """``count`` equal-width bins. Each includes its lower edge; the last also includes ``high``."""

    count: int
    low: float
    high: float

    @property
    def width(self) -> float:
        """The width of one bin."""
        return (self.high - self.low) / self.count

    def number_of(self, value: Column) -> Column:
        """Return the 0-based bin index of a value, or null if it is out of range."""
        position = zeroifnull(try_divide(value - self.low, lit(self.width)))
        bin_index = least(floor(position + EDGE_TOLERANCE), lit(self.count - 1))
        return when(value.between(self.low, self.high), bin_index.cast("int"))


def compute_bins(df: DataFrame, bin_counts: Mapping[str, int]) -> dict[str, Bins]:
    """Compute bins spanning each column's minimum to its maximum.

    A constant column gets a range of width 1 around its value. All-null columns are omitted.
    """
    ranges = df.agg(*[array(F.min(name), F.max(name)) for name in bin_counts]).first()
    bins = {}
    for (name, count), (low, high) in zip(bin_counts.items(), ranges):
        if low is not None:
            margin = 0.5 if low == high else 0.0
            bins[name] = Bins(count, low - margin, high + margin)
    return bins


def compute_histograms(
    df: DataFrame,
    bins: Mapping[str, Bins],
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count the values of several columns per group and bin, in one pass.

    Returns the keys, ``variable_name``, ``bin``, ``lower_edge``, ``upper_edge`` and ``row_count``,
    which is 0 for an empty bin. Rows are weighted by the ``weight`` column, if given.
    """
    bin_indices = array(*[spec.number_of(col(name)) for name, spec in bins.items()])
    binned_df = df.select(
        *keys,
        (col(weight) if weight else lit(1)).alias("weight"),
        posexplode(bin_indices.cast("array<int>")).alias("variable", "bin"),
    )
    counts_df = binned_df.groupBy(*keys, "variable", "bin").agg(
        F.sum("weight").alias("rows")
    )
    non_empty_bins = collect_list(when(col("bin").isNotNull(), struct("bin", "rows")))
    per_variable_df = counts_df.groupBy(*keys, "variable").agg(
        map_from_entries(non_empty_bins).alias("counts")
    )

    specs = array(
        *[
            struct(*map(lit, (name, spec.count, spec.low, spec.width)))
            for name, spec in bins.items()
        ]
    ).cast("array<struct<name: string, count: int, low: double, width: double>>")
    spec = specs[col("variable")]
    bin_index = col("bin")
    all_bins = explode(sequence(lit(0), spec["count"] - 1))
    return per_variable_df.withColumn("bin", all_bins).select(
        *keys,
        spec["name"].alias("variable_name"),
        bin_index,
        (spec["low"] + bin_index * spec["width"]).alias("lower_edge"),
        (spec["low"] + (bin_index + 1) * spec["width"]).alias("upper_edge"),
        zeroifnull(try_element_at("counts", bin_index)).alias("row_count"),
    )


def estimate_daily_density(
    daily_df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    num_points: int = 100,
    cut: float = 2.0,
) -> DataFrame:
    """Estimate the Gaussian kernel density of daily values per group, as in a violin plot.

    The bandwidth follows Scott's rule. The grid ``x`` has ``num_points`` evenly spaced values and
    extends ``cut`` bandwidths past the extremes. Groups with fewer than two distinct values are
    omitted. ``daily_df`` has one row per group and date, so the number of days bounds the size of
    each window partition.
    """
    window = Window.partitionBy(*keys)
    low = F.min(value_column).over(window)
    high = F.max(value_column).over(window)
    bandwidth = stddev_samp(value_column).over(window) * F.pow(
        F.count(value_column).over(window), -0.2
    )
    grid_df = (
        daily_df.filter(col(value_column).isNotNull())
        .select(
            *keys,
            value_column,
            low.alias("low"),
            high.alias("high"),
            bandwidth.alias("bandwidth"),
        )
        .filter((col("low") < col("high")) & (col("bandwidth") > 0))
        .withColumn("point_no", explode(sequence(lit(0), lit(num_points - 1))))
    )
    margin = cut * col("bandwidth")
    step = (col("high") - col("low") + 2 * margin) / (num_points - 1)
    x = col("low") - margin + col("point_no") * step
    z = (x - col(value_column)) / col("bandwidth")
    kernel = exp(-z * z / 2) / (col("bandwidth") * math.sqrt(math.tau))
    return grid_df.groupBy(*keys, "point_no").agg(
        F.min(x).alias("x"), avg(kernel).alias("density")
    )


def compute_ks_distance(
    df: DataFrame, keys: Sequence[str], value_column: str, samples: Mapping[str, Column]
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` between two samples in each group.

    ``samples`` maps two sample names to their filter conditions; the result has a column with each
    name, holding that sample's size. Groups missing either sample are omitted.
    """
    counts_df = (
        df.filter(col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .agg(*[count_if(condition).alias(name) for name, condition in samples.items()])
    )
    bucket = log_scale_bucket(value_column, DISTANCE_RESOLUTION)
    cumulative_df = with_running_totals(
        counts_df, keys, value_column, bucket, list(samples)
    )
    first_cdf, second_cdf = [
        try_divide(col(f"{name}_before") + col(name), f"{name}_total")
        for name in samples
    ]
    return (
        cumulative_df.groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in samples],
            F.max(F.abs(first_cdf - second_cdf)).alias("distance"),
        )
        .filter(col("distance").isNotNull())
    )
