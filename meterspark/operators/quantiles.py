"""Exact quantiles and box plot statistics for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead
counts values in order-preserving buckets, uses the counts to locate the few buckets containing the
target ranks, and refines only those. Only buckets and the values within a bucket are ever sorted.
"""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    exists,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from meterspark.functions.numeric import log_scale_bucket
from meterspark.operators.joins import join_on, lookup
from meterspark.sources.storage import materialize

HALF = Fraction(1, 2)
QUARTILES = {"q1": Fraction(1, 4), "median": HALF, "q3": Fraction(3, 4)}

# Bucket resolutions, coarse to fine. The first covers all doubles in under 100,000 buckets, each
# later one splits a bucket into 16,384, and the finest buckets span about a million doubles each.
RESOLUTIONS = (2**5, 2**19, 2**33)
# Buckets with more rows than this are subdivided before their values are sorted.
MAX_BUCKET_ROWS = 2_000_000

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5
# Values within this tolerance of a fence are not treated as outliers.
FENCE_TOLERANCE = 1e-9


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
    weight_column: str | None = None,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Compute the named quantiles and ``value_count`` of the non-null values in each group.

    Quantile p is linearly interpolated at position p * (n - 1). ``weight_column`` holds frequency
    weights, so pre-aggregated counts give the same result as the original rows.
    """
    values_df = df.select(
        *keys,
        col(value_column).cast("double").alias("_value"),
        (col(weight_column) if weight_column else lit(1)).alias("_weight"),
    ).filter(col("_value").isNotNull() & (col("_weight") > 0))
    fractions = _quantile_fractions(quantiles.values())

    candidates_df = values_df
    for resolution in RESOLUTIONS:
        bucket = log_scale_bucket("_value", resolution)
        target_buckets_df = _find_quantile_buckets(
            candidates_df.withColumn("_cell", bucket), keys, fractions
        )
        target_buckets_df = materialize(target_buckets_df)
        candidates_df = lookup(
            values_df.withColumn("_cell", bucket),
            target_buckets_df.select(*keys, "_cell", "_below", "value_count"),
            [*keys, "_cell"],
            "inner",
            spread_by="_value",
            match_nulls=True,
        )
        if target_buckets_df.filter(col("_unsorted_rows") > max_bucket_rows).isEmpty():
            break

    # Each group is reduced to at most two distinct values per quantile.
    neighbours_df = (
        _find_quantile_buckets(
            candidates_df.withColumn("_cell", col("_value")), keys, fractions
        )
        .groupBy(*keys, "value_count")
        .agg(sort_array(collect_list(struct("_below", "_cell"))).alias("_neighbours"))
    )
    return neighbours_df.withColumn(
        "_quantiles", transform(fractions, _interpolate_quantile)
    ).select(
        *keys,
        "value_count",
        *[col("_quantiles")[n].alias(name) for n, name in enumerate(quantiles)],
    )


def compute_quantile_edges(
    df: DataFrame, bin_counts: Mapping[str, int], weight_column: str
) -> dict[str, list[float]]:
    """Compute the exact quantiles 0, 1/b, ..., 1 of each column with b bins; empty if all null."""
    values_df = df.unpivot(weight_column, list(bin_counts), "variable", "value")
    return compute_quantile_edges_by_variable(values_df, bin_counts, weight_column)


def compute_quantile_edges_by_variable(
    values_df: DataFrame, bin_counts: Mapping[str, int], weight_column: str
) -> dict[str, list[float]]:
    """Like ``compute_quantile_edges``, but for long-format rows of ``variable`` and ``value``."""
    fractions = {
        Fraction(step, num_bins)
        for num_bins in bin_counts.values()
        for step in range(num_bins + 1)
    }
    columns = {
        fraction: f"q_{fraction.numerator}_{fraction.denominator}"
        for fraction in sorted(fractions)
    }
    quantiles = {column: fraction for fraction, column in columns.items()}
    edges = {name: [] for name in bin_counts}
    for row in exact_quantiles(
        values_df, ["variable"], "value", quantiles, weight_column
    ).collect():
        num_bins = bin_counts[row.variable]
        edges[row.variable] = [
            row[columns[Fraction(step, num_bins)]] for step in range(num_bins + 1)
        ]
    return edges


def aggregate_value_buckets(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute ``rows``, ``total`` and ``highest`` per group and coarse bucket (``_cell``)."""
    bucket = log_scale_bucket(value_column, RESOLUTIONS[0]).alias("_cell")
    aggregates = (
        count("*").alias("rows"),
        F.sum(value_column).alias("total"),
        F.max(value_column).alias("highest"),
    )
    return df.filter(isnotnull(value_column)).groupBy(*keys, bucket).agg(*aggregates)


def compress_for_medians(
    df: DataFrame,
    buckets_df: DataFrame,
    groupings: Sequence[Sequence[str]],
    value_column: str,
) -> DataFrame:
    """Compress ``df`` into values weighted by ``rows``, preserving the medians of each grouping.

    ``buckets_df`` is the materialized ``aggregate_value_buckets`` output for the finest grouping.
    A single pass expands the buckets that contain a median; every other bucket is represented by
    its maximum value.
    """
    join_keys = buckets_df.drop("rows", "total", "highest").columns
    weighted_df = buckets_df.withColumnsRenamed(
        {"rows": "_weight", "highest": "_value"}
    )
    other_buckets_df = buckets_df
    for keys in groupings:
        target_buckets_df = _find_quantile_buckets(
            weighted_df, keys, _quantile_fractions([HALF])
        ).select(*keys, "_cell")
        other_buckets_df = join_on(
            other_buckets_df,
            target_buckets_df,
            target_buckets_df.columns,
            "left_anti",
            match_nulls=True,
        )
    median_buckets_df = materialize(
        join_on(
            buckets_df, other_buckets_df, join_keys, "left_anti", match_nulls=True
        ).select(join_keys)
    )
    values_df = df.withColumn("_cell", log_scale_bucket(value_column, RESOLUTIONS[0]))
    expanded_df = lookup(
        values_df.filter(isnotnull(value_column)),
        median_buckets_df,
        join_keys,
        "left_semi",
        value_column,
        True,
    )
    collapsed_df = lookup(
        buckets_df, median_buckets_df, join_keys, "left_anti", match_nulls=True
    ).select(*join_keys, "highest", "rows")
    return (
        expanded_df.groupBy(*join_keys, value_column)
        .agg(count("*").alias("rows"))
        .union(collapsed_df)
        .drop("_cell")
    )


def compute_tukey_fences(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute ``value_count``, the quartiles, ``lower_fence`` and ``upper_fence`` per group."""
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return exact_quantiles(df, keys, value_column, QUARTILES).withColumns(
        {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
    )


def is_outside_fences(value_column: str) -> Column:
    """Return whether the value is below the row's ``lower_fence`` or above its ``upper_fence``."""
    return ~col(value_column).between(
        col("lower_fence") - FENCE_TOLERANCE, col("upper_fence") + FENCE_TOLERANCE
    )


def compute_box_plot_stats(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute box plot statistics per group: count, quartiles, whiskers and outlier count."""
    fences_df = materialize(compute_tukey_fences(df, keys, value_column))
    is_outlier = is_outside_fences(value_column)
    return (
        lookup(
            df.select(*keys, value_column),
            fences_df,
            keys,
            "inner",
            spread_by=value_column,
            match_nulls=True,
        )
        .groupBy(*keys, "value_count", *QUARTILES)
        .agg(
            F.min(when(~is_outlier, col(value_column))).alias("whisker_low"),
            F.max(when(~is_outlier, col(value_column))).alias("whisker_high"),
            count_if(is_outlier).alias("outlier_count"),
        )
    )


def _quantile_fractions(quantiles: Iterable[Fraction]) -> Column:
    fractions_sql = ", ".join(
        str(fraction.as_integer_ratio()) for fraction in quantiles
    )
    return expr(f"array({fractions_sql})").cast(
        "array<struct<numerator: long, denominator: long>>"
    )


def _find_quantile_buckets(
    df: DataFrame, keys: Sequence[str], fractions: Column
) -> DataFrame:
    """Count rows per bucket (``_cell``) and keep the buckets with a rank adjacent to a quantile.

    ``_below`` is the number of values in the group's lower buckets. Rows selected in a coarser
    pass carry their parent bucket's ``_below``, which also identifies that bucket.
    """
    is_refinement = "_below" in df.columns
    parent_keys = [*keys, "_below", "value_count"] if is_refinement else keys
    buckets_df = df.groupBy(*parent_keys, "_cell").agg(
        F.sum("_weight").alias("_size"),
        when(F.min("_value") < F.max("_value"), count("*")).alias("_unsorted_rows"),
    )
    window = Window.partitionBy(*parent_keys).orderBy("_cell")
    count_below = F.sum("_size").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("_size")
    if is_refinement:
        buckets_df = buckets_df.withColumn("_below", col("_below") + count_below)
    else:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        buckets_df = buckets_df.withColumns(
            {"_below": count_below, "value_count": F.sum("_size").over(full_window)}
        )
    return buckets_df.filter(exists(fractions, _contains_rank))


def _quantile_rank_bounds(share: Column) -> tuple[Column, Column, Column]:
    """Return the floor, ceiling and fractional part of a quantile's position.

    Integer arithmetic avoids rounding errors when the position falls exactly on a rank.
    """
    scaled_position = (col("value_count") - 1) * share["numerator"]
    lower = call_function("div", scaled_position, share["denominator"])
    fractional_part = scaled_position % share["denominator"] / share["denominator"]
    return lower, lower + ceil(fractional_part), fractional_part


def _contains_rank(share: Column) -> Column:
    lower, upper, _ = _quantile_rank_bounds(share)
    return (col("_below") <= upper) & (col("_below") + col("_size") > lower)


def _interpolate_quantile(share: Column) -> Column:
    def get_value_at_rank(rank: Column) -> Column:
        up_to_rank = F.filter("_neighbours", lambda x: x["_below"] <= rank)
        return element_at(up_to_rank, -1)["_cell"]

    lower, upper, fractional_part = _quantile_rank_bounds(share)
    return (
        get_value_at_rank(lower)
        + (get_value_at_rank(upper) - get_value_at_rank(lower)) * fractional_part
    )
