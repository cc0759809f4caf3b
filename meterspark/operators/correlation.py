"""Pearson correlations with pairwise deletion of nulls."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    isnull,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from meterspark.functions import all_not_null
from meterspark.operators.joins import lookup
from meterspark.operators.moments import Moments, collect_moments
from meterspark.schemas import BIGINT, DOUBLE, STRING, build_schema
from meterspark.sources.summaries import create_summary_df

CORRELATION_SCHEMA = build_schema(
    column_a=STRING, column_b=STRING, pair_count=BIGINT, correlation=DOUBLE
)


def pearson_aggregates(column_a: str, column_b: str) -> tuple[Column, Column]:
    """Return the aggregates ``pair_count`` and ``correlation`` (null if a column is constant)."""
    both_not_null = all_not_null([column_a, column_b])
    x = when(both_not_null, col(column_a))
    y = when(both_not_null, col(column_b))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = try_divide(
        covar_pop(column_a, column_b), stddev_pop(x) * stddev_pop(y)
    )
    return count_if(both_not_null).alias("pair_count"), when(
        has_variance, correlation
    ).alias("correlation")


def correlate(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation matrix of ``columns``, with one row per ordered pair."""
    return _build_correlation_table(df, columns, collect_moments(df, columns))


def correlate_with_lookup(
    facts_df: DataFrame, measure: str, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Like ``correlate``, for a measure of ``facts_df`` and the non-key columns of ``lookup_df``.

    The facts are pre-aggregated by join key, so the wide joined rows exist only once per key.
    """
    columns = [measure, *[name for name in lookup_df.columns if name not in on]]
    has_variance = F.min(measure) < F.max(measure)
    aggregated_df = facts_df.groupBy(*on, isnull(measure).alias("is_null")).agg(
        count("*").alias("size"),
        when(has_variance, var_pop(measure)).alias("variance"),
        when(has_variance, avg(measure)).otherwise(F.min(measure)).alias(measure),
    )
    moments = collect_moments(
        lookup(aggregated_df, lookup_df, on),
        columns,
        pool_size="size",
        pool_variance="variance",
    )
    return _build_correlation_table(facts_df, columns, moments)


def _build_correlation_table(
    source_df: DataFrame, columns: Sequence[str], moments_by_group: dict[tuple, Moments]
) -> DataFrame:
    moments = moments_by_group.get(()) or Moments(
        *np.zeros((4, len(columns), len(columns)))
    )
    rows = [
        (
            columns[i],
            columns[j],
            int(moments.count[i, j]),
            None if np.isnan(value) else value,
        )
        for (i, j), value in np.ndenumerate(moments.correlations())
    ]
    return create_summary_df(source_df.sparkSession, rows, CORRELATION_SCHEMA)
