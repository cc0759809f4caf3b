"""Profile the numeric columns of any DataFrame against a target column."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from meterspark.functions.bands import quantile_bin
from meterspark.operators.quantiles import compute_quantile_edges_by_variable
from meterspark.schemas import DOUBLE, STRING, require_columns, build_schema
from meterspark.sources.storage import materialize
from meterspark.sources.summaries import create_summary_df

BIN_EDGES_SCHEMA = build_schema(
    column_name=STRING, bin=STRING, lower_edge=DOUBLE, upper_edge=DOUBLE
)


def profile_columns(
    df: DataFrame,
    target: str,
    bin_counts: Mapping[str, int],
    counted: Column | None = None,
) -> DataFrame:
    """Compute the edges, ``row_count`` and ``mean_target`` of each column's equal-frequency bins.

    Duplicate edges are merged, and nulls go in the 'none' bin. Edges are computed from all rows,
    while the statistics only include rows matching the ``counted`` predicate. The input is scanned
    once, to pre-aggregate it by distinct value.
    """
    require_columns(df, [target, *bin_counts])
    if min(bin_counts.values(), default=0) < 1:
        raise ValueError("Name at least one column, each with at least one bin.")
    counted = lit(True) if counted is None else counted
    name_value_structs = [
        struct(lit(name).alias("variable"), col(name).cast("double").alias("value"))
        for name in bin_counts
    ]
    unpivoted_df = df.select(
        inline(array(*name_value_structs)),
        counted.alias("counted"),
        when(counted, col(target)).alias("y"),
    )
    value_totals = materialize(
        unpivoted_df.groupBy("variable", "value").agg(
            count("*").alias("all_rows"),
            count_if("counted").alias("rows"),
            count("y").alias("targets"),
            F.sum("y").alias("total"),
        )
    )
    edges = compute_quantile_edges_by_variable(value_totals, bin_counts, "all_rows")
    bin_label = coalesce(
        *[
            when(col("variable") == name, quantile_bin("value", edges[name]))
            for name in edges
        ]
    )
    bin_stats = (
        value_totals.filter(col("rows") > 0)
        .groupBy(col("variable").alias("column_name"), bin_label.alias("bin"))
        .agg(
            F.sum("rows").alias("row_count"),
            try_divide(F.sum("total"), F.sum("targets")).alias("mean_target"),
        )
    )
    bin_bounds = []
    for name, column_edges in edges.items():
        unique_edges = sorted(set(column_edges))
        intervals = pairwise(
            unique_edges * 2 if len(unique_edges) == 1 else unique_edges
        )
        bin_bounds += [
            (name, str(bin_index), *interval)
            for bin_index, interval in enumerate(intervals)
        ]
    # Safe to broadcast: at most one row per requested bin.
    bin_bounds = broadcast(
        create_summary_df(df.sparkSession, bin_bounds, BIN_EDGES_SCHEMA)
    )
    return bin_stats.join(bin_bounds, ["column_name", "bin"], "left").select(
        *BIN_EDGES_SCHEMA.names, "row_count", "mean_target"
    )
