"""Resolve overlapping intervals without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    dense_rank,
    explode,
    expr,
    floor,
    isnotnull,
    lead,
    lit,
    log2,
    sequence,
)


def flatten_intervals(
    intervals_df: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Split each group's intervals [``start``, ``end``) into non-overlapping segments.

    Each covered segment gets the smallest ``label`` of the intervals that cover it. Segments
    between consecutive endpoints are numbered, and each interval is decomposed into aligned blocks
    of 1, 2, 4, ... segments, as in a segment tree. Identical blocks are merged before being
    exploded into segments, so n intervals produce about n log n rows regardless of overlap.
    ``intervals_df`` is read twice.
    """
    window = Window.partitionBy(*keys).orderBy("bound")
    endpoints_df = (
        intervals_df.filter(col("start") < col("end"))
        .select(
            *keys, "start", "end", label, explode(array("start", "end")).alias("bound")
        )
        .withColumn("piece", dense_rank().over(window))
    )
    index_ranges_df = endpoints_df.groupBy(*keys, "start", "end").agg(
        F.min("piece").alias("first"),
        F.max("piece").alias("stop"),
        F.min(label).alias(label),
    )

    # The first and last block of each size inside an interval are together enough to cover it.
    first, stop, size, block = map(col, ("first", "stop", "size", "block"))
    levels = sequence(lit(0), ceil(log2(stop - first)).cast("int"))
    boundary_blocks = array(ceil(first / size) * size, floor(stop / size) * size - size)
    labels_df = (
        index_ranges_df.withColumn("level", explode(levels))
        .withColumn("size", expr("shiftleft(1L, level)"))
        .withColumn("block", explode(boundary_blocks))
        .filter((block >= first) & (block + size <= stop))
        .groupBy(*keys, "size", "block")
        .agg(F.min(label).alias(label))
        .select(*keys, explode(sequence(block, block + size - 1)).alias("piece"), label)
    )

    segments_df = endpoints_df.select(
        *keys,
        "piece",
        col("bound").alias("start"),
        lead("bound").over(window).alias("end")
    )
    return (
        segments_df.unionByName(labels_df, allowMissingColumns=True)
        .groupBy(*keys, "piece")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min(label).alias(label),
        )
        .filter(isnotnull(label))
        .drop("piece")
    )
