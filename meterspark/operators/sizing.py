"""Table size estimation and broadcast thresholds."""

import re
from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, lit, octet_length, zeroifnull
from pyspark.sql.types import ArrayType, BinaryType, StringType

from meterspark.sources.storage import get_current_scope

Figure = TypeVar("Figure")

# Spark's broadcast threshold applies to compressed files; decoded rows grow by about this factor.
IN_MEMORY_EXPANSION = 8
MAX_BROADCAST_BYTES = 256 * 2**20


def get_cached_metric(
    metric_fn: Callable[..., Figure], df: DataFrame, *args: Hashable
) -> Figure:
    """Return ``metric_fn(df, *args)``, cached for equivalent plans in the current scratch scope."""
    cache_entries = get_current_scope().figures.setdefault(
        (metric_fn, df.semanticHash(), *args), []
    )
    for cached_df, metric in cache_entries:
        if df.sameSemantics(cached_df):
            return metric
    metric = metric_fn(df, *args)
    cache_entries.append((df, metric))
    return metric


def estimate_size_in_memory(table: DataFrame) -> int:
    """Estimate the decoded, in-memory size of ``table`` in bytes.

    File sizes would underestimate it: forward-filled weather and repeated strings compress heavily.
    """
    return get_cached_metric(_estimate_decoded_bytes, table)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum decoded bytes to broadcast; negative if broadcast joins are disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    threshold_bytes = int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
    return min(threshold_bytes * IN_MEMORY_EXPANSION, MAX_BROADCAST_BYTES)


def can_broadcast(table: DataFrame) -> bool:
    """Return whether the estimated size of ``table`` is within the broadcast limit."""
    return estimate_size_in_memory(table) <= broadcast_limit(table.sparkSession)


def _estimate_decoded_bytes(table: DataFrame) -> int:
    row_bytes = lit(8 * (len(table.columns) + 1)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += 8 * zeroifnull(array_size(field.name))
    return table.agg(F.sum(row_bytes)).first()[0] or 0
