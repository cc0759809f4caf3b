"""Skew-aware joins between a large fact table and a lookup table of any size."""

import math
import operator
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from meterspark.functions import all_not_null
from meterspark.operators.sizing import (
    broadcast_limit,
    get_cached_metric,
    estimate_size_in_memory,
)
from meterspark.sources.storage import materialize

# Maximum hash table size per task. Larger joins use sort-merge, which can spill to disk.
MAX_HASH_BYTES_PER_TASK = 32 * 2**20

HOT_KEY_SAMPLE = 0.002
# Lower counts could be sampling noise, and represent too few rows to be worth salting.
MIN_SAMPLED_ROWS = 20


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: str | Column | None = None,
    match_nulls: bool = False,
    where: Column | None = None,
    fact_count: str | None = None,
) -> DataFrame:
    """Join ``facts`` to the lookup ``table`` using the join keys in ``on``.

    The table is scanned first to estimate its size, so it should be materialized. A small table is
    broadcast to avoid a shuffle. Otherwise both sides are shuffled, and fact rows with a hot or
    null key are salted with a hash of ``spread_by``. Omit ``spread_by`` for evenly distributed
    keys; adaptive query execution handles any remaining skew.

    ``match_nulls`` enables null-safe equality, and ``where`` is an extra join condition. Hot keys
    are detected by sampling the facts, unless ``fact_count`` names a column of ``table`` that holds
    the number of fact rows per key.
    """
    spark, keys = facts.sparkSession, list(on)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table_bytes = estimate_size_in_memory(table)
    if table_bytes <= broadcast_limit(spark):
        return join_on(facts, broadcast(table), keys, how, match_nulls, where)
    if spread_by is not None:
        num_salts = _salt_count(facts, table, keys, partitions, fact_count)
        # Null keys that never match can take any salt without replicating lookup rows.
        num_fact_salts = (
            num_salts
            if match_nulls
            else when(all_not_null(keys), num_salts).otherwise(partitions)
        )
        facts = facts.withColumn("_salt", pmod(F.hash(spread_by), num_fact_salts))
        table = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        keys.append("_salt")
    strategy = (
        "shuffle_hash"
        if table_bytes <= partitions * MAX_HASH_BYTES_PER_TASK
        else "merge"
    )
    return join_on(facts, table.hint(strategy), keys, how, match_nulls, where).drop(
        "_salt"
    )


def prune_lookup_table(
    table: DataFrame, facts: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large lookup ``table`` to the join keys present in a small batch of ``facts``.

    The table is scanned once per micro-batch, but not shuffled. It is returned unchanged if it is
    small enough to broadcast, or if the batch's keys cannot be broadcast.
    """
    limit = broadcast_limit(table.sparkSession)
    keys_df = facts.select(*on).distinct()
    if (
        limit < 0
        or estimate_size_in_memory(table) <= limit
        or estimate_size_in_memory(keys_df) > limit
    ):
        return table
    return materialize(join_on(table, broadcast(keys_df), on, "left_semi"))


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join on keys with the same name on both sides, preserving the column order of ``left``."""
    equals = Column.eqNullSafe if match_nulls else operator.eq
    aliases = {key: f"_right_{key}" for key in on}
    conditions = [equals(col(key), col(alias)) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    joined_df = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*aliases.values())


def salt_count_per_key(
    facts: DataFrame, keys: Sequence[str], partitions: int
) -> Column:
    """Return the number of salts for each key, capped at ``partitions``; 1 unless the key is hot.

    The expression can be used on any DataFrame that has the ``keys`` columns.
    """
    return least(_salt_count(facts, facts, keys, partitions, None), lit(partitions))


def _salt_count(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    partitions: int,
    fact_count: str | None,
) -> Column:
    """Return an expression for the number of salts assigned to a row's key."""
    # Cast to the fact table's types, since equal keys only have equal hashes if their types match.
    key_hash = xxhash64(
        *[col(name).try_cast(facts.schema[name].dataType) for name in keys]
    )
    if fact_count:
        keys_df = table.select(key_hash.alias("key"), col(fact_count).alias("rows"))
        sample_fraction = 1.0
    else:
        keys_df = facts.select(key_hash.alias("key"), lit(1).alias("rows"))
        sample_fraction = HOT_KEY_SAMPLE
    hot_keys = get_cached_metric(_hot_keys, keys_df, sample_fraction, partitions)
    return coalesce(
        *[
            when(key_hash.isin(hot_keys[num_salts]), num_salts)
            for num_salts in hot_keys
        ],
        lit(1),
    )


def _hot_keys(seen: DataFrame, share: float, partitions: int) -> dict[int, list[int]]:
    """Return the keys with more sampled rows than an average partition, grouped by salt count.

    There are at most ``partitions`` such keys. Missing one affects performance, not correctness.
    """
    counts_df = (
        seen.sample(share, seed=0).rollup("key").agg(F.sum("rows").alias("rows"))
    )
    top_counts = dict(counts_df.orderBy(desc("rows")).take(partitions + 1))
    total = top_counts.pop(None, 0)
    hot_keys = defaultdict(list)
    for key, count in top_counts.items():
        if (
            count >= MIN_SAMPLED_ROWS
            and (skew_factor := count * partitions / total) > 1
        ):
            hot_keys[4 * 2 ** math.ceil(math.log2(skew_factor))].append(key)
    return dict(hot_keys)
