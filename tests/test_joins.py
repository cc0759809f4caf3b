"""Test that broadcast and shuffle lookups return the same rows and that hot keys are salted."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, repeat, spark_partition_id, when

from meterspark import catalog
from meterspark.operators import joins
from meterspark.operators.joins import lookup, prune_lookup_table
from meterspark.operators.sizing import (
    MAX_BROADCAST_BYTES,
    broadcast_limit,
    estimate_size_in_memory,
)
from meterspark.sources.storage import Location
from tests.support import (
    assert_same_rows,
    frame,
    count_records_read,
    run_reference_sql,
    collect_sorted_tuples,
)

FACT_ROW_COUNT = 400_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows have key 7 and some have a null key."""
    key = when(col("id") % 2 == 0, 7).when(col("id") % 101 > 0, col("id") % 1001)
    return spark.range(FACT_ROW_COUNT).withColumn("key", key)


@pytest.fixture
def table(spark):
    return spark.range(900).select(
        col("id").cast("int").alias("key"), F.hex("id").alias("name")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookup_matches_plain_join(facts, table, how, without_broadcasts):
    salted_df = lookup(facts, table, ["key"], how, spread_by="id")
    assert_same_rows(salted_df, facts.join(table, "key", how).select(salted_df.columns))


def test_hot_key_is_spread_across_partitions(
    facts, table, set_conf, without_broadcasts
):
    set_conf("spark.sql.adaptive.enabled", "false")
    partition_sizes_df = (
        lookup(facts, table, ["key"], spread_by="id")
        .groupBy(spark_partition_id())
        .count()
    )
    assert (
        max(row["count"] for row in partition_sizes_df.collect())
        < 0.25 * FACT_ROW_COUNT
    )


def test_aqe_splits_skewed_partition(
    facts, table, set_conf, without_broadcasts, capsys
):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    joined_df = lookup(facts, table, ["key"])
    joined_df.toArrow()
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_lookup_broadcasts_only_tables_within_size_limit(
    facts, table, set_conf, capsys
):
    lookup(facts, table, ["key"]).explain()
    assert "Broadcast" in capsys.readouterr().out
    set_conf("spark.sql.autoBroadcastJoinThreshold", "100k")
    lookup(facts, table.withColumn("name", repeat("name", 1000)), ["key"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_large_lookup_table_is_pruned_to_small_batch_keys(facts, table, set_conf):
    batch_df = facts.filter("id < 6")
    assert prune_lookup_table(table, batch_df, ["key"]) is table
    set_conf("spark.sql.autoBroadcastJoinThreshold", "100")
    assert collect_sorted_tuples(prune_lookup_table(table, batch_df, ["key"])) == [
        (1, "1"),
        (3, "3"),
        (5, "5"),
        (7, "7"),
    ]
    assert prune_lookup_table(table, facts, ["key"]) is table


def test_null_keys_match_only_when_match_nulls_is_set(spark):
    facts_df = frame(spark, [(None,), (1,)], "key int")
    lookup_df = frame(spark, [(None, "none"), (1, "one")], "key int, name string")
    assert collect_sorted_tuples(lookup(facts_df, lookup_df, ["key"])) == [
        (1, "one"),
        (None, None),
    ]
    assert collect_sorted_tuples(
        lookup(facts_df, lookup_df, ["key"], match_nulls=True)
    ) == [(1, "one"), (None, "none")]


def test_null_keys_are_spread_across_partitions(
    facts, table, set_conf, without_broadcasts
):
    set_conf("spark.sql.adaptive.enabled", "false")
    joined_df = lookup(facts.filter("key IS NULL"), table, ["key"], spread_by="id")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.5 * sum(partition_sizes)


@pytest.mark.parametrize(
    ("name", "partitions"),
    [("combine_train", 40), ("tag_by_rules", 100), ("upsert_reading_updates", 1000)],
)
def test_job_matches_reference_sql_with_salted_joins(
    spark, odd_dir, name, partitions, set_conf, without_broadcasts, monkeypatch
):
    detected_keys = []
    original_hot_keys = joins._hot_keys

    def spy_hot_keys(*args):
        detected_keys.append(original_hot_keys(*args))
        return detected_keys[-1]

    set_conf("spark.sql.shuffle.partitions", str(partitions))
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(joins, "MIN_SAMPLED_ROWS", 2)
    monkeypatch.setattr(joins, "_hot_keys", spy_hot_keys)
    assert_same_rows(
        catalog.get_jobs()[name](spark, odd_dir), run_reference_sql(name, odd_dir)
    )
    assert any(detected_keys)


def test_scratch_scope_caches_table_size_and_hot_keys(
    spark, facts, table, without_broadcasts
):
    def plan_lookup():
        lookup(facts, table.select("key", "name"), ["key"], spread_by="id")

    with Location.scratch_scope():
        assert count_records_read(spark, plan_lookup) > 0
        assert count_records_read(spark, plan_lookup) == 0
    assert count_records_read(spark, plan_lookup) > 0


def test_size_estimate_includes_strings_and_arrays(spark):
    df = frame(
        spark, [("x" * 100, [1.0, 2.0]), ()], "name string, values array<double>"
    )
    assert estimate_size_in_memory(df) == 2 * 24 + 100 + 16


@pytest.mark.parametrize(
    ("threshold", "limit"),
    [("1MB", 8 * 2**20), ("100b", 800), ("-1", -8), ("2g", MAX_BROADCAST_BYTES)],
)
def test_broadcast_limit_is_derived_from_session_config(
    spark, set_conf, threshold, limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert broadcast_limit(spark) == limit
