"""Exact Jaccard similarity joins over materialized sets with columns ``node, items, parity``."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    col,
    count,
    desc,
    explode,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from meterspark.llm.components import connected_components, relabel_components
from meterspark.operators.joins import lookup
from meterspark.sources.storage import materialize

# Floating-point tolerance, so that a similarity exactly at the threshold still matches.
EPSILON = 1e-6
PARITY_WORDS = 16


def compute_parity_bitmap(items: np.ndarray) -> np.ndarray:
    """Toggle one bit per item; Hamming distance lower-bounds the sets' symmetric difference."""
    bucket_counts = np.bincount(
        items % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS
    )
    return np.packbits(bucket_counts % 2).view(np.int64)


def confirm(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Filter materialized node ``pairs`` (``a, b``) to Jaccard similarity >= ``threshold``."""
    joined = pairs
    for side, other_side in ("ba", "ab"):
        side_df = sets.select(
            col("node").alias(side), col("items").alias(f"items_{side}")
        )
        joined = lookup(joined, side_df, [side], "inner", spread_by=other_side)
    overlap = F.size(array_intersect("items_a", "items_b"))
    min_overlap = threshold / (1 + threshold) * (F.size("items_a") + F.size("items_b"))
    return joined.filter(overlap + EPSILON >= min_overlap).select(*pairs.columns)


def merge_similar_components(
    components: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Merge materialized ``components`` (``node, component``) that contain similar ``sets``.

    Uses prefix and positional filtering. With items sorted rarest first, two similar sets must
    share an item early enough that the remaining items can still reach the required overlap. Sets
    that share only frequent items, or are in the same component, never become candidates. The first
    pass verifies only each set's best candidate; the second verifies all candidate pairs that are
    still in different components.
    """
    postings = materialize(_build_prefix_postings(sets, threshold))
    parities = materialize(sets.select("node", "parity"))
    pair_cols = ["a", "b", "component_a", "component_b"]
    for is_final_pass in (False, True):
        candidates = _find_candidate_pairs(postings, components, parities, threshold)
        closest = F.min(struct("distance", *pair_cols)).alias("best")
        pairs = (
            candidates.groupBy(["a", "b"] if is_final_pass else ["a"])
            .agg(closest)
            .select("best.*")
        )
        pairs = materialize(pairs.select(pair_cols))
        if pairs.isEmpty():
            break
        edges = confirm(pairs, sets, threshold).select(pair_cols[2:]).toDF("a", "b")
        components = relabel_components(
            components, connected_components(materialize(edges))
        )
    return components


def _find_candidate_pairs(
    postings: DataFrame, components: DataFrame, parities: DataFrame, threshold: float
) -> DataFrame:
    """Return cross-component pairs that share a prefix item and pass the parity bitmap filter."""
    postings = lookup(postings, components, ["node"], "inner")
    component_stats = postings.groupBy("item", "component").agg(
        count("*").alias("members"), F.min("size").alias("size")
    )
    item_stats = component_stats.groupBy("item").agg(
        max_by("component", "members").alias("largest"),
        F.min("size").alias("least_size"),
        count("*").alias("components"),
    )
    cross_component_items = materialize(
        item_stats.filter(col("components") > 1).drop("components")
    )
    size_filter = col("least_size") <= col("reach")
    postings = lookup(
        postings, cross_component_items, ["item"], "inner", "node", where=size_filter
    )
    postings = materialize(lookup(postings, parities, ["node"], "inner"))

    def select_side(df: DataFrame, side: str) -> DataFrame:
        cols = "component", "largest", "size", "reach", "parity"
        return df.select("item", "node", *cols).toDF(
            "item", side, *[f"{c}_{side}" for c in cols]
        )

    xor_words = [
        col("parity_a")[i].bitwiseXOR(col("parity_b")[i]) for i in range(PARITY_WORDS)
    ]
    distance = sum(map(bit_count, xor_words))
    total_size = col("size_a") + col("size_b")
    component_b = col("component_b")
    is_candidate = (
        ((component_b == col("largest_b")) | (component_b < col("component_a")))
        & (col("size_a") <= col("reach_b"))
        & (col("size_b") <= col("reach_a"))
        & (distance <= (1 - threshold) / (1 + threshold) * total_size + EPSILON)
    )
    minority_postings = select_side(
        postings.filter(col("component") != col("largest")), "a"
    )
    candidates = lookup(
        select_side(postings, "b"),
        minority_postings,
        ["item"],
        "inner",
        spread_by="b",
        where=is_candidate,
    )
    return candidates.withColumn("distance", distance)


def _build_prefix_postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix: the items that could be the rarest it shares with a similar set.

    ``reach`` is the maximum size of the other set if that item is their rarest shared item.
    """
    size = F.size("items").alias("size")
    item = explode("items").alias("item")
    item_counts = sets.select("node", item).groupBy("item")
    item_counts = item_counts.agg(
        count("*").alias("count"), F.min("node").alias("node")
    )
    # One table holds both the frequency of each shared item and each set's count of unique items.
    is_shared = col("count") > 1
    group_keys = when(is_shared, col("item")), when(~is_shared, col("node"))
    counts = materialize(
        item_counts.groupBy(*group_keys).sum("count").toDF("item", "node", "count")
    )

    # Prune sets with too many unique items to match any other, even if they share boilerplate.
    sets_with_counts = lookup(sets, counts.drop("item").dropna(), ["node"])
    candidate_sets = sets_with_counts.filter(
        zeroifnull("count") <= (1 - threshold) * size + EPSILON
    )
    items = candidate_sets.select("node", size, item)
    shared_items = lookup(
        items, counts.drop("node").dropna(), ["item"], "inner", spread_by="node"
    )
    n_remaining = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "item")
    )
    postings = shared_items.withColumn(
        "reach", n_remaining * (1 + 1 / threshold) - col("size") + EPSILON
    )
    return postings.filter(col("reach") >= threshold * col("size")).drop("count")
