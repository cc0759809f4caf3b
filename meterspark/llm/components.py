"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from meterspark.operators.joins import lookup
from meterspark.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node in the materialized edge list ``a, b`` (both longs).

    Each iteration relabels every node with the lowest-hash node among itself and its neighbours,
    then drops the resulting self-loops. A clique takes one iteration, a star two, and a path of
    length n about log(n). Each component's id is the id of one of its nodes.
    """
    label_history = []
    while not edges.isEmpty():
        incident_edges = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
        min_hash_node = when(xxhash64("a") < xxhash64("b"), col("a")).otherwise(
            col("b")
        )
        labels = materialize(
            incident_edges.groupBy("node").agg(
                min_by(min_hash_node, xxhash64(min_hash_node)).alias("component")
            )
        )
        label_history.append(labels)
        for join_key, other_col in ("ab", "ba"):
            joined_df = lookup(
                edges,
                labels.withColumnRenamed("node", join_key),
                [join_key],
                "inner",
                other_col,
            )
            edges = joined_df.select(other_col, col("component").alias(join_key))
        edges = materialize(to_undirected_edges(edges))

    components = (
        label_history.pop()
        if label_history
        else edges.select("a", "b").toDF("node", "component")
    )
    for labels in reversed(label_history):
        components = relabel_components(labels, components)
    return components


def relabel_components(components: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap component ids that appear as nodes in the materialized ``mapping``; keep the rest."""
    joined_df = lookup(
        components, mapping.toDF("component", "merged"), ["component"], "left", "node"
    )
    return materialize(
        joined_df.select("node", coalesce("merged", "component").alias("component"))
    )


def to_undirected_edges(pairs: DataFrame) -> DataFrame:
    """Normalize pairs so that ``a < b``, dropping self-loops and duplicates."""
    ordered_df = pairs.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered_df.filter(col("a") != col("b")).distinct()
