"""Cluster exact and near-duplicate documents.

Each text is represented as a set of word shingles weighted by frequency. Two texts share an edge if
their weighted Jaccard similarity meets a threshold, and clusters are the connected components.

1. Each distinct text is hashed to one LSH bucket per band of its DartMinHash signature.
2. Texts that share a small bucket are compared exactly.
3. A text in a large bucket is compared with a single hub text, which connects a large group of near
   duplicates in linear time. An exact prefix filter over all texts in large buckets then finds
   every edge between components, so no bucket is truncated or expanded into all of its pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from meterspark.llm.batches import (
    GOLDEN_GAMMA,
    to_list_array,
    split_batches,
    hash_strings,
    map_arrow_batches,
    mix64,
    offsets,
    split_words,
    expand_run_lengths,
    rolling_hashes,
)
from meterspark.llm.components import (
    connected_components,
    relabel_components,
    to_undirected_edges,
)
from meterspark.llm.darts import compute_signature
from meterspark.llm.expressions import (
    ROW_KEY,
    filter_by_row_keys,
    row_key_columns,
    sanitized_text,
)
from meterspark.llm.similar_sets import (
    confirm,
    merge_similar_components,
    compute_parity_bitmap,
)
from meterspark.operators.joins import lookup
from meterspark.sources.storage import materialize, materialize_result


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH parameters for near-duplicate detection.

    Words are lowercased and split on ASCII whitespace. A text shorter than ``shingle_words`` forms
    a single shingle. If ``weighted`` is false, unweighted Jaccard similarity is used.

    A pair with similarity s shares no bucket with probability ``(1 - s**band_size)**bands``, which
    by default is 3 in a million at the threshold. ``small_bucket`` affects performance only.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weighted: bool = True
    bands: int = 32
    band_size: int = 5
    small_bucket: int = 8

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.bands, self.band_size, self.small_bucket
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and all sizes at least 1."
            )


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, class_size`` for each row, identifying its duplicate cluster.

    ``class_id`` is the cluster's smallest ``doc_id``, and is null only if all its ids are null.
    Null, empty and blank texts form one cluster. Duplicate rows are counted separately.
    """
    return materialize_result(
        docs.sparkSession,
        lambda: _assign_clusters(docs, config).select(
            "doc_id", "class_id", "class_size"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, preserving all columns.

    Null ids sort last and ties are broken by text digest. Among rows with the same id and text, an
    arbitrary one is kept.
    """

    def find_duplicate_keys() -> DataFrame:
        is_representative = col("doc_id").eqNullSafe(col("class_id")) & (
            col("digest") == col("leader")
        )
        clustered_df = _assign_clusters(docs, config).filter(col("class_size") > 1)
        key_counts_df = clustered_df.groupBy(
            *ROW_KEY, is_representative.alias("leads")
        ).count()
        return key_counts_df.filter(~col("leads") | (col("count") > 1))

    duplicate_keys_df = materialize_result(docs.sparkSession, find_duplicate_keys)
    unique_df = filter_by_row_keys(docs, duplicate_keys_df, "left_anti")
    tied_keys_df = duplicate_keys_df.filter("leads")
    if tied_keys_df.isEmpty():
        return unique_df
    tied_rows_df = filter_by_row_keys(docs, tied_keys_df, "left_semi")
    deduplicated_df = tied_rows_df.select(
        struct("*").alias("row"), *row_key_columns()
    ).dropDuplicates(list(ROW_KEY))
    return unique_df.union(deduplicated_df.select("row.*"))


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key with its cluster's id, size and representative digest (``leader``)."""
    keyed_df = docs.select(*row_key_columns(), sanitized_text())
    hashed_df = materialize(_compute_lsh_keys(keyed_df, config))
    distinct_df = hashed_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("keys").alias("keys"),
    )
    texts = materialize(distinct_df.withColumn("node", monotonically_increasing_id()))
    components_df = materialize_result(
        docs.sparkSession, lambda: _find_components(keyed_df, texts, config)
    )

    labeled_df = lookup(texts.drop("keys"), components_df, ["node"])
    clustered_df = labeled_df.filter(col("component").isNotNull() | (col("copies") > 1))
    clustered_df = clustered_df.withColumn("component", coalesce("component", "node"))
    representative = F.min(struct(col("doc_id").isNull(), "doc_id", "digest"))
    clusters_df = clustered_df.groupBy("component").agg(
        representative["doc_id"].alias("class_id"),
        representative["digest"].alias("leader"),
        F.sum("copies").alias("class_size"),
    )
    members_df = lookup(
        clustered_df, materialize(clusters_df), ["component"], spread_by="node"
    )
    members_df = materialize(
        members_df.select("digest", "class_id", "leader", "class_size")
    )
    return lookup(
        hashed_df.drop("keys"), members_df, ["digest"], spread_by="doc_id"
    ).select(
        *ROW_KEY,
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce("leader", "digest").alias("leader"),
    )


def _find_components(
    keyed_df: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` that shares an LSH bucket with another node."""
    bucket_entries_df = texts.select("node", explode("keys").alias("key"))
    bucket_sizes_df = materialize(
        bucket_entries_df.groupBy("key").count().filter(col("count") > 1)
    )
    is_large_bucket = col("count") > config.small_bucket
    # Null for nodes in no large bucket, and highest for the text that its near duplicates vary from.
    centrality = F.sum(when(is_large_bucket, col("count"))).over(
        Window.partitionBy("node")
    )
    collisions_df = lookup(
        bucket_entries_df,
        bucket_sizes_df,
        ["key"],
        "inner",
        spread_by="node",
        fact_count="count",
    )
    collisions_df = materialize(collisions_df.withColumn("centrality", centrality))

    candidates_df = texts.select("node", *ROW_KEY).join(
        collisions_df.select("node"), "node", "left_semi"
    )
    candidate_texts_df = lookup(
        keyed_df, materialize(candidates_df), ROW_KEY, "inner", match_nulls=True
    )
    candidate_texts_df = candidate_texts_df.select("node", "text").dropDuplicates(
        ["node"]
    )
    item_sets_df = materialize(_build_item_sets(candidate_texts_df, config))

    pairs_df = to_undirected_edges(
        _neighbours(collisions_df.filter(~is_large_bucket)).union(
            _build_star_edges(collisions_df.filter(is_large_bucket))
        )
    )
    edges_df = materialize(
        confirm(materialize(pairs_df), item_sets_df, config.threshold)
    )
    singletons_df = item_sets_df.select("node", col("node").alias("component"))
    components_df = relabel_components(singletons_df, connected_components(edges_df))
    large_bucket_nodes_df = materialize(
        collisions_df.filter(is_large_bucket).select("node").distinct()
    )
    large_bucket_sets_df = lookup(
        item_sets_df, large_bucket_nodes_df, ["node"], "left_semi"
    )
    return merge_similar_components(
        components_df, large_bucket_sets_df, config.threshold
    )


def _neighbours(small_buckets_df: DataFrame) -> DataFrame:
    """Return candidate pairs from small buckets, except those the large-bucket search covers."""
    small_bucket_only_node = when(col("centrality").isNull(), col("node"))
    buckets_df = small_buckets_df.groupBy("key").agg(
        collect_list(small_bucket_only_node).alias("a"), collect_list("node").alias("b")
    )
    return buckets_df.select(explode("a").alias("a"), "b").withColumn("b", explode("b"))


def _build_star_edges(large_buckets_df: DataFrame) -> DataFrame:
    """Pair each node ``a`` with the node ``b`` that is most often the hub of its large buckets."""
    most_central = F.max(struct("centrality", "node"))
    hubs_df = large_buckets_df.groupBy("key").agg(
        most_central["centrality"].alias("hub_centrality"),
        most_central["node"].alias("hub"),
    )
    node_hubs_df = lookup(
        large_buckets_df, materialize(hubs_df), ["key"], "inner", spread_by="node"
    )
    hub_votes = node_hubs_df.filter(col("hub") != col("node")).groupBy(
        "node", "hub", "hub_centrality"
    )
    best_hub = F.max(struct("count", "hub_centrality", "hub"))["hub"]
    return hub_votes.count().groupBy(col("node").alias("a")).agg(best_hub.alias("b"))


def _compute_lsh_keys(keyed_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace each text with ``keys``, one hash per band of its signature."""
    num_bands = config.bands
    signature_size = config.bands * config.band_size

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            signatures = [
                compute_signature(*weighted_set, signature_size)
                for weighted_set in _iter_shingles(chunk["text"], config)
            ]
            band_hashes = (
                np.concatenate(signatures).reshape(-1, config.band_size).sum(axis=1)
            )
            key_lists = to_list_array(
                band_hashes.view(np.int64), np.arange(chunk.num_rows + 1) * num_bands
            )
            yield chunk.drop_columns("text").append_column("keys", key_lists)

    return map_arrow_batches(
        keyed_df, hash_batches, "doc_id long, digest binary, keys array<long>"
    )


def _build_item_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Expand shingles to one item per unit of weight, so set Jaccard equals weighted Jaccard."""

    def expand_shingles(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        shingle_index, occurrence = expand_run_lengths(weights)
        return mix64(
            shingles[shingle_index] + occurrence.view(np.uint64) * GOLDEN_GAMMA
        ).view(np.int64)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            item_sets = [
                expand_shingles(*weighted_set)
                for weighted_set in _iter_shingles(chunk["text"], config)
            ]
            items = to_list_array(
                np.concatenate(item_sets),
                offsets([len(item_set) for item_set in item_sets]),
            )
            parities = [compute_parity_bitmap(item_set) for item_set in item_sets]
            yield pa.record_batch(
                {"node": chunk["node"], "items": items, "parity": parities}
            )

    return map_arrow_batches(
        texts, convert_batches, "node long, items array<long>, parity array<long>"
    )


def _iter_shingles(
    texts: pa.Array, config: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct shingle hashes and their weights."""
    words, bounds = split_words(texts)
    dict_encoded = pc.dictionary_encode(words)
    width = config.shingle_words
    word_hashes = hash_strings(pc.utf8_lower(dict_encoded.dictionary))[
        dict_encoded.indices.to_numpy()
    ]
    window_hashes = rolling_hashes(word_hashes, width)
    for start, stop in pairwise(bounds.tolist()):
        if stop - start >= width:
            shingle_hashes = window_hashes[start : stop - width + 1]
        else:
            shingle_hashes = rolling_hashes(
                np.pad(word_hashes[start:stop], (0, width - stop + start)), width
            )
        shingles, counts = np.unique(shingle_hashes, return_counts=True)
        yield shingles, counts if config.weighted else np.ones_like(counts)
