"""Detect benchmark items in documents, even when their numbers, names or units were changed.

Both sides are normalized to templates, and sliding windows of the templates are joined on their
hashes. Matches at the same offset between a document and an item form an alignment, which counts
only if the document fills the item's slots consistently. A bounded-size Bloom filter of the
benchmark's windows prunes windows that cannot match before the join.

Many items may share boilerplate, such as an instruction or a whole template. Items that share it in
the same way are collapsed to one representative, so a document containing that boilerplate is not
joined to each of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from meterspark.llm.batches import to_list_array, split_batches, map_arrow_batches
from meterspark.llm.expressions import (
    ROW_KEY,
    filter_by_row_keys,
    row_key_columns,
    sanitized_text,
)
from meterspark.llm.templates import LITERAL, NAME, Words
from meterspark.operators.joins import join_on, lookup
from meterspark.sources.storage import materialize, materialize_result

ITEM_KEY = ("item_id", "item")
WINDOW_FIELDS = "template long, place long, values array<long>"
# One 64-bit word per window, capped at 32 MiB. Beyond that, only the false positive rate grows.
MAX_FILTER_WORDS = 2**22
BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds that determine whether a document contains a benchmark item.

    Consistent alignments of ``window``-word windows must cover ``min_words`` of the item's words or
    the fraction ``min_share`` of them. An item shorter than a window must match in full, and one
    with fewer than ``min_item_words`` is too generic and never matches. Case and punctuation are
    ignored. Mostly numeric spans, such as arithmetic, match only if their values are unchanged.

    Consistency is 1 if each of the item's slot values always has the same replacement and no two
    names share one. It decreases with each additional replacement.

    A window shared by more than ``stock_items`` items is boilerplate. It counts like any other, but
    a match based only on boilerplate is reported once for all the items it matches equally.
    """

    window: int = 8
    min_words: int = 13
    min_share: float = 0.5
    min_item_words: int = 5
    min_consistency: float = 0.8
    stock_items: int = 32

    def __post_init__(self) -> None:
        if not 1 <= self.min_item_words <= self.window:
            raise ValueError("min_item_words must be from 1 to the size of a window.")

    def needed_words(self) -> Column:
        """Return the minimum number of a row's ``item_words`` that must match."""
        return least(lit(self.min_words), self.min_share * col("item_words"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find which documents contain which items of ``benchmark`` (``item_id, text``).

    Returns one row per matching document and item, each deduplicated by id and text. The columns
    are ``ROW_KEY``, ``item_id``, ``matched_words``, ``item_words``, ``changed_slots`` (0 for a
    verbatim copy) and ``like_items``. ``like_items`` is 1 unless boilerplate matches several items
    equally, in which case the item with the lowest id represents them all. Null and empty texts
    never match.
    """

    def build_matches() -> DataFrame:
        item_windows = materialize(_build_item_windows(benchmark, config))
        doc_windows = materialize(_build_document_windows(docs, item_windows))
        return _score_alignments(
            _match_windows(doc_windows, item_windows, config), config
        )

    return materialize_result(docs.sparkSession, build_matches)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that contain no item of ``benchmark``, preserving all columns."""
    return filter_by_row_keys(
        docs, find_contamination(docs, benchmark, config), "left_anti"
    )


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, max_bytes=2**20):
            words = Words.of(chunk["text"])
            for width in range(config.min_item_words, config.window + 1):
                variants = words.templates(width)
                templates, starts = _select_templates(
                    variants, [np.ones(len(variant), bool) for variant in variants]
                )
                _, positions, word_counts = words.locate(starts)
                is_valid = (positions + width <= word_counts) & (
                    np.minimum(word_counts, config.window) == width
                )
                rows = _build_window_batch(
                    chunk, words, templates[is_valid], starts[is_valid], width
                )
                rows = rows.append_column(
                    "kinds", _gather_windows(words.kinds, starts[is_valid], width)
                )
                patterns = words.slot_patterns(width)[starts[is_valid]]
                rows = rows.append_column("pattern", pa.array(patterns.view(np.int64)))
                yield rows.append_column("item_words", pa.array(word_counts[is_valid]))

    items = benchmark.select(col("item_id").cast("long"), sanitized_text()).distinct()
    slot_fields = "kinds array<byte>, pattern long"
    schema = f"item_id long, item long, {WINDOW_FIELDS}, {slot_fields}, item_words long"
    windows = map_arrow_batches(
        items.withColumn("item", xxhash64("text")), extract_windows, schema
    )
    return windows.withColumnsRenamed({"place": "item_place", "values": "item_values"})


def _build_document_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the document windows that pass the Bloom filter, which has no false negatives."""
    count, widths = item_windows.agg(F.count("*"), collect_set(size("kinds"))).first()
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, count)
    )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, max_bytes=2**21):
            words = Words.of(chunk["text"])
            for width in widths:
                variants = words.templates(width)
                templates, starts = _select_templates(
                    variants,
                    [
                        _bloom_might_contain(bloom.value, variant)
                        for variant in variants
                    ],
                )
                _, positions, word_counts = words.locate(starts)
                is_valid = positions + width <= word_counts
                yield _build_window_batch(
                    chunk, words, templates[is_valid], starts[is_valid], width
                )

    keyed_docs = docs.select(*row_key_columns(), sanitized_text())
    return map_arrow_batches(
        keyed_docs, extract_windows, f"doc_id long, digest binary, {WINDOW_FIELDS}"
    )


def _match_windows(
    doc_windows: DataFrame, item_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join document windows to item windows on their template hash."""

    def join_to_documents(windows: DataFrame) -> DataFrame:
        return lookup(doc_windows, windows, ["template"], "inner", spread_by="doc_id")

    item_windows = item_windows.withColumn("like_items", lit(1).cast("long"))
    item_counts = (
        item_windows.select("template", *ITEM_KEY)
        .distinct()
        .groupBy("template")
        .count()
    )
    hot_templates = materialize(
        item_counts.filter(col("count") > config.stock_items).drop("count")
    )
    if hot_templates.isEmpty():
        return join_to_documents(item_windows)
    specific_windows, boilerplate_windows = (
        materialize(
            lookup(item_windows, hot_templates, ["template"], how, spread_by="item")
        )
        for how in ("left_anti", "left_semi")
    )
    specific_hits = materialize(join_to_documents(specific_windows))
    # Look up an item's boilerplate only in documents that already match one of its specific windows.
    candidate_pairs = specific_hits.select(*ROW_KEY, *ITEM_KEY).distinct()
    candidate_windows = lookup(
        candidate_pairs,
        boilerplate_windows,
        ITEM_KEY,
        "inner",
        spread_by="doc_id",
        match_nulls=True,
    )
    boilerplate_hits = join_on(
        candidate_windows, doc_windows, [*ROW_KEY, "template"], match_nulls=True
    )
    representative_hits = join_to_documents(
        materialize(_select_representative_windows(boilerplate_windows, config))
    )
    return specific_hits.unionByName(boilerplate_hits).unionByName(representative_hits)


def _select_representative_windows(
    boilerplate_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the windows of one representative per group of items with equivalent boilerplate.

    Items in a group have the same templates at the same relative offsets, repeat slot values at the
    same positions, and require the same number of matched words. A document that matches one of
    them on boilerplate therefore matches them all.
    """
    windows = sort_array(collect_list(struct("item_place", "template", "pattern")))
    items = boilerplate_windows.groupBy(*ITEM_KEY, "item_words").agg(
        windows.alias("windows"), F.min("item_place").alias("first")
    )
    relative_windows = transform(
        "windows",
        lambda window: window.withField("item_place", window.item_place - col("first")),
    )
    item_groups = items.groupBy(xxhash64(relative_windows), config.needed_words()).agg(
        F.min(struct(*ITEM_KEY)).alias("least"), F.count("*").alias("like_items")
    )
    representatives = materialize(item_groups.select("least.*", "like_items"))
    return lookup(
        boilerplate_windows.drop("like_items"),
        representatives,
        ITEM_KEY,
        "inner",
        match_nulls=True,
    )


def _score_alignments(hits: DataFrame, config: MatchConfig) -> DataFrame:
    """Aggregate each item's consistent alignments; group size is bounded by the item's windows."""
    pair_key = [*ROW_KEY, *ITEM_KEY, "item_words"]
    slots = F.filter(
        arrays_zip("kinds", "item_values", "values"), lambda s: s.kinds != LITERAL
    )
    positions = sequence("item_place", col("item_place") + size("kinds") - 1)
    alignments = hits.groupBy(
        *pair_key, "like_items", col("place") - col("item_place")
    ).agg(
        _collect_array_union(slots).alias("slots"),
        _collect_array_union(positions).alias("places"),
    )

    def count_distinct(field: str, is_name: bool) -> Column:
        selected_slots = F.filter("slots", lambda slot: (slot.kinds == NAME) == is_name)
        return size(array_distinct(selected_slots[field]))

    name_count = least(
        count_distinct("item_values", True), count_distinct("values", True)
    )
    is_consistent = name_count + count_distinct(
        "item_values", False
    ) >= config.min_consistency * size("slots")
    changed_count = size(
        F.filter("slots", lambda slot: slot["item_values"] != slot["values"])
    )
    covered_positions = alignments.filter(is_consistent).select(
        *pair_key,
        "like_items",
        changed_count.alias("changed"),
        explode("places").alias("place"),
    )
    totals = covered_positions.groupBy(*pair_key, "like_items").agg(
        size(collect_set("place")).cast("long").alias("matched_words"),
        F.max("changed").cast("long").alias("changed_slots"),
    )
    matches = totals.filter(col("matched_words") >= config.needed_words()).groupBy(
        *pair_key
    )
    metrics = [
        F.max(name).alias(name)
        for name in ("matched_words", "changed_slots", "like_items")
    ]
    return matches.agg(*metrics).select(
        *ROW_KEY,
        "item_id",
        "matched_words",
        "item_words",
        "changed_slots",
        "like_items",
    )


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _build_bloom_filter(item_windows: DataFrame, count: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each template sets four bits of one 64-bit word."""
    bloom = np.zeros(min(1 << count.bit_length(), MAX_FILTER_WORDS), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(template, {n}) & 63))"
        for n in BLOOM_FILTER_SHIFTS
    )
    word_index = col("template").bitwiseAND(len(bloom) - 1)
    word_indices, bitmasks = (
        item_windows.groupBy(word_index)
        .agg(bit_or(expr(bitmask_sql)))
        .toArrow()
        .columns
    )
    bloom[word_indices.to_numpy()] = bitmasks.to_numpy()
    return bloom.view(np.uint64)


def _bloom_might_contain(bloom: np.ndarray, templates: np.ndarray) -> np.ndarray:
    words = bloom[templates.view(np.int64) & (len(bloom) - 1)]
    all_bits_set = np.uint64(1)
    for shift in BLOOM_FILTER_SHIFTS:
        all_bits_set = all_bits_set & (words >> ((templates >> shift) & 63))
    return all_bits_set.astype(bool)


def _select_templates(
    variants: list[np.ndarray], masks: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return both variants' selected templates and start indices, deduplicated where they agree."""
    starts = np.flatnonzero(masks[0]), np.flatnonzero(
        masks[1] & (variants[0] != variants[1])
    )
    return np.concatenate(
        [variants[0][starts[0]], variants[1][starts[1]]]
    ), np.concatenate(starts)


def _build_window_batch(
    chunk: pa.RecordBatch,
    words: Words,
    templates: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Build one row per window: the source row's non-text columns, then ``WINDOW_FIELDS``."""
    row_indices, positions, _ = words.locate(starts)
    rows = chunk.drop_columns("text").take(row_indices)
    rows = rows.append_column("template", pa.array(templates.view(np.int64)))
    rows = rows.append_column("place", pa.array(positions))
    return rows.append_column(
        "values", _gather_windows(words.values.view(np.int64), starts, width)
    )


def _gather_windows(values: np.ndarray, starts: np.ndarray, width: int) -> pa.ListArray:
    windows = values[starts[:, None] + np.arange(width)]
    return to_list_array(windows.ravel(), np.arange(len(starts) + 1) * width)
