"""Tests for detecting benchmark items with consistently substituted slots. All items are synthetic."""

import re

import pyarrow as pa
import pytest

from meterspark.llm import decontamination
from meterspark.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from meterspark.llm.queries import contaminated_documents
from meterspark.llm.templates import Words
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, stored_rows
from tests.support import assert_same_rows, frame, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"
format_question = (
    "{} carries {} {} of flour to the mill and hands {} {} of it to {}. "
    "How much flour does {} still carry once {} has left the mill?"
).format
ORIGINAL_QUESTION = format_question("Alice", 12, "kg", 3.5, "kg", "Bob", "Alice", "Bob")
SHORT_QUESTION = "name the deepest lake on earth"
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, prose("item", 60)),
    (3, SHORT_QUESTION),
    (4, "yes it is"),
    (5, None),
]
# Each case is (document text, expected item ID or None, expected number of changed slots).
CASES = [
    (f"{prose(0)} {ORIGINAL_QUESTION} {prose(1)}", 1, 0),
    (ORIGINAL_QUESTION.upper(), 1, 0),
    (ORIGINAL_QUESTION.lower().replace(" ", " |\n"), 1, 0),
    (
        format_question(
            "Chen", "forty", "pounds", "1,200", "pounds", "Dara", "Chen", "Dara"
        ),
        1,
        5,
    ),
    (
        format_question("Chen", 40, "pounds", 7, "miles", "Dara", "Emil", "Femi"),
        None,
        None,
    ),
    (f"{prose(2, 80_000)} {prose('item', 13)}", 2, 0),
    (f"{prose('item', 12)} {prose(3)}", None, None),
    (f"Quiz: {SHORT_QUESTION}!", 3, 0),
    ("name the deepest lake", None, None),
    ("on earth, yes it is", None, None),
    ("Ann Bea Cy 1 2 3 4 5 6 7 8 kg kg", None, None),
    *[(text, None, None) for text in EDGE_CASE_TEXTS],
]


@pytest.mark.parametrize("is_large", [False, True])
def test_detects_copies_and_consistent_variants(spark, set_conf, monkeypatch, is_large):
    if is_large:
        set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
    docs = documents(spark, enumerate(text for text, _, _ in CASES)).coalesce(1)
    matches = find_contamination(docs, frame(spark, BENCHMARK, ITEMS_SCHEMA))
    expected = [
        (doc_id, item_id, changed)
        for doc_id, (_, item_id, changed) in enumerate(CASES)
        if item_id
    ]
    assert (
        collect_sorted_tuples(matches.select("doc_id", "item_id", "changed_slots"))
        == expected
    )


def test_matches_arithmetic_by_value_and_quantities_in_any_format(spark):
    format_trip = "{} ran {} and then walked {} of the {} that were left".format
    arithmetic_item = "compute 1234 + 5678 * 91 - 1213 / 14 + 16 * 17"
    texts = [
        f"{prose(0)} {arithmetic_item.upper()}, about twenty",
        "five",
        "compute 11 + 12 * 13 - 15 / 18 + 19 * 20",
        format_trip(
            "McCoy", "two hundred forty-one miles", "thirty percent", "3 million feet"
        ),
        format_trip("Tom", "5 km", "20 %", "8m"),
        format_trip("Tom", "fast", "most", "streets"),
        "",
    ]
    items = frame(
        spark,
        [(1, arithmetic_item), (2, format_trip("Tom", "5km", "20%", "8 m"))],
        ITEMS_SCHEMA,
    )
    matches = find_contamination(documents(spark, enumerate(texts)).coalesce(1), items)
    assert collect_sorted_tuples(
        matches.select("doc_id", "item_id", "matched_words", "changed_slots")
    ) == [(0, 1, 8, 0), (3, 2, 16, 6), (4, 2, 16, 0)]


def test_number_tokens_do_not_cross_text_boundaries():
    words = Words.of(pa.array(["twenty", "", "five", "twenty-five", "twenty five", ""]))
    assert words.bounds.tolist() == [0, 1, 1, 2, 3, 4, 4]
    assert len(set(words.values)) == 3


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    clean_rows = [(1, prose(1)), (1, prose(1)), (None, prose(2)), (3, None)]
    docs = documents(
        spark,
        [
            *clean_rows,
            (1, ORIGINAL_QUESTION),
            (None, ORIGINAL_QUESTION),
            (2, ORIGINAL_QUESTION),
            (2, ORIGINAL_QUESTION),
        ],
    )
    decontaminated_df = drop_contaminated(
        docs, frame(spark, [(None, ORIGINAL_QUESTION)], ITEMS_SCHEMA)
    )
    assert_same_rows(decontaminated_df, documents(spark, clean_rows))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_collapses_items_with_shared_text_without_missing_documents(
    spark, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    short_prefix = prose("brief", 10)
    long_suffix = prose("lengthy", 20)
    item_factories = [
        lambda n: f"{short_prefix} {prose(n, 30)}",
        lambda n: f"{prose(n, 20 + n % 7)} {long_suffix}",
        lambda n: format_question("Alice", n, "kg", 3.5, "kg", "Bob", "Alice", "Bob"),
        lambda n: format_question("Alice", n, "kg", 3.5, "km", "Bob", "Cleo", "Dirk"),
    ]
    items = [(n, item_factories[n // 100](n)) for n in range(400)]
    texts = [
        f"{short_prefix} {prose('other')}",
        f"{short_prefix} {prose(57, 3)}",
        f"{prose('other')} {long_suffix}",
        items[157][1],
        format_question("Chen", 40, "pounds", 7, "pounds", "Dara", "Chen", "Dara"),
        format_question("Chen", 40, "pounds", 7, "miles", "Dara", "Emil", "Femi"),
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = frame(spark, items, ITEMS_SCHEMA)
    matches = find_contamination(docs, benchmark)
    assert collect_sorted_tuples(matches.select("doc_id", "item_id", "like_items")) == [
        (1, 57, 1),
        (2, 100, 100),
        (3, 100, 100),
        (3, 157, 1),
        (4, 200, 100),
        (5, 300, 100),
    ]
    all_matches = find_contamination(
        docs, benchmark, MatchConfig(stock_items=len(items))
    )
    assert collect_sorted_tuples(all_matches.groupBy("doc_id").count()) == [
        (1, 1),
        *[(n, 100) for n in range(2, 6)],
    ]
    assert (
        matches.drop("like_items").exceptAll(all_matches.drop("like_items")).isEmpty()
    )


def test_handles_empty_inputs(spark):
    empty_benchmark = frame(spark, [], ITEMS_SCHEMA)
    assert (
        drop_contaminated(
            documents(spark, [(1, ORIGINAL_QUESTION)]), empty_benchmark
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, []), frame(spark, BENCHMARK, ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_sample_matches_brute_force_search(spark, sample_dir):
    def read_normalized_texts(table_name, id_column):
        rows = stored_rows(sample_dir, table_name, id_column, "text")
        return [
            (row_id, " ".join(re.findall(r"\w+", text.lower())))
            for row_id, text in rows
        ]

    docs = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    ]
    assert expected
    matches = contaminated_documents(spark, sample_dir)
    assert collect_sorted_tuples(matches.select("doc_id", "item_id")) == sorted(
        expected
    )
