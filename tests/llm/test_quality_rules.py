"""Test quality metrics against Python and SQL references, and policies on handwritten cases."""

import re
from collections import Counter

import pytest

from meterspark.llm import quality_rules as rules
from meterspark.llm.queries import quality_rule_ablations, quality_verdicts
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, run_reference_sql
from tests.support import assert_same_rows, collect_sorted_tuples

# Synthetic texts, each paired with the rules it is designed to fail.
QUALITY_RULE_CASES = [
    (prose(1), []),
    (prose(2, 50), []),
    (prose(3, 49), ["too_short"]),
    (f"{prose(4, 25)} {prose(5, 50)} {prose(4, 25)}", []),
    (f"{prose(4, 25)} {prose(5, 49)} {prose(4, 25)}", ["repeated_phrases"]),
    (prose(6) + "\nmenu" * 5, ["repeated_lines"]),
    (prose(7).replace(" ", "# ", 13), ["many_symbols"]),
    (prose(8).upper(), ["shouting"]),
    ("- " + prose(9).replace(" ", "...\n- "), ["bullet_list", "cut_off_lines"]),
    (prose(10).replace(" ", "...\n"), ["cut_off_lines"]),
    (" ".join(map(str, range(99))), ["short_words", "few_letters"]),
]


def expected_base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_counts_match_reference_on_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\nx\r\nx\n \n \n",
        "a b c d a b c\ta b",
        "<&>" * 9,
    ]
    texts += [prose(0, 150_000), "again and again\n" * 50_000, "y" * 10**6]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    metrics_df = rules.compute_quality_metrics(documents(spark, rows))
    expected = [(doc_id, *expected_base_counts(text)) for doc_id, text in rows]
    assert Counter(row[:6] for row in metrics_df.collect()) == Counter(expected)


def test_verdicts_match_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_reference_sql("quality_verdicts", sample_dir, "documents")
    assert_same_rows(quality_verdicts(spark, sample_dir), expected)


def test_failed_rules_set_expected_bitmask(spark):
    metrics_df = rules.compute_quality_metrics(
        documents(spark, enumerate(text for text, _ in QUALITY_RULE_CASES))
    )
    expected = [
        (n, sum(rules.RULE_BITS[rule] for rule in failed_rules))
        for n, (_, failed_rules) in enumerate(QUALITY_RULE_CASES)
    ]
    assert collect_sorted_tuples(metrics_df.select("doc_id", "failures")) == expected


def test_filter_preserves_schema_and_duplicates_and_computes_metrics_once(
    spark, capsys
):
    docs_df = documents(
        spark,
        [*enumerate(text for text, _ in QUALITY_RULE_CASES), (0, prose(1)), (20, None)],
    )
    filtered_df = rules.filter_documents(docs_df)
    assert_same_rows(filtered_df, docs_df.filter("doc_id IN (0, 1, 3, 9)"))
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("sort_array") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_ablation_counts_exclusive_rejections_per_rule(spark):
    metrics_df = rules.compute_quality_metrics(
        documents(spark, enumerate(text for text, _ in QUALITY_RULE_CASES))
    )
    ablations = {
        (row.policy_version, row.rule): row
        for row in rules.run_rule_ablation(metrics_df).collect()
    }
    assert ablations[1, "too_short"][2:6] == (9, 1, 1, 49)
    assert ablations[2, "cut_off_lines"][2:5] == (4, 2, 1)
    combined_mask = rules.RULE_BITS["bullet_list"] + rules.RULE_BITS["cut_off_lines"]
    assert ablations[2, "bullet_list"].always_with == combined_mask
    assert ablations[2, "long_words"][3:] == (0, 0, 0, None)


def test_ablation_job_is_consistent_with_verdicts(spark, tiny_dir):
    n_kept = sum(
        run_reference_sql("quality_verdicts", tiny_dir, "documents")["kept"].to_pylist()
    )
    ablations = (
        quality_rule_ablations(spark, tiny_dir).filter("policy_version = 2").collect()
    )
    assert [row.n_kept for row in ablations] == [n_kept] * len(rules.RULES)


def test_handles_empty_table_and_rejects_unknown_rule(spark):
    empty_df = documents(spark, [])
    assert rules.filter_documents(empty_df).count() == 0
    assert rules.run_rule_ablation(rules.compute_quality_metrics(empty_df)).count() == 0
    with pytest.raises(ValueError, match="too_dull"):
        rules.QualityPolicy(3, ("too_dull",))
