"""Test that URL verdicts match a brute-force comparison against every rule."""

import pytest

from meterspark.llm.queries import url_verdicts
from meterspark.llm.url_filter import RULE_SCHEMA, classify_urls
from tests.llm.support import write_data_dir, pages, run_reference_sql
from tests.support import assert_same_rows, frame, collect_sorted_tuples

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://",
        "http://a.com",
        "http://a.com?x=/en/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/x",
        "http://www.example.com/EN/",
        "http://notexample.com/en/",
    ),
    *(
        "http://a.www.example.com/en/#/es/",
        "x://net/es",
        "x://É.NET/fr/é\n",
        "x://a..net/es/://com/",
    ),
    *(
        "http://example.com./en/",
        "http://a.net:80/es/",
        f"x://{'a.' * 5000}net/es{'/b' * 50_000}",
    ),
]


def test_verdicts_match_reference_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        url_verdicts(spark, sample_dir),
        run_reference_sql("url_verdicts", sample_dir, "pages"),
    )


def test_verdicts_match_reference_sql_on_edge_case_urls_and_duplicates(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (7, EDGE_CASE_URLS[7]),
        (None, "http://example.com/en/"),
    ]
    data_dir = write_data_dir(tmp_path, pages=pages(spark, rows))
    assert_same_rows(
        url_verdicts(spark, data_dir),
        run_reference_sql("url_verdicts", data_dir, "pages"),
    )


def test_prefix_collisions_are_resolved_by_digest_and_precedence(
    spark, without_broadcasts
):
    rules = [(f"h{n}.org", "/", "block") for n in range(0, 600, 2)] + [
        ("b.org", "/x/y", "allow"),
        ("a.b.org", "/x", "block"),
        ("C.org", None, "allow"),
        ("c.org", "", "block"),
    ]
    urls = [f"http://w.h{n}.org/p" for n in range(200)] + [
        "x://a.b.org/x/yz",
        "x://c.org",
    ]
    classified_df = classify_urls(
        pages(spark, enumerate(urls)), frame(spark, rules, RULE_SCHEMA), "allow", 1
    )
    expected = [
        (None, "allow") if n % 2 else (f"h{n}.org/", "block") for n in range(200)
    ]
    assert [row[3:] for row in collect_sorted_tuples(classified_df)] == [
        *expected,
        ("a.b.org/x", "block"),
        ("c.org", "block"),
    ]


def test_handles_empty_tables(spark):
    empty_rules_df, rules_df = (
        frame(spark, rows, RULE_SCHEMA) for rows in ([], [("a", "/", "allow")])
    )
    classified_df = classify_urls(
        pages(spark, [(1, "x://a/")]), empty_rules_df, default="block"
    )
    assert collect_sorted_tuples(classified_df) == [(1, "a", "/", None, "block")]
    assert classify_urls(pages(spark, []), rules_df).count() == 0


@pytest.mark.parametrize(
    "rule", [(None, "/", "allow"), ("a", "x", "allow"), ("a", "/", None)]
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="1 rules"):
        classify_urls(pages(spark, []), frame(spark, [rule], RULE_SCHEMA))
