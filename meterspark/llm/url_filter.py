"""Allow or block URLs by rules on host suffixes and path prefixes.

Each distinct URL is expanded into the ``host/path`` lookup expressions that could match a rule.
These are joined to the rules on a short SHA-256 prefix, and matches are verified against the full
digest. The cost per URL therefore depends on its depth, not on the number of rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    call_function,
    col,
    collect_set,
    concat,
    conv,
    count_if,
    explode,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from meterspark.llm.expressions import coalesce_to_empty
from meterspark.operators.joins import lookup
from meterspark.sources.storage import materialize, materialize_result

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")
HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for each row of ``pages_df``.

    The host follows the first ``://`` and has A to Z lower-cased; the path ends before any query
    or fragment. Both are empty for a null URL or one without ``://``.

    A rule (``RULE_SCHEMA``) matches its host and all subdomains if the URL path starts with the
    rule's path; a null or empty rule path matches every path. The longest rule takes precedence,
    with ties broken by the longer host, then by ``block``. If no rule matches, ``rule`` is null and
    the verdict is ``default``. A rule with no host, an invalid verdict or a path that does not
    start with ``/`` raises ``ValueError``.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"The default must be one of {VERDICTS}, and a prefix 1 to 7 bytes long."
        )
    url = coalesce_to_empty("url")
    urls_df = pages_df.select(
        "page_id",
        _ascii_lower(regexp_extract(url, HOST_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, HOST_PATH_PATTERN, 2).alias("path"),
    )
    distinct_urls_df = urls_df.select("host", "path").distinct()
    matched_rules_df = materialize_result(
        pages_df.sparkSession,
        lambda: _resolve_matching_rules(distinct_urls_df, rules_df, prefix_bytes),
    )
    classified_df = lookup(
        urls_df, matched_rules_df, ["host", "path"], spread_by="page_id"
    )
    return classified_df.fillna({"verdict": default})


def _resolve_matching_rules(
    urls_df: DataFrame, rules_df: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Return the highest-precedence rule for each URL that matches at least one rule."""
    rules_df = rules_df.select(
        _ascii_lower(coalesce_to_empty("host")).alias("host"),
        coalesce_to_empty("path"),
        "verdict",
    )
    expressions_df = _build_lookup_expressions(materialize(urls_df), rules_df).select(
        "host",
        "path",
        xxhash64("host", "path").alias("address"),
        *_digest_columns(col("expression"), "digest", prefix_bytes),
    )
    rule = concat("host", "path")
    rule_index_df = rules_df.distinct().select(
        rule.alias("rule"),
        length("host").alias("host_length"),
        "verdict",
        *_digest_columns(rule, "rule_digest", prefix_bytes),
    )
    digests_match = col("digest") == col("rule_digest")
    matches_df = lookup(
        expressions_df,
        materialize(rule_index_df),
        ["prefix"],
        "inner",
        "address",
        where=digests_match,
    )
    precedence = struct(length("rule"), "host_length", "verdict", "rule")
    best_match_df = matches_df.groupBy("host", "path").agg(
        F.max(precedence).alias("best")
    )
    return best_match_df.select("host", "path", "best.rule", "best.verdict")


def _build_lookup_expressions(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Combine each URL's host suffixes and path prefixes, using only lengths found in the rules."""
    host, path = col("host"), col("path")
    is_valid = (host != "") & path.rlike(r"\A(/|\z)") & col("verdict").isin(*VERDICTS)
    rule_stats = rules_df.agg(
        collect_set(size(split(host, r"\."))).alias("labels"),
        collect_set(when(path.endswith("/"), length(path))).alias("folder_lengths"),
        collect_set(when(~path.endswith("/"), length(path))).alias("other_lengths"),
        count_if(~is_valid.eqNullSafe(True)).alias("unsound"),
    ).first()
    if rule_stats.unsound:
        raise ValueError(
            f"{rule_stats.unsound} rules lack a host, a verdict or a leading slash."
        )

    def to_sorted_array(values: list[int]) -> Column:
        return lit(sorted(values)).cast("array<int>")

    label_counts = F.filter(
        to_sorted_array(rule_stats.labels),
        lambda n: n <= regexp_count(host, lit(r"\.")) + 1,
    )
    path_lengths = array_union(
        F.filter(
            to_sorted_array(rule_stats.folder_lengths),
            lambda n: substring(path, n, 1) == "/",
        ),
        F.filter(
            to_sorted_array(rule_stats.other_lengths), lambda n: n <= length(path)
        ),
    )
    host_suffixes = transform(
        label_counts, lambda n: call_function("substring_index", host, lit("."), -n)
    )
    return urls_df.withColumn("suffix", explode(host_suffixes)).withColumn(
        "expression",
        explode(transform(path_lengths, lambda n: concat("suffix", left(path, n)))),
    )


def _digest_columns(
    expression: Column, digest_name: str, prefix_bytes: int
) -> list[Column]:
    digest = sha2(expression, 256)
    prefix = conv(substring(digest, 1, 2 * prefix_bytes), 16, 10).cast("long")
    return [prefix.alias("prefix"), unhex(digest).alias(digest_name)]


def _ascii_lower(host: Column) -> Column:
    return translate(host, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
