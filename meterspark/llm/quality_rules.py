"""Document quality rules, with failures recorded as a bitmask.

Texts are scanned once to compute their metrics and one bit per failed rule. Policies and ablations
are then bitwise expressions over that small metrics table and never rescan the text. Everything
here is a built-in Spark expression, and only the ablation shuffles.
"""

import operator
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bit_and,
    bit_count,
    bitwise_not,
    btrim,
    ceil,
    col,
    concat_ws,
    flatten,
    inline,
    length,
    lit,
    log2,
    ltrim,
    regexp_replace,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from meterspark.llm.expressions import indices, let, evaluate_once, coalesce_to_empty

REPEAT_WINDOW = 3
# ASCII whitespace, excluding the space character.
WHITESPACE_CHARS = "\t\n\v\f\r"

# Each rule's failure condition over the metrics. A rule's position determines its bit in persisted
# bitmasks, so append new rules at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "repeated_lines": lambda m: (m.n_dup_lines > 2)
    & (100 * m.n_dup_lines > 30 * m.n_lines),
    "many_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "short_words": lambda m: m.word_chars < 3 * m.n_words,
    "long_words": lambda m: m.word_chars > 12 * m.n_words,
    "few_letters": lambda m: 100 * m.n_letters < 60 * m.word_chars,
    "shouting": lambda m: 100 * m.n_capitals > 50 * m.n_letters,
    "bullet_list": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "cut_off_lines": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned rule set that rejects on any ``fatal`` failure or too many ``minor`` failures."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    minor_allowed: int = 1

    def __post_init__(self) -> None:
        if unknown := {*self.fatal, *self.minor} - RULES.keys():
            raise ValueError(f"Unknown rules: {sorted(unknown)}")

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        fatal_mask, minor_mask = (
            sum(RULE_BITS[rule] for rule in set(rules))
            for rules in (self.fatal, self.minor)
        )
        within_limit = bit_count(failures.bitwiseAND(minor_mask)) <= self.minor_allowed
        return (failures.bitwiseAND(fatal_mask) == 0) & within_limit


BASE_POLICY = QualityPolicy(1, fatal=("too_short", "repeated_phrases"))
PROSE_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "repeated_lines", "many_symbols", "shouting"),
    minor=("short_words", "long_words", "few_letters", "bullet_list", "cut_off_lines"),
)
POLICIES = (BASE_POLICY, PROSE_POLICY)


def measure(text: Column) -> Column:
    """Return a struct of metrics for a non-null text; all are 0 for an empty string.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line, and ``n_repeat_words`` counts words in a repeated trigram.
    """

    def build_metrics(words: Column, lines: Column, remaining_chars: Column) -> Column:
        def count_chars(char_class: str) -> Column:
            return length(regexp_replace(remaining_chars, f"[^{char_class}]+", ""))

        word_chars = length(concat_ws("", words))
        metrics = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_letters": word_chars
            - length(remaining_chars)
            + count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_bullet_lines": _count_matching(lines, _starts_with_bullet),
            "n_ellipsis_lines": _count_matching(lines, _ends_in_ellipsis),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in metrics.items()]
        )

    # Regexes have a high per-character cost, so split on single characters and strip most of the
    # text with one simple pattern before counting character classes.
    normalised = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), WHITESPACE_CHARS, text
    )
    all_words = array_remove(split(normalised, " "), "")
    all_lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(f" {WHITESPACE_CHARS}")) != ""
    )
    stripped = regexp_replace(
        text, f"[{string.ascii_lowercase} {WHITESPACE_CHARS}]+", ""
    )
    return let(
        struct(
            all_words.alias("words"),
            all_lines.alias("lines"),
            stripped.alias("unusual"),
        ),
        lambda parts: build_metrics(parts.words, parts.lines, parts.unusual),
    )


def failure_bitmask(metrics: Column) -> Column:
    """Return the combined ``RULE_BITS`` of all rules that fail for these metrics."""
    bits = [
        when(fails(metrics), RULE_BITS[name]).otherwise(0)
        for name, fails in RULES.items()
    ]
    return reduce(operator.add, bits).cast("long")


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the metrics and ``failures`` for each row; persist the result for reuse.

    A null or empty text fails only ``too_short``.
    """
    metrics_df = docs.select(
        "doc_id", evaluate_once(measure(coalesce_to_empty("text"))).alias("counts")
    )
    return metrics_df.select(
        "doc_id", "counts.*", failure_bitmask(col("counts")).alias("failures")
    )


def filter_documents(
    docs: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Return the rows that pass ``policy``, with all columns; rows are evaluated independently."""
    metrics_df = docs.select(
        struct("*").alias("row"),
        evaluate_once(measure(coalesce_to_empty("text"))).alias("m"),
    )
    return metrics_df.filter(policy.keeps(failure_bitmask(col("m")))).select("row.*")


def run_rule_ablation(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Count the documents and words recovered by disabling each rule of each policy.

    ``n_failed`` counts the documents that fail the rule, and ``always_with`` is the bitmask of the
    rules that all of those documents fail.
    """
    failures = col("failures")
    bitmask_counts = metrics_df.groupBy(failures).agg(
        F.count("*").alias("n"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            (failures.bitwiseAND(RULE_BITS[rule]) != 0).alias("failed"),
            policy.keeps(failures).alias("kept"),
            policy.keeps(failures.bitwiseAND(~RULE_BITS[rule])).alias("kept_without"),
        )
        for policy in policies
        for rule in (*policy.fatal, *policy.minor)
    ]

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    is_recovered = col("kept_without") & ~col("kept")
    outcomes = bitmask_counts.select("*", inline(array(*ablations)))
    return outcomes.groupBy("policy_version", "rule").agg(
        sum_if("n", col("kept")).alias("n_kept"),
        sum_if("n", col("failed")).alias("n_failed"),
        sum_if("n", is_recovered).alias("n_regained"),
        sum_if("words", is_recovered).alias("words_regained"),
        bit_and(when(col("failed"), failures)).alias("always_with"),
    )


def _count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, predicate))


def _starts_with_bullet(line: Column) -> Column:
    return substring(ltrim(line), 1, 2).isin("- ", "* ", "• ", "‣ ", "◦ ")


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams to make duplicates adjacent.

    The sort key is the n-gram's hash with its start index packed into the low bits, which sorts
    much faster than a struct. Adjacent n-grams with equal hashes are then compared word by word.
    """
    offsets = range(REPEAT_WINDOW)

    def count_repeats(index_mask: Column) -> Column:
        def sort_key(start: Column) -> Column:
            ngram_hash = xxhash64(*[words[start + offset] for offset in offsets])
            return ngram_hash.bitwiseAND(bitwise_not(index_mask)).bitwiseOR(start)

        def count_covered_words(keys: Column) -> Column:
            def positions(i: Column) -> list[Column]:
                return [keys[i].bitwiseAND(index_mask) + offset for offset in offsets]

            def equals_next(i: Column) -> Column:
                same_hash = keys[i].bitwiseOR(index_mask) == keys[i + 1].bitwiseOR(
                    index_mask
                )
                same_words = [
                    words[a] == words[b] for a, b in zip(positions(i), positions(i + 1))
                ]
                return reduce(operator.and_, same_words, same_hash)

            duplicates = F.filter(indices(size(keys) - 1), equals_next)
            covered = transform(
                duplicates, lambda i: array(*positions(i), *positions(i + 1))
            )
            return size(array_distinct(flatten(covered)))

        starts = indices(size(words) - (REPEAT_WINDOW - 1))
        return let(sort_array(transform(starts, sort_key)), count_covered_words)

    return let(F.pow(2, ceil(log2(size(words) + 1))).cast("long") - 1, count_repeats)
