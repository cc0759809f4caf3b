"""Detect and redact PII with a span classifier trained by weak supervision.

Regex patterns generate candidate spans, and regex, gazetteer and context labelers vote on each one.
Spark counts the distinct vote patterns across the corpus. That bounded table is used to estimate
labeler reliabilities and fit one logistic classifier per PII kind, whose weights are embedded in
the query plan as literals. Text is only processed by built-in expressions and is never shuffled.
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_max,
    col,
    concat,
    exp,
    explode_outer,
    flatten,
    format_string,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from meterspark.llm.expressions import (
    let,
    evaluate_once,
    coalesce_to_empty,
    exclusive_scan,
)
from meterspark.llm.pii_labelers import (
    PII_KINDS,
    LABELERS,
    LEARNED_PATTERNS,
    PATTERNS,
    SHAPE_FEATURES,
    is_well_formed,
)
from meterspark.llm.weak_supervision import estimate_reliabilities, train_classifier
from meterspark.sources.storage import Location

CONTEXT_CHARS = 40
BLOCK_CHARS = 1024


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler reliabilities and per-kind weights for votes, shape features and an intercept."""

    reliabilities: dict[str, float]
    weights: dict[str, list[float]]

    @classmethod
    def fit(cls, docs: DataFrame) -> "SpanClassifier":
        """Fit on all candidate spans in ``docs``. If there are none, votes are weighted equally."""
        span = col("span")
        spans_df = docs.select(
            explode_outer(_find_candidates(coalesce_to_empty("text"))).alias("span")
        )
        features = concat(_labeler_votes(span), _shape_features(span))
        pattern_counts = (
            spans_df.groupBy(span.kind.alias("kind"), features.alias("signs"))
            .count()
            .collect()
        )
        pattern_counts = sorted(tuple(row) for row in pattern_counts if row.kind)

        kind_indices = np.array(
            [PII_KINDS.index(kind) for kind, _, _ in pattern_counts], int
        )
        counts = np.array([count for _, _, count in pattern_counts], float)
        feature_matrix = np.array(
            [features for _, features, _ in pattern_counts], float
        )
        votes, shapes = np.hsplit(
            feature_matrix.reshape(-1, len(LABELERS) + len(SHAPE_FEATURES)),
            [len(LABELERS)],
        )
        reliabilities = estimate_reliabilities(votes, counts)
        weights = {}
        for kind_index, kind in enumerate(PII_KINDS):
            mask = (kind_indices == kind_index) & votes.any(axis=1)
            weights[kind] = train_classifier(
                votes[mask], shapes[mask], counts[mask], reliabilities
            )
        return cls(
            dict(zip(LABELERS, reliabilities.tolist())),
            {kind: kind_weights.tolist() for kind, kind_weights in weights.items()},
        )

    def save(self, file: Location) -> None:
        """Save the classifier to a new file so that later batches are processed consistently."""
        with file.publishing() as staging:
            staging.write_json(asdict(self))

    @classmethod
    def load(cls, file: Location) -> "SpanClassifier":
        """Load a saved classifier, raising ``ValueError`` if its labelers or kinds do not match."""
        classifier = cls(**file.read_json())
        if (
            list(classifier.reliabilities) != list(LABELERS)
            or list(classifier.weights) != PII_KINDS
        ):
            raise ValueError(
                f"{file} was fitted with other labelers or kinds; fit it again."
            )
        return classifier

    def spans(self, text: Column) -> Column:
        """Return the PII spans in ``text`` as ``kind, start, end, is_base, probability`` structs.

        Offsets are in code points and ``end`` is exclusive. Spans are ordered by ``PII_KINDS``,
        then by position. Base spans are always included. Any other span needs a positive vote and
        a probability above 0.5, and is dropped if it is nested in an earlier span or a base span.
        """
        weights = array(*[lit(self.weights[kind]) for kind in PII_KINDS])

        def score_span(span: Column, votes: Column) -> Column:
            features = concat(votes, _shape_features(span), array(lit(1)))
            terms = zip_with(
                features, weights[span.order], lambda feature, weight: feature * weight
            )
            logit = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
            is_eligible = span.is_base | (
                span.kind.isin(*LEARNED_PATTERNS) & array_contains(votes, 1)
            )
            return struct(
                span.start.alias("start"),
                (-span.end).alias("longer_first"),
                span.order.alias("order"),
                span.end.alias("end"),
                span.kind.alias("kind"),
                span.is_base.alias("is_base"),
                when(is_eligible, 1 / (1 + exp(-logit)))
                .otherwise(0.0)
                .alias("probability"),
            )

        def drop_nested_spans(spans: Column) -> Column:
            return let(
                exclusive_scan(spans.end, greatest),
                lambda prev_max_end: F.filter(
                    spans, lambda s, i: s.is_base | (s.end > prev_max_end[i])
                ),
            )

        def key_by_kind(span: Column) -> Column:
            fields = ("kind", "start", "end", "is_base", "probability")
            output_span = struct(*[span[name].alias(name) for name in fields])
            return struct(span.order.alias("order"), output_span.alias("span"))

        scored = transform(
            _find_candidates(text),
            lambda s: let(_labeler_votes(s), lambda v: score_span(s, v)),
        )
        accepted = F.filter(
            scored, lambda span: span.is_base | (span.probability > 0.5)
        )
        return sort_array(
            transform(let(sort_array(accepted), drop_nested_spans), key_by_kind)
        ).span


def find_spans(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Return ``doc_id, spans`` for each row; the array is empty for a null or empty text.

    If no ``classifier`` is given, one is fitted on ``docs`` first.
    """
    classifier = classifier or SpanClassifier.fit(docs)
    return docs.select(
        "doc_id",
        evaluate_once(classifier.spans(coalesce_to_empty("text"))).alias("spans"),
    )


def redact(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged into one placeholder with the first span's kind. Null text stays
    null. If there is an ``n_chars`` column, it is recomputed for rows whose text changes.
    """
    classifier = classifier or SpanClassifier.fit(docs)
    spans_df = docs.select(
        struct("*").alias("row"),
        evaluate_once(classifier.spans(coalesce_to_empty("text"))).alias("spans"),
    )

    def replace_text(text: Column) -> Column:
        row = col("row").withField("text", text)
        if "n_chars" not in docs.columns:
            return row
        return row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )

    redacted_row = let(_mask_spans(col("row.text"), col("spans")), replace_text)
    row = when(size("spans") > 0, redacted_row).otherwise(col("row"))
    return spans_df.select(evaluate_once(row).alias("row")).select("row.*")


def _find_candidates(text: Column) -> Column:
    """Find each kind's leftmost non-overlapping matches, with offsets from cumulative lengths."""

    def search_all_kinds(has_digit: Column) -> Column:
        prefilters = {"email": text.contains("@"), "name": lit(True)}
        results = [
            when(prefilters.get(kind, has_digit), _find_matches(text, kind, order))
            for order, kind in enumerate(PII_KINDS)
        ]
        return F.filter(array(*results), lambda result: result.isNotNull())

    def to_spans(result: Column) -> Column:
        def build_span(value: Column, gap: Column, gap_start: Column) -> Column:
            candidate = struct(result.kind.alias("kind"), value.alias("value"))
            return struct(
                result.order.alias("order"),
                result.kind.alias("kind"),
                (gap_start + F.length(gap)).alias("start"),
                (gap_start + F.length(gap) + F.length(value)).alias("end"),
                value.alias("value"),
                lower(right(gap, lit(CONTEXT_CHARS))).alias("before"),
                is_well_formed(candidate).alias("is_base"),
            )

        segment_lengths = transform(
            result.found, lambda v, i: F.length(result.gaps[i]) + F.length(v)
        )
        return let(
            exclusive_scan(segment_lengths, lambda acc, length: acc + length),
            lambda gap_starts: transform(
                result.found, lambda v, i: build_span(v, result.gaps[i], gap_starts[i])
            ),
        )

    return flatten(transform(let(text.rlike("[0-9]"), search_all_kinds), to_spans))


def _find_matches(text: Column, kind: str, order: int) -> Column:
    """Return the regex matches for ``kind`` and the gaps between them, or null if none match."""

    def with_gaps(matches: Column) -> Column:
        result = struct(
            lit(order).alias("order"),
            lit(kind).alias("kind"),
            matches.alias("found"),
            split(text, PATTERNS[kind]).alias("gaps"),
        )
        return when(size(matches) > 0, result)

    return let(regexp_extract_all(text, lit(PATTERNS[kind]), 0), with_gaps)


def _labeler_votes(span: Column) -> Column:
    return array(*[labeler(span) for labeler in LABELERS.values()])


def _shape_features(span: Column) -> Column:
    return array(*[feature(span).cast("int") for feature in SHAPE_FEATURES.values()])


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing by block since ``substring`` scans from the start."""

    def slice_text(blocks: Column, start: Column, end: Column) -> Column:
        first_block = (start / BLOCK_CHARS).cast("int")
        last_block = (end / BLOCK_CHARS).cast("int")
        block_text = array_join(
            F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
        )
        return substring(block_text, start % BLOCK_CHARS + 1, end - start)

    def build_masked_text(
        blocks: Column, sorted_spans: Column, prev_max_end: Column
    ) -> Column:
        def mask_segment(span: Column, i: Column) -> Column:
            prefix = slice_text(blocks, prev_max_end[i], span.start)
            placeholder = format_string("[%s]", upper(span.kind))
            return when(span.start >= prev_max_end[i], concat(prefix, placeholder))

        suffix = slice_text(blocks, array_max(sorted_spans.end), F.length(text))
        return concat(array_join(transform(sorted_spans, mask_segment), ""), suffix)

    spans_by_start = sort_array(
        transform(
            spans,
            lambda s: struct(
                *[s[name].alias(name) for name in ("start", "end", "kind")]
            ),
        )
    )
    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), 0),
        lambda blocks: let(
            spans_by_start,
            lambda sorted_spans: let(
                exclusive_scan(sorted_spans.end, greatest),
                lambda prev_max_end: build_masked_text(
                    blocks, sorted_spans, prev_max_end
                ),
            ),
        ),
    )
