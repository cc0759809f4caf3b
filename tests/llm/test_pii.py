"""Test base PII spans against reference regexes and learned spans against handwritten cases.

All names, addresses, numbers and keys in this file are synthetic.
"""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from meterspark.llm import pii
from meterspark.llm.queries import personal_data
from meterspark.llm.weak_supervision import estimate_reliabilities, train_classifier
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    documents,
    prose,
    stored_rows,
)
from tests.support import collect_sorted_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REDACTION_CASES = {
    "😀 write to ann.b@example.org, now": "😀 write to [EMAIL], now",
    "from 192.0.2.1 and 192.0.2.256": "from [IP] and 192.0.2.256",
    "pay 4111 1111 1111 1111.": "pay [CARD].",
    "pay 4111111111111112 today": "pay [ACCOUNT] today",
    "+1 (202) 555-0143 192.0.2.100": "[LOCAL_PHONE] [IP]",
    "call +1 (202) 555-0143 or 202-555-0199": "call [PHONE] or [LOCAL_PHONE]",
    "root@192.0.2.1 x": "[EMAIL] x",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"': 'token = "[SECRET]"',
    "Ask John Smith or Dr. Quux": "Ask [NAME] or [NAME]",
    "SSN 123-45-6789, born on 1990-01-31": "SSN [NATIONAL_ID], born on [BIRTH_DATE]",
    "at 12 Made Up Street": "at [ADDRESS]",
    "IBAN DE00 1234 5678 9012 3456 78": "IBAN [IBAN]",
}
NON_PII_TEXTS = [
    prose(0),
    "Grand Hotel near New York, 2020-01-31",
    "order 123456789, or 99999999 of them, in 1999 2000",
    "version 1.2 of internationalization_and_localization",
]


def is_valid(kind, value):
    digits = [int(char) for char in re.findall("[0-9]", value)][::-1]
    luhn = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    if kind == "ip":
        return all(float(part) <= 255 for part in value.split("."))
    checks = {
        "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }
    return checks.get(kind, True)


def check_base_spans(spark, data_dir):
    expected = {}
    for doc_id, text in stored_rows(data_dir, "documents", "doc_id", "text"):
        expected[doc_id] = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(kind, match[0])
        ]
    rows = personal_data(spark, data_dir).collect()
    assert {row.doc_id for row in rows} == expected.keys()
    for row in rows:
        spans = expected[row.doc_id]
        counts = Counter(span.partition(":")[0] for span in spans)
        assert row[1:5] == tuple(counts[kind] for kind in REFERENCE_PATTERNS)
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.spans.split(",")[: len(spans)] == spans


def test_base_spans_match_reference_on_sample_data(spark, sample_dir):
    check_base_spans(spark, sample_dir)


def test_base_spans_match_reference_on_random_and_edge_case_texts(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"..@@+- \n(é😀",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2.",
        "4111111111111111",
        "+49 30 1234",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c+d@e.f.@g.h",
        "1.2.3.4.5.6.7.8",
        "é a@b.c " * 3000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "a@b.c")]
    check_base_spans(spark, write_data_dir(tmp_path, documents=documents(spark, rows)))


def test_redact_masks_pii_and_preserves_other_text(spark, capsys):
    long_text = f"{prose(1, 400)} a@b.c é" * 300
    adversarial = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "1 " * 100_000,
        "x@" + "-" * 200_000,
    ]
    cases = REDACTION_CASES | {
        text: text for text in [*NON_PII_TEXTS, *EDGE_CASE_TEXTS, *adversarial]
    }
    cases |= {
        long_text: long_text.replace("a@b.c", "[EMAIL]"),
        "a@b" + ".c" * 100_000: "[EMAIL]",
    }
    docs_df = documents(spark, enumerate(cases))
    redacted_df = pii.redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(redacted_df.select("doc_id", "text", "n_chars")) == [
        (n, after, None if after == before else len(after))
        for n, (before, after) in enumerate(cases.items())
    ]
    redacted_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


def test_fit_on_empty_table_gives_equal_reliabilities(spark):
    classifier = pii.SpanClassifier.fit(documents(spark, []))
    assert set(classifier.reliabilities.values()) == {0.8}
    assert pii.find_spans(documents(spark, []), classifier).count() == 0


def test_weak_supervision_recovers_reliabilities_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.97, 0.85, 0.65, 0.62, 0.62])
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = (
        labels
        * np.where(rng.random((40_000, 5)) < true_reliabilities, 1, -1)
        * (rng.random((40_000, 5)) < 0.7)
    )
    features = (rng.random((40_000, 1)) < np.where(labels > 0, 0.9, 0.1)).astype(int)
    patterns, counts = np.unique(
        np.hstack([votes, features])[:30_000], axis=0, return_counts=True
    )

    reliabilities = estimate_reliabilities(patterns[:, :5], counts)
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)
    weights = train_classifier(patterns[:, :5], patterns[:, 5:], counts, reliabilities)
    scores = np.hstack([votes, features, np.ones_like(features)]) @ weights
    accuracy = [
        np.mean((margins > 0)[30_000:] == (labels[30_000:, 0] > 0))
        for margins in (scores, votes.sum(1))
    ]
    assert weights[5] > 0
    assert accuracy[0] > accuracy[1] + 0.05
