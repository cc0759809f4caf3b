"""Test the quadratic discriminant against the textbook formula and held-out labels."""

import zlib

import numpy as np
import pytest

from meterspark.llm.quality_classifier import (
    FEATURES,
    VARIANCE_FLOOR,
    QuadraticDiscriminant,
)
from meterspark.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    documents,
    prose,
    stored_rows,
)
from tests.support import frame, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_scores_match_reference_formula(spark):
    rng = np.random.default_rng(0)
    n_features = len(FEATURES)
    labels = np.arange(300) % 3 > 0
    values = (
        rng.normal(size=(300, n_features))
        @ rng.normal(size=(n_features, n_features))
        * (1 + labels[:, None] / 3)
    )
    schema = ", ".join(["doc_id long", *[f"{name} double" for name in FEATURES]])
    features_df = frame(
        spark, [(n, *row) for n, row in enumerate(values.tolist())], schema
    )
    label_rows = [(n, int(label)) for n, label in enumerate(labels)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    model = QuadraticDiscriminant.fit(
        features_df, frame(spark, label_rows, LABELS_SCHEMA), 0.2, 0.3
    )

    covariances = [
        np.cov(values[labels == label].T, bias=True) for label in (False, True)
    ]
    pooled = (covariances[0] + 2 * covariances[1]) / 3
    densities = []
    for label, covariance in enumerate(covariances):
        blended = 0.8 * covariance + 0.2 * pooled
        shrunk = 0.7 * blended + np.diag(0.3 * np.diag(blended) + VARIANCE_FLOOR)
        centered = values - values[labels == label].mean(axis=0)
        distances = (centered @ np.linalg.inv(shrunk) * centered).sum(axis=1)
        densities.append(
            (101, 201)[label] * np.exp(-distances / 2) / np.linalg.det(shrunk) ** 0.5
        )
    actual = [
        score
        for _, score in collect_sorted_tuples(
            features_df.select("doc_id", model.score())
        )
    ]
    assert actual == pytest.approx(densities[1] / sum(densities))


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    labels = dict(stored_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, sample_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    for label in (0, 1):
        class_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) > 0.9


def test_edge_case_rows_are_scored_and_held_out_labels_do_not_leak(spark, tmp_path):
    # The low-quality texts are synthetic: prose with symbols after every word.
    texts = [prose(n).replace(" ", " " if n % 2 else "### ") for n in range(40)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, prose(0, 100_000)]),
        (1, texts[1]),
        (None, "no id"),
    ]

    def compute_scores(dir_name, flip_held_out):
        labels = [(n, (n + (flip_held_out and is_held_out(n))) % 2) for n in range(40)]
        tables = {
            "documents": documents(spark, rows),
            "labels": frame(spark, labels, LABELS_SCHEMA),
        }
        return collect_sorted_tuples(
            quality_scores(spark, write_data_dir(tmp_path / dir_name, **tables))
        )

    baseline = compute_scores("honest", False)
    flipped = compute_scores("flipped", True)
    assert [row[2] for row in baseline] == pytest.approx([row[2] for row in flipped])
    assert len(baseline) == len(rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in baseline
    )
    assert all(predicted == doc_id % 2 for doc_id, *_, predicted in baseline[:41])


@pytest.mark.parametrize(
    ("texts", "labels", "scores"),
    [
        ([], [], []),
        (["a", None], [], [0.5, 0.5]),
        (["a", "b c"], [(0, 1), (1, 0), (1, 1)], [2 / 3] * 2),
    ],
)
def test_scores_are_constant_when_a_class_is_missing(
    spark, tmp_path, texts, labels, scores
):
    tables = {
        "documents": documents(spark, enumerate(texts)),
        "labels": frame(spark, labels, LABELS_SCHEMA),
    }
    actual = quality_scores(spark, write_data_dir(tmp_path, **tables)).collect()
    assert [row.score for row in actual] == pytest.approx(scores)
