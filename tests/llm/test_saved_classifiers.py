"""Test that classifiers make the same predictions after a save/load round trip."""

import pytest

from meterspark.llm.pii import SpanClassifier, redact
from meterspark.llm.quality_classifier import QuadraticDiscriminant, extract_features
from meterspark.sources.storage import Location
from tests.llm.support import documents, prose
from tests.support import frame, collect_sorted_tuples


def test_loaded_span_classifier_redacts_new_batch(spark, tmp_path):
    # The name and email addresses are synthetic.
    fitted = SpanClassifier.fit(documents(spark, [(1, "write to ann@example.com")]))
    model_file = Location(spark, tmp_path / "spans.json")
    fitted.save(model_file)
    loaded = SpanClassifier.load(model_file)
    assert loaded == fitted
    new_batch_df = documents(spark, [(2, "ask Dr. Jane Miller at jm@example.org")])
    assert redact(new_batch_df, loaded).first().text == "ask [NAME] at [EMAIL]"
    with pytest.raises(FileExistsError):
        fitted.save(model_file)


def test_loaded_discriminant_gives_same_scores(spark, tmp_path):
    features_df = extract_features(
        documents(spark, [(n, prose(n, 20 + n + 9 * (n % 2))) for n in range(30)])
    )
    labels_df = frame(
        spark, [(n, n % 2) for n in range(30)], "doc_id long, quality int"
    )
    fitted = QuadraticDiscriminant.fit(features_df, labels_df)
    model_file = Location(spark, tmp_path / "q.json")
    fitted.save(model_file)
    before, after = (
        collect_sorted_tuples(
            features_df.select("doc_id", model.score().alias("score"))
        )
        for model in (fitted, QuadraticDiscriminant.load(model_file))
    )
    assert before == after


@pytest.mark.parametrize(
    ("model", "content"),
    [
        (SpanClassifier, {"reliabilities": {"retired": 0.9}, "weights": {}}),
        (QuadraticDiscriminant, {"features": ["retired"], "classes": [], "odds": 0}),
    ],
)
def test_load_rejects_model_with_mismatched_features(spark, tmp_path, model, content):
    model_file = Location(spark, tmp_path / "old.json")
    model_file.write_json(content)
    with pytest.raises(ValueError, match="fit it again"):
        model.load(model_file)
