"""Test HMM forward-backward against path enumeration, and the unigram baseline against token counts."""

import math
import re
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from meterspark.llm.hmm import HiddenMarkovModel, PackedSequences, unstack_parameters
from meterspark.llm.language_model import LanguageModel, score_documents
from meterspark.llm.queries import language_model_scores
from meterspark.sources.storage import Location
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, stored_rows
from tests.support import collect_sorted_tuples


def compute_reference_scores(rows, is_held_out):
    def tokenize(text):
        return [
            *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
            "end",
        ]

    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        token_counts = [counts[token] for token in tokenize(text)]
        score = pytest.approx(
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts)
        )
        yield doc_id, is_held_out(doc_id), len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), score


@pytest.mark.parametrize(
    ("longest_whole", "block"), [(5, 5), (1, 1), (2, 2), (1, 3), (4, 4)]
)
def test_likelihoods_and_expected_counts_match_path_enumeration(longest_whole, block):
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        *[rng.dirichlet([1] * 3, n) for n in (None, 3)], rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[2], [0, 3, 1, 1, 2], [3, 3], [1, 0, 2, 3, 0]]
    likelihoods, counts = [], np.zeros((8, 3))
    start_counts, transition_counts, emission_counts = unstack_parameters(counts)
    for symbols in sequences:
        path_probs = {
            path: model.start[path[0]]
            * math.prod(model.moves[transition] for transition in pairwise(path))
            * math.prod(model.emissions[symbols, path])
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            for count_array, indices in (
                (start_counts, path[:1]),
                (transition_counts, pairwise(path)),
                (emission_counts, zip(symbols, path)),
            ):
                for index in indices:
                    count_array[index] += probability / likelihoods[-1]
    lengths = np.array([len(sequence) for sequence in sequences])
    batch = PackedSequences(np.concatenate(sequences), lengths, longest_whole, block)
    assert model.log10_likelihoods(batch) == pytest.approx(np.log10(likelihoods))
    assert model.expected_counts(batch) == pytest.approx(counts)


def test_splitting_long_sequences_reduces_steps_and_preserves_results():
    rng = np.random.default_rng(0)
    lengths = np.array([7, 20_001, 5120, 300])
    transitions = 0.999 * np.eye(4) + 0.00025
    emissions = rng.dirichlet([0.1] * 900, 4).T + 1e-30
    model = HiddenMarkovModel(rng.dirichlet([1] * 4), transitions, emissions)
    symbols = rng.integers(0, 900, lengths.sum())
    split = PackedSequences(symbols, lengths)
    unsplit = PackedSequences(symbols, lengths, lengths.max())
    assert (len(split.steps), len(unsplit.steps)) == (300, 20_001)
    assert model.log10_likelihoods(split) == pytest.approx(
        model.log10_likelihoods(unsplit), rel=1e-12
    )
    assert model.expected_counts(split) == pytest.approx(
        model.expected_counts(unsplit), rel=1e-9
    )


def test_model_outperforms_baseline_on_held_out_documents(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    actual = collect_sorted_tuples(language_model_scores(spark, sample_dir))
    expected = compute_reference_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    assert [row[:6] for row in actual] == list(expected)
    assert (
        np.mean(
            [
                score > baseline
                for _, held_out, *_, baseline, score in actual
                if held_out
            ]
        )
        > 0.9
    )


def test_edge_case_scores_match_for_broadcast_and_joined_vocabulary(
    spark, without_broadcasts
):
    texts = [
        *EDGE_CASE_TEXTS,
        "The THE the É é end",
        "w" * 500,
        prose(0, 30_000),
        *map(prose, range(1, 9)),
    ]
    rows = [*enumerate(texts * 2), (7, texts[7])]
    expected = list(compute_reference_scores(rows, lambda doc_id: doc_id % 4 == 0))
    docs = documents(spark, rows)
    held_out = col("doc_id") % 4 == 0
    join_scores, broadcast_scores = (
        collect_sorted_tuples(
            score_documents(
                docs, held_out, iterations=1, own_symbols=200, common_words=size
            )
        )
        for size in (200, 10**6)
    )
    assert [row[:6] for row in join_scores] == [
        row[:5] + (pytest.approx(row[5]),) for row in broadcast_scores
    ]
    assert [row[:6] for row in join_scores] == expected
    assert [row[6] for row in join_scores] == pytest.approx(
        [row[6] for row in broadcast_scores]
    )
    assert all(-math.inf < row[6] < 0 for row in join_scores)


def test_text_probabilities_sum_to_approximately_one(spark):
    train_rows = [(None, text) for text in ["", "", "", "", "", "", "a", "b"] * 40]
    texts = [
        " ".join(words) for size in range(6) for words in product("abz", repeat=size)
    ]
    scored_df = score_documents(
        documents(spark, [*train_rows, *enumerate(texts)]), col("doc_id") >= 0, 2, 3
    )
    assert (
        0.98 < sum(10**row.score for row in scored_df.filter("held_out").collect()) <= 1
    )


def test_handles_empty_training_set_and_empty_input(spark):
    [row] = score_documents(
        documents(spark, [(1, "a b")]), lit(True), iterations=1
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, pytest.approx(0))
    assert math.isfinite(row.score)
    assert score_documents(documents(spark, []), lit(False), iterations=1).count() == 0


@pytest.mark.parametrize("training_rows", [0, 12])
def test_saved_model_reproduces_held_out_scores(spark, tmp_path, training_rows):
    docs = documents(spark, enumerate([*map(prose, range(14)), *EDGE_CASE_TEXTS]))
    held_out = col("doc_id") >= training_rows
    model_dir = Location(spark, tmp_path / "model")
    params = {"iterations": 1, "own_symbols": 100, "common_words": 400}
    with Location.scratch_scope():
        LanguageModel.fit(docs.filter(~held_out), **params).save(model_dir)
    expected_df = (
        score_documents(docs, held_out, **params).filter("held_out").drop("held_out")
    )
    scored_df = LanguageModel.load(model_dir).score(docs.filter(held_out))
    assert collect_sorted_tuples(scored_df) == [
        pytest.approx(row) for row in collect_sorted_tuples(expected_df)
    ]
