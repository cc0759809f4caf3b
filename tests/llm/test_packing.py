"""Tests that sequence packing preserves each document's token IDs and minimizes unused capacity."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterspark.llm import tokenizing
from meterspark.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_layouts,
)
from meterspark.llm.queries import TOKENIZER_NAME, packed_pieces
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, stored_rows
from tests.support import frame


def get_tokenizer_path(name=TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def check_and_get_sequence_sizes(rows, capacity):
    """Assert that sequences fit the capacity without gaps or overlaps, and return their sizes."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *expected_offsets, size = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert [piece.offset for piece in pieces] == expected_offsets
        assert size <= capacity
    return [sum(piece.length for piece in pieces) for pieces in sequences.values()]


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 4), max_size=5),
    st.integers(0, 60),
)
@settings(deadline=None)
def test_subset_sum_solution_is_optimal(length_counts, capacity):
    solution = solve_subset_sum(length_counts, capacity)
    sums = map(
        sum,
        product(*[range(0, n * count + 1, n) for n, count in length_counts.items()]),
    )
    assert sum(n * copies for n, copies in solution.items()) == max(
        s for s in sums if s <= capacity
    )
    assert solution <= Counter(length_counts)


def test_layout_count_stays_small_for_trillions_of_pieces():
    rng = np.random.default_rng(0)
    histogram = {
        length: int(rng.integers(1, 10**12) / length) for length in range(1, 513)
    }
    layouts = list(plan_layouts(histogram, 512))
    packed_counts = Counter()
    for layout, num_sequences in layouts:
        packed_counts.update(
            {length: num_sequences * copies for length, copies in layout.items()}
        )
    assert packed_counts == histogram
    assert len(layouts) < 512 * 9
    assert (
        sum(num_sequences for _, num_sequences in layouts)
        < 1.001 * sum(n * c for n, c in histogram.items()) / 512
    )


def test_sample_packs_into_near_minimal_sequence_count(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in stored_rows(sample_dir, "documents", "doc_id", "text"):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    rows = packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sizes = check_and_get_sequence_sizes(rows, 2048)
    assert len(sizes) <= sum(sizes) / 2048 + 2


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_token_ids_round_trip_for_edge_case_texts(spark, name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 100)
    texts = [
        *EDGE_CASE_TEXTS,
        "it's a.'s,b.. \u0301a \u00a0 <|endoftext|>. <|ENDOFTEXT|>",
        prose(0, 20_000),
    ]
    texts += ["a " * 62 + "a", "a " * 63 + "a"]
    pieces = tokenizing.tokenize(
        documents(spark, enumerate(texts)), get_tokenizer_path(name), 64, 7
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(pack_pieces(pieces, 64)).collect():
        token_arrays = np.split(
            np.frombuffer(sequence.ids, "<u4"), [p.offset for p in sequence.pieces[1:]]
        )
        for piece, token_ids in zip(sequence.pieces, token_arrays):
            pieces_by_doc[piece.doc_id][piece.piece] = token_ids.tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for doc_id, text in enumerate(texts):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        assert pieces_by_doc[doc_id] == {
            n: token_ids[start : start + 64]
            for n, start in enumerate(range(0, len(token_ids), 64))
        }


def test_duplicate_rows_get_distinct_positions(spark):
    pieces = frame(
        spark,
        [(3, 0, "a")] * 600 + [(4, 0, "b")] * 300,
        "length int, offset int, rank string",
    )
    assert (
        check_and_get_sequence_sizes(pack_pieces(pieces, 10).collect(), 10)
        == [10] * 300
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(frame(spark, [(length,)], "length int"), 10)


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenizing.tokenize(documents(spark, []), get_tokenizer_path(), 8, 0), 8
        ).count()
        == 0
    )
