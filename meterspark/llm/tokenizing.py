"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from meterspark.llm.batches import (
    to_list_array,
    split_batches,
    map_arrow_batches,
    offsets,
    split_words,
    expand_run_lengths,
)
from meterspark.llm.expressions import sanitized_text

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
TOKEN_ID_DTYPE = np.dtype("<u4")
REMEMBERED_WORDS = 500_000
MAX_CACHED_IDS = 10 * REMEMBERED_WORDS
WORDS_PER_CALL = 100
TRAILING_PUNCTUATION_PATTERN = r"([a-z])([.,])"


def tokenize(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Encode each full text, append ``eos_id``, and split into pieces of up to ``max_length`` ids.

    The result has ``PIECE_SCHEMA``: ``start`` is the piece's token offset in the document, and
    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text yields one piece
    containing only the EOS id. The tokenizer file is read on the driver.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cls = (
        _CachingWordEncoder if _supports_per_word_encoding(definition) else _TextEncoder
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each worker process retains its broadcast value, so the word cache is reused across tasks.
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = encoder_cls(worker_state["definition"])
        for chunk in split_batches(batches):
            ids, bounds = worker_state["encoder"](chunk["text"])
            ids, doc_lengths = np.insert(ids, bounds[1:], eos_id), np.diff(bounds) + 1
            doc_idx, piece_idx = expand_run_lengths(-(-doc_lengths // max_length))
            lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_length,
                    "length": lengths,
                    "ids": [
                        piece.tobytes()
                        for piece in np.split(ids, lengths.cumsum()[:-1])
                    ],
                }
            )

    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    return map_arrow_batches(texts, tokenize_batches, PIECE_SCHEMA)


def _supports_per_word_encoding(definition: str) -> bool:
    """Return whether words encode independently: word ends are marked and whitespace is dropped."""
    config = json.loads(definition)
    if not config["model"].get("end_of_word_suffix"):
        return False
    added_token_probes = [f"a{token['content']}b" for token in config["added_tokens"]]
    probe = pa.array(
        [
            " It's 12.5  o'clock, a.m.\n(Élan)\t\v\fΟΔΟΣ 's ́a.'s !\r\n",
            *added_token_probes,
        ]
    )
    return np.array_equal(
        _CachingWordEncoder(definition)(probe)[0], _TextEncoder(definition)(probe)[0]
    )


class _TextEncoder:
    """Encodes a batch of texts into a flat array of token ids and per-text offsets."""

    def __init__(self, definition: str):
        # Disable tokenizer threads, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._encode([text])[1] for text in texts.to_pylist()]
        return np.concatenate(ids), offsets([len(text_ids) for text_ids in ids])

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and the concatenated token ids."""
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        return np.fromiter(map(len, id_lists), np.int64), np.fromiter(
            chain(*id_lists), TOKEN_ID_DTYPE
        )


class _CachingWordEncoder(_TextEncoder):
    """Produces the same ids as ``_TextEncoder`` several times faster by caching encoded words."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.known = (
            pa.array([], pa.string()),
            np.zeros(0, np.int64),
            np.zeros(0, TOKEN_ID_DTYPE),
        )
        vocabulary = self.tokenizer.get_vocab()
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [idx for token, idx in vocabulary.items() if token.endswith(suffix)]
        ] = True

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        spaced_texts = pc.replace_substring_regex(
            texts.cast(pa.string()), TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
        )
        words, bounds = split_words(spaced_texts)
        dict_array = pc.dictionary_encode(words)
        id_lists = self._id_lists(dict_array.dictionary).take(dict_array.indices)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[bounds].astype(
            np.int64
        )

    def _id_lists(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word; ``words`` must be distinct."""
        cached_words, *cached_encodings = self.known
        # The extra last slot absorbs writes for cached words that are not in ``words``.
        slots = np.full(len(words) + 1, -1)
        slots[pc.index_in(cached_words, words).fill_null(-1)] = np.arange(
            len(cached_words)
        )
        slots = slots[:-1]
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)

        word_arrays = [cached_words]
        encodings = [cached_encodings]
        for mask, encode in ((is_alpha, self._encode_plain), (~is_alpha, self._encode)):
            cache_misses = np.flatnonzero(mask & (slots < 0))
            slots[cache_misses] = sum(map(len, word_arrays)) + np.arange(
                len(cache_misses)
            )
            word_arrays.append(words.take(cache_misses))
            new_words = word_arrays[-1].to_numpy(zero_copy_only=False)
            encodings += [
                encode(list(batch)) for batch in batched(new_words, WORDS_PER_CALL)
            ]
        lengths, ids = map(np.concatenate, zip(*encodings))
        # Frequent words tend to appear early, so stop adding to a full cache instead of evicting.
        if len(cached_words) < REMEMBERED_WORDS and len(ids) < MAX_CACHED_IDS:
            self.known = pa.concat_arrays(word_arrays), lengths, ids
        return to_list_array(ids, offsets(lengths)).take(slots)

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as a single text, then split the ids at end-of-word tokens."""
        _, ids = self._encode([" ".join(words)])
        ends = np.flatnonzero(self.ends_word[ids])
        return (
            (np.diff(ends, prepend=-1), ids)
            if len(ends) == len(words)
            else self._encode(words)
        )
