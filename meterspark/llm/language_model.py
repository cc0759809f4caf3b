"""Score texts with a hidden Markov language model that is trained on the corpus itself.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. The hidden
states emit symbols: each frequent word has a dedicated symbol, and all other words map to a few
word-shape symbols. Within a symbol, words are weighted by their smoothed corpus frequency, so the
model covers every distinct word as well as out-of-vocabulary words, and its score is comparable to
the unigram baseline.

The model and the counts of the most common words are bounded in size and broadcast to tasks. The
counts of all other words stay in a DataFrame and are joined.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from meterspark.llm.batches import (
    to_list_array,
    split_batches,
    map_arrow_batches,
    offsets,
    split_words,
)
from meterspark.llm.expressions import sanitized_text
from meterspark.llm.hmm import HiddenMarkovModel, PackedSequences, unstack_parameters
from meterspark.operators.joins import lookup
from meterspark.sources.storage import Location, materialize, materialize_result

log = logging.getLogger(__name__)

STATES, ITERATIONS = 8, 4
SMOOTHING = 0.1
# A word shape is three bit flags: ends with a period, contains a non-letter, and is ASCII.
NUM_WORD_SHAPES = 8
# Symbol ids are assigned in order: word shapes, the end token, then frequent words.
END_SYMBOL = NUM_WORD_SHAPES
SYMBOL_DTYPE = np.dtype("<u2")
# Longer words are never broadcast, which also bounds the common-word table's size in bytes.
MAX_COMMON_WORD_BYTES = 64
WORDS_PER_FLUSH = 600_000
SYMBOL_BYTES_PER_BATCH = 2**20
# Pseudocount added to each symbol, distributed across states in proportion to their occupancy.
EMISSION_PRIOR = 1.0
INITIAL_SELF_TRANSITION_PROB = 0.98


@dataclass(frozen=True)
class Vocabulary:
    """Training word counts, with ``common`` words in memory and ``rare`` words in a DataFrame.

    ``masses`` holds the total smoothed count of the words mapped to each symbol. ``tokens`` and
    ``distinct`` include the end token, which occurs once per text; ``texts`` is the text count.
    """

    common: pa.Table
    rare: DataFrame
    masses: np.ndarray
    tokens: int
    distinct: int
    texts: int

    @classmethod
    def count(
        cls, docs: DataFrame, own_symbols: int = 2**15, common_words: int = 2**19
    ) -> "Vocabulary":
        """Count all words in ``docs``. ``common_words`` affects performance only, not scores."""
        if (
            not 0
            <= own_symbols
            <= min(common_words, np.iinfo(SYMBOL_DTYPE).max - END_SYMBOL)
        ):
            raise ValueError(
                "There must be fewer symbols than common words, and than 2**16."
            )
        texts_df = docs.select(sanitized_text())
        partial_counts_df = map_arrow_batches(
            texts_df, _count_words, "word string, count long, shape int"
        )
        counts_df = materialize(
            partial_counts_df.groupBy("word", "shape").agg(
                F.sum("count").alias("count")
            )
        )

        # Select the top words by level (a log-scale frequency bucket) to avoid a global sort.
        is_short = octet_length("word") <= MAX_COMMON_WORD_BYTES
        level = when(is_short, floor(16 * log2("count"))).otherwise(-1).alias("level")
        histogram = (
            counts_df.groupBy(level, "shape")
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
        levels, shapes, distinct_counts, token_counts = (
            np.array(histogram, np.int64).reshape(-1, 4).T
        )

        def find_min_level(max_words: int) -> int:
            return next(
                cutoff
                for cutoff in range(2**10)
                if distinct_counts[levels >= cutoff].sum() <= max_words
            )

        is_common = level >= find_min_level(common_words)
        common = (
            counts_df.filter(is_common).select("*", level).toArrow().sort_by("word")
        )
        is_frequent = common["level"].to_numpy() >= find_min_level(own_symbols)
        word_masses = common["count"].to_numpy()[is_frequent] + SMOOTHING
        shape_masses = np.bincount(
            shapes, token_counts + SMOOTHING * distinct_counts, NUM_WORD_SHAPES
        )
        shape_masses = shape_masses - np.bincount(
            common["shape"].to_numpy()[is_frequent], word_masses, NUM_WORD_SHAPES
        )
        symbols = np.where(
            is_frequent, END_SYMBOL + is_frequent.cumsum(), common["shape"].to_numpy()
        ).astype(SYMBOL_DTYPE)
        num_texts = texts_df.count()
        return cls(
            common=common.select(["word", "count"]).append_column(
                "symbol", pa.array(symbols)
            ),
            rare=counts_df.filter(~is_common).select("word", "count"),
            masses=np.concatenate(
                [np.append(shape_masses.clip(0), num_texts) + SMOOTHING, word_masses]
            ),
            tokens=int(token_counts.sum()) + num_texts,
            distinct=int(distinct_counts.sum()) + (num_texts > 0),
            texts=num_texts,
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Materialize each ``text`` as ``symbols``, ``rare`` words and per-text count totals."""
        common_broadcast = docs.sparkSession.sparkContext.broadcast(self.common)
        num_texts = self.texts
        passthrough_df = docs.drop("text")
        encoded_ddl = (
            "n_known long, log_counts double, symbols binary, rare array<string>"
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches):
                passthrough = {
                    name: chunk[name] for name in chunk.schema.names if name != "text"
                }
                yield pa.record_batch(
                    passthrough
                    | _encode(chunk["text"], common_broadcast.value, num_texts)
                )

        texts_df = docs.select(*passthrough_df.columns, sanitized_text())
        encoded_df = map_arrow_batches(
            texts_df, encode_batches, f"{passthrough_df.schema.toDDL()}, {encoded_ddl}"
        )
        # A batch takes as many steps as its longest text, so batch texts of similar length.
        encoded_df = encoded_df.sortWithinPartitions(length("symbols"))
        return materialize(encoded_df.withColumn("row", monotonically_increasing_id()))


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model that can be saved and used to score other corpora."""

    vocabulary: Vocabulary
    chain: HiddenMarkovModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        states: int = STATES,
        iterations: int = ITERATIONS,
        **sizes: int,
    ) -> "LanguageModel":
        """Train on all rows. Unless saved, the model is only valid within the scratch scope."""
        vocabulary = Vocabulary.count(docs, **sizes)
        with Location.scratch_scope():
            encoded_df = vocabulary.encode(docs.select("doc_id", "text"))
            return cls(
                vocabulary, train(encoded_df, vocabulary.masses, states, iterations)
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row, returning the columns of ``score_documents`` except ``held_out``."""

        def build_scores() -> DataFrame:
            encoded_df = self.vocabulary.encode(docs.select("doc_id", "text"))
            return _compute_scores(encoded_df, self.vocabulary, self.chain)

        return materialize_result(docs.sparkSession, build_scores)

    def save(self, folder: Location) -> None:
        """Save the model atomically to a new folder."""
        vocabulary = self.vocabulary
        common = vocabulary.common.set_column(
            2, "symbol", vocabulary.common["symbol"].cast(pa.int32())
        )
        parameters = {
            "masses": vocabulary.masses.tolist(),
            "totals": [vocabulary.tokens, vocabulary.distinct, vocabulary.texts],
            "chain": [array.tolist() for array in astuple(self.chain)],
        }
        with folder.publishing() as staging:
            (staging / "rare_words").write_table(vocabulary.rare)
            (staging / "common_words").write_table(folder.spark.createDataFrame(common))
            (staging / "parameters.json").write_json(parameters)

    @classmethod
    def load(cls, folder: Location) -> "LanguageModel":
        """Load a saved model. The rare-word table is read lazily from ``folder``."""
        parameters = (folder / "parameters.json").read_json()
        common = (folder / "common_words").read_table().toArrow()
        vocabulary = Vocabulary(
            common.set_column(2, "symbol", common["symbol"].cast(pa.uint16())),
            (folder / "rare_words").read_table(),
            np.array(parameters["masses"]),
            *parameters["totals"],
        )
        return cls(vocabulary, HiddenMarkovModel(*map(np.array, parameters["chain"])))


def score_documents(
    docs: DataFrame,
    held_out: Column,
    states: int = STATES,
    iterations: int = ITERATIONS,
    **sizes: int,
) -> DataFrame:
    """Train on all rows that are not ``held_out``, then score the full text of every row.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens`` and two log10 probabilities:
    ``base_score`` from the unigram baseline and ``score`` from the model. A null or empty text
    consists of just the end token, duplicate rows are counted separately, and scores are finite
    even with no training rows. ``sizes`` is forwarded to ``Vocabulary.count``.
    """
    flagged_df = docs.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "text"
    )

    def build_scores() -> DataFrame:
        vocabulary = Vocabulary.count(flagged_df.filter(~col("held_out")), **sizes)
        encoded_df = vocabulary.encode(flagged_df)
        model = train(
            encoded_df.filter(~col("held_out")), vocabulary.masses, states, iterations
        )
        return _compute_scores(encoded_df, vocabulary, model)

    return materialize_result(docs.sparkSession, build_scores)


def train(
    encoded_df: DataFrame,
    masses: np.ndarray,
    states: int,
    iterations: int,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Run Baum-Welch on the ``symbols`` column, summing expected counts across partitions.

    States are initialized with high self-transition probabilities and random emission weights.
    """
    state_weights = np.random.default_rng(seed).dirichlet(np.ones(states), len(masses))
    transitions = (
        INITIAL_SELF_TRANSITION_PROB * np.eye(states)
        + (1 - INITIAL_SELF_TRANSITION_PROB) / states
    )
    emissions = _normalize(state_weights * masses[:, None], 0)
    model = HiddenMarkovModel(np.full(states, 1 / states), transitions, emissions)
    for iteration in range(iterations):
        log.info("Baum-Welch iteration %d of %d", iteration + 1, iterations)
        start_counts, transitions, emission_counts = unstack_parameters(
            expected_counts(encoded_df, model)
        )
        state_weights = _normalize(
            emission_counts
            + EMISSION_PRIOR * _normalize(emission_counts.sum(axis=0) + 1, 0),
            1,
        )
        model = HiddenMarkovModel(
            _normalize(start_counts + SMOOTHING, 0),
            _normalize(transitions + SMOOTHING, 1),
            _normalize(state_weights * masses[:, None], 0),
        )
    return model


def expected_counts(encoded_df: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    """Sum the expected counts over all rows' ``symbols`` into an array the size of the model."""
    model_broadcast = encoded_df.sparkSession.sparkContext.broadcast(astuple(model))
    states = len(model.moves)
    state_columns = [f"state_{state}" for state in range(states)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hmm = HiddenMarkovModel(*model_broadcast.value)
        total = np.zeros((1, states))
        for chunk in split_batches(batches, "symbols", SYMBOL_BYTES_PER_BATCH):
            total = total + hmm.expected_counts(_pack_sequences(chunk["symbols"]))
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *total[nonzero_rows].T.copy()], ["place", *state_columns]
        )

    schema = ", ".join(["place long", *[f"{name} double" for name in state_columns]])
    partial_counts_df = map_arrow_batches(
        encoded_df.select("symbols"), count_partition, schema
    )
    row_indices, *state_sums = (
        partial_counts_df.groupBy("place").sum(*state_columns).toArrow().columns
    )
    model_broadcast.unpersist()
    counts = np.zeros((1 + states + len(model.emissions), states))
    counts[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in state_sums]
    )
    return counts


def _compute_scores(
    encoded_df: DataFrame, vocabulary: Vocabulary, model: HiddenMarkovModel
) -> DataFrame:
    model_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        (astuple(model), vocabulary.masses)
    )
    n_tokens = (
        (length("symbols") / SYMBOL_DTYPE.itemsize).cast("long").alias("n_tokens")
    )
    passthrough_columns = encoded_df.drop(
        "row", "n_known", "log_counts", "symbols", "rare"
    ).columns
    input_df = encoded_df.select(
        "row", *passthrough_columns, n_tokens, "n_known", "log_counts", "symbols"
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hmm = HiddenMarkovModel(*model_broadcast.value[0])
        log_masses = np.log10(model_broadcast.value[1])
        for chunk in split_batches(batches, "symbols", SYMBOL_BYTES_PER_BATCH):
            sequences = _pack_sequences(chunk["symbols"])
            log_normalizers = np.bincount(
                sequences.sequence, log_masses[sequences.symbols]
            )
            log_factors = pa.array(hmm.log10_likelihoods(sequences) - log_normalizers)
            yield chunk.drop_columns("symbols").append_column(
                "log_factors", log_factors
            )

    scored_df = map_arrow_batches(
        input_df,
        score_batches,
        input_df.drop("symbols").schema.add("log_factors", "double"),
    )
    rare_tokens_df = encoded_df.select("row", explode("rare").alias("word"))
    matched_df = lookup(
        rare_tokens_df, vocabulary.rare, ["word"], "inner", spread_by="row"
    )
    rare_totals_df = matched_df.groupBy("row").agg(
        F.count("*").alias("n_rare"),
        F.sum(log10(col("count") / SMOOTHING + 1)).alias("gain"),
    )
    log_counts = col("log_counts") + zeroifnull("gain")
    log_total = math.log10(vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1))
    return scored_df.join(rare_totals_df, "row", "left").select(
        *passthrough_columns,
        "n_tokens",
        (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
        lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_factors")).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's words, flushing partial counts once they exceed ``WORDS_PER_FLUSH``."""

    def merge_counts(partial_counts: list[pa.StructArray]) -> pa.RecordBatch:
        words, counts = pa.concat_arrays(partial_counts).flatten()
        dict_encoded = pc.dictionary_encode(words)
        totals = np.bincount(dict_encoded.indices.to_numpy(), counts.to_numpy()).astype(
            np.int64
        )
        words = dict_encoded.dictionary
        return pa.record_batch(
            {"word": words, "count": totals, "shape": _encode_word_shapes(words)}
        )

    pending = []
    for chunk in split_batches(batches):
        pending.append(pc.value_counts(split_words(pc.ascii_lower(chunk["text"]))[0]))
        if sum(map(len, pending)) > WORDS_PER_FLUSH:
            yield merge_counts(pending)
            pending = []
    if pending:
        yield merge_counts(pending)


def _encode(texts: pa.Array, common: pa.Table, num_training_texts: int) -> dict:
    """Build the columns of ``Vocabulary.encode``. Rare words count as unknown until joined."""
    words, bounds = split_words(pc.ascii_lower(texts))
    word_indices = (
        pc.index_in(words, common["word"].combine_chunks()).fill_null(-1).to_numpy()
    )
    is_rare = word_indices < 0
    rare_words = words.filter(is_rare)
    rare_bounds = offsets(is_rare)[bounds]
    symbols = np.append(common["symbol"].to_numpy(), SYMBOL_DTYPE.type(0))[word_indices]
    symbols[is_rare] = _encode_word_shapes(rare_words)
    symbols = np.insert(symbols, bounds[1:], END_SYMBOL)
    starts = bounds[:-1] + np.arange(len(texts))
    log_counts = np.log10(np.append(common["count"].to_numpy(), 0) + SMOOTHING)[
        word_indices
    ]
    log_counts = np.insert(
        log_counts, bounds[1:], math.log10(num_training_texts + SMOOTHING)
    )
    return {
        "n_known": np.diff(bounds - rare_bounds) + (num_training_texts > 0),
        "log_counts": np.add.reduceat(log_counts, starts),
        "symbols": [sequence.tobytes() for sequence in np.split(symbols, starts[1:])],
        "rare": to_list_array(rare_words, rare_bounds),
    }


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    flags = (
        pc.ends_with(words, "."),
        pc.invert(pc.utf8_is_alpha(pc.ascii_rtrim(words, ".,"))),
        pc.string_is_ascii(words),
    )
    return sum(
        flag.cast(pa.int32()).to_numpy() << shift for shift, flag in enumerate(flags)
    )


def _pack_sequences(symbols: pa.Array) -> PackedSequences:
    lengths = (
        pc.binary_length(symbols).to_numpy().astype(np.int64) // SYMBOL_DTYPE.itemsize
    )
    return PackedSequences(
        np.frombuffer(b"".join(symbols.to_pylist()), SYMBOL_DTYPE), lengths
    )


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
