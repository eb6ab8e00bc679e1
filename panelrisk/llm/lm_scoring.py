"""Score texts with a hidden Markov language model trained on the full corpus using Baum-Welch.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token. States emit frequent
tokens directly. All other words map to a single *rare* symbol and are then drawn from an add-one smoothed distribution
over rare words. This bounds the size of the model held by each task, while the counts of all words in the corpus remain
available through a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    rint,
    size,
)

from panelrisk.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    make_sliced_udf,
    iter_slices,
    split_words,
    to_struct_array,
    sum_counts_by_key,
    unpack_ragged,
)
from panelrisk.llm.frames import most_frequent
from panelrisk.llm.hmm import HiddenMarkovModel
from panelrisk.session import materialise

_SYMBOL_DTYPE = np.dtype("<u2")
_END, _RARE, _FIRST_WORD = range(3)
MAX_FREQUENT_WORDS = np.iinfo(_SYMBOL_DTYPE).max + 1 - _FIRST_WORD
# The forward pass takes one step per token of the longest text in a batch, so large batches are more efficient.
_SCORING_BYTES = 8 << 20
_TRAINING_BYTES = 1 << 20
# Logarithms are summed in fixed point with this unit, so the result is independent of aggregation order.
_LOG_UNIT = 2.0**-34


def _encode_symbols(
    words: RaggedArray, unique_words: pa.Array, vocab: pa.Array
) -> RaggedArray:
    word_to_symbol = (
        pc.index_in(unique_words, vocab).fill_null(_RARE - _FIRST_WORD).to_numpy()
        + _FIRST_WORD
    )
    symbols = np.insert(
        word_to_symbol.astype(_SYMBOL_DTYPE)[words.values], words.offsets[1:], _END
    )
    return RaggedArray(symbols, words.offsets + np.arange(len(words.offsets)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokenized = map(split_words, iter_slices(batch[0], _SCORING_BYTES))
        counts = [
            pa.table({"word": distinct, "count": np.bincount(words.values)})
            for words, distinct in tokenized
        ]
        yield from sum_counts_by_key(counts, "word")


@dataclass(frozen=True)
class BaumWelchConfig:
    """Baum-Welch training settings. Each iteration is a full pass over the tokens.

    Args:
        window: Maximum training sequence length in tokens, which bounds the memory of the backward pass. Longer
            texts are split into windows, all of which are used. Scoring never splits a text.
    """

    states: int = 8
    iterations: int = 5
    window: int = 1024
    seed: int = 0

    def train(
        self, encoded: DataFrame, counts: np.ndarray, prior: np.ndarray
    ) -> HiddenMarkovModel:
        """Fit an HMM to packed symbols, given their observed ``counts`` and the smoothing pseudocounts ``prior``."""
        # Initialise with noisy unigram emissions and strong self-transitions, so that states quickly specialise by
        # language and register.
        noise = np.random.default_rng(self.seed).lognormal(
            sigma=0.5, size=(len(counts), self.states)
        )
        transitions = 1 + 50 * self.states * np.eye(self.states)
        model = _normalise_counts(
            HiddenMarkovModel(
                np.ones(self.states), transitions, (counts + prior)[:, None] * noise
            )
        )
        for _ in range(self.iterations):
            start, transitions, emissions = self._expected_counts(encoded, model)
            occupancy = (emissions.sum(axis=0) + 1) / (emissions.sum() + self.states)
            model = _normalise_counts(
                HiddenMarkovModel(
                    start + occupancy,
                    transitions + occupancy,
                    emissions + np.outer(prior, occupancy),
                )
            )
        return model

    def _expected_counts(
        self, encoded: DataFrame, model: HiddenMarkovModel
    ) -> HiddenMarkovModel:
        """Run the E-step: accumulate expected counts per partition, then sum them by row of the stacked model."""
        shape = model.stacked().shape
        state_cols = [f"state_{state}" for state in range(self.states)]
        float32_model = HiddenMarkovModel(
            *(param.astype(np.float32) for param in model)
        )

        def accumulate_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in filter(len, batches):
                for windows in self._windows(unpack_ragged(batch[0], _SYMBOL_DTYPE)):
                    total += float32_model.expected_counts(windows).stacked()
            nonzero_rows = np.flatnonzero(total.any(axis=1))
            yield pa.record_batch(
                [nonzero_rows, *total[nonzero_rows].T.astype(np.float32)],
                ["row", *state_cols],
            )

        partial_counts = encoded.mapInArrow(
            accumulate_counts,
            ", ".join(["row long", *(f"{name} float" for name in state_cols)]),
        )
        sums = partial_counts.groupBy("row").sum(*state_cols).toArrow()
        total = np.zeros(shape)
        total[sums["row"].to_numpy()] = np.column_stack(
            [column.to_numpy() for column in sums.columns[1:]]
        )
        return HiddenMarkovModel.from_stacked(total)

    def _windows(self, texts: RaggedArray) -> Iterator[RaggedArray]:
        """Split texts into training windows and yield them in size-bounded batches."""
        n_windows = -(-texts.lengths // self.window)
        window_indices = np.arange(n_windows.sum()) - np.repeat(
            lengths_to_offsets(n_windows)[:-1], n_windows
        )
        offsets = np.append(
            np.repeat(texts.offsets[:-1], n_windows) + window_indices * self.window,
            texts.offsets[-1],
        )
        for chunk in iter_slices(
            RaggedArray(texts.values, offsets).packed(), _TRAINING_BYTES
        ):
            yield unpack_ragged(chunk, _SYMBOL_DTYPE)


def _normalise_counts(counts: HiddenMarkovModel) -> HiddenMarkovModel:
    start, transitions, emissions = counts
    return HiddenMarkovModel(
        start / start.sum(),
        transitions / transitions.sum(axis=1)[:, None],
        emissions / emissions.sum(axis=0),
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds all word counts; ``kinds`` is the number of distinct training tokens."""

    states: HiddenMarkovModel
    frequent: pa.Array
    symbol_counts: np.ndarray
    counts: DataFrame
    kinds: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        training: BaumWelchConfig = BaumWelchConfig(),
        frequent_words: int = MAX_FREQUENT_WORDS,
    ) -> LanguageModel:
        """Train on all tokens of all rows, including duplicates. Null text is treated as empty (end token only)."""
        if frequent_words > MAX_FREQUENT_WORDS:
            raise ValueError(
                f"States can emit at most {MAX_FREQUENT_WORDS} words directly."
            )
        texts = docs.select(col(text_col).alias("text"))
        partial_counts = texts.mapInArrow(_count_words, "word string, count long")
        counts = materialise(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        top_words = most_frequent(counts, frequent_words).toArrow().sort_by("word")
        vocab = top_words["word"].combine_chunks()
        vocab_counts = top_words["count"].to_numpy()

        encode = make_sliced_udf(
            lambda chunk: _encode_symbols(*split_words(chunk), vocab).packed(),
            "binary",
            _SCORING_BYTES,
        )
        encoded = materialise(texts.select(encode("text").alias("symbols")))
        n_docs = encoded.count()
        n_unique_words, n_words = counts.agg(
            count("*"), coalesce(F.sum("count"), lit(0))
        ).first()
        symbol_counts = np.concatenate(
            [[n_docs, n_words - vocab_counts.sum()], vocab_counts]
        )
        # Add-one smoothing: one pseudocount per distinct token mapped to a symbol, plus one shared by all unseen words.
        prior = np.ones(len(symbol_counts))
        prior[_RARE] += n_unique_words - len(vocab)
        hmm = training.train(encoded, symbol_counts, prior)
        return cls(hmm, vocab, symbol_counts, counts, n_unique_words + (n_docs > 0))

    def score(
        self, docs: DataFrame, key_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Score every input row, including those with null or duplicate keys. Other columns are dropped.

        ``n_tokens`` is the text's total token count, ``n_known`` the number seen in training, and ``train_tokens`` the
        training token count N. ``base_score`` is the add-one smoothed unigram log10 probability, i.e. the sum of
        log10((count + 1) / (N + kinds + 1)). ``score`` is the HMM log10 probability. Null text is scored as empty.
        """
        # Materialise so that both downstream branches see the same generated row ids.
        scored = materialise(
            self._score_symbols(docs, key_col, text_col).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        # Known rare words are too infrequent to be hot keys, and Spark splits partitions skewed by unseen words.
        rare_stats = (
            scored.select("row", explode("rare").alias("word"))
            .join(self.counts.hint("shuffle_hash"), "word")
            .groupBy("row")
            .agg(
                count("*").alias("found"),
                F.sum(rint(log10(col("count") + 1) / _LOG_UNIT).cast("long")),
            )
            .toDF("row", "found", "units")
        )
        joined = (
            scored.withColumn("rare", size("rare"))
            .join(rare_stats, "row", "left")
            .fillna(0, ["found", "units"])
        )

        n_train_tokens = int(self.symbol_counts.sum())
        n_unique_rare = self.kinds - len(self.frequent) - bool(self.symbol_counts[_END])
        rare_log_norm = math.log10(self.symbol_counts[_RARE] + n_unique_rare + 1)
        rare_log_counts = col("units") * _LOG_UNIT
        unigram_log_norm = math.log10(n_train_tokens + self.kinds + 1)
        return joined.select(
            col("key").alias(key_col),
            "n_tokens",
            (col("known") + col("found")).alias("n_known"),
            lit(n_train_tokens).cast("long").alias("train_tokens"),
            (
                col("count_logs") + rare_log_counts - col("n_tokens") * unigram_log_norm
            ).alias("base_score"),
            (col("likelihood") + rare_log_counts - col("rare") * rare_log_norm).alias(
                "score"
            ),
        )

    def _score_symbols(self, docs: DataFrame, key_col: str, text_col: str) -> DataFrame:
        """Compute each text's map-side partial scores and list the ``rare`` words whose counts need a lookup."""
        hmm, vocab = self.states, self.frequent
        counts = np.where(
            np.arange(len(self.symbol_counts)) == _RARE, 0, self.symbol_counts
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            words, unique_words = split_words(texts)
            symbols = _encode_symbols(words, unique_words, vocab)
            is_rare = symbols.values[symbols.values != _END] == _RARE
            rare_words = unique_words.take(words.values[is_rare])
            return to_struct_array(
                n_tokens=symbols.lengths,
                known=RaggedArray((counts > 0)[symbols.values], symbols.offsets)
                .sums()
                .astype(np.int64),
                count_logs=RaggedArray(
                    np.log10(counts + 1)[symbols.values], symbols.offsets
                ).sums(),
                likelihood=hmm.log10_likelihoods(symbols),
                rare=pa.ListArray.from_arrays(
                    lengths_to_offsets(is_rare)[words.offsets].astype(np.int32),
                    rare_words,
                ),
            )

        return_type = "n_tokens long, known long, count_logs double, likelihood double, rare array<string>"
        partial_scores = make_sliced_udf(score_batch, return_type, _SCORING_BYTES)(
            text_col
        )
        return docs.select(
            col(key_col).alias("key"), partial_scores.alias("found")
        ).select("key", "found.*")
