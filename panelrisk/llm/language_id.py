"""Compression-based language identification: pick the language whose context tree encodes a text in the fewest bits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelrisk.llm.batches import (
    RaggedArray,
    make_sliced_udf,
    iter_slices,
    to_struct_array,
    sum_counts_by_key,
    unpack_ragged,
)
from panelrisk.llm.frames import most_frequent
from panelrisk.llm.ppm import MAX_ORDER, ContextTree, byte_grams
from panelrisk.session import materialise

UNDETERMINED = "und"
_RESULT_FIELDS = {"lang_pred": "string", "score": "double", "bits_per_byte": "double"}


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one PPM context tree per language. Texts are never truncated in training or prediction."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        label_col: str = "lang",
        order: int = 3,
        max_grams: int = 1_000_000,
    ) -> LanguageIdentifier:
        """Fit on the byte n-gram counts of all rows with a non-null text and label, including duplicates.

        Keeps at most ``max_grams`` highest-order n-grams: each language's most frequent, with an equal quota for each.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must lie between 0 and {MAX_ORDER}.")

        def count_ngrams(texts: pa.Array) -> pa.Table:
            return pa.table(
                pc.value_counts(byte_grams(unpack_ragged(texts), order)).flatten(),
                ["gram", "count"],
            )

        def count_ngrams_by_language(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for language in batch["lang"].unique():
                    texts = batch["text"].filter(pc.equal(batch["lang"], language))
                    for counts in sum_counts_by_key(
                        [count_ngrams(chunk) for chunk in iter_slices(texts)], "gram"
                    ):
                        yield counts.append_column(
                            "lang", pa.repeat(language, len(counts))
                        )

        counts = (
            docs.select(
                col(text_col).alias("text"), col(label_col).cast("string").alias("lang")
            )
            .dropna()
            .mapInArrow(count_ngrams_by_language, "gram long, count long, lang string")
            .groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
        )
        top_ngrams = (
            most_frequent(materialise(counts), max_grams, per="lang")
            .toArrow()
            .to_pandas()
        )
        trees = {
            language: ContextTree(
                group["gram"].to_numpy(), group["count"].to_numpy(), order
            )
            for language, group in top_ngrams.groupby("lang")
        }
        return cls(trees, order)

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``lang_pred``, along with the ``score`` and ``bits_per_byte`` for that language.

        The score is the posterior probability under a uniform prior; ties are broken alphabetically. Texts that are
        null or contain no letters get ``und``, a score of 0 and null bits, as do all texts if the model is empty.
        Rows are scored independently, so duplicates are preserved and empty input produces empty output.
        """
        predictions = docs.withColumn("lang_pred", self._judgement(text_col))
        return predictions.withColumns(
            {name: col("lang_pred")[name] for name in _RESULT_FIELDS}
        )

    def keep_identified(
        self,
        docs: DataFrame,
        text_col: str = "text",
        min_score: float = 0.65,
        max_bits_per_byte: float = 8.0,
    ) -> DataFrame:
        """Filter out texts that have no letters, score below ``min_score`` or compress poorly in every language.

        If the model is empty, only texts without letters are dropped.
        """
        if not self.trees:
            return docs.where(col(text_col).rlike(r"\p{L}"))
        prediction = self._judgement(text_col)
        return docs.where(
            (prediction["score"] >= min_score)
            & (prediction["bits_per_byte"] <= max_bits_per_byte)
        )

    def _judgement(self, text_col: str) -> Column:
        return_type = ", ".join(
            f"{name} {dtype}" for name, dtype in _RESULT_FIELDS.items()
        )
        return make_sliced_udf(self._judge, return_type)(text_col)

    def code_lengths(self, texts: RaggedArray) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        ngrams = pa.array(byte_grams(texts, self.order)).dictionary_encode()
        unique_ngrams = ngrams.dictionary.to_numpy()
        indices = ngrams.indices.to_numpy().astype(np.intp)
        bits = np.zeros((len(texts.offsets) - 1, max(len(self.trees), 1)))
        for column, tree in enumerate(self.trees.values()):
            bits[:, column] = RaggedArray(
                tree.code_lengths(unique_ngrams).take(indices), texts.offsets
            ).sums()
        return bits

    def _judge(self, texts: pa.Array) -> pa.Array:
        text_bytes = unpack_ragged(texts)
        bits = self.code_lengths(text_bytes)
        min_bits = bits.min(axis=1)
        is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.trees)
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.trees]).take(
                (bits.argmin(axis=1) + 1) * is_classifiable
            ),
            score=is_classifiable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            bits_per_byte=pa.array(
                min_bits / np.maximum(text_bytes.lengths, 1), mask=~is_classifiable
            ),
        )
