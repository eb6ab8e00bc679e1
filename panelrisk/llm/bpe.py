"""Byte-level BPE tokenization with a precompiled lexicon.

Spark computes word counts for the corpus. Frequent words are encoded once and compiled, with their token ids, into a
minimal acyclic transducer that every executor memory-maps. Words missing from the lexicon fall back to exact BPE
merging, so the lexicon affects only performance, never the token ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length

from panelrisk.llm.batches import (
    RaggedArray,
    make_sliced_udf,
    iter_slices,
    to_struct_array,
    unpack_ragged,
)
from panelrisk.llm.frames import most_frequent
from panelrisk.llm.merges import SHORT_WORD_BYTES, Vocabulary
from panelrisk.llm.transducer import Transducer, compile_transducer
from panelrisk.session import materialise, get_shared_folder
from panelrisk.sources import files

# Each text's token ids are packed into one binary value with this dtype, the format that training data loaders read.
TOKEN_ID = np.dtype("<u4")
# Each word is split, looked up and merged once per slice, which uses about 40 times the slice size in memory.
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class LexiconTokenizer:
    """BPE tokenizer whose output matches the tokenizers library, without added tokens, truncation or padding.

    A special token that appears literally in a text is encoded as its own id. Texts and words have no length limit,
    and null is treated as empty. Rows are processed independently, so duplicates are preserved and empty input gives
    empty output. Other columns are kept unless an output column has the same name.
    """

    vocabulary: Vocabulary
    lexicon_file: str

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer_path: str,
        text_col: str = "text",
        max_words: int = 200_000,
    ) -> LexiconTokenizer:
        """Compile a lexicon of up to ``max_words`` words that occur more than once, and distribute it to executors."""
        spark = docs.sparkSession
        vocabulary = Vocabulary.load(tokenizer_path)

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for word_indices, words in map(
                    vocabulary.split, iter_slices(batch[0], _SLICE_BYTES)
                ):
                    yield pa.record_batch(
                        {"word": words, "count": np.bincount(word_indices.values)}
                    )

        counts_df = (
            docs.select(text_col)
            .mapInArrow(count_words, "word string, count long")
            .filter(octet_length("word") <= SHORT_WORD_BYTES)
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
            .filter(col("count") > 1)
        )
        words = (
            most_frequent(materialise(counts_df), max_words)
            .toArrow()["word"]
            .combine_chunks()
        )
        ids, offsets = (array.tolist() for array in vocabulary.merge(words))
        outputs = (tuple(ids[start:stop]) for start, stop in pairwise(offsets))
        filename = f"lexicon-{uuid.uuid4().hex}.fst"
        path = f"{get_shared_folder(spark)}/{filename}"
        files.write_bytes(
            spark,
            path,
            compile_transducer(zip(words.cast(pa.binary()).to_pylist(), outputs)),
        )
        spark.sparkContext.addFile(files.as_uri(spark, path))
        return cls(vocabulary, filename)

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``token_ids``, packed as little-endian unsigned 32-bit integers, and the token count ``n_tokens``."""
        token_ids = make_sliced_udf(
            lambda texts: self._encode(texts).packed(), "binary", _SLICE_BYTES
        )(text_col)
        return _with_token_count(docs.withColumn("token_ids", token_ids))

    def decode(self, df: DataFrame, token_ids_col: str = "token_ids") -> DataFrame:
        """Decode packed token ids, including special tokens, into a ``decoded`` column."""
        decode_udf = make_sliced_udf(
            lambda packed: self.vocabulary.decode(unpack_ragged(packed, TOKEN_ID)),
            "string",
        )
        return df.withColumn("decoded", decode_udf(token_ids_col))

    def round_trip(
        self, docs: DataFrame, text_col: str = "text", decoded: str = "decoded"
    ) -> DataFrame:
        """Add the output columns of :meth:`encode` and :meth:`decode` in a single UDF pass."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            return to_struct_array(
                token_ids=ids.packed(), decoded=self.vocabulary.decode(ids)
            )

        round_trip_udf = make_sliced_udf(
            encode_and_decode, "token_ids binary, decoded string", _SLICE_BYTES
        )
        result_df = docs.withColumn("token_ids", round_trip_udf(text_col))
        output_columns = {
            "token_ids": col("token_ids")["token_ids"],
            decoded: col("token_ids")["decoded"],
        }
        return _with_token_count(result_df.withColumns(output_columns))

    def _encode(self, texts: pa.Array) -> RaggedArray:
        word_indices, words = self.vocabulary.split(texts)
        cached = Transducer.mapped(SparkFiles.get(self.lexicon_file)).look_up(
            unpack_ragged(words)
        )
        miss_indices = np.flatnonzero(cached.lengths == 0)
        merged = self.vocabulary.merge(words.take(miss_indices))
        word_to_row = np.arange(len(words))
        word_to_row[miss_indices] = len(words) + np.arange(len(miss_indices))
        word_tokens = pa.concat_arrays(
            [
                RaggedArray(ids.astype(TOKEN_ID), row_offsets).packed()
                for ids, row_offsets in (cached, merged)
            ]
        )
        ids, offsets = unpack_ragged(
            word_tokens.take(word_to_row[word_indices.values]), TOKEN_ID
        )
        return RaggedArray(ids, offsets[word_indices.offsets])


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", expr(f"length(token_ids) div {TOKEN_ID.itemsize}"))
