"""Pipeline that converts raw documents into a tokenized training mix.

Every stage takes ``(spark, docs, sf_dir)``. Its output is written to Parquet and read back as the next stage's
input, so no stage is recomputed or affected by the loss of an earlier executor. Every stage processes texts without
truncation, passes all other columns through unchanged, and returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from panelrisk.llm.bpe import LexiconTokenizer
from panelrisk.llm.jaccard import JaccardJoin
from panelrisk.llm.jobs import STANDARD_MIX, read_texts, standard_tokenizer
from panelrisk.llm.language_id import LanguageIdentifier
from panelrisk.session import resolve_output_folder
from panelrisk.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop those that clearly match no known language.

    Texts that are null, contain no letters or tie between languages are also dropped. Unlabelled documents can be kept.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Duplicate rows are reduced to one. Rows with no id or no words are not clustered and are always kept.
    """
    return JaccardJoin().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source has its target share of the word count.

    Upsampled documents keep their ids. A null source is treated as its own source, and texts without words are dropped.
    """
    return STANDARD_MIX.plan(docs).whole_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids; ``lossless`` indicates whether they decode to the original text.

    All rows are kept, and a null text yields zero tokens. Existing ``token_ids``, ``n_tokens`` and ``lossless``
    columns are overwritten.
    """
    tokenized_df = LexiconTokenizer.compile(docs, standard_tokenizer()).round_trip(
        docs, decoded="lossless"
    )
    return tokenized_df.withColumn(
        "lossless", col("lossless") == coalesce("text", lit(""))
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to ``output_dir/<stage name>``."""
    folder = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
