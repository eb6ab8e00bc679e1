"""Jobs that run the corpus operators on the ``documents``, ``pages`` and ``embeddings`` tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from panelrisk.llm import warc
from panelrisk.llm.bpe import LexiconTokenizer
from panelrisk.llm.extraction import extract_main_text
from panelrisk.llm.frames import in_fold
from panelrisk.llm.jaccard import JaccardJoin
from panelrisk.llm.language_id import LanguageIdentifier
from panelrisk.llm.lm_scoring import BaumWelchConfig, LanguageModel
from panelrisk.llm.mixing import SourceMixer, cyclic_weights
from panelrisk.llm.neighbours import NeighbourSearch
from panelrisk.llm.sharding import assign_shards, write_shards
from panelrisk.llm.spotsigs import SpotSigs
from panelrisk.session import resolve_output_folder
from panelrisk.sources.files import back_up_existing_path
from panelrisk.sources.tables import read_table, spread

# Source weights cycle through 3, 1, 2. The budget is 1.5x the corpus size, and each text is used at most twice.
STANDARD_MIX = SourceMixer(cyclic_weights(3, 1, 2), budget=1.5, max_epochs=2)
# Processing one text costs about as much as a row with this many numeric values.
_VALUES_PER_TEXT = 2000


def read_texts(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spread(read_table(spark, data_dir, table), _VALUES_PER_TEXT)


def standard_tokenizer() -> str:
    """Return the path to the byte-level BPE vocabulary (50,257 tokens) in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Cluster near-duplicates by word shingle similarity, labelling each with the smallest id in its cluster."""
    return JaccardJoin(threshold, width).classes(read_texts(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's spot signatures, which can be stored for matching against future batches."""
    return read_texts(spark, data_dir).select(
        "doc_id", SpotSigs().signatures("text").alias("signatures")
    )


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str = "") -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of its token ids and decoded text."""
    docs = read_texts(spark, data_dir)
    tokenized = LexiconTokenizer.compile(
        docs, tokenizer or standard_tokenizer()
    ).round_trip(docs)
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return tokenized.select("doc_id", "n_tokens", *digests)


def predicted_languages(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Predict each document's language, holding out a quarter from training to measure accuracy."""
    docs = read_texts(spark, data_dir).withColumn("held_out", in_fold("doc_id", 4, 2))
    identifier = LanguageIdentifier.fit(docs.filter(~col("held_out")), order=order)
    return identifier.predict(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the standard source mix and return the number of words sampled from each document."""
    return STANDARD_MIX.plan(read_texts(spark, data_dir)).documents


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    pages = extract_main_text(
        read_texts(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 64
) -> DataFrame:
    """Write the documents to ``shards/shard=<number>`` and return each document's shard and slot."""
    folder = resolve_output_folder(spark, output_dir, "document_shards")
    back_up_existing_path(spark, f"{folder}/shards")
    written = write_shards(
        assign_shards(read_table(spark, data_dir, "documents"), shards),
        f"{folder}/shards",
    )
    return written.select("doc_id", "shard", "slot")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, then read them back and return the record metadata.

    Whole-file gzip archives go to ``streams``; their seekable versions and indexes go to ``archives``.
    """
    folder = resolve_output_folder(spark, output_dir, "archived_pages")
    for name in ("streams", "archives"):
        back_up_existing_path(spark, f"{folder}/{name}")
    warc.write_archives(read_texts(spark, data_dir, "pages"), f"{folder}/streams")
    warc.normalise_archives(spark, f"{folder}/streams", f"{folder}/archives")
    records = warc.read_records(warc.read_index(spark, f"{folder}/archives"))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, states: int = 8, iterations: int = 5
) -> DataFrame:
    """Score each document with a hidden Markov model and a unigram baseline, holding out a seventh from training."""
    docs = read_texts(spark, data_dir)
    held_out = in_fold("doc_id", 7, 2)
    scores = LanguageModel.fit(
        docs.filter(~held_out), training=BaumWelchConfig(states, iterations)
    ).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Search all vectors for the ``k`` nearest neighbours of each vector whose id is divisible by ``query_step``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return NeighbourSearch(k).search(
        vectors.filter(col("vec_id") % query_step == 0), vectors
    )
