"""Test PPM code lengths against a byte-by-byte reference, and language ID accuracy on held-out documents."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from panelrisk.llm import jobs
from panelrisk.llm.batches import unpack_ragged
from panelrisk.llm.language_id import LanguageIdentifier
from panelrisk.llm.ppm import ContextTree, byte_grams
from panelrisk.sources.tables import create_small_dataframe
from tests.llm.support import collect_by_id, documents, prose

TEXTS = st.lists(st.text("abcé ", max_size=20), min_size=1, max_size=4)


def contexts_and_bytes(texts: list[str], order: int) -> list[tuple[bytes, int]]:
    padded = [b"\xff" * order + text.encode() for text in texts]
    return [
        (text[end - order : end], text[end])
        for text in padded
        for end in range(order, len(text))
    ]


def reference_code_length(
    context_counts: dict[bytes, Counter], context: bytes, byte: int
) -> float:
    probability, excluded = 1.0, set()
    for start in range(len(context) + 1):
        if counts := {
            value: count
            for value, count in context_counts[context[start:]].items()
            if value not in excluded
        }:
            probability *= counts.get(byte, len(counts)) / (
                sum(counts.values()) + len(counts)
            )
            if byte in counts:
                return -math.log2(probability)
            excluded |= set(counts)
    return -math.log2(probability / (256 - len(excluded)))


@given(TEXTS.filter(any), TEXTS, st.integers(0, 6))
def test_code_lengths_match_reference_and_probabilities_sum_to_one(
    train_texts, texts, order
):
    context_counts = defaultdict(Counter)
    for context, byte in contexts_and_bytes(train_texts, order):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    train_ngrams = byte_grams(unpack_ragged(pa.array(train_texts)), order)
    tree = ContextTree(*np.unique(train_ngrams, return_counts=True), order)
    expected = [
        reference_code_length(context_counts, *event)
        for event in contexts_and_bytes(texts, order)
    ]
    np.testing.assert_allclose(
        tree.code_lengths(byte_grams(unpack_ragged(pa.array(texts)), order)), expected
    )
    assert np.exp2(
        -tree.code_lengths(train_ngrams[-1] & ~255 | np.arange(256))
    ).sum() == pytest.approx(1)


@pytest.mark.job(jobs.predicted_languages, "medium")
def test_accuracy_on_held_out_documents(run):
    rows = run.rows.merge(run.source("documents"), validate="1:1")
    assert list(rows["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows["doc_id"]
    ]
    assert rows.query("held_out").eval("lang == lang_pred").mean() > 0.98
    assert (
        len(rows) == len(run.source("documents")) and rows["score"].between(0, 1).all()
    )


def test_handles_edge_cases_ties_and_unidentified_texts(spark):
    rng = random.Random(0)
    text_a = " ".join(prose(rng, 500))
    text_b = " ".join(prose(rng, 500, "zig zag quo xy"))
    train_rows = [
        (text_a, "one"),
        (text_b, "twin b"),
        (text_b, "twin a"),
        (None, "one"),
        ("", "none"),
        (text_a, None),
    ]
    identifier = LanguageIdentifier.fit(
        create_small_dataframe(spark, train_rows, "text STRING, lang STRING")
    )
    texts = [
        None,
        "",
        "12 + 34",
        text_a * 2_000,
        text_a[:80],
        text_a[:80],
        text_b[:80],
        "Ελληνικά",
    ]
    docs_df = documents(spark, texts).withColumn("score", lit("clash"))
    actual = collect_by_id(identifier.predict(docs_df).drop("text"))
    expected = [*[("und", 0)] * 3, *[("one", 1)] * 3, ("twin a", 0.5)]
    assert [
        (actual[doc_id]["lang_pred"], actual[doc_id]["score"]) for doc_id in range(7)
    ] == expected
    assert sorted(identifier.keep_identified(docs_df).drop("text").collect()) == [
        (doc_id, "clash") for doc_id in (3, 4, 5)
    ]
    assert identifier.predict(docs_df.limit(0)).collect() == []


def test_empty_training_set_predicts_undetermined_and_keeps_texts(spark):
    identifier = LanguageIdentifier.fit(
        create_small_dataframe(spark, [], "text STRING, lang STRING")
    )
    docs_df = documents(spark, ["word", None])
    assert [row.lang_pred for row in identifier.predict(docs_df).collect()] == [
        "und",
        "und",
    ]
    assert identifier.keep_identified(docs_df).collect() == [(0, "word")]
