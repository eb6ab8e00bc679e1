"""Test HMM forward-backward against brute-force path enumeration, and scores against a unigram reference."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from panelrisk.llm import jobs
from panelrisk.llm.batches import RaggedArray, lengths_to_offsets
from panelrisk.llm.hmm import HiddenMarkovModel
from panelrisk.llm.lm_scoring import BaumWelchConfig, LanguageModel
from panelrisk.sources.tables import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, split_words


def build_reference_scorer(train_texts: list[str | None]):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    total = counts.total()

    def score_text(text: str | None) -> list:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        return [
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            pytest.approx(base_score, rel=1e-9),
        ]

    return score_text


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[2], [0, 3, 3, 1, 2], [1, 0], [3, 2, 0, 0, 1]]
    likelihoods = []
    expected = HiddenMarkovModel(*map(np.zeros_like, model))
    for symbols in sequences:
        joint_probs = {
            path: model.start[path[0]]
            * model.transition[path[:-1], path[1:]].prod()
            * emission_probs.prod()
            for path in product(range(3), repeat=len(symbols))
            for emission_probs in [model.emission[symbols, path]]
        }
        likelihoods.append(sum(joint_probs.values()))
        for path, probability in joint_probs.items():
            for counts, indices in zip(
                expected, ([path[0]], pairwise(path), zip(symbols, path))
            ):
                for index in indices:
                    counts[index] += probability / likelihoods[-1]
    ragged = RaggedArray(
        np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )
    np.testing.assert_allclose(model.log10_likelihoods(ragged), np.log10(likelihoods))
    np.testing.assert_allclose(
        model.expected_counts(ragged).stacked(), expected.stacked()
    )


@pytest.mark.job(jobs.document_likelihoods, "medium")
def test_hmm_outperforms_unigram_baseline_on_held_out_documents(run):
    rows = run.rows.merge(run.source("documents"), validate="1:1")
    assert list(rows["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in rows["doc_id"]
    ]
    expected = list(
        map(build_reference_scorer(rows["text"][~rows["held_out"]]), rows["text"])
    )
    assert (
        rows[["n_tokens", "n_known", "train_tokens", "base_score"]].values.tolist()
        == expected
    )
    assert rows.query("held_out").eval("score > base_score").mean() > 0.95


def test_single_state_hmm_matches_unigram_for_frequent_and_rare_words(spark):
    rng = random.Random(0)
    train_texts = [*EDGE_CASE_TEXTS * 2, " ".join(prose(rng, 3_000))]
    model = LanguageModel.fit(
        documents(spark, train_texts),
        training=BaumWelchConfig(1, 1, window=100),
        frequent_words=20,
    )
    texts = [*EDGE_CASE_TEXTS, "never seen", " ".join(prose(rng, 50_000))]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[0])]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id BIGINT, text STRING"
    ).withColumn("score", lit("clash"))
    actual = model.score(docs_df).collect()
    reference_scorer = build_reference_scorer(train_texts)
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        assert list(row[1:5]) == reference_scorer(texts[row.doc_id or 0])
        assert row.score == pytest.approx(row.base_score)
    assert model.score(docs_df.limit(0)).collect() == []


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    [row] = (
        LanguageModel.fit(documents(spark, []), training=BaumWelchConfig(2, 1))
        .score(documents(spark, ["a b"]))
        .collect()
    )
    assert row[:5] == (0, 3, 0, 0, 0) and -math.inf < row.score < 0
