"""Test the shingle-based Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panelrisk.llm import jobs
from panelrisk.llm.components import connected_components
from panelrisk.llm.jaccard import JaccardJoin
from panelrisk.llm.rtree import CountTree, count_vectors
from panelrisk.llm.shingles import prefix_filter_shingles, shingle_sets
from panelrisk.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    split_words,
)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_similar_pairs(
    texts: dict, threshold_pct: int = 80, width: int = 5
) -> set[tuple]:
    shingles_by_id = {
        doc_id: shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    pairs = set()
    for (left_id, left), (right_id, right) in combinations(shingles_by_id.items(), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (
                union_size := len(left) + len(right) - overlap
            ):
                pairs.add((left_id, right_id, overlap, union_size))
    return pairs


def expected_classes(texts: dict) -> dict:
    labels = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id, *_ in brute_force_similar_pairs(texts):
        min_label, max_label = sorted((labels[left_id], labels[right_id]))
        labels = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in labels.items()
        }
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles(text)),
            "component_id": labels[doc_id],
        }
        for doc_id, text in texts.items()
    }


@pytest.fixture(scope="module")
def texts() -> list:
    """Build a large near-duplicate cluster, a chain, pairs at and just below the threshold, a shared passage and edge cases."""
    rng = random.Random(1)
    base, chain, boundary, passage, long_doc = (
        prose(rng, count) for count in (120, 400, 110, 60, 60_000)
    )

    def make_near_duplicate() -> list[str]:
        edit_positions = rng.sample(range(len(base)), rng.randint(1, 5))
        return [
            rng.choice("xy") if position in edit_positions else word
            for position, word in enumerate(base)
        ]

    sequences = [
        *(make_near_duplicate()[: rng.choice([120, 120, 108])] for _ in range(120)),
        *(chain[start : start + 100] for start in range(0, 300, 9)),
        *(boundary[:104], boundary[:84], boundary[21:104], long_doc, long_doc[100:]),
        *([*passage, *prose(rng, rng.randint(2, 30))] for _ in range(40)),
    ]
    corpus = [
        *map(" ".join, sequences),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\nB ",
        "É",
        "é",
        "la " * 50,
        "la " * 9,
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(("session", "places"), [("spark", 1024), ("strained", 8)])
def test_classes_match_brute_force_across_block_sizes(request, texts, session, places):
    classes_df = JaccardJoin(block_places=places).classes(
        documents(request.getfixturevalue(session), texts).repartition(3)
    )
    assert collect_by_id(classes_df) == expected_classes(dict(enumerate(texts)))


def test_finds_all_similar_pairs_of_distinct_texts(spark, texts):
    links_df, membership_df = JaccardJoin(0.6, width=3, block_places=16).links(
        documents(spark, texts)
    )
    representatives = {
        doc_id: texts.index(text) if split_words(text) else doc_id
        for doc_id, text in enumerate(texts)
    }
    assert (
        dict(membership_df.select("doc_id", "representative").collect())
        == representatives
    )
    assert sorted(links_df.collect()) == sorted(
        brute_force_similar_pairs(
            {doc_id: texts[doc_id] for doc_id in representatives.values()}, 60, 3
        )
    )


@pytest.mark.job(jobs.near_duplicate_classes, "medium")
def test_near_duplicate_job_matches_brute_force(run):
    texts = run.source("documents").set_index("doc_id")["text"].to_dict()
    assert {row["doc_id"]: row for row in run.table.to_pylist()} == expected_classes(
        texts
    )


@pytest.mark.job(jobs.near_duplicate_classes, "empty")
def test_empty_input_returns_no_classes(run):
    assert run.table.num_rows == 0


def test_deduplicate_keeps_one_row_per_class_and_preserves_columns(spark):
    rows = [
        (1, "a b", 7),
        (1, "a b", 7),
        (2, "A B", 8),
        (None, "a b", 9),
        (3, None, None),
        (4, None, 0),
    ]
    deduplicated_df = JaccardJoin().deduplicate(
        create_small_dataframe(
            spark, rows, "doc_id BIGINT, text STRING, component_id INT"
        )
    )
    assert sorted(deduplicated_df.collect(), key=lambda row: row.doc_id or 0) == [
        rows[3],
        rows[0],
        rows[4],
        rows[5],
    ]


def test_count_tree_prunes_candidates_without_false_negatives():
    rng = np.random.default_rng(0)
    token_sets = [rng.integers(2**62, size=size) for size in rng.integers(50, 400, 300)]
    probes = count_vectors([tokens[len(tokens) // 10 :] for tokens in token_sets])
    candidates = CountTree(count_vectors(token_sets)).candidates(
        probes, Fraction(4, 5), lambda member, rows: rows >= 0
    )
    assert sorted(
        (member, probe) for member, matches in candidates for probe in matches
    ) == [(row, row) for row in range(300)]


def test_shuffled_chain_forms_one_connected_component(spark):
    nodes = random.Random(2).sample(range(-50, 50), 100)
    roots_df = connected_components(
        create_small_dataframe(
            spark, [*zip(nodes, nodes[1:]), (70, 71), (80, 80)], "a LONG, b LONG"
        )
    )
    assert dict(roots_df.collect()) == {**dict.fromkeys(range(-49, 50), -50), 71: 70}


@pytest.mark.parametrize("total", [0, 20_000_000])
def test_prefix_filter_is_exact_and_join_free_across_batch_counts(
    spark, texts, total, capsys
):
    doc_shingles = [hashes.tolist() for hashes in shingle_sets(pa.array(texts), 5)]
    doc_freqs = Counter(shingle for hashes in doc_shingles for shingle in hashes)
    expected = []
    for doc_id, hashes in enumerate(doc_shingles):
        shared_shingles = sorted(
            (-doc_freqs[shingle], shingle)
            for shingle in hashes
            if doc_freqs[shingle] > 1
        )
        expected += [
            (doc_id, len(hashes), shingle, overlap * 9 // 4 - len(hashes))
            for overlap, (_, shingle) in enumerate(shared_shingles, 1)
            if 5 * overlap >= 4 * len(hashes)
        ]
    docs_df = create_small_dataframe(
        spark, enumerate(texts), "doc_id BIGINT, text STRING"
    )
    prefixes_df = prefix_filter_shingles(docs_df, 5, Fraction(4, 5), total)
    prefixes_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert sorted(map(tuple, prefixes_df.collect())) == sorted(expected)
