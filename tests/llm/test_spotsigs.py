"""Tests for SpotSigs signatures against a pure-Python reference implementation."""

import random

import pytest
import regex
from pyspark.sql.functions import lit

from panelrisk.llm.spotsigs import ANCHORS, SpotSigs, find_matches
from panelrisk.sources.tables import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose


def reference_signatures(text: str | None, length: int = 2, distance: int = 1) -> set:
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    anchor_positions = [
        pos for pos, word in enumerate(words) if word in ANCHORS
    ] or range(len(words))

    def get_chain(pos: int) -> list[str]:
        content_words = [
            word for word in words[pos + 1 : pos + 200] if word not in ANCHORS
        ]
        return content_words[distance - 1 :: distance][:length]

    return (
        {
            ("", *get_chain(-1)),
            *((words[pos], *get_chain(pos)) for pos in anchor_positions),
        }
        if words
        else {text or ""}
    )


def likeness(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def random_sentence(rng: random.Random, count: int) -> list[str]:
    return [
        rng.choice(["the", "Der", "of,", word, word, word])
        for word in prose(rng, count)
    ]


@pytest.mark.parametrize(("length", "distance"), [(2, 1), (3, 2)])
def test_compare_returns_jaccard_similarity_of_signatures(spark, length, distance):
    words = random_sentence(random.Random(0), 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "the of the",
        "Menu | Home | Help",
        " ".join(words[:90]),
        " ".join(words[30:99]),
    ]
    pairs = [
        *((left, right) for left in texts for right in texts),
        (" ".join(words), " ".join(words[:30_000])),
    ]
    pairs_df = create_small_dataframe(
        spark, pairs, "text STRING, other STRING"
    ).withColumn("other_likeness", lit("clash"))
    actual = (
        SpotSigs(chain=length, distance=distance)
        .compare(pairs_df, "text", ["other"], floor=0.2)
        .collect()
    )
    assert len(actual) == len(pairs)
    for row in actual:
        small, large = sorted(
            (
                reference_signatures(text, length, distance)
                for text in (row.text, row.other)
            ),
            key=len,
        )
        assert sorted([len(row.text_signatures), len(row.other_signatures)]) == [
            len(small),
            len(large),
        ]
        assert row.other_likeness == (
            likeness(small, large) if 5 * len(small) >= len(large) else 0
        )


def test_pruned_index_finds_all_matches(spark):
    rng = random.Random(1)
    words = random_sentence(rng, 600)
    texts = [
        " ".join(words[start : start + rng.randint(20, 160)])
        for start in range(0, 400, 7)
    ] * 2 + [None, ""]
    signatures_df = documents(spark, texts).select(
        "doc_id", SpotSigs().signatures("text").alias("signatures")
    )
    expected = {
        (query_id, texts.index(text or "") - (not text), score)
        for query_id in range(0, len(texts), 5)
        for text in texts
        if (
            score := likeness(
                reference_signatures(texts[query_id]), reference_signatures(text)
            )
        )
        >= 0.5
    }
    assert sorted(
        find_matches(signatures_df.filter("doc_id % 5 = 0"), signatures_df).collect()
    ) == sorted(expected)


def test_compare_avoids_python_udfs_and_handles_empty_input(spark, capsys):
    SpotSigs().compare(
        spark.range(3).selectExpr("string(id) AS text"), "text", []
    ).explain()
    assert "Python" not in capsys.readouterr().out
    assert SpotSigs().compare(documents(spark, []), "text", []).collect() == []
