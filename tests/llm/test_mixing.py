"""Test mixing targets against iterative redistribution, and quotas against sequential Sainte-Lague allocation."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from panelrisk.llm import jobs
from panelrisk.llm.mixing import SourceMixer, named_weights
from panelrisk.sources.tables import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, split_words

SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def standard_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {
        name: (3, 1, 2)[index % 3] for index, name in enumerate(names)
    }, {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                name
                for name in weights
                if weights[name] * words_per_weight > 2 * sizes[name]
            ]
        ):
            return targets | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        targets |= {name: 2 * sizes[name] for name in capped_sources}
        weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_sources
        }


def assert_standard_mix(actual: list[dict], input_rows: list[tuple]) -> None:
    assert Counter(
        (row["doc_id"], row["source"], row["size"]) for row in actual
    ) == Counter(
        (doc_id, source, len(split_words(text))) for doc_id, source, text in input_rows
    )
    sizes, sampled_words = Counter(), Counter()
    for row in actual:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = standard_targets(sizes)
    for row in actual:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert 0 <= row["taken"] <= 2 * row["size"]
    assert sampled_words == pytest.approx(targets, rel=0.01, abs=1)


@pytest.mark.job(jobs.source_mix, "medium")
def test_source_mix_job_meets_targets(run):
    assert_standard_mix(
        run.table.to_pylist(),
        run.source("documents")[["doc_id", "source", "text"]].values.tolist(),
    )


def test_mix_handles_edge_cases_skew_and_repartitioning(spark, strained):
    rows = [
        *((doc_id, "hot", "w " * (doc_id % 40)) for doc_id in range(100, 400)),
        *((doc_id, None, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *[(50, "Z", "twice the same row"), (None, "é", "no id " * 900)] * 2,
        *[(60, "blank", None), (61, "long", "w " * 20_000)],
    ]
    docs_df = create_small_dataframe(spark, rows, SCHEMA).withColumns(
        {"size": lit("clash"), "times": lit("clash")}
    )
    mix = jobs.STANDARD_MIX.plan(docs_df)
    actual = mix.documents.collect()
    assert_standard_mix([row.asDict() for row in actual], rows)
    repartitioned_mix = jobs.STANDARD_MIX.plan(
        create_small_dataframe(strained, rows[::-1], SCHEMA).repartition(5)
    )
    assert Counter(repartitioned_mix.documents.collect()) == Counter(actual)

    whole_docs_df = mix.whole_documents(docs_df)
    copy_counts = Counter(row.doc_id for row in whole_docs_df.collect())
    assert whole_docs_df.columns == docs_df.columns and copy_counts[50] == 4
    assert all(
        copy_counts[row.doc_id] == int(row.taken / max(row.size, 1) + 0.5)
        for row in actual
        if row.source == "hot"
    )


def test_shard_quotas_match_sainte_lague_allocation(spark):
    weights = {"a": 53, "b": 24, "c": 10}
    docs_df = create_small_dataframe(
        spark, [(doc_id, "abcd"[doc_id % 4], "w " * 10) for doc_id in range(40)], SCHEMA
    )
    mix = SourceMixer(named_weights(weights), budget=0.5, blocks_per_shard=30).plan(
        docs_df
    )
    allocated, expected = Counter(), Counter()
    for block_index in range(200):
        quotients = {
            name: Fraction(weight, 2 * allocated[name] + 1)
            for name, weight in weights.items()
            if allocated[name] < 100
        }
        allocated[selected_source := max(quotients, key=quotients.get)] += 1
        expected[block_index // 30, selected_source] += 1
    assert {
        (shard, source): blocks for shard, source, blocks in mix.quotas.collect()
    } == expected
    pieces = mix.pieces.toPandas()
    assert pieces.groupby(["shard", "source"])["words"].sum().to_dict() == expected
    assert not np.any(pieces.duplicated(["doc_id", "first_word"]))


def test_empty_input_returns_empty_plan(spark):
    assert (
        jobs.STANDARD_MIX.plan(
            create_small_dataframe(spark, [], SCHEMA)
        ).documents.collect()
        == []
    )
