"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import random

import pandas as pd
import pytest

import corpus_pipeline
from panelrisk.__main__ import build_parser
from panelrisk.llm.__main__ import JOBS
from tests.llm.support import prose
from tests.support import data_folder


@pytest.fixture(scope="module")
def sample() -> pd.DataFrame:
    return pd.read_parquet(f"{data_folder('sf0.001')}/documents.parquet")


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(spark, sample, tmp_path):
    # Synthetic rows: texts with no identifiable language, then a text with an exact duplicate and a near duplicate.
    original = " ".join(prose(random.Random(0), 300, "th er on an re he in ed"))
    synthetic_texts = [
        None,
        "",
        "12 34",
        "Ελληνικά κείμενα",
        original,
        original,
        original + " then more",
    ]
    extra_docs = pd.DataFrame(
        {
            "doc_id": range(1000, 1007),
            "text": synthetic_texts,
            "lang": None,
            "source": None,
            "n_chars": 0,
        }
    )
    pd.concat([sample, extra_docs, extra_docs[4:5]]).to_parquet(
        tmp_path / "documents.parquet", index=False
    )

    result = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run").toPandas()
    filtered, deduplicated, mixed, _ = (
        pd.read_parquet(tmp_path / "run" / name) for name, _ in corpus_pipeline.STAGES
    )
    assert (
        list(filtered.columns)
        == list(deduplicated.columns)
        == list(mixed.columns)
        == list(sample.columns)
    )
    assert set(filtered["doc_id"]) == {*sample["doc_id"], 1004, 1005, 1006}
    assert deduplicated["text"].is_unique and list(
        deduplicated.query("doc_id >= 1000")["doc_id"]
    ) == [1004]
    assert (
        set(mixed["text"]) <= set(deduplicated["text"])
        and mixed["doc_id"].value_counts().max() == 2
    )
    word_counts = [
        df["text"].str.split().str.len().sum() for df in (mixed, deduplicated)
    ]
    assert word_counts[0] / word_counts[1] == pytest.approx(1.5, rel=0.05)
    assert (
        sorted(result["doc_id"]) == sorted(mixed["doc_id"]) and result["lossless"].all()
    )


def test_pipeline_preserves_extra_columns_with_any_name(spark, sample, tmp_path):
    extra_columns = [
        "a.b`c",
        "count",
        "key",
        "lang_pred",
        "row",
        "score",
        "size",
        "times",
    ]
    sample.assign(**dict.fromkeys(extra_columns, "kept")).to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    result = corpus_pipeline.run(spark, str(tmp_path)).toArrow()
    assert all(result[name].unique().to_pylist() == ["kept"] for name in extra_columns)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    spark.read.parquet(f"{data_folder('sf0.001')}/documents.parquet").limit(
        0
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_exposes_jobs_as_subcommands():
    parser = build_parser({job.__name__: job for job in JOBS})
    assert (
        parser.parse_args(
            ["near_duplicate_classes", "--data", "in", "--threshold", "0.7"]
        ).threshold
        == 0.7
    )
