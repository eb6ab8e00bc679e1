"""Helpers for building small test corpora. All texts, pages and vectors are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

from panelrisk.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 + 34",
    "one",
    "Tab\tand\x0bform\x0cfeed",
    "no break É 漢字 🙂",
    "nul\x00byte",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def prose(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi nu pe ra so ti vu we"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_small_dataframe(spark, enumerate(texts), "doc_id BIGINT, text STRING")


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
