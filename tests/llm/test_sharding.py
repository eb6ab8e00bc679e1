"""Tests for lookup table balance and stability, and for assigning rows to shards."""

from collections import Counter

import pytest

from panelrisk.llm import jobs
from panelrisk.llm.sharding import assign_shards, build_lookup_table, write_shards
from panelrisk.sources.tables import create_small_dataframe
from tests.support import assert_same_rows


def test_slot_counts_per_shard_differ_by_at_most_one():
    slot_counts = Counter(build_lookup_table(37, 5003))
    assert set(slot_counts) == set(range(37)) and set(slot_counts.values()) == {
        135,
        136,
    }


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_lookup_table(20)
    after = build_lookup_table(set(range(20)) - {7})
    assert sum(old not in (new, 7) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(("shards", "slots"), [(3, 100), (3, 1), (0, 7), (8, 7)])
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_assigns_edge_case_rows_without_shuffle(spark, capsys, tmp_path):
    rows = [
        (None, "a", "x"),
        (None, None, "x"),
        (1, "", None),
        (1, "", None),
        (-(2**63), "w" * 3_000_000, "x"),
    ]
    sharded_df = assign_shards(
        create_small_dataframe(
            spark, rows, "doc_id BIGINT, `a.b``c` STRING, shard STRING"
        ),
        5,
        slots=101,
    )
    sharded_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    actual = write_shards(sharded_df, f"{tmp_path}/some").collect()
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in rows)
    assert len({(row.doc_id, row.shard) for row in actual}) == 3
    assert write_shards(sharded_df.limit(0), f"{tmp_path}/none").collect() == []


@pytest.mark.job(jobs.document_shards, "medium", shards=4)
def test_writes_each_document_once_to_its_assigned_shard(run):
    lookup_table = build_lookup_table(4)
    written = run.parquet("shards").sort_values("doc_id")
    assert list(written["text"]) == list(
        run.source("documents").sort_values("doc_id")["text"]
    )
    assert list(written["shard"]) == [
        lookup_table[slot] for slot in run.rows.sort_values("doc_id")["slot"]
    ]
    assert run.rows["shard"].value_counts(normalize=True).between(0.2, 0.3).all()


def test_document_shards_job_is_idempotent(spark, folders, tmp_path):
    first_result = jobs.document_shards(
        spark, folders["small"], str(tmp_path)
    ).toArrow()
    assert_same_rows(
        jobs.document_shards(spark, folders["small"], str(tmp_path)), first_result
    )
