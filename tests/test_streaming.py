"""Test that streaming results match batch results after a restart and late-arriving files."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelrisk.plans.catalog import sql_definition
from panelrisk.streaming import jobs
from tests.support import assert_same_rows, run_sql

STREAMED_TABLES = {
    jobs.stream_denoise_statements: "statement_lines",
    jobs.stream_customer_features: "train_statements",
    jobs.stream_monthly_profile: "test_statements",
    jobs.stream_consensus_votes: "model_predictions",
    jobs.stream_network_scores: "test_statements",
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_restart_does_not_drop_or_duplicate_records(spark, folders, job, tmp_path):
    name = f"{STREAMED_TABLES[job]}.parquet"
    output = tmp_path / "output"
    data_dir = shutil.copytree(
        folders["odd"], tmp_path / "data", ignore=shutil.ignore_patterns(name)
    )
    rows = pq.read_table(f"{folders['odd']}/{name}")
    (data_dir / name).mkdir()

    pq.write_table(rows[len(rows) // 2 :], data_dir / name / "early.parquet")
    job(spark, str(data_dir), str(output))
    # Delete the checkpoint commit files to simulate a crash after the batch is written but before it is committed.
    commit_files = list(output.glob("checkpoints/*/commits/*0*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()

    pq.write_table(rows[: len(rows) // 2], data_dir / name / "late.parquet")
    assert_same_rows(
        job(spark, str(data_dir), str(output)),
        run_sql(sql_definition(job), folders["odd"]),
    )


@pytest.mark.job(jobs.stream_network_scores, "small")
def test_single_file_table_is_processed_in_multiple_micro_batches(run):
    assert len(list(run.folder.glob("checkpoints/scores/commits/[0-9]*"))) == 3


def test_late_conflict_rewrites_votes_only_for_affected_customer(spark, tmp_path):
    predictions_dir = tmp_path / "model_predictions.parquet"
    output = tmp_path / "output"
    predictions_dir.mkdir()
    pq.write_table(
        pa.table({"customer_id": ["a", "b"]}), tmp_path / "submission_template.parquet"
    )

    def ingest_and_get_labels(file_name: str, scores: dict[str, float]) -> dict:
        rows = [
            {"customer_id": key, "model": "trees", "prediction": score}
            for key, score in scores.items()
        ]
        pq.write_table(pa.Table.from_pylist(rows), predictions_dir / file_name)
        votes = jobs.stream_consensus_votes(spark, str(tmp_path), str(output))
        return dict(votes.select("customer_id", "target").collect())

    assert ingest_and_get_labels("early.parquet", {"a": 0.9, "b": 0.8}) == {
        "a": 1,
        "b": 1,
    }
    assert ingest_and_get_labels("late.parquet", {"a": 0.7}) == {"a": 0, "b": 1}
    [changes_dir] = output.glob("votes/*-changes")
    assert pq.read_table(changes_dir)["customer_id"].to_pylist() == ["a"]
