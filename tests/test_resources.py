"""Test the limits on disk usage, shuffles and task size in resource-intensive jobs."""

import re

import numpy as np
import pandas as pd
import pytest
from pyarrow import csv as arrow_csv
from pyspark.sql.functions import lit

from panelrisk.ml.learners import build_training_table, tree_task_count
from panelrisk.operators.blocks import full_history_features, month_rank_features
from panelrisk.operators.history import History
from panelrisk.plans.features.statements import statement_percentiles
from panelrisk.plans.preprocessing.jobs import scaled_feature_matrix
from panelrisk.schema import MEASUREMENTS, STATEMENTS
from panelrisk.session import estimate_job_parallelism, tasks_for
from panelrisk.sources.csv import read_exported_csv, write_csv
from panelrisk.sources.tables import read_statements
from tests.support import assert_same_rows, packed
from tests.test_scale import JIT_METHOD_SIZE_LIMIT, plan


def test_large_scaled_matrices_are_compressed_losslessly(spark, folders, tmp_path):
    actual = scaled_feature_matrix(
        spark, folders["small"], str(tmp_path), compress_above=0
    ).toPandas()
    for dataset, stats in actual.set_index("feature").groupby("dataset"):
        part_files = list((tmp_path / dataset).glob("part-*"))
        output_df = pd.concat(
            arrow_csv.read_csv(part).to_pandas() for part in part_files
        ).set_index("customer_id")
        assert {part.suffix for part in part_files} == {".zst"}
        assert sum(part.stat().st_size for part in part_files) < 10 * output_df.size
        assert set(stats["customers"]) == {len(output_df)}
        assert output_df.max().to_dict() == stats["scaled_max"].to_dict()


def test_trials_run_sequentially_when_one_trial_uses_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert estimate_job_parallelism(spark.range(1_000, numPartitions=2 * cores)) == 1
    assert estimate_job_parallelism(spark.range(1_000, numPartitions=1), most=2) == 2


def test_tree_training_uses_fewer_partitions_of_bounded_size(spark):
    df = packed(spark, pd.DataFrame({"x": np.arange(100.0)}))
    general_df, tree_df = (
        build_training_table(df, 400_000_000, for_trees) for for_trees in (False, True)
    )
    assert (
        general_df.rdd.getNumPartitions(),
        tree_df.rdd.getNumPartitions(),
        tree_df.count(),
    ) == (32, 6, 100)
    assert tree_task_count(3 * 10**12) == 100 * tree_task_count(3 * 10**10)


@pytest.fixture
def planned_values(monkeypatch) -> list[int]:
    """Record the workload sizes that the history operators pass to `tasks_for`."""
    workload_sizes = []

    def tasks_for_spy(spark, values: int) -> int:
        workload_sizes.append(values)
        return tasks_for(spark, values)

    monkeypatch.setattr("panelrisk.operators.history.tasks_for", tasks_for_spy)
    return workload_sizes


def test_percentiles_sort_in_small_tasks_and_count_months_without_a_shuffle(
    spark, folders, planned_values
):
    statements = read_statements(spark, folders["small"])
    statement_percentiles(spark, folders["small"])
    assert min(planned_values) > 10 * len(MEASUREMENTS) * statements.count()
    history = History.of(statements, STATEMENTS.only(["p_2"]))
    assert "Exchange" not in plan(history.ungrouped_rows)
    assert (
        history.recent(1).ungrouped_rows.count()
        < history.ungrouped_rows.count()
        == statements.count()
    )


def test_csv_part_size_is_bounded_regardless_of_partition_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("panelrisk.sources.csv.MAX_FIELDS_PER_PART", 50)
    df = spark.range(100, numPartitions=1).withColumn("note", lit("two\nlines"))
    write_csv(df, f"{tmp_path}/table")
    assert [len(pd.read_csv(part)) for part in tmp_path.glob("table/*.csv")] == [25] * 4
    assert_same_rows(
        read_exported_csv(spark, f"{tmp_path}/table", df.schema), df.toArrow()
    )


def assert_compiled(df) -> None:
    assert not re.search(r"- HashAggregate", plan(df))
    stages = (
        code for code in plan(df, "codegen").split("== Subtree") if "hashAgg_" in code
    )
    assert (
        max(int(re.search(r"maxMethodCodeSize:(\d+)", code)[1]) for code in stages)
        < JIT_METHOD_SIZE_LIMIT
    )


def test_full_history_aggregates_use_whole_stage_codegen(spark, folders):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    assert_compiled(
        full_history_features(read_statements(session, folders["small"]), STATEMENTS)
    )


def test_month_rank_aggregation_by_band_matches_aggregation_by_cell(
    spark, strained, folders
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    by_band, by_cell = (
        month_rank_features(
            History.of(
                read_statements(spark_session, folders["odd"]),
                STATEMENTS.only(MEASUREMENTS[:6]),
            )
        )
        for spark_session in (session, strained)
    )
    assert "avg(value_3" in plan(by_band)
    assert_compiled(by_band)
    assert dict(by_band.collect()) == dict(by_cell.collect())
