"""Test operator scalability on large, skewed tables: query plans and results that are independent of partitioning."""

import contextlib
import io
import re
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from panelrisk import PanelSpec
from panelrisk.operators import blocks
from panelrisk.operators.history import History
from panelrisk.operators.ordering import running_totals, with_average_rank
from panelrisk.operators.reshape import melt
from panelrisk.operators.skew import BROADCAST_MAX_ROWS, join_lookup, join_narrow
from panelrisk.operators.summaries import history_features
from panelrisk.schema import STATEMENTS
from panelrisk.session import (
    CHECKPOINT_DIR,
    materialise,
    resolve_output_folder,
    tasks_for,
)
from panelrisk.sources.tables import read_statements, create_small_dataframe, spread
from tests.support import assert_same_rows

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8_000


def plan(df, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def tied() -> pd.DataFrame:
    """Return skewed data with most rows in one group and about half of the values tied."""
    rng = np.random.default_rng(0)
    values = np.where(rng.random(600) < 0.5, 0.5, rng.random(600).round(2))
    groups = rng.choice(["hot", "cold", "other"], 600, p=[0.8, 0.15, 0.05])
    return pd.DataFrame(
        {
            "id": range(600),
            "group": groups,
            "x": np.where(rng.random(600) < 0.1, np.nan, values),
        }
    )


def test_running_totals_accumulate_across_range_partitions(strained, tied):
    df = tied.assign(group=tied["group"].where(tied["group"] != "other", None))
    totals = running_totals(
        strained.createDataFrame(df), [desc("id")], {"sum": col("id")}, ["group"]
    )
    actual = totals.toPandas().sort_values("id", ascending=False)
    groups = df[::-1].groupby("group", dropna=False)["id"]
    assert actual["sum"].tolist() == groups.cumsum().tolist()
    assert actual["sum_total"].tolist() == groups.transform("sum").tolist()
    assert "SinglePartition" not in plan(totals)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_tied_values_get_average_rank(request, session, tied):
    ranked = with_average_rank(
        request.getfixturevalue(session).createDataFrame(tied), "x", ["group"]
    )
    expected = tied.groupby("group")["x"].rank(pct=True)
    np.testing.assert_allclose(
        ranked.toPandas().sort_values("id")["percentile"], expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_above_broadcast_limit_matches_standard_join(strained, tied, how):
    df = strained.createDataFrame(tied)
    lookup = strained.range(70).selectExpr("id / 100 AS x", "id AS found")
    joined = join_lookup(df, lookup, ["x"], how)
    assert "SortMergeJoin" in plan(joined)
    assert_same_rows(joined, df.join(lookup, "x", how).toArrow())


def test_hot_key_with_single_date_is_split_across_partitions(spark):
    panel = spark.range(90_000).selectExpr(
        "id",
        "IF(id % 3 = 0, -1, id DIV 10) AS account",
        "DATE '2018-01-01' AS day",
        "double(id) AS x",
    )
    history = History.of(panel, PanelSpec("account", "day", "id", ("x",)), cost=2_000)
    partition_sizes = (
        history.split.groupBy(spark_partition_id()).count().toPandas()["count"]
    )
    assert partition_sizes.sum() == 30_000
    assert partition_sizes.max() < 10_000
    assert (
        history.split.select("id", "position")
        .toPandas()
        .sort_values("position")["id"]
        .is_monotonic_increasing
    )


@pytest.mark.parametrize("build", [blocks.numeric_features, blocks.difference_features])
def test_feature_block_uses_one_shuffle_and_no_python_udfs(spark, folders, build):
    query_plan = plan(
        build(
            History.of(read_statements(spark, folders["small"]), STATEMENTS).recent(3)
        )
    )
    assert query_plan.count("Exchange") == 1
    assert "Python" not in query_plan


def test_summary_scan_prunes_unused_columns(spark, folders):
    query_plan = plan(
        history_features(
            read_statements(spark, folders["small"]), STATEMENTS.only(["p_2"])
        )
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", query_plan) == [
        "row_id:bigint,customer_id:string,s_2:date,p_2:double"
    ]


def test_scan_is_repartitioned_only_when_cores_would_be_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" in plan(
        spread(spark.range(1_000, numPartitions=1), values_per_row=100_000)
    )
    assert "Exchange" not in plan(
        spread(spark.range(1_000, numPartitions=cores), values_per_row=100_000)
    )


def test_task_count_scales_with_data_size(spark):
    assert tasks_for(spark, 10**12) == 100 * tasks_for(spark, 10**10)


def test_checkpoints_and_default_output_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR)
    assert (
        "ReliableCheckpointRDD"
        in materialise(spark.range(3)).rdd.toDebugString().decode()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert resolve_output_folder(spark, None, "job").startswith(checkpoint_dir)


@pytest.mark.parametrize("build", [history_features, blocks.full_history_features])
def test_summary_without_skew_uses_one_scan_and_one_shuffle(spark, folders, build):
    query_plan = plan(build(read_statements(spark, folders["small"]), STATEMENTS))
    assert (query_plan.count("FileScan"), query_plan.count("Exchange")) == (1, 1)
    assert not re.search("Join|Expand|SortAggregate", query_plan)


@pytest.mark.parametrize(
    ("build", "scans", "shuffles"),
    [(history_features, 3, 1), (blocks.full_history_features, 4, 3)],
)
def test_hot_keys_are_isolated_by_join_without_row_expansion(
    strained, folders, build, scans, shuffles
):
    query_plan = plan(build(read_statements(strained, folders["odd"]), STATEMENTS))
    assert (query_plan.count("FileScan"), query_plan.count("REPARTITION_BY_NUM")) == (
        scans,
        shuffles,
    )
    assert "LeftAnti" in query_plan and not re.search("Expand| IN |INSET", query_plan)


def test_month_ranking_shuffles_only_rare_values(spark, folders):
    session = spark.newSession()
    session.conf.set(BROADCAST_MAX_ROWS, 50)
    history = History.of(
        read_statements(session, folders["small"]), STATEMENTS.only(["p_2", "r_2"])
    )
    query_plan = plan(blocks.month_rank_features(history))
    assert "SortMergeJoin" in query_plan and not re.search(
        r"hashpartitioning\(customer_id.*ENSURE_REQUIREMENTS", query_plan
    )


def test_row_order_is_preserved_when_timestamp_and_tiebreaker_overflow_long(spark):
    tiebreakers = -(2**63), 2**62
    rows = [
        (0, datetime(year, 1, 1), line, float(year + (line > 0)))
        for year in (1990, 2020)
        for line in tiebreakers
    ]
    panel = create_small_dataframe(
        spark, rows, "who INT, at TIMESTAMP_NTZ, line BIGINT, x DOUBLE"
    )
    assert history_features(
        panel, PanelSpec("who", "at", "line", ("x",)), ["first", "last"]
    ).first()[1] == [1990, 2021]


@pytest.mark.parametrize(
    ("limit", "strategy"), [(1_000, "BuildRight"), (5, "SortMergeJoin")]
)
def test_features_are_not_broadcast_when_estimated_as_smaller_side(
    spark, limit, strategy
):
    session = spark.newSession()
    session.conf.set(BROADCAST_MAX_ROWS, limit)
    features = session.range(10).selectExpr(
        "id", "array_repeat(double(id), 2000) AS features"
    )
    joined = join_narrow(
        features, session.range(100).selectExpr("id", "id % 2 AS target"), ["id"]
    )
    assert strategy in plan(joined)
    assert joined.count() == 10


@pytest.mark.parametrize(
    "build",
    [blocks.numeric_features, blocks.difference_features, blocks.entity_rank_features],
)
def test_feature_block_codegen_stays_below_jit_method_size_limit(spark, folders, build):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    code = plan(
        build(History.of(read_statements(session, folders["small"]), STATEMENTS)),
        "codegen",
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < JIT_METHOD_SIZE_LIMIT
    )
