"""Tests for history features against hand-computed values, and for the output tables of the feature jobs."""

import math
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest

from panelrisk import PanelSpec
from panelrisk.operators import reshape
from panelrisk.operators.blocks import difference_features, entity_rank_features
from panelrisk.operators.cleaning import drop_incomplete
from panelrisk.operators.history import History, get_latest_statements
from panelrisk.operators.summaries import lag_features
from panelrisk.plans.features import blocks
from panelrisk.sources.tables import create_small_dataframe
from tests.support import file_modification_times, packed


@pytest.fixture(scope="module")
def panel(spark):
    """Panel data with a non-statement schema: different column names, integer keys and timestamps."""
    rows = [
        (1, 4, math.nan, 40, None),
        (1, 2, 2.0, 20, "R"),
        (1, 1, None, 10, "O"),
        (1, 3, 4.0, 20, "R"),
        (2, 2, 3.0, None, "U"),
        (2, 1, 0.0, 10, "U"),
        (3, 1, None, 30, None),
    ]
    rows_with_ids = (
        (row_id, entity, datetime(2018, month, 15), *values)
        for row_id, (entity, month, *values) in enumerate(rows)
    )
    return create_small_dataframe(
        spark,
        rows_with_ids,
        "line BIGINT, who INT, at TIMESTAMP_NTZ, x DOUBLE, y INT, kind STRING",
    )


@pytest.fixture(scope="module")
def spec(panel):
    return PanelSpec.infer(panel, "who", "at", "line", categories=["kind"])


def collect_by_entity(features_df) -> dict:
    return {row["who"]: row for row in reshape.unpack(features_df).collect()}


def test_first_and_last_ignore_missing_values_per_column(panel, spec):
    feature_names = [
        "x_first",
        "x_last",
        "x_mean",
        "x_last_lag_div",
        "y_last",
        "kind_count",
        "kind_last",
        "kind_nunique",
    ]
    assert {
        entity: [row[name] for name in feature_names]
        for entity, row in collect_by_entity(lag_features(panel, spec)).items()
    } == {
        1: [2, 4, 3, 2, 40, 3, "R", 2],
        2: [0, 3, 1.5, math.inf, 10, 2, "U", 1],
        3: [None, None, None, None, 30, 0, None, 0],
    }


def test_differences_do_not_span_missing_values(panel, spec):
    actual = collect_by_entity(difference_features(History.of(panel, spec)))
    assert [actual[entity]["diff_y_sum"] for entity in (1, 2, 3)] == [
        3000 // 0.01,
        0,
        0,
    ]
    assert [actual[entity]["diff_y_last"] for entity in (1, 2, 3)] == [
        2000 // 0.01,
        None,
        None,
    ]


def test_ranks_latest_value_within_entity_history(panel, spec):
    actual = collect_by_entity(
        entity_rank_features(History.of(panel.where("month(at) < 4"), spec))
    )
    assert (
        actual[1]["rank_y_last"],
        actual[3]["rank_y_last"],
        actual[3]["rank_x_last"],
    ) == (2.5 / 3, 1, None)


def test_tied_dates_are_kept_or_dropped_together(spark):
    days_by_entity = {"dropped": [4, 3, 2, 2], "kept": [1] * 5, "none": [1] * 6}
    rows = [
        (entity, day, line)
        for entity in days_by_entity
        for line, day in enumerate(days_by_entity[entity])
    ]
    panel = create_small_dataframe(spark, rows, "who STRING, day INT, line INT")
    latest_df = get_latest_statements(panel, PanelSpec("who", "day", "line", ()), 3)
    assert dict(latest_df.groupBy("who").count().collect()) == {"dropped": 2, "kept": 5}


def test_drop_incomplete_respects_how_and_threshold(panel):
    options = [{"how": "any"}, {"how": "all"}, {"threshold": 2}]
    assert [
        drop_incomplete(panel, ["x", "y", "kind"], **kwargs).count()
        for kwargs in options
    ] == [3, 7, 5]


def test_feature_blocks_join_and_align_by_name(spark):
    left_df = packed(spark, pd.DataFrame({"a": [1, 2], "b": [3, 4]}))
    right_df = packed(spark, pd.DataFrame({"c": [5]}))
    joined_df = reshape.join_features([left_df, right_df], "customer_id", "full")
    selected_df = reshape.unpack(reshape.select_features(joined_df, ["c", "a"]))
    assert sorted(selected_df.collect()) == [("c00000", 5, 1), ("c00001", None, 2)]
    assert reshape.shared_features(joined_df, left_df) == ["a", "b"]


@pytest.mark.job(blocks.numeric_block, "small")
def test_stored_block_has_min_max_statistics_on_key_column(run):
    key_metadata = (
        pq.read_metadata(next((run.folder / "train/num").glob("*.parquet")))
        .row_group(0)
        .column(0)
    )
    assert (
        key_metadata.path_in_schema == "customer_id"
        and key_metadata.statistics.has_min_max
    )


def test_restart_skips_completed_blocks_and_rewrites_incomplete_block(
    spark, folders, tmp_path
):
    blocks.write_blocks(spark, folders["small"], str(tmp_path), "test", ["cat"])
    original_mtimes = file_modification_times(tmp_path / "test/cat")
    # Simulate the partial output left by an interrupted write.
    (tmp_path / "test/rank").mkdir()
    (tmp_path / "test/rank/part-0.parquet").write_text("cut short")

    stored_blocks = blocks.write_blocks(
        spark, folders["small"], str(tmp_path), "test", ["cat", "rank"]
    )
    assert file_modification_times(tmp_path / "test/cat") == original_mtimes
    assert stored_blocks["rank"].count() == stored_blocks["cat"].count() > 0
