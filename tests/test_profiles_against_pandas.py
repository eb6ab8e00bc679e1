"""Compare profiling jobs and row filters with pandas reference results."""

import hashlib
import re
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from panelrisk.plans.intake import jobs as intake
from panelrisk.plans.profiling import jobs as profiling
from panelrisk.schema import CATEGORIES, MEASUREMENTS, STATEMENTS
from panelrisk.streaming import jobs as streaming
from tests.support import assert_close, on_sample_and_odd_tables


def train_rows(run) -> pd.DataFrame:
    return (
        run.rows.query("dataset == 'train'")
        .drop(columns="dataset")
        .set_index("column_name")
    )


@pytest.mark.job(profiling.dataset_overview, "odd")
def test_overview_counts_include_duplicate_statements(run):
    df = run.source("train_statements")
    statement_counts = df["customer_id"].value_counts()
    dates = df["s_2"]
    date_stats = min(dates), max(dates), len({f"{day:%Y-%m}" for day in dates})
    expected = [
        *df.shape,
        len(statement_counts),
        *date_stats,
        min(statement_counts),
        max(statement_counts),
    ]
    assert list(run.rows.set_index("dataset").loc["train"]) == expected


@pytest.mark.job(profiling.missing_value_profile, "odd")
def test_null_and_nan_are_both_missing(run):
    actual = run.rows.query("table_name == 'train_statements'").set_index("column_name")
    assert actual["missing_share"].to_dict() == pytest.approx(
        run.source("train_statements").isna().mean().to_dict()
    )


@pytest.mark.job(profiling.describe_measurements, "odd")
def test_numeric_statistics_ignore_missing_values(run):
    numeric_df = run.source("train_statements")[list(STATEMENTS.numeric_columns)]
    expected = (
        numeric_df.agg(["mean", "std", "min", "max"])
        .T.add_suffix("_value")
        .assign(value_count=numeric_df.count())
    )
    assert_close(train_rows(run), expected)


@pytest.mark.job(profiling.category_profile, "odd")
def test_category_counts_are_exact(run):
    expected = (
        run.source("train_statements")[list(CATEGORIES)]
        .astype(object)
        .describe()
        .T.drop(columns="top")
    )
    count_columns = ["value_count", "distinct_count", "top_count"]
    assert_close(
        train_rows(run)[count_columns], expected.set_axis(count_columns, axis=1)
    )


@pytest.mark.job(profiling.category_level_alignment, "odd")
def test_level_is_shared_when_present_in_train_and_test(run):
    train, test = (
        set(run.source(f"{name}_statements")["b_30"].dropna())
        for name in ("train", "test")
    )
    actual = run.rows.query("column_name == 'b_30'")[["level", "is_shared"]]
    assert dict(actual.values) == {
        f"{level:.0f}": level in train & test for level in train | test
    }


@pytest.mark.job(profiling.class_balance, "odd")
def test_population_share_weights_non_defaults_by_twenty(run):
    targets = run.source("train_labels")["target"]
    weights = pd.Series(
        {
            "0": 20 * sum(targets == 0),
            "1": sum(targets == 1),
            "missing": sum(targets.isna()),
        }
    )
    assert dict(run.rows[["label", "population_share"]].values) == pytest.approx(
        (weights / weights.sum()).to_dict()
    )


@pytest.mark.job(profiling.score_histogram, "odd")
def test_last_histogram_bin_includes_max_score(run):
    for model, scores in (
        run.source("model_predictions")
        .dropna(subset="prediction")
        .groupby("model")["prediction"]
    ):
        bins = np.minimum(
            (scores - scores.min()) / (scores.max() - scores.min()) * 100, 99
        ).astype(int)
        actual = run.rows[run.rows["model"] == model].sort_values("bin")
        assert list(actual["prediction_count"]) == list(np.bincount(bins))


@pytest.mark.job(profiling.measurement_correlations, "odd")
def test_correlations_use_pairwise_complete_observations(run):
    expected = (
        run.source("train_statements")[list(MEASUREMENTS)]
        .corr()
        .stack(future_stack=True)
    )
    actual = run.rows.set_index(["left_column", "right_column"])["correlation"]
    np.testing.assert_allclose(actual, expected[actual.index], atol=1e-6)


@pytest.mark.job(streaming.stream_monthly_profile, "odd")
def test_late_statements_are_aggregated_by_event_month(run):
    df = run.source("test_statements")
    by_month = df[list(MEASUREMENTS)].groupby([f"{day:%Y-%m}" for day in df["s_2"]])
    expected = (
        by_month.agg(["mean", "min", "max"])
        .stack(0, future_stack=True)
        .add_suffix("_value")
    )
    assert_close(
        run.rows.set_index(["year_month", "column_name"])[expected.columns], expected
    )


@pytest.mark.job(intake.drop_sparse_statements, "odd")
def test_drop_rules_match_pandas_dropna(run):
    df = run.source("train_statements").set_index("row_id")[
        list(STATEMENTS.value_columns)
    ]
    retained_by_rule = {
        "any": df.dropna(subset=["p_2", "p_3", "p_4"]),
        "all": df.dropna(subset=["d_64", "d_66"], how="all"),
        "threshold": df.dropna(thresh=153),
    }
    expected = [
        [rule, row_id]
        for rule in retained_by_rule
        for row_id in retained_by_rule[rule].index
    ]
    assert sorted(run.rows[["drop_rule", "row_id"]].values.tolist()) == sorted(expected)


@pytest.mark.job(intake.template_customer_statements, "odd")
def test_retains_all_statements_for_template_customers(run):
    matched_df = (
        run.source("test_statements")
        .merge(run.source("submission_template"))
        .set_index("row_id")
    )
    columns = list(STATEMENTS.zero_filled)
    assert_close(run.rows.set_index("row_id")[columns], matched_df[columns].fillna(0))


@pytest.mark.job(intake.statement_date_parts, "odd")
def test_week_starts_on_monday(run):
    dates = run.source("train_statements").set_index("row_id")["s_2"][
        run.rows["row_id"]
    ]
    expected = [
        [day.year, day.month, day.day, day.weekday(), f"{day:%Y-%m}"] for day in dates
    ]
    assert run.rows.values[:, 2:].tolist() == expected


@pytest.mark.job(intake.clean_labels, "odd")
def test_only_finite_ascii_numbers_are_parsed_as_labels(run):
    parsed_labels = run.rows.dropna(subset="target")[["raw_target", "target"]]
    assert dict(parsed_labels.values) == {
        "0": 0,
        "1": 1,
        " 1.0 ": 1,
        "+1": 1,
        "1e0": 1,
        "-127": -127,
    }


@pytest.mark.job(intake.customer_surrogate_keys, "odd")
def test_short_keys_are_case_insensitive_and_can_collide(run):
    actual = {
        row.pop("customer_id"): tuple(row.values()) for row in run.table.to_pylist()
    }
    assert actual["aé"] == (hashlib.md5("aé".encode()).hexdigest(), None, False)
    assert actual["a" + "f" * 16][1:] == actual["a" + "F" * 16][1:] == (-1, True)


def kind_of(value: str) -> str:
    patterns = {
        "empty": "",
        "integer": r"[+-]?\d{1,18}",
        "decimal": r"NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    }
    for kind, pattern in patterns.items():
        if re.fullmatch(pattern, value, re.ASCII):
            return kind
    try:
        return "date" if date.fromisoformat(value).isoformat() == value else "other"
    except ValueError:
        return "other"


@on_sample_and_odd_tables(intake.infer_csv_schema)
def test_schema_inference_selects_narrowest_compatible_type(run, data):
    lines = (
        run.source("statement_lines")
        .query("line_no != 1")["line_text"]
        .dropna()
        .str.split(",")
    )
    fields = zip(*lines[lines.str.len() == 190])
    allowed_kinds = {
        "bigint": {"integer"},
        "double": {"integer", "decimal"},
        "date": {"date"},
    }
    for actual, values in zip(
        run.rows.sort_values("field_no").to_dict("records"), fields, strict=True
    ):
        counts = Counter(map(kind_of, values))
        assert all(
            actual[f"{kind}_count"] == counts[kind]
            for kind in ("empty", "integer", "decimal", "date", "other")
        )
        kinds = set(counts) - {"empty"}
        assert actual["inferred_type"] == next(
            (
                data_type
                for data_type in allowed_kinds
                if kinds and kinds <= allowed_kinds[data_type]
            ),
            "string",
        )
