"""Compare feature jobs with pandas reference results on edge-case data, using the large-data code paths."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelrisk.plans.features import blocks, statements
from panelrisk.plans.preprocessing import jobs as preprocessing
from panelrisk.schema import CATEGORIES, MEASUREMENTS, TEXT_CODES
from panelrisk.streaming import jobs as streaming
from tests.support import assert_close

COLUMNS = list(MEASUREMENTS)
RECENT_STATISTICS = ["mean", "std", "min", "max", "sum"]


def read_sorted_statements(run, dataset: str = "train") -> pd.DataFrame:
    return (
        run.source(f"{dataset}_statements")
        .sort_values(["s_2", "row_id"])
        .set_index("customer_id")
    )


def denoise_measurements(df: pd.DataFrame) -> pd.DataFrame:
    return np.floor(100 * df[COLUMNS]).fillna(
        {name: 0 for name in COLUMNS if name[0] in "ps"}
    )


def encode_categories(df: pd.DataFrame) -> pd.DataFrame:
    def encode_column(column: pd.Series) -> pd.Series:
        return (
            column.map(TEXT_CODES[column.name].get)
            if column.name in TEXT_CODES
            else 100 * column
        )

    return df[list(CATEGORIES)].apply(encode_column).astype("Int64")


def summary(df: pd.DataFrame, statistics: list[str]) -> pd.DataFrame:
    aggregates = df.groupby(level=0).agg(statistics)
    return aggregates.set_axis(aggregates.columns.map("_".join), axis=1)


def expected_history_blocks(
    df: pd.DataFrame, statistics: list[str]
) -> dict[str, pd.DataFrame]:
    values = denoise_measurements(df)
    codes = encode_categories(df)
    one_hot = pd.get_dummies(codes, columns=list(codes), dtype=float).add_prefix(
        "onehot_"
    )
    one_hot_stats = summary(
        one_hot, [name for name in statistics if name not in ("min", "max")]
    )
    category_stats = summary(codes, ["nunique", *statistics[5:]]).assign(
        s_2_count=df.groupby(level=0).size()
    )
    return {
        "cat": one_hot_stats.join(category_stats),
        "num": summary(values, statistics).round(6) // 0.01,
        "diff": summary(
            values.groupby(level=0).diff().add_prefix("diff_"), statistics
        ).round(6)
        // 0.01,
    }


def month_percentiles(df: pd.DataFrame) -> pd.DataFrame:
    return (
        denoise_measurements(df)
        .groupby([f"{day:%Y-%m}" for day in df["s_2"]])
        .rank(pct=True)
    )


@pytest.mark.job(blocks.multi_horizon_feature_run, "odd")
def test_stored_feature_blocks_match_pandas(run):
    df = read_sorted_statements(run)
    recency_rank = pd.to_datetime(df["s_2"]).groupby(level=0).rank(ascending=False)
    last3, last6 = (
        expected_history_blocks(df[recency_rank <= count], RECENT_STATISTICS)
        for count in (3, 6)
    )
    expected = {
        **expected_history_blocks(df, [*RECENT_STATISTICS, "last"]),
        **{
            f"last3_{name}": block.add_prefix("last3_") for name, block in last3.items()
        },
        "last6_num": last6["num"].add_prefix("last6_"),
        "rank": summary(
            denoise_measurements(df).groupby(level=0).rank(pct=True), ["last"]
        ).add_prefix("rank_"),
        "ym_rank": summary(month_percentiles(df), [*RECENT_STATISTICS, "last"])
        .add_prefix("ym_rank_")
        .round(6)
        // 0.01,
    }
    for name, block in expected.items():
        assert_close(run.parquet(f"train/{name}").set_index("customer_id"), block)


@pytest.mark.job(preprocessing.scaled_feature_matrix, "odd")
def test_both_matrices_are_scaled_with_train_statistics(run):
    train, test = (
        pd.concat(
            expected_history_blocks(
                read_sorted_statements(run, name), [*RECENT_STATISTICS, "last"]
            ).values(),
            axis=1,
        )
        .astype(float)
        .fillna(0)
        for name in ("train", "test")
    )
    shared_cols = train.columns.intersection(test.columns)
    mean = train[shared_cols].mean()
    std = train[shared_cols].std(ddof=0).where(train[shared_cols].nunique() > 1, 1)
    for name, matrix in {"train": train, "test": test}.items():
        assert_close(
            run.csv(name).set_index("customer_id"), (matrix[shared_cols] - mean) / std
        )
        assert run.json("unshared_features.json")[name] == sorted(
            matrix.columns.difference(shared_cols)
        )


@pytest.mark.job(statements.statement_percentiles, "odd")
def test_customer_and_month_percentiles_match_pandas(run):
    df = read_sorted_statements(run)
    actual = run.rows.set_index(["row_id", "column_name"])
    customer_percentiles = denoise_measurements(df).groupby(level=0).rank(pct=True)
    ranks = {
        "own_percentile": customer_percentiles,
        "month_percentile": month_percentiles(df),
    }
    expected = pd.DataFrame(
        {
            name: rank_df.set_index(df["row_id"]).stack()
            for name, rank_df in ranks.items()
        }
    )
    assert_close(actual[list(ranks)], expected)


@pytest.mark.job(statements.statement_differences, "odd")
def test_statement_differences_match_pandas(run):
    df = read_sorted_statements(run)
    actual = run.rows.set_index(["row_id", "column_name"])
    expected = (
        denoise_measurements(df).groupby(level=0).diff().set_index(df["row_id"]).stack()
    )
    assert_close(actual[["difference"]], expected.to_frame("difference"))


def frequent_levels(run) -> dict[str, list]:
    counts = {
        name: run.source("train_statements")[name].value_counts() for name in CATEGORIES
    }
    return {
        name: sorted(level_counts.index[level_counts >= 10])
        for name, level_counts in counts.items()
    }


@pytest.mark.job(preprocessing.ordinal_encode_categories, "odd")
def test_rare_unseen_and_missing_levels_share_the_last_code(run):
    test = run.source("test_statements").set_index("row_id")
    expected = {
        name: [
            levels.index(level) if level in levels else len(levels)
            for level in test[name]
        ]
        for name, levels in frequent_levels(run).items()
    }
    actual = run.rows.query("dataset == 'test'").set_index("row_id")
    assert_close(actual[list(CATEGORIES)], pd.DataFrame(expected, test.index))


@pytest.mark.job(preprocessing.frequent_level_one_hot, "odd")
def test_only_frequent_train_levels_are_one_hot_encoded(run):
    vocabulary = [
        (name, level)
        for name, levels in frequent_levels(run).items()
        for level in levels
    ]
    melted_rows = run.source("test_statements").melt("row_id", CATEGORIES).values
    matched_rows = [
        (key, name, level)
        for key, name, level in melted_rows
        if (name, level) in vocabulary
    ]
    expected = {
        ("test", key, name, vocabulary.index((name, level)), len(vocabulary))
        for key, name, level in matched_rows
    }
    assert set(run.rows.query("dataset == 'test'").itertuples(index=False)) == expected


@pytest.mark.job(preprocessing.tfidf_text_features, "odd")
def test_tfidf_weights_are_l2_normalised(run):
    texts = run.source("documents").set_index("doc_id")["text"].fillna("")
    counts = pd.DataFrame(
        [Counter(re.findall(r"\w\w+", text.lower())) for text in texts], texts.index
    )
    weights = counts * (np.log((1 + len(texts)) / (1 + counts.count())) + 1)
    expected = {
        "term_count": counts.stack(),
        "weight": weights.div((weights**2).sum(axis=1) ** 0.5, axis=0).stack(),
    }
    assert_close(run.rows.set_index(["doc_id", "term"]), pd.DataFrame(expected))


@pytest.mark.job(statements.statement_indicators, "odd")
def test_one_hot_encodes_test_statements_with_train_categories(run):
    train, test = (
        pd.get_dummies(
            encode_categories(run.source(f"{name}_statements").set_index("row_id")),
            columns=list(CATEGORIES),
        )
        for name in ("train", "test")
    )
    actual = run.parquet("test").set_index("row_id").filter(like="onehot_")
    assert_close(
        actual,
        test.reindex(columns=train.columns, fill_value=False).add_prefix("onehot_"),
    )


@pytest.mark.job(preprocessing.impute_missing_values, "odd")
def test_imputes_missing_test_values_with_train_medians(run):
    train, test = (
        run.source(f"{name}_statements").set_index("row_id")[COLUMNS]
        for name in ("train", "test")
    )
    fill_values = pd.DataFrame(
        {
            "mean_fill": train.mean(),
            "median_fill": train.median(),
            "mode_fill": train.mode().min(),
        }
    )
    assert_close(
        run.rows.query("dataset == 'test'").set_index("column_name")[
            fill_values.columns
        ],
        fill_values.fillna(0),
    )
    assert_close(
        run.parquet("test").set_index("row_id")[COLUMNS],
        test.fillna(fill_values["median_fill"].fillna(0)),
    )


@pytest.mark.job(preprocessing.polynomial_features, "odd")
def test_polynomial_features_are_products_of_latest_values(run):
    latest = run.latest("train")
    expected = [
        latest.at[customer_id, left] * latest.at[customer_id, right]
        for customer_id, left, right, _ in run.rows.values
    ]
    assert len(expected) == 15 * len(latest)
    np.testing.assert_allclose(run.rows["product"], expected)


@pytest.mark.job(streaming.stream_customer_features, "odd")
def test_streaming_statistics_match_full_history_aggregates(run):
    statistics = ["mean", "std", "min", "max", "first", "last"]
    expected = (
        read_sorted_statements(run)[COLUMNS]
        .groupby(level=0)
        .agg(statistics)
        .stack(0, future_stack=True)
        .add_suffix("_value")
    )
    assert_close(
        run.rows.set_index(["customer_id", "column_name"]).drop(columns="value_count"),
        expected,
    )
