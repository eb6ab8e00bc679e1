"""Test that sketch estimates stay within their documented error bounds."""

import numpy as np
import pytest

from panelrisk.operators import sketches
from panelrisk.operators.reshape import melt
from panelrisk.plans.profiling import jobs
from panelrisk.schema import MEASUREMENTS
from tests.support import on_sample_and_odd_tables


def assert_quantiles(estimates, table):
    for name, percentile, count, estimate in estimates.itertuples(index=False):
        values = table[name].dropna().to_numpy()
        quantile = percentile / 100
        assert count == len(values)
        assert estimate in values if count else np.isnan(estimate)
        assert (values < estimate).sum() <= (quantile + 0.001) * count + 1
        assert (values <= estimate).sum() >= (quantile - 0.001) * count - 1


@pytest.fixture(scope="module")
def large(spark):
    """Return a DataFrame with far more values than a sketch can retain."""
    return spark.range(300_000).selectExpr(
        "exp(randn(1)) AS skewed", "IF(id % 3 = 0, NULL, double(id % 7)) AS tied"
    )


@on_sample_and_odd_tables(jobs.approx_measurement_quantiles)
def test_quantiles(run, data):
    assert len(run.rows) == 7 * len(MEASUREMENTS)
    assert_quantiles(run.rows, run.source("train_statements"))


def test_quantiles_on_large_table(large):
    estimates = sketches.approximate_quantiles(large, large.columns, [1, 50, 99])
    assert_quantiles(estimates.toPandas(), large.toPandas())


@on_sample_and_odd_tables(jobs.approx_distinct_profile)
def test_distinct_counts(run, data):
    for dataset in ("train", "test"):
        table = run.source(f"{dataset}_statements")
        actual = (
            run.rows[run.rows["dataset"] == dataset]
            .set_index("column_name")
            .loc[table.columns]
        )
        exact = table.nunique()
        assert (actual["value_count"] == table.count()).all()
        assert (
            (actual["distinct_estimate"] - exact).abs()
            <= np.maximum(0.05 * exact, 2) * (exact > 0)
        ).all()


@on_sample_and_odd_tables(jobs.approx_month_percentiles)
def test_month_percentiles(run, data):
    statements = run.source("train_statements").sort_values(["s_2", "row_id"])
    statements["year_month"] = statements["s_2"].astype(str).str[:7]
    long_df = statements.melt(
        ["customer_id", "year_month"], MEASUREMENTS, "column_name", "last_value"
    ).dropna()
    long_df["percentile"] = long_df.groupby(["year_month", "column_name"])[
        "last_value"
    ].rank(pct=True)
    expected = long_df.groupby(["customer_id", "column_name"]).last()

    actual = run.rows.set_index(["customer_id", "column_name"]).sort_index()
    assert actual[["year_month", "last_value"]].equals(
        expected[["year_month", "last_value"]]
    )
    assert (actual["percentile_estimate"] - expected["percentile"]).abs().max() <= 0.01
    estimates = actual.sort_values("last_value").groupby(["year_month", "column_name"])[
        "percentile_estimate"
    ]
    assert estimates.diff().min() >= 0
