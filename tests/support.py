"""Shared test helpers: job results, DuckDB queries, table assertions and reference metric implementations."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from panelrisk.operators.reshape import pack
from panelrisk.plans.catalog import Job
from panelrisk.schema import MEASUREMENTS


@dataclass
class Run:
    """The input tables, result and output files of a job run."""

    data_dir: str
    table: pa.Table
    folder: Path

    @cached_property
    def rows(self) -> pd.DataFrame:
        return self.table.to_pandas()

    def source(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(f"{self.data_dir}/{name}.parquet")

    def latest(self, dataset: str) -> pd.DataFrame:
        """Return the latest non-missing value of every measurement for each customer."""
        statements = self.source(f"{dataset}_statements").sort_values(["s_2", "row_id"])
        return statements.groupby("customer_id")[list(MEASUREMENTS)].last()

    @cached_property
    def targets(self) -> pd.Series:
        """The binary labels of customers that have training statements."""
        labels = (
            self.source("train_labels").set_index("customer_id")["target"].sort_index()
        )
        return labels[
            labels.isin([0, 1])
            & labels.index.isin(self.source("train_statements")["customer_id"])
        ]

    def parquet(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(self.folder / name)

    def csv(self, name: str) -> pd.DataFrame:
        parts = [
            pd.read_csv(path, float_precision="round_trip")
            for path in sorted((self.folder / name).glob("*.csv"))
        ]
        return pd.concat(
            [part for part in parts if len(part)] or parts, ignore_index=True
        )

    def json(self, name: str) -> dict | list:
        return json.loads((self.folder / name).read_text())


def on_sample_and_odd_tables(job: Job) -> pytest.MarkDecorator:
    """Parametrize a test that takes ``run`` and ``data`` to run the job on the sample and edge-case datasets."""
    cases = [
        pytest.param(dataset, marks=pytest.mark.job(job, dataset))
        for dataset in ("medium", "odd")
    ]
    return pytest.mark.parametrize("data", cases)


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with every Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.read_parquet(str(files)).create_view(table_path.stem)
        return conn.sql(query).to_arrow_table()


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance; null and NaN are distinct."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        column.name for column in actual.schema if not pa.types.is_floating(column.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_columns])
        for table in (actual, expected)
    )
    for name in actual.schema.names:
        actual_values, expected_values = (
            table[name].to_numpy(zero_copy_only=False) for table in (actual, expected)
        )
        matches = (
            actual[name].is_null().to_numpy() == expected[name].is_null().to_numpy()
        )
        matches &= (
            (actual_values == expected_values)
            if name in exact_columns
            else np.isclose(actual_values, expected_values, rtol=1e-9, atol=1e-9)
        )
        matches |= (
            actual[name].is_null().to_numpy() & expected[name].is_null().to_numpy()
        )
        mismatches = [
            table.take(np.flatnonzero(~matches)[:3]).to_pylist()
            for table in (actual, expected)
        ]
        assert (
            matches.all()
        ), f"{(~matches).sum()} rows differ in {name}: {mismatches[0]} != {mismatches[1]}"


def assert_close(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert that two DataFrames are equal within a floating-point tolerance, ignoring row and column order."""
    actual, expected = (df.astype(float).sort_index() for df in (actual, expected))
    options = {
        "check_like": True,
        "check_names": False,
        "check_index_type": False,
        "rtol": 1e-9,
        "atol": 1e-9,
    }
    pd.testing.assert_frame_equal(actual, expected, **options)


def packed(spark: SparkSession, features: pd.DataFrame, **extra_columns) -> DataFrame:
    """Pack numeric columns into a feature DataFrame with a sequential ``customer_id`` and any extra columns."""
    pdf = features.assign(
        customer_id=[f"c{i:05}" for i in range(len(features))], **extra_columns
    )
    return pack(
        spark.createDataFrame(pdf),
        list(features.columns),
        ["customer_id", *extra_columns],
    )


def file_modification_times(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def auc(targets, predictions) -> float:
    """Compute ROC AUC as the fraction of correctly ranked (default, non-default) pairs, counting ties as half."""
    targets = np.asarray(targets)
    ranks = pd.Series(np.asarray(predictions)).rank().to_numpy()
    positives = targets.sum()
    return (ranks[targets == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(targets) - positives)
    )


def risk_score(scores: pd.DataFrame) -> float:
    """Compute the reference weighted risk score from the ``customer_id``, ``target`` and ``prediction`` columns."""

    def compute_gini_and_capture_rate(sort_columns: list[str]) -> tuple[float, float]:
        targets = scores.sort_values(sort_columns, ascending=False)["target"].to_numpy()
        weights = np.where(targets == 0, 20, 1)
        gini = (
            weights
            * (targets.cumsum() / targets.sum() - weights.cumsum() / weights.sum())
        ).sum()
        return (
            gini,
            targets[weights.cumsum() <= int(0.04 * weights.sum())].sum()
            / targets.sum(),
        )

    gini, capture_rate = compute_gini_and_capture_rate(["prediction", "customer_id"])
    return (gini / compute_gini_and_capture_rate(["target"])[0] + capture_rate) / 2


def network_scores(weights: pd.DataFrame, values: pd.DataFrame) -> pd.Series:
    """Run a reference forward pass through a saved network, one weight at a time."""
    for _, layer in weights.groupby("layer"):
        weighted_sums = dict.fromkeys(layer["to_unit"], 0.0)
        for edge in layer.itertuples():
            weighted_sums[edge.to_unit] += edge.weight * (
                1 if edge.from_unit == "bias" else values.get(edge.from_unit, 0)
            )
        values = pd.DataFrame(weighted_sums).clip(lower=0)
    return (1 + np.tanh(weighted_sums["score"] / 2)) / 2
