"""Jobs that derive statement-level features without aggregating by customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrisk.operators import sequences
from panelrisk.operators.blocks import category_codes
from panelrisk.operators.history import History
from panelrisk.operators.reshape import VALUE_COL, column_name, unpivot_features
from panelrisk.plans.catalog import job
from panelrisk.schema import MEASUREMENTS, STATEMENTS
from panelrisk.session import resolve_output_folder
from panelrisk.sources.tables import union_per_dataset, read_statements, write_table


def _load_history(
    spark: SparkSession, data_dir: str, dataset: str, cost: int = 1
) -> History:
    return History.of(
        read_statements(spark, data_dir, dataset), STATEMENTS.only(MEASUREMENTS), cost
    )


@job
def statement_differences(
    spark: SparkSession, data_dir: str, dataset: str = "train"
) -> DataFrame:
    """Compute the change in each denoised measurement since the customer's previous statement.

    No row is emitted for a customer's first statement, or when the value is missing from either statement.
    """
    differences_df = sequences.differences(_load_history(spark, data_dir, dataset))
    return differences_df.select(
        *STATEMENTS.keys, column_name(MEASUREMENTS), "difference"
    )


@job
def statement_percentiles(
    spark: SparkSession, data_dir: str, dataset: str = "train"
) -> DataFrame:
    """Compute each denoised value's percentile rank within the customer's history and within its statement month.

    Together, the two ranks distinguish customer-specific changes from population-wide shifts.
    """
    history = _load_history(spark, data_dir, dataset, sequences.PERCENTILE_COST)
    ranked_df = sequences.percentiles(history).withColumnRenamed(
        VALUE_COL, "denoised_value"
    )
    value_cols = ("denoised_value", "own_percentile", "month_percentile")
    return ranked_df.select(*STATEMENTS.keys, column_name(MEASUREMENTS), *value_cols)


@job
def statement_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode statements with a named 0/1 column per category code seen in train, regardless of frequency.

    Writes ``train`` and ``test`` with the same columns. Returns one row per statement and non-zero indicator.
    """
    folder = resolve_output_folder(spark, output_dir, "indicators")
    codes = category_codes(read_statements(spark, data_dir), STATEMENTS)

    def encode_dataset(dataset: str) -> DataFrame:
        indicators_df = sequences.indicators(
            read_statements(spark, data_dir, dataset), STATEMENTS, codes
        )
        unpivoted_df = unpivot_features(
            write_table(indicators_df, f"{folder}/{dataset}"), STATEMENTS.keys
        )
        return unpivoted_df.filter("feature_value = 1").drop("feature_value")

    return union_per_dataset(spark, encode_dataset)
