"""Jobs that profile the statements, labels and input model predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.operators import profile, sketches
from panelrisk.operators.cleaning import nan_to_null
from panelrisk.operators.correlation import pairwise_correlations
from panelrisk.operators.distributions import distribution_shift
from panelrisk.operators.history import History
from panelrisk.operators.ordering import top_rows
from panelrisk.plans.catalog import job
from panelrisk.schema import (
    CUSTOMER,
    MEASUREMENTS,
    MODEL,
    PREDICTION,
    STATEMENTS,
    family,
)
from panelrisk.sources.tables import (
    DATASETS,
    union_per_dataset,
    read_statements,
    read_table,
    spread,
    tagged_union,
)


@job
def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, customer count, history lengths and date range of the train and test statements."""
    return union_per_dataset(
        spark,
        lambda dataset: profile.panel_overview(
            read_statements(spark, data_dir, dataset), STATEMENTS
        ),
    )


@job
def preview_statements(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Preview key and payment columns of the first train statements, ordered deterministically by customer and date."""
    columns = [*STATEMENTS.keys, *family(MEASUREMENTS, "p_")]
    statements_df = nan_to_null(read_statements(spark, data_dir).select(*columns))
    return top_rows(
        statements_df, [CUSTOMER, STATEMENTS.time, STATEMENTS.tiebreak], rows
    ).select("position", *columns)


@job
def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and NaNs in every column of the statement and label tables."""
    table_names = ("train_statements", "test_statements", "train_labels")
    return tagged_union(
        {
            name: profile.missing_counts(read_table(spark, data_dir, name))
            for name in table_names
        },
        "table_name",
    )


@job
def describe_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, mean, standard deviation and range of every numeric statement column."""
    return union_per_dataset(
        spark,
        lambda dataset: profile.describe(
            read_statements(spark, data_dir, dataset), STATEMENTS.numeric_columns
        ),
    )


@job
def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, cardinality and mode of every categorical column."""
    return union_per_dataset(
        spark,
        lambda dataset: profile.category_summary(
            read_statements(spark, data_dir, dataset), STATEMENTS.categories
        ),
    )


@job
def category_level_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each category level, and therefore its one-hot column, occurs in train, test or both."""
    return profile.compare_category_levels(
        *(read_statements(spark, data_dir, dataset) for dataset in DATASETS), STATEMENTS
    )


@job
def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class distribution, both as sampled and corrected for the 20x downsampling of non-defaults."""
    return profile.label_distribution(read_table(spark, data_dir, "train_labels"))


@job
def score_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Compute an equal-width histogram of each model's input predictions to compare their scales and ties."""
    histogram_df = profile.histogram(
        read_table(spark, data_dir, "model_predictions"), PREDICTION, MODEL, bins
    )
    return histogram_df.withColumnRenamed("count", "prediction_count")


@job
def measurement_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measurements in the train statements to find redundant columns."""
    correlations_df = pairwise_correlations(
        spread(read_statements(spark, data_dir)), MEASUREMENTS
    )
    return correlations_df.withColumn("correlation", F.round("correlation", 6))


@job
def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's distribution drift between the train period and the later test period."""
    train_df, test_df = (
        spread(read_statements(spark, data_dir, dataset)) for dataset in DATASETS
    )
    return distribution_shift(train_df, test_df, MEASUREMENTS)


@job
def approx_measurement_quantiles(
    spark: SparkSession,
    data_dir: str,
    percent_points: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate medians and tail quantiles of every measurement, to a rank error of 0.1%, in one scan."""
    return sketches.approximate_quantiles(
        spread(read_statements(spark, data_dir)), MEASUREMENTS, percent_points
    )


@job
def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every statement column to distinguish keys, measurements and categories."""
    tables = {
        dataset: spread(read_statements(spark, data_dir, dataset))
        for dataset in DATASETS
    }
    return tagged_union(
        {
            dataset: sketches.approximate_distinct_counts(df)
            for dataset, df in tables.items()
        }
    )


@job
def approx_month_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate within-month percentiles of each train customer's latest values; cheaper than exact monthly ranks."""
    history = History.of(
        read_statements(spark, data_dir), STATEMENTS.only(MEASUREMENTS)
    )
    return sketches.approximate_month_percentiles(history)
