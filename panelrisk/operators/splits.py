"""Exact-size folds, holdouts and samples for rows with a unique key, by default the customer.

Rows are ordered by a seeded hash of their key, so a split depends only on the keys and the seed, not
on row order, partitioning or task retries. Split the keys first, then join wide tables to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, try_divide, when, xxhash64

from panelrisk.functions.numbers import fraction_of_count
from panelrisk.operators.ordering import with_position
from panelrisk.operators.skew import join_lookup
from panelrisk.schema import CUSTOMER, FOLD, TARGET
from panelrisk.session import materialise

IS_HOLDOUT_COL = "is_holdout"


def _with_random_order(
    df: DataFrame, key_cols: Sequence[str], salt: str, seed: int, *strata: str
) -> DataFrame:
    """Add positions in seeded hash order. The salt keeps, say, a sample independent of a holdout with the same seed."""
    return with_position(
        df, [*strata, xxhash64(lit(f"{salt}:{seed}"), *key_cols), *key_cols]
    )


def _finish(ordered_df: DataFrame, name: str, value: Column) -> DataFrame:
    return ordered_df.withColumn(name, value).drop("position", "position_total")


def with_folds(
    df: DataFrame,
    num_folds: int = 5,
    seed: int = 42,
    stratify_by: str | None = None,
    key_cols: Sequence[str] = (CUSTOMER,),
) -> DataFrame:
    """Add a zero-based ``fold`` column. Fold sizes differ by at most one, overall and within each stratum."""
    ordered_df = _with_random_order(
        df, key_cols, "folds", seed, *([stratify_by] if stratify_by else [])
    )
    return _finish(ordered_df, FOLD, ((col("position") - 1) % num_folds).cast("int"))


def with_holdout_flag(
    df: DataFrame,
    fraction: float = 0.2,
    seed: int = 42,
    key_cols: Sequence[str] = (CUSTOMER,),
) -> DataFrame:
    """Add ``is_holdout``, true for the given fraction of rows, with the row count rounded up."""
    is_holdout = col("position") <= fraction_of_count(
        "position_total", fraction, round_up=True
    )
    return _finish(
        _with_random_order(df, key_cols, "holdout", seed), IS_HOLDOUT_COL, is_holdout
    )


def split_train_holdout(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into training and holdout sets on ``is_holdout``."""
    return df.filter(~col(IS_HOLDOUT_COL)), df.filter(col(IS_HOLDOUT_COL))


def exact_sample(
    df: DataFrame,
    fraction: float,
    seed: int = 42,
    key_cols: Sequence[str] = (CUSTOMER,),
) -> DataFrame:
    """Sample the given fraction of rows without replacement, with the row count rounded down."""
    ordered_df = _with_random_order(df, key_cols, "sample", seed)
    return ordered_df.filter(
        col("position") <= fraction_of_count("position_total", fraction)
    ).drop("position", "position_total")


def with_ordered_split(df: DataFrame, train_fraction: float = 0.7) -> DataFrame:
    """Add ``position`` in key order, and ``side``: 'train' for the leading fraction of rows, otherwise 'test'.

    The cutoff is computed in double precision and rounded down.
    """
    is_train = col("position") <= floor(col("position_total") * float(train_fraction))
    split_label = when(is_train, "train").otherwise("test")
    return (
        with_position(df, [CUSTOMER])
        .withColumn("side", split_label)
        .drop("position_total")
    )


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Add ``class_size`` and a ``weight`` such that all classes have equal total weight and weights sum to the row count."""
    class_sizes_df = materialise(df.groupBy(TARGET).agg(count("*").alias("class_size")))
    total_rows, num_classes = class_sizes_df.agg(
        F.sum("class_size"), count("*")
    ).first()
    weights_df = class_sizes_df.withColumn(
        "weight", try_divide(lit(total_rows or 0), col("class_size") * num_classes)
    )
    return join_lookup(df, weights_df, [TARGET]).select(
        *df.columns, "class_size", "weight"
    )
