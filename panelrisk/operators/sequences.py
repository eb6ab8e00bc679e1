"""Statement-level features: the differences, percentiles and one-hot indicators that the feature blocks aggregate.

These preserve each history as a sequence, for sequence models and for tracing an aggregated feature back to
its source statements. Values are denoised in the same way as in the feature blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, posexplode_outer, rank

from panelrisk.functions import sql
from panelrisk.functions.dates import month_start
from panelrisk.operators.blocks import category_code, denoised_cells, difference
from panelrisk.operators.history import History
from panelrisk.operators.ordering import attach_ranks, rank_table, with_average_rank
from panelrisk.operators.reshape import COLUMN_NO_COL, FEATURES_COL, VALUE_COL
from panelrisk.schema import PanelSpec

# The history ``cost`` to use for ``percentiles``, which sorts one row per value, each with all its key columns.
PERCENTILE_COST = 16


def differences(history: History) -> DataFrame:
    """Compute the ``difference`` from the entity's previous statement per statement and ``column_no``, dropping nulls."""
    spec = history.spec
    cells_df = history.with_previous().rows.select(
        "*", posexplode_outer(FEATURES_COL).alias(COLUMN_NO_COL, VALUE_COL)
    )
    diff_df = cells_df.select(
        *spec.keys, COLUMN_NO_COL, difference(COLUMN_NO_COL, spec).alias("difference")
    )
    return diff_df.filter(col("difference").isNotNull())


def percentiles(history: History) -> DataFrame:
    """Return each non-null ``value`` with its ``own_percentile`` in the entity's history and its ``month_percentile``.

    A percentile is the average rank divided by the value count. Unsplit histories are ranked with a window in one task.
    Split histories and months are too large for that, so their distinct values are ranked and joined back.
    """
    spec = history.spec
    month = month_start(spec.time).alias("month")
    entity_keys = [spec.entity, COLUMN_NO_COL]
    month_keys = ["month", COLUMN_NO_COL]

    def to_non_null_cells(df: DataFrame) -> DataFrame:
        return denoised_cells(df, spec, [spec.tiebreak, spec.time, month]).filter(
            col(VALUE_COL).isNotNull()
        )

    month_ranks_df = rank_table(
        to_non_null_cells(history.ungrouped_rows), VALUE_COL, month_keys
    ).drop("rank")
    month_ranks_df = month_ranks_df.withColumnRenamed("percentile", "month_percentile")

    def rank_by_window(df: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy(*entity_keys).orderBy(VALUE_COL)
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        average_rank = (rank().over(rank_window) + count("*").over(rank_window)) / 2
        ranked_df = attach_ranks(
            to_non_null_cells(df),
            month_ranks_df,
            VALUE_COL,
            month_keys,
            rejoin=history.rejoin,
        )
        return ranked_df.withColumn(
            "percentile", average_rank / count("*").over(full_window)
        )

    def rank_by_lookup(df: DataFrame) -> DataFrame:
        return attach_ranks(
            with_average_rank(to_non_null_cells(df), VALUE_COL, entity_keys).drop(
                "rank"
            ),
            month_ranks_df,
            VALUE_COL,
            month_keys,
        )

    ranked_df = history.summarise(rank_by_window, for_split=rank_by_lookup)
    return ranked_df.select(
        *spec.keys,
        COLUMN_NO_COL,
        VALUE_COL,
        col("percentile").alias("own_percentile"),
        "month_percentile",
    )


def indicators(
    statements: DataFrame, spec: PanelSpec, codes: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Return the keys and a one-hot column ``onehot_<category>_<code>`` per code. Null or unknown codes give all zeros."""
    one_hot_exprs = (
        f"tinyint({category_code(name, spec)} <=> {code}) AS {sql.quote(f'onehot_{name}_{code}')}"
        for name in spec.categories
        for code in codes[name]
    )
    return statements.selectExpr(*map(sql.quote, spec.keys), *one_hot_exprs)
