"""Running totals, row numbers and ranks over groups of any size.

A window function sorts each group in a single task. These operators range-partition the data instead,
apply a window within each partition, and add the totals of the preceding partitions as an offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from panelrisk.operators.skew import join_lookup
from panelrisk.session import materialise


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add each expression's running total ``<name>`` (including the current row) and group total ``<name>_total``.

    The sort key must be unique within each group, and the summed values must not be null.
    """
    # Wrap the group key in a struct so that null keys and ungrouped input need no special handling.
    staged_df = df.withColumns({**sum_exprs, "_group": struct(*group or [lit(0)])})
    # Every job resamples the range boundaries, so materialise the partitions before reading them twice.
    partitioned_df = materialise(
        staged_df.repartitionByRange(*group, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )

    base_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = base_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = base_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*(F.sum(name).alias(name) for name in sum_exprs))
        .select(
            "_group",
            "_range",
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"_before_{name}"
                )
                for name in sum_exprs
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_exprs
            ),
        )
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(offsets_df, ["_group", "_range"])
        .withColumns(
            {
                name: F.sum(name).over(running_window) + col(f"_before_{name}")
                for name in sum_exprs
            }
        )
        .drop("_group", "_range", *(f"_before_{name}" for name in sum_exprs))
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], group: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive 1-based row number as ``position`` and the group size as ``position_total``."""
    return running_totals(df, order_by, {"position": lit(1)}, group)


def rank_table(df: DataFrame, value: str, group: Sequence[str] = ()) -> DataFrame:
    """Build a lookup table of ``frequency``, ``rank`` and ``percentile`` per group and distinct non-null value.

    Ranks ascend from 1 and ties share their average rank; the percentile is the rank divided by the
    group's non-null count. This differs from both ``percent_rank`` and ``cume_dist``.
    """
    counts_df = (
        df.filter(col(value).isNotNull())
        .groupBy(*group, value)
        .agg(F.count("*").alias("frequency"))
    )
    cumulative_df = running_totals(
        counts_df, [value], {"at_most": col("frequency")}, group
    )
    rank = col("at_most") - (col("frequency") - 1) / 2
    percentile = rank / col("at_most_total")
    return materialise(
        cumulative_df.select(
            *group,
            value,
            "frequency",
            rank.alias("rank"),
            percentile.alias("percentile"),
        )
    )


def attach_ranks(
    df: DataFrame, ranks_df: DataFrame, value: str, group: Sequence[str] = (), **options
) -> DataFrame:
    """Look up ``rank`` and ``percentile``, passing ``options`` to ``join_lookup``; both are null for a null value."""
    return join_lookup(
        df, ranks_df, [*group, value], "left", frequency="frequency", **options
    ).drop("frequency")


def with_average_rank(
    df: DataFrame, value: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``rank`` and ``percentile`` within its group, handling skew from heavily tied values."""
    return attach_ranks(df, rank_table(df, value, group), value, group)


def top_rows(df: DataFrame, order_by: Sequence[Column | str], count: int) -> DataFrame:
    """Return the top ``count`` rows by a unique sort key, with their ``position``. Each task keeps only its local top N."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.withColumn("position", row_number().over(Window.orderBy(*order_by)))


def with_count_below(
    df: DataFrame,
    output_col: str,
    edges: str,
    value: str,
    max_edges: int,
    or_equal: bool = False,
) -> DataFrame:
    """Add the number of elements in the sorted array ``edges`` that are below ``value``, using binary search.

    Each search step is a separate projection, so Spark uses code generation rather than interpreted evaluation.
    """
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(max_edges.bit_length())):
        step = 1 << power
        is_below = f"get({edges}, {output_col} + {step - 1}) {'<=' if or_equal else '<'} {value}"
        df = df.withColumn(
            output_col, expr(f"IF({is_below}, {output_col} + {step}, {output_col})")
        )
    return df
