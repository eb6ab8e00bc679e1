"""Approximate data profiling with mergeable sketches: one scan, with a shuffle size independent of the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    max_by,
    posexplode,
    xxhash64,
)

from panelrisk.functions import sql
from panelrisk.functions.dates import month_start, year_month
from panelrisk.functions.numbers import literal_array
from panelrisk.operators.cleaning import floating_columns
from panelrisk.operators.history import POSITION_COL, History
from panelrisk.operators.ordering import with_count_below
from panelrisk.operators.reshape import (
    COLUMN_NO_COL,
    VALUE_COL,
    as_features,
    column_name,
    reindex_by_column,
    melt,
    to_cells,
)
from panelrisk.operators.skew import join_lookup
from panelrisk.session import materialise_with_settings

# Above this many groups per task, Spark falls back from in-memory hash aggregation to sorting every row.
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 8192
}
# Sketch sizes. With 99% confidence the rank errors are below 0.02% and 0.15%, and the count error below 2.1%.
_FINE_SKETCH_SIZE = 16_384
_MONTH_SKETCH_SIZE = 2_048
_DISTINCT_SKETCH_BITS = 14
_GRID_POINTS = 511


def sketch_cells(
    cells_df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Apply sketch aggregates to the non-null values of each group and column, and materialise the small result."""
    sketch_df = (
        cells_df.filter(col(VALUE_COL).isNotNull())
        .groupBy(*group_cols, COLUMN_NO_COL)
        .agg(*aggregates)
    )
    return materialise_with_settings(sketch_df, _HASH_AGGREGATE_CONF)


def quantile_sketch(
    probabilities: Sequence[float], size: int = _FINE_SKETCH_SIZE
) -> Column:
    """Build an aggregate that estimates quantiles with a KLL sketch. Exact for up to ``size`` values."""
    return kll_sketch_get_quantile_double(
        kll_sketch_agg_double(VALUE_COL, size), literal_array(probabilities)
    )


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact ``value_count`` and an ``estimate``, always an observed value, per column and percentile."""
    estimates = quantile_sketch([percentile / 100 for percentile in percentiles]).alias(
        "estimates"
    )
    sketch_df = sketch_cells(
        melt(df, columns), [], count("*").alias("value_count"), estimates
    )
    return (
        reindex_by_column(sketch_df, columns, ["value_count"])
        .select(
            "*",
            posexplode(literal_array(percentiles, "int")).alias(
                "place", "percent_point"
            ),
        )
        .selectExpr(
            "column_name",
            "percent_point",
            "value_count",
            "estimates[place] AS estimate",
        )
    )


def approximate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact ``value_count`` and a HyperLogLog ``distinct_estimate`` for each column, of any type."""
    float_cols = floating_columns(df)
    other_cols = [name for name in df.columns if name not in float_cols]
    # Hash other types to 53 bits, which a double represents exactly, so they can share an array with the floats.
    hash_exprs = (
        f"IF({name} IS NULL, NULL, double(shiftright(xxhash64({name}), 11)))"
        for name in map(sql.quote, other_cols)
    )
    values = expr(sql.array([*map(sql.quote, float_cols), *hash_exprs]))
    cells_df = to_cells(df.select(as_features(values, float_cols + other_cols)))
    # Adding zero normalises -0.0 to 0.0.
    estimate = hll_sketch_estimate(
        hll_sketch_agg(xxhash64(col(VALUE_COL) + 0), _DISTINCT_SKETCH_BITS)
    )
    sketch_df = sketch_cells(
        cells_df,
        [],
        count("*").alias("value_count"),
        estimate.alias("distinct_estimate"),
    )
    return reindex_by_column(
        sketch_df, float_cols + other_cols, ["value_count", "distinct_estimate"]
    )


def approximate_month_percentiles(history: History) -> DataFrame:
    """Estimate, to within 0.01, the percentile of each entity's latest values among their month's statements.

    The latest values are ranked against a grid of evenly spaced quantiles computed per month and column.
    """
    spec = history.spec
    month = month_start(spec.time).alias("month")
    probabilities = [(point + 0.5) / _GRID_POINTS for point in range(_GRID_POINTS)]
    grid = quantile_sketch(probabilities, _MONTH_SKETCH_SIZE).alias("grid")
    grids_df = sketch_cells(
        to_cells(history.rows, [month]),
        ["month"],
        count("*").alias("value_count"),
        grid,
    )

    latest_df = history.summarise(
        lambda df: to_cells(df, [spec.entity, POSITION_COL, month])
        .filter(col(VALUE_COL).isNotNull())
        .groupBy(spec.entity, COLUMN_NO_COL)
        .agg(
            max_by(VALUE_COL, POSITION_COL).alias("last_value"),
            F.max("month").alias("month"),
        )
    )
    joined_df = join_lookup(
        latest_df, grids_df, ["month", COLUMN_NO_COL], row_width=_GRID_POINTS
    )
    joined_df = with_count_below(joined_df, "below", "grid", "last_value", _GRID_POINTS)
    joined_df = with_count_below(
        joined_df, "at_most", "grid", "last_value", _GRID_POINTS, or_equal=True
    )
    # The average-rank percentile is the midpoint of the fractions < and <= the value, plus half a rank.
    estimate = (col("below") + col("at_most")) / (2 * _GRID_POINTS) + 0.5 / col(
        "value_count"
    )
    return joined_df.select(
        spec.entity,
        column_name(spec.measurements),
        year_month("month").alias("year_month"),
        "last_value",
        least(estimate, lit(1.0)).alias("percentile_estimate"),
    )
