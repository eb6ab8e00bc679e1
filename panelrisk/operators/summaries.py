"""Per-entity aggregations: the baseline and lag (first-to-last) feature sets.

Nulls and NaN are ignored per column, so ``last`` is the latest non-missing value.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, when
from pyspark.sql.types import FractionalType

from panelrisk.functions import sql
from panelrisk.operators.history import POSITION_COL, History
from panelrisk.operators.reshape import (
    COLUMN_NO_COL,
    FEATURES_COL,
    BAND_VALUE_COLS,
    VALUE_COL,
    append_features,
    from_cells,
    to_bands,
    with_features,
)
from panelrisk.schema import PanelSpec

BASELINE_STATISTICS = ("mean", "std", "min", "max", "last")
BASELINE_CATEGORY_STATISTICS = ("count", "last", "nunique")
LAG_STATISTICS = (
    "first",
    "mean",
    "std",
    "min",
    "max",
    "last",
    "last_lag_sub",
    "last_lag_div",
)
LAG_CATEGORY_STATISTICS = ("count", "first", "last", "nunique")

# Returns SQL aggregates keyed by name, with the given OVER clause (possibly empty) appended to each aggregate function.
Aggregates = Callable[[str], Mapping[str, str]]


def statistic_sql(name: str, value: str = VALUE_COL, over: str = "") -> str:
    """Return the SQL aggregate for a statistic. Spark computes aggregates shared between statistics only once."""
    first, last = (
        f"{agg_fn}({value}, IF({value} IS NULL, NULL, {POSITION_COL})){over}"
        for agg_fn in ("min_by", "max_by")
    )
    minimum = f"min({value}){over}"
    maximum = f"max({value}){over}"
    aggregates = {
        "count": f"count({value}){over}",
        "mean": f"avg({value}){over}",
        # Force 0 for constant values, where merging partial aggregates can leave floating-point error.
        "std": f"stddev_samp({value}){over} * int({minimum} < {maximum})",
        "min": minimum,
        "max": maximum,
        "sum": f"coalesce(sum({value}){over}, 0)",
        "first": first,
        "last": last,
        "last_lag_sub": f"{last} - {first}",
        "last_lag_div": sql.signed_ratio(last, first),
        # Categorical columns have low cardinality, so the set stays small regardless of history length.
        "nunique": f"bigint(size(collect_set({value}){over}))",
    }
    if name not in aggregates:
        raise ValueError(
            f"Unknown statistic {name!r}; choose from {sorted(aggregates)}"
        )
    return aggregates[name]


def aggregate_cells(
    cells_df: DataFrame, group_cols: Sequence[str], statistics: Sequence[str]
) -> DataFrame:
    """Aggregate cells to one row per group and ``column_no``, with a column per statistic."""
    return cells_df.groupBy(*group_cols, COLUMN_NO_COL).agg(
        *(F.expr(statistic_sql(name)).alias(name) for name in statistics)
    )


def summarise_bands(
    bands_df: DataFrame,
    spec: PanelSpec,
    statistics: Sequence[str],
    prefix: str = "",
    lanes: Sequence[str] = BAND_VALUE_COLS,
    finish: Callable[[str], str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Aggregate bands per entity into packed features named ``<prefix><column>_<statistic>``.

    ``lanes`` lists the value columns; cells are treated as bands with a single value column.
    ``finish`` post-processes each statistic's SQL. It is compiled here, but would be interpreted on packed features.
    The ``carry`` columns must be constant within an entity and are passed through.
    """
    aggregates = {
        f"{value_col}_{name}": statistic_sql(name, value_col)
        for value_col in lanes
        for name in statistics
    }
    agg_cols = (
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    )
    # Putting these in the first band's grouping key is cheap and, unlike an aggregate, supports any data type.
    carry_cols = (
        when(col(COLUMN_NO_COL) == 0, col(name)).alias(name) for name in carry
    )
    summary_df = bands_df.groupBy(spec.entity, COLUMN_NO_COL, *carry_cols).agg(
        *agg_cols
    )
    if finish:
        summary_df = summary_df.withColumns(
            {name: F.expr(finish(name)) for name in aggregates}
        )
    names = (
        f"{prefix}{column}_{name}"
        for column in spec.measurements
        for name in statistics
    )
    return from_cells(summary_df, spec.entity, list(aggregates), names, carry)


def aggregate_rows(
    df: DataFrame, spec: PanelSpec, build_aggregates: Aggregates
) -> DataFrame:
    return df.groupBy(spec.entity).agg(
        *(F.expr(expr).alias(name) for name, expr in build_aggregates("").items())
    )


def summarise_with_aggregates(
    history: History,
    summarise_fn: Callable[[DataFrame, list[str]], DataFrame],
    build_aggregates: Aggregates,
    with_previous: bool = False,
    same_type: bool = False,
) -> DataFrame:
    """Return the packed features from ``summarise_fn(df, carry)``, plus a column for each per-entity aggregate.

    For unsplit entities the aggregates run as window functions and are passed through the bands, so both share one scan
    and one shuffle. Split entities are too large for a window, so their aggregates scan the few columns they need separately.
    With ``same_type``, the aggregates are packed into one array, since Spark skips whole-stage codegen above 100 fields.
    """
    entity = history.spec.entity

    def summarise_with_window(df: DataFrame) -> DataFrame:
        window_exprs = build_aggregates(f" OVER (PARTITION BY {sql.quote(entity)})")
        if same_type:
            carry_sql = sql.array(window_exprs.values())
            columns = [
                get("_others", index).alias(name)
                for index, name in enumerate(window_exprs)
            ]
        else:
            fields = ", ".join(
                f"{expr} AS {sql.quote(name)}" for name, expr in window_exprs.items()
            )
            carry_sql = f"struct({fields})"
            columns = ["_others.*"]
        summary_df = summarise_fn(
            df.selectExpr("*", f"{carry_sql} AS _others"), ["_others"]
        )
        return summary_df.select(entity, FEATURES_COL, *columns)

    def summarise_with_join(df: DataFrame) -> DataFrame:
        return summarise_fn(df, []).join(
            aggregate_rows(history.split, history.spec, build_aggregates).hint("merge"),
            entity,
        )

    return (history.with_previous() if with_previous else history).summarise(
        summarise_with_window, for_split=summarise_with_join
    )


def history_features(
    statements: DataFrame,
    spec: PanelSpec,
    statistics: Sequence[str] = BASELINE_STATISTICS,
    category_statistics: Sequence[str] = BASELINE_CATEGORY_STATISTICS,
    cost: int = 1,
) -> DataFrame:
    """Return one row per entity, with packed measurement statistics and a column per categorical statistic.

    The defaults give the baseline feature set, 918 features for card statements. Use ``unpack`` for wide format.
    For very short histories the output is larger than the input; increase ``cost`` to get smaller tasks.
    """
    history = History.of(statements, spec, cost)
    fractional_cols = {
        field.name
        for field in statements.schema
        if isinstance(field.dataType, FractionalType)
    }

    def summarise_measurements(df: DataFrame, carry: list[str]) -> DataFrame:
        return summarise_bands(
            to_bands(df, [spec.entity, POSITION_COL, *carry]),
            spec,
            statistics,
            carry=carry,
        )

    def normalise_category(column: str) -> str:
        # Adding zero normalises -0.0 to 0.0, so that they count as one category value.
        return (
            f"({sql.present(sql.quote(column))} + 0)"
            if column in fractional_cols
            else sql.quote(column)
        )

    def build_category_aggregates(over: str) -> dict[str, str]:
        pairs = product(spec.categories, category_statistics)
        return {
            f"{column}_{name}": statistic_sql(name, normalise_category(column), over)
            for column, name in pairs
        }

    if spec.categories and category_statistics:
        return summarise_with_aggregates(
            history, summarise_measurements, build_category_aggregates
        )
    return history.summarise(partial(summarise_measurements, carry=[]))


def lag_features(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute the baseline set plus first values and first-to-last changes: 1,460 features for card statements."""
    return history_features(statements, spec, LAG_STATISTICS, LAG_CATEGORY_STATISTICS)


def latest_measurements(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return each entity's latest non-missing value of every measurement, packed under the original column names."""
    latest_df = history_features(statements, spec.only(spec.measurements), ["last"])
    return with_features(latest_df, col(FEATURES_COL), spec.measurements)


def category_feature_names(
    spec: PanelSpec, statistics: Sequence[str] = BASELINE_CATEGORY_STATISTICS
) -> list[str]:
    return [f"{column}_{name}" for column in spec.categories for name in statistics]


def pack_category_features(baseline_df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Move a baseline table's categorical features into ``features``, dictionary-encoding string values."""
    names = category_feature_names(spec)
    codes = {f"{column}_last": dictionary for column, dictionary in spec.codes.items()}
    numeric_exprs = (
        sql.encode(sql.quote(name), codes[name]) if name in codes else sql.quote(name)
        for name in names
    )
    return append_features(baseline_df, F.expr(sql.array(numeric_exprs)), names).drop(
        *names
    )
