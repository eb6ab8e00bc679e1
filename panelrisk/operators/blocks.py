"""Feature blocks over denoised statements: summary statistics, differences, ranks and one-hot category features.

Each block takes a ``History`` of raw statements, full or recent, and returns packed features with one row
per entity. Measurements are denoised inline: floored to hundredths, with missing values in the panel's
``zero_filled`` columns filled with 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    posexplode_outer,
    try_divide,
    when,
)

from panelrisk.functions import sql
from panelrisk.functions.dates import month_start
from panelrisk.functions.numbers import literal_array
from panelrisk.operators.history import POSITION_COL, PREVIOUS_COL, History
from panelrisk.operators.ordering import attach_ranks, rank_table
from panelrisk.operators.reshape import (
    COLUMN_NO_COL,
    FEATURES_COL,
    BAND_VALUE_COLS,
    VALUE_COL,
    as_features,
    feature_names,
    from_cells,
    to_bands,
    to_cells,
)
from panelrisk.operators.skew import broadcast_max_rows
from panelrisk.operators.summaries import (
    Aggregates,
    aggregate_rows,
    statistic_sql,
    summarise_bands,
    summarise_with_aggregates,
)
from panelrisk.schema import PanelSpec

FULL_STATISTICS = ("mean", "std", "min", "max", "sum", "last")
# Recent blocks omit "last" because it would duplicate the full history's last value.
RECENT_STATISTICS = ("mean", "std", "min", "max", "sum")
# Statistics are stored as integer multiples of this step.
QUANTISATION_STEP = 0.01
# Maximum total category cardinality. More levels suggest a non-categorical column and make the table too wide to store.
MAX_INDICATORS = 5_000


def _quantise_statistic(value: str) -> str:
    """Return SQL that quantises a statistic, rounding first so floating-point error cannot shift it by a step."""
    return sql.force_codegen_split(
        f"try_cast({sql.floor_divide(sql.round_half_up(value, 6), QUANTISATION_STEP)} AS BIGINT)"
    )


def _denoise_value(value: str, index: str, spec: PanelSpec) -> Column:
    """Denoise ``value`` for the measurement at ``index``. Both arguments are SQL expressions."""
    fill_values = literal_array(
        0 if name in spec.zero_filled else None for name in spec.measurements
    )
    return coalesce(F.expr(sql.quantise(value)), get(fill_values, F.expr(index)))


def denoised_cells(
    df: DataFrame, spec: PanelSpec, keep_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot ``History`` rows into denoised cells, keeping the entity and position."""
    return to_cells(df, [spec.entity, POSITION_COL, *keep_cols]).withColumn(
        VALUE_COL, _denoise_value(VALUE_COL, COLUMN_NO_COL, spec)
    )


def denoised_bands(
    df: DataFrame, spec: PanelSpec, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Reshape ``History`` rows into denoised bands, keeping the entity and position."""

    def get_denoised_value(index: str) -> Column:
        return _denoise_value(f"get({FEATURES_COL}, {index})", index, spec)

    return to_bands(df, [spec.entity, POSITION_COL, *keep_cols], get_denoised_value)


def difference(index: str, spec: PanelSpec) -> Column:
    """Return the lag-1 difference of a denoised measurement, or null if either value is missing (no forward fill)."""
    current, previous = (
        _denoise_value(f"get({array_col}, {index})", index, spec)
        for array_col in (FEATURES_COL, PREVIOUS_COL)
    )
    return when(col(PREVIOUS_COL).isNotNull(), current - previous)


def difference_bands(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return bands of lag-1 differences. The statements must have a ``previous`` column."""
    return to_bands(
        df, [spec.entity, POSITION_COL], lambda index: difference(index, spec)
    )


def numeric_features(
    history: History, statistics: Sequence[str] = FULL_STATISTICS, prefix: str = ""
) -> DataFrame:
    """Compute quantised statistics for every measurement."""
    spec = history.spec
    return history.summarise(
        lambda df: summarise_bands(
            denoised_bands(df, spec),
            spec,
            statistics,
            prefix,
            finish=_quantise_statistic,
        )
    )


def difference_features(
    history: History, statistics: Sequence[str] = FULL_STATISTICS, prefix: str = ""
) -> DataFrame:
    """Compute quantised statistics of the differences between consecutive statements, named ``diff_...``."""
    spec = history.spec
    return history.with_previous().summarise(
        lambda df: summarise_bands(
            difference_bands(df, spec),
            spec,
            statistics,
            f"{prefix}diff_",
            finish=_quantise_statistic,
        )
    )


def entity_rank_features(history: History) -> DataFrame:
    """Compute the percentile rank of each latest value within its entity's history, named ``rank_<column>_last``.

    Only one value's rank is needed, so counting the values below it avoids a sort per entity and column.
    """
    spec = history.spec

    def get_latest_values(df: DataFrame) -> DataFrame:
        return summarise_bands(
            denoised_bands(df, spec), spec, ["last"]
        ).withColumnRenamed(FEATURES_COL, "latest")

    def build_percentile_expr(offset: int, value_col: str) -> Column:
        value = col(value_col)
        latest = get("latest", col(COLUMN_NO_COL) + offset)
        rank = count_if(value < latest) + (count_if(value == latest) + 1) / 2
        return try_divide(rank, count(value)).alias(value_col)

    def compute_ranks(df: DataFrame) -> DataFrame:
        grouped_bands = denoised_bands(df, spec, ["latest"]).groupBy(
            spec.entity, COLUMN_NO_COL
        )
        percentiles_df = grouped_bands.agg(
            *starmap(build_percentile_expr, enumerate(BAND_VALUE_COLS))
        )
        return from_cells(
            percentiles_df,
            spec.entity,
            BAND_VALUE_COLS,
            (f"rank_{name}_last" for name in spec.measurements),
        )

    return history.with_summary(get_latest_values).summarise(compute_ranks)


def month_rank_features(history: History) -> DataFrame:
    """Compute quantised statistics of each value's percentile among all statements of its month, named ``ym_rank_...``.

    Denoised values have many duplicates, so the distinct values are ranked and joined back instead of sorting the
    statements. Ranks are broadcast-joined once per band value column, so the aggregation has one group per band rather
    than per cell. If the rank table is too large to broadcast, only the cells with rare values are shuffled.
    """
    spec = history.spec
    month = month_start(spec.time).alias("month")
    partition_cols = ["month", COLUMN_NO_COL]
    ranks_df = rank_table(
        denoised_cells(history.rows, spec, [month]), VALUE_COL, partition_cols
    ).drop("rank")

    def summarise_cell_ranks(df: DataFrame, **options) -> DataFrame:
        ranked_df = attach_ranks(
            denoised_cells(df, spec, [month]),
            ranks_df,
            VALUE_COL,
            partition_cols,
            **options,
        )
        return summarise_bands(
            ranked_df,
            spec,
            FULL_STATISTICS,
            "ym_rank_",
            lanes=["percentile"],
            finish=_quantise_statistic,
        )

    def summarise_band_ranks(df: DataFrame) -> DataFrame:
        bands_df = denoised_bands(df.select("*", month), spec, ["month"])
        for offset, value_col in enumerate(BAND_VALUE_COLS):
            keyed_df = bands_df.withColumns(
                {"_column": col(COLUMN_NO_COL) + offset, VALUE_COL: col(value_col)}
            )
            lookup_df = broadcast(
                ranks_df.select(
                    "month",
                    col(COLUMN_NO_COL).alias("_column"),
                    VALUE_COL,
                    "percentile",
                )
            )
            ranked_df = keyed_df.join(
                lookup_df, ["month", "_column", VALUE_COL], "left"
            )
            bands_df = ranked_df.withColumn(value_col, col("percentile")).select(
                *map(sql.quote, bands_df.columns)
            )
        return summarise_bands(
            bands_df, spec, FULL_STATISTICS, "ym_rank_", finish=_quantise_statistic
        )

    if ranks_df.count() <= broadcast_max_rows(ranks_df.sparkSession):
        return history.summarise(summarise_band_ranks)
    return history.summarise(
        partial(summarise_cell_ranks, rejoin=history.rejoin),
        for_split=summarise_cell_ranks,
    )


def category_code(name: str, spec: PanelSpec) -> str:
    """Return the SQL expression for a categorical column's denoised integer code."""
    column = sql.quote(name)
    code = (
        sql.encode(column, spec.codes[name])
        if name in spec.codes
        else sql.quantise(column)
    )
    return f"try_cast({code} AS BIGINT)"


def category_codes(statements: DataFrame, spec: PanelSpec) -> dict[str, list[int]]:
    """Collect the distinct denoised codes of each categorical column, in ascending order."""
    codes = posexplode_outer(
        F.expr(sql.array(category_code(name, spec) for name in spec.categories))
    )
    code_rows = (
        statements.select(codes.alias(COLUMN_NO_COL, "code"))
        .dropna()
        .distinct()
        .limit(MAX_INDICATORS + 1)
        .collect()
    )
    if len(code_rows) > MAX_INDICATORS:
        raise ValueError(
            f"The categories have more than {MAX_INDICATORS} levels; is one of them a measurement?"
        )
    return {
        name: sorted(row["code"] for row in code_rows if row[COLUMN_NO_COL] == index)
        for index, name in enumerate(spec.categories)
    }


def _category_block(
    spec: PanelSpec, codes: Mapping[str, Sequence[int]], with_last: bool
) -> tuple[Aggregates, dict[str, str]]:
    """Return the aggregates needed for the categorical features, and the SQL that derives each feature from them.

    An indicator's mean and standard deviation are derived from its sum, so no one-hot columns are materialised.
    """
    aggregates = {"statements": "count(*)"}
    indicator_exprs, category_exprs = {}, {}
    for index, name in enumerate(spec.categories):
        code_col = f"code_{index}"
        sum_cols = [
            f"sum_{index}_{level_index}" for level_index in range(len(codes[name]))
        ]
        if with_last:
            aggregates[f"final_{index}"] = f"max_by({code_col}, {POSITION_COL})"
            aggregates[f"last_{index}"] = statistic_sql("last", code_col)
            category_exprs[f"{name}_last"] = f"last_{index}"
        category_exprs[f"{name}_nunique"] = " + ".join(
            ["0", *(f"int({sum_col} > 0)" for sum_col in sum_cols)]
        )
        for level, sum_col in zip(codes[name], sum_cols):
            aggregates[sum_col] = f"count_if({code_col} = {level})"
            feature = f"onehot_{name}_{level}"
            indicator_exprs[f"{feature}_mean"] = f"{sum_col} / statements"
            sum_squared_deviations = (
                f"{sum_col} / statements * (statements - {sum_col})"
            )
            indicator_exprs[f"{feature}_std"] = (
                f"sqrt(try_divide({sum_squared_deviations}, statements - 1))"
            )
            indicator_exprs[f"{feature}_sum"] = sum_col
            if with_last:
                indicator_exprs[f"{feature}_last"] = f"int(final_{index} <=> {level})"
    feature_exprs = {
        **indicator_exprs,
        **category_exprs,
        f"{spec.time}_count": "statements",
    }
    return (
        lambda over_clause: {
            name: aggregate + over_clause for name, aggregate in aggregates.items()
        },
        feature_exprs,
    )


def _with_category_codes(history: History) -> History:
    spec = history.spec
    code_exprs = [
        f"{category_code(name, spec)} AS code_{index}"
        for index, name in enumerate(spec.categories)
    ]
    return history.map(lambda df: df.selectExpr("*", *code_exprs))


def _to_double_array(feature_exprs: Mapping[str, str]) -> Column:
    return F.expr(sql.array(f"double({expr})" for expr in feature_exprs.values()))


def category_features(
    history: History,
    codes: Mapping[str, Sequence[int]],
    with_last: bool = True,
    prefix: str = "",
) -> DataFrame:
    """Compute one-hot indicator statistics, each category's latest code and distinct count, and the statement count."""
    spec = history.spec
    aggregates, feature_exprs = _category_block(spec, codes, with_last)
    summary_df = _with_category_codes(history).summarise(
        lambda df: aggregate_rows(df, spec, aggregates)
    )
    return summary_df.select(
        spec.entity,
        as_features(
            _to_double_array(feature_exprs), (prefix + name for name in feature_exprs)
        ),
    )


def full_history_features(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute and concatenate the category, numeric and difference blocks in one pass over the statements."""
    aggregates, feature_exprs = _category_block(
        spec, category_codes(statements, spec), with_last=True
    )
    num_measurements = len(spec.measurements)
    # Differences use the same statistics as values, so they are aggregated as additional measurements.
    extended_spec = spec.only(
        [*spec.measurements, *(f"diff_{name}" for name in spec.measurements)]
    )

    def get_value_or_difference(index: str) -> Column:
        source_index = f"({index}) % {num_measurements}"
        current, previous = (
            _denoise_value(f"get({array_col}, {source_index})", source_index, spec)
            for array_col in (FEATURES_COL, PREVIOUS_COL)
        )
        return current - when(F.expr(f"{index} < {num_measurements}"), 0).when(
            col(PREVIOUS_COL).isNotNull(), previous
        )

    def summarise_measurements(df: DataFrame, keep_cols: list[str]) -> DataFrame:
        bands_df = to_bands(
            df,
            [spec.entity, POSITION_COL, *keep_cols],
            get_value_or_difference,
            2 * num_measurements,
        )
        return summarise_bands(
            bands_df,
            extended_spec,
            FULL_STATISTICS,
            finish=_quantise_statistic,
            carry=keep_cols,
        )

    history = _with_category_codes(History.of(statements, spec, cost=2))
    summary_df = summarise_with_aggregates(
        history, summarise_measurements, aggregates, with_previous=True, same_type=True
    )
    values = concat(
        _to_double_array(feature_exprs), col(FEATURES_COL).cast("array<double>")
    )
    return summary_df.select(
        spec.entity, as_features(values, [*feature_exprs, *feature_names(summary_df)])
    )
