"""Incremental history statistics that accept out-of-order statements without rereading earlier ones.

The state is one row per entity, with a ``statistics`` array that holds a struct per measurement. It is kept in
the output table rather than in Spark's state store because it never expires and consumers query it directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    posexplode_outer,
    sort_array,
    struct,
)

from panelrisk.functions import sql
from panelrisk.operators.history import POSITION_COL, History
from panelrisk.operators.reshape import COLUMN_NO_COL, VALUE_COL, column_name, to_cells
from panelrisk.operators.skew import join_lookup
from panelrisk.schema import PanelSpec
from panelrisk.session import materialise
from panelrisk.sources.keyed import BucketedTable

STATISTICS = "statistics"
# A batch has few statements per entity, so its aggregation state is several times larger than its input.
_STATE_COST_FACTOR = 5

# Merge two partial aggregates of a measurement. ``squares`` is the sum of squared deviations from the mean.
# ``first`` and ``last`` start with the statement's time and tiebreak, so struct comparison follows statement order.
_MERGE_STATE_SQL = """
    CASE WHEN old.count = 0 THEN new WHEN new.count = 0 THEN old ELSE named_struct(
        'count', old.count + new.count,
        'mean', old.mean + (new.mean - old.mean) * new.count / (old.count + new.count),
        'squares', old.squares + new.squares
            + pow(new.mean - old.mean, 2) * old.count * new.count / (old.count + new.count),
        'min', least(old.min, new.min),
        'max', greatest(old.max, new.max),
        'first', least(old.first, new.first),
        'last', greatest(old.last, new.last)
    ) END
"""


def summarise_batch(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute each entity's aggregation state from this batch of statements only."""

    def endpoint_sql(agg_func: str) -> str:
        fields = {
            "time": sql.quote(spec.time),
            "tiebreak": sql.quote(spec.tiebreak),
            "value": VALUE_COL,
        }
        field_exprs = (
            f"'{name}', {agg_func}({column}, IF({VALUE_COL} IS NULL, NULL, {POSITION_COL}))"
            for name, column in fields.items()
        )
        return f"named_struct({', '.join(field_exprs)})"

    state_sql = f"""named_struct(
        'count', count({VALUE_COL}), 'mean', avg({VALUE_COL}), 'squares', var_pop({VALUE_COL}) * count({VALUE_COL}),
        'min', min({VALUE_COL}), 'max', max({VALUE_COL}), 'first', {endpoint_sql("min_by")}, 'last', {endpoint_sql("max_by")}
    )"""

    def aggregate_states(df: DataFrame) -> DataFrame:
        cells_df = to_cells(df, [*spec.keys, POSITION_COL])
        states_df = cells_df.groupBy(spec.entity, COLUMN_NO_COL).agg(
            expr(state_sql).alias("state")
        )
        sorted_states = sort_array(collect_list(struct(COLUMN_NO_COL, "state")))
        return states_df.groupBy(spec.entity).agg(
            sorted_states["state"].alias(STATISTICS)
        )

    return History.of(statements, spec, _STATE_COST_FACTOR).summarise(aggregate_states)


def upsert_batch(
    state_table: BucketedTable, statements: DataFrame, spec: PanelSpec, batch_id: int
) -> None:
    """Upsert statistics for the entities in this batch, skipping the batch if it is already committed."""
    if batch_id <= state_table.version:
        return
    states_df = summarise_batch(statements, spec)
    if state_table.version >= 0:
        batch_keys_df = materialise(statements.select(spec.entity).distinct())
        stored_df = state_table.read(near=batch_keys_df).withColumnRenamed(
            STATISTICS, "earlier"
        )
        previous_df = join_lookup(stored_df, batch_keys_df, [spec.entity], "left_semi")
        merged_state = expr(
            f"coalesce(zip_with(earlier, {STATISTICS}, (old, new) -> {_MERGE_STATE_SQL}), {STATISTICS})"
        )
        states_df = states_df.join(
            previous_df.hint("merge"), spec.entity, "left"
        ).select(spec.entity, merged_state.alias(STATISTICS))
    state_table.upsert(states_df, version=batch_id)


def unpivot_statistics(states_df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max, first and last per entity and measurement."""
    stddev_sql = "IF(state.count > 1, sqrt(state.squares / (state.count - 1)) * int(state.min < state.max), NULL)"
    return states_df.select(
        spec.entity, posexplode_outer(STATISTICS).alias(COLUMN_NO_COL, "state")
    ).select(
        spec.entity,
        column_name(spec.measurements),
        col("state.count").alias("value_count"),
        col("state.mean").alias("mean_value"),
        expr(stddev_sql).alias("std_value"),
        col("state.min").alias("min_value"),
        col("state.max").alias("max_value"),
        col("state.first.value").alias("first_value"),
        col("state.last.value").alias("last_value"),
    )
