"""Skew-aware partitioning of statements for operations on each entity's history."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lag,
    max_by,
    rank,
    row_number,
)
from pyspark.sql.types import DateType, IntegralType

from panelrisk.functions import sql
from panelrisk.operators.reshape import FEATURES_COL, pack
from panelrisk.operators.skew import heavy_key_threshold, join_lookup
from panelrisk.schema import PanelSpec
from panelrisk.session import materialise, tasks_for
from panelrisk.sources.tables import union_all

POSITION_COL = "position"
PREVIOUS_COL = "previous"
_SEGMENT_COL = "_segment"
# Use several segments per task to reduce imbalance from hash partitioning.
_SEGMENTS_PER_TASK = 8
_MAX_SEGMENTS = 100_000

Summary = Callable[[DataFrame], DataFrame]


def get_latest_statements(
    statements_df: DataFrame, spec: PanelSpec, count: int
) -> DataFrame:
    """Keep each entity's rows whose rank by descending time is at most ``count``; ties share their average rank.

    A tie extending past row ``2 * count - 1`` has an average rank above ``count``, so only the latest
    ``2 * count`` rows are needed. Spark applies that limit before the shuffle, which mitigates skew.
    """
    latest_first_window = Window.partitionBy(spec.entity).orderBy(
        desc(spec.time), desc(spec.tiebreak)
    )
    candidates_df = statements_df.withColumn(
        "_row", row_number().over(latest_first_window)
    ).filter(col("_row") <= 2 * count)
    rank_window = Window.partitionBy(spec.entity).orderBy(desc(spec.time))
    average_rank = (rank().over(rank_window) + F.count("*").over(rank_window)) / 2
    return (
        candidates_df.withColumn("_row", average_rank)
        .filter(col("_row") <= count)
        .drop("_row")
    )


@dataclass(frozen=True)
class History:
    """Packed statements with a ``position`` that increases monotonically within each entity.

    The position is derived from the row's own time and tiebreak, so it requires no sort.

    Attributes:
        whole: Non-skewed entities, shuffled once into ``tasks`` partitions while each statement is still one row.
            Subsequent aggregations by entity need no further shuffle.
        split: Skewed entities that are too large for one task, left in their input partitions. There are few of
            them, so partial aggregation leaves very little data to shuffle.
        scanned: All statements before any shuffle. Only available until the history is transformed.
    """

    spec: PanelSpec
    tasks: int
    whole: DataFrame
    split: DataFrame | None = None
    scanned: DataFrame | None = None

    @classmethod
    def of(cls, statements_df: DataFrame, spec: PanelSpec, cost: int = 1) -> History:
        """Partition the statements using one scan of their key columns, plus a second if any entity is skewed.

        ``cost`` is the relative processing cost per value; task size is reduced by that factor.
        """
        spark = statements_df.sparkSession
        sort_keys = _sort_key_expressions(statements_df, spec)
        bound_aggs = [(agg_fn, key) for key in sort_keys for agg_fn in (F.min, F.max)]
        entity_stats_df = statements_df.groupBy(spec.entity).agg(
            F.count("*").alias("_rows"),
            *(
                agg_fn(expr(key)).alias(f"_{i}")
                for i, (agg_fn, key) in enumerate(bound_aggs)
            ),
        )
        stats_df = entity_stats_df.agg(
            F.sum("_rows"),
            F.max("_rows"),
            *(agg_fn(f"_{i}") for i, (agg_fn, _) in enumerate(bound_aggs)),
        )
        total_rows, max_entity_rows, *key_bounds = (
            stat or 0 for stat in stats_df.first()
        )
        n_tasks = tasks_for(spark, total_rows * cost * len(spec.value_columns))

        def pack_with_position(df: DataFrame) -> DataFrame:
            packed_df = pack(df, spec.measurements, keep=[*spec.keys, *spec.categories])
            return packed_df.withColumn(
                POSITION_COL, _encode_position(*sort_keys, *key_bounds)
            )

        scanned_df = pack_with_position(statements_df)
        if max_entity_rows <= (
            skew_threshold := heavy_key_threshold(spark, total_rows, n_tasks)
        ):
            return cls(
                spec,
                n_tasks,
                scanned_df.repartition(n_tasks, spec.entity),
                scanned=scanned_df,
            )
        skewed_keys_df = broadcast(
            materialise(
                entity_stats_df.filter(col("_rows") > skew_threshold).select(
                    spec.entity
                )
            )
        )
        whole_df, split_df = (
            pack_with_position(statements_df.join(skewed_keys_df, spec.entity, how))
            for how in ("left_anti", "left_semi")
        )
        return cls(
            spec,
            n_tasks,
            whole_df.repartition(n_tasks, spec.entity),
            split_df,
            scanned_df,
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> History:
        """Apply a transformation that adds columns or filters rows to both non-skewed and skewed entities."""
        return History(self.spec, self.tasks, *map(transform, self._parts))

    def recent(self, count: int) -> History:
        """Keep only the latest statements for each entity."""
        return self.map(lambda df: get_latest_statements(df, self.spec, count))

    @property
    def rows(self) -> DataFrame:
        return union_all(self._parts)

    @property
    def ungrouped_rows(self) -> DataFrame:
        """All rows for cross-entity operations, skipping the shuffle by entity where possible."""
        return self.rows if self.scanned is None else self.scanned

    def rejoin(self, df: DataFrame) -> DataFrame:
        """Repartition rows by entity to restore this history's partitioning."""
        return df.repartition(self.tasks, self.spec.entity)

    def summarise(
        self, summary_fn: Summary, for_split: Summary | None = None
    ) -> DataFrame:
        """Aggregate by entity with ``summary_fn``, using ``for_split`` instead for skewed entities if provided."""
        return union_all(
            agg_fn(df)
            for agg_fn, df in zip([summary_fn, for_split or summary_fn], self._parts)
        )

    def with_summary(self, summary_fn: Summary) -> History:
        """Join each entity's one-row summary back onto its statements."""
        entity_col = self.spec.entity
        whole_df = self.whole.join(summary_fn(self.whole).hint("merge"), entity_col)
        if self.split is None:
            return History(self.spec, self.tasks, whole_df)
        summaries_df = materialise(summary_fn(self.split))
        split_df = join_lookup(
            self.split,
            summaries_df,
            [entity_col],
            row_width=len(self.spec.value_columns),
        )
        return History(self.spec, self.tasks, whole_df, split_df)

    def with_previous(self) -> History:
        """Add the features lagged by one statement as ``previous``; null for each entity's first statement."""
        entity_col = self.spec.entity
        whole_df = self.whole.withColumn(
            PREVIOUS_COL, lag(FEATURES_COL).over(_entity_window(self.spec))
        )
        if self.split is None:
            return History(self.spec, self.tasks, whole_df)
        segmented_df = _assign_segments(self.split, self.spec, self.tasks)
        segment_ends_df = segmented_df.groupBy(entity_col, _SEGMENT_COL).agg(
            max_by(FEATURES_COL, POSITION_COL).alias("_closing")
        )
        previous_segment_end = lag("_closing").over(
            Window.partitionBy(entity_col).orderBy(_SEGMENT_COL)
        )
        boundaries_df = segment_ends_df.select(
            entity_col, _SEGMENT_COL, previous_segment_end.alias("_opening")
        )
        lagged_df = segmented_df.withColumn(
            PREVIOUS_COL,
            lag(FEATURES_COL).over(_entity_window(self.spec, _SEGMENT_COL)),
        )
        split_df = lagged_df.join(
            boundaries_df.hint("merge"), [entity_col, _SEGMENT_COL]
        )
        split_df = split_df.withColumn(
            PREVIOUS_COL, coalesce(PREVIOUS_COL, "_opening")
        ).drop("_opening", _SEGMENT_COL)
        return History(self.spec, self.tasks, whole_df, split_df)

    @contextmanager
    def cached(self) -> Iterator[History]:
        """Cache the data so summaries share one scan and shuffle. Lost partitions are recomputed from the source."""
        for df in self._parts:
            df.persist()
        try:
            yield self
        finally:
            for df in self._parts:
                df.unpersist()

    @property
    def _parts(self) -> list[DataFrame]:
        return [self.whole] if self.split is None else [self.whole, self.split]


def _entity_window(spec: PanelSpec, *partition_cols: str) -> WindowSpec:
    return Window.partitionBy(spec.entity, *partition_cols).orderBy(POSITION_COL)


def _sort_key_expressions(statements_df: DataFrame, spec: PanelSpec) -> tuple[str, str]:
    """Return SQL expressions that convert the time and tiebreak columns to BIGINT."""
    time_sql = sql.quote(spec.time)
    time_type = statements_df.schema[spec.time].dataType
    if isinstance(time_type, DateType):
        time_sql = f"unix_date({time_sql})"
    elif time_type.typeName() == "timestamp":
        time_sql = f"unix_micros({time_sql})"
    elif not isinstance(time_type, IntegralType):
        time_sql = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '2000-01-01', CAST({time_sql} AS TIMESTAMP_NTZ))"
    return f"bigint({time_sql})", f"bigint({sql.quote(spec.tiebreak)})"


def _encode_position(
    time_sql: str,
    tiebreak_sql: str,
    min_time: int,
    max_time: int,
    min_tiebreak: int,
    max_tiebreak: int,
) -> Column:
    """Encode (time, tiebreak) as one numeric sort key. Unlike a struct, it allows hash aggregation for min_by/max_by."""
    span = max_tiebreak - min_tiebreak + 1
    sql_type = (
        "BIGINT" if (max_time - min_time + 1) * span < 2**63 else "DECIMAL(20, 0)"
    )
    return expr(
        f"(CAST({time_sql} AS {sql_type}) - {min_time}L) * {span} + (CAST({tiebreak_sql} AS {sql_type}) - {min_tiebreak}L)"
    )


def _assign_segments(df: DataFrame, spec: PanelSpec, n_tasks: int) -> DataFrame:
    """Bucket rows by position quantile and repartition, so that even a single date is spread across many tasks."""
    n_segments = min(_SEGMENTS_PER_TASK * n_tasks, _MAX_SEGMENTS)
    quantiles = df.approxQuantile(
        POSITION_COL, [i / n_segments for i in range(1, n_segments)], 0.25 / n_segments
    )
    splits = [float("-inf"), *sorted({0.0, *quantiles}), float("inf")]
    segmented_df = Bucketizer(
        splits=splits, inputCol=POSITION_COL, outputCol=_SEGMENT_COL
    ).transform(df)
    return segmented_df.withColumn(
        _SEGMENT_COL, col(_SEGMENT_COL).cast("bigint")
    ).repartition(n_tasks, spec.entity, _SEGMENT_COL)
