"""Jobs that write the nine handcrafted feature blocks, individually or in a single run.

Each block is written to ``<output_dir>/<dataset>/<block>`` with one row per customer. Feature names are unique
across blocks, so any combination of blocks can be joined.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from panelrisk.operators import blocks
from panelrisk.operators.blocks import FULL_STATISTICS, RECENT_STATISTICS
from panelrisk.operators.history import History
from panelrisk.operators.reshape import (
    feature_totals,
    unpivot_by_column,
    unpivot_features,
    unpack,
)
from panelrisk.plans.catalog import job
from panelrisk.plans.features.tables import statistic_fields
from panelrisk.schema import CUSTOMER, MEASUREMENTS, STATEMENTS, PanelSpec
from panelrisk.session import (
    parallel_map,
    bind_to_session,
    resolve_output_folder,
    clone_session,
)
from panelrisk.sources import files
from panelrisk.sources.tables import (
    union_per_dataset,
    read_statements,
    table_path,
    tagged_union,
    write_parquet,
)

_BLOCK_SETTINGS = {
    # Reading a row touches every column of a batch, so keep batches small enough to fit in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": 128,
    # Each task has far more groups than the first-level hash map can hold, so most keys would be hashed twice.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": False,
}


@dataclass(frozen=True)
class BlockSpec:
    """A feature block's builder, lookback window in statements (None for all), and number of passes over the data."""

    build: Callable[[History], DataFrame]
    horizon: int | None = None
    passes: int = 1
    of_categories: bool = False


def _build_category_block(
    history: History, with_last: bool, prefix: str = ""
) -> DataFrame:
    return blocks.category_features(
        history, blocks.category_codes(history.rows, history.spec), with_last, prefix
    )


BLOCKS = {
    "cat": BlockSpec(
        lambda history: _build_category_block(history, True),
        passes=2,
        of_categories=True,
    ),
    "num": BlockSpec(blocks.numeric_features),
    "diff": BlockSpec(blocks.difference_features),
    "rank": BlockSpec(blocks.entity_rank_features, passes=2),
    "ym_rank": BlockSpec(blocks.month_rank_features, passes=2),
    "last3_cat": BlockSpec(
        lambda history: _build_category_block(history, False, "last3_"),
        3,
        passes=2,
        of_categories=True,
    ),
    "last3_num": BlockSpec(
        lambda history: blocks.numeric_features(history, RECENT_STATISTICS, "last3_"), 3
    ),
    "last3_diff": BlockSpec(
        lambda history: blocks.difference_features(
            history, RECENT_STATISTICS, "last3_"
        ),
        3,
    ),
    "last6_num": BlockSpec(
        lambda history: blocks.numeric_features(history, RECENT_STATISTICS, "last6_"), 6
    ),
}


def build_blocks(
    statements: DataFrame, names: Sequence[str], store: Callable[[str, DataFrame], None]
) -> None:
    """Build blocks from one scan and shuffle of the required columns, and pass each packed block to ``store``."""
    block_specs = {name: BLOCKS[name] for name in names}
    categorical_flags = {
        block_spec.of_categories for block_spec in block_specs.values()
    }
    panel_spec: PanelSpec = replace(
        STATEMENTS,
        measurements=MEASUREMENTS if False in categorical_flags else (),
        categories=STATEMENTS.categories if True in categorical_flags else (),
    )
    history = History.of(statements, panel_spec)

    def build_and_store(name: str) -> None:
        block_spec = block_specs[name]
        store(
            name,
            block_spec.build(
                history
                if block_spec.horizon is None
                else history.recent(block_spec.horizon)
            ),
        )

    should_cache = sum(block_spec.passes for block_spec in block_specs.values()) > 1
    with history.cached() if should_cache else nullcontext():
        parallel_map(statements.sparkSession, build_and_store, names)


def write_blocks(
    spark: SparkSession, data_dir: str, folder: str, dataset: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Write a dataset's blocks and read them back, reusing any already completed from the same statements."""
    source_signature = files.signature(
        spark, [table_path(data_dir, f"{dataset}_statements")]
    )
    paths = {name: f"{folder}/{dataset}/{name}" for name in names}

    def write_block(name: str, block_df: DataFrame) -> None:
        files.produce_once(
            spark,
            paths[name],
            source_signature,
            lambda: write_parquet(unpack(block_df), paths[name]),
        )

    tuned_spark = clone_session(spark, _BLOCK_SETTINGS)
    pending_names = [
        name
        for name in names
        if not files.is_finished(spark, paths[name], source_signature)
    ]
    if pending_names:
        build_blocks(
            read_statements(tuned_spark, data_dir, dataset), pending_names, write_block
        )
    block_dfs = parallel_map(
        spark,
        lambda path: bind_to_session(tuned_spark.read.parquet(path), spark),
        paths.values(),
    )
    return dict(zip(names, block_dfs))


def _run_block_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    listed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir, "blocks")
    return union_per_dataset(
        spark,
        lambda dataset: listed(
            write_blocks(spark, data_dir, folder, dataset, [name])[name]
        ),
    )


def _make_measurement_unpivot(
    statistics: Sequence[str], prefix: str = ""
) -> Callable[[DataFrame], DataFrame]:
    fields = statistic_fields(statistics, prefix, "bigint")
    return lambda stored: unpivot_by_column(stored, [CUSTOMER], MEASUREMENTS, fields)


def _unpivot_features(stored: DataFrame) -> DataFrame:
    return unpivot_features(stored, [CUSTOMER])


@job
def category_block(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate categoricals per customer: one-hot indicators, latest codes, distinct counts and history length."""
    return _run_block_job(spark, data_dir, output_dir, "cat", _unpivot_features)


@job
def numeric_block(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute six quantised statistics of every denoised measurement over each customer's full history."""
    return _run_block_job(
        spark, data_dir, output_dir, "num", _make_measurement_unpivot(FULL_STATISTICS)
    )


@job
def difference_block(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the first differences of every denoised measurement over each customer's full history."""
    return _run_block_job(
        spark,
        data_dir,
        output_dir,
        "diff",
        _make_measurement_unpivot(FULL_STATISTICS, "diff_"),
    )


@job
def customer_rank_block(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the latest value of every measurement within each customer's own history."""
    fields = {"rank_last": ("rank_{}_last", "double")}
    return _run_block_job(
        spark,
        data_dir,
        output_dir,
        "rank",
        lambda stored: unpivot_by_column(stored, [CUSTOMER], MEASUREMENTS, fields),
    )


@job
def month_rank_block(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank every measurement across all statements in the same month, then aggregate the percentiles per customer."""
    return _run_block_job(
        spark,
        data_dir,
        output_dir,
        "ym_rank",
        _make_measurement_unpivot(FULL_STATISTICS, "ym_rank_"),
    )


@job
def recent_category_block(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the categorical columns over each customer's last three statements."""
    return _run_block_job(spark, data_dir, output_dir, "last3_cat", _unpivot_features)


@job
def recent_difference_block(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the first differences within each customer's last three statements."""
    return _run_block_job(
        spark,
        data_dir,
        output_dir,
        "last3_diff",
        _make_measurement_unpivot(RECENT_STATISTICS, "last3_diff_"),
    )


@job
def recent_numeric_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute quantised statistics of every denoised measurement over the last three and the last six statements."""
    folder = resolve_output_folder(spark, output_dir, "blocks")
    names = {3: "last3_num", 6: "last6_num"}

    def process_dataset(dataset: str) -> DataFrame:
        block_dfs = write_blocks(spark, data_dir, folder, dataset, list(names.values()))
        unpivoted_dfs = {
            horizon: _make_measurement_unpivot(RECENT_STATISTICS, f"last{horizon}_")(
                block_dfs[name]
            )
            for horizon, name in names.items()
        }
        return tagged_union(unpivoted_dfs, "horizon")

    return union_per_dataset(spark, process_dataset)


@job
def multi_horizon_feature_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all nine feature blocks for train and test, scanning and shuffling the statements once.

    A rerun with the same ``output_dir`` reuses completed blocks. Returns the feature totals of each written row.
    """
    folder = resolve_output_folder(spark, output_dir, "blocks")

    def process_dataset(dataset: str) -> DataFrame:
        block_dfs = write_blocks(spark, data_dir, folder, dataset, list(BLOCKS))
        totals_dfs = parallel_map(
            spark,
            lambda block_df: feature_totals(block_df, [CUSTOMER]),
            block_dfs.values(),
        )
        return tagged_union(dict(zip(block_dfs, totals_dfs)), "block")

    return union_per_dataset(spark, process_dataset)
