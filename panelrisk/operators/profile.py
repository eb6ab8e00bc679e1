"""Exact data profiling: size, missing values, ranges, category levels, class balance and histograms.

Each profile uses one scan with partial aggregation, so only a few statistics per column are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    isnan,
    isnull,
    least,
    lit,
    md5,
    min_by,
    posexplode_outer,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType

from panelrisk.functions import sql
from panelrisk.functions.dates import month_start
from panelrisk.functions.numbers import nan_to_null
from panelrisk.functions.text import short_key
from panelrisk.operators.cleaning import floating_columns
from panelrisk.operators.reshape import (
    COLUMN_NO_COL,
    FEATURES_COL,
    VALUE_COL,
    column_name,
    feature_names,
    reindex_by_column,
    melt,
)
from panelrisk.operators.skew import join_lookup
from panelrisk.operators.summaries import aggregate_cells
from panelrisk.schema import NON_DEFAULT_WEIGHT, TARGET, PanelSpec
from panelrisk.session import materialise
from panelrisk.sources.tables import tagged_union, union_all


def panel_overview(statements_df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return one row with the panel's size, date range and minimum and maximum history length."""
    lengths_df = statements_df.groupBy(spec.entity).agg(count("*").alias("length"))
    dates_df = statements_df.select(col(spec.time).alias("date")).distinct()
    return union_all([lengths_df.select("length"), dates_df]).agg(
        coalesce(F.sum("length"), lit(0)).alias("statements"),
        lit(len(statements_df.columns)).alias("column_count"),
        count("length").alias("customers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count_distinct(month_start("date")).alias("month_count"),
        F.min("length").alias("shortest_history"),
        F.max("length").alias("longest_history"),
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Return row, null and NaN counts and the missing rate per column. Packed features are reported individually."""
    float_cols = set(floating_columns(df))
    packed_cols = feature_names(df) if FEATURES_COL in df.columns else []
    unpacked_cols = [name for name in df.columns if name != FEATURES_COL]
    value_exprs = (
        (
            f"double({sql.quote(name)})"
            if name in float_cols
            else f"IF({sql.quote(name)} IS NULL, NULL, 0D)"
        )
        for name in unpacked_cols
    )
    cells_sql = (
        f"concat({FEATURES_COL}, {sql.array(value_exprs)})"
        if packed_cols
        else sql.array(value_exprs)
    )
    counts_df = (
        df.selectExpr(f"{cells_sql} AS cells")
        .select(posexplode_outer("cells").alias(COLUMN_NO_COL, VALUE_COL))
        .groupBy(COLUMN_NO_COL)
        .agg(
            count("*").alias("row_count"),
            count_if(isnull(VALUE_COL)).alias("null_count"),
            count_if(isnan(VALUE_COL)).alias("nan_count"),
        )
        .withColumn(
            "missing_share", (col("null_count") + col("nan_count")) / col("row_count")
        )
    )
    return reindex_by_column(
        counts_df,
        [*packed_cols, *unpacked_cols],
        ["row_count", "null_count", "nan_count"],
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each numeric column's non-missing values."""
    statistics = ("mean", "std", "min", "max")
    stats_df = aggregate_cells(
        melt(df, columns), [], ["count", *statistics]
    ).withColumnsRenamed(
        {"count": "value_count", **{name: f"{name}_value" for name in statistics}}
    )
    return reindex_by_column(stats_df, columns, ["value_count"])


def level_cells(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-missing categorical value: ``column_no`` and the level as ``number`` or ``text``."""
    string_cols = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }

    def build_level_struct(name: str) -> str:
        quoted_col = sql.quote(name)
        number_sql, text_sql = (
            ("NULL", quoted_col)
            if name in string_cols
            else (sql.present(f"double({quoted_col})"), "NULL")
        )
        return (
            f"named_struct('number', double({number_sql}), 'text', string({text_sql}))"
        )

    cells_df = df.select(
        *keep,
        posexplode_outer(expr(sql.array(map(build_level_struct, columns)))).alias(
            COLUMN_NO_COL, "level"
        ),
    )
    return cells_df.select(*keep, COLUMN_NO_COL, "level.*").filter(
        "number IS NOT NULL OR text IS NOT NULL"
    )


# Numeric levels are integers, so format them without a decimal point.
_LEVEL_TEXT = "coalesce(text, IF(number = rint(number), format_string('%.0f', number), string(number)))"


def category_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, distinct count and mode per categorical column; ties go to the lexicographically first level."""
    counts_df = (
        level_cells(df, columns).groupBy(COLUMN_NO_COL, "number", "text").count()
    )
    levels_df = counts_df.withColumn("level", expr(_LEVEL_TEXT))
    stats_df = levels_df.groupBy(COLUMN_NO_COL).agg(
        F.sum("count").alias("value_count"),
        count("*").alias("distinct_count"),
        min_by("level", struct(-col("count"), "level")).alias("top_level"),
        F.max("count").alias("top_count"),
    )
    return reindex_by_column(
        stats_df, columns, ["value_count", "distinct_count", "top_count"]
    )


def compare_category_levels(
    train_df: DataFrame, test_df: DataFrame, spec: PanelSpec
) -> DataFrame:
    """Count statements and entities per category level in train and test, and flag the levels found in both."""
    datasets = {"train": train_df, "test": test_df}
    cells_df = tagged_union(
        {
            name: level_cells(df, spec.categories, [spec.entity])
            for name, df in datasets.items()
        }
    )
    level_cols = [COLUMN_NO_COL, "number", "text"]
    entity_counts_df = cells_df.groupBy(*level_cols, "dataset", spec.entity).count()
    in_dataset = {name: col("dataset") == name for name in datasets}
    stats_df = entity_counts_df.groupBy(*level_cols).agg(
        *(
            F.sum(when(in_dataset[name], col("count")).otherwise(0)).alias(
                f"{name}_count"
            )
            for name in datasets
        ),
        *(count_if(in_dataset[name]).alias(f"{name}_customers") for name in datasets),
    )
    return stats_df.select(
        column_name(spec.categories),
        expr(_LEVEL_TEXT).alias("level"),
        *stats_df.columns[len(level_cols) :],
        ((col("train_count") > 0) & (col("test_count") > 0)).alias("is_shared"),
    )


def label_distribution(
    labels_df: DataFrame, non_default_weight: int = NON_DEFAULT_WEIGHT
) -> DataFrame:
    """Return the row count, share and downsampling-adjusted share of each target value, including null."""
    weight = col("customers") * when(col(TARGET) == 0, non_default_weight).otherwise(1)
    counts_df = materialise(
        labels_df.groupBy(TARGET)
        .agg(count("*").alias("customers"))
        .withColumn("weight", weight)
    )
    total_customers, total_weight = counts_df.agg(
        F.sum("customers"), F.sum("weight")
    ).first()
    return counts_df.select(
        coalesce(col(TARGET).cast("string"), lit("missing")).alias("label"),
        "customers",
        (col("customers") / (total_customers or 1)).alias("share"),
        (col("weight") / (total_weight or 1)).alias("population_share"),
    )


def histogram(
    df: DataFrame, value_col: str, group_col: str, bins: int = 100
) -> DataFrame:
    """Count each group's values in equal-width bins from ``low`` to ``high``; the last bin includes ``high``.

    Empty bins are included. A group with one distinct value gets a range of width 1 centred on it.
    """
    values_df = df.select(group_col, nan_to_null(value_col).alias(VALUE_COL)).filter(
        col(VALUE_COL).isNotNull()
    )
    margin = when(F.min(VALUE_COL) == F.max(VALUE_COL), 0.5).otherwise(0.0)
    ranges_df = materialise(
        values_df.groupBy(group_col).agg(
            (F.min(VALUE_COL) - margin).alias("low"),
            (F.max(VALUE_COL) + margin).alias("high"),
        )
    )
    scaled_value = try_divide(col(VALUE_COL) - col("low"), col("high") - col("low"))
    bin_idx = least(floor(scaled_value * bins), lit(bins - 1)).cast("int")
    grouped_by_bin = join_lookup(values_df, ranges_df, [group_col]).groupBy(
        group_col, bin_idx.alias("bin")
    )
    all_bins_df = ranges_df.select(
        group_col, explode(sequence(lit(0), lit(bins - 1))).alias("bin"), "low", "high"
    )
    return all_bins_df.join(grouped_by_bin.count(), [group_col, "bin"], "left").fillna(
        0, "count"
    )


def surrogate_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return each distinct key's MD5 ``hash_key`` and 64-bit ``short_key``, and flag ``short_key`` collisions."""
    keys_df = materialise(
        df.select(key_col).distinct().withColumn("short_key", short_key(key_col))
    )
    collisions_df = (
        keys_df.filter("short_key IS NOT NULL")
        .groupBy("short_key")
        .count()
        .filter("count > 1")
    )
    return join_lookup(
        keys_df, materialise(collisions_df), ["short_key"], "left"
    ).select(
        key_col,
        md5(key_col).alias("hash_key"),
        "short_key",
        col("count").isNotNull().alias("collides"),
    )


def column_checksums(df: DataFrame) -> DataFrame:
    """Compute per-column checksums of a flat DataFrame in one scan, to detect lost or changed values.

    All columns get ``row_count`` and ``null_count``. Numeric columns get the ``positive_sum`` and ``negative_sum``
    of the values with that sign; other types get the ``min_text`` and ``max_text`` of their values cast to string.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    non_numeric_cols = [name for name in df.columns if name not in numeric_cols]
    texts_sql = f"CAST({sql.array(f'string({sql.quote(name)})' for name in non_numeric_cols)} AS ARRAY<STRING>)"
    cells_df = (
        df.selectExpr(
            f"{sql.double_array(numeric_cols)} AS numbers", f"{texts_sql} AS texts"
        )
        .select(
            "*",
            explode(sequence(lit(0), lit(len(df.columns) - 1))).alias(COLUMN_NO_COL),
        )
        .selectExpr(
            COLUMN_NO_COL,
            f"get(numbers, {COLUMN_NO_COL}) AS x",
            f"get(texts, {COLUMN_NO_COL} - {len(numeric_cols)}) AS text",
        )
    )
    # Pre-aggregate numeric values: string min/max needs a sort, which then sees only one row per numeric column.
    subtotals_df = cells_df.groupBy(COLUMN_NO_COL, "text").agg(
        count("*").alias("row_count"),
        count_if(isnull("x") & isnull("text")).alias("null_count"),
        F.sum(when(col("x") > 0, col("x"))).alias("positive_sum"),
        F.sum(when(col("x") < 0, col("x"))).alias("negative_sum"),
    )
    sum_exprs = (F.sum(name).alias(name) for name in subtotals_df.columns[2:])
    stats_df = subtotals_df.groupBy(COLUMN_NO_COL).agg(
        *sum_exprs, F.min("text").alias("min_text"), F.max("text").alias("max_text")
    )
    checksums_df = reindex_by_column(
        stats_df, numeric_cols + non_numeric_cols, ["row_count", "null_count"]
    )
    is_numeric = ~col("column_name").isin(non_numeric_cols)
    return checksums_df.withColumns(
        {
            name: when(is_numeric, zeroifnull(name))
            for name in ("positive_sum", "negative_sum")
        }
    )
