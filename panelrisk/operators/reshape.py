"""Conversions between the wide, packed and long formats of a feature table.

*Wide* format has one named column per feature and is what jobs write. *Packed* format stores the features in one
array column, ``features``, with their names in its metadata; its query plans stay small and fully compiled regardless
of the feature count. Long format (*cells*) has one row per feature, indexed by ``column_no``, so that one short
expression handles every column; *bands* are a variant with a few adjacent features per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    flatten,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)
from pyspark.sql.types import StringType

from panelrisk.functions import sql
from panelrisk.functions.numbers import absolute_sum, literal_array

FEATURES_COL = "features"
COLUMN_NO_COL = "column_no"
VALUE_COL = "value"
# The value columns of a band. With many more, the code generated for an aggregate is too long for the JVM to compile.
BAND_VALUE_COLS = ("value_0", "value_1", "value_2", "value_3")


def as_features(values: Column, names: Iterable[str]) -> Column:
    """Alias an array as ``features`` and store the feature names in its metadata."""
    return values.alias(FEATURES_COL, metadata={"names": list(names)})


def feature_names(packed_df: DataFrame) -> list[str]:
    return packed_df.schema[FEATURES_COL].metadata["names"]


def with_features(
    packed_df: DataFrame, values: Column, names: Iterable[str] | None = None
) -> DataFrame:
    """Replace the ``features`` column, keeping the existing feature names unless ``names`` is given."""
    features = as_features(values, feature_names(packed_df) if names is None else names)
    return packed_df.select(
        *(
            features if name == FEATURES_COL else sql.quote(name)
            for name in packed_df.columns
        )
    )


def append_features(
    packed_df: DataFrame, values: Column, names: Iterable[str]
) -> DataFrame:
    combined = concat(
        col(FEATURES_COL).cast("array<double>"), values.cast("array<double>")
    )
    return with_features(packed_df, combined, [*feature_names(packed_df), *names])


def select_features(packed_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named features in the given order."""
    available = feature_names(packed_df)
    if list(names) == available:
        return packed_df
    index_by_name = {name: index for index, name in enumerate(available)}
    missing = [name for name in names if name not in index_by_name]
    if missing:
        raise ValueError(
            f"The table lacks {len(missing)} features, among them {missing[:5]}"
        )
    # Use slices: with a lambda, Spark would inline the array expression and re-evaluate it for every element.
    index_pairs = enumerate(index_by_name[name] for name in names)
    runs = (
        [index for _, index in run]
        for _, run in groupby(index_pairs, lambda pair: pair[1] - pair[0])
    )
    slices = ", ".join(
        f"slice({FEATURES_COL}, {run[0] + 1}, {len(run)})" for run in runs
    )
    return with_features(
        packed_df,
        F.expr(f"concat({slices})" if names else f"slice({FEATURES_COL}, 1, 0)"),
        names,
    )


def shared_features(left_df: DataFrame, right_df: DataFrame) -> list[str]:
    """Return the feature names common to both DataFrames, in the order of ``left_df``."""
    right_names = set(feature_names(right_df))
    return [name for name in feature_names(left_df) if name in right_names]


def join_features(
    blocks: Sequence[DataFrame], join_key: str, how: str = "inner"
) -> DataFrame:
    """Join packed feature blocks that have one row per key. Outer joins fill unmatched features with nulls."""
    names = [feature_names(block) for block in blocks]
    dfs = [
        block.select(join_key, col(FEATURES_COL).cast("array<double>").alias(f"_{i}"))
        for i, block in enumerate(blocks)
    ]
    # Spark estimates an array's size as one element, so without the hint it may broadcast gigabytes of features.
    joined_df = reduce(
        lambda left, right: left.join(right.hint("merge"), join_key, how), dfs
    )
    null_value = lit(None).cast("double")
    padded = (
        coalesce(f"_{i}", array_repeat(null_value, len(block)))
        for i, block in enumerate(names)
    )
    return joined_df.select(
        join_key,
        as_features(concat(*padded), (name for block in names for name in block)),
    )


def pack(
    wide_df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Pack numeric columns into the ``features`` array, passing through the ``keep`` columns."""
    return wide_df.select(
        *map(sql.quote, keep), as_features(F.expr(sql.double_array(columns)), columns)
    )


def unpack(packed_df: DataFrame) -> DataFrame:
    """Expand ``features`` into one column per feature, at the same position in the schema."""
    features = [
        f"get({FEATURES_COL}, {index}) AS {sql.quote(name)}"
        for index, name in enumerate(feature_names(packed_df))
    ]
    return packed_df.selectExpr(
        *(
            expr
            for name in packed_df.columns
            for expr in (features if name == FEATURES_COL else [sql.quote(name)])
        )
    )


def feature_at(number: str) -> Column:
    """Return the feature at the SQL index expression ``number``, or null if it is NaN or out of bounds."""
    return F.expr(sql.present(f"get({FEATURES_COL}, {number})"))


def to_cells(packed_df: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Explode to one row per feature with the ``keep`` columns, ``column_no`` and ``value``. NaN becomes null."""
    # The outer variant stops the optimiser from adding a non-empty filter that would build every array twice.
    cells_df = packed_df.select(*keep, FEATURES_COL).select(
        "*", posexplode_outer(FEATURES_COL).alias(COLUMN_NO_COL, VALUE_COL)
    )
    return cells_df.drop(FEATURES_COL).withColumn(
        VALUE_COL, F.expr(sql.present(VALUE_COL))
    )


def to_bands(
    packed_df: DataFrame,
    keep: Sequence[str],
    value_fn: Callable[[str], Column] = feature_at,
    num_features: int | None = None,
) -> DataFrame:
    """Explode to one row per band of features starting at ``column_no``, so aggregations hash their key less often.

    ``value_fn`` takes a SQL expression for the feature index, which may be out of bounds in the last band. If it
    derives more features than are packed, ``num_features`` gives the total.
    """
    starts = literal_array(
        range(
            0,
            num_features or max(len(feature_names(packed_df)), 1),
            len(BAND_VALUE_COLS),
        ),
        "int",
    )
    value_cols = (
        value_fn(f"{COLUMN_NO_COL} + {offset}").alias(name)
        for offset, name in enumerate(BAND_VALUE_COLS)
    )
    return packed_df.select("*", explode(starts).alias(COLUMN_NO_COL)).select(
        *keep, COLUMN_NO_COL, *value_cols
    )


def melt(
    wide_df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns of a wide DataFrame into cells."""
    return to_cells(pack(wide_df, columns, keep), keep)


def from_cells(
    cells_df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    names: Iterable[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Pack cells or bands. Rows must be unique by key and ``column_no``, which bounds group size by the column count.

    Each ``carry`` column is expected to be non-null in one row per key; that value is passed through.
    """
    names = list(names)
    sorted_cells = sort_array(
        collect_list(struct(COLUMN_NO_COL, array(*value_cols).alias("values")))
    )
    features = as_features(
        F.slice(flatten(sorted_cells["values"]), 1, len(names)), names
    )
    return cells_df.groupBy(key).agg(
        features, *(first(name, ignorenulls=True).alias(name) for name in carry)
    )


def column_name(
    columns: Sequence[str], alias: str = "column_name", number: str = COLUMN_NO_COL
) -> Column:
    """Look up the column name for the index stored in the ``number`` column."""
    return literal_array(columns, "string")[col(number)].alias(alias)


def reindex_by_column(
    stats_df: DataFrame, columns: Sequence[str], counts: Sequence[str] = ()
) -> DataFrame:
    """Replace ``column_no`` with the column name. Missing columns get a row of nulls, with 0 for ``counts``."""
    index_df = stats_df.sparkSession.range(len(columns), numPartitions=1).select(
        col("id").cast("int").alias(COLUMN_NO_COL)
    )
    stat_cols = (name for name in stats_df.columns if name != COLUMN_NO_COL)
    return index_df.join(stats_df, COLUMN_NO_COL, "left").select(
        column_name(columns),
        *(
            coalesce(name, lit(0)).alias(name) if name in counts else name
            for name in stat_cols
        ),
    )


def unpivot_by_column(
    wide_df: DataFrame,
    keep: Sequence[str],
    columns: Sequence[str],
    fields: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Unpivot a wide DataFrame to one row per source column, with a column for each of its features.

    ``fields`` maps each output column to a name pattern and a type, as in ``{"mean": ("{}_mean", "double")}``.
    A field is null if the feature is missing, or is a string when a numeric type is requested, or vice versa.
    """
    is_string = {
        column.name: isinstance(column.dataType, StringType)
        for column in wide_df.schema
    }

    def build_array_sql(pattern: str, dtype: str) -> str:
        names = (pattern.format(column) for column in columns)
        elements = (
            sql.quote(name) if is_string.get(name) == (dtype == "string") else "NULL"
            for name in names
        )
        return f"CAST({sql.array(elements)} AS ARRAY<{dtype}>)"

    arrays_df = wide_df.selectExpr(
        *keep,
        *(f"{build_array_sql(*field)} AS {name}" for name, field in fields.items()),
    )
    exploded_df = arrays_df.select(
        "*",
        posexplode_outer(literal_array(columns, "string")).alias(
            COLUMN_NO_COL, "column_name"
        ),
    )
    return exploded_df.selectExpr(
        *keep, "column_name", *(f"{name}[{COLUMN_NO_COL}] AS {name}" for name in fields)
    )


def unpivot_features(wide_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot a wide numeric DataFrame to the ``keep`` columns, ``feature`` and ``feature_value``."""
    feature_cols = [name for name in wide_df.columns if name not in keep]
    cells_df = melt(wide_df, feature_cols, keep)
    return cells_df.select(
        *keep,
        column_name(feature_cols, "feature"),
        col(VALUE_COL).alias("feature_value"),
    )


def feature_totals(wide_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Compute each row's non-null feature count, ``filled_features``, and the ``absolute_sum`` of its numeric features."""
    feature_fields = [field for field in wide_df.schema if field.name not in keep]
    string_cols = [
        field.name for field in feature_fields if isinstance(field.dataType, StringType)
    ]
    numeric_cols = [
        field.name for field in feature_fields if field.name not in string_cols
    ]
    non_null_flags = (f"int({sql.quote(name)} IS NOT NULL)" for name in string_cols)
    count_sql = " + ".join([f"size(array_compact({FEATURES_COL}))", *non_null_flags])
    return pack(wide_df, numeric_cols, [*keep, *string_cols]).select(
        *keep,
        F.expr(count_sql).alias("filled_features"),
        absolute_sum(FEATURES_COL).alias("absolute_sum"),
    )
