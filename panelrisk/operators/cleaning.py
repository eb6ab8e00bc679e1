"""Row-level cleaning of wide tables. Each operator is one projection or filter and supports streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, trim
from pyspark.sql.types import DoubleType, FloatType, NumericType

from panelrisk.functions import sql
from panelrisk.functions.text import parse_number
from panelrisk.schema import PanelSpec


def _transform_columns(
    table: DataFrame, columns: Iterable[str], build_expr: Callable[[str], str]
) -> DataFrame:
    selected_cols = set(columns)
    return table.selectExpr(
        *(
            (
                f"{build_expr(name)} AS {sql.quote(name)}"
                if name in selected_cols
                else sql.quote(name)
            )
            for name in table.columns
        )
    )


def floating_columns(table: DataFrame) -> list[str]:
    return [
        field.name
        for field in table.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]


def nan_to_null(table: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return _transform_columns(
        table, floating_columns(table), lambda name: sql.present(sql.quote(name))
    )


def fill_values(table: DataFrame, fill_map: Mapping[str, float]) -> DataFrame:
    """Replace null and NaN with a per-column fill value. The filled columns become doubles."""
    return _transform_columns(
        table,
        fill_map,
        lambda name: f"coalesce({sql.present(sql.quote(name))}, {sql.double(fill_map[name])})",
    )


def fill_constant(
    table: DataFrame, value: float, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace null and NaN with ``value`` in ``columns`` (default: all numeric columns, leaving strings unchanged)."""
    if columns is None:
        columns = [
            field.name
            for field in table.schema
            if isinstance(field.dataType, NumericType)
        ]
    return fill_values(table, dict.fromkeys(columns, value))


def require_complete(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fail any job that reads a null or NaN in these numeric columns. The check is lazy and needs no extra scan."""

    def build_null_check(name: str) -> str:
        return f"coalesce({sql.present(sql.quote(name))}, raise_error({sql.string(f'{name} has a missing value')}))"

    return _transform_columns(table, columns, build_null_check)


def denoise(
    statements: DataFrame, spec: PanelSpec, scale: float = 100, strict: bool = False
) -> DataFrame:
    """Encode string categories as TINYINT and floor all other values to hundredths, stored as FLOAT.

    The raw values contain noise below 0.01; removing it lowers their cardinality, so the table compresses far better.
    An unknown code becomes null, or fails the job if ``strict`` is set.
    """

    def build_denoise_expr(name: str) -> str:
        if name in spec.codes:
            return sql.encode(sql.quote(name), spec.codes[name], strict)
        return f"float({sql.quantise(sql.quote(name), scale)})"

    return _transform_columns(statements, spec.value_columns, build_denoise_expr)


def find_unknown_codes(statements: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the keys and string categories of rows with a value that is not in its column's code mapping."""
    is_unknown = " OR ".join(
        f"{sql.encode(sql.quote(name), codes)} IS NULL"
        for name, codes in spec.codes.items()
    )
    return statements.filter(is_unknown or "false").select(*spec.keys, *spec.codes)


def present_count(table: DataFrame, columns: Sequence[str]) -> Column:
    """Return the per-row count of ``columns`` that are neither null nor NaN."""
    float_cols = set(floating_columns(table))
    values = (
        sql.present(sql.quote(name)) if name in float_cols else sql.quote(name)
        for name in columns
    )
    not_null_flags = sql.array(f"{value} IS NOT NULL" for value in values)
    return expr(f"size(array_remove({not_null_flags}, false))")


def is_complete(
    table: DataFrame,
    columns: Sequence[str],
    how: str = "any",
    threshold: int | None = None,
) -> Column:
    """Return a predicate that is false when any or all of ``columns`` are missing, depending on ``how``.

    If given, ``threshold`` overrides ``how`` and sets the minimum number of non-missing values.
    """
    if how not in ("any", "all"):
        raise ValueError(f"how must be 'any' or 'all', not {how!r}")
    if threshold is None:
        threshold = len(columns) if how == "any" else 1
    return present_count(table, columns) >= threshold


def drop_incomplete(
    table: DataFrame,
    columns: Sequence[str],
    how: str = "any",
    threshold: int | None = None,
) -> DataFrame:
    """Drop rows that fail the ``is_complete`` check."""
    return table.filter(is_complete(table, columns, how, threshold))


def parse_label(text: Column | str) -> Column:
    """Parse a string label as a number, returning null if it is malformed or not finite. Only spaces are trimmed."""
    return parse_number(trim(text))


def measurement_checksums(
    statements: DataFrame, spec: PanelSpec, keep_cols: Sequence[str]
) -> DataFrame:
    """Compute three checksums per row to detect missing, changed or misplaced measurements.

    ``filled_measurements`` counts the non-missing values; ``positive_sum`` and ``negative_sum`` sum the positive and
    negative values respectively, each weighted by its 1-based column position.
    """
    weighted_values = f"array_compact(transform({sql.double_array(spec.measurements)}, (x, n) -> {sql.present('x')} * (n + 1)))"
    return statements.selectExpr(*keep_cols, f"{weighted_values} AS _terms").selectExpr(
        *keep_cols,
        "size(_terms) AS filled_measurements",
        "aggregate(_terms, 0D, (total, x) -> total + greatest(x, 0D)) AS positive_sum",
        "aggregate(_terms, 0D, (total, x) -> total + least(x, 0D)) AS negative_sum",
    )
