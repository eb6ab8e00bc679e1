"""Builders for SQL expression strings.

Projections in this library are hundreds or thousands of columns wide. Building them with the Column API costs
several JVM calls per operator, adding up to seconds, whereas a SQL string is sent once. Each function takes
and returns SQL; wrap the result in ``F.expr`` to use it as a Column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

# Every double of at least this magnitude is an integer.
_MIN_INTEGRAL_DOUBLE = 2.0**52
# Every integer up to this magnitude is exactly representable as a double.
_MAX_EXACT_INTEGER = 2.0**53


def quote(name: str) -> str:
    """Quote a column name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format a finite number as a double literal. Without the suffix, Spark would use decimal arithmetic."""
    return f"{float(value)!r}D"


def string(value: str) -> str:
    """Format a value as an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def double_array(columns: Iterable[str]) -> str:
    """Combine the named columns into an array of doubles."""
    return f"CAST({array(quote(name) for name in columns)} AS ARRAY<DOUBLE>)"


def present(value: str) -> str:
    """Replace NaN with null. Apply this before any comparison, because Spark orders NaN above every number."""
    return f"nanvl({value}, NULL)"


def quantise(value: str, scale: float = 100) -> str:
    """Compute ``floor(value * scale)`` as a double, or null for NaN. Floating-point error maps 0.29 to 28."""
    scaled = f"{value} * {double(scale)}"
    return f"IF(abs({scaled}) < {double(_MIN_INTEGRAL_DOUBLE)}, CAST(floor({scaled}) AS DOUBLE), {present(scaled)})"


def round_half_up(value: str, decimals: int) -> str:
    """Round in double arithmetic, which is many times faster than Spark's decimal-based ``round``."""
    scale = 10.0**decimals
    rounded = f"signum({value}) * floor(abs({value}) * {double(scale)} + 0.5D) / {double(scale)}"
    return (
        f"IF(abs({value}) < {double(_MAX_EXACT_INTEGER / scale)}, {rounded}, {value})"
    )


def floor_divide(value: str, divisor: float) -> str:
    """Floor-divide by a positive divisor using the exact quotient, like Python's ``//``.

    This differs from ``floor(value / divisor)``: the double 0.01 is slightly above 1/100, so ``1 // 0.01`` is 99.
    """
    remainder = f"({value} % {double(divisor)})"
    return f"(rint(({value} - {remainder}) / {double(divisor)}) - IF({remainder} < 0, 1, 0))"


def force_codegen_split(value: str) -> str:
    """Force an expression into its own generated method without changing its value.

    Spark generates a separate method for a repeated subexpression. In a projection with many long expressions,
    inlining them all would produce a method too large for the JVM to compile.
    """
    return f"greatest({value}, {value})"


def signed_ratio(numerator: str, denominator: str) -> str:
    """Divide two values. Division by zero returns infinity with the numerator's sign, and 0/0 returns null."""
    signed_infinity = present(f"signum({numerator}) * double('Infinity')")
    return f"IF({denominator} = 0, {signed_infinity}, try_divide({numerator}, {denominator}))"


def encode(value: str, codes: Mapping[str | None, int], strict: bool = False) -> str:
    """Map a category to its TINYINT code. Unknown categories become null, or fail the job if ``strict``."""
    cases = " ".join(
        f"WHEN {value} {'IS NULL' if text is None else '= ' + string(text)} THEN {code}"
        for text, code in codes.items()
    )
    fallback = (
        f"raise_error(concat('Unknown category code: ', coalesce({value}, 'null')))"
        if strict
        else "NULL"
    )
    return f"CAST(CASE {cases} ELSE {fallback} END AS TINYINT)"
