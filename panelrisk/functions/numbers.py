"""Column expressions for numeric values and arrays."""

from __future__ import annotations

import json
from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    from_json,
    lit,
    nanvl,
    when,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(as_column(value), lit(None))


def clip(value: Column | str, low: float = 0.0, high: float = 1.0) -> Column:
    """Clip a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this returns null for null or NaN input."""
    value = nan_to_null(value)
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def exceeds_threshold(score: Column | str, threshold: float = 0.5) -> Column:
    """Check whether a score is above the threshold. Null and NaN scores return false."""
    return coalesce(nan_to_null(score) > threshold, lit(False))


def fraction_of_count(
    count: Column | str, fraction: float, round_up: bool = False
) -> Column:
    """Compute a fraction of a count in exact integer arithmetic: a fifth of 35 is 7, not 7.000000000000001."""
    ratio = Fraction(fraction).limit_denominator(1_000_000)
    scaled = as_column(count).cast("bigint") * ratio.numerator + (
        ratio.denominator - 1 if round_up else 0
    )
    return call_function("div", scaled, lit(ratio.denominator))


def literal_array(values: Iterable, element_type: str = "double") -> Column:
    """Build an array that is sent to the JVM in one call and constant-folded into a literal."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def absolute_sum(values: Column | str) -> Column:
    """Sum the absolute values of an array, ignoring nulls."""
    return aggregate(
        values, lit(0.0), lambda acc, x: acc + coalesce(F.abs(x), lit(0.0))
    )
