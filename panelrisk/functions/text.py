"""Strict parsing and key derivation for string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, shiftleft, substring, when

from panelrisk.functions.numbers import as_column

# An ASCII decimal number with optional sign and exponent. Possessive quantifiers prevent backtracking.
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Strings that represent a missing number in exported files.
MISSING_NUMBER_TOKENS = ("", "NaN")


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Anchoring with ``$`` would allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_number(text: Column | str) -> Column:
    """Parse a finite ASCII decimal as a double, or null if invalid. A plain cast would also accept 'inf' and '1d'."""
    number = as_column(text).try_cast("double")
    return when(
        full_match(text, NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
    )


def parse_date(text: Column | str) -> Column:
    """Parse a yyyy-MM-dd date, returning null if it is invalid."""
    return when(full_match(text, DATE_PATTERN), as_column(text).try_cast("date"))


def short_key(text: Column | str) -> Column:
    """Parse the last 16 characters as a signed 64-bit hex integer, returning null unless they are 16 hex digits."""
    suffix = substring(text, -16, 16)
    high, low = (
        conv(substring(suffix, start, 8), 16, 10).try_cast("bigint") for start in (1, 9)
    )
    return when(
        full_match(suffix, "[0-9a-fA-F]{16}"), shiftleft(high, 32).bitwiseOR(low)
    )
