"""Calendar features that are independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    month,
    substring_index,
    trunc,
    weekday,
    year,
)

from panelrisk.functions.numbers import as_column


def month_start(time_col: Column | str) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than a string."""
    return trunc(as_column(time_col).cast("date"), "month")


def year_month(time_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return substring_index(as_column(time_col).cast("date").cast("string"), "-", 2)


def date_parts(time_col: Column | str, prefix: str = "") -> list[Column]:
    """Return year, month, day-of-month and weekday columns (Monday is 0)."""
    extractors = {"year": year, "month": month, "day": dayofmonth, "weekday": weekday}
    return [
        extractor(time_col).alias(prefix + name)
        for name, extractor in extractors.items()
    ]
