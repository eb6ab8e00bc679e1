"""Compare scalar Spark expressions with plain Python results."""

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from panelrisk.functions import dates, numbers, sql, text
from panelrisk.sources.tables import create_small_dataframe


def evaluate(spark, expression, values, data_type="DOUBLE"):
    column = expr(expression) if isinstance(expression, str) else expression
    return [
        row[0]
        for row in create_small_dataframe(
            spark, ([value] for value in values), f"x {data_type}"
        )
        .select(column)
        .collect()
    ]


HUNDREDTHS = st.integers(-(10**7), 10**7).map(lambda n: n / 100)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.floats(-1e9, 1e9) | HUNDREDTHS, min_size=20, max_size=60))
def test_floor_divide_and_quantise_match_python(spark, values):
    assert evaluate(spark, sql.floor_divide("x", 0.01), values) == [
        value // 0.01 for value in values
    ]
    assert evaluate(spark, sql.quantise("x"), values) == [
        math.floor(value * 100) for value in values
    ]


def test_quantise_handles_missing_and_very_large_values(spark):
    values = [0.29, -0.005, math.nan, None, 1e200]
    assert evaluate(spark, sql.quantise("x"), values) == [
        28,
        -1,
        None,
        None,
        1e200 * 100,
    ]


def test_division_by_zero_takes_the_sign_of_the_numerator(spark):
    assert evaluate(spark, sql.signed_ratio("x", "-0D"), [3.0, -3.0, 0.0, None]) == [
        math.inf,
        -math.inf,
        None,
        None,
    ]


def test_missing_scores_are_neither_clipped_nor_above_a_threshold(spark):
    values = [-0.2, 0.5, 1.5, math.nan, None]
    assert evaluate(spark, numbers.clip("x"), values) == [0, 0.5, 1, None, None]
    assert evaluate(spark, numbers.exceeds_threshold("x"), values) == [
        False,
        False,
        True,
        False,
        False,
    ]


def test_fraction_of_count_is_exact(spark):
    counts = [0, 35, 36, 10**15]
    assert evaluate(
        spark, numbers.fraction_of_count("x", 0.2, round_up=True), counts, "BIGINT"
    ) == [0, 7, 8, 2 * 10**14]
    assert evaluate(spark, numbers.fraction_of_count("x", 0.2), counts, "BIGINT") == [
        0,
        7,
        7,
        2 * 10**14,
    ]


def test_only_finite_ascii_numbers_are_parsed(spark):
    invalid_values = [
        "",
        " 1",
        "1\n",
        "1d",
        "0x1",
        "inf",
        "NaN",
        "1e999",
        "１",
        ".",
        None,
    ]
    parsed = evaluate(
        spark,
        text.parse_number("x"),
        ["+1", "-.5", "2.", "1e-2", *invalid_values],
        "STRING",
    )
    assert parsed == [1, -0.5, 2, 0.01, *[None] * len(invalid_values)]


def test_only_valid_iso_dates_are_parsed(spark):
    date_strings = ["2020-02-29", "2019-02-29", "2019-2-3", "2019-02-03 10:00"]
    assert evaluate(spark, text.parse_date("x"), date_strings, "STRING") == [
        date(2020, 2, 29),
        None,
        None,
        None,
    ]


def test_short_keys_are_signed(spark):
    keys = ["f" * 16, "zz8" + "0" * 15, "0" * 14 + "1A", "f" * 15, "g" * 16]
    assert evaluate(spark, text.short_key("x"), keys, "STRING") == [
        -1,
        -(2**63),
        26,
        None,
        None,
    ]


def test_year_month_keeps_leading_zeros(spark):
    assert evaluate(spark, dates.year_month("x"), [date(2018, 1, 31)], "DATE") == [
        "2018-01"
    ]


def test_unknown_category_returns_null_or_raises_in_strict_mode(spark):
    codes = {None: -1, "it's": 0}
    assert evaluate(
        spark, sql.encode("x", codes), ["it's", None, "IT'S"], "STRING"
    ) == [0, -1, None]
    with pytest.raises(SparkRuntimeException, match="Unknown category code: other"):
        evaluate(spark, sql.encode("x", codes, strict=True), ["other"], "STRING")
