"""Tests for column functions using literal values. The malformed strings are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from creditloom.functions.dates import parse_date
from creditloom.functions.numbers import (
    parse_duration_months,
    to_finite_double,
    loose_number,
    safe_divide,
    strict_number,
)
from creditloom.functions.text import (
    lowered,
    nullify_missing_tokens,
    replace_placeholders,
    trimmed,
)
from creditloom.months import MonthRange, parse_date_argument
from tests.support import create_df, session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    """Yield a helper that asserts an expression's result for each value of column ``x``, with ANSI mode on and off."""

    def assert_evaluates_to(expression, expected: dict, data_type: str = "string"):
        df = create_df(
            spark, f"position int, x {data_type}", list(enumerate(expected))
        ).repartition(2)
        results = dict(df.select("position", expression).collect())
        assert {
            value: results[position] for position, value in enumerate(expected)
        } == expected

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_evaluates_to


def test_loose_number_strips_non_numeric_characters(check):
    valid = {
        "12": 12,
        "1_2": 12,
        "1e5": 15,
        ".5": 0.5,
        "5.": 5,
        "$1,234.50": 1234.5,
        "__-3__": -3,
    }
    invalid = ["_", "12-3", "-", ".", "--5", "1.2.3", "", "9" * 400, "\u0663", None]
    check(loose_number(F.col("x")), valid | dict.fromkeys(invalid))


def test_strict_number_accepts_only_decimals(check):
    valid = {
        "42": 42,
        "\t42\xa0": 42,
        "+7": 7,
        "-88.5": -88.5,
        ".5": 0.5,
        "5.": 5,
        "1e2": 100,
        "1E-2": 0.01,
    }
    invalid = [
        "17_",
        "1,204",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1 2",
        "\x011",
        "e5",
        ".",
        "",
        None,
    ]
    check(strict_number(F.col("x")), valid | dict.fromkeys(invalid))


def test_to_finite_double_preserves_only_finite_values(check):
    finite_values = {value: value for value in (0.0, -2.5, 1.7e308, 5e-324)}
    check(
        to_finite_double("x"),
        finite_values
        | dict.fromkeys([float("nan"), float("inf"), float("-inf"), None]),
        "double",
    )


def test_parse_date_accepts_all_supported_formats(check):
    date_strings = [
        "1/5/23",
        "01/05/2023",
        "2023-01-05",
        "2023-01-05 10:11:12",
        "5-Jan-23",
        "05-JAN-23",
        "\xa01/5/23\t",
    ]
    check(parse_date("x"), dict.fromkeys(date_strings, date(2023, 1, 5)))


def test_two_digit_years_pivot_at_69(check):
    expected = {
        "1/1/69": 1969,
        "1/1/99": 1999,
        "1/1/00": 2000,
        "1/1/68": 2068,
        "1-Jan-69": 1969,
        "1-Jan-68": 2068,
    }
    check(F.year(parse_date("x")), expected)


def test_parse_date_returns_null_for_invalid_dates_and_unsupported_formats(check):
    invalid_dates = [
        "13/5/23",
        "2/29/23",
        "0/0/00",
        "2023-02-30",
        "31-Apr-23",
        "0000-01-01",
        "2023-01-05 24:00:00",
    ]
    unsupported = [
        "2023",
        "2023-1-5",
        "2023-01-05T10:11:12",
        "1/5/023",
        "5-Janu-23",
        "5-Foo-23",
        "1/5/23 x",
        "",
        None,
    ]
    check(parse_date("x"), dict.fromkeys(invalid_dates + unsupported))


def test_parse_duration_months(check):
    expected = {
        "22 Years and 1 Months": 265,
        "3 years": 36,
        "7MONTHS": 7,
        "2 month, 1 year": 14,
        "2.5 years": 60,
    }
    check(
        parse_duration_months(F.col("x")),
        expected | {"unknown": 0, "999999999 years": None, None: None},
    )


def test_safe_divide_returns_null_for_invalid_divisor_or_overflow(spark):
    df = create_df(
        spark,
        "a double, b double",
        [(1.0, 2.0), (1.0, 0.0), (1.0, None), (1.0, -1e-6), (1e308, 1e-5)],
    )
    assert [row[0] for row in df.select(safe_divide("a", "b", 1e-6)).collect()] == [
        1 / 2.000001,
        None,
        None,
        None,
        None,
    ]


def test_trim_and_lowercase_handle_unicode(check):
    check(
        lowered(trimmed(F.col("x"))),
        {"\u2003\tA b\xa0\n": "a b", "ÄB": "äb", "\u200bA": "\u200ba", " ": ""},
    )


def test_missing_tokens_require_exact_match(check):
    unchanged = {text: text for text in ("-", " NA", "Null", "none")}
    check(
        nullify_missing_tokens("x"),
        unchanged
        | dict.fromkeys(["", "NA", "N/A", "n/a", "null", "NULL", "None", "nan", "NaN"]),
    )


def test_placeholders_require_exact_match(check):
    check(
        replace_placeholders(F.col("x"), {"_": "?"}, "none"),
        {"_": "?", "__": "__", " _": " _", None: "none"},
    )


def test_month_range_truncates_to_month_start_and_validates_dates():
    months = MonthRange.between("2023-11-15", "1/1/24")
    assert list(months) == [date(2023, 11, 1), date(2023, 12, 1), date(2024, 1, 1)]
    with pytest.raises(ValueError, match="before the start"):
        MonthRange.between("2024-01-01", "2023-12-31")
    with pytest.raises(ValueError, match="not a readable date"):
        parse_date_argument("2023-02-30")


def test_month_range_maps_dates_to_month_offsets(check):
    months = MonthRange.between("2023-01-01", "2023-06-01")
    dates = [
        date(2022, 12, 1),
        date(2022, 12, 31),
        date(2023, 1, 1),
        date(2023, 1, 2),
        date(2024, 2, 29),
    ]
    check(months.number_of(F.col("x")), dict(zip(dates, [-1, -1, 0, 0, 13])), "date")
    check(
        months.number_on_or_after(F.col("x")),
        dict(zip(dates, [-1, 0, 0, 1, 14])),
        "date",
    )
