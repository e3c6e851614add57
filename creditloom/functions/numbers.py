"""Number parsing and arithmetic that return null instead of NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.names import quoted
from creditloom.functions.text import PADDING, trimmed, full_match_pattern

_SMALL_INTEGER_PATTERN = r"\A-?\d{1,9}+\z"
_PLAIN_DECIMAL_PATTERN = r"\A-?\d{1,30}+\.\d++\z"
_GENERAL_DECIMAL_PATTERN = full_match_pattern(
    r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
)


def to_finite_double(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    number = f"double({quoted(name)})"
    return F.expr(f"if(abs({number}) < double('inf'), {number}, NULL)")


def _nullify_non_finite(number: Column) -> Column:
    # Modulo infinity preserves finite values and turns the rest into NaN, evaluating the input only once.
    return F.nanvl(number % float("inf"), F.lit(None))


def loose_number(text: Column) -> Column:
    """Parse a number after stripping non-numeric characters: ``$1,234.50_`` becomes 1234.5.

    Only digits, ``.`` and ``-`` are kept, so ``1e5`` parses as 15, and ``12-3`` as null.
    """
    stripped = F.regexp_replace(text, "[^0-9.-]", "")
    return _parse_number_fast_path(text).otherwise(
        _nullify_non_finite(stripped.try_cast("double"))
    )


def strict_number(text: Column) -> Column:
    """Parse the trimmed string as a decimal with optional sign and exponent, or return null."""
    return _parse_number_fast_path(text).when(
        text.rlike(_GENERAL_DECIMAL_PATTERN),
        _nullify_non_finite(trimmed(text).cast("double")),
    )


def _parse_number_fast_path(text: Column) -> Column:
    """Parse small integers and plain decimals (nearly all values) at a third of the general path's cost."""
    integer_case = F.when(
        text.rlike(_SMALL_INTEGER_PATTERN), text.cast("int").cast("double")
    )
    return integer_case.when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.cast("double"))


def parse_duration_months(text: Column) -> Column:
    """The months in a text like ``7 Years and 5 Months``; an absent unit counts as 0."""

    def extract_amount(unit: str) -> Column:
        digits = F.regexp_extract(text, rf"(?i)(?<!\d)(\d++){PADDING}{unit}", 1)
        return F.concat(F.lit("0"), digits).try_cast("int")

    return F.try_add(
        F.try_multiply(extract_amount("year"), F.lit(12)), extract_amount("month")
    )


def safe_divide(dividend: str, divisor: str, epsilon: float = 0.0) -> Column:
    """Return ``dividend / (divisor + epsilon)`` for two columns, or null where the divisor is 0."""
    return _nullify_non_finite(
        F.try_divide(dividend, F.nullif(divisor, F.lit(0)) + epsilon)
    )


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))
