"""Date parsing for the formats used by the source systems."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.names import quoted
from creditloom.functions.text import full_match_pattern

ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

# Two-digit years 00 to 68 map to the 2000s, and 69 to 99 to the 1900s.
_YEAR_2000S = r"([0-5]\d|6[0-8])"
_YEAR_1900S = r"(69|[7-9]\d)"

# Maps each numeric date pattern to the replacement that rewrites it as year-month-day.
_NUMERIC_DATE_FORMATS = {
    rf"(\d\d?)/(\d\d?)/{_YEAR_2000S}": "20$3-$1-$2",
    r"(\d\d?)/(\d\d?)/(?!0000)(\d{4})": "$3-$1-$2",
    rf"({ISO_DATE_PATTERN})(?: {_TIME_PATTERN})?": "$1",
    rf"(\d\d?)/(\d\d?)/{_YEAR_1900S}": "19$3-$1-$2",
}
_NAMED_MONTH_PATTERN = full_match_pattern(r"(\d\d?)-([A-Za-z]{3})-(\d\d)")


def parse_date(name: str) -> Column:
    """Parse ``M/D/YY``, ``M/D/YYYY``, ``YYYY-MM-DD`` (with an optional time) or ``D-Mon-YY``.

    Other formats and invalid dates return null. Parsing does not depend on other rows or on
    session settings, so the same string always yields the same date.
    """
    text_sql = f"string({quoted(name)})"
    iso_sql_by_pattern = {rf"\A{ISO_DATE_PATTERN}\z": text_sql}
    for date_pattern, replacement in _NUMERIC_DATE_FORMATS.items():
        iso_sql_by_pattern[full_match_pattern(date_pattern)] = (
            f"regexp_replace({text_sql}, r'{full_match_pattern(date_pattern)}', '{replacement}')"
        )
    iso_sql_by_pattern[_NAMED_MONTH_PATTERN] = _named_month_to_iso(text_sql)
    cases = " ".join(
        f"WHEN {text_sql} RLIKE r'{pattern}' THEN {iso_sql}"
        for pattern, iso_sql in iso_sql_by_pattern.items()
    )
    return F.expr(f"try_cast(CASE {cases} END AS date)")


def _named_month_to_iso(text_sql: str) -> str:
    day, month_name, short_year = (
        f"regexp_extract({text_sql}, r'{_NAMED_MONTH_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    month = f"find_in_set(translate({month_name}, '{ascii_uppercase}', '{ascii_lowercase}'), '{_MONTH_NAMES}')"
    return f"concat_ws('-', 1969 + pmod(int({short_year}) - 69, 100), {month}, {day})"


def month_start(date: Column | str) -> Column:
    """Truncate ``date`` to the first day of its month."""
    return F.trunc(date, "month")
