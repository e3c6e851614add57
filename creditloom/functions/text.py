"""Trimming and whole-value replacement for string columns."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.names import quoted

_WHITE_SPACE = r"\p{IsWhite_Space}"
PADDING = f"{_WHITE_SPACE}*+"

# Strings that represent a missing value in CSV exports.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "None", "nan", "NaN")


def full_match_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to match a whole string, allowing leading and trailing whitespace."""
    return rf"\A{PADDING}{pattern}{PADDING}\z"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing whitespace. Unlike ``trim``, this includes tabs and non-breaking spaces."""
    # The lookbehind ensures each inner run of whitespace is tried only once, keeping the match linear-time.
    return F.regexp_replace(
        text,
        rf"\A{_WHITE_SPACE}++|{_WHITE_SPACE}(?<!{_WHITE_SPACE}{{2}}){PADDING}\z",
        "",
    )


def lowered(text: Column) -> Column:
    """Lowercase a string, with an ASCII fast path that avoids loading Unicode case tables in each JVM."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(
        is_ascii, F.translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(F.lower(text))


def nullify_missing_tokens(name: str) -> Column:
    """Replace ``MISSING_TOKENS`` values in a string column with null."""
    return F.expr(f"if({quoted(name)} IN {MISSING_TOKENS!r}, NULL, {quoted(name)})")


def replace_placeholders(
    text: Column, replacements: Mapping[str, str], null_replacement: str
) -> Column:
    """Replace exact placeholder matches using ``replacements``, and nulls with ``null_replacement``."""
    replaced = F.when(text.isNull(), null_replacement)
    for placeholder, replacement in replacements.items():
        replaced = replaced.when(text == placeholder, replacement)
    return replaced.otherwise(text)
