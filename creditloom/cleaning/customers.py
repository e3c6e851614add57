"""Cleaning rules for the three customer tables: attributes, financials and clickstream."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom import schemas
from creditloom.functions.dates import month_start, parse_date
from creditloom.functions.names import column
from creditloom.functions.numbers import (
    parse_duration_months,
    loose_number,
    strict_number,
)
from creditloom.functions.text import replace_placeholders, trimmed
from creditloom.months import MonthRange
from creditloom.operators.columns import (
    normalize_column_names,
    require_columns,
    add_missing_columns,
    with_columns_no_pushdown,
    cast_to_double,
)
from creditloom.operators.quantiles import column_medians

UNKNOWN = "Unknown"

# Ages outside this range are treated as data-entry errors.
YOUNGEST_AGE, OLDEST_AGE = 18, 74

# Sentinel values that the source system writes for missing numbers.
ERROR_CODES = {
    "num_bank_accounts": (-1,),
    "num_of_loan": (-100,),
    "delay_from_due_date": (-1, -2, -3, -4, -5),
    "num_of_delayed_payment": (-3,),
}

# Placeholder strings and their replacements, per categorical column.
PLACEHOLDERS = {
    "occupation": {"_": UNKNOWN, "": UNKNOWN},
    "credit_mix": {"_": UNKNOWN},
    "payment_of_min_amount": {"NM": "No", "nm": "No"},
    "payment_behaviour": {"!@9#%8": UNKNOWN},
}

KEY_COLUMNS = ("customer_id", "snapshot_date")


def identify(raw: DataFrame, table_name: str) -> DataFrame:
    """Normalise the column names, trim ``customer_id`` and parse ``snapshot_date`` as a date."""
    df = require_columns(normalize_column_names(raw), KEY_COLUMNS, table_name)
    keys = {
        "customer_id": trimmed(F.col("customer_id").cast("string")),
        "snapshot_date": parse_date("snapshot_date"),
    }
    return with_columns_no_pushdown(df, keys)


def is_rejected(name: str, value: Column) -> Column:
    """Return whether a numeric value is an out-of-range age or an error code for the named column."""
    if name == "age":
        return ~value.between(YOUNGEST_AGE, OLDEST_AGE)
    return value.isin(*ERROR_CODES[name]) if name in ERROR_CODES else F.lit(False)


def nullify_error_codes(financials: DataFrame) -> DataFrame:
    """Cast only the columns that have error codes to double, replacing the codes with null."""
    error_code_columns = [name for name in ERROR_CODES if name in financials.columns]
    return cast_to_double(financials, error_code_columns, loose_number).withColumns(
        {name: _nullify_rejected(name) for name in error_code_columns}
    )


def get_signal_columns(df: DataFrame) -> list[str]:
    """Return the names of the behavioural signal columns."""
    return [name for name in df.columns if name.startswith(schemas.SIGNAL_PREFIX)]


def clean_attributes(raw: DataFrame) -> DataFrame:
    """Drop PII, label missing occupations as unknown and impute missing or out-of-range ages with the median.

    The median is computed over all parseable ages in the table, including out-of-range values.
    """
    df = add_missing_columns(normalize_column_names(raw), schemas.ATTRIBUTES).drop(
        *schemas.PII_COLUMNS
    )
    df = cast_to_double(df, ["age"], loose_number).withColumn(
        "occupation", trimmed(F.col("occupation"))
    )
    occupation = replace_placeholders(
        F.col("occupation"), PLACEHOLDERS["occupation"], UNKNOWN
    )
    cleaned = _impute_medians(
        identify(df, "attributes"), column_medians(df, ["age"])
    ).withColumn("occupation", occupation)
    return _reorder_columns(cleaned, schemas.ATTRIBUTES.names)


def clean_financials(raw: DataFrame) -> DataFrame:
    """Parse numbers, impute error codes with medians, replace placeholders and convert credit history age to months.

    Only the two key columns are required; other missing columns are skipped.
    """
    df = require_columns(normalize_column_names(raw), KEY_COLUMNS, "financials")
    error_code_columns = [name for name in ERROR_CODES if name in df.columns]
    medians = column_medians(nullify_error_codes(df), error_code_columns)

    column_exprs = {
        name: replace_placeholders(F.col(name), PLACEHOLDERS[name], UNKNOWN)
        for name in schemas.FINANCIAL_CATEGORICAL_COLUMNS
        if name in df.columns
    }
    if "credit_history_age" in df.columns:
        column_exprs["credit_history_months"] = parse_duration_months(
            F.col("credit_history_age")
        )
    parsed = cast_to_double(
        identify(df, "financials"), schemas.FINANCIAL_NUMERIC_COLUMNS, loose_number
    )
    cleaned = _impute_medians(parsed, medians).withColumns(column_exprs)
    return _reorder_columns(
        cleaned, [*schemas.FINANCIALS.names, "credit_history_months"]
    )


def clean_clickstream(raw: DataFrame) -> DataFrame:
    """Strictly parse every ``fe_`` column as a number. Nothing is imputed, so this also supports streaming input."""
    df = identify(raw, "clickstream")
    signal_columns = get_signal_columns(df)
    return _reorder_columns(
        cast_to_double(df, signal_columns, strict_number),
        ["customer_id", *signal_columns],
    )


def filter_to_months(cleaned: DataFrame, months: MonthRange) -> DataFrame:
    """Filter to rows dated in the given months and add ``snapshot_month``."""
    snapshot_date = F.col("snapshot_date")
    return cleaned.filter(months.covers(snapshot_date)).withColumn(
        "snapshot_month", month_start(snapshot_date)
    )


def _nullify_rejected(name: str) -> Column:
    return F.when(~is_rejected(name, F.col(name)), F.col(name))


def _impute_medians(df: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    return df.withColumns(
        {
            name: F.coalesce(_nullify_rejected(name), F.lit(median))
            for name, median in medians.items()
        }
    )


def _reorder_columns(df: DataFrame, schema_columns: Sequence[str]) -> DataFrame:
    """Put schema columns first, then extra columns, then ``snapshot_date``, regardless of the export's order."""
    columns = [name for name in df.columns if name != "snapshot_date"]
    ordered = [name for name in schema_columns if name in columns] + [
        name for name in columns if name not in schema_columns
    ]
    return df.select(*map(column, ordered), "snapshot_date")
