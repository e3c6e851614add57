"""Cleaning rules for the loan ledger. Each distinct ledger row is a posting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom import schemas
from creditloom.functions.dates import month_start, parse_date
from creditloom.functions.names import quoted
from creditloom.functions.numbers import strict_number
from creditloom.months import MonthRange
from creditloom.operators.columns import (
    normalize_column_names,
    add_missing_columns,
    with_columns_no_pushdown,
    cast_to_double,
)

# Non-key columns of a posting, in the order used to break ties between postings on the same date.
POSTING_VALUE_COLUMNS = (
    "customer_id",
    "loan_start_date",
    *schemas.LEDGER_COUNTERS,
    *schemas.LEDGER_AMOUNTS,
)
POSTING_COLUMNS = ("loan_id", *POSTING_VALUE_COLUMNS, "post_date")


def find_posting_date_column(columns: Sequence[str]) -> str | None:
    """Return ``snapshot_date`` if present, falling back to the first column with ``date`` in its name."""
    return (
        "snapshot_date"
        if "snapshot_date" in columns
        else next((name for name in columns if "date" in name), None)
    )


def cast_ledger_columns(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast ledger columns, parsing dates and replacing NaN amounts with null. Does not deduplicate or trim ids.

    Ledger columns missing from ``raw`` are null. Extra columns are dropped unless listed in ``keep``.
    """
    df = normalize_column_names(raw)
    date_column = find_posting_date_column(df.columns) or "snapshot_date"
    df = add_missing_columns(df, schemas.LEDGER)
    df = with_columns_no_pushdown(df, {"post_date": parse_date(date_column)})
    casts = {name: F.col(name).try_cast("int") for name in schemas.LEDGER_COUNTERS}
    casts["loan_start_date"] = parse_date("loan_start_date")
    df = cast_to_double(df, schemas.LEDGER_AMOUNTS, strict_number).withColumns(casts)
    return df.selectExpr(*POSTING_COLUMNS, *map(quoted, keep))


def clean_ledger(raw: DataFrame) -> DataFrame:
    """Deduplicate and cast the ledger. Raw values are compared, so rows differing only in date format stay distinct."""
    df = normalize_column_names(raw)
    extra_columns = [
        name for name in df.columns if name not in (*POSTING_COLUMNS, "snapshot_date")
    ]
    return cast_ledger_columns(df.distinct(), keep=extra_columns)


def dated(postings: DataFrame) -> DataFrame:
    """Filter to postings with a non-null ``loan_id`` and ``post_date``."""
    return postings.filter(
        F.col("loan_id").isNotNull() & F.col("post_date").isNotNull()
    )


def is_overdue() -> Column:
    """Return whether a posting has an overdue amount. As with the next two predicates, null inputs yield false."""
    return F.coalesce(F.col("overdue_amt") > 0, F.lit(False))


def is_final() -> Column:
    """Return whether a posting is the loan's final instalment."""
    return F.coalesce(F.col("installment_num") == F.col("tenure"), F.lit(False))


def has_residual_balance() -> Column:
    """Return whether a posting is the final instalment and still has an outstanding balance."""
    return is_final() & F.coalesce(F.col("balance") > 0, F.lit(False))


def with_post_month(postings: DataFrame) -> DataFrame:
    """Add ``post_month``, which is null for undated postings."""
    return postings.withColumn("post_month", month_start("post_date"))


def known_since_date() -> Column:
    """Return the date a posting enters the loan history: ``post_date``, falling back to ``loan_start_date``."""
    return F.coalesce("post_date", "loan_start_date")


def with_first_snapshot(postings: DataFrame, months: MonthRange) -> DataFrame:
    """Filter to postings known by the last month and add the first monthly snapshot that includes each one.

    The history as of any month start is then the rows with ``first_snapshot`` on or before it, so the
    ledger is stored once instead of once per month.
    """
    first_month_no = F.greatest(months.number_on_or_after(F.col("_since")), F.lit(0))
    known_postings = with_columns_no_pushdown(
        postings, {"_since": known_since_date()}
    ).filter(F.col("_since") <= months.last)
    return known_postings.withColumn(
        "first_snapshot", months.start_of(first_month_no)
    ).drop("_since")
