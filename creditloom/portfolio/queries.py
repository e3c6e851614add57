"""Portfolio reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.cleaning.ledger import clean_ledger, cast_ledger_columns
from creditloom.months import DEFAULT_MONTHS
from creditloom.operators.skew import spread
from creditloom.portfolio import arrears
from creditloom.sources.catalog import read_table


def _read_typed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and cast the ledger without deduplicating, saving a shuffle for reports unaffected by duplicates."""
    return cast_ledger_columns(spread(read_table(spark, data_dir, "loan_ledger")))


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of loans ever overdue by origination month, over 24 months on book."""
    return arrears.vintage_curves(
        clean_ledger(read_table(spark, data_dir, "loan_ledger"))
    )


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly transition rates between current, overdue and paid off."""
    return arrears.roll_rates(_read_typed_ledger(spark, data_dir), DEFAULT_MONTHS)


def overdue_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's arrears spells, with peak overdue amount and cure date."""
    return arrears.spells(_read_typed_ledger(spark, data_dir))


def customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's total outstanding balance and arrears at every month start."""
    return arrears.exposure(_read_typed_ledger(spark, data_dir), DEFAULT_MONTHS)
