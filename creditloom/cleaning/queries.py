"""Data-quality reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.cleaning import audits
from creditloom.months import DEFAULT_MONTHS
from creditloom.operators.skew import spread
from creditloom.sources.catalog import CUSTOMER_SOURCES, read_table


def _read_customer_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        source.name: read_table(spark, data_dir, source.table)
        for source in CUSTOMER_SOURCES
    }


def cleaning_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, unparseable, repaired and rejected values in each numeric customer column."""
    return audits.audit_cleaning_impact(
        *map(spread, _read_customer_tables(spark, data_dir).values())
    )


def silver_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts with Silver, breaking down dropped rows by reason."""
    ledger = read_table(spark, data_dir, "loan_ledger")
    return audits.reconcile_row_counts(
        ledger, _read_customer_tables(spark, data_dir), DEFAULT_MONTHS
    )


def ledger_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans whose postings would distort their features or labels."""
    return audits.audit_ledger_integrity(read_table(spark, data_dir, "loan_ledger"))


def lookahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer records dated after each month start that leak into that month's features."""
    return audits.audit_lookahead(
        _read_customer_tables(spark, data_dir), DEFAULT_MONTHS
    )


def point_in_time_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the medians used for imputation with the point-in-time medians at each month start."""
    attributes = read_table(spark, data_dir, "customer_attributes")
    financials = read_table(spark, data_dir, "customer_financials")
    return audits.audit_imputation_medians(attributes, financials, DEFAULT_MONTHS)
