"""Queries that run label analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from creditloom.labels.studies import sweep_label_horizons, find_restated_labels
from creditloom.months import DEFAULT_MONTHS
from creditloom.sources.catalog import read_table


def label_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly default rates for horizons of 3, 6, 9 and 12 months."""
    return sweep_label_horizons(
        read_table(spark, data_dir, "loan_ledger"), DEFAULT_MONTHS
    )


def label_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that change when late-arriving and corrected postings are upserted into the ledger."""
    ledger = read_table(spark, data_dir, "loan_ledger")
    changes = read_table(spark, data_dir, "ledger_changes")
    return find_restated_labels(ledger, changes, DEFAULT_MONTHS)
