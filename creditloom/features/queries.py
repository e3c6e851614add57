"""Queries that build feature tables from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.cleaning.customers import (
    clean_attributes,
    clean_clickstream,
    clean_financials,
    filter_to_months,
)
from creditloom.cleaning.ledger import clean_ledger, cast_ledger_columns
from creditloom.features import visit_estimates
from creditloom.features.customers import (
    build_click_profiles,
    get_last_known_records,
    build_validity_intervals,
)
from creditloom.features.loans import get_latest_postings, build_payment_features
from creditloom.features.origination import build_origination_features
from creditloom.months import DEFAULT_MONTHS
from creditloom.operators.skew import spread
from creditloom.session import run_concurrently
from creditloom.sources.catalog import read_table


def _load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ledger(read_table(spark, data_dir, "loan_ledger"))


def _load_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_to_months(
        clean_attributes(read_table(spark, data_dir, "customer_attributes")),
        DEFAULT_MONTHS,
    )


def _load_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_to_months(
        clean_financials(spread(read_table(spark, data_dir, "customer_financials"))),
        DEFAULT_MONTHS,
    )


def _load_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = filter_to_months(
        clean_clickstream(spread(read_table(spark, data_dir, "clickstream"))),
        DEFAULT_MONTHS,
    )
    return clicks.filter(F.col("customer_id").isNotNull())


def loan_latest_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's latest known posting as of every month start."""
    return get_latest_postings(
        cast_ledger_columns(spread(read_table(spark, data_dir, "loan_ledger"))),
        DEFAULT_MONTHS,
    )


def ledger_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's last state and trailing three- and six-month payment metrics as of every month start."""
    return build_payment_features(_load_postings(spark, data_dir), DEFAULT_MONTHS)


def last_known_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last known age and occupation as of every month start."""
    return get_last_known_records(_load_attributes(spark, data_dir), DEFAULT_MONTHS)


def last_known_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last known financial record as of every month start."""
    return get_last_known_records(_load_financials(spark, data_dir), DEFAULT_MONTHS)


def click_median_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact signal medians per customer and month, over all visits to date."""
    return build_click_profiles(_load_clicks(spark, data_dir), DEFAULT_MONTHS)


def attribute_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity intervals for each customer's age and occupation, for point-in-time lookups."""
    return build_validity_intervals(_load_attributes(spark, data_dir))


def origination_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build borrower features for each loan, using only data available on its start date."""
    financials = read_table(spark, data_dir, "customer_financials")
    clicks = read_table(spark, data_dir, "clickstream")
    return build_origination_features(
        _load_postings(spark, data_dir), financials, spread(clicks)
    )


def approx_click_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of every signal per customer, using bounded-size sketches."""
    return visit_estimates.estimate_signal_medians(_load_clicks(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, trailing six-month and cumulative distinct visitor counts."""
    return visit_estimates.estimate_active_customers(
        _load_clicks(spark, data_dir), DEFAULT_MONTHS
    )
