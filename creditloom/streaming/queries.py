"""Queries that run each streaming job over all available data in a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from creditloom import schemas
from creditloom.models.estimators import fit_logistic
from creditloom.models.queries import read_training_tables
from creditloom.models.training_set import prepare_training_set
from creditloom.months import DEFAULT_MONTHS
from creditloom.operators.lineage import scratch_path
from creditloom.sources.catalog import read_table, stream_table
from creditloom.sources.lake import Lake
from creditloom.streaming import customers, deliveries, ledger, postings, scores


def _read_ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "loan_ledger", schemas.LEDGER)


def _read_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "past_scores", schemas.SCORES)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the branch files into Bronze tables and return the stored and quarantined counts."""
    files_df = stream_table(spark, data_dir, "csv_drops", schemas.DELIVERED_FILES)
    return deliveries.ingest_files(
        files_df, scratch_path(spark, "deliveries")
    ).catch_up()


def stream_ledger_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with duplicate postings removed."""
    return postings.deduplicate_posting_stream(
        _read_ledger_stream(spark, data_dir), scratch_path(spark, "postings")
    ).catch_up()


def stream_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each late or corrected posting."""
    changes_df = stream_table(spark, data_dir, "ledger_changes", schemas.LEDGER_CHANGES)
    job = ledger.upsert_latest_changes(
        changes_df,
        scratch_path(spark, "changes"),
        scratch_path(spark, "rejected-changes"),
    )
    return job.catch_up().drop("received_at", "post_month")


def stream_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label store incrementally as postings arrive."""
    return ledger.labels(
        _read_ledger_stream(spark, data_dir),
        scratch_path(spark, "labels"),
        DEFAULT_MONTHS,
    ).catch_up()


def stream_trailing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's trailing three- and six-month payment features."""
    job = postings.trailing_windows(
        _read_ledger_stream(spark, data_dir),
        scratch_path(spark, "windows"),
        DEFAULT_MONTHS,
    )
    return job.catch_up()


def stream_default_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans that have shown signs of default, with the date first flagged and their current arrears."""
    return ledger.default_watchlist(
        _read_ledger_stream(spark, data_dir), scratch_path(spark, "watchlist")
    ).catch_up()


def stream_latest_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current affordability ratios."""
    financials_df = stream_table(
        spark, data_dir, "customer_financials", schemas.FINANCIALS
    )
    return customers.latest_affordability(
        financials_df, scratch_path(spark, "affordability")
    ).catch_up()


def stream_click_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly visit counts and signal means."""
    clicks_df = stream_table(spark, data_dir, "clickstream", schemas.CLICKSTREAM)
    return customers.monthly_visits(
        clicks_df, scratch_path(spark, "monthly-visits"), DEFAULT_MONTHS
    ).catch_up()


def stream_score_outcome_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly accuracy and default rates from the score and label streams."""
    labels_df = stream_table(spark, data_dir, "loan_outcomes", schemas.LABELS)
    path = f"{Lake.scratch(spark).monitor_store_path}/live_outcomes"
    return scores.outcome_metrics(
        _read_scores_stream(spark, data_dir), labels_df, path
    ).catch_up()
