"""Tests for point-in-time correctness of features and labels."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from creditloom.cleaning.customers import (
    clean_attributes,
    clean_clickstream,
    clean_financials,
)
from creditloom.cleaning.ledger import clean_ledger
from creditloom.features.loans import get_latest_postings, build_payment_features
from creditloom.months import MonthRange
from creditloom.operators.lineage import checkpoint
from creditloom.sources.catalog import SOURCES, read_table
from tests.support import create_df, collect_sorted_rows

JULY = date(2023, 7, 1)
ONLY_JULY = MonthRange(JULY, JULY)
LEDGER_SCHEMA = "loan_id string, snapshot_date string, overdue_amt double, installment_num int, tenure int, balance double"


@pytest.fixture(scope="module")
def cleaned(spark, odd_dir):
    cleaners = (clean_ledger, clean_attributes, clean_financials, clean_clickstream)
    return [
        checkpoint(clean(read_table(spark, odd_dir, source.table)))
        for clean, source in zip(cleaners, SOURCES)
    ]


def test_trailing_window_excludes_start_date_and_includes_snapshot_date(spark):
    days = [
        "2023-01-01",
        "2023-01-02",
        "2023-04-01",
        "2023-04-02",
        "2023-07-01",
        "2023-07-02",
    ]
    postings_df = clean_ledger(
        create_df(spark, LEDGER_SCHEMA, [(day, day, 5.0, 12, 10, 1.0) for day in days])
    )
    result_df = build_payment_features(postings_df, ONLY_JULY).select(
        "loan_id", "num_overdue_6m", "sum_due_3m", "remaining_tenor"
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [
        (None, None, 0),
        (1, None, 0),
        (1, None, 0),
        (1, 0, 0),
        (1, 0, 0),
    ]


def test_posting_with_null_date_is_treated_as_latest(spark):
    ledger_df = create_df(
        spark,
        LEDGER_SCHEMA,
        [("a", "2023-06-01", 0.0, 1, 10, 9.0), ("a", "soon", 0.0, 0, 10, 7.0)],
    )
    postings_df = clean_ledger(
        ledger_df.withColumn("loan_start_date", F.lit("2023-05-01"))
    )
    assert collect_sorted_rows(
        get_latest_postings(postings_df, ONLY_JULY).select("post_date", "balance")
    ) == [(None, 7.0)]
