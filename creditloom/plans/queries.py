"""Run pipeline stages once on a directory of input tables, in an isolated lake, and return their outputs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from creditloom.cleaning.customers import get_signal_columns
from creditloom.cleaning.ledger import POSTING_VALUE_COLUMNS
from creditloom.features.customers import CLICK_FLAG
from creditloom.features.loans import PAYMENT_FEATURES
from creditloom.functions.names import array_of
from creditloom.models.estimators import fit_forest
from creditloom.models.queries import read_training_tables
from creditloom.models.training_set import prepare_training_set
from creditloom.monitoring.queries import read_scores_and_labels
from creditloom.months import DEFAULT_MONTHS, MonthRange
from creditloom.operators.skew import hint_shuffle_join
from creditloom.schemas import (
    DELIVERED_FILES,
    FINANCIAL_CATEGORICAL_COLUMNS,
    FINANCIAL_NUMERIC_COLUMNS,
    LABEL,
    LOAN_MONTH_KEYS,
    SIGNALS,
)
from creditloom.session import run_concurrently
from creditloom.sources.catalog import (
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    Source,
    read_table,
    stream_table,
)
from creditloom.sources.lake import Lake
from creditloom.streaming import deliveries


def _to_double_array(columns: Sequence[str]) -> Column:
    return array_of(columns).cast("array<double>")
