"""Ledger features: each loan's latest posting, last state and trailing payment behaviour.

Postings are first aggregated to one row per loan and month, with partial aggregation before the
shuffle. All windows run over those aggregates, so a loan has a few dozen rows regardless of its posting count.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.cleaning.ledger import (
    POSTING_VALUE_COLUMNS,
    dated,
    is_overdue,
    known_since_date,
)
from creditloom.functions.numbers import zero_if_null, safe_divide
from creditloom.months import MonthRange
from creditloom.operators.columns import with_columns_no_pushdown
from creditloom.operators.timeline import forward_fill

# The lengths of the trailing windows, in months.
TRAILING_WINDOWS = (6, 3)

# Maps each feature name to its source column in the loan's latest dated posting.
LAST_STATE = {
    "inst_num_last": "installment_num",
    "tenure_last": "tenure",
    "balance_last": "balance",
    "overdue_last": "overdue_amt",
    "due_last": "due_amt",
    "paid_last": "paid_amt",
    "loan_amt_last": "loan_amt",
}

# Maps each monthly payment metric to the function that aggregates it across months.
_MONTHLY_AGGREGATIONS = {
    "num_overdue": F.sum,
    "max_overdue": F.max,
    "sum_due": F.sum,
    "sum_paid": F.sum,
}
_PAYMENT_METRICS = (*_MONTHLY_AGGREGATIONS, "paid_to_due")

# The non-key columns returned by :func:`build_payment_features`, in order.
PAYMENT_FEATURES = (
    *LAST_STATE,
    "remaining_tenor",
    *(f"{name}_{length}m" for length in TRAILING_WINDOWS for name in _PAYMENT_METRICS),
)


def get_latest_postings(postings: DataFrame, months: MonthRange) -> DataFrame:
    """Return each loan's latest posting as of every month start, from its first posting onward.

    An undated posting is effective from the loan's start date and takes precedence over all dated ones.
    """
    return _build_loan_months(postings, months).select(
        "loan_id", "snapshot_date", *_latest_posting_columns()
    )


def build_payment_features(postings: DataFrame, months: MonthRange) -> DataFrame:
    """Build last-state and trailing payment features per loan and month start, using only dated postings."""
    return _with_trailing_aggregates(dated(postings), months).select(
        "loan_id", "snapshot_date", *_payment_feature_columns()
    )


def build_payment_windows(postings: DataFrame, months: MonthRange) -> DataFrame:
    """Unpivot the trailing payment metrics to one row per loan, month start and non-empty window."""
    windows = (
        F.struct(
            F.lit(length).alias("window_months"),
            *(F.col(f"{name}_{length}m").alias(name) for name in _PAYMENT_METRICS),
        )
        for length in TRAILING_WINDOWS
    )
    unpivoted = build_payment_features(postings, months).select(
        "loan_id", "snapshot_date", F.inline(F.array(*windows))
    )
    return unpivoted.filter(F.col("num_overdue").isNotNull())


def build_loan_features(postings: DataFrame, months: MonthRange) -> DataFrame:
    """Build the columns of both :func:`get_latest_postings` and :func:`build_payment_features` without a join.

    In a stored history, a late-arriving posting is excluded from the months before its ``first_snapshot``.
    The month range is split at each late arrival, with one pass per sub-range; otherwise one pass is enough.
    """
    if "first_snapshot" not in postings.columns:
        return _compute_loan_features(postings, months)
    first_snapshot = F.col("first_snapshot")
    late_arrivals = (
        postings.filter(
            (first_snapshot > months.first)
            & (known_since_date() <= F.add_months(first_snapshot, -1))
        )
        .select(first_snapshot)
        .distinct()
    )
    sub_ranges = months.split_at(month for (month,) in late_arrivals.collect())
    return reduce(
        DataFrame.union,
        (
            _compute_loan_features(
                postings.filter(first_snapshot <= sub_range.last), sub_range
            )
            for sub_range in sub_ranges
        ),
    )


def _compute_loan_features(postings: DataFrame, months: MonthRange) -> DataFrame:
    loan_months = _with_trailing_aggregates(postings, months)
    return loan_months.select(
        "loan_id",
        "snapshot_date",
        *_latest_posting_columns(),
        *_payment_feature_columns(),
    )


def _build_loan_months(
    postings: DataFrame, months: MonthRange, lookback_months: int = 0
) -> DataFrame:
    """Build one row per loan and month, starting ``lookback_months`` before the range."""
    is_dated = F.col("post_date").isNotNull()
    known_from = F.greatest(
        months.number_on_or_after(F.col("_since")), F.lit(-lookback_months)
    )
    monthly_aggs = (
        with_columns_no_pushdown(postings, {"_since": known_since_date()})
        .filter(F.col("loan_id").isNotNull() & (F.col("_since") <= months.last))
        .groupBy("loan_id", known_from.alias("known_from"))
        .agg(
            F.max(
                F.when(is_dated, F.struct("post_date", *POSTING_VALUE_COLUMNS))
            ).alias("dated"),
            F.max(
                F.when(~is_dated, F.struct("post_date", *POSTING_VALUE_COLUMNS))
            ).alias("undated"),
            *_payment_agg_exprs(is_dated),
        )
    )
    cumulative_window = (
        Window.partitionBy("loan_id")
        .orderBy("known_from")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    monthly_aggs = monthly_aggs.withColumns(
        {name: F.max(name).over(cumulative_window) for name in ("dated", "undated")}
    )
    loan_months = forward_fill(monthly_aggs, "loan_id", months, lookback_months)
    return loan_months.withColumn("snapshot_date", months.start_of(F.col("month_no")))


def _payment_agg_exprs(condition: Column) -> list[Column]:
    """Return payment aggregates over the postings matching ``condition``; all are null if none match."""
    return [
        F.sum(F.when(condition, is_overdue().cast("int"))).alias("num_overdue"),
        F.max(F.when(condition, F.col("overdue_amt"))).alias("max_overdue"),
        F.sum(F.when(condition, zero_if_null("due_amt"))).alias("sum_due"),
        F.sum(F.when(condition, zero_if_null("paid_amt"))).alias("sum_paid"),
    ]


def _with_trailing_aggregates(postings: DataFrame, months: MonthRange) -> DataFrame:
    loan_months = _build_loan_months(postings, months, max(TRAILING_WINDOWS))
    has_new_postings = F.col("month_no") == F.col("known_from")
    trailing_aggs = {}
    for length in TRAILING_WINDOWS:
        trailing_window = (
            Window.partitionBy("loan_id").orderBy("month_no").rowsBetween(1 - length, 0)
        )
        for name, agg_fn in _MONTHLY_AGGREGATIONS.items():
            trailing_aggs[f"{name}_{length}m"] = agg_fn(
                F.when(has_new_postings, F.col(name))
            ).over(trailing_window)
    return loan_months.withColumns(trailing_aggs).filter(
        months.wants(F.col("month_no"))
    )


def _latest_posting_columns() -> list[Column]:
    latest = F.coalesce("undated", "dated")
    return [latest[name].alias(name) for name in (*POSTING_VALUE_COLUMNS, "post_date")]


def _payment_feature_columns() -> list[Column | str]:
    latest = F.col("dated")
    remaining_tenor = latest["tenure"].cast("long") - latest["installment_num"]
    features = [latest[field].alias(name) for name, field in LAST_STATE.items()]
    features.append(
        F.when(remaining_tenor < 0, 0)
        .otherwise(remaining_tenor)
        .alias("remaining_tenor")
    )
    for length in TRAILING_WINDOWS:
        features += [f"{name}_{length}m" for name in _MONTHLY_AGGREGATIONS]
        features.append(
            safe_divide(f"sum_paid_{length}m", f"sum_due_{length}m").alias(
                f"paid_to_due_{length}m"
            )
        )
    return features


def resolve_loan_starts(postings: DataFrame) -> DataFrame:
    """Return ``start_date``, ``customer_id`` and ``first_overdue_date`` for each loan with a valid start date.

    If a loan's postings conflict, use the most frequent start date (the earliest on a tie) and the
    maximum customer id.
    """
    start_date = F.col("loan_start_date")
    start_date_counts = (
        postings.filter(F.col("loan_id").isNotNull())
        .groupBy("loan_id", start_date)
        .agg(
            F.count("*").alias("votes"),
            F.max("customer_id").alias("customer_id"),
            F.min(F.when(is_overdue(), F.col("post_date"))).alias("first_overdue_date"),
        )
    )
    most_frequent_start = F.min(
        F.when(start_date.isNotNull(), F.struct(-F.col("votes"), start_date))
    )["loan_start_date"]
    loans = start_date_counts.groupBy("loan_id").agg(
        F.max("customer_id").alias("customer_id"),
        most_frequent_start.alias("start_date"),
        F.min("first_overdue_date").alias("first_overdue_date"),
    )
    return loans.filter(F.col("start_date").isNotNull())
