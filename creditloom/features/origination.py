"""Point-in-time borrower features as of each loan's start date, for application scorecards.

Before the join, loans are deduplicated by borrower and start date, and customer records are
aggregated to one row per day. The work per borrower is then bounded by the number of days, even for
a skewed key such as a dealer with a large share of both the loans and the visits.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.cleaning.customers import (
    clean_clickstream,
    identify,
    get_signal_columns,
)
from creditloom.features.loans import resolve_loan_starts
from creditloom.functions.dates import month_start
from creditloom.functions.names import quoted
from creditloom.functions.numbers import loose_number, zero_if_null
from creditloom.operators.columns import cast_to_double
from creditloom.operators.lineage import checkpoint
from creditloom.operators.skew import find_skewed_keys, salted_lookup_join

# The clickstream lookback window before the loan's start date, in months.
CLICK_LOOKBACK_MONTHS = 6

_FINANCIAL_COLUMNS = ("outstanding_debt", "annual_income")
_APPLICATION_KEYS = ["customer_id", "start_date"]


def build_origination_features(
    postings: DataFrame, raw_financials: DataFrame, raw_clicks: DataFrame
) -> DataFrame:
    """Return the borrower's latest debt, income and recent signal means as of each loan's start date."""
    loans = checkpoint(
        resolve_loan_starts(postings).select("loan_id", *_APPLICATION_KEYS)
    )
    applications = (
        loans.filter(F.col("customer_id").isNotNull())
        .select(*_APPLICATION_KEYS)
        .distinct()
    )
    clicks = clean_clickstream(raw_clicks)
    lookups = [
        _join_financials_as_of(applications, raw_financials),
        _aggregate_recent_visits(applications, clicks),
    ]
    null_means = F.array_repeat(
        F.lit(None).cast("double"), len(get_signal_columns(clicks))
    )
    return salted_lookup_join(
        loans,
        lookups,
        _APPLICATION_KEYS,
        find_skewed_keys(loans, "customer_id"),
        spread_by="loan_id",
    ).select(
        "loan_id",
        *_APPLICATION_KEYS,
        "record.*",
        zero_if_null("click_rows").alias("click_rows"),
        F.coalesce("fe_means", null_means).alias("fe_means"),
    )


def _join_financials_as_of(
    applications: DataFrame, raw_financials: DataFrame
) -> DataFrame:
    """As-of join financial records to applications by unioning them and forward-filling per customer."""
    financials = cast_to_double(
        identify(raw_financials, "financials"), _FINANCIAL_COLUMNS, loose_number
    )
    record = F.struct(F.col("snapshot_date").alias("record_date"), *_FINANCIAL_COLUMNS)
    daily_records = (
        financials.dropna(subset=["customer_id", "snapshot_date"])
        .groupBy("customer_id", F.col("snapshot_date").alias("start_date"))
        .agg(F.max(record).alias("record"))
    )
    timeline = daily_records.unionByName(
        applications, allowMissingColumns=True
    ).withColumn("asks", F.col("record").isNull())
    cumulative_window = (
        Window.partitionBy("customer_id")
        .orderBy("start_date", "asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "record", F.last("record", ignorenulls=True).over(cumulative_window)
        )
        .filter("asks")
        .drop("asks")
    )


def _aggregate_recent_visits(applications: DataFrame, clicks: DataFrame) -> DataFrame:
    """Aggregate visits in each application's lookback window, equi-joining on month to avoid a range join."""
    signals = [quoted(name) for name in get_signal_columns(clicks)]
    visit_date = F.col("snapshot_date")
    daily_visits = (
        clicks.dropna(subset=["customer_id", "snapshot_date"])
        .groupBy("customer_id", visit_date)
        .agg(
            F.count("*").alias("visits"),
            *(
                F.expr(f"sum({name}) AS sum{index}")
                for index, name in enumerate(signals)
            ),
            *(
                F.expr(f"count({name}) AS count{index}")
                for index, name in enumerate(signals)
            ),
        )
        .withColumn("month", month_start(visit_date))
    )
    start_date = F.col("start_date")
    month_buckets = F.array(
        *(
            F.add_months(month_start(start_date), -offset)
            for offset in range(CLICK_LOOKBACK_MONTHS + 1)
        )
    )
    means = (
        F.expr(f"try_divide(sum(sum{index}), sum(count{index}))")
        for index in range(len(signals))
    )
    return (
        applications.withColumn("month", F.explode(month_buckets))
        .join(daily_visits.hint("merge"), ["customer_id", "month"])
        .filter(
            (visit_date > F.add_months(start_date, -CLICK_LOOKBACK_MONTHS))
            & (visit_date <= start_date)
        )
        .groupBy(*_APPLICATION_KEYS)
        .agg(F.sum("visits").alias("click_rows"), F.array(*means).alias("fe_means"))
    )
