"""Delinquency analytics: vintage curves, roll rates, arrears spells and borrower exposure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.cleaning.ledger import dated, is_overdue
from creditloom.features.loans import get_latest_postings, resolve_loan_starts
from creditloom.functions.dates import month_start
from creditloom.functions.numbers import zero_if_null
from creditloom.months import MonthRange
from creditloom.operators.lineage import checkpoint


def vintage_curves(postings: DataFrame, max_months_on_book: int = 24) -> DataFrame:
    """Return the share of loans ever overdue, by origination month and months on book."""
    vintage = month_start("start_date")
    overdue_after = F.months_between(month_start("first_overdue_date"), vintage)
    cohorts = (
        resolve_loan_starts(postings)
        .groupBy(vintage.alias("vintage"), overdue_after.alias("overdue_after"))
        .count()
    )
    ever_overdue_count = F.when(
        F.col("overdue_after") <= F.col("months_on_book"), F.col("count")
    )
    return (
        cohorts.withColumn(
            "months_on_book", F.explode(F.sequence(F.lit(0), F.lit(max_months_on_book)))
        )
        .groupBy("vintage", "months_on_book")
        .agg(
            F.sum("count").alias("loans"),
            zero_if_null(F.sum(ever_overdue_count)).alias("overdue_loans"),
        )
        .withColumn("overdue_rate", F.col("overdue_loans") / F.col("loans"))
    )


def roll_rates(postings: DataFrame, months: MonthRange) -> DataFrame:
    """Return transition counts and rates among ``current``, ``overdue`` and ``paid_off`` between month starts."""
    state = (
        F.when(is_overdue(), "overdue")
        .when(F.col("balance") <= 0, "paid_off")
        .otherwise("current")
    )
    transitions = (
        get_latest_postings(dated(postings), months)
        .select("loan_id", "snapshot_date", state.alias("to_state"))
        .withColumn(
            "from_state",
            F.lag("to_state").over(
                Window.partitionBy("loan_id").orderBy("snapshot_date")
            ),
        )
        .filter(F.col("from_state").isNotNull())
        .groupBy("snapshot_date", "from_state", "to_state")
        .agg(F.count("*").alias("loans"))
    )
    from_state_window = Window.partitionBy("snapshot_date", "from_state")
    return transitions.withColumn(
        "roll_rate", F.col("loans") / F.sum("loans").over(from_state_window)
    )


def spells(postings: DataFrame) -> DataFrame:
    """Return each loan's runs of consecutive overdue posting dates, with peak arrears and cure date.

    The windows operate on one row per loan and date, so their size is bounded by the number of dates.
    """
    loan_window = Window.partitionBy("loan_id").orderBy("post_date")
    overdue_days = (
        dated(postings)
        .groupBy("loan_id", "post_date")
        .agg(F.max(zero_if_null("overdue_amt")).alias("arrears"))
        .withColumn("opens_spell", F.lag("arrears", default=0).over(loan_window) <= 0)
        .withColumn("next_date", F.lead("post_date").over(loan_window))
        .filter(F.col("arrears") > 0)
        .withColumn("spell_no", F.count_if("opens_spell").over(loan_window).cast("int"))
    )
    return overdue_days.groupBy("loan_id", "spell_no").agg(
        F.min("post_date").alias("start_date"),
        F.max("post_date").alias("end_date"),
        F.count("*").alias("posting_dates"),
        F.max("arrears").alias("peak_overdue"),
        F.max_by("next_date", "post_date").alias("cured_date"),
    )


def exposure(postings: DataFrame, months: MonthRange) -> DataFrame:
    """Return each borrower's open loans, balance, arrears and portfolio share at every month start."""
    borrowers = checkpoint(
        get_latest_postings(dated(postings), months)
        .filter((F.col("balance") > 0) & F.col("customer_id").isNotNull())
        .groupBy("customer_id", "snapshot_date")
        .agg(
            F.count("*").alias("open_loans"),
            F.count_if(is_overdue()).alias("overdue_loans"),
            F.sum("balance").alias("total_balance"),
            F.sum(F.when(is_overdue(), F.col("overdue_amt")).otherwise(0.0)).alias(
                "total_overdue"
            ),
        )
    )
    # Broadcast the totals (one row per month). A window partitioned by month would put the whole portfolio in one task.
    monthly_totals = F.broadcast(
        borrowers.groupBy("snapshot_date").agg(
            F.sum("total_balance").alias("book_balance")
        )
    )
    share = F.col("total_balance") / F.col("book_balance")
    return borrowers.join(monthly_totals, "snapshot_date").select(
        *borrowers.columns, share.alias("book_share")
    )
