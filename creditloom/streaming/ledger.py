"""Tables updated incrementally from a stream of raw ledger rows or ledger changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.corrections import (
    POSTING_KEY,
    VERSION,
    rejected_changes,
    winning_changes,
)
from creditloom.cleaning.ledger import (
    dated,
    has_residual_balance,
    is_overdue,
    cast_ledger_columns,
    with_post_month,
)
from creditloom.functions.numbers import zero_if_null
from creditloom.labels.rules import DEFAULT_HORIZON, label_loans
from creditloom.months import MonthRange
from creditloom.schemas import LABEL, LOAN_MONTH_KEYS
from creditloom.sources.keyed import KeyedTable
from creditloom.streaming.jobs import (
    DEFAULT_BUCKETS,
    StreamJob,
    create_batch_log_table,
    hash_bucket,
    create_upsert_job,
)


def upsert_latest_changes(
    changes_df: DataFrame, path: str, rejects_path: str
) -> StreamJob:
    """Upsert the latest version of each changed posting, and quarantine changes without a valid posting key."""
    table = KeyedTable(
        with_post_month(winning_changes(changes_df)),
        path,
        "post_month",
        POSTING_KEY,
        VERSION,
    )
    rejects_table = create_batch_log_table(rejected_changes(changes_df), rejects_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(with_post_month(winning_changes(batch_df)), batch_id)
        rejects_table.replace_folder(batch_id, rejected_changes(batch_df))

    return StreamJob(
        table.spark,
        changes_df.writeStream.foreachBatch(process_batch),
        path,
        table.read,
    )


def labels(
    ledger_df: DataFrame, path: str, months: MonthRange, horizon: int = DEFAULT_HORIZON
) -> StreamJob:
    """Maintain the label store. A posting can add a label or raise it to 1, but never lower it."""
    table = KeyedTable(
        label_loans(ledger_df, months, horizon),
        path,
        "snapshot_date",
        LOAN_MONTH_KEYS,
        [LABEL],
    )
    return create_upsert_job(
        ledger_df, table, lambda batch_df: label_loans(batch_df, months, horizon)
    )


def default_watchlist(
    ledger_df: DataFrame, path: str, num_buckets: int = DEFAULT_BUCKETS
) -> StreamJob:
    """Track loans that have ever been overdue or ended with a residual balance, along with their current arrears."""
    arrears = zero_if_null("overdue_amt")
    watchlist_df = (
        dated(cast_ledger_columns(ledger_df))
        .groupBy("loan_id")
        .agg(
            F.min(
                F.when(is_overdue() | has_residual_balance(), F.col("post_date"))
            ).alias("first_bad_date"),
            F.bool_or(has_residual_balance()).alias("has_leftover"),
            F.max(arrears).alias("peak_overdue"),
            F.max(
                F.struct(
                    F.col("post_date").alias("last_post_date"),
                    arrears.alias("overdue_now"),
                )
            ).alias("latest"),
        )
        .filter(F.col("first_bad_date").isNotNull())
        .select(
            "loan_id",
            "first_bad_date",
            "has_leftover",
            "peak_overdue",
            "latest.*",
            hash_bucket("loan_id", num_buckets),
        )
    )
    return create_upsert_job(
        watchlist_df, KeyedTable(watchlist_df, path, "bucket", ["loan_id"])
    )
