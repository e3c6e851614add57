"""Streaming jobs that deduplicate postings, no matter how late a duplicate arrives.

A streaming ``dropDuplicates`` would keep the whole ledger in the state store and shuffle all copies of
a row to one task. Instead, each batch is deduplicated before the shuffle and compared with the
stored postings for the same months.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.ledger import cast_ledger_columns, with_post_month
from creditloom.features.loans import TRAILING_WINDOWS, build_payment_windows
from creditloom.months import DEFAULT_MONTHS, MonthRange
from creditloom.operators.skew import broadcast_if_small
from creditloom.schemas import LOAN_MONTH_KEYS
from creditloom.sources.keyed import KeyedTable
from creditloom.sources.stores import PartitionedTable
from creditloom.streaming.jobs import StreamJob, create_batch_log_table


def deduplicate_posting_stream(ledger_df: DataFrame, path: str) -> StreamJob:
    """Append each distinct posting to a table exactly once."""
    postings_table = create_batch_log_table(_deduplicate_with_hash(ledger_df), path)
    writer = ledger_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: _append_new_postings(
            postings_table, batch_df, batch_id
        )
    )
    return StreamJob(
        postings_table.spark,
        writer,
        path,
        lambda: postings_table.read().drop("fingerprint", "batch_id"),
    )


def trailing_windows(ledger_df: DataFrame, path: str, months: MonthRange) -> StreamJob:
    """Maintain each loan's trailing-window payment features as of every month start.

    Windows affected by a batch's new postings are recomputed from all of their postings.
    """
    key_columns = [*LOAN_MONTH_KEYS, "window_months"]
    windows_table = KeyedTable(
        build_payment_windows(cast_ledger_columns(ledger_df), months),
        f"{path}/windows",
        "snapshot_date",
        key_columns,
    )
    postings_table = create_batch_log_table(
        _deduplicate_with_hash(ledger_df), f"{path}/postings"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _append_new_postings(postings_table, batch_df, batch_id)
        new_df = postings_table.read([batch_id])
        updates_df = build_payment_windows(new_df, months)
        if postings_table.folder_values() != {batch_id}:
            candidates_df = postings_table.read().filter(
                _month_partition_filter(new_df, max(TRAILING_WINDOWS))
            )
            loan_postings_df = candidates_df.join(
                broadcast_if_small(new_df.select("loan_id").distinct()),
                "loan_id",
                "left_semi",
            )
            updates_df = build_payment_windows(loan_postings_df, months).join(
                updates_df.hint("merge"), key_columns, "left_semi"
            )
        windows_table.upsert(updates_df, batch_id)

    return StreamJob(
        postings_table.spark,
        ledger_df.writeStream.foreachBatch(process_batch),
        path,
        windows_table.read,
    )


def _deduplicate_with_hash(raw_df: DataFrame) -> DataFrame:
    """Deduplicate the rows, add a SHA-256 digest of each raw row, and cast the ledger columns."""
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    return with_post_month(
        cast_ledger_columns(
            raw_df.distinct().withColumn("fingerprint", digest), keep=["fingerprint"]
        )
    )


def _append_new_postings(
    table: PartitionedTable, batch_df: DataFrame, batch_id: int
) -> None:
    # Exclude this batch's own partition so that a replay finds the same new postings.
    postings_df = _deduplicate_with_hash(batch_df)
    previous_batch_ids = table.folder_values() - {batch_id}
    if previous_batch_ids:
        candidates_df = table.read(previous_batch_ids).filter(
            _month_partition_filter(postings_df, 0) | F.col("post_month").isNull()
        )
        # Find duplicates with a semi join first, so a small batch can be the broadcast side.
        duplicates_df = candidates_df.join(postings_df, "fingerprint", "left_semi")
        postings_df = postings_df.join(duplicates_df, "fingerprint", "left_anti")
    table.replace_folder(batch_id, postings_df, subfolders="post_month")


def _month_partition_filter(postings_df: DataFrame, max_offset: int) -> Column:
    """Build a filter for partitions within ``max_offset`` months of any dated posting in ``postings_df``."""
    month_index = DEFAULT_MONTHS.number_of(F.col("post_month"))
    posting_months = postings_df.select(month_index).dropna().distinct().collect()
    return month_index.isin(
        sorted(
            {
                month + offset
                for (month,) in posting_months
                for offset in range(-max_offset, max_offset + 1)
            }
        )
    )
