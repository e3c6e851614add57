"""Streaming model scoring and monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.models.registry import ModelStore
from creditloom.monitoring.drift import Baseline
from creditloom.monitoring.scores import (
    DEFAULT_THRESHOLD,
    select_label_columns,
    filter_valid_scores,
)
from creditloom.operators.lineage import checkpoint
from creditloom.operators.psi import psi_level
from creditloom.schemas import LABEL, LOAN_MONTH_KEYS, PREDICTIONS, SCORE
from creditloom.sources.keyed import KeyedTable
from creditloom.sources.stores import MonthlyTable, Table
from creditloom.streaming.jobs import StreamJob, create_batch_log_table


def score_stream(
    features_df: DataFrame, model_store: ModelStore, path: str
) -> StreamJob:
    """Score incoming feature rows with the stored model and append the scores to a table partitioned by month.

    The file sink's metadata log prevents a replayed batch's output from being read twice.
    """
    scores_df = model_store.load().score(features_df, fill="training")
    writer = (
        scores_df.hint("rebalance", "snapshot_date")
        .writeStream.format("parquet")
        .partitionBy("snapshot_date")
    )
    table = MonthlyTable(features_df.sparkSession, path, "snapshot_date", PREDICTIONS)
    return StreamJob(table.spark, writer.option("path", path), path, table.read)


def monitor_drift(scores_df: DataFrame, baseline: Baseline, path: str) -> StreamJob:
    """Maintain monthly PSI against a fixed baseline. The state is one row of counts per month."""
    drift_df = baseline.compare(scores_df).select(
        "snapshot_date",
        "scored_rows",
        "outside_rows",
        "psi",
        psi_level(F.col("psi")).alias("psi_level"),
    )
    table = Table(scores_df.sparkSession, f"{path}/drift", drift_df.schema)
    writer = drift_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    return StreamJob(table.spark, writer, path, table.read)


def outcome_metrics(
    scores_df: DataFrame,
    labels_df: DataFrame,
    path: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamJob:
    """Match scores to labels, in either arrival order, and maintain monthly accuracy and default rates.

    Each loan month has one score and one label. Whichever arrives first is buffered in a table until it is
    matched. Each batch writes partial sums for its matched pairs, and the metrics are recomputed from those sums.
    """
    prediction = (F.col(SCORE) >= threshold).cast("int")
    metric_exprs = {
        "accuracy": (prediction == F.col(LABEL)).cast("int"),
        "actual_default_rate": F.col(LABEL),
        "predicted_default_rate": prediction,
        "mean_score": F.col(SCORE),
    }

    def compute_sums(pairs_df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(expr).alias(name) for name, expr in metric_exprs.items())
        return pairs_df.groupBy("snapshot_date").agg(
            F.count("*").alias("pairs"), *sum_exprs
        )

    def compute_means(sums_df: DataFrame) -> DataFrame:
        mean_exprs = (
            (F.sum(name) / F.sum("pairs")).alias(name) for name in metric_exprs
        )
        return sums_df.groupBy("snapshot_date").agg(
            F.sum("pairs").alias("pairs"), *mean_exprs
        )

    def merge_by_loan_month(df: DataFrame) -> DataFrame:
        return df.groupBy(*LOAN_MONTH_KEYS).agg(
            F.max(SCORE).alias(SCORE), F.max(LABEL).alias(LABEL)
        )

    incoming_df = filter_valid_scores(scores_df).unionByName(
        select_label_columns(labels_df), allowMissingColumns=True
    )
    is_matched = F.col(SCORE).isNotNull() & F.col(LABEL).isNotNull()
    unmatched_table = KeyedTable(
        incoming_df,
        f"{path}/waiting",
        "snapshot_date",
        LOAN_MONTH_KEYS,
        finished=is_matched,
    )
    sums_table = create_batch_log_table(compute_sums(incoming_df), f"{path}/batch_sums")
    metrics_table = Table(
        scores_df.sparkSession,
        f"{path}/metrics",
        compute_means(compute_sums(incoming_df)).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = merge_by_loan_month(batch_df)
        merged_df = checkpoint(
            merge_by_loan_month(
                new_df.unionByName(unmatched_table.read_keys(new_df, batch_id))
            )
        )
        unmatched_table.upsert(merged_df, batch_id)
        sums_table.replace_folder(batch_id, compute_sums(merged_df.filter(is_matched)))
        metrics_table.replace(compute_means(sums_table.read()))

    return StreamJob(
        metrics_table.spark,
        incoming_df.writeStream.foreachBatch(process_batch),
        path,
        metrics_table.read,
    )
