"""Approximate AUC, and bootstrap confidence intervals for the exact AUC."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.monitoring.scores import labelled_scores
from creditloom.operators.auc import auc, class_count_aggregates, rank_scores
from creditloom.operators.quantiles import sketch_accuracy
from creditloom.schemas import LABEL, SCORE

# Bootstrap intervals are unreliable when either class has fewer rows than this.
MIN_ROWS_PER_CLASS = 20

# Number of rank-based score buckets per month used for resampling.
_SCORE_BUCKETS = 1024


def estimate_auc(
    scores: DataFrame, labels: DataFrame, max_error: float = 0.005
) -> DataFrame:
    """Estimate the monthly and pooled (``all``) AUC to within ``max_error``, without sorting the scores.

    Each class is approximated by evenly spaced quantiles from a sketch. Their CDF differs from the
    exact one by at most half of ``max_error``, which bounds the error for any score distribution.
    """
    num_quantiles = math.ceil(2 / max_error)
    probabilities = F.expr(
        "array("
        + ", ".join(f"{(i + 0.5) / num_quantiles!r}D" for i in range(num_quantiles))
        + ")"
    )
    period = F.explode(F.array(F.col("snapshot_date").cast("string"), F.lit("all")))
    class_quantiles = (
        labelled_scores(scores, labels)
        .withColumn("period", period)
        .groupBy("period", LABEL)
        .agg(
            F.count("*").alias("rows"),
            F.percentile_approx(
                SCORE, probabilities, sketch_accuracy(max_error / 4)
            ).alias("at"),
        )
        .select("period", LABEL, "rows", F.explode("at").alias("value"))
    )
    # Each period now has a fixed number of rows. Ties are assigned their average rank.
    rank_window = Window.partitionBy("period").orderBy("value")
    average_rank = (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2
    ranked = class_quantiles.withColumns(
        {
            "weight_before": average_rank - 1,
            "weight": F.lit(1),
            "defaults": F.col(LABEL),
        }
    )
    return ranked.groupBy("period").agg(
        F.max(F.col("rows") * F.col(LABEL)).alias("positives"),
        F.max(F.col("rows") * (1 - F.col(LABEL))).alias("negatives"),
        auc().alias("approx_auc"),
    )


def bootstrap_auc_intervals(
    scores: DataFrame, labels: DataFrame, num_resamples: int = 500, seed: int = 42
) -> DataFrame:
    """Compute each month's exact AUC with a reproducible 95% bootstrap confidence interval.

    Resampling rows is equivalent to drawing counts per score and class from a multinomial. Spark
    ranks the scores into about a thousand buckets per month, and only those counts are resampled, so
    the resampling cost is independent of the data size.
    """

    def bootstrap_month(buckets: pa.Table) -> pa.Table:
        return _bootstrap_margins(buckets, num_resamples, seed)

    ranked = rank_scores(labelled_scores(scores, labels), ["snapshot_date"])
    exact_auc = ranked.groupBy("snapshot_date").agg(
        *class_count_aggregates(), auc().alias("auc")
    )
    margins = (
        ranked.groupBy(
            "snapshot_date",
            F.expr(f"weight_before * {_SCORE_BUCKETS} DIV weight_total AS score_group"),
        )
        .agg(*class_count_aggregates())
        .groupBy("snapshot_date")
        .applyInArrow(bootstrap_month, "snapshot_date date, low double, high double")
    )
    bounds = (
        F.when(
            F.col(margin_col).isNotNull(),
            F.least(
                F.greatest(F.col("auc") + F.col(margin_col), F.lit(0.0)), F.lit(1.0)
            ),
        )
        for margin_col in ("low", "high")
    )
    joined = exact_auc.join(margins, "snapshot_date", "left")
    return joined.withColumns(dict(zip(("auc_low", "auc_high"), bounds))).drop(
        "low", "high"
    )


def _bootstrap_margins(buckets: pa.Table, num_resamples: int, seed: int) -> pa.Table:
    """Return the 2.5% and 97.5% bootstrap AUC quantiles as offsets from the month's observed AUC."""
    buckets = buckets.sort_by("score_group")
    snapshot_date = buckets["snapshot_date"][:1]
    counts = np.stack(
        [buckets["positives"].to_numpy(), buckets["negatives"].to_numpy()]
    )
    margins = pa.nulls(2, pa.float64())
    if counts.sum(axis=1).min() >= MIN_ROWS_PER_CLASS:
        rng = np.random.default_rng([seed, snapshot_date[0].as_py().toordinal()])
        samples = rng.multinomial(
            counts.sum(), counts.ravel() / counts.sum(), num_resamples
        )
        deviations = _grouped_auc(
            samples.reshape(num_resamples, *counts.shape)
        ) - _grouped_auc(counts[None])
        margins = pa.array(np.nanquantile(deviations, [0.025, 0.975]))
    return pa.table(
        {"snapshot_date": snapshot_date, "low": margins[:1], "high": margins[1:]}
    )


def _grouped_auc(counts: np.ndarray) -> np.ndarray:
    """Compute each sample's AUC from its counts by class and ascending score bucket."""
    positives = counts[:, 0].astype(float)
    negatives = counts[:, 1].astype(float)
    u_statistic = (positives * (negatives.cumsum(axis=1) - negatives / 2)).sum(axis=1)
    return u_statistic / (positives.sum(axis=1) * negatives.sum(axis=1))
