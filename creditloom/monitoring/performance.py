"""Model performance metrics by month, segment, decile and threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numbers import to_finite_double
from creditloom.monitoring.scores import (
    labelled_scores,
    count_thresholds_reached,
    normalize_scores,
    filter_valid_scores,
)
from creditloom.operators.auc import auc, auc_by_group, rank_scores
from creditloom.operators.columns import unpivot_features
from creditloom.operators.running import running_totals
from creditloom.operators.skew import hint_shuffle_join
from creditloom.schemas import LABEL, LOAN_MONTH_KEYS, SCORE

SEGMENT_COLUMNS = ("occupation", "credit_mix", "has_clickstream_data")
NO_SEGMENT = "(none)"


def monthly_auc(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the score count, class counts and exact AUC for every scored month."""
    score_counts = (
        normalize_scores(scores)
        .groupBy("snapshot_date")
        .agg(F.count(SCORE).alias("scored_rows"))
    )
    aucs = auc_by_group(labelled_scores(scores, labels), ["snapshot_date"])
    return score_counts.join(aucs, "snapshot_date", "left").fillna(
        0, subset=["positives", "negatives"]
    )


def metrics_by_segment(
    scores: DataFrame,
    labels: DataFrame,
    features: DataFrame,
    segment_cols: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Compute the loan count, default rate, mean score and AUC per month, segment column and value."""
    segments = hint_shuffle_join(
        features.select(
            *LOAN_MONTH_KEYS, *(F.col(name).cast("string") for name in segment_cols)
        )
    )
    joined = (
        labelled_scores(scores, labels)
        .join(segments, list(LOAN_MONTH_KEYS), "left")
        .fillna(NO_SEGMENT, list(segment_cols))
    )
    unpivoted = unpivot_features(
        joined, segment_cols, ["snapshot_date", SCORE, LABEL]
    ).withColumnsRenamed({"feature": "segment_column", "value": "segment_value"})
    group_cols = ["snapshot_date", "segment_column", "segment_value"]
    loan_count = F.sum("weight")
    return (
        rank_scores(unpivoted, group_cols)
        .groupBy(*group_cols)
        .agg(
            loan_count.alias("loans"),
            (F.sum("defaults") / loan_count).alias("default_rate"),
            (F.sum(F.col("value") * F.col("weight")) / loan_count).alias("mean_score"),
            auc().alias("auc"),
        )
    )


def decile_gains(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute predicted and actual default rates, cumulative gains and lift per month and decile (1 is riskiest)."""
    labelled_df = labelled_scores(scores, labels).withColumn("loans", F.lit(1))
    ranked = running_totals(
        labelled_df, ["snapshot_date"], [F.desc(SCORE), "loan_id"], ["loans"]
    )
    deciles = ranked.groupBy(
        "snapshot_date", F.expr("int(loans_before * 10 DIV loans_total) + 1 AS decile")
    ).agg(
        F.count("*").alias("loans"),
        F.sum(LABEL).alias("defaults"),
        F.min(SCORE).alias("min_score"),
        F.max(SCORE).alias("max_score"),
        F.avg(SCORE).alias("mean_score"),
        F.avg(LABEL).alias("default_rate"),
    )
    month_window = Window.partitionBy("snapshot_date")
    total_defaults = F.sum("defaults").over(month_window)
    return deciles.withColumns(
        {
            "captured_share": F.try_divide(
                F.sum("defaults").over(month_window.orderBy("decile")), total_defaults
            ),
            "lift": F.try_divide(
                F.col("default_rate"),
                total_defaults / F.sum("loans").over(month_window),
            ),
        }
    )


def threshold_sweep(
    scores: DataFrame, labels: DataFrame, step_pct: int = 5
) -> DataFrame:
    """Compute the confusion matrix and derived metrics per month and decision threshold from 0 to 100 percent."""
    thresholds = list(range(0, 101, step_pct))
    thresholds_reached = count_thresholds_reached(
        [percent / 100 for percent in thresholds]
    ).alias("reached")
    bucket_counts = (
        labelled_scores(scores, labels)
        .groupBy("snapshot_date", thresholds_reached, LABEL)
        .count()
    )

    predicted = F.col("index") < F.col("reached")
    actual = F.col(LABEL) == 1
    conditions = {
        "tp": predicted & actual,
        "fp": predicted & ~actual,
        "tn": ~predicted & ~actual,
        "fn": ~predicted & actual,
    }
    confusion_matrix = (
        bucket_counts.select(
            "*", F.posexplode(F.lit(thresholds)).alias("index", "threshold_pct")
        )
        .groupBy("snapshot_date", "threshold_pct")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    tp, fp, tn, fn = map(F.col, conditions)
    return confusion_matrix.withColumns(
        {
            "accuracy": (tp + tn) / (tp + fp + tn + fn),
            "predicted_default_rate": (tp + fp) / (tp + fp + tn + fn),
            "precision": F.try_divide(tp, tp + fp),
            "recall": F.try_divide(tp, tp + fn),
        }
    )


def roc_curve(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute one ROC point per distinct score across all months, flagging the KS point (maximum TPR - FPR)."""
    counts = (
        labelled_scores(scores, labels)
        .groupBy(F.col(SCORE).alias("threshold"))
        .agg(
            F.count_if(F.col(LABEL) == 1).alias("bad"),
            F.count_if(F.col(LABEL) == 0).alias("good"),
        )
    )
    points = running_totals(
        counts, [], [F.desc("threshold")], ["bad", "good"]
    ).withColumns(
        {
            "tp": F.col("bad_before") + F.col("bad"),
            "fp": F.col("good_before") + F.col("good"),
        }
    )
    # Integer arithmetic keeps ties exact, and casting to decimal avoids bigint overflow in the products.
    separation = F.expr(
        "cast(tp AS decimal(18)) * good_total - cast(fp AS decimal(18)) * bad_total"
    )
    ks_threshold = points.agg(
        F.max(F.struct(separation, "threshold"))["threshold"]
    ).first()[0]
    return points.select(
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "bad_total").alias("tpr"),
        F.try_divide("fp", "good_total").alias("fpr"),
        F.col("threshold").eqNullSafe(ks_threshold).alias("is_ks_point"),
    )


def top_loans_by_expected_loss(
    scores: DataFrame, features: DataFrame, loans_per_month: int = 100
) -> DataFrame:
    """Return each month's open loans with the highest expected loss (score times balance).

    Spark turns the rank filter into a per-task limit before the shuffle, avoiding a full sort of each month.
    """
    balances = features.select(
        *LOAN_MONTH_KEYS, "customer_id", to_finite_double("balance").alias("balance")
    )
    risk_window = Window.partitionBy("snapshot_date").orderBy(
        F.desc("balance_at_risk"), "loan_id"
    )
    return (
        filter_valid_scores(scores)
        .join(
            hint_shuffle_join(balances.filter(F.col("balance") > 0)),
            list(LOAN_MONTH_KEYS),
        )
        .withColumn("balance_at_risk", F.col(SCORE) * F.col("balance"))
        .withColumn("risk_rank", F.row_number().over(risk_window))
        .filter(F.col("risk_rank") <= loans_per_month)
        .select(
            "snapshot_date",
            "risk_rank",
            "loan_id",
            "customer_id",
            SCORE,
            "balance",
            "balance_at_risk",
        )
    )
