"""Area under the ROC curve: the probability that a default scores above a non-default, with ties counted as half."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.quantiles import rank_values
from creditloom.schemas import LABEL, SCORE


def rank_scores(
    df: DataFrame, group_cols: Sequence[str], score_col: str = SCORE
) -> DataFrame:
    """Rank the distinct scores of labelled rows within each group, counting ``defaults`` per score."""
    scores = df.select(*group_cols, F.col(score_col).alias("value"), LABEL)
    return rank_values(scores, group_cols, F.sum(LABEL).alias("defaults"))


def auc() -> Column:
    """Return the exact rank-sum AUC aggregate for :func:`rank_scores` output, null if either class is missing."""
    positives = F.sum("defaults").cast("double")
    negatives = F.sum("weight") - positives
    rank_sum = F.sum(F.col("defaults") * (F.col("weight_before") + F.col("weight") / 2))
    return F.try_divide(rank_sum - positives * positives / 2, positives * negatives)


def class_count_aggregates() -> tuple[Column, Column]:
    """Return aggregates that count ``positives`` and ``negatives`` in :func:`rank_scores` output."""
    return F.sum("defaults").alias("positives"), (
        F.sum("weight") - F.sum("defaults")
    ).alias("negatives")


def auc_by_group(
    df: DataFrame, group_cols: Sequence[str], score_col: str = SCORE
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` for each group of labelled rows with at least one score."""
    return (
        rank_scores(df, group_cols, score_col)
        .groupBy(*group_cols)
        .agg(*class_count_aggregates(), auc().alias("auc"))
    )
