"""Normalization, labelling and ranking of model scores for monitoring."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import to_finite_double
from creditloom.operators.columns import require_columns
from creditloom.operators.running import running_totals
from creditloom.operators.skew import hint_shuffle_join
from creditloom.schemas import LABEL, LOAN_MONTH_KEYS, SCORE

# A score at or above this predicts a default.
DEFAULT_THRESHOLD = 0.5


def normalize_scores(scores: DataFrame) -> DataFrame:
    """Select the key and score columns, replacing NaN scores with null."""
    scores = require_columns(scores, (*LOAN_MONTH_KEYS, SCORE), "the scores")
    return scores.select(*LOAN_MONTH_KEYS, to_finite_double(SCORE).alias(SCORE))


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows whose score is non-null after normalization."""
    return normalize_scores(scores).filter(F.col(SCORE).isNotNull())


def select_label_columns(labels: DataFrame) -> DataFrame:
    return hint_shuffle_join(
        require_columns(labels, (*LOAN_MONTH_KEYS, LABEL), "the labels").select(
            *LOAN_MONTH_KEYS, LABEL
        )
    )


def labelled_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join valid scores to labels on loan and month."""
    return filter_valid_scores(scores).join(
        select_label_columns(labels), list(LOAN_MONTH_KEYS)
    )


class RankedScores(NamedTuple):
    """Distinct scores ranked within each month, for all loans and for labelled loans only.

    In ``scored``, invalid scores appear as a null value with zero weight, so their month isn't dropped.
    """

    scored: DataFrame
    labelled: DataFrame

    @classmethod
    def of(cls, scores: DataFrame, labels: DataFrame) -> RankedScores:
        """Build both DataFrames from a shared join, aggregation and ranking."""
        joined = normalize_scores(scores).join(
            select_label_columns(labels), list(LOAN_MONTH_KEYS), "left"
        )
        counts = joined.groupBy("snapshot_date", F.col(SCORE).alias("value")).agg(
            F.count(SCORE).alias("scored"),
            F.expr(f"count({SCORE}, {LABEL}) AS weight"),
            F.sum(LABEL).alias("defaults"),
        )
        ranked = running_totals(
            counts, ["snapshot_date"], ["value"], ["scored", "weight"]
        )
        weight_exprs = (
            f"scored{suffix} AS weight{suffix}" for suffix in ("", "_before", "_total")
        )
        return cls(
            ranked.selectExpr("snapshot_date", "value", *weight_exprs),
            ranked.filter("weight > 0"),
        )


def count_thresholds_reached(thresholds: list[float]) -> Column:
    """Count how many of the ascending ``thresholds`` a valid score meets or exceeds."""
    when_clauses = " ".join(
        f"WHEN {SCORE} < {threshold!r}D THEN {count}"
        for count, threshold in enumerate(thresholds)
    )
    return F.expr(f"CASE {when_clauses} ELSE {len(thresholds)} END")
