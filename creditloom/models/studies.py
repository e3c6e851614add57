"""Model interpretability and robustness analyses that go beyond a single validation month."""

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.features.customers import CLICK_FLAG
from creditloom.models.estimators import (
    fit_logistic,
    fit_logistic_folds,
    compute_input_moments,
)
from creditloom.models.inputs import LEAKAGE_COLUMNS
from creditloom.models.scorer import Scorer
from creditloom.models.selection import run_trials, validated
from creditloom.models.training_set import TrainingSet
from creditloom.operators.auc import auc_by_group
from creditloom.operators.columns import unpivot_features
from creditloom.operators.quantiles import cumulative_medians
from creditloom.operators.reports import create_report_df
from creditloom.operators.skew import hint_shuffle_join
from creditloom.schemas import LABEL, SCORE, SIGNAL_PREFIX


def odds_ratios(data: TrainingSet) -> DataFrame:
    """Compute the odds ratio of loan default for a one standard deviation increase in each feature.

    The ``(intercept)`` row holds the odds at the feature means. The result is empty unless both classes are present.
    """
    rows = []
    if data.training_sizes.has_both:
        model, (means, stddevs) = fit_logistic(data, scaled=True).model, zip(
            *compute_input_moments(data)
        )
        ratios = np.exp(np.multiply(model.coefficients, stddevs)).tolist()
        baseline_log_odds = (
            model.intercept + np.subtract(means, model.centres) @ model.coefficients
        )
        rows = [
            *zip(data.inputs, means, stddevs, ratios),
            ("(intercept)", None, None, math.exp(baseline_log_odds)),
        ]
    schema = "feature string, mean_value double, std_value double, odds_ratio double"
    return create_report_df(data.rows.sparkSession, rows, schema)


def feature_importance(data: TrainingSet, forest: Scorer) -> DataFrame:
    """Rank features by their share of the forest's total impurity decrease."""
    importances = forest.model.importances(len(forest.inputs)).tolist()
    ranking = sorted(
        zip(forest.inputs, importances), key=lambda entry: (-entry[1], entry[0])
    )
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranking, start=1)
    ]
    return create_report_df(
        data.rows.sparkSession,
        rows,
        "feature string, importance double, importance_rank int",
    )


def auc_by_seen_status(data: TrainingSet, scorers: Sequence[Scorer]) -> DataFrame:
    """Compute each model's validation AUC separately for loans seen in training and for unseen loans.

    With a time-based split, most loans appear in both sets with similar features and often the same
    label. If a model memorises them, its validation AUC overstates its performance on new loans.
    """
    seen_loans_df = (
        data.training_rows()
        .select("loan_id", F.lit(True).alias("seen_in_training"))
        .distinct()
    )
    validation_df = (
        data.validation_rows()
        .join(hint_shuffle_join(seen_loans_df), "loan_id", "left")
        .fillna(False, ["seen_in_training"])
    )
    scored_dfs = (
        scorer.score_aligned(validation_df).select(
            F.lit(scorer.name).alias("model_name"), "seen_in_training", LABEL, SCORE
        )
        for scorer in scorers
    )
    return auc_by_group(
        reduce(DataFrame.union, scored_dfs), ["model_name", "seen_in_training"]
    )


def run_walk_forward_backtest(data: TrainingSet) -> DataFrame:
    """Backtest monthly retraining: for each month after the first, validate a model fitted on all prior months.

    Each fold derives its medians, scaling and class weights from its own training months only. A single
    sort computes the medians for all folds, and the folds share each training pass over the data.
    """
    months = list(data.months)
    medians = [dict.fromkeys(data.inputs) for _ in months[1:]]
    if medians:
        train_df = data.training_rows().withColumn("fold", data.month_number())
        unpivoted_df = unpivot_features(train_df, data.inputs, ["fold"])
        for row in cumulative_medians(
            unpivoted_df, ["feature"], "fold", len(medians)
        ).collect():
            medians[row.fold][row.feature] = row.median_value
    folds = [
        data.validating_on(month, fold_medians)
        for month, fold_medians in zip(months[1:], medians)
    ]
    eligible_folds = list(filter(_has_both_classes, folds))
    scorers = validated(fit_logistic_folds(eligible_folds, scaled=True), eligible_folds)
    auc_by_month = {
        fold.validation_date: scorer.val_auc
        for fold, scorer in zip(eligible_folds, scorers)
    }
    aucs = map(auc_by_month.get, months[1:])
    return create_report_df(
        data.rows.sparkSession,
        [
            (fold.validation_date, *fold.training_sizes, *fold.validation_sizes, auc)
            for fold, auc in zip(folds, aucs)
        ],
        "snapshot_date date, train_rows bigint, train_positives bigint,"
        " val_rows bigint, val_positives bigint, val_auc double",
    )


def standard_feature_sets(candidate_cols: Sequence[str]) -> dict[str, list[str]]:
    """Return the ablation feature sets: baseline, with leakage columns, and without clickstream features."""
    input_cols = [name for name in candidate_cols if name not in LEAKAGE_COLUMNS]
    non_clickstream_cols = [
        name
        for name in input_cols
        if not name.startswith(SIGNAL_PREFIX) and name != CLICK_FLAG
    ]
    return {
        "model_inputs": input_cols,
        "with_leaks": list(candidate_cols),
        "no_clickstream": non_clickstream_cols,
    }


def run_feature_ablation(
    data: TrainingSet, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report the validation AUC of a standardised logistic regression for each feature set."""
    aucs = _logistic_aucs(
        [data.with_inputs(input_cols) for input_cols in feature_sets.values()]
    )
    row_counts = (data.training_sizes.rows, data.validation_sizes.rows)
    return create_report_df(
        data.rows.sparkSession,
        [
            (name, len(input_cols), *row_counts, auc)
            for (name, input_cols), auc in zip(feature_sets.items(), aucs)
        ],
        "feature_set string, feature_count int, train_rows bigint, val_rows bigint, val_auc double",
    )


def _has_both_classes(data: TrainingSet) -> bool:
    return data.training_sizes.has_both and data.validation_sizes.has_both


def _logistic_aucs(variants: Sequence[TrainingSet]) -> list[float | None]:
    """Return each variant's validation AUC, or ``None`` without fitting if either split is missing a class."""
    eligible_variants = {
        idx: data for idx, data in enumerate(variants) if _has_both_classes(data)
    }
    fit = partial(fit_logistic, scaled=True)
    scorers = run_trials([(fit, data) for data in eligible_variants.values()])
    aucs = {idx: scorer.val_auc for idx, scorer in zip(eligible_variants, scorers)}
    return [aucs.get(idx) for idx in range(len(variants))]
