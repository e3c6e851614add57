"""Candidate classifiers: logistic regression and random forest, both fitted with balanced class weights."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from creditloom.functions.names import array_of, column
from creditloom.models.forest import grow_forest
from creditloom.models.logistic import (
    MAX_PASSES,
    Fold,
    LogisticModel,
    fit_logistic_models,
)
from creditloom.models.scorer import Scorer, without_gaps
from creditloom.models.training_set import TrainingSet
from creditloom.schemas import LABEL, LOAN_MONTH_KEYS

# Random forest hyperparameters.
NUM_TREES = 200
MAX_DEPTH = 8
MIN_LEAF_ROWS = 50
SEED = 42


def build_ridge_logistic(total_weight: float, **params) -> LogisticRegression:
    """Build an estimator that minimises the weighted sum of log losses plus half the sum of squared coefficients.

    MLlib normalises the loss by the total weight, so the L2 penalty is scaled to match.
    """
    return LogisticRegression(
        regParam=1 / total_weight,
        standardization=False,
        maxIter=MAX_PASSES,
        weightCol="weight",
        **params
    )


def fit_logistic(data: TrainingSet, scaled: bool = False) -> Scorer:
    """Fit a ridge logistic regression, penalising standardised coefficients if ``scaled`` and raw ones otherwise.

    Constant features get a coefficient of 0. If the training data has only one class, every score equals that label.
    """
    if data.training_sizes.has_both:
        return fit_logistic_folds([data], scaled)[0]
    intercept = math.inf if data.training_sizes.positives else -math.inf
    model = LogisticModel(
        intercept, [0.0] * len(data.inputs), _get_centring_values(data)
    )
    return Scorer(model, data.inputs, data.medians, "logreg")


def fit_logistic_folds(
    folds: Sequence[TrainingSet], scaled: bool = False
) -> list[Scorer]:
    """Fit expanding-window folds of one dataset like :func:`fit_logistic`, in shared passes. Each needs both classes."""
    if not folds:
        return []
    longest_fold = max(folds, key=lambda fold: len(fold.months))
    fold_specs = [
        Fold(
            len(fold.months) - 1,
            _get_centring_values(fold),
            fold.training_sizes.weights,
        )
        for fold in folds
    ]
    models = fit_logistic_models(longest_fold.examples(), fold_specs, scaled)
    return [
        Scorer(model, fold.inputs, fold.medians, "logreg")
        for model, fold in zip(models, folds)
    ]


def _get_centring_values(data: TrainingSet) -> list[float]:
    return [data.medians.get(name) or 0.0 for name in data.inputs]


def compute_input_moments(data: TrainingSet) -> list[tuple[float, float]]:
    """Compute the mean and sample standard deviation of each imputed feature over the training rows."""
    moments = (
        F.struct(F.avg(column(name)), F.stddev_samp(column(name)))
        for name in data.inputs
    )
    return [
        tuple(pair)
        for pair in without_gaps(data.training_rows(), data.inputs, data.medians)
        .agg(*moments)
        .first()
    ]


def fit_forest(
    data: TrainingSet,
    max_depth: int = MAX_DEPTH,
    min_leaf_rows: int = MIN_LEAF_ROWS,
    trees: int = NUM_TREES,
) -> Scorer:
    """Fit a random forest whose score is the weighted leaf default rate, averaged across trees."""
    feature_array = array_of(data.inputs)
    train_df = without_gaps(data.training_rows(), data.inputs, data.medians).select(
        F.xxhash64(*LOAN_MONTH_KEYS, feature_array).alias("key"),
        feature_array.alias("values"),
        F.col(LABEL).alias("label"),
    )
    return Scorer(
        grow_forest(train_df, trees, max_depth, min_leaf_rows, SEED),
        data.inputs,
        data.medians,
        "rf",
    )
