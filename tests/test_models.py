"""Test fitted models against a reference Newton's method solution and on held-out months."""

import json
import shutil
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from creditloom.models import logistic, queries, studies
from creditloom.models.estimators import fit_forest, fit_logistic
from creditloom.models.inputs import get_candidate_inputs, model_inputs
from creditloom.models.training_set import prepare_training_set
from tests.support import pairwise_auc, collect_sorted_rows, session_settings

KEYS = ["loan_id", "snapshot_date"]


def newton_fit(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 40
) -> np.ndarray:
    """Return the intercept and coefficients that minimise the weighted log loss with an L2 penalty of 0.5 * ||w||^2."""
    design = np.column_stack([np.ones(len(inputs)), inputs])
    penalty = np.diag([0.0] + [1.0] * inputs.shape[1])
    beta = np.zeros(design.shape[1])

    def objective(params: np.ndarray) -> float:
        return (
            np.sum(weights * np.logaddexp(0, (1 - 2 * labels) * (design @ params)))
            + params @ penalty @ params / 2
        )

    for _ in range(steps):
        probs = np.exp(-np.logaddexp(0, -design @ beta))
        gradient = design.T @ (weights * (probs - labels)) + penalty @ beta
        step = np.linalg.solve(
            design.T * (weights * probs * (1 - probs)) @ design + penalty, gradient
        )
        while objective(beta - step) > objective(beta) + 1e-9:
            step /= 2
        beta -= step
    return beta


def balanced_class_weights(labels: pd.Series) -> np.ndarray:
    return (len(labels) / 2 / labels.map(labels.value_counts())).to_numpy()


class ReferenceModel:
    """In-memory, class-balanced logistic regression that uses ``month`` as its validation month."""

    def __init__(
        self,
        labelled: pd.DataFrame,
        inputs: list[str],
        month: date,
        scaled: bool,
        steps: int = 40,
    ) -> None:
        self.training = labelled[labelled.snapshot_date < month]
        self.validation = labelled[labelled.snapshot_date == month]
        self.medians = self.training[inputs].median().fillna(0)
        imputed = self.training[inputs].fillna(self.medians)
        self.mean, self.std = (
            (imputed.mean(), imputed.std().where(imputed.nunique() > 1, 0))
            if scaled
            else (0, 1)
        )
        labels = self.training.label_default
        self.fit = newton_fit(
            self.matrix(self.training),
            labels.to_numpy(),
            balanced_class_weights(labels),
            steps,
        )

    def matrix(self, pdf: pd.DataFrame) -> np.ndarray:
        standardised = (
            pdf[self.medians.index].fillna(self.medians) - self.mean
        ) / self.std
        return np.nan_to_num(standardised.to_numpy(dtype=float), posinf=0, neginf=0)

    def scores(self, pdf: pd.DataFrame) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self.fit[0] - self.matrix(pdf) @ self.fit[1:]))

    def val_auc(self) -> float:
        return pairwise_auc(
            self.matrix(self.validation) @ self.fit[1:], self.validation.label_default
        )


def read_labelled(data_dir: str, table: str = "loan_profiles") -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/{table}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    return pdf.merge(pd.read_parquet(f"{data_dir}/loan_outcomes.parquet"), on=KEYS)


def log_loss(scores, labels: pd.Series) -> float:
    return np.average(
        -np.log(np.where(labels == 1, scores, 1 - scores)),
        weights=balanced_class_weights(labels),
    )


def best_single_feature_auc(pdf: pd.DataFrame, inputs: list[str]) -> float:
    return max(
        0.5 + abs(pairwise_auc(pdf[name], pdf.label_default) - 0.5) for name in inputs
    )


@pytest.fixture(scope="module")
def book(spark, samples):
    return queries.read_training_tables(spark, samples)


@pytest.fixture(scope="module")
def inputs(book) -> list[str]:
    return model_inputs(book[0])


@pytest.fixture(scope="module")
def labelled(samples) -> pd.DataFrame:
    return read_labelled(samples)


@pytest.fixture(scope="module")
def newest(labelled) -> pd.DataFrame:
    return labelled[labelled.snapshot_date == labelled.snapshot_date.max()]


def test_model_inputs_exclude_ids_and_leakage_columns(inputs):
    assert len(inputs) == 40
    excluded_columns = {
        "loan_id",
        "paid_amt",
        "overdue_amt",
        "balance",
        "delay_from_due_date",
        "outstanding_debt",
    }
    assert excluded_columns.isdisjoint(inputs)


@pytest.mark.parametrize("count, size", [(3, 1e6), (3, 1e7), (3, 1e9), (18, 1e7)])
def test_logistic_regression_reaches_minimum_loss_with_outliers(
    spark, book, labelled, inputs, count, size
):
    outlier_pdf = labelled.sort_values(KEYS[::-1], ignore_index=True).astype(
        dict.fromkeys(inputs, float)
    )
    for i, name in enumerate(
        ["fe_5", "fe_2", "changed_credit_limit"]
        if count == 3
        else inputs[2 : 2 + count]
    ):
        outlier_pdf.loc[37 * i, name] = size
    profiles_df = spark.createDataFrame(outlier_pdf[KEYS + inputs])
    reference = ReferenceModel(
        outlier_pdf, inputs, outlier_pdf.snapshot_date.max(), scaled=False, steps=200
    )
    scores_df = fit_logistic(prepare_training_set(profiles_df, book[1])).score(
        profiles_df, "training"
    )
    scored_pdf = reference.training.merge(scores_df.toPandas(), on=KEYS)
    min_loss = log_loss(reference.scores(scored_pdf), scored_pdf.label_default)
    assert log_loss(scored_pdf.pd_score, scored_pdf.label_default) == pytest.approx(
        min_loss, abs=1e-4
    )


def test_logs_non_convergence_after_max_passes(book, monkeypatch, caplog):
    monkeypatch.setattr(logistic, "MAX_PASSES", 2)
    fit_logistic(prepare_training_set(*book))
    assert "has not converged after 2 passes" in caplog.text


def test_forest_scores_are_independent_of_parallelism(spark, monkeypatch):
    df = spark.range(24_000).selectExpr(
        "string(id) AS loan_id",
        "add_months(DATE '2023-01-01', int(id % 12)) AS snapshot_date",
        "hash(id) / 2e9 AS age",
        "int(hash(id) / 2 + hash(id, 1) > 0) AS label_default",
    )
    scores = []
    for cores in (1, 7):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        with session_settings(spark, {"spark.sql.shuffle.partitions": str(cores)}):
            forest = fit_forest(prepare_training_set(df, df), trees=3)
            scores.append(
                [row[-1] for row in collect_sorted_rows(forest.score(df, "training"))]
            )
    assert scores[0] == pytest.approx(scores[1])


@pytest.mark.parametrize("tables", ["samples", "odd_dir"])
def test_odds_ratios_match_reference_model(spark, request, tables, inputs):
    data_dir = request.getfixturevalue(tables)
    pdf = read_labelled(data_dir)
    reference = ReferenceModel(pdf, inputs, pdf.snapshot_date.max(), scaled=True)
    actual = (
        queries.logreg_scaled_odds_ratios(spark, data_dir)
        .toPandas()
        .set_index("feature")
    )
    assert actual.odds_ratio[["(intercept)", *inputs]].tolist() == pytest.approx(
        np.exp(reference.fit), rel=1e-3
    )
    assert actual.mean_value[inputs].tolist() == pytest.approx(reference.mean.tolist())
    assert actual.std_value[inputs].tolist() == pytest.approx(reference.std.tolist())


def test_backtest_folds_train_on_earlier_months_only(spark, samples, labelled, inputs):
    folds = queries.walk_forward_backtest(spark, samples).collect()
    assert (
        sorted(fold.snapshot_date for fold in folds)
        == sorted(set(labelled.snapshot_date))[1:]
    )
    for fold in folds:
        reference = ReferenceModel(labelled, inputs, fold.snapshot_date, scaled=True)
        assert (fold.train_rows, fold.train_positives) == (
            len(reference.training),
            reference.training.label_default.sum(),
        )
        assert (fold.val_rows, fold.val_positives) == (
            len(reference.validation),
            reference.validation.label_default.sum(),
        )
        assert fold.val_auc == pytest.approx(reference.val_auc(), abs=0.005)


def test_ablation_fits_each_feature_set(spark, samples, book, labelled):
    feature_sets = studies.standard_feature_sets(get_candidate_inputs(book[0]))
    actual = queries.feature_set_ablation(spark, samples).collect()
    feature_counts = {row.feature_set: row.feature_count for row in actual}
    assert feature_counts == {
        "model_inputs": 40,
        "with_leaks": 45,
        "no_clickstream": 19,
    }
    for row in actual:
        reference = ReferenceModel(
            labelled,
            feature_sets[row.feature_set],
            labelled.snapshot_date.max(),
            scaled=True,
        )
        assert row.val_auc == pytest.approx(reference.val_auc(), abs=0.002)


@pytest.mark.parametrize("tables", ["samples", "odd_dir"])
def test_recalibration_matches_reference_platt_scaling(spark, request, tables):
    def log_odds(scores: pd.Series) -> np.ndarray:
        clipped = scores.clip(1e-6, 1 - 1e-6).to_numpy()
        return np.log(clipped / (1 - clipped))

    data_dir = request.getfixturevalue(tables)
    actual = queries.score_recalibration(spark, data_dir).toPandas()
    history_pdf = read_labelled(data_dir, "past_scores").dropna()
    history_pdf = history_pdf[history_pdf.snapshot_date < actual.snapshot_date.min()]
    intercept, slope = newton_fit(
        log_odds(history_pdf.pd_score)[:, None],
        history_pdf.label_default.to_numpy(),
        1.0,
    )
    expected = 1 / (1 + np.exp(-intercept - slope * log_odds(actual.pd_score)))
    assert actual.calibrated_score.tolist() == pytest.approx(expected, rel=1e-4)


def test_forest_outperforms_best_single_feature_on_held_out_month(
    spark, samples, newest, inputs
):
    scored_pdf = queries.train_forest(spark, samples).toPandas()
    assert (
        sorted(scored_pdf.loan_id) == sorted(newest.loan_id)
        and scored_pdf.pd_score.between(0, 1).all()
    )
    assert (
        pairwise_auc(scored_pdf.pd_score, scored_pdf.label_default)
        >= best_single_feature_auc(newest, inputs) + 0.02
    )


def test_forest_ignores_validation_labels_leakage_columns_and_row_order(book, newest):
    profiles_df, outcomes_df = book
    is_validation = F.col("snapshot_date") == newest.snapshot_date.max()
    flipped_df = outcomes_df.withColumn(
        "label_default", F.abs(is_validation.cast("int") - F.col("label_default"))
    )
    altered_df = profiles_df.withColumn("balance", F.lit(1.0)).repartition(5)
    forests = [
        fit_forest(prepare_training_set(*tables), trees=5)
        for tables in (book, (altered_df, flipped_df))
    ]
    first, second = (
        collect_sorted_rows(forest.score(profiles_df.where(is_validation), "training"))
        for forest in forests
    )
    assert first == second


def test_auc_is_reported_separately_for_seen_and_unseen_loans(
    spark, samples, labelled, inputs
):
    reference = ReferenceModel(
        labelled, inputs, labelled.snapshot_date.max(), scaled=False
    )
    actual = (
        queries.unseen_loan_auc(spark, samples)
        .toPandas()
        .set_index(["model_name", "seen_in_training"])
    )
    assert len(actual) == 4
    for seen, group in reference.validation.groupby(
        reference.validation.loan_id.isin(reference.training.loan_id)
    ):
        assert actual.positives["rf", seen] + actual.negatives["rf", seen] == len(group)
        assert actual.auc["logreg", seen] == pytest.approx(
            pairwise_auc(reference.scores(group), group.label_default), abs=0.002
        )


def test_feature_importance_ranks_injected_signal_first(book, inputs):
    signal_df = (
        book[0]
        .join(book[1], KEYS)
        .withColumn("fe_7", F.expr("label_default + hash(loan_id) / 3e9"))
    )
    training_set = prepare_training_set(signal_df.drop("label_default"), book[1])
    ranking = (
        studies.feature_importance(training_set, fit_forest(training_set, trees=20))
        .orderBy("importance_rank")
        .toPandas()
    )
    assert ranking.feature[0] == "fe_7"
    assert sorted(ranking.feature) == sorted(inputs)
    assert (
        ranking.importance.is_monotonic_decreasing
        and ranking.importance.sum() == pytest.approx(1)
    )
