"""Test how many passes training makes over the data and the statistics those passes produce."""

from collections.abc import Callable

import numpy as np
import pytest

from creditloom.models import logistic, queries, studies
from creditloom.models.estimators import fit_logistic, fit_logistic_folds
from creditloom.models.training_set import TrainingSet, prepare_training_set


@pytest.fixture(scope="module")
def data(spark) -> TrainingSet:
    df = spark.range(3_000).selectExpr(
        "string(id) AS loan_id",
        "add_months(DATE '2023-01-01', int(id % 6)) AS snapshot_date",
        "if(id % 7 > 0, hash(id) / 2e9 + id % 6, NULL) AS age",
        "1e9D + pmod(hash(id, 2), 3) AS tenure",
        "0.1D AS fe_1",
        "int(hash(id) / 2e9 + pmod(hash(id, 2), 3) / 2 + hash(id, 1) / 2e9 > 1) AS label_default",
    )
    return prepare_training_set(df, df)


@pytest.fixture
def results_of(spark, monkeypatch) -> Callable[[str], list]:
    """Return a function that spies on a DataFrame method and records the results of subsequent calls."""

    def spy_on(method_name: str) -> list:
        df_class, results = type(spark.range(0)), []
        method = getattr(df_class, method_name)
        monkeypatch.setattr(
            df_class,
            method_name,
            lambda *args: results.append(method(*args)) or results[-1],
        )
        return results

    return spy_on


def test_backtest_folds_share_training_passes(data, results_of):
    passes = results_of("mapInArrow")
    assert studies.run_walk_forward_backtest(data).where("val_auc > 0.5").count() == 5
    assert len(passes) <= 10


def test_batched_fold_fits_match_individual_fits(data, monkeypatch):
    monkeypatch.setattr(logistic, "_PASS_FITS", 2)
    folds = [
        data.validating_on(month, {}).with_medians()
        for month in list(data.months)[1::2]
    ]
    for fold, batched_fit in zip(
        folds, fit_logistic_folds(folds, scaled=True), strict=True
    ):
        expected = fit_logistic(fold, scaled=True).model
        assert batched_fit.model.intercept == pytest.approx(expected.intercept)
        assert batched_fit.model.coefficients == pytest.approx(expected.coefficients)


def test_odds_ratios_aggregate_moments_once(data, results_of):
    aggregates = results_of("agg")
    actual = {row.feature: row for row in studies.odds_ratios(data).collect()}
    assert len(aggregates) == 1
    assert actual["tenure"].std_value == pytest.approx(
        np.std(data.training_rows().toPandas().tenure, ddof=1)
    )
    assert actual["fe_1"].odds_ratio == 1


@pytest.mark.parametrize(
    "query",
    ["logreg_scaled_odds_ratios", "walk_forward_backtest", "feature_set_ablation"],
)
def test_studies_compute_monthly_counts_without_recomputing_label_join(
    spark, odd_dir, monkeypatch, capsys, query
):
    class PlanCaptured(Exception):
        pass

    def explain_and_abort(labelled_df):
        labelled_df.explain()
        raise PlanCaptured

    monkeypatch.setattr(TrainingSet, "of", explain_and_abort)
    with pytest.raises(PlanCaptured):
        getattr(queries, query)(spark, odd_dir)
    plan = capsys.readouterr().out
    assert "ExistingRDD" in plan and "Join" not in plan


def test_rows_are_converted_once_across_newton_steps(spark, data):
    rows_converted = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_converted.add(len(batch))
            yield batch

    examples_df = data.rows.selectExpr(
        "array(age) AS values", "label_default AS label", "0 AS period"
    )
    (model,) = logistic.fit_logistic_models(
        examples_df.mapInArrow(count_rows, examples_df.schema),
        [logistic.Fold(1, [0.0], [1, 1])],
    )
    assert model.coefficients[0] > 0
    assert rows_converted.value == 3_000


def test_medians_and_logistic_regression_share_single_scan(spark, data):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    training_set = TrainingSet(
        data.rows.mapInArrow(count_rows, data.rows.schema), data.inputs, data.months
    ).with_medians()
    assert fit_logistic(training_set).model.coefficients[0] > 0
    assert rows_read.value == 3_000
    expected = data.training_rows().toPandas()[list(data.inputs)].median()
    assert training_set.medians == pytest.approx(expected.to_dict(), rel=1e-14)


def test_training_subset_computes_medians_from_selected_rows_and_features(data):
    fold = data.validating_on(list(data.months)[2], {}).with_medians()
    assert fold.medians["age"] == pytest.approx(
        fold.training_rows().toPandas().age.median(), rel=1e-14
    )
    assert data.with_inputs(["fe_1"]).with_medians().medians == {"fe_1": 0.1}
