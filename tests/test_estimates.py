"""Tests that approximate statistics match exact values within their documented error bounds."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from creditloom.features import queries as features
from creditloom.models import queries as models
from creditloom.monitoring import queries as monitoring
from creditloom.plain_sql import render_sql
from tests.support import collect_sorted_rows, connect_duckdb


def run_exact_sql(query_name: str, data_dir: str) -> pd.DataFrame:
    return (
        connect_duckdb(data_dir)
        .sql(render_sql(query_name))
        .to_arrow_table()
        .to_pandas()
    )


def rank_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    neg = np.sort(scores[labels == 0])
    pos = scores[labels == 1]
    return (
        (neg.searchsorted(pos, "left") + neg.searchsorted(pos, "right")).mean()
        / 2
        / len(neg)
    )


def assert_approx_median(
    estimate: float, values: pd.Series, max_count_per_side: float
) -> None:
    if values.empty:
        assert np.isnan(estimate)
    else:
        assert values.min() <= estimate <= values.max()
        assert (
            max((values < estimate).sum(), (values > estimate).sum())
            <= max_count_per_side
        )


@pytest.fixture(params=["samples", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def awkward_scores(tmp_path_factory) -> str:
    """Write large monthly snapshots with very few defaults, a very narrow score range, or mostly tied scores."""
    data_dir = tmp_path_factory.mktemp("scores")
    rng = np.random.default_rng(3)
    num_rows = 12_000
    risk = rng.random(num_rows)
    base_labels = rng.random(num_rows) < risk / 2
    scenarios = {
        date(2023, 1, 1): (risk, base_labels & (np.arange(num_rows) < 150)),
        date(2023, 2, 1): (0.5 + risk * 1e-9, base_labels),
        date(2023, 3, 1): (np.where(abs(risk - 0.5) < 0.3, 0.5, risk), base_labels),
    }
    monthly_pdfs = (
        pd.DataFrame(
            {
                "snapshot_date": month,
                "pd_score": scores,
                "label_default": labels.astype("int32"),
            }
        )
        for month, (scores, labels) in scenarios.items()
    )
    scores_pdf = (
        pd.concat(monthly_pdfs)
        .rename_axis("loan_id")
        .reset_index()
        .astype({"loan_id": str})
    )
    scores_pdf.drop(columns="label_default").to_parquet(
        data_dir / "past_scores.parquet"
    )
    scores_pdf.drop(columns="pd_score").to_parquet(data_dir / "loan_outcomes.parquet")
    return str(data_dir)


@pytest.fixture(params=["samples", "odd_dir", "awkward_scores"])
def score_tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_training_medians_are_within_error_bound(spark, tables):
    values_pdf = run_exact_sql("profile_values", tables).query(
        "is_training and is_input"
    )
    result_pdf = (
        models.approx_training_medians(spark, tables).toPandas().set_index("feature")
    )
    assert len(result_pdf) == 40
    for feature, values in values_pdf.groupby("feature").value:
        assert result_pdf.value_count[feature] == values.count()
        assert_approx_median(
            result_pdf.approx_median[feature],
            values.dropna(),
            0.501 * values.count() + 1,
        )


def test_approx_auc_is_within_error_bound(spark, score_tables):
    scores_pdf = run_exact_sql("labelled_scores", score_tables)
    periods = {"all": scores_pdf} | {
        str(month): group for month, group in scores_pdf.groupby("snapshot_date")
    }
    actual = monitoring.approx_auc(spark, score_tables).collect()
    assert sorted(row.period for row in actual) == sorted(periods)
    for period, positives, negatives, estimate in actual:
        scores = periods[period].pd_score.to_numpy()
        labels = periods[period].label_default.to_numpy()
        assert (positives, negatives) == (labels.sum(), (1 - labels).sum())
        assert estimate == (
            pytest.approx(rank_auc(scores, labels), abs=0.005)
            if positives and negatives
            else None
        )


def test_bootstrap_intervals_match_row_level_resampling(spark, score_tables):
    scores_pdf = run_exact_sql("labelled_scores", score_tables)
    rng = np.random.default_rng(5)
    actual = collect_sorted_rows(monitoring.auc_bootstrap_interval(spark, score_tables))
    assert actual == collect_sorted_rows(
        monitoring.auc_bootstrap_interval(spark, score_tables)
    )
    assert [row[0] for row in actual] == sorted(set(scores_pdf.snapshot_date))
    for month, positives, negatives, auc, low, high in actual:
        if min(positives, negatives) < 20:
            assert (low, high) == (None, None)
            continue
        scores, labels = (
            scores_pdf[scores_pdf.snapshot_date == month][["pd_score", "label_default"]]
            .to_numpy()
            .T
        )
        resamples = rng.integers(len(scores), size=(400, len(scores)))
        bootstrap_aucs = [
            rank_auc(scores[indices], labels[indices]) for indices in resamples
        ]
        assert auc == pytest.approx(rank_auc(scores, labels))
        assert [low, high] == pytest.approx(
            np.quantile(bootstrap_aucs, [0.025, 0.975]),
            abs=0.75 * np.std(bootstrap_aucs),
        )
