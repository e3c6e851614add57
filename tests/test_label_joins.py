"""Tests that label joins avoid broadcasts.

Labels compress to under a byte per row, so tens of millions of rows can fall below the broadcast size threshold.
"""

import pytest

from creditloom.query import all_queries
from creditloom.schemas import LABEL

QUERIES = [
    "feature_set_ablation",
    "walk_forward_backtest",
    "logreg_scaled_odds_ratios",
    "approx_auc",
    "score_decile_gains",
    "train_logreg",
    "training_matrix",
    "approx_training_medians",
    "feature_correlations",
    "threshold_sweep",
    "auc_bootstrap_interval",
    "auc_by_snapshot",
    "roc_curve",
    "forest_feature_importance",
    "unseen_loan_auc",
]


class PlanCaptured(Exception):
    """Raised to abort a query once its label join plan has been printed."""


@pytest.mark.parametrize("query", QUERIES)
def test_labels_are_joined_without_broadcast(
    spark, odd_dir, monkeypatch, capsys, query
):
    dataframe_cls = type(spark.range(0))
    original_join = dataframe_cls.join

    def capture_label_join_plan(left_df, right_df, *args):
        joined_df = original_join(left_df, right_df, *args)
        if LABEL in right_df.columns:
            joined_df.explain()
            raise PlanCaptured
        return joined_df

    monkeypatch.setattr(dataframe_cls, "join", capture_label_join_plan)
    with pytest.raises(PlanCaptured):
        all_queries()[query](spark, odd_dir)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
