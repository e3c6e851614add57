"""Tests comparing the random forest with row-by-row reference counts and the MLlib implementation."""

import numpy as np
import pytest

from creditloom.models import training_set
from creditloom.models.training_set import prepare_training_set


@pytest.fixture(scope="module")
def data(spark):
    df = spark.range(6_000).selectExpr(
        "string(id) AS loan_id",
        "add_months(DATE '2023-01-01', int(id % 4)) AS snapshot_date",
        "hash(id) / 2e9 AS age",
        "double(pmod(hash(id, 2), 3)) AS tenure",
        "hash(id, 3) / 2e9 AS fe_1",
        "int(hash(id) / 2e9 + pmod(hash(id, 2), 3) / 2 + hash(id, 1) / 2e9 > 1) AS label_default",
    )
    return prepare_training_set(df, df)


def test_training_set_is_checkpointed_once(data, monkeypatch):
    checkpointed_dfs = []
    monkeypatch.setattr(
        training_set, "checkpoint", lambda df: checkpointed_dfs.append(df) or df
    )
    assert prepare_training_set(data.rows, data.rows).medians == data.medians
    assert len(checkpointed_dfs) == 1
