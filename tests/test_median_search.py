"""Tests that exact median search needs few passes for any distribution and that tasks emit only counts."""

import numpy as np
import pytest

from creditloom.models.inputs import impute_with_monthly_medians
from creditloom.models.training_set import prepare_training_set
from creditloom.operators import median_search
from creditloom.operators.median_search import search_medians
from tests.support import create_df


@pytest.fixture
def passes(monkeypatch) -> list:
    results, original_fn = [], median_search._narrowed
    monkeypatch.setattr(
        median_search,
        "_narrowed",
        lambda *args: results.append(original_fn(*args)) or results[-1],
    )
    return results


def test_median_search_converges_within_four_passes_on_extreme_distributions(
    spark, passes
):
    indices = np.arange(600)
    columns = {
        "powers": -(2.0 ** (3 * indices - 1000)),
        "neighbours": 1 + indices * 2.0**-52,
        "zeros": np.where(indices % 2, -0.0, 0.0) + (indices > 590),
        "tiny": (indices - 100) * 1e-323,
        "far_apart": np.where(indices % 2, -1e300, 3e300),
    }
    df = create_df(
        spark,
        ", ".join(f"{name} double" for name in columns),
        np.array([*columns.values()]).T.tolist(),
    )
    actual = search_medians(
        df, [], {(name,): len(indices) for name in columns}, sorted_values=1
    )
    assert actual == {(name,): np.median(values) for name, values in columns.items()}
    assert len(passes) <= 4


def test_monthly_median_imputation_avoids_exploding_and_sorting_values(
    spark, passes, capsys
):
    month_expr = "add_months(DATE '2023-01-01', int(id % 3)) AS snapshot_date"
    df = spark.range(300).selectExpr(
        "id", month_expr, "if(id < 3, NULL, double(id)) AS age"
    )
    assert dict(
        impute_with_monthly_medians(df, ["age"]).select("id", "age").take(3)
    ) == {0: 150, 1: 151, 2: 152}
    passes[0].explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan and "ObjectHashAggregate" not in plan


def test_training_medians_avoid_materialising_all_distinct_values(spark, passes):
    month_expr = "add_months(DATE '2023-01-01', int(id > 60000)) AS snapshot_date"
    df = spark.range(60_010).selectExpr(
        "string(id) AS loan_id", month_expr, "sqrt(id) AS age", "1 AS label_default"
    )
    assert prepare_training_set(df, df).medians == {"age": np.sqrt(30_000)}
    assert len(passes) == 2
