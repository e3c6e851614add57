"""Tests that size-dependent execution strategies return the same results."""

import pytest

from creditloom.labels.queries import label_restatement
from creditloom.operators import skew
from creditloom.operators.median_search import (
    MAX_VALUES_TO_SORT,
    search_medians,
    value_counts,
)
from creditloom.operators.quantiles import medians
from tests.support import assert_matches_sql, create_df, collect_sorted_rows


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_lookup_join_has_left_join_semantics(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    df = create_df(
        spark, "key int, id long", [(1, 1), (1, 2), (2, 3), (None, 4), (5, 5)]
    )
    joined_df = skew.lookup_join(
        df, create_df(spark, "key int, value string", [(1, "a"), (2, "b")]), "key", "id"
    )
    assert collect_sorted_rows(joined_df.select("id", "value")) == [
        (1, "a"),
        (2, "a"),
        (3, "b"),
        (4, None),
        (5, None),
    ]


def test_label_restatement_matches_sql_without_broadcast(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    assert_matches_sql(label_restatement(spark, odd_dir), "label_restatement", odd_dir)


@pytest.mark.parametrize("sorted_values", [MAX_VALUES_TO_SORT, 10])
def test_median_search_is_exact_regardless_of_sort_threshold(spark, sorted_values):
    df = spark.range(150_003).selectExpr(
        "int(id >= 2) + int(id >= 20002) AS part", "double(hash(id)) AS value"
    )
    counts = {
        key: count for key, (count, _) in value_counts(df, ["part"], ["value"]).items()
    }
    actual = search_medians(df, ["part"], counts, sorted_values)
    assert sorted(
        (key[0], counts[key], actual[key]) for key in actual
    ) == collect_sorted_rows(medians(df, ["part"]))
