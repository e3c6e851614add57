"""Test distributed operators against NumPy and pandas on skewed data (a third of the rows share one key or value)."""

from datetime import date
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditloom.errors import CreditloomError, SchemaError
from creditloom.months import MonthRange
from creditloom.operators import skew
from creditloom.operators.auc import auc_by_group
from creditloom.operators.columns import normalize_column_names, require_columns
from creditloom.operators.correlation import pairwise_correlations
from creditloom.operators.lineage import checkpoint, shared_folder
from creditloom.operators.median_search import (
    searched_column_medians,
    search_medians,
    value_counts,
)
from creditloom.operators.quantiles import (
    column_medians,
    cumulative_medians,
    quantile,
    rank_values,
)
from creditloom.operators.running import running_totals
from creditloom.operators.timeline import has_month, month_bitmap
from tests.support import (
    assert_same_table,
    create_df,
    pairwise_auc,
    collect_sorted_rows,
    session_settings,
)


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    rng, num_rows = np.random.default_rng(7), 1500
    return pd.DataFrame(
        {
            "id": np.arange(num_rows),
            "key": np.where(
                rng.random(num_rows) < 1 / 3,
                "hot",
                rng.integers(0, 150, num_rows).astype(str),
            ),
            "known_from": rng.integers(0, 5, num_rows).astype("int32"),
            "value": np.where(
                rng.random(num_rows) < 1 / 3, 0.5, rng.normal(size=num_rows)
            ),
            "sparse": np.where(
                rng.random(num_rows) < 0.9, np.nan, rng.integers(0, 9, num_rows)
            ),
            "label_default": rng.integers(0, 2, num_rows),
        }
    )


@pytest.fixture(scope="module")
def rows(spark, skewed):
    return spark.createDataFrame(pa.Table.from_pandas(skewed)).repartition(3)


def test_running_totals_match_pandas_cumsum(rows, skewed, any_slicing):
    null_key_df = rows.withColumn("key", F.nullif("key", F.lit("hot")))
    actual = (
        running_totals(null_key_df, ["key"], [F.desc("value"), "id"], ["known_from"])
        .orderBy("id")
        .toPandas()
    )
    groups = (
        skewed.sort_values(["value", "id"], ascending=[False, True])
        .groupby("key")
        .known_from
    )
    assert (
        actual.known_from_before.tolist()
        == (groups.cumsum().sort_index() - skewed.known_from).tolist()
    )
    assert (
        actual.known_from_total.tolist()
        == groups.transform("sum").sort_index().tolist()
    )


def test_quantiles_match_numpy(rows, skewed, any_slicing):
    deciles = F.array(*(quantile(step, 10) for step in range(11)))
    actual = dict(rank_values(rows, ["key"]).groupBy("key").agg(deciles).collect())
    for key, values in skewed.groupby("key").value:
        assert actual[key] == pytest.approx(np.quantile(values, np.linspace(0, 1, 11)))
    assert actual["hot"][6] == 0.5


@pytest.mark.parametrize("medians_of", [column_medians, searched_column_medians])
def test_column_medians_skip_nulls(spark, medians_of):
    df = create_df(
        spark, "`a.b` double, empty double", [(1.0, None), (4.0, None), (None, None)]
    )
    assert medians_of(df, ["a.b", "empty"]) == {"a.b": 2.5, "empty": None}
    assert (
        medians_of(df.limit(0), ["a.b"]) == {"a.b": None} and medians_of(df, []) == {}
    )


@pytest.mark.parametrize(
    "sorted_values",
    [10_000, 20, 1],
    ids=["sorted at once", "hot key narrowed", "all narrowed"],
)
def test_search_medians_is_exact_with_ties_and_gaps(rows, skewed, sorted_values):
    columns = ["value", "sparse", "distinct", "two_values"]
    wide_df = rows.selectExpr(
        "*", "sqrt(id) AS distinct", "double(id % 2) AS two_values"
    )
    groups = skewed.assign(
        distinct=np.sqrt(skewed.id), two_values=skewed.id % 2
    ).groupby("key")
    expected = {
        (key, name): median
        for name in columns
        for key, median in groups[name].median().dropna().items()
    }
    counts = {
        group_column: count
        for group_column, (count, _) in value_counts(wide_df, ["key"], columns).items()
        if count
    }
    assert search_medians(wide_df, ["key"], counts, sorted_values) == pytest.approx(
        expected, rel=1e-14
    )


def _expected_cumulative_medians(
    skewed: pd.DataFrame, month_count: int
) -> pd.DataFrame:
    medians_by_month = {
        month: skewed[skewed.known_from <= month]
        .groupby("key")[["value", "sparse"]]
        .median()
        for month in range(month_count)
    }
    return pd.concat(medians_by_month, names=["month_no"]).swaplevel().reset_index()


def test_cumulative_medians_match_pandas(rows, skewed, any_slicing):
    actual = (
        cumulative_medians(rows, ["key"], "known_from", 4)
        .drop("value_count")
        .toDF("key", "month_no", "value")
    )
    assert_same_table(
        actual.toArrow(),
        pa.table(_expected_cumulative_medians(skewed, 4).drop(columns="sparse")),
    )


def test_auc_matches_pairwise_reference(rows, skewed, any_slicing):
    for row in auc_by_group(rows, ["known_from"], "value").collect():
        group = skewed[skewed.known_from == row.known_from]
        assert (row.positives, row.negatives) == (
            group.label_default.sum(),
            (1 - group.label_default).sum(),
        )
        assert row.auc == pytest.approx(pairwise_auc(group.value, group.label_default))


def test_auc_handles_ties_and_single_class_groups(spark):
    mixed_rows = [
        ("mixed", score, label)
        for score, label in [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)]
    ]
    edge_cases = [
        ("tied", 0.3, 0),
        ("tied", 0.3, 1),
        ("tied", 0.3, 1),
        ("one class", 0.1, 1),
        ("one class", 0.2, 1),
    ]
    scores_df = create_df(
        spark,
        "name string, pd_score double, label_default int",
        mixed_rows + edge_cases,
    )
    actual = dict(auc_by_group(scores_df, ["name"]).select("name", "auc").collect())
    assert actual == {"mixed": 0.75, "tied": 0.5, "one class": None}


@pytest.mark.parametrize(
    "broadcast_rows", [100, 0], ids=["broadcast", "too many to broadcast"]
)
def test_salted_lookup_join_matches_left_join(rows, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    join_keys = ["key", "known_from"]
    facts_df = rows.select(F.nullif("key", F.lit("3")).alias("key"), "known_from", "id")
    lookup_df = (
        rows.where("known_from > 0")
        .groupBy(*join_keys)
        .agg(F.max("value").alias("peak"))
    )
    skewed_keys_df = skew.find_skewed_keys(facts_df, "key", key_rows=100)
    assert [(row.key, row.parts >= 5) for row in skewed_keys_df.collect()] == [
        ("hot", True)
    ]
    assert collect_sorted_rows(
        skew.salted_lookup_join(facts_df, [lookup_df], join_keys, skewed_keys_df, "id")
    ) == collect_sorted_rows(facts_df.join(lookup_df, join_keys, "left"))


def test_broadcast_if_small_respects_row_limit(spark, rows, monkeypatch, capsys):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for limit, expected in ((10, True), (9, False)):
            monkeypatch.setattr(skew, "BROADCAST_ROWS", limit)
            rows.join(skew.broadcast_if_small(spark.range(10)), "id").explain()
            assert ("BroadcastHashJoin" in capsys.readouterr().out) is expected


def test_month_bitmap_spans_multiple_words(spark):
    months = MonthRange(date(2010, 1, 1), date(2024, 12, 1))
    spans = [
        (-5, 1, True),
        (60, 66, True),
        (125, 126, True),
        (178, 400, True),
        (None, None, True),
        (9, 20, False),
    ]
    df = create_df(spark, "first int, last int, counted boolean", spans)
    bitmap_df = df.agg(
        month_bitmap(F.col("first"), F.col("last"), F.col("counted"), months).alias(
            "set"
        )
    )
    actual = bitmap_df.select(
        F.filter(months.numbers(), lambda month_no: has_month(F.col("set"), month_no))
    ).first()[0]
    assert actual == [0, 1, *range(60, 67), 125, 126, 178, 179]


def test_correlations_handle_offsets_outliers_and_constants(spark, skewed):
    pdf = skewed[["value", "sparse"]].assign(
        offset=1e8 + skewed.value + skewed.known_from,
        outlier=np.where(
            skewed["sparse"].isna() & (skewed.id % 50 == 0), 1e15, skewed.known_from
        ),
        constant_in_pair=np.where(skewed["sparse"].isna(), skewed.value, 0.1),
        empty=np.nan,
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}
    ):
        df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(4)
        actual = {
            (a, b): (count, r)
            for a, b, count, r in pairwise_correlations(df, df.columns).collect()
        }
    assert list(sorted(actual)) == list(combinations(sorted(pdf.columns), 2))
    for (a, b), (count, correlation) in actual.items():
        pair = pdf[[a, b]].dropna()
        assert count == len(pair)
        assert correlation == (
            pytest.approx(pair[a].corr(pair[b]), abs=1e-7)
            if pair.nunique().min() > 1
            else None
        )


def test_schema_errors_list_duplicate_and_missing_columns(spark):
    assert normalize_column_names(create_df(spark, "` Loan_ID ` int", [])).columns == [
        "loan_id"
    ]
    with pytest.raises(SchemaError, match="collide.*: age"):
        normalize_column_names(create_df(spark, "`Age ` int, age int", []))
    with pytest.raises(SchemaError, match="absent from the table: b, c"):
        require_columns(create_df(spark, "a int", []), ["c", "a", "b"], "the table")


def test_checkpoint_writes_to_configured_directory(spark, tmp_path, monkeypatch):
    original_dir = shared_folder(spark)
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, name, default=None: str(tmp_path)
    )
    try:
        assert checkpoint(spark.range(5)).count() == 5
        assert list(tmp_path.glob("*/rdd-*"))
    finally:
        spark.sparkContext.setCheckpointDir(original_dir)


def test_cluster_requires_checkpoint_directory():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(CreditloomError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
