"""Test writing, overwriting, merging and reading tables partitioned by month."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from creditloom.errors import MissingTableError
from creditloom.sources.keyed import COMPACT_EVERY, KeyedTable
from creditloom.sources.lake import Lake
from creditloom.sources.stores import MonthlyTable
from tests.support import data_files, create_df, collect_sorted_rows

JAN = date(2023, 1, 1)
FEB = date(2023, 2, 1)
MAR = date(2023, 3, 1)
SCHEMA = "id string, amount int, month date"


def newer_wins(stored, changes):
    return stored.join(changes, "id", "left_anti").unionByName(changes)


@pytest.fixture
def table(spark, tmp_path) -> MonthlyTable:
    table = MonthlyTable(spark, str(tmp_path / "table"), "month")
    table.replace(
        create_df(spark, SCHEMA, [("a", 1, JAN), ("b", 2, FEB), ("c", 3, FEB)])
    )
    return table


def test_replace_overwrites_only_affected_partitions(spark, table):
    january_files = data_files(Path(table.path) / f"month={JAN}")
    table.replace(create_df(spark, SCHEMA, [("z", 9, FEB)]))
    assert collect_sorted_rows(table.read()) == [("a", 1, JAN), ("z", 9, FEB)]
    assert january_files <= data_files(table.path)


def test_replace_writes_empty_partitions_for_covered_months_without_rows(spark, table):
    table.replace(create_df(spark, SCHEMA, []), covering=[FEB, MAR])
    assert table.months() == [JAN, FEB, MAR]
    assert collect_sorted_rows(table.read()) == [("a", 1, JAN)]
    assert table.read_month(MAR).columns == ["id", "amount", "month"]


def test_read_by_month(table):
    assert table.latest_month() == FEB
    assert collect_sorted_rows(table.read_up_to(date(2023, 1, 31))) == [("a", 1, JAN)]
    assert collect_sorted_rows(table.read_up_to(date(2022, 1, 1))) == []
    with pytest.raises(MissingTableError, match="no snapshot 2023-03-01"):
        table.read_month(MAR)


def test_ignores_directories_without_valid_partition_date(spark, table):
    for name in ("month=latest", "month=2023-02-30", "month=20230401", "notes"):
        spark.range(1).write.parquet(f"{table.path}/{name}")
    assert table.months() == [JAN, FEB]
    assert table.read().count() == 3


def test_read_merges_partition_schemas_by_column_name(spark, table):
    table.replace(
        create_df(spark, "note string, id string, month date", [("new", "d", MAR)])
    )
    assert collect_sorted_rows(
        table.read([JAN, MAR]).select("id", "amount", "note")
    ) == [("a", 1, None), ("d", None, "new")]


def test_missing_table_error_reports_upstream_stage(spark, tmp_path):
    missing_table = MonthlyTable(
        spark, str(tmp_path / "absent"), "month", made_by="gold"
    )
    for method in (missing_table.read, missing_table.latest_month):
        with pytest.raises(MissingTableError, match="run the gold stage first"):
            method()


def test_merge_rewrites_only_affected_partitions(spark, table):
    january_files = data_files(Path(table.path) / f"month={JAN}")
    table.merge(
        create_df(spark, SCHEMA, [("b", 20, FEB), ("d", 4, MAR), ("e", 5, None)]),
        newer_wins,
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, JAN),
        ("b", 20, FEB),
        ("c", 3, FEB),
        ("d", 4, MAR),
        ("e", 5, None),
    ]
    assert january_files <= data_files(table.path)


def test_merge_recovers_from_interrupted_partition_swap_without_data_loss(
    spark, table, monkeypatch
):
    def truncate_february_then_fail(df):
        table.replace_folder(FEB, df.limit(0))
        raise RuntimeError("stopped")

    changes = create_df(spark, SCHEMA, [("b", 20, FEB)])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(table, "_write_folders", truncate_february_then_fail)
        table.merge(changes, newer_wins)
    table.merge(changes, newer_wins)
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, JAN),
        ("b", 20, FEB),
        ("c", 3, FEB),
    ]


def test_compaction_drops_superseded_and_finished_rows_and_is_idempotent(
    spark, tmp_path
):
    first_batch_df = create_df(
        spark, SCHEMA, [("a", 1, JAN), ("b", 2, FEB), ("c", 3, MAR), ("d", 4, FEB)]
    )
    keyed_table = KeyedTable(
        first_batch_df, str(tmp_path), "month", ["id"], finished=F.col("amount") < 0
    )
    keyed_table.upsert(first_batch_df, 0)
    january_files = data_files(tmp_path / f"month={JAN}")
    for batch_id in (1, 2):
        keyed_table.upsert(
            create_df(spark, SCHEMA, [("b", 3 - batch_id, FEB), ("c", -1, MAR)]),
            batch_id,
        )

    last_batch_df = create_df(spark, SCHEMA, [("d", -1, FEB)])
    for _ in range(3):
        assert collect_sorted_rows(
            keyed_table.read_keys(last_batch_df, COMPACT_EVERY)
        ) == [("d", 4, FEB)]
        keyed_table.upsert(last_batch_df, COMPACT_EVERY)
    assert collect_sorted_rows(keyed_table.read()) == [
        ("a", 1, JAN),
        ("b", 1, FEB),
    ] and january_files <= data_files(tmp_path)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)).filter("id != 'd'").select("id")
    ) == [("a",), ("b",)]


def test_features_are_written_without_repartitioning(spark, tmp_path):
    features = Lake(spark, str(tmp_path)).features
    features.replace(
        spark.range(30, numPartitions=3).withColumn("snapshot_date", F.lit(JAN))
    )
    assert len(data_files(features.path)) == 3
    features.rewrite([JAN], lambda df: df.filter("id > 0"))
    assert collect_sorted_rows(features.read()) == [
        (row_id, JAN) for row_id in range(1, 30)
    ]
