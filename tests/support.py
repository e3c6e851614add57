"""Shared test helpers for loading sample tables, querying DuckDB and comparing results."""

import math
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.reports import create_report_df
from creditloom.plain_sql import render_sql

INPUT_TABLES = (
    "loan_ledger",
    "ledger_changes",
    "customer_attributes",
    "customer_financials",
    "clickstream",
    "csv_drops",
    "loan_profiles",
    "loan_outcomes",
    "past_scores",
)


def sample_dir(size: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def create_df(spark: SparkSession, schema, rows: Sequence[Sequence]) -> DataFrame:
    return create_report_df(spark, rows, schema)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted by all columns with nulls first."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def data_files(directory) -> set[Path]:
    return {
        path
        for path in Path(directory).rglob("*.parquet")
        if "_merge" not in path.parts
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def pairwise_auc(scores, labels) -> float:
    """Compute AUC by comparing all default/non-default pairs, ignoring missing scores."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels)
    return (
        np.nanmean(np.sign(scores[labels == 1, None] - scores[labels == 0])) / 2 + 0.5
    )


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    assert_same_table(
        result_df.toArrow(),
        connect_duckdb(data_dir).sql(render_sql(query_name)).to_arrow_table(),
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a small floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            cells = zip(actual.column_names, actual_row, expected_row)
            differences = {
                name: (got, wanted)
                for name, got, wanted in cells
                if not _values_match(got, wanted)
            }
            assert not differences, f"{differences} in the row {actual_row[:3]}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
