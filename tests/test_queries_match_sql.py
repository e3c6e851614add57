"""Test that every query expressible in SQL matches its brute-force reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import creditloom
from creditloom.errors import NoDataError
from creditloom.plain_sql import render_sql
from creditloom.query import all_queries
from tests.support import INPUT_TABLES, assert_same_table, connect_duckdb

QUERIES = all_queries()
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if any(Path(creditloom.__file__).parent.glob(f"*/sql/{name}.sql"))
]

# Reports that return a fixed number of rows regardless of the input data.
FIXED_ROW_COUNTS = {
    "cleaning_impact_report": 36,
    "lookahead_audit": 72,
    "point_in_time_fill_medians": 120,
    "approx_active_customers": 24,
    "label_horizon_sweep": 96,
    "approx_training_medians": 40,
    "feature_leak_scan": 45,
    "feature_correlations": 780,
    "feature_set_ablation": 3,
}
QUERIES_REQUIRING_MODEL = {
    "train_logreg",
    "train_forest",
    "forest_feature_importance",
    "unseen_loan_auc",
}


@pytest.fixture(scope="module")
def empty_dir(samples, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        pq.write_table(
            pq.read_schema(f"{samples}/{table}.parquet").empty_table(),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected test case. Queries run concurrently because small jobs leave most cores idle."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["samples", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = (
        connect_duckdb(request.getfixturevalue(tables))
        .sql(render_sql(name))
        .to_arrow_table()
    )
    assert_same_table(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_expected_row_count_or_raises_no_data_error(
    results, name, tables
):
    if name in QUERIES_REQUIRING_MODEL:
        assert isinstance(results[name, tables].exception(), NoDataError)
    else:
        assert results[name, tables].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
