import itertools
import zlib

import numpy as np
import pytest

from creditloom.llm.queries import hilbert_shards
from creditloom.llm.sharding import (
    hilbert_index,
    build_hilbert_layout,
    compute_shard_bounds,
    write_shards,
)
from tests.llm.support import read_sample_table, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_query_assigns_balanced_shards_in_hilbert_order(spark, samples, any_slicing):
    layout = (
        hilbert_shards(spark, samples)
        .toPandas()
        .merge(read_sample_table(samples, "documents"), how="outer")
    )
    layout = layout.sort_values(["curve_index", "doc_id"])
    counts = layout.shard.value_counts()
    assert sorted(counts.index) == list(range(40)) and counts.max() - counts.min() <= 1
    assert layout.shard.is_monotonic_increasing and layout.slot.equals(
        layout.groupby("shard").cumcount()
    )
    assert list(layout["size"]) == [len(text.encode()) + 16 for text in layout.text]
    assert list(layout.text_crc32) == [
        zlib.crc32(text.encode()) for text in layout.text
    ]


def test_filter_on_either_dimension_prunes_most_written_shards(spark, tmp_path):
    docs = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS day", "exp(id DIV 64) AS score"
    )
    layout = build_hilbert_layout(docs, ["day", "score"], 16)
    bounds = compute_shard_bounds(layout, ["day", "score"]).collect()
    assert sum(row.day.min <= 20 <= row.day.max for row in bounds) == 4
    assert sum(row.score.min <= np.exp(40) <= row.score.max for row in bounds) == 4

    write_shards(docs, layout, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(stored) == collect_sorted_rows(
        layout.select(*stored.columns)
    )


def test_shard_weights_are_balanced_with_nulls_ties_and_duplicate_ids(spark):
    rows = [(i, "crowd" if i % 3 else None, i % 7 or None, None) for i in range(200)]
    rows += [(5, "crowd", 5, None), (None, "a", 1, None), (200, "é", 3, float("nan"))]
    metadata = with_conflicting_columns(
        create_df(spark, "doc_id long, source string, bytes long, rating double", rows)
    )
    layout = build_hilbert_layout(
        metadata, ["source", "bytes", "rating"], 5, weight="bytes"
    )
    assignments = layout.select("doc_id", "bytes", "shard").toPandas()
    assert sorted(assignments.doc_id) == list(range(201)) and "a.b" in layout.columns
    assert (
        assignments.groupby("shard").bytes.sum() - assignments.bytes.sum() / 5
    ).abs().max() <= 6


@pytest.mark.parametrize("count", [0, 3])
def test_rows_get_distinct_shards_when_fewer_rows_than_shards(spark, count):
    layout = build_hilbert_layout(
        spark.range(count).selectExpr("id AS doc_id", "STRING(NULL) AS source"),
        ["source"],
        8,
    )
    assert (
        collect_sorted_rows(layout.select("shard", "slot"))
        == [(0, 0), (2, 0), (5, 0)][:count]
    )
