"""Tests for the helpers that handle large and skewed groups."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.llm import groups
from creditloom.llm.arrays import slice_by_size
from creditloom.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_forest,
)
from tests.llm.support import DOCUMENT_SCHEMA, reference_connected_components
from tests.support import create_df, collect_sorted_rows


@given(st.lists(st.tuples(st.integers(-5, 30), st.integers(-5, 30))))
def test_star_forest_maps_each_node_to_component_minimum(edges):
    forest = build_star_forest(*np.array(edges, np.int64).reshape(-1, 2).T).to_pydict()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(zip(forest["node"], forest["root"])) == {
        node: root for node, root in expected.items() if node != root
    }


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_items_and_respect_size_limit(sizes):
    batches = [sizes[batch_slice] for batch_slice in slice_by_size(np.array(sizes), 20)]
    assert sum(batches, []) == sizes and all(
        sum(batch) <= 20 or len(batch) == 1 for batch in batches
    )


def test_connected_components_merge_across_tasks(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 801),
        (801, 800),
        (7, 7),
    ]
    actual = connected_components(create_df(spark, EDGE_SCHEMA, edges), task_links=130)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_deduplicate_by_id_keeps_max_row_and_drops_null_ids(spark):
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (3, "c"), (None, "d")],
    )
    assert collect_sorted_rows(groups.deduplicate_by_id(docs, "doc_id", ["text"])) == [
        (1, "b"),
        (2, None),
        (3, "c"),
    ]


def test_tiles_are_bounded_and_cover_each_query_candidate_pair_once(spark):
    df = spark.range(130).selectExpr(
        "id", "id < 120 AS key", "id % 3 != 0 AS asks", "id % 3 != 1 AS answers"
    )
    tiles = defaultdict(list)
    for row in groups.assign_tiles(df, "key", "id", F.lit(1), 10).collect():
        tiles[row.tile].append(row)
    pair_counts = Counter(
        (a.id, b.id)
        for tile_rows in tiles.values()
        for a in tile_rows
        for b in tile_rows
        if a.asks and b.answers
    )
    input_rows = df.collect()
    assert pair_counts == {
        (a.id, b.id): 1
        for a in input_rows
        for b in input_rows
        if a.key == b.key and a.asks and b.answers
    }
    assert max(map(len, tiles.values())) <= 40
