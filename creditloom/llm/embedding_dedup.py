"""Near-duplicate detection for embeddings, using a product-quantised index and exact cosine verification."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import flatten_lists, to_list_array
from creditloom.llm.components import connected_components, build_star_forest
from creditloom.llm.groups import (
    assign_tiles,
    deduplicate_by_id,
    with_group_representatives,
)
from creditloom.llm.product_quantiser import ProductQuantiser, l2_normalise
from creditloom.operators.lineage import checkpoint
from creditloom.operators.reports import create_report_df
from creditloom.operators.skew import lookup_join

_MATCH_SCHEMA = "node long, root long, links long"
_ENCODED_COLUMN_TYPES = {
    "home": "int",
    "probed": "array<int>",
    "codes": "binary",
    "coding_error": "float",
}

# Tolerance for rounding error in single-precision distance table lookups.
_LOOKUP_TOLERANCE = 2e-3


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    sample_rows: int = 32_768,
    tile_rows: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Match vectors that share a ``label`` and whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per vector with ``vec_id``, ``n_links`` (its number of matches), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether the two ids are equal).

    Identical vectors are indexed once. The index is trained on at most ``sample_rows`` vectors, with at
    most one inverted list per eight samples. Each vector is encoded into its nearest list and probes enough
    lists to reach the target ``recall`` for pairs at the threshold; a recall of 1 guarantees all pairs.
    Candidates are compared exactly unless the approximate distance minus the quantisation error rules out
    a match, so quantisation causes no false negatives or false positives. Oversized lists are searched in
    tiles of about ``tile_rows`` by ``tile_rows``, which return match counts rather than pairs.

    A vector has no matches if its label is null, or if it is null, all zeros or contains a null or
    non-finite value. Vectors of different dimensions never match. Rows with a null id are dropped, and
    the rest are deduplicated by id.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold is a cosine, from -1 to 1")
    df = deduplicate_by_id(
        embeddings.select("vec_id", "label", "embedding"),
        "vec_id",
        ["label", "embedding"],
    )
    df = df.withColumn("vec_id", F.col("vec_id").cast("long"))
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = df.filter(
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    grouped = checkpoint(
        with_group_representatives(valid, ["label", "embedding"], "vec_id", F.min)
    )
    distinct = (
        grouped.filter("vec_id = leader")
        .drop("leader")
        .withColumn("width", F.size("embedding"))
    )

    if index := _fit_index(distinct, threshold, recall, sample_rows, seed):
        matches = checkpoint(_search_neighbours(distinct, index, threshold, tile_rows))
    else:
        matches = create_report_df(embeddings.sparkSession, [], _MATCH_SCHEMA)
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = degrees.join(
        connected_components(matches), "node", "left"
    ).withColumnRenamed("node", "leader")
    assignments = lookup_join(
        grouped.select("vec_id", "leader", "group_size"), components, "leader", "vec_id"
    )
    return (
        df.select("vec_id")
        .join(assignments, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) + coalesce(group_size - 1, 0) AS n_links",
            "coalesce(root, leader, vec_id) AS component_id",
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _fit_index(
    distinct: DataFrame, threshold: float, recall: float, sample_rows: int, seed: int
) -> ProductQuantiser | None:
    """Fit an index for the dimension of the largest (label, width) group, with up to sqrt(group size) lists."""
    largest_group = (
        distinct.groupBy("label", "width")
        .count()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    if largest_group is None:
        return None
    eligible = distinct.filter(F.col("width") == largest_group.width).select(
        "vec_id", "embedding"
    )
    # Rank only the ids, so that no single task has to merge the candidate vectors from every partition.
    sample_ids = (
        eligible.select("vec_id", F.xxhash64("vec_id", F.lit(seed)).alias("draw"))
        .orderBy("draw")
        .limit(sample_rows)
    )
    sample = eligible.join(F.broadcast(sample_ids), "vec_id").toArrow().sort_by("draw")
    num_lists = max(1, min(math.isqrt(largest_group["count"]), len(sample) // 8))
    return ProductQuantiser.fit(
        _extract_unit_vectors(sample), num_lists, threshold, recall, seed
    )


def _search_neighbours(
    distinct: DataFrame, index: ProductQuantiser, threshold: float, tile_rows: int
) -> DataFrame:
    schema = distinct.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in _ENCODED_COLUMN_TYPES.items()}
    ).schema
    encoded = checkpoint(
        distinct.mapInArrow(partial(_encode_embeddings, index), schema)
    )
    is_home = F.col("list_no") == F.col("home")
    role_columns = {
        "asks": F.lit(True),
        "answers": is_home,
        "probed": F.when(is_home, F.col("probed")),
    }
    probes = encoded.withColumn("list_no", F.explode("probed")).withColumns(
        role_columns
    )
    probes = probes.withColumn("list", F.struct("label", "width", "list_no"))
    tiles = assign_tiles(probes, "list", "vec_id", F.lit(1), tile_rows).drop(
        "list", "label", "width"
    )
    return tiles.groupBy("tile").applyInArrow(
        lambda tile: _compute_tile_edges(index, threshold, tile), _MATCH_SCHEMA
    )


def _extract_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return l2_normalise(flatten_lists(rows["embedding"])[0].reshape(len(rows), -1))


def _encode_embeddings(
    index: ProductQuantiser, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimension in batch["width"].unique():
            rows = batch.filter(pc.equal(batch["width"], dimension))
            vectors = _extract_unit_vectors(rows)
            list_ids, codes, errors = index.encode(vectors)
            new_columns = [
                list_ids,
                to_list_array(*index.probes(vectors, list_ids)),
                pa.array(map(bytes, codes)),
                errors,
            ]
            yield pa.record_batch(
                [*rows.columns, *new_columns],
                [*rows.column_names, *_ENCODED_COLUMN_TYPES],
            )


def _compute_tile_edges(
    index: ProductQuantiser, threshold: float, tile: pa.Table
) -> pa.Table:
    """Return each matched vector's count of matching rows and the smallest id in its tile-local component."""
    ids = tile["vec_id"].to_numpy()
    group_sizes = tile["group_size"].to_numpy()
    src, dst = _find_similar_pairs(index, threshold, tile)
    degrees = np.bincount(src, group_sizes[dst], len(ids)) + np.bincount(
        dst, group_sizes[src], len(ids)
    )
    matched_ids = pa.array(ids[degrees > 0])
    stars = build_star_forest(ids[src], ids[dst])
    root = pc.coalesce(
        stars["root"].take(pc.index_in(matched_ids, stars["node"])), matched_ids
    )
    return pa.table(
        {
            "node": matched_ids,
            "root": root,
            "links": degrees[degrees > 0].astype(np.int64),
        }
    )


def _find_similar_pairs(
    index: ProductQuantiser, threshold: float, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    members, queries = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("answers", "asks")
    )
    if not len(members) or not len(queries):
        return members[:0], queries[:0]
    ids = tile["vec_id"].to_numpy()
    vectors = _extract_unit_vectors(tile)
    codes = np.frombuffer(
        b"".join(tile["codes"].take(members).to_pylist()), np.uint8
    ).reshape(len(members), -1)
    radius = (
        math.sqrt(2 - 2 * threshold)
        + tile["coding_error"].to_numpy()[members, None]
        + _LOOKUP_TOLERANCE
    )
    is_candidate = (
        index.distances(vectors[queries], tile["list_no"][0].as_py(), codes) <= radius
    )

    # Vectors that probe each other's lists are paired twice. Keep the pair whose query has the smaller id.
    list_ids, probe_counts = flatten_lists(tile["probed"].take(members))
    probe_mask = np.zeros((len(members), len(index.centres)), bool)
    probe_mask[np.repeat(np.arange(len(members)), probe_counts), list_ids] = True
    is_candidate &= ~probe_mask[:, tile["home"].to_numpy()[queries]] | (
        ids[queries] < ids[members, None]
    )

    rows = is_candidate.any(axis=1)
    columns = is_candidate.any(axis=0)
    members, queries = members[rows], queries[columns]
    member, query = np.nonzero(
        is_candidate[rows][:, columns]
        & (vectors[members] @ vectors[queries].T >= threshold)
    )
    return members[member], queries[query]
