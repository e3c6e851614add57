"""Distributed connected components for graphs that may not fit on one machine."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.lineage import checkpoint
from creditloom.operators.skew import lookup_join

EDGE_SCHEMA = "node long, root long"

# Target number of edges for one task to contract in memory.
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Given (``node``, ``root``) edges, return each node with the smallest id in its component as ``root``.

    The smallest node of each component is omitted. Uses the alternating star algorithm of Kiveris et
    al. (2014), which converges in few iterations even on long chains. The small-star step is extended so
    that each task contracts its whole partition. The edges of a high-degree node stay distributed across
    tasks throughout.
    """
    edges = checkpoint(edges.select("node", "root").filter("node != root"))
    num_partitions = max(1, math.ceil(edges.count() / task_links))
    stars = checkpoint(
        edges.repartition(num_partitions).mapInArrow(_contract, EDGE_SCHEMA)
    )
    while num_partitions > 1 and not _is_star_forest(stars):
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        rewired = lookup_join(stars, parents, "root", "node").select(
            "node", F.coalesce("parent", "root").alias("root")
        )
        # Each task emitted at most one edge per node, which bounds the skew when repartitioning by node.
        stars = checkpoint(
            rewired.repartition(num_partitions, "node").mapInArrow(
                _contract, EDGE_SCHEMA
            )
        )
    return stars


def build_star_forest(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[root] != nodes
    return pa.table({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        yield from build_star_forest(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        ).to_batches()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root is also a leaf."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False)).alias(
            "end", "is_leaf"
        )
    )
    degrees = endpoints.groupBy("end").agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return not degrees.filter("is_leaf AND links > 1").count()
