"""Near-duplicate detection using weighted MinHash over TF-IDF shingles, verified by weighted Jaccard similarity."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    matrix_to_list_array,
)
from creditloom.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_forest,
)
from creditloom.llm.groups import (
    assign_tiles,
    deduplicate_by_id,
    with_group_representatives,
    exclude_documents,
)
from creditloom.llm.shingle_weights import (
    inverse_document_frequency,
    build_shingle_vectors,
)
from creditloom.llm.texts import prepare_arrow_batches, text_bytes, sanitised_text
from creditloom.llm.weighted_sampling import hash_bands, weighted_minhash
from creditloom.operators.lineage import checkpoint
from creditloom.operators.skew import lookup_join

_LSH_BUCKET_SCHEMA = "doc_id long, shared_weight double, load int, buckets array<long>"

# Allow for floating-point error from summation order, so pairs exactly at the threshold still match.
_SUM_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair at the threshold collides in at least one band with probability above 0.9999.
    ``tile_shingles`` is the number of shingles per side that a task compares at once; it does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_samples: int = 5
    seed: int = 0
    tile_shingles: int = 100_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_samples) < 1
        ):
            raise ValueError(
                "the threshold must lie above 0 and at most at 1, and the counts must be positive"
            )


def find_near_duplicates(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` (the smallest id in its duplicate cluster) and ``kept`` flag.

    Exact duplicates count as one text throughout, including in document frequencies. Two texts match if their
    MinHash signatures collide in a band and their weighted Jaccard similarity meets the threshold.

    Texts are hashed and compared under two weightings, and a match under either is enough. TF-IDF downweights
    differences in boilerplate. However, near duplicates inflate each other's document frequencies, so in a large
    cluster it downweights everything except their edits. The second weighting uses a uniform IDF, which is
    independent of cluster size.

    Clusters are exactly the connected components of the match graph, but a bucket's pairs are never
    materialised: members are first compared with the bucket's pivot (its most representative text), and then
    only members of different clusters are compared, one tile at a time.

    Texts with no words, including nulls, match only exact duplicates. Rows with a null id are
    dropped; for duplicate ids, the greatest text is used.
    """
    return _assign_clusters(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", ["text"]), likeness
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` marks as kept, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", ["text"])
    return exclude_documents(docs, _assign_clusters(docs, likeness).where("NOT kept"))


def _assign_clusters(docs: DataFrame, likeness: MinHashConfig) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), sanitised_text())
    digests = texts.select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        text_bytes().alias("bytes"),
    )
    exact_groups = checkpoint(
        with_group_representatives(digests, ["digest", "bytes"], "doc_id", F.min).drop(
            "digest"
        )
    )
    text_count, total_bytes = (
        exact_groups.where("doc_id = leader").agg(F.count("*"), F.sum("bytes")).first()
    )

    distinct_texts = exclude_documents(
        prepare_arrow_batches(texts), exact_groups.where("doc_id != leader")
    )
    vectors = build_shingle_vectors(
        distinct_texts,
        text_count,
        total_bytes or 0,
        likeness.shingle_words,
        likeness.threshold - _SUM_TOLERANCE,
    )
    roots = _cluster_similar_texts(
        checkpoint(vectors), text_count, likeness
    ).withColumnRenamed("node", "leader")
    clusters = lookup_join(exact_groups, roots, "leader", "doc_id").select(
        "doc_id", F.coalesce("root", "leader").alias("class_id")
    )
    return clusters.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def _compute_lsh_buckets(
    text_count: int, likeness: MinHashConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Use the IDF at document frequency 2, so both weightings hash a text with few duplicates to mostly the same buckets.
    num_hashes = likeness.bands * likeness.band_samples
    uniform_idf = inverse_document_frequency(text_count, 2)
    for batch in batches:
        bucket_keys = np.empty((len(batch), 2 * likeness.bands), np.int64)
        for row, vector in enumerate(
            zip(batch["shingles"], batch["weights"], batch["counts"])
        ):
            shingles, weights, counts = (field.values.to_numpy() for field in vector)
            signatures = weighted_minhash(
                shingles,
                np.stack([weights, counts * uniform_idf]),
                num_hashes,
                likeness.seed,
            )
            bucket_keys[row] = np.concatenate(
                [hash_bands(signature, likeness.bands) for signature in signatures]
            )
        metadata = batch.select(["doc_id", "shared_weight"]).append_column(
            "load", batch["shingles"].value_lengths()
        )
        yield metadata.append_column("buckets", matrix_to_list_array(bucket_keys))


def _cluster_similar_texts(
    vectors: DataFrame, text_count: int, likeness: MinHashConfig
) -> DataFrame:
    doc_buckets = checkpoint(
        vectors.mapInArrow(
            partial(_compute_lsh_buckets, text_count, likeness), _LSH_BUCKET_SCHEMA
        )
    )
    members = doc_buckets.selectExpr(
        "doc_id", "shared_weight", "load", "explode(array_distinct(buckets)) AS bucket"
    )
    # Use the text with the least unique content as the pivot, since it is most likely the original.
    pivot = F.max_by(
        F.struct("doc_id", "load"), F.struct("shared_weight", F.bitwise_not("doc_id"))
    ).alias("pivot")
    shared_buckets = (
        members.groupBy("bucket")
        .agg(pivot, F.count("*").alias("members"))
        .where("members > 1")
    )
    non_pivots = lookup_join(
        members, shared_buckets.drop("members"), "bucket", "doc_id"
    ).where("doc_id != pivot.doc_id")
    non_pivots = checkpoint(non_pivots.select("bucket", "doc_id", "load", "pivot"))

    clusters = connected_components(
        _verify_candidates(_build_pivot_candidates(non_pivots), vectors, likeness)
    )
    return connected_components(
        clusters.union(
            _verify_candidates(
                _build_cross_cluster_candidates(non_pivots, clusters), vectors, likeness
            )
        )
    )


def _build_pivot_candidates(non_pivots: DataFrame) -> DataFrame:
    """Build one candidate group per pivot, with the pivot as query and its buckets' distinct members as targets."""
    pivot = F.expr("struct(pivot.doc_id AS doc_id, pivot.load AS load, true AS asks)")
    member = F.expr("struct(doc_id, load, false AS asks)")
    candidates = non_pivots.select(
        F.col("pivot.doc_id").alias("meeting"), F.inline(F.array(pivot, member))
    ).distinct()
    return candidates.withColumns(
        {"answers": ~F.col("asks"), "class_id": F.col("doc_id")}
    )


def _build_cross_cluster_candidates(
    non_pivots: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Build one candidate group per bucket that still spans multiple clusters.

    Members outside the bucket's largest cluster are queries, and all members are targets.
    """
    members = non_pivots.join(
        clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        F.col("bucket").alias("meeting"),
        "doc_id",
        "load",
        F.coalesce("root", "doc_id").alias("class_id"),
    )
    cluster_stats = members.groupBy("meeting", "class_id").agg(
        F.sum("load").alias("load"), F.bit_xor(F.xxhash64("doc_id")).alias("roster")
    )
    buckets = cluster_stats.groupBy("meeting").agg(
        F.max(F.struct("load", "class_id"))["class_id"].alias("largest"),
        F.bit_xor("roster").alias("roster"),
        F.count("*").alias("classes"),
    )
    # The same texts often collide in several bands; deduplicate buckets by membership hash to compare them only once.
    mixed_buckets = (
        buckets.where("classes > 1")
        .groupBy("roster", "largest")
        .agg(F.min("meeting").alias("meeting"))
    )
    candidates = lookup_join(
        members, mixed_buckets.drop("roster"), "meeting", "doc_id"
    ).where("largest IS NOT NULL")
    return candidates.withColumns(
        {"asks": F.expr("class_id != largest"), "answers": F.lit(True)}
    ).drop("largest")


def _verify_candidates(
    candidates: DataFrame, vectors: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Return edges between the clusters of candidates that meet the similarity threshold.

    Within each candidate group (``meeting``), query rows (``asks``) are compared with target rows (``answers``).
    """
    tiles = assign_tiles(
        checkpoint(candidates),
        "meeting",
        "doc_id",
        F.col("load"),
        likeness.tile_shingles,
    )
    tiled_vectors = tiles.join(vectors.drop("shared_weight").hint("merge"), "doc_id")
    return tiled_vectors.groupBy("tile").applyInArrow(
        lambda tile: _compute_tile_edges(likeness.threshold - _SUM_TOLERANCE, tile),
        EDGE_SCHEMA,
    )


def _compute_tile_edges(threshold: float, tile: pa.Table) -> pa.Table:
    shingles, lengths = flatten_lists(tile["shingles"])
    is_target = tile["answers"].to_numpy()
    initial_cluster_ids = tile["class_id"].to_numpy()
    shingle_ids, unique_shingles = pd.factorize(shingles)
    offsets = lengths_to_offsets(lengths)
    is_target_shingle = np.repeat(is_target, lengths)
    target_shingle_ids = shingle_ids[is_target_shingle]
    target_offsets = lengths_to_offsets(lengths[is_target])[:-1]

    cluster_ids = initial_cluster_ids.copy()
    for weights, _ in (flatten_lists(tile["counts"]), flatten_lists(tile["weights"])):
        target_weights = weights[is_target_shingle]
        totals = np.add.reduceat(weights, offsets[:-1])
        query_weights = np.zeros(len(unique_shingles), weights.dtype)
        for row in np.flatnonzero(tile["asks"].to_numpy()):
            if (cluster_ids[is_target] == cluster_ids[row]).all():
                continue
            query_slice = slice(offsets[row], offsets[row + 1])
            query_weights[shingle_ids[query_slice]] = weights[query_slice]
            overlap = np.minimum(query_weights.take(target_shingle_ids), target_weights)
            intersection = np.add.reduceat(overlap, target_offsets, dtype=weights.dtype)
            query_weights[shingle_ids[query_slice]] = 0
            is_match = intersection >= threshold * (
                totals[row] + totals[is_target] - intersection
            )
            cluster_ids[np.isin(cluster_ids, cluster_ids[is_target][is_match])] = (
                cluster_ids[row]
            )
    return build_star_forest(initial_cluster_ids, cluster_ids)
