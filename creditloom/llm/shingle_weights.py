"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

A corpus has about as many postings (shingle-document pairs) as words, which is too many to shuffle as
rows. They are packed before the shuffle instead: one row per destination bucket, one binary column per field.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    positions_within_runs,
    splitmix64,
)
from creditloom.llm.texts import tokenize_on_whitespace, text_chunks

# Target bytes of input text per shuffle bucket, or roughly a million postings.
BUCKET_BYTES = 6 << 20

# Document frequency at which a shingle is counted separately as a hot key, and the maximum number of hot keys.
CROWD_DOCUMENTS, _MAX_CROWDED = 50_000, 1_000_000

# Packed width of each posting field in bytes. Six hash bytes are enough to distinguish shingles within a bucket.
_FIELD_BYTES = {"doc_id": 8, "shingle": 6, "count": 4, "documents": 5}
_PACKED_POSTINGS_SCHEMA = "destination long, " + ", ".join(
    f"{field} binary" for field in _FIELD_BYTES
)

# Sentinel values of ``documents``: frequency not yet computed, and ``count`` holds the document's total.
_UNCOUNTED, _TOTAL = 0, (1 << 40) - 1

VECTOR_SCHEMA = "doc_id long, shared_weight double, shingles array<long>, weights array<double>, counts array<int>"


class _Postings(NamedTuple):
    """Columnar postings: ``shingle`` occurs ``count`` times in ``doc_id`` and has document frequency ``documents``."""

    doc_id: np.ndarray
    shingle: np.ndarray
    count: np.ndarray
    documents: np.ndarray

    def take(self, indices: np.ndarray) -> _Postings:
        return _Postings(*(field[indices] for field in self))

    def parcels(self, partition_hash: np.ndarray, buckets: int) -> pa.RecordBatch:
        """Partition the postings by ``partition_hash`` and pack them into one row per non-empty bucket."""
        bucket_ids = (partition_hash % np.uint64(buckets)).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        used_buckets, starts = np.unique(bucket_ids[order], return_index=True)
        offsets = np.append(starts, len(order))
        columns = {"destination": used_buckets.astype(np.int64)}
        for (name, width), field in zip(_FIELD_BYTES.items(), self.take(order)):
            packed = np.ascontiguousarray(
                field.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
            )
            buffers = [
                None,
                pa.array(offsets * width, pa.int32()).buffers()[1],
                pa.py_buffer(packed.ravel()),
            ]
            columns[name] = pa.Array.from_buffers(
                pa.binary(), len(used_buckets), buffers
            )
        return pa.record_batch(columns)

    @classmethod
    def unpacked(cls, packed_postings: pa.Table) -> _Postings:
        fields = []
        for name, width in _FIELD_BYTES.items():
            packed = flatten_bytes(packed_postings[name].combine_chunks())[0].reshape(
                -1, width
            )
            padded = np.zeros((len(packed), 8), np.uint8)
            padded[:, :width] = packed
            fields.append(padded.view("<i8").ravel())
        return cls(*fields)


def build_shingle_vectors(
    texts: DataFrame,
    text_count: int,
    text_bytes: int,
    words: int,
    min_shared_weight: float,
    bucket_bytes: int = BUCKET_BYTES,
    hot_key_threshold: int = CROWD_DOCUMENTS,
) -> DataFrame:
    """Return ``shingles``, ``weights`` and ``counts`` for texts with ``shared_weight >= min_shared_weight``.

    A shingle's weight is its count times its :func:`inverse_document_frequency`. Shingles unique to a text are
    merged into one entry with a negative id and their summed count, which preserves weighted Jaccard similarity.
    ``shared_weight`` is the fraction of a text's counts outside that entry. Because the entry has the highest
    IDF, this fraction is an upper bound on the text's similarity to any other, by weights or by counts.

    Postings are shuffled by shingle for counting, and only the shared ones are shuffled back by document.
    """
    buckets = max(
        math.ceil(text_bytes / bucket_bytes),
        2 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    hot_shingles = _count_hot_shingles(texts, words, hot_key_threshold)
    by_shingle = texts.mapInArrow(
        partial(_partition_postings, words, hot_shingles, buckets),
        _PACKED_POSTINGS_SCHEMA,
    )
    by_doc = by_shingle.groupBy("destination").applyInArrow(
        lambda table: _count_document_frequencies(buckets, table),
        _PACKED_POSTINGS_SCHEMA,
    )
    return by_doc.groupBy("destination").applyInArrow(
        lambda table: _assemble_vectors(text_count, min_shared_weight, table),
        VECTOR_SCHEMA,
    )


def inverse_document_frequency(
    text_count: int, doc_freq: np.ndarray | int
) -> np.ndarray | float:
    """Return the smoothed IDF of a shingle that occurs in ``doc_freq`` documents."""
    return 1 + np.log((1 + text_count) / (1 + doc_freq))


def count_shingles(
    texts: pa.Array, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each text's distinct shingles of ``words`` lowercased words.

    A shorter text produces a single shingle, and a text with no words produces none.
    """
    tokens = tokenize_on_whitespace(texts)
    vocabulary = tokens.distinct.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    lengths = np.bincount(tokens.owner, minlength=len(texts))
    # Zero-pad between texts so that a short text still fills one shingle.
    padded_hashes = np.zeros(len(tokens.code) + words * len(texts), np.uint64)
    padded_hashes[np.arange(len(tokens.code)) + words * tokens.owner] = word_hashes[
        tokens.code
    ]
    shingles_per_doc = np.where(lengths > 0, np.maximum(lengths - words + 1, 1), 0)
    doc_indices = np.repeat(np.arange(len(texts)), shingles_per_doc)
    starts = lengths_to_offsets(lengths + words)[doc_indices] + positions_within_runs(
        shingles_per_doc
    )

    shingle_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(words):
        shingle_hashes = splitmix64(shingle_hashes ^ padded_hashes[starts + offset])
    posting_codes, _ = pd.factorize(shingle_hashes + splitmix64(doc_indices))
    first_indices = np.flatnonzero(
        np.diff(np.maximum.accumulate(posting_codes), prepend=-1)
    )
    return (
        doc_indices[first_indices],
        shingle_hashes[first_indices],
        np.bincount(posting_codes),
    )


def _count_hot_shingles(
    texts: DataFrame, words: int, hot_key_threshold: int
) -> pd.Series:
    """Return exact document frequencies for shingles common enough to skew the shuffle.

    A small sample only selects the candidates. It affects where a shingle is counted, never the count itself.
    """

    def extract_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield pa.record_batch(
                {"shingle": count_shingles(chunk["text"], words)[1].view(np.int64)}
            )

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(hot_key_threshold)) < 20)
    sample_counts = (
        sample.mapInArrow(extract_shingles, "shingle long")
        .groupBy("shingle")
        .count()
        .where("count >= 8")
    )
    candidates = pd.Index(
        sample_counts.orderBy(F.desc("count"), "shingle")
        .limit(_MAX_CROWDED)
        .toArrow()["shingle"]
        .to_numpy()
    )
    if candidates.empty:
        return pd.Series(0, candidates, np.int64)

    def count_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in extract_shingles(batches):
            hashes = batch["shingle"].to_numpy()
            shingles, doc_freqs = np.unique(
                hashes[candidates.get_indexer(hashes) >= 0], return_counts=True
            )
            yield pa.record_batch({"shingle": shingles, "documents": doc_freqs})

    exact_counts = (
        texts.mapInArrow(count_candidates, "shingle long, documents long")
        .groupBy("shingle")
        .sum("documents")
    )
    shingles, doc_freqs = exact_counts.toArrow().columns
    return pd.Series(doc_freqs.to_numpy(), shingles.to_numpy())


def _partition_postings(
    words: int, crowded: pd.Series, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition postings by shingle, or by document if they need no counting (hot shingles and document totals)."""
    known_doc_freqs = np.append(crowded.to_numpy(), _UNCOUNTED)
    for chunk in text_chunks(batches):
        doc_ids = chunk["doc_id"].to_numpy()
        doc_indices, shingles, counts = count_shingles(chunk["text"], words)
        doc_freqs = known_doc_freqs[crowded.index.get_indexer(shingles.view(np.int64))]
        total_counts = np.bincount(doc_indices, counts, len(doc_ids)).astype(np.int64)
        total_postings = (
            doc_ids,
            np.zeros(len(doc_ids), np.uint64),
            total_counts,
            np.full(len(doc_ids), _TOTAL),
        )
        postings = _Postings(
            *map(
                np.concatenate,
                zip(
                    (doc_ids[doc_indices], shingles, counts, doc_freqs), total_postings
                ),
            )
        )
        partition_hash = np.where(
            postings.documents == _UNCOUNTED,
            postings.shingle,
            splitmix64(postings.doc_id),
        )
        yield postings.parcels(partition_hash, buckets)


def _count_document_frequencies(buckets: int, packed_postings: pa.Table) -> pa.Table:
    postings = _Postings.unpacked(packed_postings)
    is_uncounted = postings.documents == _UNCOUNTED
    shingle_codes, _ = pd.factorize(postings.shingle[is_uncounted])
    postings.documents[is_uncounted] = np.bincount(shingle_codes)[shingle_codes]
    shared_postings = postings.take(np.flatnonzero(postings.documents > 1))
    return pa.table(
        shared_postings.parcels(splitmix64(shared_postings.doc_id), buckets)
    )


def _assemble_vectors(
    text_count: int, min_shared_weight: float, packed_postings: pa.Table
) -> pa.Table:
    postings = _Postings.unpacked(packed_postings)
    doc_ids, doc_indices = np.unique(postings.doc_id, return_inverse=True)
    is_total = postings.documents == _TOTAL
    # Subtract the shared counts from each document's total to get the merged entry for its unique shingles.
    postings.count[is_total] -= np.bincount(
        doc_indices, postings.count * ~is_total
    ).astype(np.int64)[doc_indices[is_total]]
    postings.shingle[is_total] = (
        splitmix64(postings.doc_id[is_total]) | np.uint64(1 << 63)
    ).view(np.int64)
    postings.documents[is_total] = 1

    order = np.lexsort((postings.shingle, doc_indices))
    order = order[postings.count[order] > 0]
    postings = postings.take(order)
    doc_indices = doc_indices[order]
    weights = postings.count * inverse_document_frequency(
        text_count, postings.documents
    )
    total_counts = np.bincount(doc_indices, postings.count, len(doc_ids))
    shared_weights = np.bincount(
        doc_indices, postings.count * (postings.shingle >= 0), len(doc_ids)
    ) / np.maximum(total_counts, 1)
    doc_mask = shared_weights >= min_shared_weight
    lengths = np.bincount(doc_indices, minlength=len(doc_ids))[doc_mask]
    posting_mask = doc_mask[doc_indices]
    vectors = {
        "shingles": postings.shingle,
        "weights": weights,
        "counts": postings.count.astype(np.int32),
    }
    list_columns = {
        name: to_list_array(values[posting_mask], lengths)
        for name, values in vectors.items()
    }
    return pa.table(
        {
            "doc_id": doc_ids[doc_mask],
            "shared_weight": shared_weights[doc_mask],
            **list_columns,
        }
    )
