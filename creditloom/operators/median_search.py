"""Exact medians for a few very large groups of materialized rows, without shuffling the rows.

Each pass builds a histogram over the current search range, and the bucket containing the median becomes the
next range. Each pass resolves 16 of a double's 64 bits, so four passes are enough for any number and
distribution of values. Tasks build histograms block by block, and only the histograms are shuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from creditloom.functions.names import array_of, quoted
from creditloom.operators.packed import PackedRows
from creditloom.operators.reports import create_report_df

# Once a search range has at most this many values, each distinct value gets its own bucket, ending the search.
MAX_VALUES_TO_SORT = 50_000

# Bits of a double resolved per pass, and the number of values a task buffers per block.
_PASS_BITS, _BLOCK_VALUES = 16, 4_000_000

_BUCKET_COLUMN_TYPES = {
    "search": "long",
    "bucket": "long",
    "size": "long",
    "least": "double",
    "greatest": "double",
}

# A cell identifies one column of one group: (*group_keys, column_name).
Cell = tuple

# A ``mapInArrow``-style callable that scans rows with a ``values`` column, plus ``group`` if there are several groups.
_Scan = Callable[[Callable, str], DataFrame]


class _MedianSearch(NamedTuple):
    """Search state for one cell: its group ID, column position and candidate count in ``[low, high]``."""

    group: int
    position: int
    candidates: int
    low: float = -math.inf
    high: float = math.inf


def value_counts(
    rows: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> dict[Cell, tuple[int, int]]:
    """Return the non-null and null counts per group and column, excluding groups with a null key."""
    count_expr = F.expr(
        f"array({', '.join(f'count({quoted(name)})' for name in columns)})"
    )
    return {
        (*keys, name): (count, row_count - count)
        for *keys, row_count, column_counts in rows.groupBy(*group_cols)
        .agg(F.count("*"), count_expr)
        .collect()
        if None not in keys
        for name, count in zip(columns, column_counts)
    }


def search_medians(
    rows: DataFrame,
    group_cols: Sequence[str],
    counts: Mapping[Cell, int],
    sorted_values: int = MAX_VALUES_TO_SORT,
) -> dict[Cell, float | None]:
    """Return the median of each cell given its non-null count in ``counts``, or ``None`` if the count is 0.

    Values must be finite doubles or null. ``rows`` is scanned once per pass, so it must be deterministic.
    """
    medians = dict.fromkeys(counts)
    cells = [cell for cell, count in counts.items() if count]
    if not cells:
        return medians
    group_ids = _build_index(cell[:-1] for cell in cells)
    positions = _build_index(cell[-1] for cell in cells)
    values_df = _with_group_id(rows, group_cols, group_ids).select(
        "_group", array_of(positions).cast("array<double>")
    )
    searches = {
        cell: _MedianSearch(group_ids[cell[:-1]], positions[cell[-1]], counts[cell])
        for cell in cells
    }
    return medians | _run_searches(
        values_df.toDF("group", "values").mapInArrow, searches, sorted_values
    )


def searched_column_medians(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the median of each column over all rows, or ``None`` if it has no non-null values."""
    counts = {
        cell: count for cell, (count, _) in value_counts(rows, [], columns).items()
    }
    return {
        name: median for (name,), median in search_medians(rows, [], counts).items()
    }


def search_packed_medians(
    rows: PackedRows, names: Sequence[str], row_count: int
) -> dict[str, float | None]:
    """Like :func:`searched_column_medians`, for packed rows whose ``values`` array is aligned with ``names``."""
    searches = {
        name: _MedianSearch(0, position, row_count)
        for position, name in enumerate(names)
    }
    return _run_searches(rows.map, searches, MAX_VALUES_TO_SORT)


def _run_searches(
    scan: _Scan, searches: Mapping[Cell | str, _MedianSearch], sorted_values: int
) -> dict:
    medians = dict.fromkeys(searches)
    while searches:
        active_searches, searches = list(searches.items()), {}
        ranges_df = _narrowed(
            scan, [search for _, search in active_searches], sorted_values
        )
        for search_id, bucket_count, candidate_count, low, high in ranges_df.collect():
            cell, search = active_searches[search_id]
            if bucket_count == 2 or low == high:
                medians[cell] = low + (high - low) / 2
            else:
                searches[cell] = search._replace(
                    candidates=candidate_count, low=low, high=high
                )
    return medians


def _build_index(items: Iterable) -> dict:
    return {item: index for index, item in enumerate(dict.fromkeys(items))}


def _with_group_id(
    rows: DataFrame, group_cols: Sequence[str], group_ids: Mapping[tuple, int]
) -> DataFrame:
    """Filter to the given groups and add each row's group ID as ``_group``."""
    if not group_cols:
        return rows.withColumn("_group", F.lit(0))
    schema = StructType(
        [
            *(rows.schema[key] for key in group_cols),
            StructField("_group", IntegerType()),
        ]
    )
    # Safe to broadcast: the lookup has only one row per group.
    lookup_df = create_report_df(
        rows.sparkSession,
        [(*keys, group_id) for keys, group_id in group_ids.items()],
        schema,
    )
    return rows.join(F.broadcast(lookup_df), list(group_cols))


def _narrowed(
    scan: _Scan, searches: Sequence[_MedianSearch], sorted_values: int
) -> DataFrame:
    """Run one pass and return, per search, the number of median buckets, their total size, and low and high bounds.

    The bounds are the bucket's min and max or, if the median falls between two buckets, the values on either side.
    """
    schema = ", ".join(map(" ".join, _BUCKET_COLUMN_TYPES.items()))
    hist_df = (
        scan(partial(_partition_histograms, searches, sorted_values), schema)
        .groupBy("search", "bucket")
        .agg(
            F.sum("size").alias("size"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
    )
    window = Window.partitionBy("search")
    bounds = (F.max("least"), F.min("greatest"))
    return (
        hist_df.withColumns(
            {
                "upto": F.sum("size").over(window.orderBy("bucket")),
                "total": F.sum("size").over(window),
            }
        )
        .filter("total BETWEEN 2 * (upto - size) AND 2 * upto")
        .groupBy("search")
        .agg(F.count("*"), F.sum("size"), F.least(*bounds), F.greatest(*bounds))
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    groups, values = [], []
    for batch in filter(len, batches):
        groups.append(
            batch["group"].to_numpy()
            if "group" in batch.column_names
            else np.zeros(len(batch), np.int32)
        )
        values.append(
            batch["values"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        if sum(chunk.size for chunk in values) >= _BLOCK_VALUES:
            yield np.concatenate(groups), np.concatenate(values)
            groups, values = [], []
    if groups:
        yield np.concatenate(groups), np.concatenate(values)


def _partition_histograms(
    searches: Sequence[_MedianSearch],
    sorted_values: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for groups, values in _iter_blocks(batches):
        order = groups.argsort(kind="stable")
        unique_groups, starts = np.unique(groups[order], return_index=True)
        indices_by_group = dict(
            zip(unique_groups.tolist(), np.split(order, starts[1:]))
        )
        histograms = []
        for search_id, search in enumerate(searches):
            cell_values = values[
                indices_by_group.get(search.group, []), search.position
            ]
            # Adding 0.0 normalizes -0.0 to 0.0, since their bit patterns differ.
            ordered_values = np.sort(cell_values[~np.isnan(cell_values)]) + 0.0
            if ordered_values.size:
                buckets = _assign_buckets(ordered_values, search, sorted_values)
                edges = np.concatenate(
                    [
                        [0],
                        np.flatnonzero(buckets[1:] != buckets[:-1]) + 1,
                        [len(buckets)],
                    ]
                )
                first, last = edges[:-1], edges[1:] - 1
                bucket_stats = (
                    buckets[first],
                    np.diff(edges),
                    ordered_values[first],
                    ordered_values[last],
                )
                histograms.append((np.full(len(first), search_id), *bucket_stats))
        if histograms:
            yield pa.record_batch(
                dict(zip(_BUCKET_COLUMN_TYPES, map(np.concatenate, zip(*histograms))))
            )


def _assign_buckets(
    values: np.ndarray, search: _MedianSearch, sorted_values: int
) -> np.ndarray:
    """Return order-preserving bucket IDs, with underflow and overflow buckets for values outside the search range."""
    low, high = _to_sortable_bits(np.array([search.low, search.high])).tolist()
    shift = (
        max(0, (high - low).bit_length() - _PASS_BITS)
        if search.candidates > sorted_values
        else 0
    )
    out_of_range = [values < search.low, values > search.high]
    return np.select(
        out_of_range,
        [(low >> shift) - 1, (high >> shift) + 1],
        _to_sortable_bits(values) >> shift,
    )


def _to_sortable_bits(values: np.ndarray) -> np.ndarray:
    bits = values.view(np.int64)
    return bits ^ ((bits >> 63) & np.iinfo(np.int64).max)
