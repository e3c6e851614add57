"""Pearson correlations for all column pairs, using pairwise-complete observations.

``Correlation.corr`` can't exclude nulls pairwise, and hundreds of ``corr`` aggregates are too many
for code generation. Instead, each task reduces its partition to per-pair moments with a few matrix
products, and Spark merges the moments.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.names import column
from creditloom.operators.reports import create_report_df

_COLUMN_STATS = ("mean", "squares", "least", "greatest")
_MOMENT_SCHEMA = "pair bigint, rows bigint, products double, " + ", ".join(
    f"{stat}_{side} double" for stat in _COLUMN_STATS for side in "ab"
)


class _Moments(NamedTuple):
    """Square matrices whose entry ``[i, j]`` summarizes column ``i`` over rows where ``j`` is also non-null.

    ``squares`` and ``products`` are the mean-centred sums of squares and cross products.
    """

    rows: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    least: np.ndarray
    greatest: np.ndarray


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_count`` and ``correlation`` (null if either column is constant) for each pair of double columns."""
    names = sorted(columns)
    moments = df.select(*map(column, names)).mapInArrow(
        _partition_moments, _MOMENT_SCHEMA
    )
    count = F.col("rows")
    pair_window = Window.partitionBy("pair")
    for side in "ab":
        overall_mean = F.sum(count * F.col(f"mean_{side}")).over(pair_window) / F.sum(
            count
        ).over(pair_window)
        moments = moments.withColumn(
            f"shift_{side}", F.col(f"mean_{side}") - overall_mean
        )

    co_moment = F.expr("sum(products + rows * shift_a * shift_b)")
    norm_a, norm_b = (
        F.expr(f"sqrt(sum(squares_{side} + rows * pow(shift_{side}, 2)))")
        for side in "ab"
    )
    has_variance = F.expr(
        "min(least_a) < max(greatest_a) AND min(least_b) < max(greatest_b)"
    ) & (norm_a * norm_b > 0)
    correlation = F.greatest(
        F.lit(-1.0), F.least(F.lit(1.0), co_moment / (norm_a * norm_b))
    )
    pair_stats = moments.groupBy("pair").agg(
        F.sum(count).alias("pair_count"),
        F.when(has_variance, correlation).alias("correlation"),
    )

    indexed_pairs = [
        (index, *pair) for index, pair in enumerate(combinations(names, 2))
    ]
    pairs = create_report_df(
        df.sparkSession,
        indexed_pairs,
        "pair bigint, feature_a string, feature_b string",
    )
    return (
        pairs.join(pair_stats, "pair", "left")
        .drop("pair")
        .fillna(0, subset=["pair_count"])
    )


def _partition_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_moments = map(_batch_moments, batches)
    first = next(partial_moments, None)
    if first is None:
        return
    merged = reduce(_merge_moments, partial_moments, first)
    a, b = np.triu_indices(len(merged.rows), k=1)
    output = {
        "pair": np.arange(len(a)),
        "rows": merged.rows[a, b].astype(np.int64),
        "products": merged.products[a, b],
    }
    for stat in _COLUMN_STATS:
        matrix = getattr(merged, stat)
        output |= {f"{stat}_a": matrix[a, b], f"{stat}_b": matrix[b, a]}
    yield pa.record_batch(output).filter(output["rows"] > 0)


def _batch_moments(batch: pa.RecordBatch) -> _Moments:
    values = np.stack([array.to_numpy(zero_copy_only=False) for array in batch.columns])
    valid_mask = ~np.isnan(values)
    sort_order = np.argsort(values, axis=1)
    medians = np.zeros((len(values), 1))
    mins, maxs = np.full((2, len(values), len(values)), np.nan)
    for index, valid_count in enumerate(valid_mask.sum(axis=1)):
        if valid_count:
            sorted_indices = sort_order[index, :valid_count]
            sorted_values = values[index, sorted_indices]
            pair_mask = valid_mask[:, sorted_indices]
            medians[index] = sorted_values[valid_count // 2]
            mins[index], maxs[index] = (
                sorted_values[pair_mask.argmax(axis=1)],
                sorted_values[-1 - pair_mask[:, ::-1].argmax(axis=1)],
            )

    # Centre on the median before summing to avoid precision loss from large offsets and outliers.
    deviations = np.where(valid_mask, values - medians, 0.0)
    indicators = valid_mask.astype(float)
    counts = indicators @ indicators.T
    sums = deviations @ indicators.T
    mean_deviation = sums / np.maximum(counts, 1)
    return _Moments(
        counts,
        mean=medians + mean_deviation,
        squares=np.maximum(deviations**2 @ indicators.T - sums * mean_deviation, 0.0),
        products=deviations @ deviations.T - sums * mean_deviation.T,
        least=np.where(counts > 0, mins, np.nan),
        greatest=np.where(counts > 0, maxs, np.nan),
    )


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
    counts = left.rows + right.rows
    delta = right.mean - left.mean
    right_weight = right.rows / np.maximum(counts, 1)
    return _Moments(
        counts,
        mean=np.where(left.rows > 0, left.mean + delta * right_weight, right.mean),
        squares=left.squares + right.squares + delta**2 * left.rows * right_weight,
        products=left.products
        + right.products
        + delta * delta.T * left.rows * right_weight,
        least=np.fmin(left.least, right.least),
        greatest=np.fmax(left.greatest, right.greatest),
    )
