"""Exact quantiles for groups too large for a single task.

Spark's ``median`` and ``percentile`` collect all of a group's distinct values in one buffer. This module
pre-aggregates value counts before the shuffle, ranks them with a distributed running total,
and interpolates each quantile from the two rows with the nearest ranks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.names import array_of, column
from creditloom.operators.columns import unpivot_features
from creditloom.operators.reports import densify_report
from creditloom.operators.running import running_totals


def rank_values(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, ranked in ascending order.

    ``weight`` is the value's row count, ``weight_before`` counts the group's rows with a smaller value, and
    ``weight_total`` is the group total. ``extra_aggs`` are additional aggregates computed per value.
    """
    counts = (
        df.filter(F.col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("weight"), *extra_aggs)
    )
    return running_totals(counts, keys, ["value"], ["weight"])


def quantile(numerator: int, denominator: int) -> Column:
    """Aggregate :func:`rank_values` output to the ``numerator / denominator`` quantile by linear interpolation.

    The position is kept as an integer multiple of ``1 / denominator``, so a quantile that falls on a value
    equals that value exactly. This matters when quantiles are used as bin edges.
    """
    position = f"{numerator} * (weight_total - 1)"
    lower = f"max(value) FILTER (WHERE weight_before * {denominator} <= {position})"
    upper = (
        f"max(value) FILTER (WHERE (weight_before - 1) * {denominator} < {position})"
    )
    fraction = f"max({position} % {denominator}) / {denominator}"
    return F.expr(f"{lower} + ({upper} - {lower}) * ({fraction})")


def _aggregate_medians(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    return ranked.groupBy(*keys).agg(
        F.max("weight_total").alias("value_count"), quantile(1, 2).alias("median_value")
    )


def medians(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``value_count`` and ``median_value`` for each group with a non-null ``value``."""
    return _aggregate_medians(rank_values(df, keys), keys)


def column_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the median of each double column in a single pass, or ``None`` if it has no non-null values."""
    if not columns:
        return {}
    values_df = rows.select(F.posexplode(array_of(columns)).alias("position", "value"))
    median_rows = medians(values_df, ["position"]).collect()
    return dict.fromkeys(columns) | {
        columns[row.position]: row.median_value for row in median_rows
    }


def cumulative_medians(
    df: DataFrame, keys: Sequence[str], period_col: str, num_periods: int
) -> DataFrame:
    """Return each group's expanding-window median for periods 0 to ``num_periods - 1``.

    Values are sorted once for all periods by keeping one count per period for each distinct value.
    A group has no rows for periods before its first value.
    """
    names = [f"upto{index}" for index in range(num_periods)]
    counts = (
        df.filter(F.col("value").isNotNull())
        .groupBy(*keys, "value", period_col)
        .count()
        .groupBy(*keys, "value")
        .agg(
            *(
                F.expr(f"sum(if({period_col} <= {index}, count, 0)) AS {name}")
                for index, name in enumerate(names)
            )
        )
    )
    period_structs = [
        F.expr(
            f"struct({index} AS {period_col}, {name} AS weight,"
            f" {name}_before AS weight_before, {name}_total AS weight_total)"
        )
        for index, name in enumerate(names)
    ]
    candidates_df = (
        running_totals(counts, keys, ["value"], names)
        .select(*keys, "value", F.inline(F.array(*period_structs)))
        .filter(
            "weight > 0 AND weight_total BETWEEN 2 * weight_before AND 2 * (weight_before + weight)"
        )
    )
    return _aggregate_medians(candidates_df, [*keys, period_col])


def sketch_accuracy(rank_error: float) -> int:
    """Return the ``percentile_approx`` accuracy needed for ``rank_error``, with a margin for integer ranks."""
    return math.ceil(4 / rank_error)


def estimate_medians(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Return the exact ``value_count`` and an ``approx_median`` per group and column (``feature``).

    The estimate's rank differs from the median rank by at most ``rank_error`` times the count.
    Only quantile sketches are shuffled, and their size barely grows with the number of values.
    """
    estimates = (
        F.struct(F.lit(name).alias("feature"), *_median_estimate(name, rank_error))
        for name in columns
    )
    return (
        rows.groupBy(*keys)
        .agg(F.array(*estimates).alias("_estimates"))
        .select(*keys, F.inline("_estimates"))
    )


def estimate_column_medians(
    rows: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Like :func:`estimate_medians`, over a whole table. Grouping by feature parallelizes the sketch merges."""
    estimates_df = (
        unpivot_features(rows, columns)
        .groupBy("feature")
        .agg(*_median_estimate("value", rank_error))
    )
    return densify_report(estimates_df, {"feature": columns}, zero=["value_count"])


def _median_estimate(col_name: str, rank_error: float) -> tuple[Column, Column]:
    estimate = F.percentile_approx(column(col_name), 0.5, sketch_accuracy(rank_error))
    return F.count(column(col_name)).alias("value_count"), estimate.alias(
        "approx_median"
    )
