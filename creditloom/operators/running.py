"""Distributed running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators.lineage import checkpoint

_SLICE = "_slice"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_before`` (the sum over a group's preceding rows) and ``<weight>_total``.

    ``order_by`` must be unique within each group. A plain window would sort a whole group in one
    task. Instead, rows are range-partitioned and summed within each partition, and groups that
    span multiple partitions are offset by their totals from the preceding partitions.
    """
    # Range boundaries are sampled, so checkpoint to ensure both consumers see the same partitioning.
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    partition_sums = _window_sums(weight_cols, [*keys, _SLICE], order_by)
    if partitioned_df.rdd.getNumPartitions() <= 1:
        # The data fits in one partition. Making that explicit to the planner avoids later shuffles.
        return partitioned_df.coalesce(1).withColumns(partition_sums).drop(_SLICE)

    # At most one group crosses each partition boundary, so the broadcast has at most two rows per partition.
    offsets_df = F.broadcast(
        _cross_partition_offsets(partitioned_df, keys, weight_cols)
    )
    adjusted_sums = {}
    for weight in weight_cols:
        adjusted_sums[f"{weight}_before"] = F.expr(
            f"{weight}_before + coalesce(_across.{weight}_before, 0)"
        )
        adjusted_sums[f"{weight}_total"] = F.expr(
            f"coalesce(_across.{weight}_total, {weight}_total)"
        )
    return (
        partitioned_df.withColumns(partition_sums)
        .join(offsets_df, F.struct(*keys, _SLICE) == F.col("_piece"), "left")
        .withColumns(adjusted_sums)
        .drop(_SLICE, "_piece", "_across")
    )


def _window_sums(
    weight_cols: Sequence[str],
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
) -> dict:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for weight in weight_cols:
        sums[f"{weight}_before"] = F.coalesce(
            F.sum(weight).over(preceding_window), F.lit(0)
        )
        sums[f"{weight}_total"] = F.sum(weight).over(full_window)
    return sums


def _cross_partition_offsets(
    partitioned_df: DataFrame, keys: Sequence[str], weight_cols: Sequence[str]
) -> DataFrame:
    """Return per-partition offsets and group totals for groups that span multiple partitions."""
    subtotals_df = partitioned_df.groupBy(*keys, _SLICE).agg(
        *(F.sum(weight).alias(weight) for weight in weight_cols)
    )
    sums = _window_sums(weight_cols, keys, [_SLICE])
    return (
        subtotals_df.withColumns(
            {**sums, "_pieces": F.count("*").over(Window.partitionBy(*keys))}
        )
        .filter(F.col("_pieces") > 1)
        .select(
            F.struct(*keys, _SLICE).alias("_piece"), F.struct(*sums).alias("_across")
        )
    )
