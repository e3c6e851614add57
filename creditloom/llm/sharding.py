"""Hilbert curve sharding over multiple metadata columns, enabling file skipping for filters on any of them."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.names import column
from creditloom.llm.groups import deduplicate_by_id, pack_row_struct
from creditloom.operators.lineage import checkpoint
from creditloom.operators.running import running_totals
from creditloom.session import run_concurrently


def build_hilbert_layout(
    metadata: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (consecutive within a shard) to a narrow table keyed by ``doc_id``.

    Each dimension is quantised into ``2 ** bits`` cells by exact rank, nulls first.
    Rows are sorted by Hilbert index, then by id, and split into contiguous shards whose row counts differ
    by at most one. If a ``weight`` column is given (null or negative values count as 0), shards are balanced
    by total weight instead, to within one row's weight; a very large weight may leave a shard empty.

    Rows with identical metadata can be split, so a skewed cell spans multiple shards. Rows with a null id
    are dropped, duplicate ids count once, and existing columns with the three output names are replaced.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) <= 63:
        raise ValueError(
            "there must be a shard, and the curve index must have from 1 to 63 bits"
        )
    metadata = checkpoint(metadata)
    rows = deduplicate_by_id(metadata, "doc_id", dimensions).select(
        "doc_id",
        F.struct("*").alias("row"),
        F.lit(1).alias("rows"),
        (
            F.greatest(column(weight), F.lit(0)).cast("long") if weight else F.lit(1)
        ).alias("weight"),
    )
    cells = run_concurrently(
        rows.sparkSession,
        [
            lambda name=name: _quantise_by_rank(rows, F.col("row")[name], bits)
            for name in dimensions
        ],
    )

    @F.arrow_udf("long")
    def curve_index(*coordinates: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.stack([axis.to_numpy() for axis in coordinates]), bits)
        )

    indexed = checkpoint(rows.withColumn("curve_index", curve_index(*cells)))
    ranked = running_totals(indexed, [], ["curve_index", "doc_id"], ["rows", "weight"])
    shard_id = F.expr(
        f"CAST(weight_before AS DECIMAL(28)) * {num_shards} DIV greatest(weight_total, 1)"
    )
    sharded = checkpoint(
        ranked.withColumn("shard", F.least(shard_id, F.lit(num_shards - 1)).cast("int"))
    )
    shard_offsets = F.broadcast(
        sharded.groupBy("shard").agg(F.min("rows_before").alias("start"))
    )
    layout_cols = {
        "curve_index": F.col("curve_index"),
        "shard": F.col("shard"),
        "slot": F.expr("rows_before - start"),
    }
    passthrough_cols = {
        name: F.col("row")[name]
        for name in metadata.columns
        if name.lower() not in layout_cols
    }
    return sharded.join(shard_offsets, "shard").select(
        *(value.alias(name) for name, value in (passthrough_cols | layout_cols).items())
    )


def write_shards(docs: DataFrame, layout: DataFrame, path: str) -> None:
    """Write the documents as Parquet to a new directory, partitioned by shard and sorted by slot.

    A large shard is written by multiple tasks, with each file covering a contiguous range of the curve.
    """
    docs = deduplicate_by_id(docs.drop("shard", "slot"), "doc_id", ["doc_id"])
    rows = pack_row_struct(docs, "doc_id").join(
        layout.select("doc_id", "shard", "slot"), "doc_id"
    )
    ordered = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.select("row.*", "slot", "shard").write.parquet(path, partitionBy="shard")


def compute_shard_bounds(layout: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute per-shard ``min`` and ``max`` statistics for each dimension, which readers use to prune shards."""
    bounds = (
        F.struct(
            F.min(column(name)).alias("min"), F.max(column(name)).alias("max")
        ).alias(name)
        for name in dimensions
    )
    return layout.groupBy("shard").agg(*bounds)


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index for each column of cell coordinates, following Skilling (2004)."""
    axes = coordinates.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            should_invert = (axis >> level) & 1 == 1
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(should_invert, low_bits_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are the Gray code of the index; decode it with a prefix XOR.
    index = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _quantise_by_rank(df: DataFrame, value: Column, bits: int) -> Column:
    """Map each value to a cell by its midrank. Only each cell's lower bound is collected to the driver."""
    counts = df.groupBy(value.alias("value")).agg(F.count("*").alias("rows"))
    cell = F.expr(f"(2 * rows_before + rows) * {1 << bits} DIV (2 * rows_total)").alias(
        "cell"
    )
    ranked = running_totals(counts, [], ["value"], ["rows"]).filter("value IS NOT NULL")
    lower_bounds = sorted(
        ranked.groupBy(cell).agg(F.min("value").alias("lowest")).collect(),
        key=lambda row: row.cell,
    )
    if not lower_bounds:
        return F.lit(0)
    bound_index = F.size(
        F.filter(
            F.lit([row.lowest for row in lower_bounds]), lambda bound: bound <= value
        )
    )
    return F.lit([0, *(row.cell for row in lower_bounds)])[bound_index]
