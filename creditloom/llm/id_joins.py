"""Join wide rows, such as documents, to a narrow lookup table while shuffling as few of them as possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators import skew
from creditloom.operators.lineage import checkpoint

# Maximum Bloom filter size: the number of blocks and 64-bit words per block, about 60 MB in total.
_BLOCKS, _BLOCK_WORDS = 1 << 17, 32

# Above this many ids, the filter's false positive rate would exceed 20%.
FILTERED_IDS = _BLOCKS * _BLOCK_WORDS * 64 // 4

# Maximum number of ids in one task's hash table.
_TASK_IDS = 1_000_000


def join_by_id(
    rows: DataFrame, lookup: DataFrame, id_col: str, how: str, count: int | None = None
) -> DataFrame:
    """Perform an ``inner``, ``left`` or ``left_anti`` join to a narrow lookup table with one row per id.

    ``lookup`` is checkpointed and counted unless ``count`` is given, and broadcast if it is small. For a
    larger table, a fixed-size Bloom filter is broadcast instead and the rows it rejects skip the shuffle;
    ``rows`` may then be scanned twice. The remaining rows use a shuffle hash join, which avoids a sort,
    as long as each task's ids fit in memory.
    """
    if count is None:
        lookup = checkpoint(lookup)
        count = lookup.count()
    if count <= skew.BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), id_col, how)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hinted_lookup = lookup.hint(
        "shuffle_hash" if count <= _TASK_IDS * num_partitions else "merge"
    )
    if count > FILTERED_IDS:
        return rows.join(hinted_lookup, id_col, how)
    candidates, unmatched = _split_by_membership_filter(rows, lookup, id_col)
    joined = candidates.join(hinted_lookup, id_col, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _split_by_membership_filter(
    rows: DataFrame, lookup: DataFrame, id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches using a single-hash Bloom filter."""
    id_hash = F.xxhash64(F.col(id_col).cast(lookup.schema[id_col].dataType))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(id_hash, F.lit(64)).cast("int")
    )
    word_index = (F.shiftrightunsigned(id_hash, 8) % _BLOCK_WORDS).cast("int")
    block_index = F.shiftrightunsigned(id_hash, 32) % _BLOCKS

    words = lookup.groupBy(block_index.alias("_block"), word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    blocks = words.groupBy("_block").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("_words")
    )
    with_filter = rows.join(
        F.broadcast(checkpoint(blocks)), block_index == F.col("_block"), "left"
    )
    is_set = F.coalesce(F.col("_words")[word_index], F.lit(0)).bitwiseAND(bit_mask) != 0
    return with_filter.filter(is_set).drop(*blocks.columns), with_filter.filter(
        ~is_set
    ).drop(*blocks.columns)
