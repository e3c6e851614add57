"""Data skew utilities: size-checked broadcasts and salted joins."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.lineage import checkpoint

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 200_000

# Maximum number of rows per key assigned to a single task.
SKEW_THRESHOLD_ROWS = 250_000

# Maximum number of keys inlined as literals in a query plan.
_MAX_LISTED_KEYS = 100


def spread(scan: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the scan has too few partitions to keep the cores busy.

    Useful before expensive per-row work. Larger tables are returned unchanged.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if 2 * scan.rdd.getNumPartitions() < parallelism
        else scan
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint a join side and add a broadcast hint if its row count is small enough."""
    checkpointed_df = checkpoint(rows)
    return hint_join_by_row_count(checkpointed_df, checkpointed_df.count())


def hint_join_by_row_count(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row ``count`` is at most ``BROADCAST_ROWS``."""
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge hint to a join side that grows with the data, so neither side is broadcast.

    Spark estimates size from compressed bytes. Millions of IDs and flags can fall under the broadcast
    threshold and then take gigabytes as a hash table on each executor.
    """
    return rows.hint("merge")


def find_skewed_keys(
    rows: DataFrame, key: str, key_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame | None:
    """Return the keys with more than ``key_rows`` rows (broadcast if small), or ``None`` if there are none.

    ``parts`` is the number of salt buckets of that size each key needs.
    """
    counts_df = (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.ceil(F.count("*") / key_rows).alias("parts"))
    )
    skewed_keys = checkpoint(counts_df.filter(F.col("parts") > 1))
    count = skewed_keys.count()
    return hint_join_by_row_count(skewed_keys, count) if count else None


def split_skewed_rows(
    rows: DataFrame, key: str, key_rows: int = SKEW_THRESHOLD_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-skewed and skewed rows (``None`` if none), per :func:`find_skewed_keys`. Keys must be non-null."""
    skewed_keys = find_skewed_keys(rows, key, key_rows)
    if skewed_keys is None:
        return rows, None
    key_values = [row[key] for row in skewed_keys.take(_MAX_LISTED_KEYS + 1)]
    if len(key_values) > _MAX_LISTED_KEYS:
        return rows.join(skewed_keys, key, "left_anti"), rows.join(
            skewed_keys, key, "left_semi"
        )
    # Unlike a join, a filter is pushed down to the scan, so each branch only processes its own rows.
    is_skewed = F.col(key).isin(key_values)
    return rows.filter(~is_skewed), rows.filter(is_skewed)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, broadcasting it if small and salting skewed keys otherwise."""
    lookup_df = checkpoint(lookup_df)
    on = [on] if isinstance(on, str) else list(on)
    if lookup_df.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), on, "left")
    return salted_lookup_join(
        rows, [lookup_df], on, find_skewed_keys(rows, on[0]), spread_by
    )


def salted_lookup_join(
    rows: DataFrame,
    lookups: Iterable[DataFrame],
    on: Sequence[str],
    skewed_keys: DataFrame | None,
    spread_by: str,
) -> DataFrame:
    """Left-join ``rows`` to lookup tables with one row per join key, salting skewed keys.

    ``skewed_keys`` is the result of :func:`find_skewed_keys` for the first join column. Rows with those keys
    are salted by a hash of ``spread_by``, and only their lookup rows are replicated, once per salt. Null keys
    never match, so they can take any salt. ``rows`` is shuffled once for all the joins.
    """
    key, salt_hash = on[0], F.xxhash64(spread_by)
    salt = F.when(F.col(key).isNull(), salt_hash).otherwise(F.pmod(salt_hash, "_parts"))
    joined_df = (
        _with_salt_count(rows, key, skewed_keys)
        .withColumn("_salt", salt)
        .drop("_parts")
    )
    for lookup_df in lookups:
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
        replicated_df = (
            _with_salt_count(lookup_df, key, skewed_keys)
            .withColumn("_salt", all_salts)
            .drop("_parts")
        )
        # Force a sort-merge join: size estimates ignore exploded rows, so the planner might pick a broadcast.
        joined_df = joined_df.join(replicated_df.hint("merge"), [*on, "_salt"], "left")
    return joined_df.drop("_salt")


def _with_salt_count(
    rows: DataFrame, key: str, skewed_keys: DataFrame | None
) -> DataFrame:
    default_count = F.lit(1).cast("long")
    if skewed_keys is None:
        return rows.withColumn("_parts", default_count)
    joined_df = rows.join(skewed_keys.withColumnRenamed("parts", "_parts"), key, "left")
    return joined_df.withColumn("_parts", F.coalesce("_parts", default_count))
