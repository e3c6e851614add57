"""Skew-tolerant grouping utilities for tables where one key may account for a large fraction of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.id_joins import join_by_id
from creditloom.operators.lineage import checkpoint
from creditloom.operators.skew import broadcast_if_small, lookup_join


def deduplicate_by_id(df: DataFrame, id_col: str, order_by: Sequence[str]) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each id, dropping rows with a null id.

    Only ids are shuffled to detect duplicates. Full rows are then shuffled only for the duplicated ids.
    """
    df = df.filter(F.col(id_col).isNotNull())
    duplicate_ids = (
        df.groupBy(id_col)
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .select(id_col)
    )
    if not duplicate_ids.count():
        return df
    packed = pack_row_struct(df, id_col)
    duplicate_ids = broadcast_if_small(duplicate_ids)
    max_row = F.max_by(
        "row", F.struct(*(F.col("row")[name] for name in order_by))
    ).alias("row")
    deduplicated = (
        packed.join(duplicate_ids, id_col, "left_semi").groupBy(id_col).agg(max_row)
    )
    return (
        packed.join(duplicate_ids, id_col, "left_anti")
        .union(checkpoint(deduplicated))
        .select("row.*")
    )


def pack_row_struct(df: DataFrame, id_col: str) -> DataFrame:
    """Select the id and pack all columns into a ``row`` struct to avoid column name collisions."""
    return df.select(id_col, F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded``."""
    return join_by_id(
        pack_row_struct(docs, "doc_id"),
        excluded.select("doc_id"),
        "doc_id",
        "left_anti",
    ).select("row.*")


def with_group_representatives(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    agg_fn: Callable[[str], Column],
    num_buckets: Column | None = None,
) -> DataFrame:
    """Add ``leader``, the id selected by ``agg_fn`` (min or max) among rows with equal keys, and ``group_size``.

    Each group is salted into ``num_buckets`` buckets, by default one per shuffle partition. Only one row
    per bucket enters the final aggregation, so no single task processes an entire large group.
    """
    if num_buckets is None:
        num_buckets = F.lit(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    bucket = Window.partitionBy(*keys, F.pmod(F.xxhash64(id_col), num_buckets))
    group = Window.partitionBy(*keys)
    salted = df.withColumns(
        {
            "_delegate": agg_fn(id_col).over(bucket),
            "_piece_size": F.count("*").over(bucket),
        }
    )
    groups = salted.filter(F.col(id_col) == F.col("_delegate")).select(
        "_delegate",
        agg_fn(id_col).over(group).alias("leader"),
        F.sum("_piece_size").over(group).alias("group_size"),
    )
    return salted.join(groups.hint("merge"), "_delegate").drop(
        "_delegate", "_piece_size"
    )


def assign_tiles(
    df: DataFrame, key: str, id_col: str, row_cost: Column, target_cost: int
) -> DataFrame:
    """Add a ``tile`` column so that each query-candidate pair with the same key appears in exactly one tile.

    The boolean columns ``asks`` and ``answers`` mark queries and candidates; a row may be both. Each side
    of a skewed key is hashed into buckets with a total ``row_cost`` of about ``target_cost``, and its rows
    are replicated once per bucket of the other side. ``df`` is scanned twice.
    """
    bucket_counts = {
        side: F.ceil(F.sum(F.when(F.col(side), row_cost)) / target_cost)
        .cast("int")
        .alias(f"_{side}_parts")
        for side in ("asks", "answers")
    }
    skewed_keys = (
        df.groupBy(key)
        .agg(*bucket_counts.values())
        .filter("_asks_parts > 1 OR _answers_parts > 1")
    )
    height = F.coalesce("_asks_parts", F.lit(1))
    width = F.coalesce("_answers_parts", F.lit(1))
    query_row, candidate_column = (
        F.pmod(F.hash(key, id_col), size) for size in (height, width)
    )

    def make_cell(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    query_cells = F.transform(
        F.sequence(F.lit(0), width - 1), lambda column: make_cell(query_row, column)
    )
    candidate_cells = F.transform(
        F.sequence(F.lit(0), height - 1), lambda row: make_cell(row, candidate_column)
    )
    cells = (
        F.when(~F.col("answers"), query_cells)
        .when(~F.col("asks"), candidate_cells)
        .otherwise(F.array_union(query_cells, candidate_cells))
    )
    tile_columns = {
        "asks": F.col("asks") & (F.col("_cell.row") == query_row),
        "answers": F.col("answers") & (F.col("_cell.column") == candidate_column),
        "tile": F.struct(key, "_cell"),
    }
    replicated = lookup_join(df, skewed_keys, key, id_col).withColumn(
        "_cell", F.explode(cells)
    )
    return replicated.withColumns(tile_columns).drop(
        "_cell", "_asks_parts", "_answers_parts"
    )
