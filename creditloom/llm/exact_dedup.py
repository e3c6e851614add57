"""Exact deduplication by most-significant-digit (MSD) radix partitioning, comparing texts rather than hashes."""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.groups import (
    deduplicate_by_id,
    with_group_representatives,
    exclude_documents,
)
from creditloom.llm.id_joins import join_by_id
from creditloom.operators.lineage import checkpoint

# Prefix length for the first pass, enough to distinguish most documents, and its growth factor per pass.
INITIAL_PREFIX_BYTES = 256
_PREFIX_GROWTH_FACTOR = 16


def find_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = False,
    first_digit_bytes: int = INITIAL_PREFIX_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the largest id with the same text), ``group_size`` and ``kept`` per document.

    All documents start in one group, and each pass splits the groups by the next bytes of their texts.
    A group is resolved once it has a single member or its texts are exhausted. Only the remaining suffixes
    of unresolved texts go to the next pass. Each pass reads more bytes, so a 1 MB text takes four passes.

    With ``fold_case``, ASCII letters are compared case-insensitively. Null text is treated as empty, and a
    text never matches a proper prefix of itself. Rows with a null id are dropped; for duplicate ids, the
    text that sorts last is used.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", ["text"])
    return _build_radix_groups(docs, fold_case, first_digit_bytes)


def drop_exact_duplicates(docs: DataFrame, fold_case: bool = False) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_exact_duplicates` marks as kept, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", ["text"])
    return exclude_documents(
        docs,
        _build_radix_groups(docs, fold_case, INITIAL_PREFIX_BYTES).filter("NOT kept"),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _build_radix_groups(
    docs: DataFrame, fold_case: bool, prefix_bytes: int
) -> DataFrame:
    pending = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).cast("binary").alias("rest"),
        F.lit(0).alias("parent"),
        F.lit(max(docs.count(), 1)).alias("parent_size"),
    )
    resolved = []
    while True:
        groups = checkpoint(_split_groups_by_prefix(pending, prefix_bytes, fold_case))
        resolved.append(groups.filter("settled"))
        unresolved = groups.filter("NOT settled").selectExpr(
            "doc_id", "leader AS parent", "group_size AS parent_size"
        )
        if not (num_unresolved := unresolved.count()):
            break
        suffixes = pending.select(
            "doc_id", F.substr("rest", F.lit(prefix_bytes + 1)).alias("rest")
        )
        pending = checkpoint(
            join_by_id(suffixes, unresolved, "doc_id", "inner", num_unresolved)
        )
        prefix_bytes = min(prefix_bytes * _PREFIX_GROWTH_FACTOR, 1 << 30)
    return reduce(DataFrame.union, resolved).selectExpr(
        "doc_id", "leader AS keep_id", "group_size", "doc_id = leader AS kept"
    )


def _split_groups_by_prefix(
    pending: DataFrame, prefix_bytes: int, fold_case: bool
) -> DataFrame:
    """Split each ``parent`` group by the next ``prefix_bytes`` bytes, identifying subgroups by their largest id."""
    # A prefix may end inside a UTF-8 character, so decode as Latin-1, which maps each byte to a distinct character.
    prefix = F.decode(F.substring("rest", 1, prefix_bytes), "ISO-8859-1")
    prefixes = pending.withColumn("digit", prefix).drop("rest")
    if fold_case:
        prefixes = prefixes.withColumn("digit", ascii_lower(F.col("digit")))
    num_buckets = F.floor(F.sqrt("parent_size"))
    groups = with_group_representatives(
        prefixes, ["parent", "digit"], "doc_id", F.max, num_buckets
    )
    is_resolved = (F.col("group_size") == 1) | (F.length("digit") < prefix_bytes)
    return groups.select("doc_id", "leader", "group_size", is_resolved.alias("settled"))
