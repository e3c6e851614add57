"""Mix sources to target weights by sampling whole documents to fit each source's token budget."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.groups import deduplicate_by_id, pack_row_struct
from creditloom.llm.id_joins import join_by_id
from creditloom.llm.knapsack import select_within_budget
from creditloom.operators.lineage import checkpoint
from creditloom.operators.running import running_totals
from creditloom.operators.skew import lookup_join, spread


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` is either a mapping from source name to weight (0 if absent) or a sequence cycled over the
    sources in code point order, nulls last. The total budget is ``volume`` times the corpus size.
    Each source is capped at ``max_copies`` times its own size; any shortfall is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "a recipe needs weights and a volume of 0 or more, and at least one copy"
            )


def word_count() -> Column:
    """Count the words in the ``text`` column, delimited by ASCII whitespace. Null counts as 0."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def plan_mix(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each document.

    ``size`` is the document's token count and defaults to its word count. Each source is repeated for as many
    full passes as fit in its target. To fill the remaining budget, documents are counted by exact length, a
    knapsack solver (:func:`select_within_budget`) sets a quota per length, and a seeded hash of the id selects
    the documents. Only a source's length histogram has to fit in one task, and reruns are deterministic.

    A null source is treated like any other source. Documents of size 0, including null texts, are included
    only in full passes. Rows with a null id are dropped, and duplicate ids count once.
    """
    return _build_mix_plan(
        deduplicate_by_id(docs, "doc_id", ["text", "source"]), config, size
    )


def mix(docs: DataFrame, config: MixConfig, size: Column | None = None) -> DataFrame:
    """Repeat each row of ``docs`` by its number of copies from :func:`plan_mix`, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", ["text", "source"])
    copy_overrides = (
        _build_mix_plan(docs, config, size)
        .filter("copies != 1")
        .select("doc_id", "copies")
    )
    rows = join_by_id(pack_row_struct(docs, "doc_id"), copy_overrides, "doc_id", "left")
    return rows.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1))))
    ).select("row.*")


def _build_mix_plan(
    docs: DataFrame, config: MixConfig, size: Column | None
) -> DataFrame:
    size = F.greatest(word_count() if size is None else size, F.lit(0)).cast("long")
    # Wrap the join key in a struct so that joins on source are null-safe.
    doc_strata = checkpoint(
        spread(docs).select(
            "doc_id", F.struct("source", size.alias("size")).alias("stratum")
        )
    )
    histogram = checkpoint(
        doc_strata.groupBy("stratum").agg(F.count("*").alias("documents"))
    )
    length_counts = histogram.select(
        F.struct("stratum.source").alias("origin"), "stratum.*", "documents"
    )

    budgets = lookup_join(
        length_counts, _compute_source_targets(length_counts, config), "origin", "size"
    )
    budgets = budgets.withColumn("seed", F.xxhash64("origin", F.lit(config.seed)))
    quota_schema = budgets.selectExpr(
        "source", "size", "source_size", "target", "0L AS passes", "0L AS quota"
    ).schema
    quotas = budgets.groupBy("origin").applyInArrow(
        lambda group: _compute_quotas(config.max_copies, group), quota_schema
    )
    quotas = quotas.withColumn("stratum", F.struct("source", "size")).drop(
        "source", "size"
    )

    hashed = doc_strata.withColumns(
        {"draw": F.xxhash64("doc_id", F.lit(config.seed)), "rows": F.lit(1)}
    )
    ranked = running_totals(hashed, ["stratum"], ["draw", "doc_id"], ["rows"])
    copies = F.expr("CAST(passes + IF(rows_before < quota, 1, 0) AS INT)").alias(
        "copies"
    )
    return lookup_join(ranked, quotas, "stratum", "doc_id").select(
        "doc_id", "stratum.*", "source_size", "target", copies
    )


def _compute_source_targets(length_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size and target, ``min(cap, weight * scale)``, with one scale shared by all sources.

    Sources reach their caps in order of cap-to-weight ratio. Assuming all earlier sources are capped gives
    each source a lower bound on the scale. One of these bounds is exact, so the maximum is used.
    """
    source_sizes = length_counts.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    sources = _with_weights(source_sizes, config.weights).withColumn(
        "room", F.try_divide("source_size", "weight")
    )
    cumulative = running_totals(
        sources, [], [F.asc_nulls_last("room"), "origin"], ["source_size", "weight"]
    )
    remaining_budget = (
        F.col("source_size_total") * config.volume
        - F.col("source_size_before") * config.max_copies
    )
    max_scale = cumulative.filter("weight > 0").select(
        F.max(F.try_divide(remaining_budget, F.expr("weight_total - weight_before")))
    )
    target = F.least(
        F.col("weight") * (max_scale.first()[0] or 0.0),
        F.col("source_size") * float(config.max_copies),
    )
    return cumulative.select("origin", "source_size", target.alias("target"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("origin.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    ranked = running_totals(
        sources.withColumn("rows", F.lit(1)),
        [],
        [F.asc_nulls_last("origin.source")],
        ["rows"],
    )
    weight_index = (F.col("rows_before") % len(weights)).cast("int")
    return ranked.select(
        *sources.columns,
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight")
    )


def _compute_quotas(max_copies: int, length_counts: pa.Table) -> pa.Table:
    """Compute one source's full ``passes`` and the per-length ``quota`` of documents that get an extra copy."""
    length_counts = length_counts.sort_by("size")
    source_size, target, seed = (
        length_counts[name][0].as_py() for name in ("source_size", "target", "seed")
    )
    passes, remaining_budget = divmod(
        min(math.floor(target + 0.5), max_copies * source_size), max(source_size, 1)
    )
    sizes = length_counts["size"].to_numpy()
    doc_counts = length_counts["documents"].to_numpy()
    quota = np.zeros_like(doc_counts)
    non_empty = sizes > 0
    quota[non_empty] = select_within_budget(
        sizes[non_empty],
        doc_counts[non_empty],
        remaining_budget,
        np.random.default_rng(abs(seed)),
    )
    strata = length_counts.select(["source", "size", "source_size", "target"])
    return strata.append_column("passes", [np.full_like(quota, passes)]).append_column(
        "quota", [quota]
    )
