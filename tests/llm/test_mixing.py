import itertools
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm.knapsack import select_within_budget
from creditloom.llm.mixing import MixConfig, mix, plan_mix
from creditloom.llm.queries import MIX_CONFIG, source_mix
from tests.llm.support import read_sample_table, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_capped_targets(sizes: dict) -> dict:
    """Compute source targets for the production mix, redistributing the excess until none exceeds its cap."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle((3, 1, 2)),
        )
    )
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if scale * weights[source] > 2 * sizes[source]
            }
        ):
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(0, 5), max_size=4),
    st.integers(0, 300),
)
def test_knapsack_selects_total_closest_to_budget(counts_by_length, budget):
    lengths = np.array(list(counts_by_length), np.int64)
    counts = np.array(list(counts_by_length.values()), np.int64)
    selected = select_within_budget(lengths, counts, budget, np.random.default_rng(0))
    subset_sums = {
        int(np.dot(choice, lengths))
        for choice in itertools.product(*(range(count + 1) for count in counts))
    }
    assert (0 <= selected).all() and (selected <= counts).all()
    assert selected @ lengths == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


@pytest.mark.parametrize("share", [0.001, 0.37, 0.999999])
def test_knapsack_fills_large_budget_exactly_and_proportionally(share):
    lengths = np.arange(1, 20_001)
    counts = 10**9 // lengths
    budget = int(share * (lengths @ counts))
    selected = select_within_budget(lengths, counts, budget, np.random.default_rng(0))
    assert (
        selected @ lengths == budget
        and (selected <= counts).all()
        and np.abs(selected / counts - share).max() < 0.01
    )


def test_query_meets_all_source_targets(spark, samples, any_slicing):
    plan = (
        source_mix(spark, samples)
        .toPandas()
        .merge(read_sample_table(samples, "documents"), how="outer")
    )
    assert list(plan["size"]) == [
        len(re.findall(r"[^\x20\x09-\x0D]+", text)) for text in plan.text
    ]
    by_source = plan.groupby("source")
    assert plan.source_size.equals(by_source["size"].transform("sum"))
    assert list(plan.target) == pytest.approx(
        list(plan.source.map(reference_capped_targets(dict(by_source["size"].sum()))))
    )
    assert (
        by_source.taken.sum() - by_source.target.first()
    ).abs().max() <= 0.001 * plan.target.min()
    assert (
        plan.copies.between(0, 2).all()
        and (by_source.copies.max() - by_source.copies.min()).max() == 1
    )


def test_plan_handles_edge_case_rows_and_is_independent_of_partitioning(spark):
    rows = [(i, "a b c", "crowd") for i in range(300)] + [
        (i, "w " * (i - 290), None) for i in range(300, 330)
    ]
    rows += [
        (330, None, "Z"),
        (331, "", "Z"),
        (332, "no break\x0bhere", "é"),
        (None, "lost", "é"),
        rows[0],
    ]
    docs = create_df(spark, SOURCE_DOCUMENT_SCHEMA, rows)
    plan = plan_mix(docs, MIX_CONFIG).collect()
    assert sorted(row.doc_id for row in plan) == list(range(333))
    sizes = {"crowd": 900, None: 735, "Z": 0, "é": 2}
    assert {row.source: row.target for row in plan} == pytest.approx(
        reference_capped_targets(sizes)
    )

    mixed = mix(with_conflicting_columns(docs.repartition(5)), MIX_CONFIG)
    assert mixed.dtypes == with_conflicting_columns(docs).dtypes
    assert Counter(row.doc_id for row in mixed.collect()) == {
        row.doc_id: row.copies for row in plan if row.copies
    }


def test_explicit_weights_exclude_unlisted_sources(spark):
    rows = [(i, "a b", "web") for i in range(50)] + [
        (50, "w " * 1_000_000, "spam"),
        (51, "x y", None),
    ]
    plan = plan_mix(
        create_df(spark, SOURCE_DOCUMENT_SCHEMA, rows),
        MixConfig({"web": 1, None: 1}, volume=42 / 1_000_102),
    )
    assert collect_sorted_rows(plan.groupBy("source").sum("copies")) == [
        (None, 1),
        ("spam", 0),
        ("web", 20),
    ]


def test_empty_input_returns_empty_mix(spark):
    assert (
        collect_sorted_rows(
            mix(create_df(spark, SOURCE_DOCUMENT_SCHEMA, []), MIX_CONFIG)
        )
        == []
    )
