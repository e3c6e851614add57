"""Check that every ID join strategy returns the same rows as a plain join."""

import pytest

from creditloom.llm import id_joins
from creditloom.operators import skew
from tests.support import collect_sorted_rows


@pytest.fixture
def docs(spark):
    return spark.range(-500, 2_500).selectExpr(
        "int(nullif(id DIV 2, 3)) AS doc_id", "string(id) AS text"
    )


@pytest.fixture
def decisions(spark):
    return spark.range(-700, 700, 7).selectExpr("id AS doc_id", "id % 3 AS copies")


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"_BLOCKS": 1, "_BLOCK_WORDS": 2},
        {"FILTERED_IDS": 0},
        {"FILTERED_IDS": 0, "_TASK_IDS": 0},
    ],
    ids=["filtered", "crowded filter", "hashed", "sorted"],
)
def test_non_broadcast_strategies_match_plain_join(
    docs, decisions, monkeypatch, limits, how
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    for name, limit in limits.items():
        monkeypatch.setattr(id_joins, name, limit)
    assert collect_sorted_rows(
        id_joins.join_by_id(docs, decisions, "doc_id", how)
    ) == collect_sorted_rows(docs.join(decisions, "doc_id", how))


def test_membership_filter_excludes_most_unmatched_rows_from_shuffle(docs, decisions):
    candidates, _ = id_joins._split_by_membership_filter(docs, decisions, "doc_id")
    assert candidates.join(decisions, "doc_id", "left_anti").count() <= 2
