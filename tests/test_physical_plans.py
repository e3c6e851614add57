"""Test physical plan properties that matter at scale but have no visible effect on small tables."""

import re
from datetime import date

import pytest
from creditloom.query import all_queries
from creditloom.sources.catalog import ATTRIBUTES


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query_name: str) -> str:
        all_queries()[query_name](spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", ["origination_features"])
def test_point_in_time_joins_are_equi_joins_without_broadcast(plan_of, query):
    assert not re.search(
        "CartesianProduct|Broadcast|BatchEvalPython|SinglePartition", plan_of(query)
    )


def test_top_risk_loans_applies_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 100, Partial", plan_of("top_risk_loans"))
