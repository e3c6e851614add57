"""Test the CLI entry points and the monthly pipeline, from CSV exports to monitoring."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyarrow import csv

from creditloom import cli, query
from creditloom.months import DEFAULT_MONTHS
from tests.support import assert_matches_sql


def test_default_arguments():
    _, stage, settings = cli.parse_arguments([])
    assert (stage, settings.months, settings.mob) == ("all", DEFAULT_MONTHS, 6)


@pytest.mark.parametrize(
    "arguments",
    [
        ["--stage", "platinum"],
        ["--start", "soon"],
        ["--end", "2020-01-01"],
        ["--mob", "0"],
    ],
    ids=" ".join,
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exit_info:
        cli.parse_arguments(arguments)
    assert exit_info.value.code == 2


@pytest.mark.parametrize(
    "stage, needed", [("silver", "bronze"), ("train", "gold"), ("score-all", "train")]
)
def test_reports_missing_upstream_stage(spark, tmp_path, caplog, stage, needed):
    assert cli.main(["--stage", stage, "--lake", str(tmp_path)]) == 1
    assert f"run the {needed} stage first" in caplog.text


def test_queries_can_be_listed_and_run_by_name(spark, odd_dir, tmp_path, capsys):
    assert query.main([]) == 0
    assert "overdue_spells" in capsys.readouterr().out
    assert (
        query.main(
            ["overdue_spells", "--data-dir", odd_dir, "--out", str(tmp_path / "out")]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), "overdue_spells", odd_dir
    )
