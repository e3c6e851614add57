"""Tests for cleaning rules on tables with non-standard schemas. All records are synthetic."""

from datetime import date

import pytest

from creditloom.cleaning.customers import (
    clean_attributes,
    clean_clickstream,
    clean_financials,
)
from creditloom.cleaning.ledger import clean_ledger
from creditloom.drops.inspection import resolve_sources
from creditloom.drops.parsing import read_drop_folder, select_source_files
from creditloom.drops.tables import parse_attribute_records, bronze_records
from creditloom.errors import SchemaError
from creditloom.sources.catalog import ATTRIBUTES
from tests.support import create_df, collect_sorted_rows


def test_invalid_ages_are_imputed_with_median_of_all_parseable_ages(spark):
    ages = ["17", "30", "40_", "90", None]
    raw_df = create_df(
        spark,
        "` Customer_ID` string, AGE string, SSN string",
        [(str(i), age, "x") for i, age in enumerate(ages)],
    )
    cleaned_df = clean_attributes(raw_df)
    assert cleaned_df.columns == ["customer_id", "age", "occupation", "snapshot_date"]
    assert [row[1:] for row in collect_sorted_rows(cleaned_df)] == [
        (age, "Unknown", None) for age in (35, 30, 40, 35, 35)
    ]


def test_error_codes_are_replaced_with_median_of_valid_values(spark):
    records = [
        ("x", str(index), accounts, 2.5e7, "1/1/23")
        for index, accounts in enumerate(["-1", "2", "4", None])
    ]
    schema = "branch string, customer_id string, num_bank_accounts string, annual_income double, snapshot_date string"
    cleaned_df = clean_financials(create_df(spark, schema, records))
    assert cleaned_df.columns == [
        "customer_id",
        "annual_income",
        "num_bank_accounts",
        "branch",
        "snapshot_date",
    ]
    assert [row[1:3] for row in collect_sorted_rows(cleaned_df)] == [
        (2.5e7, accounts) for accounts in (3, 2, 4, 3)
    ]


def test_all_fe_prefixed_columns_are_parsed_as_signals(spark):
    schema = "customer_id string, `FE_new.one` string, fee string, snapshot_date date"
    cleaned_df = clean_clickstream(
        create_df(spark, schema, [(" c ", "1e2", "7", date(2023, 1, 5))])
    )
    assert cleaned_df.columns == ["customer_id", "fe_new.one", "fee", "snapshot_date"]
    assert tuple(cleaned_df.first()) == ("c", 100, "7", date(2023, 1, 5))


@pytest.mark.parametrize("clean", [clean_financials, clean_clickstream])
@pytest.mark.parametrize(
    "present, absent",
    [("customer_id", "snapshot_date"), ("snapshot_date", "customer_id")],
)
def test_schema_error_reports_missing_key_column(spark, clean, present, absent):
    with pytest.raises(SchemaError, match=absent):
        clean(create_df(spark, f"{present} string", []))


def test_ledger_without_snapshot_date_falls_back_to_first_date_column(spark):
    raw_df = create_df(
        spark,
        "loan_id string, value_date string, due_date string",
        [("a", "1/5/23", "2/5/23")] * 2,
    )
    assert collect_sorted_rows(
        clean_ledger(raw_df).select("loan_id", "post_date", "balance")
    ) == [("a", date(2023, 1, 5), None)]
    assert clean_ledger(raw_df.select("loan_id")).first().post_date is None


def test_reads_source_files_from_drop_folder(spark, tmp_path, caplog):
    drop_dir = tmp_path / "branch 1" / "snapshot_date=2024-01-01"
    drop_dir.mkdir(parents=True)
    (drop_dir / "attributes.csv").write_bytes(
        b"Age,Name,customer_id,Region,Note\r\n30,x,c1,north,NA\r\n31\r\n"
    )
    files_df = read_drop_folder(spark, str(tmp_path))
    records_df = parse_attribute_records(files_df).drop("file_path")
    assert collect_sorted_rows(records_df) == [
        (2, "c1", "30", None, None),
        (3, None, "31", None, None),
    ]
    bronze_df = bronze_records(select_source_files(files_df), ATTRIBUTES).select(
        "_origin.line_no", "region", "note"
    )
    assert collect_sorted_rows(bronze_df) == [(2, "north", None), (3, None, None)]
    assert resolve_sources(files_df).filter("status = 'missing'").count() == 3
    assert "source lms is missing from 1 drop(s)" in caplog.text
