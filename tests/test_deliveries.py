"""Tests for branch file deliveries, from streaming ingestion through the Silver and Gold layers."""

import csv
import re

import pandas as pd
import pyarrow as pa
import pytest

from creditloom import schemas
from creditloom.drops.inspection import resolve_sources
from creditloom.drops.parsing import FILE_NAMES, read_drop_folder
from creditloom.functions.text import MISSING_TOKENS
from creditloom.plans import queries
from creditloom.sources.catalog import ATTRIBUTES, CLICKSTREAM, LEDGER, Source
from creditloom.streaming.deliveries import ingest_files
from tests.support import collect_sorted_rows

VALID_CSV_LINE_PATTERN = re.compile(
    r"""("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*))*"""
)
NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse_posting(record: dict, header: list[str]) -> dict:
    date_column = next(
        (
            name
            for name in ["snapshot_date", *header]
            if "date" in name and name in header
        ),
        None,
    )
    numeric_values = {}
    for name in (*schemas.LEDGER_COUNTERS, *schemas.LEDGER_AMOUNTS):
        match = NUMBER_PATTERN.fullmatch((record.get(name) or "").strip())
        is_valid = match and (
            name in schemas.LEDGER_AMOUNTS or float(match[0]).is_integer()
        )
        numeric_values[name] = float(match[0]) if is_valid else None
    return record | numeric_values | {"snapshot_date": record.get(date_column)}


def parse_expected_table(files_pdf: pd.DataFrame, source: Source) -> pa.Table:
    column_names = {name for name in source.schema.names if name not in schemas.SIGNALS}
    records = []
    for text in files_pdf.file_text[
        files_pdf.file_path.str.split("/").str[-1].isin(FILE_NAMES[source.name])
    ].dropna():
        lines = [
            line
            for line in re.split(r"\r?\n", text.removeprefix("\N{BYTE ORDER MARK}"))
            if line
        ]
        header, *rows = [
            next(csv.reader([line])) if VALID_CSV_LINE_PATTERN.fullmatch(line) else []
            for line in lines
        ] or [[]]
        header = [name.strip().lower() for name in header]
        if len(set(header)) == len(header):
            column_names |= {
                name
                for name in header
                if source is CLICKSTREAM and name.startswith("fe_")
            }
            for fields in (fields for fields in rows if 0 < len(fields) <= len(header)):
                record = {
                    name: field
                    for name, field in zip(header, fields)
                    if field not in MISSING_TOKENS
                }
                records.append(
                    parse_posting(record, header) if source is LEDGER else record
                )
    numeric_columns = {*schemas.LEDGER_COUNTERS, *schemas.LEDGER_AMOUNTS}
    ordered_columns = (
        sorted(column_names) if source is CLICKSTREAM else source.schema.names
    )
    column_types = {
        name: pa.float64() if name in numeric_columns else pa.string()
        for name in ordered_columns
    }
    return pa.Table.from_pylist(records, pa.schema(column_types))


def test_empty_file_is_reported_as_found_with_zero_records(spark, tmp_path):
    (tmp_path / "a drop").mkdir()
    (tmp_path / "a drop/lms.csv").write_text("")
    (tmp_path / "a drop/attributes.csv").write_text("customer_id\nc\n")
    files_df = read_drop_folder(spark, str(tmp_path))
    found_df = (
        resolve_sources(files_df)
        .where("status = 'found'")
        .select("source", "record_count")
    )
    assert (
        collect_sorted_rows(found_df) == [("attributes", 1), ("lms", 0)]
        and files_df.count() == 2
    )
