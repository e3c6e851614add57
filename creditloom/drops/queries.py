"""Queries that validate and parse CSV drops from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.drops import inspection, tables
from creditloom.drops.parsing import select_source_files
from creditloom.months import DEFAULT_MONTHS
from creditloom.sources.catalog import read_table
from creditloom.sources.lake import Lake


def _read_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_drops")


def drop_source_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the input file for each source in every drop, and flag missing sources."""
    return inspection.resolve_sources(_read_drop_files(spark, data_dir))


def drop_header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's missing required columns and duplicate column names."""
    return inspection.validate_headers(_read_drop_files(spark, data_dir))


def drop_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the quarantine table with the malformed records and read it back."""
    quarantine = Lake.scratch(spark).malformed_records
    return quarantine.replace(
        inspection.malformed_records(
            select_source_files(_read_drop_files(spark, data_dir))
        )
    ).drop("source")


def drop_attributes_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all delivered attribute files by column name, excluding PII."""
    return tables.parse_attribute_records(_read_drop_files(spark, data_dir))


def drop_clickstream_up_to(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's signal medians over the clickstream files delivered up to the last month."""
    return tables.compute_signal_medians_as_of(
        _read_drop_files(spark, data_dir), DEFAULT_MONTHS.last
    )


def drop_ledger_date_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered posting's date, falling back to another date column if its file has no ``snapshot_date``."""
    return tables.parse_ledger_postings(_read_drop_files(spark, data_dir))
