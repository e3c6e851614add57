"""Validation of file drops: missing source files, invalid headers and malformed records."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.customers import KEY_COLUMNS
from creditloom.drops.parsing import (
    FILE_NAMES,
    drop_path,
    file_name,
    split_lines,
    records,
    select_source_files,
    source_name,
)
from creditloom.labels.rules import LABEL_INPUTS
from creditloom.operators.lineage import checkpoint

log = logging.getLogger(__name__)

# Columns that downstream stages require from each source.
REQUIRED_COLUMNS = {
    "lms": LABEL_INPUTS,
    "financials": KEY_COLUMNS,
    "clickstream": KEY_COLUMNS,
}


def resolve_sources(files: DataFrame) -> DataFrame:
    """Return the input file and its record count per drop and source, preferring the canonical file name.

    ``status`` is ``found``, ``alternate`` or ``missing``. Logs a warning for each source missing from any drop.
    """
    canonical_names = [names[0] for names in FILE_NAMES.values()]
    record_count = F.greatest(
        F.array_size(F.array_remove(split_lines(), "")) - 1, F.lit(0)
    ).cast("long")
    candidate = F.struct(
        file_name().isin(canonical_names).alias("is_usual"),
        "file_path",
        record_count.alias("records"),
    )
    candidates = files.select(
        drop_path().alias("drop_path"),
        source_name().alias("source"),
        candidate.alias("file"),
    )
    preferred_files = (
        F.struct(
            F.lit(source).alias("source"),
            F.max(F.when(F.col("source") == source, F.col("file"))).alias("file"),
        )
        for source in FILE_NAMES
    )
    status = (
        F.when(F.col("file").isNull(), "missing")
        .when(F.col("file.is_usual"), "found")
        .otherwise("alternate")
    )
    resolved = checkpoint(
        candidates.groupBy("drop_path")
        .agg(F.array(*preferred_files).alias("choices"))
        .select("drop_path", F.inline("choices"))
        .select(
            "drop_path",
            "source",
            status.alias("status"),
            "file.file_path",
            "file.records",
        )
        .withColumnRenamed("records", "record_count")
    )
    missing_sources = (
        resolved.filter(F.col("status") == "missing")
        .groupBy("source")
        .agg(F.count("*"), F.min("drop_path"))
    )
    for source, drop_count, example_path in sorted(missing_sources.collect()):
        log.warning(
            "source %s is missing from %d drop(s), such as %r",
            source,
            drop_count,
            example_path,
        )
    return resolved


def validate_headers(files: DataFrame) -> DataFrame:
    """Check each source file's normalised header for missing required columns and duplicate names."""
    required = F.coalesce(
        *(
            F.when(F.col("source") == source, F.lit(sorted(columns)))
            for source, columns in REQUIRED_COLUMNS.items()
        ),
        F.array(),
    )
    duplicate_names = F.filter(
        "header", lambda name, index: name == F.get("header", index - 1)
    )
    headers = select_source_files(files).withColumn("header", F.sort_array("header"))
    report = headers.select(
        "file_path",
        "source",
        F.size("header").alias("column_count"),
        F.array_except(required, "header").alias("missing_columns"),
        F.array_distinct(duplicate_names).alias("repeated_columns"),
    )
    error_count = F.size("missing_columns") + F.size("repeated_columns")
    return report.withColumn(
        "is_valid", (F.col("column_count") > 0) & (error_count == 0)
    )


def malformed_records(files: DataFrame) -> DataFrame:
    """Return malformed lines with their location and ``reason``, for readable files from :func:`select_source_files`."""
    malformed = records(files).filter(F.col("fault").isNotNull())
    return malformed.select(
        "source", "file_path", "line_no", F.col("fault").alias("reason"), "line_text"
    )
