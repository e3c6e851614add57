"""Build tables from delivered files with differing schemas, matching columns by name."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom import schemas
from creditloom.cleaning.customers import KEY_COLUMNS
from creditloom.drops.parsing import (
    drop_path,
    records,
    parse_valid_records,
    select_source_files,
)
from creditloom.functions.dates import ISO_DATE_PATTERN, parse_date
from creditloom.functions.numbers import zero_if_null, strict_number
from creditloom.functions.text import trimmed
from creditloom.operators.columns import with_columns_no_pushdown
from creditloom.operators.quantiles import medians
from creditloom.sources.catalog import LEDGER, Source
from creditloom.sources.raw_csv import typed


def parse_attribute_records(files: DataFrame) -> DataFrame:
    """Parse all attribute files into string columns, excluding PII."""
    columns = [
        name for name in schemas.ATTRIBUTES.names if name not in schemas.PII_COLUMNS
    ]
    return parse_valid_records(
        select_source_files(files, "attributes"), columns
    ).select("file_path", "line_no", *columns)


def parse_ledger_postings(files: DataFrame) -> DataFrame:
    """Parse all ledger files, returning each record's ``post_date`` and the ``date_column`` it came from.

    A file without ``snapshot_date`` falls back to its leftmost column with ``date`` in the name.
    """
    ledger_files = select_source_files(files, "lms").withColumn(
        "date_column", _resolve_date_column()
    )
    postings = parse_valid_records(ledger_files, ["loan_id"], date_text="date_column")
    return postings.select(
        "file_path",
        "line_no",
        "loan_id",
        "date_column",
        parse_date("date_text").alias("post_date"),
    )


def _resolve_date_column() -> Column:
    first_date_column = F.get(F.filter("header", lambda name: name.contains("date")), 0)
    return F.when(
        F.array_contains("header", "snapshot_date"), "snapshot_date"
    ).otherwise(first_date_column)


def bronze_records(files: DataFrame, source: Source) -> DataFrame:
    """Return one source's valid records from :func:`select_source_files`, with all header columns and their provenance.

    For the ledger, numeric columns are cast and ``snapshot_date`` is taken from each file's posting date column.
    Empty or reserved header names are prefixed with ``delivered:``.
    """
    readable_files = files.filter(
        (F.col("source") == source.name) & F.col("is_readable")
    )
    header_names = {
        name
        for (name,) in readable_files.select(F.explode("header")).distinct().collect()
    } | set(KEY_COLUMNS)
    columns = [name for name in source.schema.names if name in header_names] + sorted(
        header_names - set(source.schema.names)
    )
    column_mapping = {name: F.lit(name) for name in columns} | (
        {"snapshot_date": _resolve_date_column()} if source is LEDGER else {}
    )

    positions = (
        F.array_position("header", name).cast("int") - 1
        for name in column_mapping.values()
    )
    valid_records = records(
        readable_files.withColumn("_positions", F.array(*positions))
    ).filter("fault IS NULL")
    output_columns = (
        f"delivered:{name}" if name in (schemas.ORIGIN, schemas.BATCH_ID, "") else name
        for name in columns
    )
    fields = (
        F.expr(f"get(fields, _positions[{index}])").alias(name)
        for index, name in enumerate(output_columns)
    )
    return typed(
        valid_records.select(
            *fields, F.struct("file_path", "line_no").alias(schemas.ORIGIN)
        ),
        source.schema,
    )


def compute_signal_medians_as_of(files: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each customer's median of every signal over clickstream files dated on or before ``as_of_date``.

    Files are dated by their ``snapshot_date=`` partition directory; other directories are ignored. Every
    signal in the selected files gets a row for every customer, even one who has no values for it.
    """
    partition_date = F.regexp_extract(
        drop_path(), rf"(?:\A|/)snapshot_date=({ISO_DATE_PATTERN})\z", 1
    ).try_cast("date")
    click_files = select_source_files(
        files.filter(partition_date <= as_of_date), "clickstream"
    ).filter("is_readable")
    visits = parse_valid_records(click_files, ["customer_id"]).filter(
        F.col("customer_id").isNotNull()
    )
    visits = visits.withColumn("customer_id", trimmed(F.col("customer_id")))
    unpivoted = visits.select(
        "customer_id", "fields", F.posexplode("header").alias("position", "feature")
    )

    # Give the id column a dummy value so that customers with no signal values stay in the result.
    is_id = F.col("feature") == "customer_id"
    is_signal = F.col("feature").startswith(schemas.SIGNAL_PREFIX)
    value = F.when(is_signal, strict_number(F.col("text"))).when(is_id, 0.0)
    parsed = with_columns_no_pushdown(
        unpivoted.withColumn("text", F.get("fields", "position")), {"value": value}
    )
    stats_by_signal = F.map_from_entries(
        F.collect_list(F.struct("feature", F.struct("value_count", "median_value")))
    )
    stats = F.try_element_at("by_signal", F.col("feature"))
    return (
        medians(parsed, ["customer_id", "feature"])
        .groupBy("customer_id")
        .agg(stats_by_signal.alias("by_signal"))
        .withColumn("feature", _collect_signal_names(click_files))
        .withColumn("feature", F.explode("feature"))
        .withColumns(
            {
                "value_count": zero_if_null(stats["value_count"]),
                "median_value": stats["median_value"],
            }
        )
        .drop("by_signal")
    )


def _collect_signal_names(files: DataFrame) -> Column:
    names = files.select(F.explode("header").alias("name")).filter(
        F.col("name").startswith(schemas.SIGNAL_PREFIX)
    )
    return names.agg(F.collect_set("name")).scalar()
