"""Parse delivered CSV files into headers and records.

The input has one row per file, with its ``file_path`` and full ``file_text``. A file's parent directory
identifies its drop. Parsing uses only column expressions, so files are processed in parallel even
when their headers differ, and each header is parsed once per file rather than once per record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.csv_lines import split_fields
from creditloom.functions.text import lowered, nullify_missing_tokens, trimmed
from creditloom.operators.columns import with_columns_no_pushdown
from creditloom.operators.reports import create_report_df
from creditloom.schemas import DELIVERED_FILES

# Accepted file names for each source: the canonical name first, then any alternates.
FILE_NAMES = {
    "lms": ("lms.csv",),
    "attributes": ("attributes.csv",),
    "financials": ("financials.csv", "financial.csv"),
    "clickstream": ("clickstream.csv",),
}

_LINES_PER_CHUNK = 5_000
_CHUNK_PATTERN = rf"(?:[^\n]*+\n){{1,{_LINES_PER_CHUNK}}}+"
_LINE_END = r"\r?\n"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_HEADER_LINE = rf"(?s)\A{_BYTE_ORDER_MARK}?+((?:{_LINE_END})*+)(.*?)(?:{_LINE_END}|\z)"


def read_drop_folder(spark: SparkSession, root_dir: str) -> DataFrame:
    """Read files recursively as ``file_path`` and ``file_text``. Spark skips empty files, so add them from its listing."""
    files = spark.read.text(root_dir, wholetext=True, recursiveFileLookup=True)
    contents = files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("file_text"),
    )
    listing = create_report_df(
        spark, [(path, "") for path in files.inputFiles()], DELIVERED_FILES
    )
    normalized_path = {
        "file_path": F.regexp_replace("file_path", r"\A(\w+):///", "$1:/")
    }
    contents = contents.withColumns(normalized_path)
    listing = listing.withColumns(normalized_path)
    return contents.union(listing.join(contents, "file_path", "left_anti"))


def file_name() -> Column:
    return F.substring_index("file_path", "/", -1)


def drop_path() -> Column:
    """Return a file's parent directory, or an empty string if its path has none."""
    return F.regexp_extract("file_path", r"(?s)\A(.*)/", 1)


def source_name() -> Column:
    """Map a file to its source by exact file name, or to null if the name is not recognised."""
    return F.coalesce(
        *(
            F.when(file_name().isin(*names), source)
            for source, names in FILE_NAMES.items()
        )
    )


def split_lines() -> Column:
    """Split a file into lines, removing line endings and keeping empty lines."""
    return F.split(_normalise_file_text(), "\n")


def _normalise_file_text() -> Column:
    """Strip the byte-order mark from a file's text and convert CRLF line endings to LF."""
    text = F.col("file_text")
    without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.replace(without_bom, F.lit("\r\n"), F.lit("\n"))


def select_source_files(files: DataFrame, source: str | None = None) -> DataFrame:
    """Select the files of one source, or of all sources, and add ``source`` and the normalised ``header``.

    The header is the first non-empty line, at ``header_line_no``. It is empty if that line is missing or
    has invalid quoting. ``is_readable`` is true if the header is non-empty and has no duplicate names.
    """
    files = files.withColumn("source", source_name())
    files = files.filter(
        F.col("source") == source if source else F.col("source").isNotNull()
    )
    header_line = F.col("_header_line")
    header_names = F.transform(
        F.transform(F.when(header_line != "", split_fields(header_line)), trimmed),
        lowered,
    )
    leading_empty_lines = F.regexp_count(
        F.regexp_extract("file_text", _HEADER_LINE, 1), F.lit(r"\n")
    )
    with_headers = with_columns_no_pushdown(
        files.withColumn(
            "_header_line", F.regexp_extract("file_text", _HEADER_LINE, 2)
        ),
        {
            "header": F.coalesce(header_names, F.array()),
            "header_line_no": leading_empty_lines + 1,
        },
    )
    column_count = F.size("header")
    is_readable = (column_count > 0) & (
        F.size(F.array_distinct("header")) == column_count
    )
    return with_headers.drop("_header_line").withColumn("is_readable", is_readable)


def records(files: DataFrame) -> DataFrame:
    """Explode readable files from :func:`select_source_files` into records: ``line_no``, ``line_text`` and ``fields``.

    ``fault`` is ``bad_quotes`` or ``too_many_fields`` for a malformed record, and null otherwise.
    """
    lines = (
        _repartition_line_chunks(
            files.filter("is_readable").withColumn("_width", F.size("header"))
        )
        .select(
            "*", F.posexplode(F.split("_piece", "\n")).alias("line_no", "line_text")
        )
        .withColumn(
            "line_no", F.col("_piece_no") * _LINES_PER_CHUNK + F.col("line_no") + 1
        )
        .filter(
            (F.col("line_no") > F.col("header_line_no")) & (F.col("line_text") != "")
        )
    )
    parsed = with_columns_no_pushdown(
        lines.drop("_piece_no", "_piece"), {"fields": split_fields(F.col("line_text"))}
    )
    parse_error = F.when(F.col("fields").isNull(), "bad_quotes").when(
        F.size("fields") > F.col("_width"), "too_many_fields"
    )
    return parsed.withColumn("fault", parse_error).drop("_width")


def _repartition_line_chunks(files: DataFrame) -> DataFrame:
    """Split files into chunks of lines and repartition them, so a large file isn't parsed by a single task."""
    chunks = F.regexp_extract_all(
        F.concat(_normalise_file_text(), F.lit("\n")), F.lit(_CHUNK_PATTERN), 0
    )
    chunked = files.select("*", F.posexplode(chunks).alias("_piece_no", "_piece"))
    # An explicit partition count stops AQE from coalescing partitions that compress well but are slow to parse.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunked.drop("file_text").repartition(
        num_partitions, "file_path", "_piece_no"
    )


def parse_valid_records(
    files: DataFrame, columns: Sequence[str], **dynamic_columns: str
) -> DataFrame:
    """Return the well-formed :func:`records`, extracting the requested columns by header name.

    ``dynamic_columns`` maps each additional output column to the column of ``files`` that holds its header name.
    A value is null if it is a missing-value token or is absent from the file or record.
    """
    output_columns = [*columns, *dynamic_columns]
    header_names = F.array(*map(F.lit, columns), *dynamic_columns.values())
    positions = F.transform(
        header_names, lambda name: F.array_position("header", name).cast("int") - 1
    )
    valid_records = records(files.withColumn("_positions", positions)).filter(
        F.col("fault").isNull()
    )
    fields = {
        name: F.expr(f"get(fields, _positions[{index}])")
        for index, name in enumerate(output_columns)
    }
    return (
        valid_records.withColumns(fields)
        .withColumns({name: nullify_missing_tokens(name) for name in output_columns})
        .drop("_positions")
    )
