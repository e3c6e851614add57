"""The lender's four source systems, and readers for a directory of Parquet input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom import schemas
from creditloom.sources.stores import Table


@dataclass(frozen=True)
class Source:
    """A source system's Bronze name, input table, schema and CSV export filenames."""

    name: str
    table: str
    schema: StructType
    export_names: tuple[str, ...]


# Export filenames are in priority order: the first one that exists is read.
LEDGER = Source("lms", "loan_ledger", schemas.LEDGER, ("lms.csv", "lms_loan_daily.csv"))
ATTRIBUTES = Source(
    "attributes",
    "customer_attributes",
    schemas.ATTRIBUTES,
    ("attributes.csv", "features_attributes.csv"),
)
FINANCIALS = Source(
    "financials",
    "customer_financials",
    schemas.FINANCIALS,
    (
        "financials.csv",
        "features_financials.csv",
        "financial.csv",
        "features_financial.csv",
    ),
)
CLICKSTREAM = Source(
    "clickstream",
    "clickstream",
    schemas.CLICKSTREAM,
    ("clickstream.csv", "feature_clickstream.csv"),
)

CUSTOMER_SOURCES = (ATTRIBUTES, FINANCIALS, CLICKSTREAM)
SOURCES = (LEDGER, *CUSTOMER_SOURCES)


def table_path(data_dir: str, table_name: str) -> str:
    """Return an input table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, raising a descriptive error if it is missing."""
    return Table(spark, table_path(data_dir, table_name)).read()


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: StructType,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Read an input table as a stream, processing existing files first and then new ones as they arrive."""
    # The file source requires a directory or glob; the braces create a glob that also matches a single file.
    path_glob = table_path(data_dir, f"{{{table_name}}}")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path_glob)
    )
