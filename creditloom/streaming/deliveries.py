"""Streaming ingestion of branch CSV files."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.drops.inspection import malformed_records
from creditloom.drops.parsing import select_source_files
from creditloom.drops.tables import bronze_records
from creditloom.session import run_concurrently
from creditloom.sources.catalog import SOURCES
from creditloom.sources.lake import Lake
from creditloom.sources.stores import PartitionedTable
from creditloom.streaming.jobs import StreamJob, create_batch_log_table

_RECEIVED = "received_files"
_UNREADABLE = "quarantine/unreadable_files"
_MALFORMED = "quarantine/malformed_records"

# Maps each non-Bronze output table to the transform that derives its rows from a batch of source files.
_OUTPUTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    _RECEIVED: lambda files_df: files_df.select("source", "file_path", "is_readable"),
    _UNREADABLE: lambda files_df: files_df.filter(~F.col("is_readable")).select(
        "source", "file_path", "file_text"
    ),
    _MALFORMED: malformed_records,
}


def ingest_files(files_df: DataFrame, path: str) -> StreamJob:
    """Ingest each delivered file exactly once into its source's Bronze table in the lake at ``path``.

    The Silver stage can run on these tables. Unreadable files and malformed records go to quarantine
    tables. The job's result reports received, quarantined and stored counts per source.
    """
    spark = files_df.sparkSession
    source_files_df = select_source_files(files_df)
    tables = {
        name: create_batch_log_table(transform(source_files_df), f"{path}/{name}")
        for name, transform in _OUTPUTS.items()
    }
    tables |= {
        source.name: Lake(spark, path).bronze(source).batches for source in SOURCES
    }
    transforms = _OUTPUTS | {
        source.name: partial(bronze_records, source=source) for source in SOURCES
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_table(name: str) -> None:
            tables[name].replace_folder(batch_id, transforms[name](batch_df))

        batch_df.persist()
        try:
            run_concurrently(spark, [partial(write_table, name) for name in tables])
        finally:
            batch_df.unpersist()

    return StreamJob(
        spark,
        source_files_df.writeStream.foreachBatch(process_batch),
        path,
        partial(_ingest_report, tables),
    )


def _ingest_report(tables: Mapping[str, PartitionedTable]) -> DataFrame:
    flag_dfs = [
        tables[_RECEIVED]
        .read()
        .selectExpr("source", "true AS files", "NOT is_readable AS unreadable_files"),
        tables[_MALFORMED].read().selectExpr("source", "true AS malformed_records"),
    ]
    for name in (
        source.name for source in SOURCES if tables[source.name].folder_values()
    ):
        bronze_df = tables[name].read().withColumn("source", F.lit(name))
        flag_dfs.append(
            bronze_df.selectExpr(
                "source",
                "true AS stored_rows",
                "customer_id IS NULL AS null_customer_rows",
            )
        )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), flag_dfs
    )
    return combined_df.groupBy("source").agg(
        *(F.count_if(name).alias(name) for name in combined_df.columns[1:])
    )
