"""A wrapper for a stream and its output table, plus helpers for exactly-once writes."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from creditloom.schemas import BATCH_ID
from creditloom.sources.keyed import KeyedTable
from creditloom.sources.stores import PartitionedTable

# Number of hash partitions for a table without a time column. Each is compacted independently.
DEFAULT_BUCKETS = 8

# State without a watermark outgrows the heap, so use RocksDB, with changelog checkpointing to upload only changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_conf_lock = threading.Lock()


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options while a starting query copies the session config."""
    with _conf_lock:
        unset_keys = [
            name for name in _STATE_STORE_CONF if spark.conf.get(name, None) is None
        ]
        for name in unset_keys:
            spark.conf.set(name, _STATE_STORE_CONF[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job. It checkpoints under ``path``, so it resumes where it stopped."""

    spark: SparkSession
    writer: DataStreamWriter
    path: str
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background with the given trigger, e.g. ``processingTime="10 minutes"``."""
        with _use_state_store_conf(self.spark):
            return (
                self.writer.option("checkpointLocation", f"{self.path}/_progress")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def create_upsert_job(
    stream_df: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamJob:
    """Create a job that idempotently upserts each batch of new or updated rows into ``table``."""
    writer = stream_df.writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: table.upsert(transform(batch_df), batch_id)
    )
    return StreamJob(
        table.spark, writer, table.path, lambda: table.read().drop("bucket")
    )


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Return the hash partition for a table without a time column. A table's ``num_buckets`` must never change."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int").alias("bucket")


def create_batch_log_table(template_df: DataFrame, path: str) -> PartitionedTable:
    """Create a table with ``template_df``'s schema, partitioned by batch ID so a replay overwrites its own output."""
    schema = StructType([*template_df.schema, StructField(BATCH_ID, IntegerType())])
    return PartitionedTable(template_df.sparkSession, path, "batch_id", schema)
