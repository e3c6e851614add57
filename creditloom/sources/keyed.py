"""A merge-on-read table with one current row per key, where upsert cost scales with batch size."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from creditloom.operators.skew import broadcast_if_small
from creditloom.sources.stores import PartitionValue, MonthlyTable, PartitionedTable

BATCH_COLUMN = "_batch"

# Compaction interval in batches. A partition is compacted once it doubles in size or reaches _MOST_WRITES writes.
COMPACT_EVERY = 16
_MOST_WRITES = 256

_WRITE_ID = re.compile(r"part-\d+-([0-9a-f-]{36})")


class KeyedTable:
    """A table with the schema of ``template_df``, partitioned by a date or integer column derived from the key.

    Each batch is appended without modifying existing files. Reads return the row with the highest
    ``order_by`` values per key (by default, the latest batch), so replaying a batch is idempotent.
    Periodic compaction drops superseded rows and keys whose current row matches ``finished``.
    """

    def __init__(
        self,
        template_df: DataFrame,
        path: str,
        partition_column: str,
        key: Sequence[str],
        order_by: Sequence[str] = (BATCH_COLUMN,),
        finished: Column | None = None,
    ) -> None:
        is_monthly = isinstance(template_df.schema[partition_column].dataType, DateType)
        schema = StructType(
            [*template_df.schema, StructField(BATCH_COLUMN, LongType())]
        )
        self._log = (MonthlyTable if is_monthly else PartitionedTable)(
            template_df.sparkSession, path, partition_column, schema
        )
        self._key = list(key)
        self._ranked_by = list(order_by)
        self._finished = F.lit(False) if finished is None else finished
        self.spark = template_df.sparkSession
        self.path = path

    def read(self) -> DataFrame:
        return self._current(self._log.read()).drop(BATCH_COLUMN)

    def read_keys(self, keys_df: DataFrame, before_batch_id: int) -> DataFrame:
        """Return the rows for the given distinct keys as of just before a batch, ignoring prior attempts at it."""
        self._log.finish_rewrite()
        previous_df = self._log.read().filter(F.col(BATCH_COLUMN) < before_batch_id)
        return self._current(
            previous_df.join(broadcast_if_small(keys_df.select(*self._key)), self._key)
        ).drop(BATCH_COLUMN)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's new and updated rows. ``rows`` must not read from this table during the write."""
        if batch_id % COMPACT_EVERY == 0:
            self._compact(batch_id)
        self._log.append(rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")))

    def _compact(self, before_batch_id: int) -> None:
        if partitions_to_compact := [
            value for value in self._log.folder_values() if self._is_overgrown(value)
        ]:
            self._log.rewrite(
                partitions_to_compact,
                lambda rows: self._current(
                    rows.filter(F.col(BATCH_COLUMN) < before_batch_id)
                ),
            )

    def _is_overgrown(self, value: PartitionValue) -> bool:
        write_sizes = Counter()
        for name, size in self._log.folder(value).sizes().items():
            if match := _WRITE_ID.match(name):
                write_sizes[match[1]] += size
        return len(write_sizes) > 1 and (
            write_sizes.total() >= 2 * max(write_sizes.values())
            or len(write_sizes) >= _MOST_WRITES
        )

    def _current(self, rows: DataFrame) -> DataFrame:
        value_columns = [
            name for name in rows.columns if name not in (*self._key, *self._ranked_by)
        ]
        latest_df = rows.groupBy(*self._key).agg(
            F.max(F.struct(*self._ranked_by, *value_columns)).alias("_row")
        )
        return (
            latest_df.select(*self._key, "_row.*")
            .filter(~self._finished)
            .select(*self._log.schema.names)
        )
