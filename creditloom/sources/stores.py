"""Parquet tables that jobs read and write in full or by partition."""

import logging
from collections.abc import Callable, Collection, Iterable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, StructType

from creditloom.errors import CreditloomError, MissingTableError
from creditloom.months import ALL_MONTHS, MonthRange
from creditloom.operators.reports import create_empty_df
from creditloom.session import run_concurrently
from creditloom.sources.files import Location

log = logging.getLogger(__name__)

PartitionValue = int | date | None

# Spark's names for the null partition and for a streaming file sink's metadata log.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STREAM_METADATA_DIR = "_spark_metadata"

# Marker on the last line of a rewrite's state file while the partitions listed above it are being committed.
_STAGING_DIR = "staged"


class _Store:
    """Base class for tables stored at a path.

    With a ``schema``, a table that hasn't been written yet reads as empty. Without one, reading it
    raises an error naming ``made_by``, the stage that produces the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        made_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self._made_by = made_by

    @cached_property
    def location(self) -> Location:
        return Location(self.spark, self.path)

    def exists(self) -> bool:
        return self.location.exists()

    def require(self) -> None:
        """Raise ``MissingTableError`` if the table does not exist."""
        if not self.exists():
            raise self._missing("no table")

    def _unwritten(self) -> DataFrame:
        if self.schema is None:
            raise self._missing("no table")
        return create_empty_df(self.spark, self.schema)

    def _missing(self, reason: str) -> MissingTableError:
        hint = f"; run the {self._made_by} stage first" if self._made_by else ""
        return MissingTableError(f"{reason} at {self.path}{hint}")


class Table(_Store):
    """A Parquet table that is overwritten in full."""

    def read(self) -> DataFrame:
        if not self.exists():
            return self._unwritten()
        return (
            self.spark.read.schema(self.schema) if self.schema else self.spark.read
        ).parquet(self.path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame that reads the written files."""
        df.write.parquet(self.path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path)


class PartitionedTable(_Store):
    """A Parquet table partitioned by one column and written with dynamic partition overwrite.

    Without a ``schema``, the partitions' schemas are merged by column name.
    """

    folder_type: DataType = IntegerType()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_column: str,
        schema: StructType | None = None,
        made_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, made_by)
        self.folder_column = partition_column

    def folder_values(self) -> set[PartitionValue]:
        """Return the existing partition values, using only the directory names."""
        return set(self._folders())

    def read(self, values: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read all partitions, or only those with the given values, pruning the rest."""
        partitions = {
            value: name
            for value, name in self._folders().items()
            if values is None or value in values
        }
        if not partitions:
            return self._unwritten()
        reader = (
            self.spark.read.schema(self.schema)
            if self.schema
            else self.spark.read.option("mergeSchema", True)
        )
        partition_col = F.col(self.folder_column).cast(self.folder_type)
        if self._is_fed_by_stream():
            # Spark only uses the sink's metadata log, which excludes files from failed tasks, when reading the root.
            df = reader.parquet(self.path).filter(
                F.coalesce(
                    partition_col.isin(*partitions),
                    partition_col.isNull() & (None in partitions),
                )
            )
        else:
            df = reader.option("basePath", self.path).parquet(
                *(f"{self.path}/{name}" for name in partitions.values())
            )
        return (
            df.select(*self.schema.names)
            if self.schema
            else df.withColumn(self.folder_column, partition_col)
        )

    def replace(self, df: DataFrame, covering: Iterable[PartitionValue] = ()) -> None:
        """Overwrite the partitions present in ``df``.

        ``covering`` lists the partition values the write is responsible for. Those without rows are written
        as empty partitions, so reruns leave no stale data and the directories record what has been built.
        """
        if self._is_fed_by_stream():
            raise CreditloomError(
                f"a stream appends to {self.path}; a batch job may not replace its folders"
            )
        self.finish_rewrite()
        self._replace(df, covering)

    def _replace(self, df: DataFrame, covering: Iterable[PartitionValue]) -> None:
        covering, existing_partitions = list(covering), self._folders()
        old_files = {
            value: (self.location / existing_partitions[value]).any_entry()
            for value in covering
            if value in existing_partitions
        }
        self._write_folders(df)

        # File names are unique per write, so a partition that still has an old file received no new rows.
        stale_partitions = [
            value
            for value, old_file in old_files.items()
            if old_file and old_file.exists()
        ]
        empty_partitions = {*stale_partitions, *(set(covering) - self.folder_values())}
        if empty_partitions:
            empty_df = create_empty_df(self.spark, df.schema)
            run_concurrently(
                self.spark,
                (
                    partial(self.replace_folder, value, empty_df)
                    for value in empty_partitions
                ),
            )

    def folder(self, value: PartitionValue) -> Location:
        return self.location / self._folder_name(value)

    def replace_folder(
        self, value: PartitionValue, df: DataFrame, subfolders: str | None = None
    ) -> None:
        """Overwrite one partition with ``df``, optionally subpartitioned by the column named in ``subfolders``."""
        df = (df.hint("rebalance", subfolders) if subfolders else df).drop(
            self.folder_column
        )
        df.write.parquet(
            f"{self.path}/{self._folder_name(value)}",
            mode="overwrite",
            partitionBy=subfolders,
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files."""
        self.finish_rewrite()
        self._write_folders(df, "append")

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """:meth:`rewrite` the partitions affected by ``changes_df`` as ``merge_fn(existing_df, changes_df)``.

        If none of those partitions exists yet, the changes are written as is. A merge is safe to
        retry as long as ``merge_fn`` is idempotent.
        """
        self.finish_rewrite()
        existing_partitions = self.folder_values()
        if existing_partitions:
            changes_df = Table(self.spark, f"{self.path}/_merge/incoming").replace(
                changes_df
            )
            existing_partitions &= {
                value
                for (value,) in changes_df.select(self.folder_column)
                .distinct()
                .collect()
            }
        if existing_partitions:
            self.rewrite(
                existing_partitions,
                lambda existing_df: merge_fn(existing_df, changes_df),
            )
        else:
            self.replace(changes_df)

    def rewrite(
        self,
        values: Collection[PartitionValue],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the given partitions with the result of applying ``transform`` to their rows.

        The result is first written in full to a staging directory. If the job is interrupted while
        committing it, the next write completes the commit before proceeding.
        """
        self.finish_rewrite()
        self._staged.replace(transform(self.read(values)))
        (self.location / "_merge/state").write_text(
            "\n".join([*map(self._folder_name, values), _STAGING_DIR])
        )
        self.finish_rewrite()

    def _write_folders(self, df: DataFrame, mode: str = "overwrite") -> None:
        writer = self._dealt_for_writing(df).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode=mode, partitionBy=self.folder_column)

    def _dealt_for_writing(self, df: DataFrame) -> DataFrame:
        # Rebalance to get evenly sized files in each partition and to split skewed partitions across tasks.
        return df.hint("rebalance", self.folder_column)

    @property
    def _staged(self) -> Table:
        return Table(self.spark, f"{self.path}/_merge/staged")

    def finish_rewrite(self) -> None:
        """Commit any pending staged rewrite. Jobs that write data read from this table must call this first."""
        state_file = self.location / "_merge/state"
        if (
            state_file.exists()
            and (lines := state_file.read_text().split("\n"))[-1] == _STAGING_DIR
        ):
            self._replace(self._staged.read(), self._by_value(lines))
            state_file.write_text("done")

    def _folder_name(self, value: PartitionValue) -> str:
        return f"{self.folder_column}={_NULL_PARTITION if value is None else value}"

    def _is_fed_by_stream(self) -> bool:
        return (self.location / _STREAM_METADATA_DIR).exists()

    def _folders(self) -> dict[PartitionValue, str]:
        return self._by_value(self.location.names())

    def _by_value(self, names: Iterable[str]) -> dict[PartitionValue, str]:
        """Map partition values to directory names, skipping names that aren't valid partitions."""
        partitions = {}
        for name in names:
            column, _, text = name.partition("=")
            if column == self.folder_column:
                try:
                    partitions[
                        None if text == _NULL_PARTITION else self._folder_value(text)
                    ] = name
                except ValueError:
                    continue
        return partitions

    @staticmethod
    def _folder_value(text: str) -> PartitionValue:
        return int(text)


class MonthlyTable(PartitionedTable):
    """A table partitioned by month start date."""

    folder_type = DateType()

    def months(self, month_range: MonthRange = ALL_MONTHS) -> list[date]:
        """Return the stored months within ``month_range`` in ascending order."""
        return sorted(
            month for month in self.folder_values() - {None} if month in month_range
        )

    def latest_month(self, month_range: MonthRange = ALL_MONTHS) -> date:
        months = self.months(month_range)
        if not months:
            raise self._missing("no snapshot")
        return months[-1]

    def read_month(self, month: date) -> DataFrame:
        if month not in self.months():
            raise self._missing(f"no snapshot {month}")
        return self.read([month])

    def log_sizes(self, months: Collection[date]) -> None:
        """Log the row count for each month. Counts are only computed when INFO logging is enabled."""
        if log.isEnabledFor(logging.INFO):
            row_counts = dict(
                self.read(months).groupBy(self.folder_column).count().collect()
            )
            log.info(
                "%s holds %s",
                self.path,
                ", ".join(
                    f"{month:%Y-%m}: {row_counts.get(month, 0)}" for month in months
                ),
            )

    def read_up_to(self, end_month: date) -> DataFrame:
        """Read all months up to and including ``end_month``."""
        months = [month for month in self.months() if month <= end_month]
        return (
            self.read(months)
            if months
            else create_empty_df(self.spark, self.read().schema)
        )

    @staticmethod
    def _folder_value(text: str) -> date:
        parsed_date = date.fromisoformat(text)
        if parsed_date.isoformat() != text:
            raise ValueError(f"{text!r} is not spelled YYYY-MM-DD")
        return parsed_date


class WideMonthlyTable(MonthlyTable):
    """A monthly table written without rebalancing, because its wide rows take more bytes to shuffle than to store.

    Each task writes one file per month it contains, so the input should already be evenly distributed.
    """

    def _dealt_for_writing(self, df: DataFrame) -> DataFrame:
        return df
