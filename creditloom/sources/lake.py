"""Data lake layout: the location of each table under a single root directory."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from creditloom import schemas
from creditloom.errors import CreditloomError
from creditloom.operators.columns import add_missing_columns
from creditloom.operators.lineage import scratch_path
from creditloom.sources.catalog import LEDGER, Source, table_path
from creditloom.sources.stores import (
    MonthlyTable,
    PartitionedTable,
    Table,
    WideMonthlyTable,
)


class BronzeTable(Table):
    """A source's raw rows, loaded from a full export or appended incrementally from branch files."""

    def __init__(self, spark: SparkSession, path: str, source: Source) -> None:
        super().__init__(spark, path, made_by="bronze")
        self._source = source
        self.batches = PartitionedTable(spark, path, schemas.BATCH_ID)

    def read(self) -> DataFrame:
        """Read the table in full-export format, merging batches by column name and filling missing columns with null.

        A posting's identity doesn't depend on its source file, so ledger rows omit origin and file-specific columns.
        """
        if not self.batches.folder_values():
            return super().read()
        declared_fields = [
            field for field in self._source.schema if field.name not in schemas.SIGNALS
        ]
        df = add_missing_columns(self.batches.read(), StructType(declared_fields))
        if self._source is LEDGER:
            return df.select(*LEDGER.schema.names)
        return df.drop(schemas.ORIGIN, schemas.BATCH_ID)

    def replace(self, df: DataFrame) -> DataFrame:
        if self.batches.folder_values():
            raise CreditloomError(
                f"a stream appends to {self.path}; a batch job may not replace it"
            )
        return super().replace(df)


class Lake:
    """The Bronze, Silver and Gold tables and the model store.

    If the sources have already been landed as Parquet input tables, set ``landed_dir`` to their
    directory to use them as Bronze in place, without a copy.
    """

    def __init__(
        self, spark: SparkSession, root: str, landed_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.landed_dir = landed_dir
        silver = f"{self.root}/silver"
        gold = f"{self.root}/gold"

        self.loan_history = MonthlyTable(
            spark, f"{silver}/loan_daily", "first_snapshot", made_by="silver"
        )
        self.corrected_ledger = MonthlyTable(
            spark, f"{silver}/ledger", "post_month", schemas.CORRECTED_LEDGER
        )
        self.features = WideMonthlyTable(
            spark, f"{gold}/feature_store", "snapshot_date", made_by="gold"
        )
        self.labels = MonthlyTable(
            spark, f"{gold}/label_store", "snapshot_date", schemas.LABELS, "gold"
        )
        self.predictions = MonthlyTable(
            spark,
            f"{gold}/prediction_store",
            "snapshot_date",
            schemas.PREDICTIONS,
            "score",
        )
        self.monitor_store_path = f"{gold}/monitor_store"
        self.monitoring_summary = Table(
            spark, f"{self.monitor_store_path}/summary", made_by="monitor"
        )
        self.monitoring_history = Table(
            spark, f"{self.monitor_store_path}/history", made_by="monitor"
        )
        self.malformed_records = Table(
            spark, f"{self.root}/quarantine/malformed_records"
        )
        self.rejected_changes = MonthlyTable(
            spark, f"{self.root}/quarantine/rejected_changes", "received_month"
        )
        self.model_store_path = f"{self.root}/model_store"

    @classmethod
    def scratch(cls, spark: SparkSession, landed_dir: str | None = None) -> Lake:
        """Create an empty lake in the cluster's shared scratch directory for a one-off run."""
        return cls(spark, scratch_path(spark, "lake"), landed_dir)

    def bronze(self, source: Source) -> Table:
        if self.landed_dir:
            return Table(self.spark, table_path(self.landed_dir, source.table))
        return BronzeTable(self.spark, f"{self.root}/bronze/{source.name}", source)

    def silver(self, source: Source) -> MonthlyTable:
        """Return the cleaned table for a customer source. For the ledger, use ``loan_history``."""
        return MonthlyTable(
            self.spark,
            f"{self.root}/silver/{source.name}",
            "snapshot_month",
            made_by="silver",
        )
