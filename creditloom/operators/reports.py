"""Helpers for small result tables whose size depends on job parameters rather than data volume."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return (
        spark.createDataFrame(pa.table(columns), schema)
        if rows
        else create_empty_df(spark, schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .filter(F.lit(False))
        .select("row.*")
    )


def densify_report(
    df: DataFrame, dimensions: Mapping[str, Iterable], zero: Sequence[str] = ()
) -> DataFrame:
    """Expand a report to one row for every combination of the given dimension values.

    ``df`` must have at most one row per combination, so the broadcast is bounded by the report size.
    In the added rows, the ``zero`` columns are 0 and the other metrics are null.
    """
    grid_df = df.sparkSession.range(1, numPartitions=1)
    for name, values in dimensions.items():
        values_array = F.lit(list(values)).cast(ArrayType(df.schema[name].dataType))
        grid_df = grid_df.withColumn(name, F.explode(values_array))
    report_df = grid_df.drop("id").join(F.broadcast(df), list(dimensions), "left")
    return report_df.fillna(0, subset=list(zero)) if zero else report_df
