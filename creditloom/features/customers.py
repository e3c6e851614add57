"""Features from the cleaned customer tables.

A record is visible from the start of the month in which it is dated, because Silver is read by
whole months. With ``strict``, it is visible only from the first month start on or after its date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.cleaning.customers import get_signal_columns
from creditloom.functions.names import column
from creditloom.months import MonthRange
from creditloom.operators.running_medians import running_medians
from creditloom.operators.timeline import latest_as_of_month

CLICK_FLAG = "has_clickstream_data"

# Key and partition columns, plus raw columns superseded by a parsed equivalent.
_NON_VALUE_COLUMNS = (
    "customer_id",
    "snapshot_date",
    "snapshot_month",
    "credit_history_age",
)


def get_last_known_records(
    cleaned: DataFrame, months: MonthRange, strict: bool = False
) -> DataFrame:
    """Return each customer's latest visible record as of every month start, with its ``record_date``.

    All values come from a single record. Ties on date are broken by taking the record with the greatest values.
    """
    value_columns = ["record_date", *_get_value_columns(cleaned)]
    records = _filter_visible_records(cleaned, months, strict).withColumnRenamed(
        "snapshot_date", "record_date"
    )
    return _select_monthly_snapshots(
        latest_as_of_month(records, "customer_id", value_columns, months),
        months,
        value_columns,
    )


def build_click_profiles(
    clicks: DataFrame, months: MonthRange, strict: bool = False
) -> DataFrame:
    """Compute each customer's exact median of every signal over all visits visible at each month start.

    ``has_clickstream_data`` is 1, or 0 for all rows if the table has no signal columns.
    """
    signal_columns = get_signal_columns(clicks)
    visits = _filter_visible_records(clicks, months, strict)
    if signal_columns:
        profiles = running_medians(visits, "customer_id", signal_columns, months)
    else:
        profiles = latest_as_of_month(visits, "customer_id", ["snapshot_date"], months)
    return _select_monthly_snapshots(profiles, months, signal_columns).withColumn(
        CLICK_FLAG, F.lit(int(bool(signal_columns)))
    )


def build_validity_intervals(cleaned: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 history: one row per change in values, valid until the next change."""
    values = F.struct(*map(column, _get_value_columns(cleaned)))
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    return (
        cleaned.filter(
            F.col("customer_id").isNotNull() & F.col("snapshot_date").isNotNull()
        )
        .groupBy("customer_id", F.col("snapshot_date").alias("valid_from"))
        .agg(F.max(values).alias("values"))
        .withColumn(
            "unchanged",
            F.col("values").eqNullSafe(F.lag("values").over(customer_window)),
        )
        .filter(~F.col("unchanged"))
        .select(
            "customer_id",
            "valid_from",
            F.lead("valid_from").over(customer_window).alias("valid_to"),
            "values.*",
        )
    )


def _get_value_columns(cleaned: DataFrame) -> list[str]:
    return [name for name in cleaned.columns if name not in _NON_VALUE_COLUMNS]


def _filter_visible_records(
    cleaned: DataFrame, months: MonthRange, strict: bool
) -> DataFrame:
    snapshot_date = F.col("snapshot_date")
    month_no = (
        months.number_on_or_after(snapshot_date)
        if strict
        else months.number_of(snapshot_date)
    )
    visible = cleaned.filter(
        F.col("customer_id").isNotNull() & (month_no < len(months))
    )
    return visible.withColumn("known_from", F.greatest(month_no, F.lit(0)))


def _select_monthly_snapshots(
    df: DataFrame, months: MonthRange, value_columns: Sequence[str]
) -> DataFrame:
    return df.select(
        "customer_id",
        months.start_of(F.col("month_no")).alias("snapshot_date"),
        *map(column, value_columns)
    )
