"""Tables updated incrementally from streams of raw customer records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.customers import (
    clean_clickstream,
    identify,
    get_signal_columns,
    filter_to_months,
)
from creditloom.features.store import RATIOS, with_ratios
from creditloom.functions.names import quoted
from creditloom.functions.numbers import loose_number
from creditloom.months import MonthRange
from creditloom.operators.columns import cast_to_double
from creditloom.sources.keyed import KeyedTable
from creditloom.streaming.jobs import (
    DEFAULT_BUCKETS,
    StreamJob,
    hash_bucket,
    create_upsert_job,
)

_AFFORDABILITY_COLUMNS = ("record_date", "emi_to_income", "debt_to_balance")


def latest_affordability(
    financials_df: DataFrame, path: str, num_buckets: int = DEFAULT_BUCKETS
) -> StreamJob:
    """Maintain the affordability ratios from each customer's latest record, ignoring late-arriving older records."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy("customer_id").agg(
            F.max(F.struct(*_AFFORDABILITY_COLUMNS)).alias("newest")
        )
        return latest_df.select(
            "customer_id", "newest.*", hash_bucket("customer_id", num_buckets)
        )

    valid_df = identify(financials_df, "financials").dropna(
        subset=["customer_id", "snapshot_date"]
    )
    ratios_df = with_ratios(
        cast_to_double(
            valid_df,
            [*RATIOS["emi_to_income"], *RATIOS["debt_to_balance"]],
            loose_number,
        )
    )
    ratios_df = ratios_df.withColumnRenamed("snapshot_date", "record_date").select(
        "customer_id", *_AFFORDABILITY_COLUMNS
    )
    return create_upsert_job(
        ratios_df,
        KeyedTable(
            get_latest_records(ratios_df),
            path,
            "bucket",
            ["customer_id"],
            _AFFORDABILITY_COLUMNS,
        ),
        get_latest_records,
    )


def monthly_visits(clicks_df: DataFrame, path: str, months: MonthRange) -> StreamJob:
    """Maintain visit counts and signal means per customer and calendar month."""
    key_columns = ["customer_id", "snapshot_month"]
    visits_df = filter_to_months(clean_clickstream(clicks_df), months).filter(
        F.col("customer_id").isNotNull()
    )
    monthly_df = visits_df.groupBy(*key_columns).agg(
        F.count("*").alias("click_rows"),
        F.max("snapshot_date").alias("last_date"),
        F.array(*(F.avg(quoted(name)) for name in get_signal_columns(visits_df))).alias(
            "fe_means"
        ),
    )
    return create_upsert_job(
        monthly_df, KeyedTable(monthly_df, path, "snapshot_month", key_columns)
    )
