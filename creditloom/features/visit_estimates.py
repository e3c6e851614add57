"""Approximate clickstream metrics. Mergeable sketches avoid shuffling all of a visitor's rows to one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.customers import get_signal_columns
from creditloom.months import MonthRange
from creditloom.operators.quantiles import estimate_medians
from creditloom.operators.reports import densify_report

# 2**16 registers give a standard error of 0.4%, in at most 64 kB per sketch.
_HLL_PRECISION = 16


def estimate_signal_medians(clicks: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Return the exact ``value_count`` and a median within ``rank_error`` for each customer and signal."""
    return estimate_medians(
        clicks, ["customer_id"], get_signal_columns(clicks), rank_error
    )


def estimate_active_customers(
    clicks: DataFrame, months: MonthRange, trailing_months: int = 6
) -> DataFrame:
    """Count visits per month and estimate distinct customers for the month, over ``trailing_months`` and to date.

    The clickstream is scanned once to build a HyperLogLog sketch per month; each window unions those sketches.
    """
    monthly_sketches = (
        clicks.filter(
            months.covers(F.col("snapshot_date")) & F.col("customer_id").isNotNull()
        )
        .groupBy(months.number_of(F.col("snapshot_date")).alias("visited_in"))
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_PRECISION).alias("sketch"),
        )
        .withColumn(
            "month_no", F.explode(F.sequence("visited_in", F.lit(len(months) - 1)))
        )
    )
    months_since_visit = F.col("month_no") - F.col("visited_in")
    window_lengths = {
        "month_customers": 1,
        "trailing_customers": trailing_months,
        "cumulative_customers": len(months),
    }
    estimates = monthly_sketches.groupBy(
        months.start_of(F.col("month_no")).alias("snapshot_month")
    ).agg(
        F.sum(F.when(months_since_visit == 0, F.col("visits"))).alias("row_count"),
        *(
            F.hll_sketch_estimate(
                F.hll_union_agg(
                    F.when(months_since_visit < length, F.col("sketch")), True
                )
            ).alias(name)
            for name, length in window_lengths.items()
        ),
    )
    return densify_report(
        estimates, {"snapshot_month": months}, zero=["row_count", *window_lengths]
    )
