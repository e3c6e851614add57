"""Label sensitivity to different horizons and to corrected postings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.corrections import POSTING_KEY, VERSION, winning_changes
from creditloom.labels.rules import (
    DEFAULT_HORIZON,
    label_at,
    label_evidence,
    labelling_rows,
)
from creditloom.months import MonthRange
from creditloom.operators.reports import densify_report
from creditloom.operators.skew import lookup_join
from creditloom.operators.timeline import has_month


def sweep_label_horizons(
    raw_ledger: DataFrame, months: MonthRange, horizons: Sequence[int] = (3, 6, 9, 12)
) -> DataFrame:
    """Compute labelled loan counts, default counts by rule and the default rate per horizon and month."""
    horizon_structs = (
        F.struct(F.lit(h).alias("horizon"), label_evidence(months, h).alias("evidence"))
        for h in horizons
    )
    # Pre-aggregate loans with identical evidence before exploding by month.
    evidence_counts = (
        labelling_rows(raw_ledger)
        .groupBy("loan_id")
        .agg(F.array(*horizon_structs).alias("horizons"))
        .groupBy("horizons")
        .agg(F.count("*").alias("loans"))
        .select("loans", F.inline("horizons"))
        .withColumn("month_no", F.explode(months.numbers()))
    )
    evidence = F.col("evidence")
    month_no = F.col("month_no")
    metric_conditions = {
        "labelled_loans": label_at(evidence, month_no).isNotNull(),
        "overdue_loans": has_month(evidence["overdue"], month_no),
        "leftover_loans": evidence["leftover"],
        "default_loans": label_at(evidence, month_no) == 1,
    }
    counts = evidence_counts.groupBy(
        "horizon", months.start_of(month_no).alias("snapshot_date")
    ).agg(
        *(
            F.sum(F.when(condition, F.col("loans"))).alias(name)
            for name, condition in metric_conditions.items()
        )
    )
    report = densify_report(
        counts,
        {"horizon": horizons, "snapshot_date": months},
        zero=list(metric_conditions),
    )
    return report.withColumn(
        "default_rate", F.try_divide("default_loans", "labelled_loans")
    )


def find_restated_labels(
    raw_ledger: DataFrame,
    raw_changes: DataFrame,
    months: MonthRange,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Return the loan months whose label is added, removed or flipped by upserting the changes.

    The old and new labels are computed in a single pass over the ledger, with each row flagged as
    present before the upsert, after it, or both.
    """
    upserts = winning_changes(raw_changes).drop(*VERSION)
    upsert_keys = upserts.select(*POSTING_KEY, F.lit(True).alias("replaced"))
    ledger = labelling_rows(raw_ledger).withColumn("scatter", F.xxhash64("*"))
    existing_rows = lookup_join(ledger, upsert_keys, POSTING_KEY, "scatter").drop(
        "scatter"
    )
    existing_rows = existing_rows.withColumns(
        {"before": F.lit(True), "after": F.col("replaced").isNull()}
    ).drop("replaced")
    changed_loans = (
        existing_rows.unionByName(
            upserts.withColumns({"before": F.lit(False), "after": F.lit(True)})
        )
        .groupBy("loan_id")
        .agg(
            label_evidence(months, horizon, F.col("before")).alias("old"),
            label_evidence(months, horizon, F.col("after")).alias("new"),
        )
        .filter(F.col("old") != F.col("new"))
    )
    month_no = F.col("month_no")
    return (
        changed_loans.withColumn("month_no", F.explode(months.numbers()))
        .select(
            "loan_id",
            months.start_of(month_no).alias("snapshot_date"),
            label_at(F.col("old"), month_no).alias("old_label"),
            label_at(F.col("new"), month_no).alias("new_label"),
        )
        .filter(~F.col("old_label").eqNullSafe(F.col("new_label")))
    )
