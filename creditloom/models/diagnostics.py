"""Feature diagnostics that do not require a fitted model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.names import array_of
from creditloom.models.inputs import (
    LEAKAGE_COLUMNS,
    align_features,
    impute_nulls,
    count_null_inputs,
)
from creditloom.models.training_set import TrainingSet
from creditloom.operators.auc import auc_by_group
from creditloom.operators.columns import unpivot_features
from creditloom.operators.quantiles import column_medians, medians
from creditloom.operators.reports import densify_report
from creditloom.schemas import LABEL, LOAN_MONTH_KEYS

# Absolute tolerance for treating two medians as equal.
_SKEW_TOLERANCE = 1e-6


def build_imputation_report(data: TrainingSet) -> DataFrame:
    """Report each feature's non-null and null training row counts and the exact median used for imputation."""
    medians_df = medians(
        unpivot_features(data.training_rows(), data.inputs), ["feature"]
    )
    null_count = (F.lit(data.training_sizes.rows) - F.col("value_count")).alias(
        "null_count"
    )
    report_df = densify_report(
        medians_df, {"feature": data.inputs}, zero=["value_count"]
    )
    return report_df.select("feature", "value_count", null_count, "median_value")


def build_scoring_matrix(
    features_df: DataFrame, input_cols: Sequence[str]
) -> DataFrame:
    """Build one month's scoring matrix, aligned to ``input_cols`` and imputed with that month's medians."""
    aligned_df = align_features(features_df, input_cols)
    fill_values = column_medians(aligned_df, input_cols)
    imputable_cols = [name for name in input_cols if fill_values[name] is not None]
    imputed_df = impute_nulls(
        aligned_df.withColumn("filled_count", count_null_inputs(imputable_cols)),
        fill_values,
    )
    return imputed_df.select(
        *LOAN_MONTH_KEYS, array_of(input_cols).alias("features"), "filled_count"
    )


def detect_target_leakage(data: TrainingSet) -> DataFrame:
    """Compute each feature's univariate AUC on the training rows. Near-perfect separation indicates leakage."""
    unpivoted_df = unpivot_features(data.training_rows(), data.inputs, [LABEL])
    auc_df = auc_by_group(unpivoted_df, ["feature"], "value").selectExpr(
        "feature", "positives + negatives AS value_count", "auc"
    )
    return densify_report(
        auc_df, {"feature": data.inputs}, zero=["value_count"]
    ).withColumns(
        {
            "strength": F.greatest("auc", 1 - F.col("auc")),
            "is_excluded": F.col("feature").isin(*LEAKAGE_COLUMNS),
        }
    )


def compute_imputation_skew(features_df: DataFrame, data: TrainingSet) -> DataFrame:
    """Compute the difference between the scoring-time and training imputation medians per month and feature."""
    aligned_df = align_features(features_df, data.inputs)
    # Add the training rows as an extra group with a null date, so one sort computes both sets of medians.
    train_df = (
        data.training_rows()
        .drop(LABEL)
        .withColumn("snapshot_date", F.lit(None).cast("date"))
    )
    medians_df = medians(
        unpivot_features(aligned_df.union(train_df), data.inputs, ["snapshot_date"]),
        ["feature", "snapshot_date"],
    )

    monthly_counts_df = aligned_df.groupBy("snapshot_date").agg(
        F.count("*").alias("rows")
    )
    month_features_df = monthly_counts_df.withColumn(
        "feature", F.explode(F.lit(list(data.inputs)))
    )
    is_training = F.col("snapshot_date").isNull()
    train_median = F.max(F.when(is_training, F.col("median_value"))).over(
        Window.partitionBy("feature")
    )
    median_diff = F.col("median_value") - F.col("train_median")
    return (
        month_features_df.join(medians_df, ["feature", "snapshot_date"], "full")
        .withColumn("train_median", train_median)
        .filter(~is_training)
        .select(
            "snapshot_date",
            "feature",
            (F.col("rows") - F.coalesce("value_count", F.lit(0))).alias("null_rows"),
            F.col("median_value").alias("batch_median"),
            "train_median",
            F.when(F.abs(median_diff) < _SKEW_TOLERANCE, 0.0)
            .otherwise(median_diff)
            .alias("median_gap"),
        )
    )
