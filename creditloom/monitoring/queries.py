"""Performance and drift reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.models.inputs import model_inputs
from creditloom.monitoring import estimates, performance
from creditloom.operators.skew import spread
from creditloom.sources.catalog import read_table


def read_scores_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read historical model scores and the corresponding loan labels."""
    return read_table(spark, data_dir, "past_scores"), read_table(
        spark, data_dir, "loan_outcomes"
    )


def auc_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact AUC and the scored and labelled row counts for every scored month."""
    return performance.monthly_auc(*read_scores_and_labels(spark, data_dir))


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and pooled AUC to within 0.005."""
    return estimates.estimate_auc(*read_scores_and_labels(spark, data_dir))


def auc_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a 95% confidence interval for each month's AUC, to distinguish degradation from sampling noise."""
    return estimates.bootstrap_auc_intervals(*read_scores_and_labels(spark, data_dir))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly AUC and default rates by occupation, credit mix and clickstream coverage."""
    return performance.metrics_by_segment(
        *read_scores_and_labels(spark, data_dir),
        read_table(spark, data_dir, "loan_profiles")
    )


def score_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report predicted and actual default rates, cumulative gains and lift per month and score decile."""
    return performance.decile_gains(*read_scores_and_labels(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the confusion matrix for each month and decision threshold."""
    return performance.threshold_sweep(*read_scores_and_labels(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the full ROC curve across all months, flagging the threshold that best separates the classes."""
    return performance.roc_curve(*read_scores_and_labels(spark, data_dir))


def top_risk_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's top 100 open loans by balance at risk."""
    scores = read_table(spark, data_dir, "past_scores")
    profiles = read_table(spark, data_dir, "loan_profiles")
    return performance.top_loans_by_expected_loss(scores, profiles)
