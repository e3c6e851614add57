"""Feature preparation, model training and evaluation queries over a directory of input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from creditloom.models import diagnostics, studies
from creditloom.models.calibration import recalibrate_latest
from creditloom.models.estimators import fit_forest, fit_logistic
from creditloom.models.inputs import get_candidate_inputs, model_inputs
from creditloom.models.training_set import (
    TrainingSet,
    prepare_training_set,
    join_labels,
    split_report,
)
from creditloom.months import DEFAULT_MONTHS
from creditloom.operators.correlation import pairwise_correlations
from creditloom.operators.lineage import checkpoint
from creditloom.operators.quantiles import estimate_column_medians
from creditloom.operators.skew import spread
from creditloom.schemas import LABEL, LOAN_MONTH_KEYS, SCORE
from creditloom.session import run_concurrently
from creditloom.sources.catalog import read_table


def read_training_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the monthly loan profiles and labels used for training."""
    return spread(read_table(spark, data_dir, "loan_profiles")), read_table(
        spark, data_dir, "loan_outcomes"
    )


def _read_labelled_rows(
    spark: SparkSession, data_dir: str, with_leaks: bool = False
) -> DataFrame:
    profiles_df, outcomes_df = read_training_tables(spark, data_dir)
    return join_labels(
        profiles_df,
        outcomes_df,
        get_candidate_inputs(profiles_df) if with_leaks else None,
    )


def _load_training_set(
    spark: SparkSession, data_dir: str, with_leaks: bool = False
) -> TrainingSet:
    return TrainingSet.of(_read_labelled_rows(spark, data_dir, with_leaks))


def training_set_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's assignment in the time-based split, with matched and unmatched row counts."""
    return split_report(*read_training_tables(spark, data_dir))


def approx_training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training medians within a rank error of 0.001, without shuffling the values."""
    data = _load_training_set(spark, data_dir)
    return estimate_column_medians(data.training_rows(), data.inputs, rank_error=0.001)


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows as imputed feature arrays, with their split and class weight."""
    return (
        TrainingSet.of(checkpoint(join_labels(*read_training_tables(spark, data_dir))))
        .with_medians()
        .matrix()
    )


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest month's scoring matrix from the model inputs plus ``emi_to_income``."""
    profiles_df = read_table(spark, data_dir, "loan_profiles")
    latest_date = profiles_df.agg(F.max("snapshot_date")).first()[0]
    latest_df = profiles_df.filter(F.col("snapshot_date") == F.lit(latest_date))
    return diagnostics.build_scoring_matrix(
        latest_df, list(dict.fromkeys([*model_inputs(profiles_df), "emi_to_income"]))
    )


def feature_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each numeric feature to detect target leakage."""
    return diagnostics.detect_target_leakage(
        _load_training_set(spark, data_dir, with_leaks=True)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations on the training rows to identify redundant features."""
    data = _load_training_set(spark, data_dir)
    return pairwise_correlations(data.training_rows(), data.inputs)


def imputation_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's feature medians with the training medians."""
    profiles_df, outcomes_df = read_training_tables(spark, data_dir)
    return diagnostics.compute_imputation_skew(
        profiles_df, TrainingSet.of(join_labels(profiles_df, outcomes_df))
    )


def train_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression and score the training and validation rows."""
    data = prepare_training_set(*read_training_tables(spark, data_dir))
    return (
        fit_logistic(data)
        .score_aligned(data.rows)
        .select(*LOAN_MONTH_KEYS, data.split(), LABEL, SCORE)
    )


def logreg_scaled_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the odds ratio of loan default for each standardised feature."""
    return studies.odds_ratios(
        TrainingSet.pinned(_read_labelled_rows(spark, data_dir)).with_medians()
    )


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and score the validation month."""
    data = prepare_training_set(*read_training_tables(spark, data_dir))
    return (
        fit_forest(data)
        .score_aligned(data.validation_rows())
        .select(*LOAN_MONTH_KEYS, LABEL, SCORE)
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model inputs by random forest feature importance."""
    data = prepare_training_set(*read_training_tables(spark, data_dir))
    return studies.feature_importance(data, fit_forest(data))


def unseen_loan_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both candidate models' validation AUC on unseen loans and on loans seen in training."""
    data = prepare_training_set(*read_training_tables(spark, data_dir))
    candidates = run_concurrently(
        spark, [partial(fit_logistic, data), partial(fit_forest, data)]
    )
    return studies.auc_by_seen_status(data, candidates)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining and report the validation AUC for each month."""
    return studies.run_walk_forward_backtest(
        TrainingSet.pinned(_read_labelled_rows(spark, data_dir))
    )


def feature_set_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the leakage columns and the clickstream features each affect validation AUC."""
    data = TrainingSet.pinned(
        _read_labelled_rows(spark, data_dir, with_leaks=True)
    ).with_medians()
    return studies.run_feature_ablation(
        data, studies.standard_feature_sets(data.inputs)
    )


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the latest month's scores to probabilities that match historical default rates."""
    return recalibrate_latest(
        read_table(spark, data_dir, "past_scores"),
        read_table(spark, data_dir, "loan_outcomes"),
    )
