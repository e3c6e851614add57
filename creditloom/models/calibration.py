"""Score recalibration for class-balanced models, which rank well but overestimate the probability of default."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.models.estimators import build_ridge_logistic
from creditloom.monitoring.scores import labelled_scores, filter_valid_scores
from creditloom.operators.lineage import checkpoint
from creditloom.schemas import LABEL, SCORE

# Scores are clipped to [epsilon, 1 - epsilon] to keep the log odds finite.
_PROBABILITY_EPSILON = 1e-6


def recalibrate_latest(scores_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the latest month's scores with a ``calibrated_score`` fitted to earlier months' default rates.

    Uses Platt scaling: a logistic regression of the label on the score's log odds. Rows with the same score
    and label are aggregated into one weighted row. The result is null unless earlier months contain both classes.
    """
    valid_df = filter_valid_scores(scores_df)
    latest_date = F.lit(valid_df.agg(F.max("snapshot_date")).first()[0])
    history_df = labelled_scores(
        scores_df.filter(F.col("snapshot_date") < latest_date), labels_df
    )
    train_df = checkpoint(
        history_df.groupBy(SCORE, LABEL).agg(F.count("*").alias("weight"))
    )
    total_weight, min_label, max_label = train_df.agg(
        F.sum("weight"), F.min(LABEL), F.max(LABEL)
    ).first()

    calibrated_score = F.lit(None).cast("double")
    if min_label != max_label:
        features = array_to_vector(F.array(_log_odds())).alias("features")
        model = build_ridge_logistic(total_weight, labelCol=LABEL, tol=1e-9).fit(
            train_df.select(features, LABEL, "weight")
        )
        calibrated_score = 1 / (
            1 + F.exp(-model.intercept - float(model.coefficients[0]) * _log_odds())
        )
    return valid_df.filter(F.col("snapshot_date") == latest_date).withColumn(
        "calibrated_score", calibrated_score
    )


def _log_odds() -> Column:
    probability = F.least(
        F.greatest(SCORE, F.lit(_PROBABILITY_EPSILON)), F.lit(1 - _PROBABILITY_EPSILON)
    )
    return F.ln(probability / (1 - probability))
