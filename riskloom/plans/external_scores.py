"""Evaluation metrics for the three external credit scores. Scores range from 0 to 1; higher means lower risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs import job
from riskloom.operators.metrics import (
    binned_auc,
    errors_vs_mean_baseline,
    exact_auc,
    mean_log_loss,
    reliability_bins,
    max_score_rows,
)
from riskloom.operators.reshape import melt_numeric
from riskloom.operators.small_tables import fill_missing_groups
from riskloom.sources.schemas import APPLICANT_ID, EXTERNAL_SCORES, TARGET
from riskloom.sources.tables import read_labelled

SOURCE = "source"


@job
def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each external score as a predictor of default."""
    # Negate the score instead of subtracting it from 1, which could round close values into ties.
    risk_df = _read_external_scores(spark, data_dir).withColumn("risk", -F.col("value"))
    auc_df = exact_auc(risk_df, "risk", TARGET, [SOURCE]).withColumnRenamed(
        "n_positive", "n_defaults"
    )
    return fill_missing_groups(auc_df, SOURCE, EXTERNAL_SCORES, ["n", "n_defaults"])


@job
def thresholded_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each external score's ROC AUC with the 200 thresholds used to monitor neural network training."""
    auc_df = binned_auc(
        _read_external_scores(spark, data_dir), "risk", TARGET, [SOURCE]
    ).drop("n_positive")
    return fill_missing_groups(auc_df, SOURCE, EXTERNAL_SCORES, ["n"])


@job
def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of each external score, using ``1 - score`` as the probability of default."""
    loss_df = mean_log_loss(
        _read_external_scores(spark, data_dir), "risk", TARGET, [SOURCE]
    )
    return fill_missing_groups(loss_df, SOURCE, EXTERNAL_SCORES, ["n"])


@job
def calibration_curve(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compare each external score's predicted risk with the observed default rate, in quantile bins."""
    calibration_df = reliability_bins(
        _read_external_scores(spark, data_dir), "risk", TARGET, [SOURCE], bins
    )
    return calibration_df.withColumnRenamed("label_rate", "default_rate")


@job
def score_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicants at each external score's maximum, with their count and share."""
    saturated_df = max_score_rows(
        _read_external_scores(spark, data_dir), "value", SOURCE
    )
    return saturated_df.select(SOURCE, APPLICANT_ID, "max_score", "n_at_max", "share")


@job
def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the other scores as imputations for the often missing ``ext_source_1``, against a mean baseline."""
    target_col, *predictor_cols = EXTERNAL_SCORES
    return errors_vs_mean_baseline(
        read_labelled(spark, data_dir), target_col, predictor_cols
    )


def _read_external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = melt_numeric(
        read_labelled(spark, data_dir), EXTERNAL_SCORES, [APPLICANT_ID, TARGET], SOURCE
    )
    return scores_df.withColumn("risk", 1 - F.col("value"))
