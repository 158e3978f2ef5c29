"""Shared scoring and publishing steps for model jobs, and jobs that post-process scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.columns import number
from riskloom.functions.randomness import SEED
from riskloom.jobs import job
from riskloom.models.calibration import SigmoidCalibrator, SigmoidCalibratorModel
from riskloom.models.classifiers import BoostedTrees
from riskloom.models.learner import PROBABILITY_COL, Learner, chain_models
from riskloom.operators.checks import report_violations
from riskloom.operators.metrics import exact_auc
from riskloom.operators.reshape import union_by_name
from riskloom.operators.sampling import DEV, SCORE, SPLIT, TRAIN
from riskloom.plans.applications import build_application_encoder
from riskloom.plans.dataset import (
    APPLICATION_SOURCE,
    FeatureLevels,
    build_feature_table,
    read_histories,
)
from riskloom.plans.splits import assign_applicant_split
from riskloom.session import compilable_code
from riskloom.sources.artifacts import read_model, write_model
from riskloom.sources.csv_files import read_submission, write_submission
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.sources.tables import (
    read_applicants,
    read_labelled,
    read_unlabelled,
    write_report,
    write_table,
)
from riskloom.workspace import resolve_job_folder, checkpoint_and_release_shuffles

SCORES = "scores"


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.filter(F.col(SPLIT).isin(*splits))


def fit_default_risk(learner: Learner, packed: DataFrame) -> PipelineModel:
    """Fit a probability-of-default model on packed features, with one row per applicant."""
    return learner.fit(packed, TARGET, [APPLICANT_ID])


def score_applicants(model: Transformer, dataset: DataFrame) -> DataFrame:
    """Return each applicant's split, target and predicted probability of default."""
    return model.transform(dataset).select(APPLICANT_ID, SPLIT, TARGET, PROBABILITY_COL)


def publish_scores(
    scores: DataFrame, folder: str, fitted_on_dev: bool = False
) -> DataFrame:
    """Write ``scores``, their ``metrics`` and the ``submission`` for the score split, and return the saved scores.

    ROC AUC is reported for train and dev separately, or combined if ``fitted_on_dev`` is set.
    The test split is held out for final evaluation.
    """
    with compilable_code(scores.sparkSession):
        saved_scores = write_table(scores, folder, SCORES)
    eval_scores = filter_splits(saved_scores, TRAIN, DEV)
    if fitted_on_dev:
        eval_scores = eval_scores.withColumn(SPLIT, F.lit(f"{TRAIN}+{DEV}"))
    run_concurrently(
        scores.sparkSession,
        lambda: write_report(
            exact_auc(eval_scores, PROBABILITY_COL, TARGET, [SPLIT]), folder, "metrics"
        ),
        lambda: write_submission(filter_splits(saved_scores, SCORE), folder),
    )
    return saved_scores


def save_model(model: PipelineModel, dataset: DataFrame, folder: str) -> None:
    """Save a model. If ``dataset`` is a feature table, prepend its category levels to the saved pipeline."""
    levels = FeatureLevels.of(dataset)
    write_model(
        dataset.sparkSession,
        model if levels is None else chain_models(levels, model),
        folder,
    )


def publish_model(
    model: PipelineModel, dataset: DataFrame, folder: str, fitted_on_dev: bool = False
) -> DataFrame:
    """Save ``model`` and publish its scores for all applicants in ``dataset``."""
    spark = dataset.sparkSession
    scores = score_applicants(model, dataset)
    _, saved_scores = run_concurrently(
        spark,
        lambda: save_model(model, dataset, folder),
        lambda: publish_scores(scores, folder, fitted_on_dev),
    )
    return saved_scores


def score_batch(
    model_dir: str,
    applications: DataFrame,
    histories: Mapping[str, DataFrame],
    folder: str,
) -> DataFrame:
    """Score raw applications with a saved model, and write ``scores`` and ``submission`` to ``folder``.

    Nothing is fitted on the batch, so missing or unseen category levels are allowed and each score is independent
    of the other applicants. A model trained only on application features does not read the history tables.
    """
    model = read_model(applications.sparkSession, model_dir)
    first_stage = model.stages[0]
    last_stage = model.stages[-1]
    dataset = (
        build_feature_table(applications, histories, first_stage)
        if isinstance(first_stage, FeatureLevels)
        else applications
    )
    output_col = (
        last_stage.output
        if isinstance(last_stage, SigmoidCalibratorModel)
        else PROBABILITY_COL
    )
    scores = write_table(
        model.transform(dataset).select(
            APPLICANT_ID, F.col(output_col).alias(PROBABILITY_COL)
        ),
        folder,
        SCORES,
    )
    write_submission(scores, folder)
    return scores


@job
def score_new_applicants(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the unlabelled applicants with a model saved by another job, and write the submission."""
    first_stage = read_model(spark, model_dir).stages[0]
    histories = read_histories(
        spark,
        data_dir,
        first_stage.histories() if isinstance(first_stage, FeatureLevels) else (),
    )
    return score_batch(
        model_dir,
        read_unlabelled(spark, data_dir),
        histories,
        resolve_job_folder(spark, "scoring", output_dir),
    )


@job
def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = BoostedTrees.trees,
    seed: int = SEED,
) -> DataFrame:
    """Train and save a model on all sources, then score labelled and unlabelled applicants as separate batches.

    Unlabelled applicants are excluded from fitting. ``n_unseen`` counts an application's categorical columns with
    an unseen level. The job fails if the reloaded and in-memory models score the labelled applicants differently.
    """
    folder = resolve_job_folder(spark, "saved-model", output_dir)
    histories = read_histories(spark, data_dir)
    labelled = read_labelled(spark, data_dir)
    split = assign_applicant_split(spark, data_dir, seed)
    dataset = checkpoint_and_release_shuffles(build_feature_table(labelled, histories))
    model = fit_default_risk(
        BoostedTrees(trees=trees, seed=seed), dataset.filter(split == TRAIN)
    )
    save_model(model, dataset, folder)

    labelled_scores = score_batch(
        folder, labelled.drop(TARGET), histories, f"{folder}/labelled"
    )
    unlabelled_scores = score_batch(
        folder, read_unlabelled(spark, data_dir), histories, folder
    )
    expected_scores = model.transform(dataset).select(
        APPLICANT_ID, F.col(PROBABILITY_COL).alias("fitted")
    )
    scores_match = F.coalesce(
        F.abs(F.col("fitted") - F.col(PROBABILITY_COL)) < 1e-9, F.lit(False)
    )
    report_violations(
        expected_scores.join(labelled_scores, APPLICANT_ID, "full").filter(
            ~scores_match
        ),
        "The reloaded model scores differently",
    )

    n_unseen = (
        build_application_encoder(FeatureLevels.of(dataset).levels[APPLICATION_SOURCE])
        .n_unseen()
        .alias("n_unseen")
    )
    applicants = read_applicants(spark, data_dir).select(
        APPLICANT_ID, split.alias(SPLIT), TARGET, n_unseen
    )
    # Force a sort-merge join: both sides have one row per applicant, but compress so well that Spark would broadcast one.
    return applicants.join(
        union_by_name([labelled_scores, unlabelled_scores]).hint("merge"), APPLICANT_ID
    )


@job
def blend_score_files(
    spark: SparkSession,
    first_file: str,
    second_file: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Average two submission files into a new submission, keeping only applicants present in both."""
    joined_scores = read_submission(spark, first_file, "score_a").join(
        read_submission(spark, second_file, "score_b"), APPLICANT_ID
    )
    folder = resolve_job_folder(spark, "blend", output_dir)
    blended_scores = write_table(
        joined_scores.withColumn(TARGET, F.expr("(score_a + score_b) / 2")),
        folder,
        SCORES,
    )
    write_submission(blended_scores, folder, TARGET)
    return blended_scores


@job
def sigmoid_calibration(
    spark: SparkSession, data_dir: str, source: str = "ext_source_2"
) -> DataFrame:
    """Calibrate the risk implied by an external score into default probabilities for all applicants."""
    risk_scores = read_applicants(spark, data_dir).select(
        APPLICANT_ID, TARGET, (1 - number(source)).alias("score")
    )
    return (
        SigmoidCalibrator("score", TARGET)
        .fit(risk_scores)
        .transform(risk_scores)
        .drop(TARGET)
    )
