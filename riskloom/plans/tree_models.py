"""MLlib default risk models, with features ranging from the application table alone to all eight sources.

Each boosted-tree job writes ``model``, ``scores``, ``metrics`` and ``submission`` to its folder and returns the
scores. ``settings_dir`` is the output folder of a hyperparameter search whose best settings override the defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import number, numeric_columns
from riskloom.functions.randomness import SEED
from riskloom.jobs import job
from riskloom.models.classifiers import (
    PREDICTION_COL,
    BoostedRegression,
    BoostedTrees,
    Logistic,
)
from riskloom.models.learner import PROBABILITY_COL, Learner, chain_models
from riskloom.operators.feature_tables import pack_features
from riskloom.operators.metrics import errors_vs_mean_baseline
from riskloom.operators.preparation import FeaturePacker, MeanImputer, RangeScaler
from riskloom.operators.reshape import union_by_name
from riskloom.operators.sampling import DEV, SCORE, SPLIT, TRAIN
from riskloom.plans.applications import (
    NON_FEATURE_COLUMNS,
    baseline_preparation,
    fit_rule_based_encoder,
)
from riskloom.plans.dataset import BUREAU_ONLY, load_or_build_dataset
from riskloom.plans.scoring import (
    fit_default_risk,
    filter_splits,
    publish_model,
    publish_scores,
    score_applicants,
)
from riskloom.plans.splits import (
    SPLITS_TABLE,
    assign_applicant_split,
    split_and_save_applications,
)
from riskloom.session import compilable_code
from riskloom.sources.artifacts import read_model, read_settings, write_model
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.sources.tables import (
    read_applicants,
    read_labelled,
    read_stored,
    read_unlabelled,
    write_report,
    write_table,
)
from riskloom.workspace import resolve_job_folder


def load_tree_settings(
    spark: SparkSession, settings_dir: str | None, seed: int = SEED
) -> BoostedTrees:
    """Load tuned hyperparameters from ``settings_dir``, or return the defaults if it is not set."""
    return (
        BoostedTrees(seed=seed)
        if settings_dir is None
        else read_settings(spark, settings_dir, BoostedTrees)
    )


def fit_on_baseline_features(
    learner: Learner, applications: DataFrame
) -> PipelineModel:
    """Fit the baseline preprocessing and a classifier as a single pipeline that accepts raw applications."""
    preprocessor = baseline_preparation().fit(applications)
    with compilable_code(applications.sparkSession):
        return chain_models(
            preprocessor,
            fit_default_risk(learner, preprocessor.transform(applications)),
        )


@job
def baseline_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits_dir: str | None = None,
    settings_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train the baseline on the saved train split, save it, and score all applicants with the reloaded model.

    ``splits_dir`` is the output folder of ``split_and_save_applications``. If omitted, the splits are created first.
    """
    folder = resolve_job_folder(spark, "baseline-model", output_dir)
    if splits_dir is None:
        split_and_save_applications(spark, data_dir, folder, seed)
    labelled = read_stored(spark, splits_dir or folder, SPLITS_TABLE)
    model = fit_on_baseline_features(
        load_tree_settings(spark, settings_dir, seed), filter_splits(labelled, TRAIN)
    )
    write_model(spark, model, folder)
    applicants = union_by_name(
        [labelled, read_unlabelled(spark, data_dir).withColumn(SPLIT, F.lit(SCORE))]
    )
    return publish_scores(
        score_applicants(read_model(spark, folder), applicants), folder
    )


@job
def rule_cleaned_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train on the rule-cleaned categorical columns and all numeric columns, mean-imputed and scaled."""
    applicants = read_applicants(spark, data_dir).withColumn(
        SPLIT, assign_applicant_split(spark, data_dir, seed)
    )
    train = filter_splits(applicants, TRAIN)
    numeric_stages = [
        MeanImputer(NON_FEATURE_COLUMNS),
        RangeScaler(NON_FEATURE_COLUMNS),
    ]
    stages = [
        *numeric_stages,
        *fit_rule_based_encoder(applicants).stages,
        FeaturePacker(NON_FEATURE_COLUMNS),
    ]
    preprocessor = Pipeline(stages=stages).fit(train)
    model = fit_default_risk(
        load_tree_settings(spark, settings_dir, seed), preprocessor.transform(train)
    )
    return publish_model(
        chain_models(preprocessor, model),
        applicants,
        resolve_job_folder(spark, "rule-cleaned-model", output_dir),
    )


@job
def encoded_only_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train on the encoded application features, without scaling or imputation."""
    model, dataset = fit_on_histories(spark, data_dir, (), settings_dir, seed)
    return publish_model(
        model, dataset, resolve_job_folder(spark, "encoded-model", output_dir)
    )


@job
def bureau_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train on the application features and the aggregated bureau history."""
    model, dataset = fit_on_histories(spark, data_dir, BUREAU_ONLY, settings_dir, seed)
    return publish_model(
        model, dataset, resolve_job_folder(spark, "bureau-model", output_dir)
    )


@job
def all_sources_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_dir: str | None = None,
    settings_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train on every feature from all eight sources."""
    dataset = load_or_build_dataset(spark, data_dir, dataset_dir, seed=seed)
    model = fit_default_risk(
        load_tree_settings(spark, settings_dir, seed), filter_splits(dataset, TRAIN)
    )
    return publish_model(
        model, dataset, resolve_job_folder(spark, "all-sources-model", output_dir)
    )


@job
def refit_on_train_and_dev(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_dir: str | None = None,
    features_dir: str | None = None,
    settings_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Refit on train and dev with the selected hyperparameters and features, for the final submission."""
    dataset = load_or_build_dataset(spark, data_dir, dataset_dir, features_dir, seed)
    return refit_and_publish(
        load_tree_settings(spark, settings_dir, seed),
        dataset,
        resolve_job_folder(spark, "refit", output_dir),
    )


@job
def logistic_regression_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit regularized logistic regression on all labelled applications, save it, and score all applicants."""
    model = fit_on_baseline_features(Logistic(), read_labelled(spark, data_dir))
    write_model(spark, model, resolve_job_folder(spark, "logistic-model", output_dir))
    return model.transform(read_applicants(spark, data_dir)).select(
        APPLICANT_ID, TARGET, PROBABILITY_COL
    )


@job
def model_impute_external_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sparse: str = "ext_source_1",
    seed: int = SEED,
) -> DataFrame:
    """Impute a sparse column from the other numeric columns, and report ``errors`` against a mean baseline."""
    labelled = read_labelled(spark, data_dir)
    numeric_df = labelled.select(
        *numeric_columns(labelled, [TARGET, sparse]), number(sparse).alias("observed")
    )
    packed = pack_features(numeric_df, [APPLICANT_ID, "observed"])
    model = BoostedRegression(seed=seed).fit(
        packed.filter("observed IS NOT NULL"), "observed", [APPLICANT_ID]
    )
    predictions = model.transform(packed).selectExpr(
        APPLICANT_ID,
        "observed",
        "observed IS NULL AS was_missing",
        PREDICTION_COL,
        f"coalesce(observed, {PREDICTION_COL}) AS filled",
    )
    folder = resolve_job_folder(spark, "model-imputation", output_dir)
    imputed = write_table(predictions, folder, "imputed")
    write_report(
        errors_vs_mean_baseline(imputed, "observed", [PREDICTION_COL]), folder, "errors"
    )
    return imputed


def fit_on_histories(
    spark: SparkSession,
    data_dir: str,
    history_names: Sequence[str],
    settings_dir: str | None = None,
    seed: int = SEED,
) -> tuple[PipelineModel, DataFrame]:
    """Fit boosted trees on the train split's application and history features; return the model and full dataset."""
    dataset = load_or_build_dataset(spark, data_dir, seed=seed, histories=history_names)
    return (
        fit_default_risk(
            load_tree_settings(spark, settings_dir, seed), filter_splits(dataset, TRAIN)
        ),
        dataset,
    )


def refit_and_publish(learner: Learner, dataset: DataFrame, folder: str) -> DataFrame:
    """Fit on the combined train and dev splits, and publish the model."""
    return publish_model(
        fit_default_risk(learner, filter_splits(dataset, TRAIN, DEV)),
        dataset,
        folder,
        fitted_on_dev=True,
    )
