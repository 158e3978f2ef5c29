"""Cleaning, encoding, imputation and scaling of loan application data."""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.categories import collapse_other_levels, recode
from riskloom.functions.columns import nan_to_null, numeric_columns, string_columns
from riskloom.functions.names import clean_name, sanitize_names
from riskloom.jobs import job
from riskloom.operators.checks import check_categorical_nulls, report_violations
from riskloom.operators.encoding import (
    FlagEncoder,
    FlagEncoderModel,
    to_dense_flags,
    find_unseen_levels,
    one_hot_encode_by_join,
)
from riskloom.operators.feature_tables import (
    feature_names,
    pack_features,
    to_long,
    unpack_features,
)
from riskloom.operators.levels import Levels
from riskloom.operators.preparation import (
    FeaturePacker,
    MeanImputer,
    ModeImputer,
    RangeScaler,
    SparseColumnDropper,
)
from riskloom.operators.reshape import union_by_name
from riskloom.operators.sampling import SPLIT
from riskloom.operators.small_tables import create_local_dataframe
from riskloom.operators.stages import FunctionStage
from riskloom.sources.artifacts import read_model, write_model
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.sources.tables import (
    read_applicants,
    read_labelled,
    read_unlabelled,
    write_table,
)
from riskloom.workspace import resolve_job_folder

IS_LABELLED = "is_train_orig"
NON_FEATURE_COLUMNS = (APPLICANT_ID, TARGET, SPLIT, IS_LABELLED)

# Categorical columns with nulls that ``repair_categories`` imputes or drops.
CLEANED_CATEGORY_COLUMNS = (
    "name_type_suite",
    "occupation_type",
    "fondkapremont_mode",
    "housetype_mode",
    "wallsmaterial_mode",
    "emergencystate_mode",
)


def repair_categories(applications: DataFrame) -> DataFrame:
    """Apply the fixed categorical cleaning rules in one projection. The rules are idempotent."""
    income_type = F.col("name_income_type")
    # Unemployment overrides any stated occupation; a missing occupation is inferred from the income type.
    occupation = F.coalesce(
        F.when(income_type == "Unemployed", income_type),
        F.col("occupation_type"),
        collapse_other_levels(income_type, ["Pensioner"], "Laborers"),
    )
    rules = {
        "name_type_suite": recode(
            F.col("name_type_suite"),
            {"Other_A": "Other", "Other_B": "Other", None: "Other"},
        ),
        "occupation_type": occupation,
        "housetype_mode": collapse_other_levels(
            F.col("housetype_mode"), ["block of flats"], "not block of flats"
        ),
    }
    cleaned_df = applications.withColumns(rules).fillna(
        "Unknown", subset=["wallsmaterial_mode", "emergencystate_mode"]
    )
    return cleaned_df.drop("fondkapremont_mode")


def clean_applications(applications: DataFrame, strict: bool = False) -> DataFrame:
    """Clean the categorical columns and log any that still contain nulls, or raise if ``strict``."""
    cleaned_df = repair_categories(applications)
    violations_df = (
        check_categorical_nulls(cleaned_df)
        .filter("NOT passed")
        .select("column_name", "n_null")
    )
    report_violations(
        violations_df, "Categories that no rule repairs have nulls", strict
    )
    return cleaned_df


def fit_rule_based_encoder(
    applications: DataFrame, strict: bool = False
) -> PipelineModel:
    """Fit a pipeline that applies the cleaning rules and one-hot encodes the levels remaining in ``applications``.

    The pipeline outputs one row per applicant, with numeric columns unchanged and the one-hot flags packed.
    """
    encoder = FlagEncoder(NON_FEATURE_COLUMNS, null_flag="never", packed=True).fit(
        clean_applications(applications, strict)
    )
    return PipelineModel([FunctionStage.of(repair_categories), encoder])


def encode_jointly(labelled_df: DataFrame, unlabelled_df: DataFrame) -> DataFrame:
    """Union both inputs and return their numeric columns and packed one-hot flags for every level, including null."""
    combined_df = union_by_name(
        [
            labelled_df.withColumn(IS_LABELLED, F.lit(1)),
            unlabelled_df.withColumn(IS_LABELLED, F.lit(0)),
        ]
    )
    return build_application_encoder(collect_application_levels(combined_df)).transform(
        nan_to_null(combined_df)
    )


def collect_application_levels(applications: DataFrame) -> Levels:
    """Collect the levels of each categorical application column, always including a level for null."""
    return FlagEncoder(NON_FEATURE_COLUMNS, null_flag="always").fit(applications).levels


def build_application_encoder(levels: Levels) -> FlagEncoderModel:
    """Build a one-hot encoder for the given application levels. Unseen levels encode as all zeros."""
    return FlagEncoderModel(levels, packed=True)


def split_by_origin(encoded_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split jointly encoded rows into labelled and unlabelled DataFrames with the same schema."""
    return encoded_df.filter(F.col(IS_LABELLED) == 1), encoded_df.filter(
        F.col(IS_LABELLED) == 0
    )


def write_wide_if_requested(
    packed: DataFrame, output_dir: str | None, name: str
) -> DataFrame:
    """Return the packed table, first writing it in wide format as ``name`` if ``output_dir`` is set."""
    return (
        packed
        if output_dir is None
        else pack_features(
            write_table(unpack_features(packed), output_dir, name), NON_FEATURE_COLUMNS
        )
    )


def baseline_preparation() -> Pipeline:
    """Build a pipeline that drops sparse columns, imputes and scales numerics, encodes categoricals and packs features."""
    stage_factories = (
        SparseColumnDropper,
        MeanImputer,
        RangeScaler,
        partial(FlagEncoder, packed=True),
        FeaturePacker,
    )
    return Pipeline(
        stages=[factory(exclude=NON_FEATURE_COLUMNS) for factory in stage_factories]
    )


@job
def clean_application_categories(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Clean missing and ambiguous categorical values for all applicants using fixed rules."""
    cleaned_df = clean_applications(read_applicants(spark, data_dir), strict)
    return cleaned_df.select(APPLICANT_ID, *string_columns(cleaned_df))


@job
def preprocess_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return each applicant's one-hot flags for the cleaned categories in long format, including zeros.

    If ``output_dir`` is set, the wide table (numeric columns, then flags) is written there as ``features``.
    """
    applicants_df = read_applicants(spark, data_dir)
    encoded_df = fit_rule_based_encoder(applicants_df, strict).transform(applicants_df)
    write_wide_if_requested(
        pack_features(encoded_df, NON_FEATURE_COLUMNS), output_dir, "features"
    )
    flags_df = encoded_df.drop(*numeric_columns(applicants_df, [APPLICANT_ID]))
    return to_long(pack_features(flags_df, [APPLICANT_ID])).select(
        APPLICANT_ID, "feature", F.col("value").cast("int").alias("flag")
    )


@job
def encode_applications_jointly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode labelled and unlabelled applicants together, so that both have the same features.

    If ``output_dir`` is set, the two wide tables are written there as ``labelled`` and ``unlabelled``.
    """
    encoded_df = encode_jointly(
        read_labelled(spark, data_dir), read_unlabelled(spark, data_dir)
    )
    tables = dict(
        zip(
            ("labelled", "unlabelled"),
            split_by_origin(pack_features(encoded_df, NON_FEATURE_COLUMNS)),
        )
    )
    long_df = union_by_name(
        to_long(write_wide_if_requested(df, output_dir, name))
        for name, df in tables.items()
    )
    return long_df.select(APPLICANT_ID, "feature", IS_LABELLED, TARGET, "value")


@job
def encode_with_training_levels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Map unlabelled applicants' categorical values to one-hot indices learned from the training data.

    A level unseen in training sets the catch-all flag, or fails the job if ``strict``.
    The 0/1 flags are written to the job directory as ``features``, with one array per column.
    """
    labelled_df = read_labelled(spark, data_dir)
    unlabelled_df = read_unlabelled(spark, data_dir)
    flags_df = one_hot_encode_by_join(labelled_df, unlabelled_df, APPLICANT_ID)
    if strict:
        report_violations(
            flags_df.filter("is_unseen").select(APPLICANT_ID, "column_name"),
            "Levels unseen in training",
        )
    job_dir = resolve_job_folder(spark, "training-levels", output_dir)
    write_table(
        to_dense_flags(flags_df, APPLICANT_ID, string_columns(labelled_df)),
        job_dir,
        "features",
    )
    return flags_df


@job
def unseen_application_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of levels in the unlabelled data that are unseen in training and so unknown to a model."""
    return find_unseen_levels(
        read_labelled(spark, data_dir), read_unlabelled(spark, data_dir)
    )


@job
def sanitize_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each application feature's sanitized column name and flag name collisions."""
    encoded_df = encode_jointly(
        read_labelled(spark, data_dir), read_unlabelled(spark, data_dir)
    )
    features = feature_names(pack_features(encoded_df, NON_FEATURE_COLUMNS))
    final_names = dict(zip(features, sanitize_names(features, [APPLICANT_ID, TARGET])))
    name_counts = Counter(clean_name(feature).lower() for feature in final_names)
    rows = [
        (
            feature,
            clean_name(feature),
            name_counts[clean_name(feature).lower()] > 1,
            final_name,
        )
        for feature, final_name in final_names.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "feature string, clean_name string, clashes boolean, final_name string",
    )


@job
def baseline_preprocessing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fit the baseline preprocessing pipeline on labelled applicants, save and reload it, and transform all applicants.

    Levels unseen in training encode as all zeros; they are logged, or fail the job if ``strict``.
    """
    job_dir = resolve_job_folder(spark, "baseline-preparation", output_dir)
    write_model(
        spark,
        baseline_preparation().fit(read_labelled(spark, data_dir)),
        job_dir,
        "preparation",
    )
    pipeline_model = read_model(spark, job_dir, "preparation")
    encoder = next(
        stage for stage in pipeline_model.stages if isinstance(stage, FlagEncoderModel)
    )
    report_violations(
        encoder.unseen_levels(read_unlabelled(spark, data_dir)),
        "Levels unseen in training",
        strict,
    )
    return to_long(
        pipeline_model.transform(read_applicants(spark, data_dir).drop(TARGET))
    )


@job
def mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values for all applicants with the training mode."""
    applicants_df = read_applicants(spark, data_dir)
    imputer = ModeImputer().fit(read_labelled(spark, data_dir))
    return imputer.transform(
        applicants_df.select(APPLICANT_ID, *string_columns(applicants_df))
    )


@job
def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values for all applicants with the training mean."""
    imputer = MeanImputer(NON_FEATURE_COLUMNS, keep_empty=True).fit(
        read_labelled(spark, data_dir)
    )
    return imputer.transform(_read_numeric_applicant_columns(spark, data_dir))


@job
def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale numeric columns for all applicants using the training range, preserving missing values."""
    scaler = RangeScaler(NON_FEATURE_COLUMNS).fit(read_labelled(spark, data_dir))
    return scaler.transform(_read_numeric_applicant_columns(spark, data_dir))


def _read_numeric_applicant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    applicants_df = read_applicants(spark, data_dir)
    return applicants_df.select(*numeric_columns(applicants_df, [TARGET]))
