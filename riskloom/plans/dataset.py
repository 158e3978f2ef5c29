"""The main dataset job, which combines all eight sources into one feature row per applicant, and its derived tables."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import map_concurrently, run_concurrently
from riskloom.functions.columns import quoted, string_columns
from riskloom.functions.names import get_feature_name
from riskloom.functions.randomness import SEED
from riskloom.jobs import job
from riskloom.operators.checks import assert_unique_key, report_violations
from riskloom.operators.correlation import correlate_features, rank_by_abs_correlation
from riskloom.operators.dense_input import DenseScaler, DenseScalerModel
from riskloom.operators.feature_tables import (
    FEATURES_COL,
    join_features,
    pack_features,
    select_features,
    to_long,
    unpack_features,
)
from riskloom.operators.levels import Levels, find_levels
from riskloom.operators.sampling import SCORE, SPLIT
from riskloom.operators.stages import SavedStage
from riskloom.plans.applications import (
    NON_FEATURE_COLUMNS,
    build_application_encoder,
    collect_application_levels,
)
from riskloom.plans.bureau import (
    BUREAU_PREFIX,
    build_bureau_features,
    with_credit_category,
)
from riskloom.plans.history import PREFIXES, build_history_features
from riskloom.plans.splits import assign_applicant_split
from riskloom.sources.artifacts import read_feature_list
from riskloom.sources.schemas import APPLICANT_ID, SOURCE_SCHEMAS, TARGET
from riskloom.sources.tables import (
    write_if_requested,
    read_applicants,
    read_labelled,
    read_stored,
    read_tables,
    require_declared_columns,
    write_table,
)
from riskloom.workspace import resolve_job_folder, checkpoint_and_release_shuffles

DATASET_TABLE = "dataset"
APPLICATION_SOURCE = "application"
LEVELS_METADATA_KEY = "levels"

BUREAU_ONLY = ("bureau",)
ALL_HISTORIES = ("bureau", *PREFIXES)
HISTORY_PREFIXES = (BUREAU_PREFIX, *PREFIXES.values())

# Dictionary encoding doubles the write time for tables with hundreds of double columns.
_PLAIN_ENCODING = {"parquet.enable.dictionary": "false"}


@dataclass(eq=False)
class FeatureLevels(SavedStage, Transformer):
    """Categorical levels of the application and history tables, which determine a feature table's schema.

    Saved as a no-op first stage of a model, so that later batches can be built with exactly
    the features that the model was fitted on.
    """

    levels: dict[str, Levels]

    @classmethod
    def of(cls, df: DataFrame) -> FeatureLevels | None:
        """Read the levels from a feature table's column metadata, or return None if they are absent."""
        levels_json = df.schema[APPLICANT_ID].metadata.get(LEVELS_METADATA_KEY)
        return None if levels_json is None else cls(json.loads(levels_json))

    def histories(self) -> list[str]:
        """Return the names of the history tables that the features are built from."""
        return [name for name in self.levels if name != APPLICATION_SOURCE]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset


def read_histories(
    spark: SparkSession, data_dir: str, histories: Sequence[str] = ALL_HISTORIES
) -> dict[str, DataFrame]:
    """Read the source tables for the given histories, keyed by table name."""
    return read_tables(
        spark,
        data_dir,
        [*histories, *(["bureau_balance"] if "bureau" in histories else [])],
    )


def build_feature_table(
    applications: DataFrame,
    tables: Mapping[str, DataFrame],
    saved_levels: FeatureLevels | None = None,
) -> DataFrame:
    """Build a table of applicant ID, target and packed features from ``applications`` and the history ``tables``.

    With ``saved_levels`` nothing is fitted, so rows are independent of each other: unseen levels set no flag and
    are not counted. Each history table is aggregated to one row per applicant before joining, and all joins use that
    key, so each join reuses the partitioning from the aggregation's final shuffle.
    """

    def build_source_features(name: str) -> tuple[Levels, DataFrame]:
        if name != APPLICATION_SOURCE:
            return _build_packed_history(
                tables, name, saved_levels and saved_levels.levels[name], steady=True
            )
        levels = (
            collect_application_levels(applications)
            if saved_levels is None
            else saved_levels.levels[name]
        )
        return levels, pack_features(
            build_application_encoder(levels).transform(applications),
            NON_FEATURE_COLUMNS,
        )

    source_names = (
        [APPLICATION_SOURCE, *(name for name in tables if name in ALL_HISTORIES)]
        if saved_levels is None
        else list(saved_levels.levels)
    )
    levels, feature_dfs = zip(
        *map_concurrently(
            applications.sparkSession, build_source_features, source_names
        )
    )
    joined_df = assert_unique_key(
        join_features(feature_dfs, APPLICANT_ID, "left"),
        APPLICANT_ID,
        "The feature table",
    )
    return joined_df.withMetadata(
        APPLICANT_ID, {LEVELS_METADATA_KEY: json.dumps(dict(zip(source_names, levels)))}
    )


def build_dataset(
    spark: SparkSession,
    data_dir: str,
    histories: Sequence[str] = ALL_HISTORIES,
    seed: int = SEED,
) -> DataFrame:
    """Run ``build_feature_table`` for all applicants in ``data_dir`` and add their split assignment."""
    split_expr, features_df = run_concurrently(
        spark,
        lambda: assign_applicant_split(spark, data_dir, seed),
        lambda: build_feature_table(
            read_applicants(spark, data_dir), read_histories(spark, data_dir, histories)
        ),
    )
    return features_df.select(
        APPLICANT_ID, split_expr.alias(SPLIT), TARGET, FEATURES_COL
    )


def read_dataset(
    spark: SparkSession, dataset_dir: str, features: Sequence[str] | None = None
) -> DataFrame:
    """Read and pack the dataset written by ``modeling_dataset``. If ``features`` is set, only those features are read."""
    wide_df = read_stored(spark, dataset_dir, DATASET_TABLE)
    if features is None:
        return pack_features(wide_df, NON_FEATURE_COLUMNS)
    selected_names = {*NON_FEATURE_COLUMNS, *features}
    selected_df = wide_df.selectExpr(
        *(
            quoted(field.name)
            for field in wide_df.schema
            if get_feature_name(field) in selected_names
        )
    )
    return select_features(pack_features(selected_df, NON_FEATURE_COLUMNS), features)


def load_or_build_dataset(
    spark: SparkSession,
    data_dir: str,
    dataset_dir: str | None = None,
    features_dir: str | None = None,
    seed: int = SEED,
    histories: Sequence[str] = ALL_HISTORIES,
) -> DataFrame:
    """Return the packed feature table, materialized for repeated reads.

    Loads a previous run's output if ``dataset_dir`` is set; otherwise builds the table once and
    checkpoints it. If set, ``features_dir`` is a job directory with a saved list of the features to select.
    """
    features = None if features_dir is None else read_feature_list(spark, features_dir)
    if dataset_dir is not None:
        return read_dataset(spark, dataset_dir, features)
    dataset = build_dataset(spark, data_dir, histories, seed)
    return checkpoint_and_release_shuffles(
        dataset if features is None else select_features(dataset, features)
    )


@job
def modeling_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Build wide train, dev, test and score tables with a shared schema from all eight sources.

    They are written in one pass as the ``split=`` partitions of ``dataset``. Column names are sanitized,
    with the original feature names kept in column metadata. Returns the written values in long format.
    """
    map_concurrently(
        spark, partial(require_declared_columns, spark, data_dir), SOURCE_SCHEMAS
    )
    wide_df = unpack_features(
        build_dataset(spark, data_dir, seed=seed).sortWithinPartitions(SPLIT)
    )
    stored_df = write_table(
        wide_df,
        resolve_job_folder(spark, "dataset", output_dir),
        DATASET_TABLE,
        [SPLIT],
        _PLAIN_ENCODING,
    )
    return to_long(pack_features(stored_df, NON_FEATURE_COLUMNS)).select(
        APPLICANT_ID, "feature", SPLIT, TARGET, "value"
    )


@job
def top_history_features(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Return the history features with the highest absolute correlation with the target."""
    labels_df = pack_features(
        read_labelled(spark, data_dir).select(APPLICANT_ID, TARGET), NON_FEATURE_COLUMNS
    )
    aggregate_history = partial(_build_packed_history, read_histories(spark, data_dir))
    _, history_dfs = zip(*map_concurrently(spark, aggregate_history, ALL_HISTORIES))
    correlations_df = correlate_features(
        join_features([labels_df, *history_dfs], APPLICANT_ID, "left"), TARGET
    )
    ranked_df = rank_by_abs_correlation(correlations_df.filter("r IS NOT NULL"))
    return ranked_df.filter(F.col("rank") <= top).select("feature", "rank", "n", "r")


@job
def dense_network_input(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Impute and scale every applicant's features using statistics from the labelled applicants.

    If ``output_dir`` is set, they are written there as ``dense_input``: one array per applicant, in feature list order.
    """
    dataset = load_or_build_dataset(spark, data_dir, dataset_dir, features_dir)
    scaler = DenseScaler(HISTORY_PREFIXES).fit(dataset.filter(F.col(SPLIT) != SCORE))
    return to_long(
        write_if_requested(
            scaler.transform(dataset.select(APPLICANT_ID, FEATURES_COL)),
            output_dir,
            "dense_input",
        )
    )


@job
def fitted_state_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Save the dense scaler's feature list, imputation values and ranges as ``dense_state``, then reload them.

    Fails unless the reloaded and original scalers produce identical features for the unlabelled applicants.
    """
    dataset = load_or_build_dataset(spark, data_dir, dataset_dir, features_dir)
    scaler = DenseScaler(HISTORY_PREFIXES).fit(dataset.filter(F.col(SPLIT) != SCORE))
    state_df = write_table(
        scaler.to_table(spark),
        resolve_job_folder(spark, "dense-state", output_dir),
        "dense_state",
    )

    unlabelled_df = dataset.filter(F.col(SPLIT) == SCORE).withColumn(
        "raw", F.col(FEATURES_COL)
    )
    expected_df = (
        scaler.transform(unlabelled_df)
        .withColumnRenamed(FEATURES_COL, "expected")
        .withColumnRenamed("raw", FEATURES_COL)
    )
    comparison_df = DenseScalerModel.from_table(state_df).transform(expected_df)
    mismatched_df = comparison_df.filter(
        F.col(FEATURES_COL) != F.col("expected")
    ).select(APPLICANT_ID)
    report_violations(
        mismatched_df, "The reloaded state prepares applicants differently"
    )
    return state_df


def _build_packed_history(
    tables: Mapping[str, DataFrame],
    name: str,
    levels: Levels | None = None,
    steady: bool = False,
) -> tuple[Levels, DataFrame]:
    """Return a history table's categorical levels and packed features, inferring the levels if not provided."""
    if levels is None:
        history_df = (
            with_credit_category(tables[name]) if name == "bureau" else tables[name]
        )
        levels = find_levels(history_df, string_columns(history_df))
    if name == "bureau":
        return levels, build_bureau_features(
            tables[name], tables["bureau_balance"], levels, steady
        )
    return levels, build_history_features(name, tables[name], levels, steady)
