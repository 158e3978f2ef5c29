"""Dataset splits, cross-validation folds and class rebalancing for the labelled applicants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.randomness import SEED
from riskloom.jobs import job
from riskloom.operators.distributions import histograms
from riskloom.operators.sampling import (
    DEV,
    SCORE,
    SPLIT,
    TEST,
    TRAIN,
    holdout_flag,
    oversample_positives,
    assign_stratified_fold,
    assign_train_dev_test,
)
from riskloom.operators.small_tables import fill_missing_groups
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.sources.tables import read_labelled, write_table
from riskloom.workspace import resolve_job_folder

SPLITS_TABLE = "splits"
LABELLED_SPLITS = (TRAIN, DEV, TEST)

# Columns whose distributions should be similar across the three splits.
COMPARED_COLUMNS = (
    "amt_credit",
    "amt_income_total",
    "amt_goods_price",
    "days_birth",
    "days_employed",
)


def assign_applicant_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> Column:
    """Return the split column shared by all jobs: 60/20/20 for labelled applicants, ``score`` for unlabelled ones."""
    labelled_split = assign_train_dev_test(
        read_labelled(spark, data_dir), APPLICANT_ID, seed
    )
    return F.when(F.col(TARGET).isNull(), SCORE).otherwise(labelled_split)


def read_labelled_with_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Read the labelled applications and add the split column."""
    return read_labelled(spark, data_dir).withColumn(
        SPLIT, assign_applicant_split(spark, data_dir, seed)
    )


@job
def split_and_save_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Split the labelled applicants 60/20/20 and save all their columns, partitioned by split."""
    folder = resolve_job_folder(spark, "splits", output_dir)
    saved_splits = write_table(
        read_labelled_with_split(spark, data_dir, seed),
        folder,
        SPLITS_TABLE,
        partition_by=[SPLIT],
    )
    return saved_splits.select(APPLICANT_ID, TARGET, SPLIT)


@job
def holdout_split(
    spark: SparkSession, data_dir: str, share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Hold out an exact fraction of the labelled applicants. A share of 0.2 matches the test split."""
    labelled = read_labelled(spark, data_dir)
    return labelled.select(
        APPLICANT_ID,
        TARGET,
        holdout_flag(labelled, APPLICANT_ID, share, seed).alias("held_out"),
    )


@job
def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign the labelled applicants to cross-validation folds, stratified by target."""
    labelled = read_labelled(spark, data_dir)
    return labelled.select(
        APPLICANT_ID,
        TARGET,
        assign_stratified_fold(labelled, APPLICANT_ID, TARGET, folds, seed).alias(
            "fold"
        ),
    )


@job
def oversample_defaults(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ratio: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Oversample defaults to balance the classes, write the ``balanced`` table and count the rows per applicant."""
    oversampled = oversample_positives(
        read_labelled(spark, data_dir), APPLICANT_ID, TARGET, ratio, seed
    )
    balanced = write_table(
        oversampled, resolve_job_folder(spark, "oversampling", output_dir), "balanced"
    )
    return balanced.groupBy(APPLICANT_ID, TARGET).agg(F.count("*").alias("copies"))


@job
def class_balance(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Report the default rate and the extra defaults needed to balance the classes, per split and overall."""
    count_exprs = {
        "n_rows": "count(*)",
        "n_defaults": f"count_if({TARGET} = 1)",
        "n_others": f"count_if({TARGET} = 0)",
    }
    split_rollup = read_labelled_with_split(spark, data_dir, seed).rollup(SPLIT)
    report = split_rollup.agg(
        *(F.expr(sql).alias(name) for name, sql in count_exprs.items())
    ).fillna({SPLIT: "all"})
    return fill_missing_groups(
        report, SPLIT, [*LABELLED_SPLITS, "all"], list(count_exprs)
    ).selectExpr(
        "*",
        "n_others - n_defaults AS shortfall",
        "try_divide(n_defaults, n_rows) AS default_rate",
    )


@job
def compare_splits(
    spark: SparkSession, data_dir: str, bins: int = 30, seed: int = SEED
) -> DataFrame:
    """Compute train, dev and test histograms of the five comparison columns, using shared bins."""
    split_filters = {f"n_{split}": F.col(SPLIT) == split for split in LABELLED_SPLITS}
    bin_counts = histograms(
        read_labelled_with_split(spark, data_dir, seed),
        COMPARED_COLUMNS,
        bins,
        **split_filters,
    )
    return bin_counts.drop("bin_end").withColumnRenamed("n", "n_all")
