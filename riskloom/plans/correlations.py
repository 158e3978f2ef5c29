"""Correlations of application columns with each other and with the target (loan default)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import numeric_columns, string_columns
from riskloom.functions.statistics import pearson_p_value
from riskloom.jobs import job
from riskloom.operators.correlation import (
    correlate_features,
    correlate_levels,
    correlate_pairs,
    rank_by_abs_correlation,
)
from riskloom.operators.feature_tables import pack_features
from riskloom.operators.preparation import with_missing_flags
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.sources.tables import read_labelled


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between all numeric columns using pairwise-complete observations."""
    labelled_df = read_labelled(spark, data_dir)
    return correlate_pairs(labelled_df, numeric_columns(labelled_df, [APPLICANT_ID]))


@job
def target_correlations(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Rank numeric columns by absolute correlation with the target, and flag those that are mostly missing."""
    labelled_df = read_labelled(spark, data_dir)
    numeric_df = pack_features(
        labelled_df.select(*numeric_columns(labelled_df, [APPLICANT_ID])), [TARGET]
    )
    return rank_by_abs_correlation(correlate_features(numeric_df, TARGET)).select(
        F.col("feature").alias("column_name"),
        "n",
        (2 * F.col("n") < labelled_df.agg(F.count("*")).scalar()).alias(
            "mostly_missing"
        ),
        "r",
        "rank",
        (F.col("rank") <= top).alias("in_top"),
    )


@job
def level_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each level of each categorical column, including null, with the target."""
    labelled_df = read_labelled(spark, data_dir)
    return correlate_levels(
        labelled_df, string_columns(labelled_df), TARGET
    ).withColumnRenamed("label_rate", "default_rate")


@job
def gap_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each numeric column's missingness with the target, to find signal that imputation would hide."""
    labelled_df = read_labelled(spark, data_dir)
    numeric_cols = numeric_columns(labelled_df, [APPLICANT_ID, TARGET])
    missing_flags_df = with_missing_flags(
        labelled_df.select(TARGET, *numeric_cols), numeric_cols
    ).drop(*numeric_cols)
    return rank_by_abs_correlation(
        correlate_features(pack_features(missing_flags_df, [TARGET]), TARGET).filter(
            "r IS NOT NULL"
        )
    )


@job
def pearson_test(
    spark: SparkSession, data_dir: str, against: str = "ext_source_1"
) -> DataFrame:
    """Test numeric columns for significant correlation with a sparse column, to find candidate predictors for it."""
    labelled_df = read_labelled(spark, data_dir)
    numeric_df = pack_features(
        labelled_df.select(*numeric_columns(labelled_df, [APPLICANT_ID, TARGET])),
        [against],
    )
    n, r = F.col("n"), F.col("r")
    return correlate_features(numeric_df, against).select(
        F.col("feature").alias("column_name"),
        n,
        F.when(n >= 3, r).alias("r"),
        pearson_p_value(r, n).alias("p_value"),
    )
