"""Distribution statistics for the numeric columns of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import numeric_columns
from riskloom.jobs import job
from riskloom.operators.distributions import (
    approximate_quantiles,
    boxes,
    densities,
    describe,
    histograms,
    unit_square_counts,
)
from riskloom.operators.reshape import union_with_tag
from riskloom.sources.schemas import EXTERNAL_SCORES, HISTORY_TABLES, ID_COLUMNS
from riskloom.sources.tables import read_labelled, read_table, read_tables

DAYS_PER_YEAR = 365


@job
def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each non-ID numeric column of the labelled applications, with exact quartiles."""
    labelled_df = read_labelled(spark, data_dir)
    return describe(labelled_df, numeric_columns(labelled_df, ID_COLUMNS))


@job
def approx_numeric_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles of each non-ID numeric column of the history tables, in one pass per table."""
    quartiles = {
        name: approximate_quantiles(
            df, numeric_columns(df, ID_COLUMNS), [25, 50, 75], rank_error
        )
        for name, df in read_tables(spark, data_dir, HISTORY_TABLES).items()
    }
    return union_with_tag(quartiles, "table_name")


@job
def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for income and the external scores."""
    return boxes(read_labelled(spark, data_dir), ["amt_income_total", *EXTERNAL_SCORES])


@job
def density_curves(spark: SparkSession, data_dir: str, steps: int = 100) -> DataFrame:
    """Compute kernel density estimates of the external scores on a shared grid from 0 to 1."""
    return densities(read_labelled(spark, data_dir), EXTERNAL_SCORES, 0.0, 1.0, steps)


@job
def joint_score_distribution(
    spark: SparkSession, data_dir: str, bins: int = 32
) -> DataFrame:
    """Compute a 2D histogram of ``ext_source_2`` and ``ext_source_1`` for the labelled applicants."""
    return unit_square_counts(
        read_labelled(spark, data_dir), "ext_source_2", "ext_source_1", bins
    )


@job
def loan_age_histogram(
    spark: SparkSession, data_dir: str, bins: int = 100
) -> DataFrame:
    """Compute a histogram of previous loan ages in years, excluding sentinel dates in the future."""
    past_loans_df = read_table(spark, data_dir, "previous_application").filter(
        "days_first_due < 0"
    )
    return histograms(
        past_loans_df.selectExpr("-days_first_due AS days"), ["days"], bins
    ).select(
        "bin",
        (F.col("bin_start") / DAYS_PER_YEAR).alias("from_years"),
        (F.col("bin_end") / DAYS_PER_YEAR).alias("to_years"),
        "n",
    )
