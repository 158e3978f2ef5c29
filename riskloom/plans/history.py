"""Features from the lender's history tables: previous applications, installments, POS/cash and card balances.

If ``output_dir`` is set, each rollup job also writes its wide table there as ``features``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.jobs import job
from riskloom.operators.checks import assert_unique_key
from riskloom.operators.feature_tables import join_features, to_long, unpack_features
from riskloom.operators.joins import join_all
from riskloom.operators.levels import Levels
from riskloom.operators.ordering import with_row_number
from riskloom.operators.rollup import (
    packed_rollup,
    packed_two_level_rollup,
    aggregate_statistic,
)
from riskloom.plans.applications import write_wide_if_requested
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID, LOAN_RECORD_TABLES
from riskloom.sources.tables import write_if_requested, read_table

# The history tables share column names, so each gets a prefix to avoid feature name collisions.
PREFIXES = {
    "previous_application": "previous_",
    "installments_payments": "installments_",
    "pos_cash_balance": "pos_cash_",
    "credit_card_balance": "credit_card_",
}

# The (statistic, column) pair reported for each history table in the exposure summary.
EXPOSURES = {
    "bureau": ("sum", "amt_credit_debt"),
    "previous_application": ("mean", "amt_credit"),
    "installments_payments": ("min", "days_instalment"),
    "pos_cash_balance": ("max", "days_past_due"),
}


def build_history_features(
    name: str, history_df: DataFrame, levels: Levels | None = None, steady: bool = False
) -> DataFrame:
    """Aggregate a history table to one packed row per applicant and assert that the key is unique.

    Payments and monthly balances are aggregated per loan first, so long and short loans have equal weight.
    Only the category levels in ``levels`` are counted; by default, all levels in the table are.
    """
    if name in LOAN_RECORD_TABLES:
        features_df = packed_two_level_rollup(
            history_df,
            APPLICANT_ID,
            LOAN_ID,
            PREFIXES[name],
            levels=levels,
            steady=steady,
        )
    else:
        features_df = packed_rollup(
            history_df,
            APPLICANT_ID,
            PREFIXES[name],
            exclude=[LOAN_ID],
            levels=levels,
            steady=steady,
        )
    return assert_unique_key(features_df, APPLICANT_ID, f"The roll-up of {name}")


def read_history_features(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a history table from ``data_dir`` and build its packed features."""
    return build_history_features(name, read_table(spark, data_dir, name))


def build_all_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one packed feature row for each applicant in any of the four history tables."""
    feature_dfs = map_concurrently(
        spark, partial(read_history_features, spark, data_dir), PREFIXES
    )
    return assert_unique_key(
        join_features(feature_dfs, APPLICANT_ID, "full"),
        APPLICANT_ID,
        "The join of the histories",
    )


def export_and_unpivot_features(packed: DataFrame, output_dir: str | None) -> DataFrame:
    """Write the wide feature table if ``output_dir`` is set, then unpivot to one row per applicant and feature."""
    return to_long(write_wide_if_requested(packed, output_dir, "features"))


@job
def previous_application_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate previous applications into statistics and category counts per applicant."""
    return export_and_unpivot_features(
        read_history_features(spark, data_dir, "previous_application"), output_dir
    )


@job
def installment_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate installment payments per loan, then into one wide row per applicant.

    Payments have no categorical columns, so unlike the other history tables, the wide schema is fixed.
    """
    return write_if_requested(
        unpack_features(
            read_history_features(spark, data_dir, "installments_payments")
        ),
        output_dir,
        "features",
    )


@job
def pos_cash_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly point-of-sale and cash loan balances per loan, then per applicant, with status counts."""
    return export_and_unpivot_features(
        read_history_features(spark, data_dir, "pos_cash_balance"), output_dir
    )


@job
def credit_card_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly credit card balances per card, then per applicant, with status counts."""
    return export_and_unpivot_features(
        read_history_features(spark, data_dir, "credit_card_balance"), output_dir
    )


@job
def all_history_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Full outer join the features of the four history tables, with nulls where a table lacks the applicant."""
    return export_and_unpivot_features(
        build_all_history_features(spark, data_dir), output_dir
    )


@job
def loan_applicant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs from 1, in key order, to the distinct (loan, applicant) pairs in the payments."""
    pairs_df = (
        read_table(spark, data_dir, "installments_payments")
        .select(LOAN_ID, APPLICANT_ID)
        .dropna()
        .distinct()
    )
    return with_row_number(pairs_df, [LOAN_ID, APPLICANT_ID], "comb_id")


@job
def applicant_exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join one aggregate from each table in ``EXPOSURES``, keeping only applicants present in all four."""
    aggregate_dfs = [
        aggregate_statistic(read_table(spark, data_dir, name), APPLICANT_ID, *agg_spec)
        for name, agg_spec in EXPOSURES.items()
    ]
    return assert_unique_key(
        join_all(aggregate_dfs, APPLICANT_ID, "inner"),
        APPLICANT_ID,
        "The exposure summary",
    )
