"""Data quality checks to run on the source tables before building features.

Each check returns a report. With ``strict``, a failed check raises an error listing the violations instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.jobs import job
from riskloom.operators.checks import (
    check_categorical_nulls,
    enforce_checks,
    key_coverage,
    check_key_uniqueness,
    lost_keys,
    check_single_owner,
    report_violations,
    count_rows_per_key,
)
from riskloom.operators.reshape import union_by_name, union_with_tag
from riskloom.plans.applications import CLEANED_CATEGORY_COLUMNS
from riskloom.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    BUREAU_LOAN_ID,
    LOAN_ID,
    LOAN_RECORD_TABLES,
    MONTH,
)
from riskloom.sources.tables import (
    read_applicants,
    read_table,
    read_tables,
    write_report,
)
from riskloom.workspace import checkpoint, resolve_job_folder

NATURAL_KEYS = {
    "application_train": [APPLICANT_ID],
    "application_test": [APPLICANT_ID],
    "bureau": [BUREAU_LOAN_ID],
    "bureau_balance": [BUREAU_LOAN_ID, MONTH],
    "previous_application": [LOAN_ID],
    "installments_payments": [
        LOAN_ID,
        "num_instalment_version",
        "num_instalment_number",
    ],
    "pos_cash_balance": [LOAN_ID, MONTH],
    "credit_card_balance": [LOAN_ID, MONTH],
}


@job
def check_unique_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that each source table has exactly one row per natural key."""
    reports = {
        name: check_key_uniqueness(read_table(spark, data_dir, name), keys)
        for name, keys in NATURAL_KEYS.items()
    }
    return enforce_checks(
        union_with_tag(reports, "table_name"), "Keys are null or repeated", strict
    )


@job
def check_key_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check referential integrity: count orphan history rows that joins would drop, and parents with no history.

    The orphan keys are written to the ``lost_keys`` table.
    """
    key_count_dfs = map_concurrently(
        spark, checkpoint, _count_rows_per_parent(spark, data_dir)
    )
    orphan_keys_df = write_report(
        union_by_name(map(lost_keys, key_count_dfs)),
        resolve_job_folder(spark, "key-coverage", output_dir),
        "lost_keys",
    )
    if strict:
        report_violations(orphan_keys_df, "History rows have no parent")
    return union_by_name(map(key_coverage, key_count_dfs))


@job
def lost_history_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphan foreign keys of each history table, including null, with their row counts."""
    return union_by_name(map(lost_keys, _count_rows_per_parent(spark, data_dir)))


@job
def check_category_nulls(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that categorical columns contain nulls only if they have a cleaning rule."""
    tables = read_tables(spark, data_dir, APPLICATION_TABLES)
    reports = {
        name: check_categorical_nulls(df, CLEANED_CATEGORY_COLUMNS)
        for name, df in tables.items()
    }
    return enforce_checks(
        union_with_tag(reports, "table_name"),
        "Categories without a repair rule have nulls",
        strict,
    )


@job
def check_loan_owners(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that each loan in the payment and monthly balance tables belongs to exactly one applicant."""
    tables = read_tables(spark, data_dir, LOAN_RECORD_TABLES)
    reports = {
        name: check_single_owner(df, LOAN_ID, APPLICANT_ID)
        for name, df in tables.items()
    }
    report_df = union_with_tag(reports, "table_name").withColumnRenamed(
        "n_items", "n_loans"
    )
    return enforce_checks(report_df, "Loans do not have exactly one applicant", strict)


def _count_rows_per_parent(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Count history rows per applicant and monthly balance rows per bureau loan."""
    history_tables = read_tables(
        spark, data_dir, ["bureau", "previous_application", *LOAN_RECORD_TABLES]
    )
    return [
        count_rows_per_key(
            read_applicants(spark, data_dir), history_tables, APPLICANT_ID
        ),
        count_rows_per_key(
            history_tables["bureau"],
            read_tables(spark, data_dir, ["bureau_balance"]),
            BUREAU_LOAN_ID,
        ),
    ]
