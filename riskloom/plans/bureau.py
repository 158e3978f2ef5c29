"""Credit bureau features: monthly reports aggregated per loan, then loans aggregated per applicant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.categories import collapse_other_levels
from riskloom.functions.columns import number
from riskloom.jobs import job
from riskloom.operators.checks import assert_unique_key, report_violations
from riskloom.operators.joins import get_latest_rows
from riskloom.operators.levels import Levels
from riskloom.operators.rollup import packed_rollup
from riskloom.plans.history import export_and_unpivot_features
from riskloom.sources.schemas import APPLICANT_ID, BUREAU_LOAN_ID, MONTH
from riskloom.sources.tables import read_applicants, read_table
from riskloom.workspace import checkpoint

BUREAU_PREFIX = "bureau_"
LOAN_PREFIX = "bureau_balance_"

# Monthly status codes: on time (0), delinquency buckets (1-5), closed (C) and unknown (X).
STATUSES = ("0", "1", "2", "3", "4", "5", "C", "X")
ARREARS_STATUSES = ("2", "3", "4", "5")
DEFAULT_STATUSES = ("4", "5")

# Credit types frequent enough to keep their own category; the rest are grouped as "Other".
MAIN_CREDIT_TYPES = (
    "Consumer credit",
    "Credit card",
    "Car loan",
    "Mortgage",
    "Microloan",
    "Loan for business development",
)


def aggregate_loan_statuses(reports_df: DataFrame) -> DataFrame:
    """Aggregate monthly reports to one row per loan, with status counts and latest-status flags.

    A status is the latest if its maximum month equals the loan's maximum month. This needs only counts and
    maxima, so it is a single aggregation with no window or self-join and runs unchanged on a streaming DataFrame.
    """

    def build_latest_status_sql(*statuses: str) -> str:
        status_literals = ", ".join(f"'{status}'" for status in statuses)
        return f"int(coalesce(max(IF(status IN ({status_literals}), {MONTH}, NULL)) = max({MONTH}), false))"

    agg_exprs = {
        **{
            f"total_status_{status.lower()}": f"count_if(status = '{status}')"
            for status in STATUSES
        },
        "month_count": "count(*)",
        **{
            f"latest_status_{status.lower()}": build_latest_status_sql(status)
            for status in STATUSES
        },
        "age_of_latest_bureau_loan_status": f"-max({MONTH})",
        "latest_in_arrears": build_latest_status_sql(*ARREARS_STATUSES),
        "latest_in_default": build_latest_status_sql(*DEFAULT_STATUSES),
    }
    return reports_df.groupBy(BUREAU_LOAN_ID).agg(
        *(F.expr(sql).alias(LOAN_PREFIX + name) for name, sql in agg_exprs.items())
    )


def with_credit_category(loans: DataFrame) -> DataFrame:
    """Add a ``credit_type_category`` column that groups rare credit types as ``Other``."""
    return loans.withColumn(
        "credit_type_category",
        collapse_other_levels(F.col("credit_type"), MAIN_CREDIT_TYPES, "Other"),
    )


def build_bureau_features(
    loans: DataFrame,
    reports_df: DataFrame,
    levels: Levels | None = None,
    steady: bool = False,
) -> DataFrame:
    """Build one packed feature row per applicant with a bureau loan, asserting that applicant IDs are unique."""
    enriched_loans_df = with_credit_category(loans).join(
        aggregate_loan_statuses(reports_df), BUREAU_LOAN_ID, "left"
    )
    features_df = packed_rollup(
        enriched_loans_df,
        APPLICANT_ID,
        BUREAU_PREFIX,
        exclude=[BUREAU_LOAN_ID],
        levels=levels,
        steady=steady,
    )
    return assert_unique_key(features_df, APPLICANT_ID, "The bureau roll-up")


def read_bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bureau tables from ``data_dir`` and build their packed features."""
    return build_bureau_features(
        read_table(spark, data_dir, "bureau"),
        read_table(spark, data_dir, "bureau_balance"),
    )


@job
def latest_status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest monthly reports for each bureau loan, keeping all ties."""
    return get_latest_rows(
        read_table(spark, data_dir, "bureau_balance"), [BUREAU_LOAN_ID], MONTH
    )


@job
def bureau_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly bureau reports into status counts and the latest status for each loan."""
    return aggregate_loan_statuses(read_table(spark, data_dir, "bureau_balance"))


@job
def bureau_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate bureau loans and their reports into statistics and category counts per applicant.

    Fails if any bureau applicant is dropped. If ``output_dir`` is set, the wide table is written there as ``features``.
    """
    features_df = checkpoint(read_bureau_features(spark, data_dir))
    applicant_ids_df = (
        read_table(spark, data_dir, "bureau").select(APPLICANT_ID).dropna().distinct()
    )
    report_violations(
        applicant_ids_df.join(features_df, APPLICANT_ID, "left_anti"),
        "The bureau roll-up lost applicants",
    )
    return export_and_unpivot_features(features_df, output_dir)


@job
def applicant_arrears_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each applicant's bureau loans and how many are currently in arrears or default.

    Applicants with no bureau records get nulls, not zeros.
    """
    statuses_df = aggregate_loan_statuses(read_table(spark, data_dir, "bureau_balance"))
    loans = read_table(spark, data_dir, "bureau").join(
        statuses_df, BUREAU_LOAN_ID, "left"
    )
    in_arrears = F.col(f"{LOAN_PREFIX}latest_in_arrears") == 1
    summary_df = loans.groupBy(APPLICANT_ID).agg(
        F.count("*").alias("n_loans"),
        F.count(in_arrears).alias("n_reported"),
        F.count_if(in_arrears).alias("n_in_arrears"),
        F.count_if(F.col(f"{LOAN_PREFIX}latest_in_default") == 1).alias("n_in_default"),
        F.coalesce(
            F.sum(F.when(in_arrears, number("amt_credit_debt"))), F.lit(0.0)
        ).alias("debt_in_arrears"),
    )
    return (
        read_applicants(spark, data_dir)
        .select(APPLICANT_ID)
        .join(summary_df, APPLICANT_ID, "left")
    )
