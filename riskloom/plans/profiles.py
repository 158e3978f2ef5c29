"""Data profiling for the source tables: shape, missing values, keys and categorical columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import number, string_columns
from riskloom.jobs import job
from riskloom.operators.ordering import head_and_tail
from riskloom.operators.profiling import (
    approximate_distinct,
    compare_schemas,
    conditional_level_frequencies,
    exact_distinct_counts,
    group_size_counts,
    level_frequencies,
    missing_by_block,
    missing_counts,
    missing_cooccurrence,
)
from riskloom.operators.reshape import union_by_name, union_with_tag
from riskloom.sources.dictionary import get_latest_entries
from riskloom.sources.schemas import APPLICANT_ID, BUREAU_LOAN_ID, TARGET
from riskloom.sources.tables import (
    read_raw_table,
    read_labelled,
    read_table,
    read_tables,
)

# Numeric columns that hold codes and are profiled as categorical.
CODED_COLUMNS = {"installments_payments": ["num_instalment_version"]}

# (given, column) pairs whose conditional frequencies support the category cleaning rules.
RULE_COLUMN_PAIRS = (
    ("name_income_type", "occupation_type"),
    ("occupation_type", "name_income_type"),
    ("name_housing_type", "wallsmaterial_mode"),
)

# Contract statuses that mean the lender approved the application.
ACCEPTED_STATUSES = ("Approved", "Unused offer")


@job
def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source table's shape and missing rate per column, flagging rates above 20% and 50%."""
    counts = {
        name: missing_counts(df) for name, df in read_tables(spark, data_dir).items()
    }
    return union_with_tag(counts, "table_name").selectExpr(
        "*",
        "5 * n_missing > n_rows AS over_fifth",
        "2 * n_missing > n_rows AS over_half",
    )


@job
def null_map(spark: SparkSession, data_dir: str, block_size: int = 1000) -> DataFrame:
    """Compute missing rates by ID range for the labelled applications and the bureau loans."""
    keys = {"application_train": APPLICANT_ID, "bureau": BUREAU_LOAN_ID}
    missing_rates = {
        name: missing_by_block(read_table(spark, data_dir, name), key, block_size)
        for name, key in keys.items()
    }
    return union_with_tag(missing_rates, "table_name")


@job
def co_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find application columns that are missing together and so cannot be imputed from each other."""
    features_df = read_labelled(spark, data_dir).drop(APPLICANT_ID, TARGET)
    return missing_cooccurrence(features_df, features_df.columns)


@job
def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts, including nulls, for every categorical column in the source tables."""
    counts = {
        name: level_frequencies(df, string_columns(df) + CODED_COLUMNS.get(name, []))
        for name, df in read_tables(spark, data_dir).items()
    }
    return union_with_tag(counts, "table_name")


@job
def conditional_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate pairs of related categorical columns, as evidence for the cleaning rules."""
    return conditional_level_frequencies(
        read_labelled(spark, data_dir), RULE_COLUMN_PAIRS
    )


@job
def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of applicant IDs, loan IDs and external scores in each source table."""
    counts = {
        name: exact_distinct_counts(
            df, [c for c in df.columns if c.startswith(("sk_id_", "ext_source_"))]
        )
        for name, df in read_tables(spark, data_dir).items()
    }
    return union_with_tag(counts, "table_name").drop("n_null")


@job
def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every source column, to size keys and categories before encoding."""
    counts = {
        name: approximate_distinct(df)
        for name, df in read_tables(spark, data_dir).items()
    }
    return union_with_tag(counts, "table_name")


@job
def history_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distributions of previous and accepted applications per applicant, and months per bureau loan."""
    application_counts_df = group_size_counts(
        read_table(spark, data_dir, "previous_application"),
        APPLICANT_ID,
        previous_per_applicant=F.lit(True),
        accepted_per_applicant=F.col("name_contract_status").isin(*ACCEPTED_STATUSES),
    )
    month_counts_df = group_size_counts(
        read_table(spark, data_dir, "bureau_balance"),
        BUREAU_LOAN_ID,
        months_per_loan=F.lit(True),
    )
    return union_by_name([application_counts_df, month_counts_df])


@job
def dictionary_lookup(
    spark: SparkSession, data_dir: str, search: str = "material"
) -> DataFrame:
    """Look up data dictionary entries for application columns with missing values or a name containing ``search``."""
    descriptions_df = read_table(spark, data_dir, "column_descriptions").filter(
        "table_name = 'application'"
    )
    entries_df = get_latest_entries(descriptions_df).withColumn(
        "matches_search", F.col("column_name").contains(search)
    )
    return (
        missing_counts(read_labelled(spark, data_dir))
        .join(entries_df, "column_name", "full")
        .fillna({"matches_search": False})
        .filter("n_missing > 0 OR matches_search")
        .select("column_name", "n_missing", "matches_search", "description", "special")
    )


@job
def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns shared by the previous and current application tables, and those unique to each.

    Compares the schemas of the stored files, not the declared schemas.
    """
    previous_df, current_df = (
        read_raw_table(spark, data_dir, name)
        for name in ("previous_application", "application_train")
    )
    return compare_schemas(previous_df, current_df, "previous", "current")


@job
def sentinel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count future (sentinel) first due dates in previous loans, with their share of each contract type."""
    days_first_due = number("days_first_due")
    counts_df = (
        read_table(spark, data_dir, "previous_application")
        .groupBy(
            F.when(days_first_due > 0, days_first_due).alias("days_first_due"),
            "name_contract_type",
        )
        .agg(F.count("*").alias("n"))
    )
    totals_df = counts_df.groupBy(F.col("name_contract_type").alias("kind")).agg(
        F.sum("n").alias("total")
    )
    return (
        counts_df.filter("days_first_due IS NOT NULL")
        .join(totals_df, F.expr("name_contract_type <=> kind"))
        .selectExpr("days_first_due", "name_contract_type", "n", "n / total AS share")
    )


@job
def sorted_head_and_tail(
    spark: SparkSession, data_dir: str, head: int = 20, tail: int = 10
) -> DataFrame:
    """Return the first and last labelled applicants sorted by income, to surface outliers and missing values."""
    return head_and_tail(
        read_labelled(spark, data_dir), APPLICANT_ID, "amt_income_total", head, tail
    )
