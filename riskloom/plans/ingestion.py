"""Ingestion of raw source files into typed Parquet tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import map_concurrently
from riskloom.jobs import job
from riskloom.operators.profiling import exact_distinct_counts
from riskloom.operators.reshape import union_with_tag
from riskloom.operators.small_tables import create_local_dataframe
from riskloom.sources.csv_files import read_large_csv
from riskloom.sources.csv_lines import REASON, validate_lines
from riskloom.sources.dictionary import build_nested_lookup, read_dictionary_file
from riskloom.sources.schemas import APPLICANT_ID, SOURCE_SCHEMAS
from riskloom.sources.tables import read_table, write_table
from riskloom.workspace import resolve_job_folder

APPLICATION_SCHEMA = SOURCE_SCHEMAS["application_test"]


def validate_application_lines(lines_df: DataFrame) -> DataFrame:
    """Parse raw application CSV lines into typed columns, adding a rejection reason to invalid lines."""
    return validate_lines(lines_df, "line_text", APPLICATION_SCHEMA, APPLICANT_ID)


def select_valid_applications(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows for the lines that passed validation."""
    return validated_df.filter(F.col(REASON).isNull()).select(
        "line_id", *APPLICATION_SCHEMA.names
    )


def select_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw text, source file and rejection reason of each invalid line."""
    return validated_df.filter(F.col(REASON).isNotNull()).select(
        "line_id", "file_name", REASON, "line_text"
    )


@job
def ingest_application_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw application lines into the ``applications`` table, writing invalid lines to ``quarantine``.

    Lines and applicants are not deduplicated. Returns the written ``applications`` table.
    """
    job_dir = resolve_job_folder(spark, "intake", output_dir)
    lines_df = read_table(spark, data_dir, "application_csv_lines")
    validated_df = validate_application_lines(lines_df).persist(StorageLevel.DISK_ONLY)
    try:
        write_table(select_rejected_lines(validated_df), job_dir, "quarantine")
        return write_table(
            select_valid_applications(validated_df), job_dir, "applications"
        )
    finally:
        validated_df.unpersist()


@job
def rejected_line_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected application lines by source file and reason, for follow-up with the data provider."""
    rejected_df = select_rejected_lines(
        validate_application_lines(read_table(spark, data_dir, "application_csv_lines"))
    )
    return rejected_df.groupBy("file_name", REASON).agg(
        F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )


@job
def load_source_csv_files(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert ``<table>.csv`` to Parquet for all eight sources, and return each column's type and counts.

    The load fails if a header does not match the declared schema. The returned counts are computed
    from the written tables.
    """
    job_dir = resolve_job_folder(spark, "sources", output_dir)

    def load_table(name: str) -> DataFrame:
        source_df = read_large_csv(spark, f"{csv_dir}/{name}.csv", SOURCE_SCHEMAS[name])
        return write_table(source_df, job_dir, f"{name}.parquet")

    loaded_tables = dict(
        zip(SOURCE_SCHEMAS, map_concurrently(spark, load_table, SOURCE_SCHEMAS))
    )
    counts_df = union_with_tag(
        {
            name: exact_distinct_counts(df, df.columns)
            for name, df in loaded_tables.items()
        },
        "table_name",
    )
    column_types = [
        (name, *column) for name, df in loaded_tables.items() for column in df.dtypes
    ]
    types_df = create_local_dataframe(
        spark, column_types, "table_name string, column_name string, data_type string"
    )
    return types_df.join(counts_df, ["table_name", "column_name"])


@job
def load_data_dictionary(spark: SparkSession, dictionary_file: str) -> DataFrame:
    """Load the ISO-8859-1 data dictionary file and return one entry per table and column."""
    lookup_df = build_nested_lookup(read_dictionary_file(spark, dictionary_file))
    entries_df = lookup_df.select(
        "table_name", F.explode("columns").alias("column_name", "entry")
    )
    return entries_df.select("table_name", "column_name", "entry.*")
