"""The data dictionary: a description and a remark for each column of each table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.joins import deduplicate_by_version
from riskloom.sources.csv_files import read_csv
from riskloom.sources.schemas import SCHEMAS

DICTIONARY_ENCODING = "ISO-8859-1"


def read_dictionary_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the data dictionary CSV. Columns are matched by position because the first one is unnamed."""
    entries = read_csv(
        spark,
        path,
        SCHEMAS["column_descriptions"],
        encoding=DICTIONARY_ENCODING,
        check_header=False,
    )
    return entries.fillna("", subset=["table_name", "column_name"])


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each table and column, dropping ``entry_id``."""
    return deduplicate_by_version(
        entries, ["table_name", "column_name"], "entry_id"
    ).drop("entry_id")


def build_nested_lookup(entries: DataFrame) -> DataFrame:
    """Return one row per table, with a ``columns`` map from column name to description and remark."""
    entry = F.struct("column_name", F.struct("description", "special"))
    entries_by_table = get_latest_entries(entries).groupBy("table_name")
    return entries_by_table.agg(
        F.map_from_entries(F.collect_list(entry)).alias("columns")
    )
