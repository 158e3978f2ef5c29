"""Read source Parquet tables from a data directory and write job output tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.operators.checks import DataQualityError
from riskloom.operators.reshape import union_by_name
from riskloom.sources.editions import resolve_latest_version, new_edition
from riskloom.sources.schemas import APPLICATION_TABLES, SCHEMAS, SOURCE_SCHEMAS

log = logging.getLogger(__name__)

MAX_LOGGED_ROWS = 50


def read_stored(
    spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the latest version of table ``name`` in ``folder``, using its stored schema by default."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(resolve_latest_version(spark, f"{folder}/{name}"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return read_stored(spark, data_dir, f"{name}.parquet", SCHEMAS[name])


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, inferring the schema from its files."""
    return read_stored(spark, data_dir, f"{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = SOURCE_SCHEMAS
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by name. Defaults to all eight source tables."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training applicants, whose target is known."""
    return read_table(spark, data_dir, "application_train")


def read_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled applicants to be scored."""
    return read_table(spark, data_dir, "application_test")


def read_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all applicants. The target is null for unlabelled rows."""
    return union_by_name(read_tables(spark, data_dir, APPLICATION_TABLES).values())


def require_declared_columns(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if a stored table is missing a declared column, which would otherwise be read as all nulls."""
    stored_columns = {
        column.lower() for column in read_raw_table(spark, data_dir, name).columns
    }
    if missing_columns := [
        column for column in SCHEMAS[name].names if column not in stored_columns
    ]:
        raise DataQualityError(f"{name} lacks the declared columns {missing_columns}")


def write_table(
    frame: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write table ``name`` to ``folder``, replacing any previous run's output, and read it back."""
    with new_edition(frame.sparkSession, f"{folder}/{name}") as path:
        frame.write.options(**(options or {})).parquet(
            path, partitionBy=list(partition_by)
        )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_if_requested(
    frame: DataFrame, output_dir: str | None, name: str
) -> DataFrame:
    """Write the table and read it back if ``output_dir`` is set; otherwise return ``frame`` unchanged."""
    return frame if output_dir is None else write_table(frame, output_dir, name)


def write_report(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a report table, such as model metrics, and log its first rows."""
    report_df = write_table(frame, folder, name)
    if log.isEnabledFor(logging.INFO):
        preview = (
            report_df.orderBy(*report_df.columns[:3]).limit(MAX_LOGGED_ROWS).toPandas()
        )
        log.info("%s:\n%s", name, preview.to_string(index=False))
    return report_df
