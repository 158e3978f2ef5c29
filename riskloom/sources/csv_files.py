"""Read and write standard CSV: a header row, comma delimiters, and quotes escaped by doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.columns import nan_to_null
from riskloom.operators.checks import report_violations
from riskloom.operators.small_tables import broadcast_if_small
from riskloom.sources.editions import resolve_latest_version, new_edition
from riskloom.sources.schemas import APPLICANT_ID, SUBMISSION_SCHEMA, TARGET

SUBMISSION = "submission"

DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    encoding: str = "UTF-8",
    multiline: bool = True,
    check_header: bool = True,
) -> DataFrame:
    """Read a CSV file or folder, treating empty fields and numeric ``NaN`` values as null.

    The read fails on a malformed record or a header that does not match ``schema`` (ignoring case).
    Without a schema, types are inferred in an extra pass. Files are not splittable in multiline mode,
    so use ``read_large_csv`` for very large ones. In files with CRLF line endings, Spark converts
    CRLF inside a field to LF.
    """
    reader = spark.read.options(
        **DIALECT,
        encoding=encoding,
        multiLine=multiline,
        enforceSchema=not check_header,
        mode="FAILFAST",
    )
    return nan_to_null(
        reader.csv(
            resolve_latest_version(spark, path), schema, inferSchema=schema is None
        )
    )


def read_large_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read UTF-8 CSV files of any size, splitting each across tasks and preserving line breaks in quoted fields.

    A line with an odd number of quotes opens or closes a multiline field. A first pass counts those lines per
    file block to determine whether each block starts mid-record. Without multiline fields, the lines are not shuffled.
    The read fails on a header that does not exactly match ``schema``, an unclosed quote or a malformed record.
    """
    header = ",".join(schema.names)
    value = F.col("value")
    lines = spark.read.text(resolve_latest_version(spark, path), lineSep="\n").select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        (
            (F.octet_length(value) - F.octet_length(F.replace(value, F.lit('"')))) % 2
        ).alias("odd"),
    )
    is_header = (F.col("block") == 0) & (
        F.regexp_replace(value, '^\ufeff|"|\r$', "") == header
    )
    block_stats = lines.groupBy("file", "block").agg(
        F.sum("odd").alias("odd"), F.min_by(is_header, "line").alias("headed")
    )
    block_stats = broadcast_if_small(block_stats)
    file_checks = block_stats.groupBy("file").agg(
        F.max("headed").alias("headed"), (F.sum("odd") % 2 == 0).alias("closed")
    )
    report_violations(
        file_checks.filter("NOT (headed AND closed)"),
        f"CSV files need the header {header} and closed quotes",
    )

    records = (
        lines
        if block_stats.filter("odd > 0").isEmpty()
        else _merge_multiline_records(lines, block_stats)
    )
    options = {
        name: str(setting)
        for name, setting in (DIALECT | {"header": False, "mode": "FAILFAST"}).items()
    }
    text = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    fields = F.from_csv(text, schema.toDDL(), options)
    return nan_to_null(
        records.filter(~is_header & ~value.isin("", "\r")).select(
            F.inline(F.array(fields))
        )
    )


def _merge_multiline_records(lines: DataFrame, block_stats: DataFrame) -> DataFrame:
    """Merge physical lines into complete CSV records.

    Among a file's lines with an odd quote count, the n-th multiline record starts at line 2n - 1 and ends at line 2n.
    """
    n_odd_before_block = F.sum("odd").over(
        Window.partitionBy("file").orderBy("block")
    ) - F.col("odd")
    block_offsets = broadcast_if_small(
        block_stats.select("file", "block", n_odd_before_block.alias("earlier"))
    )
    n_odd = F.col("earlier") + F.sum("odd").over(
        Window.partitionBy("file", "block").orderBy("line")
    )
    lines_with_counts = lines.join(block_offsets, ["file", "block"]).withColumn(
        "n_odd", n_odd
    )
    is_single_line = (F.col("odd") == 0) & (F.col("n_odd") % 2 == 0)
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    multiline_groups = lines_with_counts.filter(~is_single_line).groupBy(
        "file", F.expr("(n_odd + 1) div 2")
    )
    merged_records = multiline_groups.agg(
        F.min("block").alias("block"),
        F.array_join(sorted_lines["value"], "\n").alias("value"),
    )
    return (
        lines_with_counts.filter(is_single_line)
        .select("block", "value")
        .unionByName(merged_records.select("block", "value"))
    )


def write_csv(df: DataFrame, folder: str, name: str, encoding: str = "UTF-8") -> str:
    """Write CSV part files, each with a header, under ``name`` in a job's folder, and return the output path."""
    with new_edition(df.sparkSession, f"{folder}/{name}") as path:
        df.write.options(**DIALECT, encoding=encoding).csv(path)
    return path


def write_submission(
    scores: DataFrame, folder: str, probability_col: str = "probability"
) -> str:
    """Write applicant probabilities to ``submission`` in a job's folder, and return the output path."""
    return write_csv(
        scores.select(APPLICANT_ID, F.col(probability_col).alias(TARGET)),
        folder,
        SUBMISSION,
    )


def read_submission(
    spark: SparkSession, path: str, probability_col: str = "probability"
) -> DataFrame:
    """Read a submission file, renaming its target column to ``probability_col``."""
    return read_csv(spark, path, SUBMISSION_SCHEMA, multiline=False).withColumnRenamed(
        TARGET, probability_col
    )
