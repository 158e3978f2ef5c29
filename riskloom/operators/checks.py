"""Data quality checks. Each returns a report with a ``passed`` column; ``enforce_checks`` raises on failures."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import quoted, string_columns
from riskloom.operators.profiling import summarize_columns
from riskloom.operators.reshape import union_by_name
from riskloom.operators.small_tables import fill_missing_groups

log = logging.getLogger(__name__)

MAX_REPORTED_VIOLATIONS = 100


class DataQualityError(ValueError):
    """Raised when an enforced data quality check fails."""


def report_violations(
    violations_df: DataFrame, description: str, strict: bool = True
) -> None:
    """Report the first violating rows, if any. Raise an error if ``strict``, otherwise log a warning."""
    rows = violations_df.limit(MAX_REPORTED_VIOLATIONS + 1).collect()
    if not rows:
        return
    details = sorted(
        ", ".join(f"{k}={v!r}" for k, v in row.asDict().items())
        for row in rows[:MAX_REPORTED_VIOLATIONS]
    )
    message = (
        f"{description}: "
        + "; ".join(details)
        + ("; and more" if len(rows) > MAX_REPORTED_VIOLATIONS else "")
    )
    if strict:
        raise DataQualityError(message)
    log.warning(message)


def enforce_checks(
    report_df: DataFrame, description: str, strict: bool = True
) -> DataFrame:
    """Return the report, or raise ``DataQualityError`` if ``strict`` and any check failed."""
    if strict:
        report_violations(report_df.filter("NOT passed").drop("passed"), description)
    return report_df


def assert_unique_key(df: DataFrame, key: str, context: str) -> DataFrame:
    """Return ``df`` with a lazy assertion that fails the job on a null or duplicate key.

    The assertion needs no extra pass over the data. After an aggregation or a join on ``key`` it adds no shuffle.
    """
    message = F.format_string(
        "%s needs exactly one row for %s %s", F.lit(context), F.lit(key), key
    )
    is_unique = (F.col("_rows") == 1) & F.col(key).isNotNull()
    counted_df = df.withColumn("_rows", F.count("*").over(Window.partitionBy(key)))
    return counted_df.filter(
        F.when(is_unique, True).otherwise(F.raise_error(message))
    ).drop("_rows")


def check_key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row report on whether ``keys`` are unique. A null in any key column also fails the check."""
    not_null_sql = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    per_key = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return per_key.selectExpr(
        "coalesce(sum(_rows), 0) AS n_rows",
        f"coalesce(sum(_rows) FILTER (WHERE NOT ({not_null_sql})), 0) AS n_null_rows",
        f"count_if({not_null_sql}) AS n_keys",
        f"count_if({not_null_sql} AND _rows > 1) AS n_repeated_keys",
    ).withColumn("passed", F.expr("n_keys = n_rows"))


def count_rows_per_key(
    parent_df: DataFrame, child_dfs: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Return one row per ``key_value``, with ``has_parent`` and a row count column named after each child table.

    All tables are unioned and aggregated together, so the parent table is shuffled only once regardless of the
    number of child tables.
    """
    indexed_dfs = enumerate([*child_dfs.values(), parent_df])
    union_df = union_by_name(
        df.selectExpr(f"{quoted(key)} AS key_value", f"{i} AS source")
        for i, df in indexed_dfs
    )
    return union_df.groupBy("key_value").agg(
        F.expr(
            f"bool_or(source = {len(child_dfs)} AND key_value IS NOT NULL) AS has_parent"
        ),
        *(
            F.expr(f"count_if(source = {i}) AS {quoted(name)}")
            for i, name in enumerate(child_dfs)
        ),
    )


def key_coverage(per_key: DataFrame) -> DataFrame:
    """Count orphan keys, orphan rows and childless parents per child table, from ``count_rows_per_key`` output."""
    metrics = {
        "n_keys": "count_if(n_rows > 0 AND key_value IS NOT NULL)",
        "n_lost_keys": "count_if(n_rows > 0 AND key_value IS NOT NULL AND NOT has_parent)",
        "n_lost_rows": "sum(IF(has_parent, 0, n_rows))",
        "n_bare_parents": "count_if(has_parent AND n_rows = 0)",
    }
    report_df = (
        _unpivot_by_table(per_key)
        .groupBy("table_name")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in metrics.items()))
    )
    filled_df = fill_missing_groups(
        report_df, "table_name", per_key.columns[2:], list(metrics)
    )
    return filled_df.withColumn("passed", F.expr("n_lost_rows = 0"))


def lost_keys(per_key: DataFrame) -> DataFrame:
    """List each child table's orphan keys (including null) and their row counts, from ``count_rows_per_key`` output."""
    return (
        _unpivot_by_table(per_key.filter("NOT has_parent"))
        .filter("n_rows > 0")
        .select("table_name", "key_value", "n_rows")
    )


def _unpivot_by_table(per_key: DataFrame) -> DataFrame:
    return per_key.unpivot(["key_value", "has_parent"], None, "table_name", "n_rows")


def check_single_owner(df: DataFrame, item_col: str, owner_col: str) -> DataFrame:
    """Count items by their number of distinct owners. Only items with exactly one owner pass."""
    per_item_df = df.groupBy(item_col).agg(
        F.count_distinct(owner_col).alias("n_owners")
    )
    counts_df = per_item_df.groupBy("n_owners").agg(F.count("*").alias("n_items"))
    return counts_df.withColumn("passed", F.expr("n_owners = 1"))


def check_categorical_nulls(
    df: DataFrame, nullable_cols: Collection[str] = ()
) -> DataFrame:
    """Count the nulls in each string column. Only ``nullable_cols`` may contain nulls."""
    return (
        summarize_columns(df, string_columns(df), n_null="count_if({} IS NULL)")
        .withColumn("allowed", F.col("column_name").isin(list(nullable_cols)))
        .withColumn("passed", F.expr("allowed OR n_null = 0"))
    )
