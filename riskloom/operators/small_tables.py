"""Helpers for moving small tables between the driver and Spark, with row limits on collection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 200_000


class TooManyRowsError(ValueError):
    """Raised when a DataFrame exceeds its row limit."""


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame backed by a local relation, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising ``TooManyRowsError`` instead of truncating if there are more than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooManyRowsError(f"Found more than {max_rows:,} {description}.")
    return rows


def broadcast_if_small(
    summary_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow summary with a broadcast hint. Above ``max_rows``, return it unchanged for a shuffle join."""
    arrow_table = summary_df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return summary_df
    return F.broadcast(
        summary_df.sparkSession.createDataFrame(arrow_table, summary_df.schema)
    )


def fill_missing_groups(
    report_df: DataFrame,
    group_col: str,
    group_names: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Return a report row for each of ``group_names``. Missing groups get zero in ``count_cols`` and null elsewhere."""
    groups_df = create_local_dataframe(
        report_df.sparkSession, [(name,) for name in group_names], f"{group_col} string"
    )
    return groups_df.join(report_df, group_col, "left").fillna(
        0, subset=list(count_cols)
    )
