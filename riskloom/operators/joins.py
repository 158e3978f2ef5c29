"""Multi-table joins, latest-row selection and deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import quoted


def join_all(
    dfs: Sequence[DataFrame],
    key: str,
    how: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join DataFrames on ``key`` from left to right, adding ``suffixes`` to overlapping column names in each join."""

    def join_pair(left: DataFrame, right: DataFrame) -> DataFrame:
        overlapping_cols = [
            name for name in left.columns if name in right.columns and name != key
        ]
        if overlapping_cols:
            left = left.withColumnsRenamed(
                {name: name + suffixes[0] for name in overlapping_cols}
            )
            right = right.withColumnsRenamed(
                {name: name + suffixes[1] for name in overlapping_cols}
            )
        return left.join(right, key, how)

    return reduce(join_pair, dfs)


def get_latest_rows(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return all rows with the maximum ``time_col`` for their key, including ties and duplicates.

    A semi join handles skew better than a ranking window, which needs all of a key's rows in one task. The join
    also partitions by time, and Spark splits any partition that is still too large.
    """
    max_time_df = df.groupBy(*keys).agg(F.max(time_col).alias(time_col))
    return df.join(max_time_df, [*keys, time_col], "left_semi").select(
        *map(quoted, df.columns)
    )


def deduplicate_by_version(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Keep one row per key, with the highest ``version_col``. Partial aggregation reduces rows before the shuffle."""
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.expr(
            f"max_by(struct({', '.join(value_cols)}), {quoted(version_col)}) AS _newest"
        )
    )
    return latest_df.select(*keys, "_newest.*").selectExpr(*map(quoted, df.columns))
