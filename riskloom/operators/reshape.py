"""Union and unpivot DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import as_double_sql, quoted


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union named DataFrames, prepending a ``tag_col`` column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def melt_numeric(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    variable_col: str = "column_name",
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep``, ``variable_col`` and a double ``value``, dropping missing values."""
    value_exprs = [
        F.expr(f"{as_double_sql(name)} AS {quoted(name)}") for name in columns
    ]
    return df.unpivot(
        [quoted(id_col) for id_col in keep], value_exprs, variable_col, "value"
    ).filter("value IS NOT NULL")


def melt_levels(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep``, ``column_name`` and a string ``level``, including nulls."""
    value_exprs = [
        F.expr(f"string({quoted(name)}) AS {quoted(name)}") for name in columns
    ]
    return df.unpivot(
        [quoted(id_col) for id_col in keep], value_exprs, "column_name", "level"
    )
