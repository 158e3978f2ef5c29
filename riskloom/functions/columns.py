"""Column selection by type and missing-value handling. "Missing" always means null or NaN.

Feature tables have hundreds of columns, and every ``Column`` method is a call into the JVM. Long
expression lists are therefore built as SQL strings, using ``quoted`` for identifiers and
``sql_literal`` for values.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

FLOATING_TYPES = ("float", "double")


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier. It may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | float) -> str:
    """Render a value as a SQL literal. Strings are hex-encoded so quotes and ``${...}`` in them are never parsed."""
    return (
        f"string(X'{value.encode().hex()}')"
        if isinstance(value, str)
        else f"double('{float(value)!r}')"
    )


def column(name: str) -> Column:
    """Return the column with exactly this name."""
    return F.expr(quoted(name))


def as_double_sql(name: str) -> str:
    """Return SQL that casts a column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(name)}), NULL)"


def number(name: str) -> Column:
    """Cast a column to double and replace NaN with null."""
    return F.expr(as_double_sql(name))


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def string_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the string column names in schema order. All string columns are treated as categorical."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in exclude
    ]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all columns. Spark treats NaN as non-null and greater than any other number."""
    return df.selectExpr(
        *(
            (
                f"{as_double_sql(name)} AS {quoted(name)}"
                if dtype in FLOATING_TYPES
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array of doubles without a JVM call per element."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def string_array(values: Iterable[str]) -> Column:
    """Build a constant array of strings without a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")
