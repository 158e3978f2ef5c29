"""Validate and parse raw CSV lines in batch or streaming DataFrames.

Spark's ``from_csv`` repairs malformed quoting, accepts numbers such as ``1.0d``, and gives no
reason for rejecting a record. Ingestion needs strict validation with rejection reasons, so fields
are matched with regular expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructType

from riskloom.functions.columns import string_array

REASON = "reason"

# All quantifiers are possessive, so matching takes linear time and cannot overflow the stack on long lines.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD = rf"\A(?>{_FIELD})(?:,(?>{_FIELD}))*+\z"
_INTEGER = r"\A[+-]?+[0-9]++\z"
_DECIMAL = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_MISSING_TOKENS = ["", "NaN"]


def validate_lines(
    lines: DataFrame, text_col: str, schema: StructType, key_col: str
) -> DataFrame:
    """Add the typed columns of ``schema`` and a rejection ``reason`` that is null for valid lines.

    Header lines are skipped. A line is invalid if it has malformed quoting, the wrong number of
    fields, a missing ``key_col``, or a populated numeric field that is not a finite decimal number.
    """
    line, fields = F.col(text_col), F.col("_fields")
    # Explode a one-element array to block predicate pushdown, so later filters do not re-evaluate the expression.
    records = lines.filter(line != ",".join(schema.names)).withColumn(
        "_fields", F.explode(F.array(_split_fields(line)))
    )
    reason = (
        F.when(fields.isNull(), "broken quoting")
        .when(line == "", "empty line")
        .when(F.size(fields) < len(schema), "too few fields")
        .when(F.size(fields) > len(schema), "too many fields")
        .when(fields[schema.names.index(key_col)].isNull(), f"missing {key_col}")
        .otherwise(
            F.concat(
                F.lit("bad number in "), _first_invalid_numeric_column(fields, schema)
            )
        )
    )
    typed_columns = {
        field.name: F.expr(
            f"try_cast(get(_fields, {position}) AS {field.dataType.simpleString()})"
        )
        for position, field in enumerate(schema)
    }
    return (
        records.withColumn(REASON, F.explode(F.array(reason)))
        .withColumns(typed_columns)
        .drop("_fields")
    )


def _split_fields(line: Column) -> Column:
    """Split a line into an array of fields, with missing values as null. Return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), F.transform(raw_fields, _unquote)
    )
    return F.transform(
        fields, lambda field: F.when(~field.isin(_MISSING_TOKENS), field)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _first_invalid_numeric_column(fields: Column, schema: StructType) -> Column:
    """Return the name of the first numeric column with an invalid non-null value, or null if there is none."""
    numeric_types = {
        index: field.dataType
        for index, field in enumerate(schema)
        if isinstance(field.dataType, NumericType)
    }

    def is_invalid(_name: Column, position: Column) -> Column:
        type_mismatch = F.lit(False)
        for data_type in dict.fromkeys(numeric_types.values()):
            has_type = position.isin(
                [
                    index
                    for index, field_type in numeric_types.items()
                    if field_type == data_type
                ]
            )
            type_mismatch = F.when(
                has_type, ~_is_number(fields[position], data_type)
            ).otherwise(type_mismatch)
        return fields[position].isNotNull() & type_mismatch

    return F.get(F.filter(string_array(schema.names), is_invalid), 0)


def _is_number(text: Column, data_type: NumericType) -> Column:
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return text.rlike(_INTEGER) & value.isNotNull()
    return text.rlike(_DECIMAL) & F.coalesce(F.abs(value) < float("inf"), F.lit(False))
