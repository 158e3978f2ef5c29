"""SQL fragments shared by the jobs' SQL definitions. Each table is exposed as a view of the same name."""

from __future__ import annotations

from collections.abc import Iterable

from riskloom.sources.schemas import ID_COLUMNS, SCHEMAS, TARGET

APPLICANTS = "(FROM application_train UNION ALL BY NAME FROM application_test)"


def numeric_column_names(table: str) -> list[str]:
    """Return the names of a table's numeric columns, excluding IDs and the target."""
    return [
        name
        for name in SCHEMAS[table].names
        if name not in (*ID_COLUMNS, TARGET, *string_column_names(table))
    ]


def string_column_names(table: str) -> list[str]:
    """Return the names of a table's string columns."""
    return [
        field.name for field in SCHEMAS[table] if field.dataType.typeName() == "string"
    ]


def known(column: str) -> str:
    """Build SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nullif({column}::DOUBLE, 'NaN'::DOUBLE)"


def missing_as_null(table: str, column: str) -> str:
    """Build SQL that normalizes a column's missing values to null, preserving its type."""
    return (
        known(column)
        if SCHEMAS[table][column].dataType.typeName() == "double"
        else column
    )


def union(queries: Iterable[str]) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def unpivot_numeric_sql(
    source: str, columns: Iterable[str], passthrough: str = ""
) -> str:
    """Build a subquery that unpivots to ``column_name``, ``value`` and the ``passthrough`` columns, keeping nulls."""
    selects = (
        f"SELECT '{name}' AS column_name, {known(name)} AS value, {passthrough} FROM {source}"
        for name in columns
    )
    return f"({union(selects)})"


def unpivot_categorical_sql(
    source: str, columns: Iterable[str], passthrough: str = ""
) -> str:
    """Build a subquery that unpivots to ``column_name``, ``level`` and the ``passthrough`` columns, keeping nulls."""
    selects = (
        f"SELECT '{name}' AS column_name, {name}::VARCHAR AS level, {passthrough} FROM {source}"
        for name in columns
    )
    return f"({union(selects)})"


def correlation(x: str, y: str) -> str:
    """Build SQL for the correlation over non-null pairs, yielding null if either column is constant over them."""
    variance_check = "count(DISTINCT {0}) FILTER ({1} IS NOT NULL) > 1"
    return f"CASE WHEN {variance_check.format(x, y)} AND {variance_check.format(y, x)} THEN corr({x}, {y}) END"


def rollup_statistics_sql(unpivoted: str, group_keys: str) -> str:
    """Build a long-format subquery of aggregates by ``group_keys``, suffixing each column name with its statistic."""
    return f"""(
    SELECT {group_keys}, column_name || '_' || unnest(['mean', 'sum', 'min', 'max']) AS column_name, unnest(four) AS value
    FROM (
        SELECT {group_keys}, column_name, [avg(value), coalesce(sum(value), 0), min(value), max(value)] AS four
        FROM {unpivoted} WHERE sk_id_curr IS NOT NULL GROUP BY ALL
    ))"""


def level_counts_sql(unpivoted: str, levels: str | None = None) -> str:
    """Build a subquery of per-applicant category counts as ``feature`` and ``value``, including zero counts.

    The category levels come from ``levels`` if given, otherwise from ``unpivoted``.
    """
    return f"""(
    SELECT sk_id_curr, feature, coalesce(n, 0)::DOUBLE AS value
    FROM (
        SELECT sk_id_curr,
               unnest((SELECT list(DISTINCT column_name || '_' || level) FROM {levels or unpivoted})) AS feature
        FROM (SELECT DISTINCT sk_id_curr FROM {unpivoted} WHERE sk_id_curr IS NOT NULL)
    )
    LEFT JOIN (SELECT sk_id_curr, column_name || '_' || level AS feature, count(*) AS n FROM {unpivoted} GROUP BY ALL)
    USING (sk_id_curr, feature)
    WHERE feature IS NOT NULL)"""


APPLICATION_NUMERIC_COLUMNS = numeric_column_names("application_test")
APPLICATION_STRING_COLUMNS = string_column_names("application_test")
