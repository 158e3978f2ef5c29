"""Reference SQL for the correlation jobs."""

from riskloom.plans.shared_sql import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
    correlation,
    unpivot_categorical_sql,
    unpivot_numeric_sql,
)

PAIRWISE_CORRELATIONS = f"""
WITH cells AS {unpivot_numeric_sql("application_train", ["target", *APPLICATION_NUMERIC_COLUMNS], "sk_id_curr")}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n,
    {correlation("a.value", "b.value")} AS r
FROM cells a JOIN cells b USING (sk_id_curr) GROUP BY 1, 2
"""

NUMERIC_DEFAULT_CORRELATIONS = f"""
SELECT *, (row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, column_name))::INTEGER AS rank,
    rank <= 20 AS in_top
FROM (
    SELECT column_name, count(value) AS n, n < count(*) / 2 AS mostly_missing, {correlation("value", "target")} AS r
    FROM {unpivot_numeric_sql("application_train", APPLICATION_NUMERIC_COLUMNS, "target")} GROUP BY column_name
)
"""

LEVEL_DEFAULT_CORRELATIONS = f"""
WITH cells AS {unpivot_categorical_sql("application_train", APPLICATION_STRING_COLUMNS, "target")}
SELECT column_name, level, sum(flag)::BIGINT AS n, avg(target) FILTER (flag = 1) AS default_rate,
    {correlation("flag", "target")} AS r
FROM (
    SELECT column_name, levels.level, target, (cells.level IS NOT DISTINCT FROM levels.level)::INTEGER AS flag
    FROM (SELECT column_name, level FROM cells UNION SELECT column_name, NULL FROM cells) levels
    JOIN cells USING (column_name)
)
GROUP BY column_name, level
"""

MISSINGNESS_DEFAULT_CORRELATIONS = f"""
SELECT *, (row_number() OVER (ORDER BY round(abs(r), 9) DESC, feature))::INTEGER AS rank
FROM (
    SELECT column_name || '_is_null' AS feature, count(*) AS n, {correlation("(value IS NULL)::INTEGER", "target")} AS r
    FROM {unpivot_numeric_sql("application_train", APPLICATION_NUMERIC_COLUMNS, "target")} GROUP BY column_name
)
WHERE r IS NOT NULL
"""
