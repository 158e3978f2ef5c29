"""Reference SQL for the profiling jobs."""

from riskloom.plans.shared_sql import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
    known,
    unpivot_categorical_sql,
    missing_as_null,
    string_column_names,
    union,
)
from riskloom.sources.schemas import SOURCE_SCHEMAS

_ALL_COLUMNS = [
    (table, name) for table, schema in SOURCE_SCHEMAS.items() for name in schema.names
]

COLUMN_COUNTS = union(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
        count({missing_as_null(table, name)}) AS n_values, count(DISTINCT {missing_as_null(table, name)}) AS n_distinct FROM {table}"""
    for table, name in _ALL_COLUMNS
)

MISSING_SHARES = f"""
SELECT
    table_name,
    column_name,
    n_rows,
    (count(*) OVER (PARTITION BY table_name))::INTEGER AS n_columns,
    n_rows - n_values AS n_missing,
    n_missing / nullif(n_rows, 0) AS missing_share,
    coalesce(missing_share > 0.2, false) AS over_fifth,
    coalesce(missing_share > 0.5, false) AS over_half
FROM ({COLUMN_COUNTS})
"""

DISTINCT_IDS_AND_SCORES = f"""
SELECT * EXCLUDE (n_values) FROM ({COLUMN_COUNTS}) WHERE regexp_matches(column_name, '^(sk_id|ext_source)_')
"""

MISSING_BY_BLOCK = union(
    f"""SELECT '{table}' AS table_name, floor({SOURCE_SCHEMAS[table].names[0]} / 1000)::BIGINT AS id_block,
        '{name}' AS column_name, count(*) AS n_rows, avg(({missing_as_null(table, name)} IS NULL)::INTEGER) AS missing_share
    FROM {table} GROUP BY id_block"""
    for table in ("application_train", "bureau")
    for name in SOURCE_SCHEMAS[table].names[1:]
)

_MISSING_FLAGS = union(
    f"SELECT sk_id_curr, '{name}' AS name, {missing_as_null('application_train', name)} IS NULL AS gap FROM application_train"
    for name in APPLICATION_STRING_COLUMNS + APPLICATION_NUMERIC_COLUMNS
)

MISSING_COOCCURRENCE = f"""
WITH gaps AS ({_MISSING_FLAGS})
SELECT
    a.name AS column_a,
    b.name AS column_b,
    count(*) AS n_missing_a,
    count(*) FILTER (b.gap) AS n_missing_both,
    n_missing_both / n_missing_a AS share
FROM gaps a JOIN gaps b USING (sk_id_curr) WHERE a.gap AND a.name <> b.name GROUP BY 1, 2
"""

LEVEL_SHARES = union(
    f"""SELECT '{table}' AS table_name, column_name, level, count(*) AS n, n / (SELECT count(*) FROM {table}) AS share
    FROM {unpivot_categorical_sql(table, string_column_names(table) or ["num_instalment_version"])} GROUP BY column_name, level"""
    for table in SOURCE_SCHEMAS
)

CONDITIONAL_LEVEL_SHARES = union(
    f"""SELECT '{given_col}' AS given_column, {given_col} AS given_level, '{name}' AS column_name, {name} AS level,
        count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY {given_col}) AS share
    FROM application_train GROUP BY {given_col}, {name}"""
    for given_col, name in (
        ("name_income_type", "occupation_type"),
        ("occupation_type", "name_income_type"),
        ("name_housing_type", "wallsmaterial_mode"),
    )
)

HISTORY_SIZES = """
SELECT measure, size, count(*) AS n_keys
FROM (
    SELECT 'previous_per_applicant' AS measure, count(*) AS size FROM previous_application
    WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
    UNION ALL
    SELECT 'accepted_per_applicant', count(*) FROM previous_application
    WHERE sk_id_curr IS NOT NULL AND name_contract_status IN ('Approved', 'Unused offer') GROUP BY sk_id_curr
    UNION ALL
    SELECT 'months_per_loan', count(*) FROM bureau_balance GROUP BY sk_id_bureau
)
GROUP BY ALL
"""

DESCRIBED_COLUMNS = f"""
SELECT column_name, n_missing, coalesce(is_match, false) AS matches_search, description, special
FROM (SELECT column_name, n_missing FROM ({MISSING_SHARES}) WHERE table_name = 'application_train')
FULL JOIN (
    SELECT *, contains(column_name, 'material') AS is_match FROM column_descriptions WHERE table_name = 'application'
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY column_name)
) USING (column_name)
WHERE n_missing > 0 OR is_match
"""

FUTURE_DUE_DATES = f"""
SELECT days_first_due, name_contract_type, count(*) AS n, count(*) / max(n_of_type) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY name_contract_type) AS n_of_type FROM previous_application)
WHERE {known("days_first_due")} > 0 GROUP BY 1, 2
"""

INCOME_EXTREMES = f"""
SELECT sk_id_curr, position, income AS amt_income_total, position <= 20 AS in_head, position > n - 10 AS in_tail
FROM (
    SELECT *, row_number() OVER (ORDER BY income DESC NULLS LAST, sk_id_curr) AS position, count(*) OVER () AS n
    FROM (SELECT sk_id_curr, {known("amt_income_total")} AS income FROM application_train)
)
WHERE in_head OR in_tail
"""
