"""Reference SQL for the data quality checks."""

from riskloom.plans.shared_sql import (
    APPLICANTS,
    APPLICATION_STRING_COLUMNS,
    unpivot_categorical_sql,
    union,
)

_KEYS = {
    "application_train": "sk_id_curr",
    "application_test": "sk_id_curr",
    "bureau": "sk_id_bureau",
    "bureau_balance": "sk_id_bureau, months_balance",
    "previous_application": "sk_id_prev",
    "installments_payments": "sk_id_prev, num_instalment_version, num_instalment_number",
    "pos_cash_balance": "sk_id_prev, months_balance",
    "credit_card_balance": "sk_id_prev, months_balance",
}
_LOAN_RECORDS = ("installments_payments", "pos_cash_balance", "credit_card_balance")
_PARENTS = {
    "bureau_balance": ("bureau", "sk_id_bureau"),
    **dict.fromkeys(
        ("bureau", "previous_application", *_LOAN_RECORDS), (APPLICANTS, "sk_id_curr")
    ),
}

KEY_UNIQUENESS = union(
    f"""SELECT
        '{table}' AS table_name,
        coalesce(sum(n), 0)::BIGINT AS n_rows,
        coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS n_null_rows,
        count(*) FILTER (whole) AS n_keys,
        count(*) FILTER (whole AND n > 1) AS n_repeated_keys,
        n_keys = n_rows AS passed
    FROM (SELECT list_count([{keys}]) = len([{keys}]) AS whole, count(*) AS n FROM {table} GROUP BY {keys})"""
    for table, keys in _KEYS.items()
)

ORPHAN_KEYS = union(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS n_rows
    FROM {table} ANTI JOIN {parent_table} USING ({key}) GROUP BY {key}"""
    for table, (parent_table, key) in _PARENTS.items()
)

KEY_COVERAGE = union(
    f"""SELECT
        '{table}' AS table_name,
        (SELECT count(DISTINCT {key}) FROM {table}) AS n_keys,
        count(DISTINCT {key}) AS n_lost_keys,
        count(*) AS n_lost_rows,
        (SELECT count(*) FROM {parent_table} ANTI JOIN {table} USING ({key})) AS n_bare_parents,
        count(*) = 0 AS passed
    FROM {table} ANTI JOIN {parent_table} USING ({key})"""
    for table, (parent_table, key) in _PARENTS.items()
)

CATEGORY_NULLS = union(
    f"""SELECT
        '{table}' AS table_name,
        column_name,
        count(*) - count(level) AS n_null,
        column_name IN ('name_type_suite', 'occupation_type', 'fondkapremont_mode', 'housetype_mode',
                        'wallsmaterial_mode', 'emergencystate_mode') AS allowed,
        allowed OR n_null = 0 AS passed
    FROM {unpivot_categorical_sql(table, APPLICATION_STRING_COLUMNS)} GROUP BY column_name"""
    for table in ("application_train", "application_test")
)

LOAN_OWNERS = union(
    f"""SELECT '{table}' AS table_name, n_owners, count(*) AS n_loans, n_owners = 1 AS passed
    FROM (SELECT count(DISTINCT sk_id_curr) AS n_owners FROM {table} GROUP BY sk_id_prev) GROUP BY n_owners"""
    for table in _LOAN_RECORDS
)
