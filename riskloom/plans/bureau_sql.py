"""Reference SQL for the bureau jobs."""

from riskloom.plans.shared_sql import (
    APPLICANTS,
    rollup_statistics_sql,
    known,
    unpivot_categorical_sql,
    level_counts_sql,
    unpivot_numeric_sql,
    numeric_column_names,
    string_column_names,
)

_LOAN_COLUMNS = {
    **{
        f"total_status_{status.lower()}": f"count(*) FILTER (status = '{status}')"
        for status in "012345CX"
    },
    "month_count": "count(*)",
    **{
        f"latest_status_{status.lower()}": f"max(if(is_latest AND status = '{status}', 1, 0))"
        for status in "012345CX"
    },
    "age_of_latest_bureau_loan_status": "-max(months_balance)",
    "latest_in_arrears": "max(if(is_latest AND status IN ('2', '3', '4', '5'), 1, 0))",
    "latest_in_default": "max(if(is_latest AND status IN ('4', '5'), 1, 0))",
}

LATEST_REPORTS = """
SELECT * FROM bureau_balance QUALIFY rank() OVER (PARTITION BY sk_id_bureau ORDER BY months_balance DESC) = 1
"""

LOAN_STATUSES = f"""
SELECT sk_id_bureau, {", ".join(f"{sql} AS bureau_balance_{name}" for name, sql in _LOAN_COLUMNS.items())}
FROM (SELECT *, months_balance = max(months_balance) OVER (PARTITION BY sk_id_bureau) AS is_latest FROM bureau_balance)
GROUP BY sk_id_bureau
"""

_NUMERIC_COLUMNS = [
    *numeric_column_names("bureau"),
    *(f"bureau_balance_{name}" for name in _LOAN_COLUMNS),
]
_CATEGORICAL_COLUMNS = [*string_column_names("bureau"), "credit_type_category"]

BUREAU_FEATURES = f"""
WITH loans AS (
    SELECT *,
        CASE WHEN credit_type IN (
            'Consumer credit', 'Credit card', 'Car loan', 'Mortgage', 'Microloan', 'Loan for business development'
        ) THEN credit_type ELSE 'Other' END AS credit_type_category
    FROM bureau LEFT JOIN ({LOAN_STATUSES}) USING (sk_id_bureau)
)
SELECT sk_id_curr, 'bureau_' || column_name AS feature, value
FROM {rollup_statistics_sql(unpivot_numeric_sql("loans", _NUMERIC_COLUMNS, "sk_id_curr"), "sk_id_curr")}
UNION ALL
SELECT sk_id_curr, 'bureau_count_' || feature, value
FROM {level_counts_sql(unpivot_categorical_sql("loans", _CATEGORICAL_COLUMNS, "sk_id_curr"))}
"""

ARREARS_SUMMARY = f"""
SELECT * FROM (SELECT sk_id_curr FROM {APPLICANTS})
LEFT JOIN (
    SELECT
        sk_id_curr,
        count(*) AS n_loans,
        count(bureau_balance_month_count) AS n_reported,
        count(*) FILTER (bureau_balance_latest_in_arrears = 1) AS n_in_arrears,
        count(*) FILTER (bureau_balance_latest_in_default = 1) AS n_in_default,
        coalesce(sum({known("amt_credit_debt")}) FILTER (bureau_balance_latest_in_arrears = 1), 0) AS debt_in_arrears
    FROM bureau LEFT JOIN ({LOAN_STATUSES}) USING (sk_id_bureau)
    GROUP BY sk_id_curr
) USING (sk_id_curr)
"""
