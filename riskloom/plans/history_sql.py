"""Reference SQL for the jobs on the lender's history tables."""

from riskloom.plans.shared_sql import (
    rollup_statistics_sql,
    known,
    unpivot_categorical_sql,
    level_counts_sql,
    unpivot_numeric_sql,
    numeric_column_names,
    string_column_names,
    union,
)

_STATISTICS = {
    "mean": "avg({})",
    "sum": "coalesce(sum({}), 0)",
    "min": "min({})",
    "max": "max({})",
}


def _long_features_sql(table: str, prefix: str, per_loan_first: bool) -> str:
    values_sql = unpivot_numeric_sql(
        table, numeric_column_names(table), "sk_id_curr, sk_id_prev"
    )
    if per_loan_first:
        values_sql = rollup_statistics_sql(values_sql, "sk_id_curr, sk_id_prev")
    statistics_sql = rollup_statistics_sql(values_sql, "sk_id_curr")
    queries = [
        f"SELECT sk_id_curr, '{prefix}' || column_name AS feature, value FROM {statistics_sql}"
    ]
    if string_column_names(table):
        counts_sql = level_counts_sql(
            unpivot_categorical_sql(table, string_column_names(table), "sk_id_curr")
        )
        count_prefix = "count_count_" if per_loan_first else "count_"
        queries.append(
            f"SELECT sk_id_curr, '{prefix}{count_prefix}' || feature, value FROM {counts_sql}"
        )
    return union(queries)


PREVIOUS_APPLICATION_FEATURES = _long_features_sql(
    "previous_application", "previous_", per_loan_first=False
)
POS_CASH_FEATURES = _long_features_sql(
    "pos_cash_balance", "pos_cash_", per_loan_first=True
)
CREDIT_CARD_FEATURES = _long_features_sql(
    "credit_card_balance", "credit_card_", per_loan_first=True
)
_INSTALLMENT_ROWS = _long_features_sql(
    "installments_payments", "installments_", per_loan_first=True
)

_PER_LOAN = {
    f"{name}_{statistic}": sql.format(known(name))
    for name in numeric_column_names("installments_payments")
    for statistic, sql in _STATISTICS.items()
}
_PER_APPLICANT = {
    f"{name}_{statistic}": sql.format(name)
    for name in _PER_LOAN
    for statistic, sql in _STATISTICS.items()
}

INSTALLMENT_FEATURES = f"""
SELECT sk_id_curr, {", ".join(f"{sql} AS installments_{name}" for name, sql in _PER_APPLICANT.items())}
FROM (
    SELECT sk_id_curr, {", ".join(f"{sql} AS {name}" for name, sql in _PER_LOAN.items())}
    FROM installments_payments WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr, sk_id_prev
)
GROUP BY sk_id_curr
"""

ALL_HISTORY_FEATURES = f"""
WITH found AS ({union([PREVIOUS_APPLICATION_FEATURES, _INSTALLMENT_ROWS, POS_CASH_FEATURES, CREDIT_CARD_FEATURES])})
SELECT sk_id_curr, feature, value
FROM (
    SELECT sk_id_curr, unnest((SELECT list(DISTINCT feature) FROM found)) AS feature
    FROM (SELECT DISTINCT sk_id_curr FROM found)
)
LEFT JOIN found USING (sk_id_curr, feature)
"""

LOAN_APPLICANT_IDS = """
SELECT *, row_number() OVER (ORDER BY sk_id_prev, sk_id_curr) AS comb_id
FROM (SELECT DISTINCT sk_id_prev, sk_id_curr FROM installments_payments WHERE sk_id_curr IS NOT NULL)
"""

EXPOSURE_SUMMARY = """
SELECT * FROM (
    SELECT sk_id_curr, coalesce(sum(nullif(amt_credit_debt, 'NaN')), 0) AS sum_amt_credit_debt FROM bureau GROUP BY 1
) JOIN (
    SELECT sk_id_curr, avg(nullif(amt_credit, 'NaN')) AS mean_amt_credit FROM previous_application GROUP BY 1
) USING (sk_id_curr) JOIN (
    SELECT sk_id_curr, min(days_instalment) AS min_days_instalment FROM installments_payments GROUP BY 1
) USING (sk_id_curr) JOIN (
    SELECT sk_id_curr, max(days_past_due) AS max_days_past_due FROM pos_cash_balance GROUP BY 1
) USING (sk_id_curr)
"""
