"""Reference SQL for the jobs on the full feature table. The random split is tested separately."""

from riskloom.plans.applications_sql import JOINT_ENCODING
from riskloom.plans.bureau_sql import BUREAU_FEATURES
from riskloom.plans.history_sql import ALL_HISTORY_FEATURES
from riskloom.plans.shared_sql import APPLICANTS, correlation, union

_HISTORY_FEATURES = union([BUREAU_FEATURES, ALL_HISTORY_FEATURES])

DATASET_VALUES = f"""
WITH history AS ({_HISTORY_FEATURES})
SELECT sk_id_curr, feature, target, value FROM ({JOINT_ENCODING})
UNION ALL
SELECT sk_id_curr, feature, target, value
FROM (SELECT sk_id_curr, target, unnest((SELECT list(DISTINCT feature) FROM history)) AS feature FROM {APPLICANTS})
LEFT JOIN history USING (sk_id_curr, feature)
"""

TOP_HISTORY_CORRELATIONS = f"""
SELECT feature, (row_number() OVER (ORDER BY round(abs(r), 9) DESC, feature))::INTEGER AS rank, n, r
FROM (
    SELECT feature, count(value) AS n, {correlation("value", "target")} AS r
    FROM ({_HISTORY_FEATURES}) JOIN application_train USING (sk_id_curr) GROUP BY feature
)
WHERE r IS NOT NULL ORDER BY rank LIMIT 20
"""

DENSE_INPUT = f"""
WITH filled AS (
    SELECT sk_id_curr, feature, target,
        coalesce(value, if(
            regexp_matches(feature, '^(bureau|previous|installments|pos_cash|credit_card)_'),
            0,
            avg(value) FILTER (target IS NOT NULL) OVER (PARTITION BY feature)
        )) AS x
    FROM ({DATASET_VALUES})
)
SELECT sk_id_curr, feature, (x - low) / if(high > low, high - low, 1) AS value
FROM filled
JOIN (SELECT feature, min(x) AS low, max(x) AS high FROM filled WHERE target IS NOT NULL GROUP BY ALL) USING (feature)
WHERE low IS NOT NULL
"""
