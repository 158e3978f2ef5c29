"""Reference SQL for the external score jobs."""

from riskloom.plans.shared_sql import known, unpivot_numeric_sql, union
from riskloom.sources.schemas import EXTERNAL_SCORES

_SCORES = f"""(
    SELECT column_name AS source, sk_id_curr, value, 1 - value AS risk, if(value IS NULL, NULL, target) AS target
    FROM {unpivot_numeric_sql("application_train", EXTERNAL_SCORES, "sk_id_curr, target")})"""

RANK_AUC = f"""
SELECT source, count(value) AS n, count(*) FILTER (target = 1) AS n_defaults,
    (sum(mid_rank * target) - n_defaults * (n_defaults + 1) / 2) / nullif(n_defaults * (n - n_defaults), 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY source ORDER BY value DESC NULLS LAST)
        + (count(*) OVER (PARTITION BY source, value) - 1) / 2 AS mid_rank
    FROM {_SCORES}
)
GROUP BY source
"""

TRAPEZOID_AUC = f"""
WITH points AS (
    SELECT source, i, count(value) AS n, avg(flagged) FILTER (target = 0) AS x, avg(flagged) FILTER (target = 1) AS y
    FROM (
        SELECT *, (i = 0 OR (i < 199 AND risk > i / 199))::INTEGER AS flagged
        FROM (SELECT *, unnest(range(200)) AS i FROM {_SCORES})
    )
    GROUP BY ALL
)
SELECT a.source, a.n, sum((a.x - b.x) * (a.y + b.y) / 2) AS auc
FROM points a JOIN points b ON a.source = b.source AND a.i + 1 = b.i GROUP BY ALL
"""

MEAN_LOG_LOSS = f"""
SELECT source, count(value) AS n, avg(-target * ln(p) - (1 - target) * ln(1 - p)) AS log_loss
FROM (SELECT *, least(greatest(risk, 1e-7), 1 - 1e-7) AS p FROM {_SCORES}) GROUP BY source
"""

CALIBRATION_BINS = f"""
WITH scores AS (FROM {_SCORES} WHERE value IS NOT NULL),
edges AS (
    SELECT source, [
        sorted[k * last // 10 + 1]
            + (k * last % 10) / 10 * (sorted[(k * last + 9) // 10 + 1] - sorted[k * last // 10 + 1])
        FOR k IN range(1, 10)
    ] AS edges
    FROM (SELECT source, list(risk ORDER BY risk) AS sorted, count(*) - 1 AS last FROM scores GROUP BY source)
)
SELECT source, bin, count(*) AS n, avg(risk) AS mean_score, avg(target) AS default_rate
FROM (SELECT *, len([edge FOR edge IN edges IF edge <= risk])::INTEGER AS bin FROM scores JOIN edges USING (source))
GROUP BY ALL
"""

SATURATED_SCORES = f"""
SELECT source, sk_id_curr, max_score, count(*) OVER (PARTITION BY source) AS n_at_max, n_at_max / n AS share
FROM (
    SELECT *, max(value) OVER own AS max_score, count(value) OVER own AS n
    FROM {_SCORES} WINDOW own AS (PARTITION BY source)
)
WHERE value = max_score
"""

_PREDICTORS = {
    "mean": f"(SELECT avg({known('ext_source_1')}) FROM application_train)",
    "ext_source_2": known("ext_source_2"),
    "ext_source_3": known("ext_source_3"),
}

IMPUTATION_ERRORS = union(
    f"""SELECT '{name}' AS predictor, count(miss) AS n, avg(miss * miss) AS mse, avg(abs(miss)) AS mae
    FROM (SELECT {sql} - {known("ext_source_1")} AS miss FROM application_train)"""
    for name, sql in _PREDICTORS.items()
)
