"""Reference SQL for the distribution jobs."""

from riskloom.plans.shared_sql import (
    APPLICATION_NUMERIC_COLUMNS,
    known,
    unpivot_numeric_sql,
)
from riskloom.sources.schemas import EXTERNAL_SCORES

_QUARTILES = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3"

NUMERIC_SUMMARIES = f"""
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, {_QUARTILES}, max(value) AS max_value
FROM {unpivot_numeric_sql("application_train", ["target", *APPLICATION_NUMERIC_COLUMNS])} GROUP BY ALL
"""

BOX_PLOT_STATISTICS = f"""
WITH cells AS {unpivot_numeric_sql("application_train", ["amt_income_total", *EXTERNAL_SCORES])}
SELECT column_name, count(value) AS n, q1, median, q3,
    min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM cells JOIN (SELECT column_name, {_QUARTILES} FROM cells GROUP BY ALL) USING (column_name)
)
GROUP BY ALL
"""

SCORE_DENSITIES = f"""
WITH cells AS {unpivot_numeric_sql("application_train", EXTERNAL_SCORES)}
SELECT column_name, point::INTEGER AS point, point / 100 AS x, bandwidth,
    avg(exp(-pow((point / 100 - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM (SELECT *, unnest(range(101)) AS point FROM cells)
JOIN (
    SELECT column_name, if(count(DISTINCT value) > 1, stddev_samp(value) / pow(count(value), 0.2), NULL) AS bandwidth
    FROM cells GROUP BY column_name
) USING (column_name)
GROUP BY ALL
"""

SCORE_GRID = f"""
SELECT *, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT least(greatest(floor(32 * ext_source_2), 0), 31)::INTEGER AS bin_x,
           least(greatest(floor(32 * ext_source_1), 0), 31)::INTEGER AS bin_y
    FROM application_train WHERE {known("ext_source_1")} IS NOT NULL AND {known("ext_source_2")} IS NOT NULL
)
GROUP BY bin_x, bin_y
"""

LOAN_AGES = """
WITH ages AS (
    SELECT -days_first_due AS d, min(-days_first_due) OVER () AS low, max(-days_first_due) OVER () AS high
    FROM previous_application WHERE days_first_due < 0
)
SELECT
    bin::INTEGER AS bin,
    (low + bin * (high - low) / 100) / 365 AS from_years,
    (low + (bin + 1) * (high - low) / 100) / 365 AS to_years,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(100)) AS bin FROM (SELECT DISTINCT low, high FROM ages))
LEFT JOIN (
    SELECT if(high = low, 0, least(floor(100 * (d - low) / nullif(high - low, 0)), 99)) AS bin, count(*) AS n
    FROM ages GROUP BY ALL
) USING (bin)
"""
