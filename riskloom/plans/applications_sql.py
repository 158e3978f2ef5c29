"""Reference SQL for the application preprocessing jobs."""

from riskloom.plans.shared_sql import (
    APPLICANTS,
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
    known,
    unpivot_categorical_sql,
    level_counts_sql,
    unpivot_numeric_sql,
)


def _levels_with_nan(source: str) -> str:
    unpivoted_sql = unpivot_categorical_sql(
        source, APPLICATION_STRING_COLUMNS, "sk_id_curr"
    )
    return f"(SELECT * REPLACE (coalesce(level, 'nan') AS level) FROM {unpivoted_sql})"


def _select_all_applicants(template: str, columns: list[str]) -> str:
    select_list = ", ".join(
        f"{template.format(name=name, value=known(name))} AS {name}" for name in columns
    )
    return f"SELECT sk_id_curr, {select_list} FROM {APPLICANTS}"


_TRAINING_LEVELS = _levels_with_nan("application_train")
_JOINT_LEVELS = f"""(
    SELECT column_name, unnest([level, 'nan']) AS level FROM {_levels_with_nan(APPLICANTS)})"""

CLEANED_CATEGORIES = f"""
SELECT
    sk_id_curr,
    name_contract_type,
    CASE WHEN name_type_suite NOT IN ('Other_A', 'Other_B') THEN name_type_suite ELSE 'Other' END AS name_type_suite,
    name_income_type,
    name_education_type,
    name_housing_type,
    CASE
        WHEN name_income_type = 'Unemployed' THEN 'Unemployed'
        WHEN occupation_type IS NOT NULL THEN occupation_type
        WHEN name_income_type = 'Pensioner' THEN 'Pensioner'
        ELSE 'Laborers'
    END AS occupation_type,
    organization_type,
    CASE WHEN housetype_mode = 'block of flats' THEN housetype_mode ELSE 'not block of flats' END AS housetype_mode,
    coalesce(wallsmaterial_mode, 'Unknown') AS wallsmaterial_mode,
    coalesce(emergencystate_mode, 'Unknown') AS emergencystate_mode
FROM {APPLICANTS}
"""

_CLEANED_CELLS = unpivot_categorical_sql(
    "cleaned",
    [name for name in APPLICATION_STRING_COLUMNS if name != "fondkapremont_mode"],
    "sk_id_curr",
)

CLEANED_CATEGORY_FLAGS = f"""
WITH cleaned AS ({CLEANED_CATEGORIES})
SELECT sk_id_curr, feature, value::INTEGER AS flag FROM {level_counts_sql(_CLEANED_CELLS)}
"""

JOINT_ENCODING = f"""
SELECT sk_id_curr, feature, (target IS NOT NULL)::INTEGER AS is_train_orig, target, value
FROM (
    SELECT sk_id_curr, column_name AS feature, value FROM {unpivot_numeric_sql(APPLICANTS, APPLICATION_NUMERIC_COLUMNS, "sk_id_curr")}
    UNION ALL FROM {level_counts_sql(_levels_with_nan(APPLICANTS), _JOINT_LEVELS)}
)
JOIN {APPLICANTS} USING (sk_id_curr)
"""

TRAINING_LEVEL_FLAGS = f"""
WITH levels AS (
    SELECT column_name, level, row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS place
    FROM (SELECT DISTINCT column_name, level FROM {_TRAINING_LEVELS})
)
SELECT
    sk_id_curr,
    column_name,
    coalesce(place, k, 0)::INTEGER AS flag_index,
    (coalesce(k, 0) + 1)::INTEGER AS n_flags,
    place IS NULL AS is_unseen
FROM {_levels_with_nan("application_test")}
LEFT JOIN levels USING (column_name, level)
LEFT JOIN (SELECT column_name, count(*) AS k FROM levels GROUP BY ALL) USING (column_name)
"""

UNSEEN_LEVELS = f"""
SELECT column_name, level, count(*) AS n
FROM {_levels_with_nan("application_test")} ANTI JOIN {_TRAINING_LEVELS} USING (column_name, level)
GROUP BY ALL
"""

BASELINE_FEATURES = f"""
WITH numbers AS (
    SELECT column_name, avg(value) AS mean, min(value) AS low, max(value) AS high
    FROM {unpivot_numeric_sql("application_train", APPLICATION_NUMERIC_COLUMNS)}
    GROUP BY ALL HAVING 5 * count(value) >= 4 * count(*)
), categories AS (
    SELECT column_name FROM {unpivot_categorical_sql("application_train", APPLICATION_STRING_COLUMNS)}
    GROUP BY ALL HAVING 5 * count(level) >= 4 * count(*)
), levels AS (FROM {_TRAINING_LEVELS} SEMI JOIN categories USING (column_name))
SELECT sk_id_curr, column_name AS feature, (coalesce(value, mean) - low) / if(high > low, high - low, 1) AS value
FROM {unpivot_numeric_sql(APPLICANTS, APPLICATION_NUMERIC_COLUMNS, "sk_id_curr")} JOIN numbers USING (column_name)
UNION ALL FROM {level_counts_sql(_levels_with_nan(APPLICANTS), "levels")}
"""

MODE_IMPUTED = _select_all_applicants(
    """coalesce({name}, (
        SELECT {name} FROM application_train WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1))""",
    APPLICATION_STRING_COLUMNS,
)

MEAN_IMPUTED = _select_all_applicants(
    """if((SELECT count({value}) FROM application_train) = 0, NULL,
        coalesce({value}, (SELECT avg({value}) FROM application_train)))""",
    APPLICATION_NUMERIC_COLUMNS,
)

MIN_MAX_SCALED = _select_all_applicants(
    """({value} - (SELECT min({value}) FROM application_train))
        / (SELECT coalesce(nullif(max({value}) - min({value}), 0), 1) FROM application_train)""",
    APPLICATION_NUMERIC_COLUMNS,
)
