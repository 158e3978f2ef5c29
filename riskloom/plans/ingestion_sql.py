"""Reference SQL for the application CSV ingestion job."""

from riskloom.sources.schemas import SOURCE_SCHEMAS

_FIELD = '("([^"]|"")*"|[^",]*)'
_NUMBER_FORMATS = {
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
}
_COLUMNS = [
    (field.name, field.dataType.simpleString(), f"fields[{position}]")
    for position, field in enumerate(SOURCE_SCHEMAS["application_test"], start=1)
]
_NUMERIC_FIELDS_VALID = " AND ".join(
    f"""({field_sql} IS NULL
        OR (regexp_full_match({field_sql}, '{_NUMBER_FORMATS[dtype]}') AND isfinite(try_cast({field_sql} AS {dtype}))))"""
    for _, dtype, field_sql in _COLUMNS
    if dtype in _NUMBER_FORMATS
)

VALID_APPLICATION_LINES = f"""
SELECT line_id, {", ".join(f"try_cast({field_sql} AS {dtype}) AS {name}" for name, dtype, field_sql in _COLUMNS)}
FROM (
    SELECT line_id, [
        nullif(nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), ''), 'NaN')
        FOR raw IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)
    ] AS fields
    FROM application_csv_lines
    WHERE regexp_full_match(line_text || ',', '({_FIELD},)*')
)
WHERE len(fields) = {len(_COLUMNS)} AND fields[1] IS NOT NULL AND {_NUMERIC_FIELDS_VALID}
"""
