"""DuckDB implementations of the parts of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

TEXT_STATISTICS = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL.format("text")} AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER five AS phrase, count(*) OVER five AS length
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n FROM (
        SELECT doc_id, unnest(range(place, place + 5)) AS covered
        FROM (FROM windows WHERE length = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM parts LEFT JOIN repeats USING (doc_id)
"""

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Requires a folds(doc_id, held_out) table because DuckDB has no CRC-32 function.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)}, '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1) / (SELECT sum(c) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS_SQL.format("text")}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)"""

SECRET_COUNTS = f"""
SELECT doc_id,
    len([x FOR x IN regexp_extract_all(body, '{_ASSIGNMENT_PATTERN}', 2) IF length(x) >= 8]) AS n_assign,
    len([x FOR x IN regexp_extract_all(body, 'AKIA[A-Z0-9]+') IF length(x) >= 16]) AS n_access,
    len([x FOR x IN regexp_extract_all(body, '[0-9a-f]+') IF length(x) >= 32]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
"""
