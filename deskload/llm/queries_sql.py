"""DuckDB equivalents of the corpus queries that can be expressed in plain SQL."""

REPEATED_SPANS_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, count(*) OVER ahead AS width, string_agg(word, ' ') OVER ahead AS content FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
judged AS (SELECT doc_id, place, word, width = 35 AND count(*) OVER (PARTITION BY content) > 1 AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (WHERE removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

LINE_WINDOWS_SQL = r"""
WITH texts AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
places AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place AS first_line, lead(place, 2) OVER own AS last_line,
           [line, lead(line) OVER own, lead(line, 2) OVER own] AS content
    FROM places WHERE regexp_matches(line, '[^\x20\x09-\x0D]') WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
later AS (
    SELECT * FROM windows WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS place, true AS gone FROM later),
edited AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE gone IS NULL), '') AS rest
    FROM places LEFT JOIN covered USING (doc_id, place) GROUP BY doc_id HAVING bool_or(gone))
SELECT doc_id, coalesce(rest, text) AS text, lang, source, coalesce(length(rest), n_chars) AS n_chars
FROM documents LEFT JOIN edited USING (doc_id)"""
