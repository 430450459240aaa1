"""DuckDB SQL equivalents of the ``extracts`` queries."""

from deskload.queries.desk_sql import (
    ANCHOR,
    GROUP,
    IS_FINISHED,
    STATUS_KEY_COLUMNS,
    finished,
    parse_date_strict,
)
from deskload.queries.scores_sql import ASSIGNEE_TOTAL_CHANNEL, SCORE_BY_STATUS_CHANNEL

_ID_AND_DATE_COLUMNS = "id, created_at::DATE AS created, updated_at::DATE AS updated"

TICKET_SCAN = "SELECT * FROM tickets"
FINISHED_FILTER = f"SELECT * FROM tickets WHERE {IS_FINISHED}"
FIELD_PROJECTION = (
    f"SELECT {_ID_AND_DATE_COLUMNS}, id_project, country, channel FROM tickets"
)
TICKET_DATES = f"SELECT {_ID_AND_DATE_COLUMNS}, created_at, updated_at FROM tickets"
TICKET_EXTRACT = f"SELECT id, created, updated, {STATUS_KEY_COLUMNS} FROM {finished()}"

TICKET_VALIDATION = f"""
SELECT CASE WHEN NOT {IS_FINISHED} AND strlen(status) = length(status)
                 AND lower(trim(status, ' ')) IN ('closed', 'solved') THEN 'odd_status'
            WHEN NOT coalesce({IS_FINISHED}, false) THEN 'unfinished'
            WHEN id IS NULL THEN 'no_id'
            WHEN assignee_id IS NULL THEN 'no_assignee'
            WHEN updated_at IS NULL THEN 'no_date'
            WHEN updated_at::DATE < {ANCHOR} - 63 THEN 'too_old'
            WHEN updated_at::DATE > {ANCHOR} THEN 'after_anchor'
            WHEN channel IS NULL THEN 'no_channel'
            ELSE 'ok' END AS verdict,
       count(*) AS row_count, count(DISTINCT id) AS ticket_count
FROM tickets GROUP BY verdict"""

ORDER_BY_UPDATE = f"""
SELECT rank() OVER (ORDER BY updated_at NULLS FIRST) AS sort_position, id, created, updated, {STATUS_KEY_COLUMNS} FROM {finished()}"""

ORDER_BY_KEYS = f"SELECT row_number() OVER (ORDER BY {GROUP}) AS sort_position, * FROM ({SCORE_BY_STATUS_CHANNEL})"

CSV_WRITE = TICKET_EXTRACT
EXTRACT_SNAPSHOT = f"SELECT id, created, updated, {STATUS_KEY_COLUMNS}, nullif(channel, '') AS channel FROM {finished()}"

CSV_ROUND_TRIP = f"""
SELECT id, created, updated, {STATUS_KEY_COLUMNS}, nullif(channel, '') AS channel, nullif(country, '') AS country,
       nullif(subject, '') AS subject, nullif(description, '') AS description,
       nullif(feedback_comment, '') AS feedback_comment
FROM {finished()}"""

_CSV_RECORD_PATTERN = "^" + ",".join([r'("(?:[^"]|"")*"|[^",\r\n]*)'] * 7) + "$"
_ID_PATTERN = r"'[0-9]{1,18}(\.0)?'"
CSV_READ = f"""
WITH split AS (
    SELECT *, [nullif(CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
               FOR raw IN [{", ".join(f"regexp_extract(line, '{_CSV_RECORD_PATTERN}', {group_index})" for group_index in range(2, 8))}]] AS f
    FROM saved_channel_lines),
checked AS (
    SELECT line_id, f,
           CASE WHEN line = ',id,created,updated,assignee_id,status,channel' THEN 'header'
                WHEN NOT regexp_full_match(line, '{_CSV_RECORD_PATTERN}') THEN 'bad_shape'
                WHEN NOT regexp_full_match(f[1], {_ID_PATTERN}) OR NOT regexp_full_match(f[4], {_ID_PATTERN}) THEN 'bad_id'
                WHEN f[2] IS NOT NULL AND {parse_date_strict("f[2]")} IS NULL THEN 'bad_date'
                WHEN f[3] IS NOT NULL AND {parse_date_strict("f[3]")} IS NULL THEN 'bad_date'
                ELSE 'ok' END AS verdict
    FROM split)
SELECT line_id, verdict, replace(ok[1], '.0', '')::BIGINT AS id, ok[2]::DATE AS created, ok[3]::DATE AS updated,
       replace(ok[4], '.0', '')::BIGINT AS assignee_id, ok[5] AS status, ok[6] AS channel
FROM (SELECT *, CASE WHEN verdict = 'ok' THEN f END AS ok FROM checked)"""

PARSE_DATES = f"""
SELECT row_no, id, {parse_date_strict("s.created")} AS created, {parse_date_strict("s.updated")} AS updated, {STATUS_KEY_COLUMNS},
       s.updated IS NOT NULL AND {parse_date_strict("s.updated")} IS NULL AS malformed
FROM saved_status_rows s"""

NORMALIZE_TYPES = f"""
SELECT id, assignee_id, channel, f.updated::VARCHAR AS updated,
       {ANCHOR} - f.updated AS age_days, age_days / 7 AS age_weeks
FROM {finished()} f"""

STAMP_DEVELOPER = f"SELECT *, 'nightly' AS developer FROM ({ASSIGNEE_TOTAL_CHANNEL})"
APPEND_RESULTS = (
    f"SELECT *, unnest(['first', 'second']) AS developer FROM ({NORMALIZE_TYPES})"
)
