"""DuckDB SQL for the final states of ``updates``. Alerts are omitted because their counts depend on batching."""

from deskload.queries.desk_sql import (
    ANCHOR,
    TICKETS_UNION_UPDATES,
    DETAIL_COLUMNS,
    GROUP,
    IS_UNFINISHED,
    finished,
    select_latest_records,
    all_not_null,
    sparse,
    weekly_runs,
)
from deskload.queries.scores_sql import SCORE_BY_STATUS, SCORE_BY_STATUS_CHANNEL

_LATEST_STATES = select_latest_records(
    TICKETS_UNION_UPDATES, "update_id DESC NULLS LAST, status, assignee_id, channel"
)
_WEEK_START_COLUMN = "date_trunc('week', updated)::DATE AS week_start"

MERGE_TICKET_UPDATES = f"SELECT id, updated_at, status, assignee_id, channel, update_id FROM {_LATEST_STATES}"
REFRESH_EXTRACT_WEEKS = f"SELECT DISTINCT {_WEEK_START_COLUMN}, id, created, updated, {GROUP} FROM {finished(TICKETS_UNION_UPDATES)}"

INCREMENTAL_WEEK_COUNTS = f"""
SELECT {GROUP}, {_WEEK_START_COLUMN}, count(DISTINCT id) AS ticket_count
FROM {finished(TICKETS_UNION_UPDATES)} WHERE {all_not_null(GROUP)} AND updated IS NOT NULL GROUP BY ALL"""

UPSERT_RESTATED_SCORES = f"""
SELECT later.*, earlier.count_last_period AS previous_count, earlier.score_value AS previous_score
FROM ({sparse(finished(TICKETS_UNION_UPDATES))} SELECT {GROUP}, {DETAIL_COLUMNS} FROM scores) later
LEFT JOIN ({SCORE_BY_STATUS_CHANNEL}) earlier USING ({GROUP})"""

STREAM_TICKET_EXTRACT = f"SELECT DISTINCT update_id, id, created, updated, {GROUP} FROM {finished('ticket_updates')}"
STREAM_STATUS_SCORES = SCORE_BY_STATUS

_STREAMING_WEEKLY_RUNS = weekly_runs(anchors=f"{ANCHOR} + 7 * unnest(range(5))::INT")
STREAM_CHANNEL_SCORES = f"""{sparse(finished(TICKETS_UNION_UPDATES), _STREAMING_WEEKLY_RUNS)}
SELECT anchor_date, {GROUP}, {DETAIL_COLUMNS} FROM scores"""

STREAM_DAILY_COUNTS = f"""
SELECT assignee_id, updated, count(*) AS ticket_count, count(*) FILTER (WHERE first_seen::DATE > updated) AS late_count,
       max(last_seen) AS last_received
FROM (SELECT assignee_id, updated, id, min(received_at) AS first_seen, max(received_at) AS last_seen
      FROM {finished("ticket_updates")} WHERE {all_not_null("id, assignee_id, updated")} GROUP BY ALL)
GROUP BY assignee_id, updated"""

STREAM_OPEN_TICKETS = f"""
SELECT assignee_id, count(*) AS open_count, min(updated_at) AS oldest_update
FROM {_LATEST_STATES} WHERE {IS_UNFINISHED} GROUP BY assignee_id"""

TICKET_STATE_HISTORY = f"""
WITH winners AS (
    SELECT id, updated_at, status, assignee_id FROM {TICKETS_UNION_UPDATES} WHERE {all_not_null("id, updated_at")}
    QUALIFY row_number() OVER (
        PARTITION BY id, updated_at ORDER BY update_id DESC NULLS LAST, status, assignee_id) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at)
            - row_number() OVER (PARTITION BY id, status, assignee_id ORDER BY updated_at) AS run
    FROM winners)
SELECT id, min(updated_at) AS valid_from,
       lead(min(updated_at)) OVER (PARTITION BY id ORDER BY min(updated_at)) AS valid_to, status, assignee_id
FROM runs GROUP BY id, status, assignee_id, run"""
