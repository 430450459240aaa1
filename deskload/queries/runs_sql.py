"""DuckDB SQL equivalents of the queries in ``runs``."""

from deskload.queries.desk_sql import (
    DETAIL_COLUMNS,
    ALL_WEEKLY_RUNS,
    GROUP,
    STATUS_KEY_COLUMNS,
    TOTALS_BY_ESTIMATOR,
    SUNDAYS_OF_QUARTER,
    THREE_ESTIMATORS,
    dense,
    finished,
    all_not_null,
    sparse,
    weekly_runs,
)
from deskload.queries.extracts_sql import CSV_READ, EXTRACT_SNAPSHOT, PARSE_DATES
from deskload.queries.scores_sql import (
    ASSIGNEE_TOTAL,
    ASSIGNEE_TOTAL_CHANNEL,
    SCORE_BY_STATUS,
    SCORE_BY_STATUS_CHANNEL,
)

SCORE_AND_PUBLISH = f"SELECT *, 'nightly' AS developer FROM ({SCORE_BY_STATUS})"
SCORE_AND_PUBLISH_CHANNEL = (
    f"SELECT *, 'nightly' AS developer FROM ({SCORE_BY_STATUS_CHANNEL})"
)

PUBLISH_SHARED_TOTALS = f"""
SELECT *, unnest(['by_status', 'by_status']) AS developer FROM ({ASSIGNEE_TOTAL})
UNION ALL SELECT *, 'by_channel' FROM ({ASSIGNEE_TOTAL_CHANNEL})"""

PUBLISH_THROUGH_CONNECTORS = f"""
SELECT *, avg(score_value) OVER (PARTITION BY assignee_id) AS total_score, unnest(['first', 'second']) AS developer
FROM ({SCORE_BY_STATUS_CHANNEL})"""

PUBLISH_RESUME = f"""{sparse()}
SELECT assignee_id, avg(score_value) AS score_value, 'nightly' AS developer, count(*) AS detail_rows
FROM scores GROUP BY assignee_id"""

ESTIMATOR_COMPARISON = dense(runs=weekly_runs(THREE_ESTIMATORS)) + TOTALS_BY_ESTIMATOR
ESTIMATOR_COMPARISON_CHANNEL = (
    sparse(runs=weekly_runs(THREE_ESTIMATORS)) + TOTALS_BY_ESTIMATOR
)

SNAPSHOT_AND_SCORE = SCORE_BY_STATUS
SNAPSHOT_AND_SCORE_CHANNEL = (
    sparse(f"({EXTRACT_SNAPSHOT})") + f" SELECT {GROUP}, {DETAIL_COLUMNS} FROM scores"
)

REPLAY_SAVED_EXTRACT = (
    dense(f"({PARSE_DATES})")
    + f" SELECT {STATUS_KEY_COLUMNS}, {DETAIL_COLUMNS} FROM scores"
)
REPLAY_SAVED_EXTRACT_CHANNEL = (
    sparse(f"({CSV_READ})") + f" SELECT {GROUP}, {DETAIL_COLUMNS} FROM scores"
)
REPLAY_ESTIMATOR_COMPARISON = (
    dense(f"({PARSE_DATES})", weekly_runs(THREE_ESTIMATORS)) + TOTALS_BY_ESTIMATOR
)

RUN_REQUESTED_JOBS = f"""
WITH switched AS (
    SELECT *, coalesce(channel_flag, '') <> '' AS by_channel, coalesce(research_flag, '') <> '' AS research
    FROM run_requests),
decided AS (
    SELECT *, CASE WHEN (anchor_date IS NOT NULL AND interval_days >= 1 AND lookback_days >= 2 * interval_days
                         AND (alpha IS NULL OR (alpha >= 0 AND alpha < 1))
                         AND (by_channel OR NOT (research OR coalesce(alpha, 0) > 0)
                              OR lookback_days >= 3 * interval_days)
                        ) IS NOT TRUE THEN 'rejected'
                   WHEN research THEN 'compared' WHEN debug_flag <> '' THEN 'scored' ELSE 'published' END AS outcome
    FROM switched),
written AS (
    SELECT run_id, 'score_result_status' AS detail_table,
           (SELECT count(DISTINCT assignee_id) * count(DISTINCT status) FROM {finished()}) AS detail_rows,
           (SELECT count(DISTINCT assignee_id) FROM {finished()}) AS total_rows
    FROM decided WHERE outcome = 'published' AND NOT by_channel
    UNION ALL
    SELECT run_id, 'score_result_status_channel',
           count(DISTINCT ({GROUP})) FILTER (WHERE status IS NOT NULL), count(DISTINCT assignee_id)
    FROM decided LEFT JOIN (SELECT * FROM {finished()} WHERE {all_not_null(GROUP)})
         ON updated > anchor_date - interval_days AND updated <= anchor_date
    WHERE outcome = 'published' AND by_channel GROUP BY run_id)
SELECT run_id, outcome, detail_table, coalesce(detail_rows, 0) AS detail_rows, coalesce(total_rows, 0) AS total_rows
FROM decided LEFT JOIN written USING (run_id)"""

BACKFILL_STATUS_SCORES = f"""{dense(runs=weekly_runs(anchors=SUNDAYS_OF_QUARTER))}
SELECT anchor_date, {STATUS_KEY_COLUMNS}, {DETAIL_COLUMNS} FROM scores"""

BACKFILL_CHANNEL_SCORES = (
    sparse(runs=ALL_WEEKLY_RUNS)
    + f" SELECT anchor_date, {GROUP}, {DETAIL_COLUMNS} FROM scores"
)
