"""DuckDB SQL equivalents of the queries in ``scores``."""

from deskload.queries.desk_sql import (
    DETAIL_COLUMNS,
    GROUP,
    IS_FINISHED,
    IS_UNFINISHED,
    STATUS_KEY_COLUMNS,
    dense,
    finished,
    select_latest_records,
    sparse,
    weekly_runs,
)

_SELECT_STATUS_DETAIL = f" SELECT {STATUS_KEY_COLUMNS}, {DETAIL_COLUMNS} FROM scores"
_SELECT_CHANNEL_DETAIL = f" SELECT {GROUP}, {DETAIL_COLUMNS} FROM scores"
_SELECT_TOTALS = " SELECT assignee_id, avg(score_value) AS score_value FROM scores GROUP BY assignee_id"

SCORE_BY_STATUS = dense() + _SELECT_STATUS_DETAIL
SCORE_BY_STATUS_MEDIAN = dense(runs=weekly_runs(("median",))) + _SELECT_STATUS_DETAIL
SCORE_BY_STATUS_STUDENT = dense(runs=weekly_runs(("student",))) + _SELECT_STATUS_DETAIL
SCORE_BY_STATUS_MEDIAN_STUDENT = (
    dense(runs=weekly_runs(("median_student",))) + _SELECT_STATUS_DETAIL
)

SCORE_BY_STATUS_CHANNEL = sparse() + _SELECT_CHANNEL_DETAIL
SCORE_BY_STATUS_CHANNEL_MEDIAN = (
    sparse(runs=weekly_runs(("median",))) + _SELECT_CHANNEL_DETAIL
)
SCORE_BY_STATUS_CHANNEL_STUDENT = (
    sparse(runs=weekly_runs(("student",))) + _SELECT_CHANNEL_DETAIL
)
SCORE_BY_STATUS_CHANNEL_MEDIAN_STUDENT = (
    sparse(runs=weekly_runs(("median_student",))) + _SELECT_CHANNEL_DETAIL
)

ASSIGNEE_TOTAL = dense() + _SELECT_TOTALS
ASSIGNEE_TOTAL_CHANNEL = sparse() + _SELECT_TOTALS

SCORE_BY_PROJECT = (
    dense(keys="id_project, country")
    + f" SELECT id_project, country, {DETAIL_COLUMNS} FROM scores"
)

_CATEGORY_SOURCE = finished(
    "(SELECT *, coalesce(manual_category, auto_category) AS category FROM tickets)"
)
SCORE_BY_CATEGORY = f"""{sparse(_CATEGORY_SOURCE, keys="assignee_id, category")}
SELECT assignee_id, category, {DETAIL_COLUMNS} FROM scores"""

_STAGE_SOURCE = f"""(
    SELECT *, updated_at::DATE AS updated, CASE WHEN {IS_FINISHED} THEN 'done' ELSE 'in_progress' END AS stage
    FROM tickets WHERE {IS_FINISHED} OR {IS_UNFINISHED})"""
SCORE_IN_PROGRESS_AND_DONE = f"""{dense(_STAGE_SOURCE, keys="assignee_id, stage")}
SELECT assignee_id, stage, {DETAIL_COLUMNS} FROM scores"""

SCORE_LATEST_STATE = (
    sparse(finished(select_latest_records("tickets", "status, assignee_id, channel")))
    + _SELECT_CHANNEL_DETAIL
)

_LOCAL_TIME_SOURCE = """(SELECT t.* REPLACE (updated_at + to_minutes(coalesce(utc_offset_minutes, 0)) AS updated_at)
    FROM tickets t LEFT JOIN agents USING (assignee_id))"""
SCORE_LOCAL_DAYS = sparse(finished(_LOCAL_TIME_SOURCE)) + _SELECT_CHANNEL_DETAIL

_VALID_REQUESTS = """SELECT * FROM run_requests WHERE anchor_date IS NOT NULL AND interval_days >= 1
    AND lookback_days >= 2 * interval_days AND (alpha IS NULL OR (alpha >= 0 AND alpha < 1))"""
_VALID_STATUS_REQUESTS = f"({_VALID_REQUESTS} AND (coalesce(alpha, 0) = 0 OR lookback_days >= 3 * interval_days))"
STATUS_PARAMETER_SWEEP = (
    dense(runs=_VALID_STATUS_REQUESTS)
    + f" SELECT run_id, {STATUS_KEY_COLUMNS}, {DETAIL_COLUMNS} FROM scores"
)
CHANNEL_PARAMETER_SWEEP = (
    sparse(runs=f"({_VALID_REQUESTS})")
    + f" SELECT run_id, {GROUP}, {DETAIL_COLUMNS} FROM scores"
)
