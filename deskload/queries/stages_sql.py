"""DuckDB SQL equivalents of the queries in ``stages``."""

from deskload.queries.desk_sql import (
    ANCHOR,
    DETAIL_COLUMNS,
    FOUR_ESTIMATORS,
    GROUP,
    STATUS_KEY_COLUMNS,
    TOTALS_BY_ESTIMATOR,
    THREE_ESTIMATORS,
    dense,
    finished,
    all_not_null,
    sparse,
    weekly_runs,
)

_INTERVAL_COLUMNS = "interval_index, interval_start, interval_end, is_current"
_INTERVAL_JOIN = "source JOIN intervals ON updated BETWEEN interval_start AND interval_end WHERE assignee_id IS NOT NULL"
_DISPERSION_COLUMNS = "sum_squares, history_variance, history_std, history_sem"

DISTINCT_KEYS = f"""
SELECT assignee_id, NULL::VARCHAR AS status FROM {finished()} WHERE assignee_id IS NOT NULL
UNION SELECT NULL, status FROM {finished()}"""

KEY_GRID = dense() + " SELECT * FROM pairs"
INTERVAL_ASSIGNMENT = (
    dense()
    + f" SELECT id, updated, {STATUS_KEY_COLUMNS}, interval_index FROM {_INTERVAL_JOIN}"
)

INTERVAL_COUNTS = f"""{dense()}
SELECT {STATUS_KEY_COLUMNS}, interval_index, count(DISTINCT id) AS ticket_count FROM {_INTERVAL_JOIN} GROUP BY ALL"""

ZERO_FILLED_COUNTS = (
    dense()
    + f" SELECT {STATUS_KEY_COLUMNS}, {_INTERVAL_COLUMNS}, ticket_count FROM cells"
)

INTERVAL_CALENDAR = f"""{dense()}
SELECT {_INTERVAL_COLUMNS}, count(*) FILTER (WHERE ticket_count > 0) AS active_pairs, sum(ticket_count)::BIGINT AS credit_count
FROM cells GROUP BY ALL"""

DENSE_DISPERSION = (
    dense()
    + f" SELECT {STATUS_KEY_COLUMNS}, history_mean, history_median, {_DISPERSION_COLUMNS} FROM scores"
)

ROUND_STATISTICS = f"""{dense()}
SELECT {STATUS_KEY_COLUMNS}, exact_mean, history_mean, exact_std, history_std, exact_sem, history_sem FROM scores"""

TRUNCATE_BORDERS = f"""{dense()}
SELECT {STATUS_KEY_COLUMNS}, centre - margin AS exact_left, centre + margin AS exact_right, left_border, right_border FROM scores"""

DENSE_BANDS = f"""{dense(runs=weekly_runs(FOUR_ESTIMATORS))}
SELECT {STATUS_KEY_COLUMNS}, estimator, count_last_period, left_border, right_border, score_value FROM scores"""

LOOKBACK_FILTER = f"SELECT id, created, updated, {GROUP} FROM {finished()} WHERE {ANCHOR} - updated BETWEEN 0 AND 62"

AGE_BUCKET = f"""
SELECT id, updated, {GROUP}, ({ANCHOR} - updated)::INT AS age_days, floor(age_days / 7)::INT AS week_num
FROM {finished()} WHERE {all_not_null(GROUP)} AND updated IS NOT NULL"""

BUCKET_COUNTS = sparse() + f" SELECT {GROUP}, week_num, ticket_count FROM cells"

PERIOD_SPLIT = f"""{sparse()}
SELECT {GROUP}, max(ticket_count) FILTER (WHERE week_num = 0) AS count_last_period,
       min(ticket_count) FILTER (WHERE week_num > 0) AS history_min,
       max(ticket_count) FILTER (WHERE week_num > 0) AS history_max
FROM cells GROUP BY ALL"""

_FROM_GROUPED_HISTORY = "FROM cells WHERE week_num > 0 GROUP BY ALL"
HISTORY_SIZE = (
    sparse() + f" SELECT {GROUP}, count(*) AS history_size {_FROM_GROUPED_HISTORY}"
)
HISTORY_MEAN = (
    sparse()
    + f" SELECT {GROUP}, avg(ticket_count) AS history_mean {_FROM_GROUPED_HISTORY}"
)
HISTORY_MEDIAN = (
    sparse()
    + f" SELECT {GROUP}, median(ticket_count) AS history_median {_FROM_GROUPED_HISTORY}"
)

HISTORY_DEVIATIONS = f"""{sparse()}
SELECT {GROUP}, week_num, ticket_count,
       (ticket_count - avg(ticket_count) OVER same_group) ** 2 AS squared_from_mean,
       (ticket_count - median(ticket_count) OVER same_group) ** 2 AS squared_from_median
FROM cells WHERE week_num > 0 WINDOW same_group AS (PARTITION BY {GROUP})"""

SPARSE_DISPERSION = f"""{sparse(runs=weekly_runs(("mean", "median")))}
SELECT {GROUP}, estimator AS centre_kind, history_size, centre, {_DISPERSION_COLUMNS} FROM baselines JOIN runs USING (run_id)"""

ATTACH_BASELINE = f"""{sparse()}
SELECT {GROUP}, count_last_period, history_size, centre, history_std, history_sem FROM scores"""

SEM_BAND = (
    sparse() + f" SELECT {GROUP}, centre, margin, left_border, right_border FROM scores"
)

STUDENT_BAND = f"""{sparse(runs=weekly_runs(("student",)))}
SELECT {GROUP}, history_size, history_std, centre, margin, left_border, right_border FROM scores"""

SPARSE_BANDS = f"""{sparse(runs=weekly_runs(FOUR_ESTIMATORS))}
SELECT {GROUP}, estimator, count_last_period, history_size, left_border, right_border, score_value FROM scores"""

RESULT_PROJECTION = (
    sparse(runs=weekly_runs(FOUR_ESTIMATORS))
    + f" SELECT estimator, {GROUP}, {DETAIL_COLUMNS} FROM scores"
)
MERGE_TOTALS = sparse(runs=weekly_runs(THREE_ESTIMATORS)) + TOTALS_BY_ESTIMATOR
