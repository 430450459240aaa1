"""DuckDB SQL equivalents of the ``analysis`` queries."""

from deskload.queries.desk_sql import (
    ANCHOR,
    ALL_WEEKLY_RUNS,
    FOUR_ESTIMATORS,
    GROUP,
    IS_FINISHED,
    IS_UNFINISHED,
    STATUS_KEY_COLUMNS,
    SUNDAYS_OF_QUARTER,
    THREE_ESTIMATORS,
    dense,
    finished,
    select_latest_records,
    sparse,
    weekly_runs,
)
from deskload.queries.scores_sql import ASSIGNEE_TOTAL, ASSIGNEE_TOTAL_CHANNEL

_QUARTER_SCORES_CTE = dense(runs=weekly_runs(anchors=SUNDAYS_OF_QUARTER))

SCORER_DISAGREEMENT = f"""
SELECT assignee_id, s.score_value AS status_total, c.score_value AS channel_total, c.score_value - s.score_value AS gap
FROM ({ASSIGNEE_TOTAL}) s LEFT JOIN ({ASSIGNEE_TOTAL_CHANNEL}) c USING (assignee_id)"""

_ESTIMATOR_SCORE_COLUMNS = ", ".join(
    f"max(score_value) FILTER (WHERE estimator = '{name}') AS {name}_score"
    for name in FOUR_ESTIMATORS
)
ESTIMATOR_AGREEMENT = f"""{sparse(runs=weekly_runs(FOUR_ESTIMATORS))}
SELECT *, count(*) AS group_count FROM (SELECT {_ESTIMATOR_SCORE_COLUMNS} FROM scores GROUP BY {GROUP}) GROUP BY ALL"""

BAND_COVERAGE = f"""{dense(runs=weekly_runs(THREE_ESTIMATORS, SUNDAYS_OF_QUARTER))}
SELECT anchor_date, estimator, score_value, count(*) AS pair_count FROM scores GROUP BY ALL"""

OVERLOAD_STREAKS = f"""{_QUARTER_SCORES_CTE}
SELECT {STATUS_KEY_COLUMNS}, min(anchor_date) AS first_anchor, max(anchor_date) AS last_anchor, count(*) AS week_count,
       max(count_last_period) AS peak_count
FROM (SELECT *, run_id - row_number() OVER (PARTITION BY {STATUS_KEY_COLUMNS} ORDER BY run_id) AS island
      FROM scores WHERE score_value = 2)
GROUP BY {STATUS_KEY_COLUMNS}, island HAVING count(*) >= 2"""

SCORE_TRANSITIONS = f"""{_QUARTER_SCORES_CTE}
SELECT a.status, a.score_value AS from_score, b.score_value AS to_score, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.status, a.score_value) AS move_share
FROM scores a
JOIN scores b ON a.assignee_id = b.assignee_id AND a.status = b.status AND b.anchor_date = a.anchor_date + 7
GROUP BY a.status, a.score_value, b.score_value"""

DAILY_ROLLING_TOTALS = f"""{sparse(runs=weekly_runs(anchors=f"{ANCHOR} - unnest(range(28))::INT"))}
SELECT anchor_date, assignee_id, count(*) AS group_count, avg(score_value) AS score_value
FROM scores GROUP BY anchor_date, assignee_id"""

FEEDBACK_BY_LOAD = f"""{sparse(runs=ALL_WEEKLY_RUNS)},
ratings AS (
    SELECT {GROUP}, date_trunc('week', updated)::DATE + 6 AS anchor_date,
           count(DISTINCT id) FILTER (WHERE feedback_score = 'good') AS good,
           count(DISTINCT id) FILTER (WHERE feedback_score = 'bad') AS bad
    FROM source GROUP BY ALL)
SELECT score_value, count(*) AS week_count, sum(good)::BIGINT AS good_count, sum(bad)::BIGINT AS bad_count,
       sum(bad) / nullif(sum(good + bad), 0) AS bad_share
FROM scores JOIN ratings USING ({GROUP}, anchor_date) GROUP BY score_value"""

CLASSIFY_LOAD = f"""
WITH counted AS (
    SELECT a.assignee_id, CASE WHEN NOT isnan(target_low) THEN target_low END AS lo,
           CASE WHEN NOT isnan(target_high) THEN target_high END AS hi, count(DISTINCT id) AS x
    FROM agents a LEFT JOIN {finished()} f ON f.assignee_id = a.assignee_id AND {ANCHOR} - updated BETWEEN 0 AND 6
    GROUP BY ALL)
SELECT assignee_id, x AS count_last_period,
       CASE WHEN lo = 0 AND hi = 0 AND x = 0 THEN 0 WHEN x < lo THEN 0 WHEN x BETWEEN lo AND hi THEN 1
            ELSE 2 END::BIGINT AS score_value
FROM counted"""

IDLE_AGENTS = f"""
SELECT a.assignee_id, team, max(updated) AS last_finished, ({ANCHOR} - max(updated))::INT AS idle_days,
       count(DISTINCT id) FILTER (WHERE {ANCHOR} - updated BETWEEN 7 AND 62) AS history_tickets
FROM agents a LEFT JOIN {finished()} f ON f.assignee_id = a.assignee_id AND updated <= {ANCHOR}
WHERE (hired_on IS NULL OR hired_on <= {ANCHOR}) AND (left_on IS NULL OR left_on >= {ANCHOR})
GROUP BY a.assignee_id, team HAVING count(*) FILTER (WHERE {ANCHOR} - updated < 7) = 0"""

TOP_OVERLOADED_PER_TEAM = f"""{dense()},
totals AS (
    SELECT assignee_id, avg(score_value) AS score_value, sum(count_last_period)::BIGINT AS current_count
    FROM scores GROUP BY assignee_id)
SELECT team,
       row_number() OVER (PARTITION BY team ORDER BY score_value DESC, current_count DESC, assignee_id)::INT AS place,
       assignee_id, score_value, current_count
FROM totals LEFT JOIN agents USING (assignee_id) WHERE score_value > 1 QUALIFY place <= 3"""

_TEAM_MEASURES = """count(DISTINCT assignee_id) AS assignee_count, count(*) AS group_count,
       count(*) FILTER (WHERE score_value = 2) AS overloaded_count, avg(score_value) AS mean_score
FROM scores LEFT JOIN agents USING (assignee_id)"""
TEAM_LOAD_ROLLUP = f"""{sparse()}
SELECT 'channel' AS grain, team, channel, {_TEAM_MEASURES} GROUP BY team, channel
UNION ALL SELECT 'team', team, NULL, {_TEAM_MEASURES} GROUP BY team
UNION ALL SELECT 'all', NULL, NULL, {_TEAM_MEASURES} HAVING count(*) > 0"""

SUPERVISOR_ROLLUP = f"""
WITH RECURSIVE units(head, member) AS (
    SELECT assignee_id, assignee_id FROM agents
    UNION SELECT head, assignee_id FROM units JOIN agents ON supervisor_id = member)
SELECT head AS assignee_id, count(*) AS unit_size, count(score_value) AS scored_count, avg(score_value) AS mean_total
FROM units LEFT JOIN ({ASSIGNEE_TOTAL_CHANNEL}) t ON t.assignee_id = member GROUP BY head"""

DOUBLE_COUNTED_TICKETS = f"""{dense()}
SELECT id, count(*) AS credit_count, count(DISTINCT assignee_id) AS assignee_count,
       count(DISTINCT status) AS status_count, count(DISTINCT interval_index) AS interval_count,
       bool_or(is_current) AND bool_or(NOT is_current) AS in_history_and_current
FROM (SELECT DISTINCT id, {STATUS_KEY_COLUMNS}, interval_index, is_current
      FROM source JOIN intervals ON updated BETWEEN interval_start AND interval_end
      WHERE id IS NOT NULL AND assignee_id IS NOT NULL)
GROUP BY id HAVING count(*) >= 2"""

DAILY_OPEN_BACKLOG = f"""
SELECT assignee_id, backlog_date, count(*) AS open_count, max(backlog_date - created_at::DATE)::INT AS oldest_days
FROM {select_latest_records("tickets", "status, assignee_id, created_at")}
JOIN (SELECT {ANCHOR} - unnest(range(63))::INT AS backlog_date) ON created_at::DATE <= backlog_date
WHERE assignee_id IS NOT NULL AND ({IS_UNFINISHED} OR ({IS_FINISHED} AND backlog_date < updated_at::DATE))
GROUP BY assignee_id, backlog_date"""

_WEEKLY_HISTORY_CTE = f"""
WITH RECURSIVE dated AS (
    SELECT assignee_id, id, (updated - DATE '2017-11-06') // 7 AS week FROM {finished()}
    WHERE assignee_id IS NOT NULL AND updated BETWEEN DATE '2017-11-06' AND DATE '2018-03-25'),
weeks AS (
    SELECT assignee_id, week, count(DISTINCT id) AS n
    FROM (SELECT assignee_id, unnest(range(20)) AS week FROM (SELECT DISTINCT assignee_id FROM dated))
    LEFT JOIN dated USING (assignee_id, week) GROUP BY ALL)"""

LOAD_TREND = f"""{_WEEKLY_HISTORY_CTE}
SELECT assignee_id, regr_slope(n, week) AS slope, regr_intercept(n, week) + 20 * regr_slope(n, week) AS next_count,
       CASE WHEN min(n) < max(n) THEN regr_r2(n, week) END AS r_squared
FROM weeks GROUP BY assignee_id"""

# 232792560 is divisible by every segment length, so the scaled explained sum of squares stays an integer.
LOAD_LEVEL_SHIFT = f"""{_WEEKLY_HISTORY_CTE},
splits AS (
    SELECT assignee_id, k, sum(n) FILTER (WHERE week < k) AS head, sum(n) FILTER (WHERE week >= k) AS tail
    FROM (SELECT *, unnest(range(1, 20)) AS k FROM weeks) GROUP BY assignee_id, k HAVING min(n) < max(n))
SELECT assignee_id, DATE '2017-11-06' + 7 * k::INT AS shift_week, head / k AS mean_before, tail / (20 - k) AS mean_after
FROM splits
QUALIFY row_number() OVER (
    PARTITION BY assignee_id
    ORDER BY head * head * (232792560 // k) + tail * tail * (232792560 // (20 - k)) DESC, k) = 1"""

CLIPPED_BASELINE = f"""{_WEEKLY_HISTORY_CTE},
kept(assignee_id, n, pass) AS (
    SELECT assignee_id, n, 0 FROM weeks
    UNION ALL
    SELECT assignee_id, n, pass + 1
    FROM (SELECT *, count(*) OVER own AS k, sum(n) OVER own AS s, sum(n * n) OVER own AS q
          FROM kept WINDOW own AS (PARTITION BY assignee_id))
    WHERE pass < 20 AND (k * n - s) * (k * n - s) <= 4 * (k * q - s * s))
SELECT assignee_id, count(*) AS kept_weeks, avg(n) AS clipped_mean, stddev_pop(n) AS clipped_std,
       pass::BIGINT AS round_count
FROM kept GROUP BY assignee_id, pass QUALIFY row_number() OVER (PARTITION BY assignee_id ORDER BY count(*), pass) = 1"""

HUBER_BASELINE = f"""{_WEEKLY_HISTORY_CTE},
medians AS (SELECT assignee_id, median(n) AS history_median FROM weeks GROUP BY assignee_id),
halving AS (
    SELECT assignee_id, history_median, greatest(2 * median(abs(n - history_median)), 1) AS clip_width,
           list(n) AS counts, max(n) / 2 AS centre, (max(n) + 1) / 4 AS stride, 0 AS step
    FROM weeks JOIN medians USING (assignee_id) GROUP BY assignee_id, history_median
    UNION ALL
    SELECT assignee_id, history_median, clip_width, counts,
           centre + stride * sign(list_sum([greatest(-clip_width, least(clip_width, c - centre)) FOR c IN counts])),
           stride / 2, step + 1
    FROM halving WHERE step < 64)
SELECT assignee_id, history_median, clip_width, centre AS huber_centre FROM halving WHERE step = 64"""

AGENT_WORK_SHIFTS = f"""
WITH paused AS (
    SELECT *,
           epoch_us(updated_at) - lag(epoch_us(updated_at)) OVER (PARTITION BY assignee_id ORDER BY updated_at) AS gap
    FROM tickets WHERE assignee_id IS NOT NULL AND updated_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (WHERE gap > 8 * 3.6e9) OVER (PARTITION BY assignee_id ORDER BY updated_at) AS shift
    FROM paused)
SELECT assignee_id, min(updated_at) AS shift_start, max(updated_at) AS shift_end, count(DISTINCT id) AS touched_count,
       count(DISTINCT id) FILTER (WHERE {IS_FINISHED}) AS finished_count,
       max(gap) FILTER (WHERE gap > 8 * 3.6e9) / 3.6e9 AS rest_hours
FROM numbered GROUP BY assignee_id, shift"""

TICKET_REWORK = f"""
WITH marked AS (
    SELECT assignee_id, date_trunc('week', updated_at)::DATE AS week_start, id,
           EXISTS (SELECT * FROM tickets later
                   WHERE later.id = done.id AND later.{IS_UNFINISHED} AND later.updated_at > done.updated_at
                     AND later.updated_at <= done.updated_at + INTERVAL 168 HOUR) AS reopened,
           EXISTS (SELECT * FROM tickets later
                   WHERE later.requester_id = done.requester_id AND later.id <> done.id
                     AND later.created_at > done.updated_at
                     AND later.created_at <= done.updated_at + INTERVAL 168 HOUR) AS followed
    FROM tickets done WHERE {IS_FINISHED} AND id IS NOT NULL AND assignee_id IS NOT NULL AND updated_at IS NOT NULL)
SELECT assignee_id, week_start, count(DISTINCT id) AS finished_count,
       count(DISTINCT id) FILTER (WHERE reopened) AS reopened_count,
       count(DISTINCT id) FILTER (WHERE followed) AS followed_count,
       count(DISTINCT id) FILTER (WHERE reopened OR followed) AS rework_count
FROM marked GROUP BY assignee_id, week_start"""
