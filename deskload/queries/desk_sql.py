"""Shared SQL fragments for the DuckDB equivalents of the Spark queries.

They implement the definitions as directly as SQL allows (range joins and plain aggregates, no arrays), so they are
unlikely to share a bug with the Spark code.
"""

from __future__ import annotations

STATUS_KEY_COLUMNS = "assignee_id, status"
GROUP = "assignee_id, status, channel"
DETAIL_COLUMNS = (
    "count_last_period, count_mean_calc_period, count_sem_calc_period, score_value"
)
IS_FINISHED = "status IN ('closed', 'solved')"
IS_UNFINISHED = "status IN ('new', 'open', 'pending', 'hold')"
ANCHOR = "DATE '2018-04-01'"
TICKETS_UNION_UPDATES = (
    "(SELECT * FROM tickets UNION ALL BY NAME SELECT * FROM ticket_updates)"
)

SUNDAYS_OF_QUARTER = f"{ANCHOR} - 7 * unnest(range(13))::INT"
THREE_ESTIMATORS = ("mean", "median", "student")
FOUR_ESTIMATORS = (*THREE_ESTIMATORS, "median_student")

TOTALS_BY_ESTIMATOR = """
SELECT assignee_id,
       avg(s.score_value) FILTER (WHERE estimator = 'mean') AS score_value,
       avg(s.score_value) FILTER (WHERE estimator = 'median') AS score_value_robust,
       avg(s.score_value) FILTER (WHERE estimator = 'student') AS score_value_Student
FROM scores s GROUP BY assignee_id"""

# Find Student's t critical values by bisection, integrating the density of atan(t / sqrt(degrees)) with Simpson's rule.
_CRITICAL_VALUES_CTE = """
halving(alpha, degrees, angle, stride) AS (
    SELECT DISTINCT alpha, unnest(range(1, n)), pi() / 4, pi() / 8 FROM runs WHERE alpha > 0
    UNION ALL
    SELECT alpha, degrees,
           angle + stride * sign(1 - alpha
               - 2 * exp(lgamma((degrees + 1) / 2) - lgamma(degrees / 2)) / sqrt(pi()) * angle / 3000 * list_sum([
                   cos(angle * i / 1000) ** (degrees - 1) * CASE WHEN i IN (0, 1000) THEN 1 ELSE 2 + 2 * (i & 1) END
                   FOR i IN range(1001)])),
           stride / 2
    FROM halving WHERE stride > 1e-15),
critical AS (
    SELECT alpha, degrees, sqrt(degrees) * tan(arg_min(angle, stride)) AS t FROM halving GROUP BY alpha, degrees)"""


def finished(source: str = "tickets") -> str:
    """Build a subquery that selects finished tickets from ``source`` and adds created and updated dates."""
    return f"(SELECT *, created_at::DATE AS created, updated_at::DATE AS updated FROM {source} WHERE {IS_FINISHED})"


def all_not_null(columns: str) -> str:
    """Build a predicate requiring all of the comma-separated ``columns`` to be non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns.split(", "))


def select_latest_records(source: str, tie_breakers: str) -> str:
    """Build a subquery that selects the latest record for each ticket, ordering ties by ``tie_breakers``."""
    return f"""(SELECT * FROM {source} WHERE id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, {tie_breakers}) = 1)"""


def parse_date_strict(expr: str) -> str:
    """Build an expression that parses ``expr`` as a strict YYYY-MM-DD date, or yields NULL if it is invalid."""
    parsed = f"TRY_CAST({expr} AS DATE)"
    return f"CASE WHEN length({expr}) = 10 AND {parsed}::VARCHAR = {expr} THEN {parsed} END"


def weekly_runs(estimators: tuple[str, ...] = ("mean",), anchors: str = ANCHOR) -> str:
    """Build a subquery with one run per anchor date and estimator, using a 63-day lookback and weekly intervals."""
    return f"""(SELECT row_number() OVER (ORDER BY anchor_date, estimator) AS run_id, *,
           63 AS lookback_days, 7 AS interval_days, estimator LIKE 'median%' AS use_median,
           CASE WHEN estimator LIKE '%student' THEN 0.05::DOUBLE END AS alpha
    FROM (SELECT anchor_date, unnest({list(estimators)}) AS estimator FROM (SELECT {anchors} AS anchor_date)))"""


def dense(
    source: str = finished(), runs: str = weekly_runs(), keys: str = STATUS_KEY_COLUMNS
) -> str:
    """Build the dense scorer's WITH clause, which defines ``pairs``, ``intervals``, ``cells`` and ``scores``."""
    entity, dimension = keys.split(", ")
    return f"""
WITH RECURSIVE source AS {source},
runs AS (SELECT *, lookback_days // interval_days AS n FROM {runs}), {_CRITICAL_VALUES_CTE},
intervals AS (
    SELECT run_id, i::INT AS interval_index, anchor_date - lookback_days + i::INT * interval_days AS interval_start,
           interval_start + interval_days AS interval_end, i = n - 1 AS is_current
    FROM (SELECT *, unnest(range(n)) AS i FROM runs)),
pairs AS (
    SELECT {entity}, unnest((SELECT list(DISTINCT {dimension}) FROM source WHERE {all_not_null(dimension)})) AS {dimension}
    FROM (SELECT DISTINCT {entity} FROM source WHERE {all_not_null(entity)})),
cells AS (
    SELECT g.*, count(DISTINCT s.id) AS ticket_count
    FROM (SELECT *, unnest((SELECT list(intervals) FROM intervals), recursive := true) FROM pairs) g
    LEFT JOIN source s ON s.{entity} = g.{entity} AND s.{dimension} = g.{dimension}
                      AND s.updated BETWEEN g.interval_start AND g.interval_end
    GROUP BY ALL),
centres AS (
    SELECT run_id, {keys}, max(ticket_count) FILTER (WHERE is_current) AS count_last_period,
           (sum(ticket_count) FILTER (WHERE NOT is_current))::DOUBLE / (count(*) - 1) AS exact_mean,
           median(ticket_count) FILTER (WHERE NOT is_current) AS history_median
    FROM cells GROUP BY ALL),
squares AS (
    SELECT c.*, {_round_two_decimals("exact_mean")} AS history_mean,
           {_round_two_decimals(f"sum({_round_two_decimals(f'(ticket_count - {_round_two_decimals('exact_mean')}) ** 2')})")} AS sum_squares
    FROM cells JOIN centres c USING (run_id, {keys}) WHERE NOT is_current GROUP BY ALL),
spreads AS (
    SELECT *, {_round_two_decimals("sum_squares / (n - 1)")} AS history_variance,
           sqrt(history_variance) AS exact_std, printf('%.2f', exact_std)::DOUBLE AS history_std,
           history_std / sqrt(n) AS exact_sem, printf('%.2f', exact_sem)::DOUBLE AS history_sem
    FROM squares JOIN runs USING (run_id)),
scores AS (
    SELECT s.*, history_mean AS count_mean_calc_period, history_sem AS count_sem_calc_period,
           CASE WHEN use_median THEN history_median ELSE exact_mean END AS centre,
           CASE WHEN s.alpha > 0 THEN t * history_std / sqrt(n - 1) ELSE history_sem END AS margin,
           trunc(centre - margin)::BIGINT AS left_border, trunc(centre + margin)::BIGINT AS right_border,
           CASE WHEN count_last_period > right_border THEN 2 WHEN count_last_period < left_border THEN 0
                WHEN left_border = 0 AND right_border = 0 THEN 0 ELSE 1 END::BIGINT AS score_value
    FROM spreads s LEFT JOIN critical c ON c.alpha = s.alpha AND c.degrees = n - 2)"""


def sparse(
    source: str = finished(), runs: str = weekly_runs(), keys: str = GROUP
) -> str:
    """Build the sparse scorer's WITH clause, which defines ``cells``, ``baselines`` and ``scores``."""
    return f"""
WITH RECURSIVE source AS (SELECT * FROM {source} WHERE {all_not_null(keys)}),
runs AS (SELECT *, lookback_days // interval_days AS n FROM {runs}), {_CRITICAL_VALUES_CTE},
cells AS (
    SELECT run_id, {keys}, ((anchor_date - updated) // interval_days)::INT AS week_num,
           count(DISTINCT id) AS ticket_count
    FROM source JOIN runs ON updated > anchor_date - lookback_days AND updated <= anchor_date GROUP BY ALL),
centres AS (
    SELECT run_id, {keys}, n, count(*) AS history_size,
           CASE WHEN use_median THEN median(ticket_count) ELSE sum(ticket_count)::DOUBLE / count(*) END AS centre
    FROM cells JOIN runs USING (run_id) WHERE week_num > 0 GROUP BY run_id, {keys}, n, use_median),
squares AS (
    SELECT c.*, sum((ticket_count - centre) ** 2 ORDER BY week_num) AS sum_squares
    FROM cells JOIN centres c USING (run_id, {keys}) WHERE week_num > 0 GROUP BY ALL),
baselines AS (
    SELECT *, sum_squares / (n - 1) AS history_variance, sqrt(history_variance) AS history_std,
           history_std / sqrt(n) AS history_sem
    FROM squares),
active AS (
    SELECT runs.*, {keys}, ticket_count AS count_last_period, coalesce(history_size, 0) AS history_size,
           coalesce(centre, 0) AS centre, coalesce(history_std, 0) AS history_std,
           coalesce(history_sem, 0) AS history_sem
    FROM cells JOIN runs USING (run_id) LEFT JOIN baselines USING (run_id, {keys}) WHERE week_num = 0),
scores AS (
    SELECT a.*, centre AS count_mean_calc_period, history_sem AS count_sem_calc_period,
           CASE WHEN a.alpha > 0 THEN t * history_std / sqrt(history_size) ELSE history_sem END AS margin,
           centre - margin AS left_border, centre + margin AS right_border,
           CASE WHEN margin IS NULL OR count_last_period > right_border THEN 2
                WHEN count_last_period < left_border THEN 0
                WHEN centre = 0 AND margin = 0 THEN 0 ELSE 1 END::BIGINT AS score_value
    FROM active a LEFT JOIN critical c ON c.alpha = a.alpha AND c.degrees = history_size - 1)"""


def _round_two_decimals(expr: str) -> str:
    return f"(round_even(({expr}) * 100, 0) / 100)"


_SUNDAYS = "SELECT list(DISTINCT date_trunc('week', updated)::DATE + 6) FROM source WHERE updated IS NOT NULL"
ALL_WEEKLY_RUNS = weekly_runs(anchors=f"unnest(({_SUNDAYS}))")
