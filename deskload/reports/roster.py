"""Reports that join scores and counts to the agent roster: targets, teams and reporting lines.

Tickets are always aggregated to one row per agent or group before the roster join, so a shared account cannot cause
join skew.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskload.config import Period, require_positive
from deskload.frames import with_columns, require_columns, aggregate_by
from deskload.functions.dates import age_in_days, spans, in_date_range
from deskload.functions.labels import HIGH, NORMAL, classify_load
from deskload.functions.literals import literal
from deskload.operators.counting import count_tickets
from deskload.operators.hierarchy import rollup_hierarchy

AGENT_KEY = ["assignee_id"]


def label_against_plan(
    extract: DataFrame, agents: DataFrame, period: Period
) -> DataFrame:
    """Classify each roster agent's load in the latest interval against their target range instead of their history."""
    require_columns(agents, ["assignee_id", "target_low", "target_high"])
    counts = count_tickets(
        extract.filter(
            in_date_range("updated", _get_latest_interval_start(period), period.anchor)
        ),
        AGENT_KEY,
    )
    return with_columns(
        agents.join(counts, AGENT_KEY, "left"),
        count_last_period="coalesce(ticket_count, 0L)",
        score_value=classify_load("count_last_period", "target_low", "target_high"),
    ).select("assignee_id", "count_last_period", "score_value")


def find_idle_agents(
    extract: DataFrame, agents: DataFrame, period: Period
) -> DataFrame:
    """Return employed agents inactive in the latest interval, with their last activity and historical ticket count."""
    require_columns(agents, ["assignee_id", "team", "hired_on", "left_on"])
    first_day = period.anchor - timedelta(days=period.lookback_days - 1)
    in_history = in_date_range(
        "updated", first_day, _get_latest_interval_start(period) - timedelta(days=1)
    )
    activity = aggregate_by(
        extract.filter(f"updated <= {literal(period.anchor)}"),
        AGENT_KEY,
        last_finished="max(updated)",
        history_tickets=f"count(DISTINCT IF({in_history}, id, NULL))",
    )
    employed = agents.filter(spans("hired_on", "left_on", period.anchor)).join(
        activity, AGENT_KEY, "left"
    )
    return employed.filter(
        f"last_finished IS NULL OR last_finished < {literal(_get_latest_interval_start(period))}"
    ).selectExpr(
        "assignee_id",
        "team",
        "last_finished",
        f"{age_in_days('last_finished', period.anchor)} AS idle_days",
        "coalesce(history_tickets, 0L) AS history_tickets",
    )


def find_most_overloaded(detail: DataFrame, agents: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` agents per team among those whose total score is above normal.

    Spark also applies the ``row_number`` limit before the shuffle, so each task emits at most ``top_n`` rows per team.
    """
    require_positive("places", top_n)
    totals = aggregate_by(
        detail,
        AGENT_KEY,
        score_value="avg(score_value)",
        current_count="sum(count_last_period)",
    )
    overloaded = _with_team(totals.filter(f"score_value > {NORMAL}"), agents)
    window_spec = (
        "PARTITION BY team ORDER BY score_value DESC, current_count DESC, assignee_id"
    )
    ranked = with_columns(
        overloaded, place=f"row_number() OVER ({window_spec})"
    ).filter(f"place <= {top_n}")
    return ranked.select("team", "place", "assignee_id", "score_value", "current_count")


def roll_up_teams(detail: DataFrame, agents: DataFrame) -> DataFrame:
    """Summarise channel scores at three grains: per team and channel, per team, and overall."""
    measures = {
        "grain": "CASE grouping_id() WHEN 0 THEN 'channel' WHEN 1 THEN 'team' ELSE 'all' END",
        "assignee_count": "count(DISTINCT assignee_id)",
        "group_count": "count(*)",
        "overloaded_count": f"count_if(score_value = {HIGH})",
        "mean_score": "avg(score_value)",
    }
    grouped = _with_team(detail, agents).rollup("team", "channel")
    summary = grouped.agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in measures.items())
    )
    return summary.filter("group_count > 0").selectExpr("grain", "* EXCEPT (grain)")


def roll_up_supervisors(totals: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute the size and mean total score of each agent's unit: the agent plus all direct and indirect reports."""
    require_columns(agents, ["assignee_id", "supervisor_id"])
    nodes = agents.join(totals, AGENT_KEY, "left").selectExpr(
        "assignee_id AS node",
        "supervisor_id AS parent",
        "1L AS unit_size",
        "IF(score_value IS NULL, 0L, 1L) AS scored_count",
        "coalesce(score_value, 0D) AS score_sum",
    )
    return rollup_hierarchy(
        nodes, ["unit_size", "scored_count", "score_sum"]
    ).selectExpr(
        "node AS assignee_id",
        "unit_size",
        "scored_count",
        "try_divide(score_sum, scored_count) AS mean_total",
    )


def _get_latest_interval_start(period: Period) -> date:
    return period.anchor - timedelta(days=period.interval_days - 1)


def _with_team(df: DataFrame, agents: DataFrame) -> DataFrame:
    """Add the ``team`` column, which is null for agents missing from the roster."""
    require_columns(agents, ["assignee_id", "team"])
    return df.join(agents.select("assignee_id", "team"), AGENT_KEY, "left")
