"""Alternative ticket extracts, each of which changes what the scorers measure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from deskload.config import (
    CHANNEL_FIELDS,
    FINISHED_STATUSES,
    SOURCE_COLUMNS,
    UNFINISHED_STATUSES,
)
from deskload.frames import with_columns, require_columns, aggregate_by
from deskload.functions.dates import to_date
from deskload.functions.literals import literal, is_in
from deskload.operators.counting import Calendar
from deskload.operators.extract import (
    extract_tickets,
    filter_by_status,
    get_partition_columns,
    project_fields,
)
from deskload.operators.joins import left_join_lookup
from deskload.operators.states import latest_states

MINUTES_PER_DAY = 24 * 60


def extract_by_category(tickets: DataFrame) -> DataFrame:
    """Extract finished tickets with a ``category``: the manual category, falling back to the automatic one."""
    require_columns(tickets, ["manual_category", "auto_category"])
    categorized = with_columns(
        tickets, category="coalesce(manual_category, auto_category)"
    )
    return extract_tickets(categorized, ["assignee_id", "category"])


def extract_by_stage(tickets: DataFrame) -> DataFrame:
    """Extract both finished and unfinished tickets, with a ``stage`` of 'done' or 'in_progress'."""
    require_columns(tickets, ["status"])
    with_stage = with_columns(
        tickets,
        stage=f"IF({is_in('status', FINISHED_STATUSES)}, 'done', 'in_progress')",
    )
    return extract_tickets(
        with_stage,
        ["assignee_id", "stage"],
        statuses=FINISHED_STATUSES + UNFINISHED_STATUSES,
    )


def extract_latest_states(tickets: DataFrame, since: date) -> DataFrame:
    """Return one row per ticket whose latest state is finished and was updated on or after ``since``.

    Rows before ``since`` can never supersede later ones, so they are filtered out before the shuffle.
    """
    recent = tickets.filter(
        " AND ".join(
            f"{day_expr} >= {literal(since)}" for day_expr in _update_day_exprs(tickets)
        )
    )
    return with_columns(
        filter_by_status(latest_states(recent)), updated=to_date("updated_at")
    )


def extract_local_days(
    tickets: DataFrame, agents: DataFrame, calendar: Calendar
) -> DataFrame:
    """Extract finished tickets that may fall in the calendar's range, with ``updated`` in the assignee's local time."""
    require_columns(agents, ["assignee_id", "utc_offset_minutes"])
    offsets = agents.filter("utc_offset_minutes != 0").select(
        "assignee_id", "utc_offset_minutes"
    )
    offset_stats = aggregate_by(
        offsets,
        [],
        size="count(*)",
        widest="max(abs(CAST(utc_offset_minutes AS BIGINT)))",
    ).first()
    padding_days = (offset_stats.widest or 0) // MINUTES_PER_DAY + 1
    start_expr = f"date_sub({literal(calendar.first_day)}, {padding_days})"
    end_expr = f"date_add({literal(calendar.last_day)}, {padding_days})"
    date_filter = " AND ".join(
        f"{day_expr} >= {start_expr} AND {day_expr} <= {end_expr}"
        for day_expr in _update_day_exprs(tickets)
    )
    candidates = (
        filter_by_status(tickets)
        .filter(date_filter)
        .select(*SOURCE_COLUMNS, "assignee_id", "channel")
    )
    local_time_expr = (
        "updated_at + make_dt_interval(0, 0, coalesce(utc_offset_minutes, 0))"
    )
    localized = with_columns(
        left_join_lookup(candidates, offsets, "assignee_id", offset_stats.size),
        updated_at=local_time_expr,
    )
    return project_fields(localized, CHANNEL_FIELDS)


def _update_day_exprs(tickets: DataFrame) -> list[str]:
    return [to_date("updated_at"), *get_partition_columns(tickets)]
