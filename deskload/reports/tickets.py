"""Ticket-level reports: ticket age, double counting, open backlog and resolution time."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from deskload.config import FINISHED_STATUSES, UNFINISHED_STATUSES, Period
from deskload.frames import (
    with_columns,
    repartition_for_explode,
    require_columns,
    aggregate_by,
)
from deskload.functions.dates import age_in_days, to_date, hours_between
from deskload.functions.literals import all_not_null, literal, is_in
from deskload.operators.counting import Calendar, assign_buckets
from deskload.operators.dense import DenseScorer
from deskload.operators.extract import filter_by_status
from deskload.operators.states import latest_states

BITS_PER_MASK = 64
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def ticket_ages(extract: DataFrame, anchor: date) -> DataFrame:
    """Compute the time from last update to ``anchor`` for each channel extract row; negative for later updates."""
    df = extract.select("id", "assignee_id", "channel", "updated")
    return with_columns(
        df, age_days=age_in_days("updated", anchor), age_weeks="age_days / 7"
    )


def find_double_counted(
    extract: DataFrame, period: Period, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Return tickets that the status scorer counts under more than one combination of agent, status and interval.

    For each ticket and agent, the intervals are encoded as bitmasks, one set per status. All four distinct counts are
    derived from these with bitwise OR, whereas ``count(DISTINCT ...)`` would shuffle every combination once per count.
    """
    scorer = DenseScorer(period)
    calendar = scorer.calendar()
    chunks = range(math.ceil(calendar.size / BITS_PER_MASK))
    mask_cols = [
        [f"mask_{i}_{chunk}" for chunk in chunks] for i in range(len(statuses))
    ]
    mask_exprs = {
        mask_cols[i][chunk]: _build_bucket_bitmask_expr(status, chunk)
        for i, status in enumerate(statuses)
        for chunk in chunks
    }
    bucketed = assign_buckets(
        filter_by_status(extract, statuses).filter("id IS NOT NULL"),
        scorer.keys,
        calendar,
    )
    tickets = aggregate_by(
        aggregate_by(bucketed, ["id", "assignee_id"], **mask_exprs),
        ["id"],
        credit_count="sum("
        + " + ".join(f"bit_count({mask})" for mask in mask_exprs)
        + ")",
        assignee_count="count(*)",
        **{mask: f"bit_or({mask})" for mask in mask_exprs},
    )
    interval_masks = [
        "(" + " | ".join(chunk_masks) + ")" for chunk_masks in zip(*mask_cols)
    ]
    return with_columns(
        tickets.filter("credit_count > 1"),
        status_count=" + ".join(
            f"IF(({' | '.join(status_masks)}) = 0, 0L, 1L)"
            for status_masks in mask_cols
        ),
        interval_count=" + ".join(
            f"CAST(bit_count({mask}) AS BIGINT)" for mask in interval_masks
        ),
        in_history_and_current=f"bit_get({interval_masks[0]}, 0) = 1 AND interval_count > 1",
    ).drop(*mask_exprs)


def compute_daily_backlog(tickets: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute each agent's open ticket count and oldest ticket age at the end of each day in ``calendar``.

    A ticket is attributed to its latest assignee from creation until the day before it was finished. Tickets with the
    same date range are aggregated before exploding into days, so the calendar size bounds the row count per agent.
    """
    states = latest_states(tickets, ["status", "assignee_id", "created_at"])
    open_ranges = with_columns(
        filter_by_status(states, FINISHED_STATUSES + UNFINISHED_STATUSES).filter(
            all_not_null(["assignee_id", "created_at"])
        ),
        created=to_date("created_at"),
        first_day=f"greatest(created, {literal(calendar.first_day)})",
        finished=f"IF({is_in('status', FINISHED_STATUSES)}, {to_date('updated_at')}, NULL)",
        last_day=f"least(date_sub(finished, 1), {literal(calendar.last_day)})",
    )
    range_counts = aggregate_by(
        open_ranges.filter("first_day <= last_day"),
        ["assignee_id", "first_day", "last_day"],
        tickets="count(*)",
        created="min(created)",
    )
    daily = with_columns(
        repartition_for_explode(range_counts, "assignee_id"),
        backlog_date="explode(sequence(first_day, last_day))",
    )
    return aggregate_by(
        daily,
        ["assignee_id", "backlog_date"],
        open_count="sum(tickets)",
        oldest_days="datediff(backlog_date, min(created))",
    )


def estimate_resolution_quantiles(
    tickets: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of resolution hours per status and channel, using each ticket's shortest time per group."""
    group_cols = ["status", "channel"]
    require_columns(tickets, ["id", "created_at", "updated_at", *group_cols])
    finished = (
        filter_by_status(tickets)
        .filter(all_not_null(["id", *group_cols]))
        .filter("updated_at >= created_at")
    )
    durations = aggregate_by(
        finished,
        [*group_cols, "id"],
        hours=f"min({hours_between('created_at', 'updated_at')})",
    )
    probabilities = literal([percentile / 100 for percentile in percentiles])
    summary = aggregate_by(
        durations,
        group_cols,
        ticket_count="count(*)",
        hours=f"percentile_approx(hours, {probabilities}, {QUANTILE_ACCURACY})",
    )
    quantile_exprs = (
        f"hours[{i}] AS p{percentile}_hours" for i, percentile in enumerate(percentiles)
    )
    return summary.selectExpr(*group_cols, "ticket_count", *quantile_exprs)


def _build_bucket_bitmask_expr(status: str, chunk: int) -> str:
    """Build an aggregate expression that sets a bit for each bucket in a calendar ``chunk`` with a ``status`` row."""
    condition = f"status = {literal(status)} AND bucket DIV {BITS_PER_MASK} = {chunk}"
    return (
        f"bit_or(IF({condition}, shiftleft(1L, bucket - {chunk * BITS_PER_MASK}), 0L))"
    )
