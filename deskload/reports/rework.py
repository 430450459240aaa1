"""Rework report: finished tickets that were soon reopened or followed by another ticket from the same requester."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deskload.config import UNFINISHED_STATUSES, require_positive
from deskload.frames import with_columns, require_columns, aggregate_by
from deskload.functions.dates import to_date, week_start
from deskload.functions.literals import all_not_null
from deskload.operators.extract import filter_by_status
from deskload.operators.joins import MAX_BROADCAST_ROWS, left_join_lookup
from deskload.sources.storage import materialize

WEEK = ("assignee_id", "week_start")
ORIGIN_TIMESTAMP = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def find_rework(tickets: DataFrame, within_hours: int = 168) -> DataFrame:
    """Count distinct finished tickets per agent and week, and how many were reopened, followed up, or either.

    A ticket is reopened if it returns to an unfinished status within ``within_hours`` after finishing. It is followed
    up if its requester creates another ticket in that window. These later events do not need an assignee, and a single
    event can flag several finished rows.
    """
    require_positive("within_hours", within_hours)
    require_columns(
        tickets,
        ["id", "created_at", "updated_at", "status", "assignee_id", "requester_id"],
    )
    interval = f"INTERVAL '{within_hours}' HOUR"
    finished = filter_by_status(tickets).filter(
        all_not_null(["id", "assignee_id", "updated_at"])
    )
    finished = finished.select("id", "assignee_id", "requester_id", "updated_at")
    # Reopen events get a null ticket ID so that the same-ticket exclusion does not filter them out.
    reopen_events = filter_by_status(tickets, UNFINISHED_STATUSES).selectExpr(
        "id", "CAST(NULL AS BIGINT)", "updated_at"
    )
    reopened = _flag_subsequent_events(
        finished, "id", reopen_events, interval, "reopened"
    )
    creation_events = tickets.filter("id IS NOT NULL").select(
        "requester_id", "id", "created_at"
    )
    followed = _flag_subsequent_events(
        finished, "requester_id", creation_events, interval, "followed"
    )
    flagged = reopened.unionByName(
        followed.filter("followed"), allowMissingColumns=True
    )
    flagged = with_columns(flagged, week_start=week_start(to_date("updated_at")))
    return aggregate_by(
        aggregate_by(
            flagged, [*WEEK, "id"], reopened="any(reopened)", followed="any(followed)"
        ),
        WEEK,
        finished_count="count(*)",
        reopened_count="count_if(reopened)",
        followed_count="count_if(followed)",
        rework_count="count_if(reopened OR followed)",
    )


def _flag_subsequent_events(
    finished: DataFrame, key_col: str, events: DataFrame, interval: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if an event with the same key but another ticket ID follows within ``interval``.

    The join uses a few boundary events per time slot instead of all events, so a hot key cannot cause a join explosion.
    """
    boundary_events = materialize(
        _select_slot_boundary_events(
            events.toDF("owner", "ticket", "moment"), interval
        ),
        "witnesses",
    )
    keyed = with_columns(
        finished,
        cell=f"concat({key_col}, '/', (updated_at - {ORIGIN_TIMESTAMP}) DIV {interval})",
    )
    joined = left_join_lookup(
        keyed, boundary_events, "cell", boundary_events.count(), MAX_BROADCAST_ROWS // 4
    )
    condition = f"NOT seen.ticket <=> id AND seen.moment > updated_at AND seen.moment - updated_at <= {interval}"
    return joined.selectExpr(
        *finished.columns, f"exists(witnesses, seen -> {condition}) AS {flag_col}"
    )


def _select_slot_boundary_events(events: DataFrame, interval: str) -> DataFrame:
    """Select up to four boundary events per key and time slot: the slot's last two and the next slot's first two.

    Slots are ``interval`` long, so a lookahead window covers the end of one slot and the start of the next. If it
    contains any event, it contains the last of the former or the first of the latter. An event from a second ticket is
    kept on each side in case the first belongs to the finished ticket itself.
    """
    slotted = with_columns(
        events.filter(all_not_null(["owner", "moment"])),
        slot=f"(moment - {ORIGIN_TIMESTAMP}) DIV {interval}",
    )
    ticket_bounds = aggregate_by(
        slotted,
        ["owner", "slot", "ticket"],
        earliest="min(moment)",
        latest="max(moment)",
    )
    ranked = with_columns(
        ticket_bounds,
        ahead="explode(array(0, 1))",
        cell="concat(owner, '/', slot - ahead)",
        moment="IF(ahead = 1, earliest, latest)",
        remoteness=f"(moment - {ORIGIN_TIMESTAMP}) * (2 * ahead - 1)",
        place="row_number() OVER (PARTITION BY cell, ahead ORDER BY remoteness, ticket)",
    )
    return aggregate_by(
        ranked.filter("place <= 2"),
        ["cell"],
        witnesses="collect_list(struct(ticket, moment))",
    )
