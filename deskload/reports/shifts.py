"""Work shifts inferred from agents' ticket update timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deskload.config import FINISHED_STATUSES, require_positive
from deskload.frames import with_columns, require_columns, aggregate_by
from deskload.functions.dates import hours_between
from deskload.functions.literals import all_not_null, is_in
from deskload.sources.storage import materialize

AGENT_SLOT_WINDOW = "OVER (PARTITION BY assignee_id ORDER BY slot)"


def sessionize_work_shifts(tickets: DataFrame, max_pause_hours: int = 8) -> DataFrame:
    """Sessionize each agent's updates into shifts, with touched and finished ticket counts and preceding rest hours.

    A gap longer than ``max_pause_hours`` starts a new shift. Updates are binned into time slots of that length, so no
    slot contains a shift boundary. Window functions run over an agent's slots (a few per day), and every aggregation
    or join on ticket rows includes the slot or ticket ID in its key.
    """
    require_positive("max_pause_hours", max_pause_hours)
    require_columns(tickets, ["id", "updated_at", "status", "assignee_id"])
    max_gap = f"INTERVAL '{max_pause_hours}' HOUR"
    updates = with_columns(
        tickets.filter(all_not_null(["assignee_id", "updated_at"])).select(
            "assignee_id", "id", "updated_at", "status"
        ),
        slot=f"(updated_at - TIMESTAMP_NTZ'0001-01-01 00:00:00') DIV {max_gap}",
    )
    slots = with_columns(
        aggregate_by(
            updates,
            ["assignee_id", "slot"],
            opens="min(updated_at)",
            closes="max(updated_at)",
        ),
        before=f"lag(closes) {AGENT_SLOT_WINDOW}",
        shift_start=f"max(IF(opens - before <= {max_gap}, NULL, opens)) {AGENT_SLOT_WINDOW}",
        rest=f"IF(opens = shift_start, {hours_between('before', 'opens')}, NULL)",
    )
    # Materialize this side of the join so Spark can broadcast it if it is small, or split skewed partitions otherwise.
    slots = materialize(
        slots.select("assignee_id", "slot", "shift_start", "rest"), "slots"
    )
    shift_tickets = aggregate_by(
        updates.join(slots, ["assignee_id", "slot"]),
        ["assignee_id", "shift_start", "id"],
        latest="max(updated_at)",
        finished=f"any({is_in('status', FINISHED_STATUSES)})",
        rest="max(rest)",
    )
    return aggregate_by(
        shift_tickets,
        ["assignee_id", "shift_start"],
        shift_end="max(latest)",
        touched_count="count(id)",
        finished_count="count(id) FILTER (WHERE finished)",
        rest_hours="max(rest)",
    )
