"""Resolve ticket states using a total order, so results are independent of duplicates, batching and arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deskload.frames import with_columns, require_columns, aggregate_by
from deskload.functions.dates import to_date
from deskload.functions.literals import all_not_null, column_list, quoted

STATE_COLUMNS = ("status", "assignee_id", "channel")


def build_precedence_expr(columns: Sequence[str], from_feed: bool) -> str:
    """Build a struct expression that holds a state and sorts the highest-precedence state first.

    States are ordered by ``updated_at`` descending. Ties are broken by ``update_id`` descending, with stored rows
    (which have none) last, and then by each of ``columns`` ascending, nulls last.
    """
    fields = [
        "TIMESTAMP_NTZ'1970-01-01 00:00:00' - updated_at AS staleness",
        "updated_at",
    ]
    if from_feed:
        fields += [
            "update_id IS NULL AS stored",
            "~update_id AS entry_age",
            "update_id",
        ]
    for position, name in enumerate(map(quoted, columns)):
        fields += [f"{name} IS NULL AS missing_{position}", name]
    return f"struct({', '.join(fields)})"


def latest_states(rows: DataFrame, columns: Sequence[str] = STATE_COLUMNS) -> DataFrame:
    """Return each ticket's latest state: ``id, updated_at``, ``columns`` and ``update_id`` if present.

    Supports streaming input. Rows with a null id or timestamp are dropped. Uses an aggregate rather than a window, so
    partial aggregation reduces a heavily skewed ticket to one row per task before the shuffle.
    """
    return _deduplicate_states(rows, ["id"], columns)


def deduplicate_states_by_timestamp(
    rows: DataFrame, columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Like ``latest_states``, but keep one row per ticket and ``updated_at`` timestamp."""
    return _deduplicate_states(rows, ["id", "updated_at"], columns)


def flag_state_changes(states: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Flag changes to ``columns`` within each ticket and ``day``.

    ``states`` must be the complete output of ``deduplicate_states_by_timestamp`` for those days. ``starts_period``
    flags a change, and ``next_change`` is the timestamp of the day's next one. The day's first row (``opens_day``) also
    stores its ``last_change``, so it can represent the whole day in ``link_periods_across_days``.
    """
    state_expr = f"struct({column_list(columns)})"
    window = "OVER (PARTITION BY id, day ORDER BY updated_at)"
    change_expr = f"IF(starts_period, struct(updated_at, {state_expr} AS state), NULL)"
    return with_columns(
        states,
        day=to_date("updated_at"),
        opens_day=f"row_number() {window} = 1",
        starts_period=f"NOT (opens_day OR lag({state_expr}) {window} <=> {state_expr})",
        next_change=f"lead(IF(starts_period, updated_at, NULL)) IGNORE NULLS {window}",
        last_change=f"IF(opens_day, max({change_expr}) OVER (PARTITION BY id, day), NULL)",
    )


def link_periods_across_days(
    flagged_states: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Set ``starts_period`` and ``later_start`` (the next period start on a later day) on each day's first row.

    The window sorts only one row per ticket and day, so even a heavily skewed ticket is bounded by its number of days.
    """
    state_expr = f"struct({column_list(columns)})"
    window = "OVER (PARTITION BY id ORDER BY updated_at)"
    first_daily_states = with_columns(
        flagged_states.filter("opens_day"),
        starts_period=f"NOT (lag(coalesce(last_change.state, {state_expr})) {window} <=> {state_expr})",
        later_start=f"lead(IF(starts_period, updated_at, next_change)) IGNORE NULLS {window}",
    )
    return first_daily_states.unionByName(
        flagged_states.filter("NOT opens_day"), allowMissingColumns=True
    )


def build_state_periods(linked_states: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build validity periods from the output of ``link_periods_across_days``, without a shuffle.

    The period for a day's last change is emitted from that day's first row.
    """
    valid_from_expr = (
        "IF(starts_period AND (opens_day OR next_change IS NOT NULL), updated_at, NULL)"
    )
    row_period = f"{valid_from_expr}, coalesce(next_change, later_start), struct({column_list(columns)})"
    last_change_period = "last_change.updated_at, later_start, last_change.state"
    periods = linked_states.selectExpr(
        "id",
        f"stack(2, {row_period}, {last_change_period}) AS (valid_from, valid_to, state)",
    )
    return periods.filter("valid_from IS NOT NULL").select(
        "id", "valid_from", "valid_to", "state.*"
    )


def _deduplicate_states(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    require_columns(rows, ["id", "updated_at", *columns])
    from_feed = "update_id" in rows.columns
    output_columns = ["updated_at", *columns, *(["update_id"] if from_feed else [])]
    valid_rows = rows.filter(all_not_null(["id", "updated_at"]))
    deduplicated = aggregate_by(
        valid_rows, keys, state=f"min({build_precedence_expr(columns, from_feed)})"
    )
    return deduplicated.selectExpr(
        "id", *(f"state.{quoted(name)}" for name in output_columns)
    )
