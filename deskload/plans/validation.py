"""Validate raw tickets before scoring."""

from __future__ import annotations

from datetime import timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from deskload.config import CHANNEL_FIELDS, FINISHED_STATUSES, Period
from deskload.frames import with_columns, aggregate_by
from deskload.functions.dates import to_date
from deskload.functions.literals import literal, is_in
from deskload.sources.schemas import TICKETS_SCHEMA
from deskload.sources.tables import check_schema

# Verdicts that indicate a data quality issue in the source rather than an out-of-scope row.
DEFECT_REASONS = ("odd_status", "no_id", "no_assignee", "no_date")


def add_validation_verdicts(tickets: DataFrame, period: Period) -> DataFrame:
    """Add a ``verdict`` column with the first reason that excludes the row from scoring, or 'ok'."""
    check_schema(tickets, TICKETS_SCHEMA, ["id", "updated_at", *CHANNEL_FIELDS])
    is_finished = is_in("status", FINISHED_STATUSES)
    normalized_status = f"translate(trim(status), {literal(ascii_uppercase)}, {literal(ascii_lowercase)})"
    rules = {
        "odd_status": f"NOT {is_finished} AND {is_in(normalized_status, FINISHED_STATUSES)}",
        "unfinished": f"status IS NULL OR NOT {is_finished}",
        "no_id": "id IS NULL",
        "no_assignee": "assignee_id IS NULL",
        "no_date": "updated_at IS NULL",
        "too_old": f"{to_date('updated_at')} < {literal(period.anchor - timedelta(days=period.lookback_days))}",
        "after_anchor": f"{to_date('updated_at')} > {literal(period.anchor)}",
        "no_channel": "channel IS NULL",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(reason)}"
        for reason, condition in rules.items()
    )
    return with_columns(tickets, verdict=f"CASE {when_clauses} ELSE 'ok' END")


def validate_tickets(
    tickets: DataFrame, period: Period, quarantine_path: str
) -> DataFrame:
    """Write defective rows in full to the new directory ``quarantine_path``, and count rows and tickets per verdict."""
    validated = add_validation_verdicts(tickets, period)
    validated.filter(is_in("verdict", DEFECT_REASONS)).write.parquet(quarantine_path)
    return aggregate_by(
        validated, ["verdict"], row_count="count(*)", ticket_count="count(DISTINCT id)"
    )
