"""Schemas of the help desk tables. All columns are nullable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from deskload.frames import SchemaMismatch

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per ticket version; the id repeats each time the ticket changes.
TICKETS_SCHEMA = _schema(
    id=BIGINT,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    type=TEXT,
    subject=TEXT,
    description=TEXT,
    status=TEXT,
    requester_id=BIGINT,
    submitter_id=BIGINT,
    assignee_id=BIGINT,
    id_project=BIGINT,
    id_invoice=BIGINT,
    channel=TEXT,
    country=TEXT,
    manual_category=TEXT,
    auto_category=TEXT,
    subcategory=TEXT,
    feedback_score=TEXT,
    feedback_comment=TEXT,
)

# The ticket update feed. Rows with the same update_id are duplicate deliveries of the same update.
TICKET_UPDATES_SCHEMA = StructType(
    [*_schema(update_id=BIGINT, received_at=TIMESTAMP), *TICKETS_SCHEMA]
)

# A saved extract with unparsed date strings.
SAVED_ROWS_SCHEMA = _schema(
    row_no=BIGINT,
    id=BIGINT,
    created=TEXT,
    updated=TEXT,
    assignee_id=BIGINT,
    status=TEXT,
)

# A saved extract as raw CSV lines.
SAVED_LINES_SCHEMA = _schema(line_id=BIGINT, line=TEXT)

# The roster, one row per agent.
AGENTS_SCHEMA = _schema(
    assignee_id=BIGINT,
    agent_name=TEXT,
    team=TEXT,
    supervisor_id=BIGINT,
    utc_offset_minutes=INT,
    hired_on=DATE,
    left_on=DATE,
    target_low=DOUBLE,
    target_high=DOUBLE,
)

# Requested scoring runs, one row per run.
RUN_REQUESTS_SCHEMA = _schema(
    run_id=BIGINT,
    developer=TEXT,
    anchor_date=DATE,
    lookback_days=INT,
    interval_days=INT,
    use_median=BOOLEAN,
    alpha=DOUBLE,
    channel_flag=TEXT,
    research_flag=TEXT,
    debug_flag=TEXT,
)


def build_extract_schema(fields: Sequence[str]) -> StructType:
    """Build the schema of a ticket extract: ``id, created, updated`` followed by the given ticket columns."""
    unknown_fields = [name for name in fields if name not in TICKETS_SCHEMA.names]
    if unknown_fields:
        raise SchemaMismatch(f"unknown ticket fields {unknown_fields}")
    return StructType(
        [
            *_schema(id=BIGINT, created=DATE, updated=DATE),
            *(TICKETS_SCHEMA[name] for name in fields),
        ]
    )
