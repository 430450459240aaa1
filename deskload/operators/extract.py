"""Build and validate the ticket extract, the input to every scorer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskload.config import FINISHED_STATUSES, STATUS_FIELDS
from deskload.frames import SchemaMismatch, require_columns
from deskload.functions.dates import to_date
from deskload.functions.literals import is_in, quoted

PARTITION_DAY = "_partition_day"


def extract_tickets(
    tickets: DataFrame,
    fields: Sequence[str | Column] | None = None,
    statuses: Sequence[str] = FINISHED_STATUSES,
) -> DataFrame:
    """Select ``id, created, updated`` and the requested fields for finished tickets. Duplicates are kept."""
    return project_fields(filter_by_status(tickets, statuses), fields)


def filter_by_status(
    tickets: DataFrame, statuses: Sequence[str] = FINISHED_STATUSES
) -> DataFrame:
    """Keep rows whose status exactly matches one of ``statuses``."""
    require_columns(tickets, ["status"])
    return tickets.filter(is_in("status", statuses))


def project_fields(
    tickets: DataFrame, fields: Sequence[str | Column] | None = None
) -> DataFrame:
    """Select the id, the creation and last update dates, and ``fields`` (assignee and status by default)."""
    fields = fields or STATUS_FIELDS
    require_columns(
        tickets,
        [
            "id",
            "created_at",
            "updated_at",
            *(name for name in fields if isinstance(name, str)),
        ],
    )
    date_columns = (
        F.expr(f"{to_date(f'{name}_at')} AS {name}") for name in ("created", "updated")
    )
    extract = tickets.select(
        "id", *date_columns, *fields, *get_partition_columns(tickets)
    )
    if len(set(extract.columns)) < len(extract.columns):
        raise SchemaMismatch(f"the fields repeat a column: {extract.columns}")
    return extract


def partitioned_by_day(tickets: DataFrame, column: str) -> DataFrame:
    """Declare that the table is partitioned by ``column``, the date of ``updated_at``.

    This enables partition pruning on date filters, which Spark cannot do from a timezone-naive timestamp. The column
    is used only for pruning: the date a row is counted on always comes from ``updated_at``.
    """
    require_columns(tickets, [column])
    if (dtype := dict(tickets.dtypes)[column]) != "date":
        raise SchemaMismatch(f"column {column} must be date, found {dtype}")
    return tickets.withColumn(PARTITION_DAY, F.col(quoted(column)))


def get_partition_columns(df: DataFrame) -> list[str]:
    """Return a list with the partition column added by ``partitioned_by_day``, or an empty list if it is absent."""
    return [PARTITION_DAY] if PARTITION_DAY in df.columns else []


def require_extract(extract: DataFrame, keys: Sequence[str]) -> None:
    """Validate the schema for counting by ``keys``. A timestamp in ``updated`` would exclude most of the last day."""
    require_columns(extract, ["id", "updated", *keys])
    if (dtype := dict(extract.dtypes)["updated"]) != "date":
        raise SchemaMismatch(f"column updated must be date, found {dtype}")
