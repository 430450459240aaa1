"""Shared reporting period, scorers and table readers for the standard queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskload.config import CHANNEL_FIELDS, FINISHED_STATUSES, STATUS_FIELDS, Period
from deskload.operators.dense import DenseScorer
from deskload.operators.extract import extract_tickets
from deskload.operators.sparse import SparseScorer
from deskload.sources import schemas
from deskload.sources.tables import read_table, read_tickets, read_updates

ANCHOR = date(2018, 4, 1)
PERIOD = Period(ANCHOR, lookback_days=63, interval_days=7)
DEVELOPER = "nightly"
WEEKS_PER_QUARTER = 13

STATUS_SCORER = DenseScorer(PERIOD, possible_values=FINISHED_STATUSES)
CHANNEL_SCORER = SparseScorer(PERIOD)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def tickets(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the raw tickets table, which must contain ``fields``."""
    return read_tickets(spark, table_path(data_dir, "tickets"), fields)


def extract(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Extract finished tickets with the given ``fields``."""
    return extract_tickets(tickets(spark, data_dir, *fields), fields)


def load_status_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input extract for the status scorer."""
    return extract(spark, data_dir, *STATUS_FIELDS)


def load_channel_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input extract for the channel scorer."""
    return extract(spark, data_dir, *CHANNEL_FIELDS)


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ticket change feed."""
    return read_updates(spark, table_path(data_dir, "ticket_updates"))


def agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the agent roster."""
    return read_table(
        spark, table_path(data_dir, "agents"), schemas.AGENTS_SCHEMA, ["assignee_id"]
    )


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the run requests."""
    return read_table(
        spark,
        table_path(data_dir, "run_requests"),
        schemas.RUN_REQUESTS_SCHEMA,
        schemas.RUN_REQUESTS_SCHEMA.names,
    )


def read_saved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved status extracts, which store dates as strings and have no channel column."""
    required_columns = ["id", "updated", *STATUS_FIELDS]
    return read_table(
        spark,
        table_path(data_dir, "saved_status_rows"),
        schemas.SAVED_ROWS_SCHEMA,
        required_columns,
    )


def read_saved_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved channel extracts as raw CSV lines."""
    return read_table(
        spark,
        table_path(data_dir, "saved_channel_lines"),
        schemas.SAVED_LINES_SCHEMA,
        ["line_id", "line"],
    )
