"""Ingestion and export queries: extracts, sorting, CSV I/O, validation and the result sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskload.config import CHANNEL_FIELDS, STATUS_FIELDS
from deskload.operators.extract import extract_tickets, filter_by_status, project_fields
from deskload.operators.scorer import total_scores
from deskload.plans.delivery import export_extract, export_scores
from deskload.plans.replay import load_saved_lines
from deskload.plans.validation import validate_tickets
from deskload.queries import desk
from deskload.queries.desk import ANCHOR, CHANNEL_SCORER, DEVELOPER, PERIOD
from deskload.reports.tickets import ticket_ages
from deskload.sources import results
from deskload.sources.csv_files import read_csv, write_csv
from deskload.sources.saved_extracts import parse_saved_dates, get_or_create_snapshot
from deskload.sources.schemas import build_extract_schema
from deskload.sources.storage import work_folder

FREE_TEXT_FIELDS = (
    *CHANNEL_FIELDS,
    "country",
    "subject",
    "description",
    "feedback_comment",
)


def ticket_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full tickets table with its declared schema."""
    return desk.tickets(spark, data_dir)


def finished_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed and solved tickets with all their columns."""
    return filter_by_status(desk.tickets(spark, data_dir))


def field_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id, dates, project, country and channel of every ticket, regardless of status."""
    return project_fields(
        desk.tickets(spark, data_dir), ["id_project", "country", "channel"]
    )


def ticket_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's created and updated dates alongside their source timestamps."""
    return project_fields(desk.tickets(spark, data_dir), ["created_at", "updated_at"])


def ticket_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract finished tickets with the default fields and timestamps truncated to dates."""
    return extract_tickets(desk.tickets(spark, data_dir, *STATUS_FIELDS))


def ticket_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and tickets by validation result, and quarantine invalid rows."""
    return validate_tickets(
        desk.tickets(spark, data_dir), PERIOD, work_folder(spark, "quarantine")
    )


def order_by_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the extract sorted and ranked by last update time."""
    return export_extract(
        spark,
        desk.table_path(data_dir, "tickets"),
        work_folder(spark, "ordered-extract"),
    )


def order_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export channel scores with row numbers, sorted by agent, status and channel."""
    scores_df = CHANNEL_SCORER.score(desk.load_channel_extract(spark, data_dir))
    return export_scores(
        scores_df, CHANNEL_SCORER.keys, work_folder(spark, "ordered-scores")
    )


def csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the default extract to CSV and read it back."""
    return _round_trip_extract(spark, data_dir, STATUS_FIELDS)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an extract with free-text fields to CSV and read it back."""
    return _round_trip_extract(spark, data_dir, FREE_TEXT_FIELDS)


def extract_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the channel extract from its snapshot, as a debug run does, creating the snapshot if needed."""
    snapshot_dir = work_folder(spark, "snapshots")
    return get_or_create_snapshot(
        spark,
        snapshot_dir,
        CHANNEL_FIELDS,
        lambda: desk.load_channel_extract(spark, data_dir),
    )


def csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each raw line of the saved extracts, with typed values for valid lines."""
    return load_saved_lines(
        desk.read_saved_lines(spark, data_dir), work_folder(spark, "lines")
    ).verdicts


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates in the saved rows and flag malformed ``updated`` values."""
    return parse_saved_dates(desk.read_saved_rows(spark, data_dir))


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket ages cast to the column types used by the result tables."""
    return results.normalize_types(
        ticket_ages(desk.load_channel_extract(spark, data_dir), ANCHOR)
    )


def stamp_developer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total channel scores with the developer tag used for publishing."""
    return results.stamp_developer(
        total_scores(CHANNEL_SCORER.score(desk.load_channel_extract(spark, data_dir))),
        DEVELOPER,
    )


def append_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append ticket ages to a new table once for each of two developers, and return the table."""
    ages_df = ticket_ages(desk.load_channel_extract(spark, data_dir), ANCHOR)
    destination = work_folder(spark, "results")
    for developer in ("first", "second"):
        results.append_result(ages_df, destination, "ticket_ages", developer)
    return results.read_result(spark, destination, "ticket_ages")


def _round_trip_extract(
    spark: SparkSession, data_dir: str, fields: tuple[str, ...]
) -> DataFrame:
    path = work_folder(spark, "csv")
    write_csv(desk.extract(spark, data_dir, *fields), path)
    return read_csv(spark, path, build_extract_schema(fields))
