"""Incremental table updates from the update feed, in weekly batches or as a stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from deskload.config import CHANNEL_FIELDS, FEED_COLUMNS, SOURCE_COLUMNS, Period
from deskload.operators.extract import extract_tickets
from deskload.operators.sparse import SparseScorer
from deskload.plans.incremental import (
    IncrementalTable,
    TicketHistory,
    TicketStates,
    WeeklyCounts,
    WeeklyExtract,
)
from deskload.plans.restatement import RestatedScores
from deskload.queries import desk
from deskload.queries.desk import ANCHOR, CHANNEL_SCORER, STATUS_SCORER
from deskload.sources.schemas import TICKET_UPDATES_SCHEMA, TICKETS_SCHEMA
from deskload.sources.storage import work_folder
from deskload.streaming.feeds import union_with_stored_tickets
from deskload.streaming.job import StreamJob
from deskload.streaming.scores import (
    LiveChannelScores,
    LiveStatusScores,
    OverloadAlerts,
)
from deskload.streaming.tickets import LiveDailyCounts, LiveExtract, LiveOpenTickets

# Number of weeks after the anchor date that the streaming job scores.
LIVE_WEEKS = 4


def merge_ticket_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored tickets and return each ticket's latest state."""
    return _run_incremental_load(
        spark, data_dir, TicketStates(spark, work_folder(spark, "states"))
    )


def ticket_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's assignee and status history (SCD Type 2), corrected for late-arriving updates."""
    return _run_incremental_load(
        spark, data_dir, TicketHistory(spark, work_folder(spark, "history"))
    )


def refresh_extract_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the affected weekly partitions and return the updated extract."""
    return _run_incremental_load(
        spark, data_dir, WeeklyExtract(spark, work_folder(spark, "weekly-extract"))
    )


def incremental_week_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the exact weekly counts from the feed without recounting the stored tickets."""
    return _run_incremental_load(
        spark, data_dir, WeeklyCounts(spark, work_folder(spark, "week-counts"))
    )


def upsert_restated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate channel scores for late-arriving tickets and return them with the originally published values."""
    scores = RestatedScores(spark, work_folder(spark, "restated"), CHANNEL_SCORER)
    extract = desk.load_channel_extract(spark, data_dir)
    scores.publish(extract)
    scores.restate(
        extract.unionByName(
            extract_tickets(desk.updates(spark, data_dir), CHANNEL_FIELDS)
        )
    )
    return scores.detail.read()


def stream_ticket_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated extract from the streaming feed."""
    return _run_streaming_job(
        LiveExtract(spark, work_folder(spark, "live-extract")), data_dir
    )


def stream_status_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all tickets as a stream and return the final status scores."""
    job = LiveStatusScores(spark, work_folder(spark, "live-status"), STATUS_SCORER)
    return job.run(
        job.replay(
            desk.table_path(data_dir, "tickets"),
            TICKETS_SCHEMA,
            [*SOURCE_COLUMNS, "assignee_id"],
        )
    )


def stream_channel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel scores for the anchor date and the next four Sundays from stored tickets and the feed."""
    scorer = SparseScorer(Period(ANCHOR + timedelta(weeks=LIVE_WEEKS)))
    job = LiveChannelScores(
        spark, work_folder(spark, "live-channel"), scorer, anchors=LIVE_WEEKS + 1
    )
    job.set_history(desk.tickets(spark, data_dir, *CHANNEL_FIELDS))
    return _run_streaming_job(job, data_dir)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count finished tickets per agent and day in the streaming feed, and how many arrived late."""
    return _run_streaming_job(
        LiveDailyCounts(spark, work_folder(spark, "live-days")), data_dir
    )


def stream_open_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agent's open tickets after applying the feed's completions, reopenings and reassignments."""
    return _run_streaming_job(
        LiveOpenTickets(spark, work_folder(spark, "live-open")),
        data_dir,
        after_tickets=True,
    )


def stream_overload_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when running weekly counts in the feed exceed their stored upper bounds."""
    job = OverloadAlerts(
        spark, work_folder(spark, "alerts"), first_week=ANCHOR + timedelta(days=1)
    )
    job.set_baseline(desk.tickets(spark, data_dir, *CHANNEL_FIELDS))
    return _run_streaming_job(job, data_dir)


def _run_incremental_load(
    spark: SparkSession, data_dir: str, table: IncrementalTable
) -> DataFrame:
    return table.catch_up(
        desk.tickets(spark, data_dir, *CHANNEL_FIELDS), desk.updates(spark, data_dir)
    )


def _run_streaming_job(
    job: StreamJob, data_dir: str, after_tickets: bool = False
) -> DataFrame:
    feed = job.replay(
        desk.table_path(data_dir, "ticket_updates"), TICKET_UPDATES_SCHEMA, FEED_COLUMNS
    )
    return job.run(
        union_with_stored_tickets(feed, desk.table_path(data_dir, "tickets"))
        if after_tickets
        else feed
    )
