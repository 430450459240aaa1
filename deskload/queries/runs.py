"""End-to-end runs from the source to the result tables: publishing, research, debugging and backfills."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from deskload.frames import aggregate_by
from deskload.operators.dense import DenseScorer
from deskload.plans import backfill, runs
from deskload.plans.replay import load_saved_lines, load_saved_rows
from deskload.plans.requests import run_requests
from deskload.plans.runs import CHANNEL_TABLE, STATUS_TABLE, TOTAL_TABLE, Locations, Run
from deskload.queries import desk
from deskload.queries.desk import (
    CHANNEL_SCORER,
    STATUS_SCORER,
    DEVELOPER,
    PERIOD,
    WEEKS_PER_QUARTER,
)
from deskload.sources.connectors import Connector
from deskload.sources.csv_files import READ_OPTIONS
from deskload.sources.results import read_result
from deskload.sources.storage import work_folder

# Saved extracts are scored using the statuses present in the data.
BY_SAVED_STATUS = DenseScorer(PERIOD)
JSON_EXPORT = {
    "timestampNTZFormat": "dd.MM.yyyy HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
    "mode": "FAILFAST",
}


def score_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the default run to a new destination and return the stored status detail."""
    places = _build_run_locations(spark, data_dir)
    _publish(spark, places, DEVELOPER)
    return read_result(spark, places.destination, STATUS_TABLE)


def score_and_publish_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the channel run to a new destination and return the stored channel detail."""
    places = _build_run_locations(spark, data_dir)
    _publish(spark, places, DEVELOPER, by_channel=True)
    return read_result(spark, places.destination, CHANNEL_TABLE)


def publish_shared_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish by status, by channel and by status again to one destination, and return the shared totals table."""
    places = _build_run_locations(spark, data_dir)
    _publish(spark, places, "by_status")
    _publish(spark, places, "by_channel", by_channel=True)
    _publish(spark, places, "by_status")
    return read_result(spark, places.destination, TOTAL_TABLE)


def publish_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only a channel run's detail, restart the run twice, and return each total with its detail row count."""
    places = _build_run_locations(spark, data_dir)
    run = Run(PERIOD, developer=DEVELOPER, by_channel=True)
    run_id = f"channel-{PERIOD.anchor}"
    runs.publish_detail(spark, run, places, run_id)
    runs.execute(spark, run, places, run_id)
    runs.execute(spark, run, places, run_id)
    row_counts = aggregate_by(
        read_result(spark, places.destination, CHANNEL_TABLE),
        ["assignee_id"],
        detail_rows="count(*)",
    )
    return read_result(spark, places.destination, TOTAL_TABLE).join(
        row_counts, "assignee_id", "left"
    )


def publish_through_connectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two channel runs from a JSON export to semicolon-delimited CSV. Return each detail row with its total."""
    folder = work_folder(spark, "outside")
    source = Connector("json", {**JSON_EXPORT, "path": f"{folder}/tickets"})
    source.append(desk.tickets(spark, data_dir))
    # Use a unique null sentinel; otherwise the CSV reader treats empty strings as null.
    csv_options = {**READ_OPTIONS, "sep": ";", "nullValue": f"null-{uuid.uuid4().hex}"}
    places = Locations(
        source, Connector("csv", {**csv_options, "path": f"{folder}/results/{{table}}"})
    )
    _, result = runs.publish_for_developers(
        spark, Run(PERIOD, by_channel=True), places, ["first", "second"]
    )
    detail = read_result(spark, places.destination, CHANNEL_TABLE, result.detail.schema)
    totals = read_result(spark, places.destination, TOTAL_TABLE, result.totals.schema)
    joined = detail.join(
        totals.withColumnRenamed("score_value", "total_score"),
        ["assignee_id", "developer"],
    )
    return joined.select(*detail.columns[:-1], "total_score", "developer")


def estimator_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run in research mode and return each agent's status total for the mean, median and 95% Student's t estimators."""
    return runs.execute(
        spark, Run(PERIOD, research=True), _build_source_locations(data_dir)
    ).totals


def estimator_comparison_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run in research mode and return each agent's channel total per estimator."""
    return runs.execute(
        spark,
        Run(PERIOD, by_channel=True, research=True),
        _build_source_locations(data_dir),
    ).totals


def snapshot_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the extract in one debug run, then score the snapshot in a second and return its detail."""
    return _run_debug_twice(spark, data_dir, Run(PERIOD, debug=True))


def snapshot_and_score_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot and score by channel in two debug runs. Empty channels are read back as null and so are not scored."""
    return _run_debug_twice(spark, data_dir, Run(PERIOD, by_channel=True, debug=True))


def replay_saved_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status scores from a saved extract whose dates are stored as strings."""
    return BY_SAVED_STATUS.score(
        load_saved_rows(desk.read_saved_rows(spark, data_dir)).extract
    )


def replay_saved_extract_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel scores from saved raw CSV lines, quarantining invalid lines."""
    return CHANNEL_SCORER.score(
        load_saved_lines(
            desk.read_saved_lines(spark, data_dir), work_folder(spark, "lines")
        ).extract
    )


def replay_estimator_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three estimators' status totals on a saved extract."""
    return BY_SAVED_STATUS.compare(
        load_saved_rows(desk.read_saved_rows(spark, data_dir)).extract
    )


def run_requested_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and execute the run requests, and return the outcome of each."""
    return run_requests(
        desk.requests(spark, data_dir),
        _build_run_locations(spark, data_dir),
        work_folder(spark, "reviews"),
    )


def backfill_status_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill status scores for each Sunday of the last quarter, stored by anchor date."""
    extract = desk.load_status_extract(spark, data_dir)
    return backfill.backfill_anchors(
        extract, STATUS_SCORER, WEEKS_PER_QUARTER, work_folder(spark, "backfill")
    )


def backfill_channel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill channel scores for every week of the ticket history, stored with their anchor date."""
    return backfill.backfill_history(
        desk.load_channel_extract(spark, data_dir),
        CHANNEL_SCORER,
        work_folder(spark, "backfill"),
    )


def _build_source_locations(data_dir: str) -> Locations:
    return Locations(desk.table_path(data_dir, "tickets"))


def _build_run_locations(spark: SparkSession, data_dir: str) -> Locations:
    folder = work_folder(spark, "run")
    return Locations(
        desk.table_path(data_dir, "tickets"), f"{folder}/results", f"{folder}/snapshots"
    )


def _publish(
    spark: SparkSession, places: Locations, developer: str, by_channel: bool = False
) -> None:
    period_args = (PERIOD.anchor, PERIOD.lookback_days, PERIOD.interval_days)
    runs.score_and_publish(
        spark,
        places.source,
        places.destination,
        *period_args,
        developer,
        by_channel=by_channel,
    )


def _run_debug_twice(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    places = _build_run_locations(spark, data_dir)
    runs.execute(spark, run, places)
    return runs.execute(spark, run, places).detail
