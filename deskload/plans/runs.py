"""Execute scoring runs in publish, research or debug mode."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from deskload.config import (
    DEFAULT_ALPHA,
    FINISHED_STATUSES,
    MEAN,
    STUDENT,
    Estimator,
    InvalidParameters,
    Period,
)
from deskload.operators.dense import DenseScorer
from deskload.operators.extract import extract_tickets, partitioned_by_day
from deskload.operators.scorer import Scorer, total_scores
from deskload.operators.sparse import SparseScorer
from deskload.sources.results import append_result, validate_destination, check_result
from deskload.sources.saved_extracts import get_or_create_snapshot
from deskload.sources.storage import materialize
from deskload.sources.tables import Location, read_tickets

# Default result tables: one detail table per scorer, and a shared totals table.
STATUS_TABLE = "score_result_status"
CHANNEL_TABLE = "score_result_status_channel"
TOTAL_TABLE = "score_result_total"

PUBLISHED = "published"
SCORED = "scored"
COMPARED = "compared"


def choose_scorer(
    period: Period, by_channel: bool, statuses: tuple[str, ...] = ()
) -> Scorer:
    """Return the status or status-and-channel scorer, for an extract filtered to ``statuses`` if any are given."""
    return (
        SparseScorer(period)
        if by_channel
        else DenseScorer(period, possible_values=statuses)
    )


@dataclass(frozen=True)
class Run:
    """The configuration of a scoring run, validated on construction.

    ``by_channel`` selects the sparse scorer instead of the dense one. ``research`` compares three estimators' totals
    instead of scoring with one, and ``debug`` reads a saved extract instead of the source. Neither mode publishes.
    """

    period: Period
    estimator: Estimator = MEAN
    developer: str | None = None
    by_channel: bool = False
    research: bool = False
    debug: bool = False

    def __post_init__(self) -> None:
        self.scorer.check(self.estimator)
        if self.research:
            self.scorer.check(STUDENT)
        if not isinstance(self.developer, (str, type(None))):
            raise InvalidParameters(
                f"the developer tag must be text, got {self.developer!r}"
            )

    @property
    def scorer(self) -> Scorer:
        """The scorer for this run's extract."""
        return choose_scorer(self.period, self.by_channel, FINISHED_STATUSES)

    @property
    def mode(self) -> str:
        """The run's output mode. ``research`` takes precedence over ``debug``."""
        return COMPARED if self.research else SCORED if self.debug else PUBLISHED


@dataclass(frozen=True)
class Locations:
    """Input and output locations for runs. ``source`` and ``destination`` are paths, catalog names or connectors.

    If the source is partitioned by the date of ``updated_at``, set ``day_column`` to enable partition pruning.
    """

    source: Location
    destination: Location | None = None
    snapshots: str | None = None
    source_format: str = "parquet"
    status_table: str = STATUS_TABLE
    channel_table: str = CHANNEL_TABLE
    total_table: str = TOTAL_TABLE
    day_column: str | None = None

    def detail_table(self, run: Run) -> str:
        """Return the name of the run's detail table."""
        return self.channel_table if run.by_channel else self.status_table


class Scores(NamedTuple):
    """The result of a run. A research run has no detail, and its totals have one column per estimator."""

    detail: DataFrame | None
    totals: DataFrame

    @property
    def main(self) -> DataFrame:
        """The run's primary output: the detail if present, otherwise the estimator comparison."""
        return self.totals if self.detail is None else self.detail


def score_and_publish(
    spark: SparkSession,
    source: Location,
    destination: Location,
    anchor: date,
    lookback_days: int,
    interval_days: int,
    developer: str,
    *,
    by_channel: bool = False,
    estimator: Estimator = MEAN,
    run_id: str | None = None,
) -> Scores:
    """Score the tickets in ``source`` and append detail and totals to the result tables in ``destination``."""
    run = Run(
        Period(anchor, lookback_days, interval_days), estimator, developer, by_channel
    )
    return execute(spark, run, Locations(source, destination), run_id)


def execute(
    spark: SparkSession,
    run: Run,
    locations: Locations,
    run_id: str | None = None,
    detail: DataFrame | None = None,
) -> Scores:
    """Execute a run. Retrying a publishing run with the same ``run_id`` writes only the missing results.

    A publishing run with a precomputed ``detail`` does not read the source.
    """
    if run.mode == PUBLISHED:
        return publish_totals(
            publish_detail(spark, run, locations, run_id, detail),
            run,
            locations,
            run_id,
        )
    return score_extract(
        load_extract(spark, run, locations), run.scorer, run.estimator, run.research
    )


def publish_for_developers(
    spark: SparkSession, run: Run, locations: Locations, developers: Sequence[str]
) -> list[Scores]:
    """Publish a run for each of ``developers`` sequentially, reading and scoring the source only once."""
    if run.mode != PUBLISHED:
        raise InvalidParameters("research and debug runs publish nothing")
    developer_runs = [replace(run, developer=developer) for developer in developers]
    validate_locations(run, locations)
    detail = materialize(_score_source(spark, run, locations), "detail")
    return [
        execute(spark, developer_run, locations, detail=detail)
        for developer_run in developer_runs
    ]


def score_extract(
    extract: DataFrame, scorer: Scorer, estimator: Estimator, research: bool
) -> Scores:
    """Score an extract, or compare estimators if ``research`` is set. Nothing is written."""
    if research:
        return Scores(None, scorer.compare(extract, estimator.alpha or DEFAULT_ALPHA))
    detail = scorer.score(extract, estimator)
    return Scores(detail, total_scores(detail))


def publish_detail(
    spark: SparkSession,
    run: Run,
    locations: Locations,
    run_id: str | None = None,
    detail: DataFrame | None = None,
) -> DataFrame:
    """Write the detail and return the stored rows. This is the first of a publishing run's two writes."""
    validate_locations(run, locations, run_id)
    return append_detail(
        _score_source(spark, run, locations) if detail is None else detail,
        run,
        locations,
        run_id,
    )


def append_detail(
    detail: DataFrame, run: Run, locations: Locations, run_id: str | None
) -> DataFrame:
    """Append a run's detail and return the stored rows. A conflict with either result table fails the whole run."""
    check_result(
        total_scores(detail), locations.destination, locations.total_table, run_id
    )
    return _append_run_result(
        detail, locations.detail_table(run), run, locations, run_id
    )


def publish_totals(
    detail: DataFrame, run: Run, locations: Locations, run_id: str | None
) -> Scores:
    """Write totals derived from the stored detail, so both stay consistent if the source changes before a retry."""
    return Scores(
        detail,
        _append_run_result(
            total_scores(detail), locations.total_table, run, locations, run_id
        ),
    )


def validate_locations(
    run: Run, locations: Locations, run_id: str | None = None
) -> None:
    """Raise if a location required by the run is missing or invalid."""
    if run.debug and not locations.snapshots:
        raise InvalidParameters("a debug run needs a snapshot folder")
    if run.mode == PUBLISHED:
        for table in (locations.detail_table(run), locations.total_table):
            validate_destination(locations.destination, table, run_id)


def load_extract(spark: SparkSession, run: Run, locations: Locations) -> DataFrame:
    """Load the finished tickets with the fields that the run's scorer needs. Debug runs use a snapshot."""
    fields = run.scorer.keys

    def extract_from_source(day_column: str | None = None) -> DataFrame:
        tickets = read_tickets(spark, locations.source, fields, locations.source_format)
        return extract_tickets(
            partitioned_by_day(tickets, day_column) if day_column else tickets, fields
        )

    if not run.debug:
        return extract_from_source(locations.day_column)
    validate_locations(run, locations)
    return get_or_create_snapshot(
        spark, locations.snapshots, fields, extract_from_source
    )


def _score_source(spark: SparkSession, run: Run, locations: Locations) -> DataFrame:
    return run.scorer.score(load_extract(spark, run, locations), run.estimator)


def _append_run_result(
    result: DataFrame, table: str, run: Run, locations: Locations, run_id: str | None
) -> DataFrame:
    """Append a result, namespacing the run id by scorer to avoid collisions in the shared totals table."""
    scoped_run_id = run_id and f"{run_id}.{'channel' if run.by_channel else 'status'}"
    return append_result(
        result, locations.destination, table, run.developer, scoped_run_id
    )
