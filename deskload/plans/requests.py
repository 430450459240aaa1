"""Process a table of run requests, either by executing each one or by scoring them all into one table.

Requests are job parameters rather than data: they are fetched to the driver one partition at a time and validated by
the same code as a single run.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial, reduce
from itertools import batched, chain
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from deskload.config import DEFAULT_ALPHA, Estimator, InvalidParameters, Period
from deskload.frames import require_columns
from deskload.operators.scorer import Scorer, get_comparison_estimators
from deskload.operators.windows import score_variants, run_parameter_sweep
from deskload.plans.runs import (
    PUBLISHED,
    Locations,
    Run,
    append_detail,
    validate_locations,
    load_extract,
    publish_totals,
)
from deskload.sources.commits import CommitLog
from deskload.sources.storage import work_folder
from deskload.sources.tables import is_folder, create_local_dataframe

log = logging.getLogger(__name__)

REJECTED, FAILED = "rejected", "failed"
PARAMETER_COLUMNS = (
    "anchor_date",
    "lookback_days",
    "interval_days",
    "use_median",
    "alpha",
    "run_id",
)
MODE_COLUMNS = ("developer", "channel_flag", "research_flag", "debug_flag")
REPORT_SCHEMA = "run_id BIGINT, outcome STRING, detail_table STRING, detail_rows BIGINT, total_rows BIGINT"
# Maximum number of runs whose parameters are inlined as literals in one plan. More runs need extra ticket scans.
RUNS_PER_PASS = 128


class RunReport(NamedTuple):
    """The outcome of a request."""

    run_id: int
    outcome: str
    detail_table: str | None = None
    detail_rows: int = 0
    total_rows: int = 0


class Job(NamedTuple):
    """A validated request and, once computed, its scores for each estimator."""

    run_id: int
    run: Run
    scores: DataFrame | None = None

    @property
    def alpha(self) -> float:
        """The significance level of the Student's t band in an estimator comparison."""
        return self.run.estimator.alpha or DEFAULT_ALPHA

    def variants(self) -> list[tuple[int, Period, Estimator]]:
        """Return the ``(run_id, period, estimator)`` combinations to score for this job."""
        estimators = (
            get_comparison_estimators(self.alpha).values()
            if self.run.research
            else [self.run.estimator]
        )
        return [(self.run_id, self.run.period, estimator) for estimator in estimators]


def parse_run_request(request: Row) -> Run:
    """Parse a request row into a ``Run``. Any non-empty string enables a flag, even '0'."""
    return Run(
        *_parse_parameters(request),
        developer=request.developer,
        by_channel=bool(request.channel_flag),
        research=bool(request.research_flag),
        debug=bool(request.debug_flag),
    )


def run_requests(
    requests: DataFrame, locations: Locations, reviews: str, max_workers: int = 4
) -> DataFrame:
    """Execute the valid requests, up to ``max_workers`` concurrently, and return one report row per request.

    Runs that share an extract are aggregated in one pass. Invalid requests are rejected and runs that raise are
    reported as failed, without blocking the others. Non-publishing runs write their results under ``reviews``.
    Writes to a destination directory are idempotent per request, so the table can safely be reprocessed.
    """
    require_columns(requests, PARAMETER_COLUMNS + MODE_COLUMNS)
    spark = requests.sparkSession
    reports: list[RunReport] = []
    jobs_by_extract: dict[tuple[bool, bool], list[Job]] = defaultdict(list)
    for request in requests.toLocalIterator():
        try:
            run = parse_run_request(request)
        except InvalidParameters as error:
            log.warning("request %s is rejected: %s", request.run_id, error)
            reports.append(RunReport(request.run_id, REJECTED))
        else:
            validate_locations(run, locations)
            jobs_by_extract[run.by_channel, run.debug].append(Job(request.run_id, run))
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        jobs = chain.from_iterable(
            pool.map(
                with_session(partial(_score, spark, locations)),
                jobs_by_extract.values(),
            )
        )
        # Destinations other than directories may not support concurrent appends to one table.
        map_fn = pool.map if is_folder(locations.destination) else map
        reports += map_fn(
            with_session(partial(_write_job_results, spark, locations, reviews)), jobs
        )
    return create_local_dataframe(spark, reports, REPORT_SCHEMA)


def sweep_requests(
    requests: DataFrame, extract: DataFrame, scorer: Scorer
) -> DataFrame:
    """Return detail scores for the period and estimator of each request ``scorer`` supports, ignoring mode flags."""
    require_columns(requests, PARAMETER_COLUMNS)
    batch_scores = [
        run_parameter_sweep(extract, scorer, dict(runs))
        for runs in batched(_iter_valid_requests(requests, scorer), RUNS_PER_PASS)
    ]
    if not batch_scores:
        return scorer.score(extract.filter("false")).selectExpr(
            "CAST(NULL AS BIGINT) AS run_id", "*"
        )
    return reduce(DataFrame.union, batch_scores)


def _parse_parameters(request: Row) -> tuple[Period, Estimator]:
    period = Period(request.anchor_date, request.lookback_days, request.interval_days)
    return period, Estimator("median" if request.use_median else "mean", request.alpha)


def _iter_valid_requests(
    requests: DataFrame, scorer: Scorer
) -> Iterator[tuple[int, tuple[Period, Estimator]]]:
    # Sort so that requests with the same period land in the same pass and share their counts.
    for request in (
        requests.select(*PARAMETER_COLUMNS)
        .sortWithinPartitions(*PARAMETER_COLUMNS)
        .toLocalIterator()
    ):
        try:
            period, estimator = _parse_parameters(request)
            replace(scorer, period=period).check(estimator)
        except InvalidParameters as error:
            log.info("request %s is left out of the sweep: %s", request.run_id, error)
        else:
            yield request.run_id, (period, estimator)


def _score(spark: SparkSession, locations: Locations, jobs: Sequence[Job]) -> list[Job]:
    """Score jobs that share an extract, in batches of up to ``RUNS_PER_PASS``."""
    return [
        job
        for batch in batched(jobs, RUNS_PER_PASS)
        for job in _score_in_one_pass(spark, locations, batch)
    ]


def _score_in_one_pass(
    spark: SparkSession, locations: Locations, jobs: Sequence[Job]
) -> list[Job]:
    """Score jobs in one pass. On error, bisect and retry to isolate the failing jobs, which are returned unscored."""
    try:
        run = jobs[0].run
        path = work_folder(spark, "requested")
        variants = chain.from_iterable(map(Job.variants, jobs))
        scores = score_variants(
            load_extract(spark, run, locations), run.scorer, variants
        )
        scores.hint("rebalance", "run_id").write.partitionBy("run_id").parquet(path)
    except Exception:
        log.exception("requests %s could not be scored", [job.run_id for job in jobs])
        if len(jobs) == 1:
            return list(jobs)
        halves = (jobs[: len(jobs) // 2], jobs[len(jobs) // 2 :])
        return [
            job for half in halves for job in _score_in_one_pass(spark, locations, half)
        ]
    stored = spark.read.schema(scores.schema).parquet(path)
    return [
        job._replace(scores=stored.filter(f"run_id = {job.run_id}").drop("run_id"))
        for job in jobs
    ]


def _write_job_results(
    spark: SparkSession, locations: Locations, reviews: str, job: Job
) -> RunReport:
    if job.scores is None:
        return RunReport(job.run_id, FAILED)
    run = job.run
    name = f"request{job.run_id}"
    detail = job.scores.drop("estimator")
    try:
        if run.mode != PUBLISHED:
            result = (
                run.scorer.side_by_side(job.scores, job.alpha)
                if run.research
                else detail
            )
            CommitLog(spark, f"{reviews}/{name}").commit(run.mode, result.write.parquet)
            return RunReport(job.run_id, run.mode)
        idempotency_key = name if is_folder(locations.destination) else None
        detail, totals = publish_totals(
            append_detail(detail, run, locations, idempotency_key),
            run,
            locations,
            idempotency_key,
        )
        return RunReport(
            job.run_id,
            PUBLISHED,
            locations.detail_table(run),
            detail.count(),
            totals.count(),
        )
    except Exception:
        log.exception("the scores of request %s could not be stored", job.run_id)
        return RunReport(job.run_id, FAILED)
