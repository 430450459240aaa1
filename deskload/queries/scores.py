"""Score details and totals for both scorers, every estimator, and alternative ticket views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskload.config import MEDIAN, MEDIAN_STUDENT, STUDENT
from deskload.operators import views
from deskload.operators.dense import DenseScorer
from deskload.operators.scorer import total_scores
from deskload.operators.sparse import SparseScorer
from deskload.plans.requests import sweep_requests
from deskload.queries import desk
from deskload.queries.desk import CHANNEL_SCORER, STATUS_SCORER, PERIOD


def score_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each agent's latest week per status against their historical mean and standard error."""
    return STATUS_SCORER.score(desk.load_status_extract(spark, data_dir))


def score_by_status_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status scores around the median, which is robust to an outlier week."""
    return STATUS_SCORER.score(desk.load_status_extract(spark, data_dir), MEDIAN)


def score_by_status_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status scores with a 95% Student's t band around the mean."""
    return STATUS_SCORER.score(desk.load_status_extract(spark, data_dir), STUDENT)


def score_by_status_median_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status scores with a 95% Student's t band around the median."""
    return STATUS_SCORER.score(
        desk.load_status_extract(spark, data_dir), MEDIAN_STUDENT
    )


def score_by_status_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each agent's latest week per status and channel against their active weeks."""
    return CHANNEL_SCORER.score(desk.load_channel_extract(spark, data_dir))


def score_by_status_channel_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel scores centred on the median, with dispersion measured around it."""
    return CHANNEL_SCORER.score(desk.load_channel_extract(spark, data_dir), MEDIAN)


def score_by_status_channel_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel scores with a 95% Student's t band around the mean, using each group's active week count."""
    return CHANNEL_SCORER.score(desk.load_channel_extract(spark, data_dir), STUDENT)


def score_by_status_channel_median_student(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute channel scores with a 95% Student's t band around the median, using each group's active week count."""
    return CHANNEL_SCORER.score(
        desk.load_channel_extract(spark, data_dir), MEDIAN_STUDENT
    )


def assignee_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's mean status score, including statuses with no activity."""
    return total_scores(score_by_status(spark, data_dir))


def assignee_total_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active agent's mean channel score."""
    return total_scores(score_by_status_channel(spark, data_dir))


def score_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score support demand per product and country using the same method as agent workload."""
    scorer = DenseScorer(PERIOD, dimensions=("country",), entity="id_project")
    return scorer.score(desk.extract(spark, data_dir, *scorer.keys))


def score_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each agent's workload per ticket category to show which categories drive it."""
    extract = views.extract_by_category(desk.tickets(spark, data_dir, "assignee_id"))
    return SparseScorer(PERIOD, dimensions=("category",)).score(extract)


def score_in_progress_and_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score in-progress and finished work separately to reveal tickets that are updated but not finished."""
    extract = views.extract_by_stage(desk.tickets(spark, data_dir, "assignee_id"))
    return DenseScorer(PERIOD, dimensions=("stage",)).score(extract)


def score_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel scores from each ticket's latest state only, so reopened tickets are not counted."""
    tickets = desk.tickets(spark, data_dir, *CHANNEL_SCORER.keys)
    return CHANNEL_SCORER.score(
        views.extract_latest_states(tickets, since=CHANNEL_SCORER.calendar().first_day)
    )


def score_local_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel scores with day and week boundaries in each agent's local time."""
    tickets = desk.tickets(spark, data_dir, *CHANNEL_SCORER.keys)
    return CHANNEL_SCORER.score(
        views.extract_local_days(
            tickets, desk.agents(spark, data_dir), CHANNEL_SCORER.calendar()
        )
    )


def status_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status scores with the parameters of each valid request."""
    return sweep_requests(
        desk.requests(spark, data_dir),
        desk.load_status_extract(spark, data_dir),
        STATUS_SCORER,
    )


def channel_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel scores with the parameters of each valid request."""
    return sweep_requests(
        desk.requests(spark, data_dir),
        desk.load_channel_extract(spark, data_dir),
        CHANNEL_SCORER,
    )
