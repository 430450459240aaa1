"""Queries for approximate aggregates, model predictions and reassignment proposals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from deskload.config import CHANNEL_FIELDS
from deskload.models.effort import predict_effort, weigh_by_effort
from deskload.models.forecast import forecast_counts
from deskload.models.profiles import (
    assign_profiles,
    compute_channel_shares,
    compare_with_peers,
)
from deskload.models.risk import predict_overload
from deskload.operators.sketches import estimate_series
from deskload.plans.rebalance import (
    compute_capacity_bands,
    propose_reassignments,
    get_unfinished_tickets,
)
from deskload.plans.summaries import DailySummaries
from deskload.queries import desk
from deskload.queries.desk import ANCHOR, CHANNEL_SCORER, PERIOD
from deskload.reports.tickets import estimate_resolution_quantiles
from deskload.sources.storage import work_folder

WINDOW_DAYS = (7, 28, 63)
FORECAST_WEEKS = 4


def approx_channel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel scores from approximate distinct counts."""
    series_df = estimate_series(
        desk.load_channel_extract(spark, data_dir),
        CHANNEL_SCORER.keys,
        CHANNEL_SCORER.calendar(),
    )
    return CHANNEL_SCORER.detail(CHANNEL_SCORER.evaluate(series_df))


def approx_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agent's ticket counts for the last 7, 28 and 63 days from stored daily sketches."""
    summaries = DailySummaries(spark, work_folder(spark, "summaries"))
    summaries.add(desk.load_status_extract(spark, data_dir))
    return summaries.estimate(ANCHOR, WINDOW_DAYS)


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of resolution time in hours, per status and channel."""
    return estimate_resolution_quantiles(desk.tickets(spark, data_dir, "channel"))


def forecast_week_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each agent's ticket count one week ahead for the last four weeks, which are held out from training."""
    holdout_start = ANCHOR - timedelta(days=7 * FORECAST_WEEKS - 1)
    return forecast_counts(
        desk.load_status_extract(spark, data_dir), holdout_start, FORECAST_WEEKS
    ).weeks


def overload_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each group's probability of scoring high in the latest week from data before that week."""
    return predict_overload(
        desk.load_channel_extract(spark, data_dir), CHANNEL_SCORER
    ).groups


def agent_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agents into four profiles by their channel mix over the lookback window."""
    return assign_profiles(
        compute_channel_shares(
            desk.load_channel_extract(spark, data_dir), CHANNEL_SCORER.calendar()
        )
    )


def peer_load_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each agent's latest weekly load against peers with the same channel mix instead of their own history."""
    return compare_with_peers(
        desk.load_channel_extract(spark, data_dir), CHANNEL_SCORER.calendar()
    )


def ticket_effort_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted hours for tickets finished in the latest week."""
    return _predict_latest_week_effort(spark, data_dir).drop("assignee_id")


def effort_weighted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's load for the latest week, weighting tickets by their predicted hours."""
    return weigh_by_effort(_predict_latest_week_effort(spark, data_dir))


def rebalance_open_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose reassignments of unfinished tickets that bring as many agents as possible within their capacity bands."""
    tickets_df = desk.tickets(spark, data_dir, *CHANNEL_FIELDS)
    return propose_reassignments(
        get_unfinished_tickets(tickets_df),
        compute_capacity_bands(tickets_df, desk.agents(spark, data_dir), PERIOD),
    )


def _predict_latest_week_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_effort(
        desk.tickets(spark, data_dir), ANCHOR - timedelta(days=6), ANCHOR
    ).tickets
