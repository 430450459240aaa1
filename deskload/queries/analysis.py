"""Analytical reports on scores and ticket counts: backtests, team rollups, backlog and trends."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from deskload.operators.scorer import total_scores
from deskload.queries import desk
from deskload.queries.desk import (
    ANCHOR,
    CHANNEL_SCORER,
    STATUS_SCORER,
    PERIOD,
    WEEKS_PER_QUARTER,
)
from deskload.reports import backtests, rework, roster, shifts, tickets, trends

ROLLING_DAYS = 28
PLACES_PER_TEAM = 3
LONG_HISTORY_WEEKS = 20


def scorer_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent's total score from the status scorer and the channel scorer."""
    return backtests.compare_scorers(
        desk.load_channel_extract(spark, data_dir), STATUS_SCORER, CHANNEL_SCORER
    )


def estimator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the four estimators agree and disagree on a channel score."""
    return backtests.count_agreement(
        desk.load_channel_extract(spark, data_dir), CHANNEL_SCORER
    )


def band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the agent-status pairs that three estimators label low, normal and high on each Sunday of the last quarter."""
    return backtests.compute_label_coverage(
        desk.load_status_extract(spark, data_dir), STATUS_SCORER, WEEKS_PER_QUARTER
    )


def overload_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agents who scored high in a status for consecutive weeks during the last quarter."""
    return backtests.find_overload_streaks(
        desk.load_status_extract(spark, data_dir), STATUS_SCORER, WEEKS_PER_QUARTER
    )


def score_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-over-week transitions between status scores during the last quarter."""
    return backtests.count_transitions(
        desk.load_status_extract(spark, data_dir), STATUS_SCORER, WEEKS_PER_QUARTER
    )


def daily_rolling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's total channel score for each day of the last four weeks, using a sliding lookback window."""
    return backtests.compute_rolling_totals(
        desk.load_channel_extract(spark, data_dir), CHANNEL_SCORER, ROLLING_DAYS
    )


def feedback_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of bad ratings in weeks with low, normal and high load."""
    return backtests.count_feedback_by_label(
        desk.extract(spark, data_dir, *CHANNEL_SCORER.keys, "feedback_score"),
        CHANNEL_SCORER,
    )


def classify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each rostered agent's ticket count for the latest week against their target range."""
    return roster.label_against_plan(
        desk.load_status_extract(spark, data_dir), desk.agents(spark, data_dir), PERIOD
    )


def idle_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employed agents with no finished tickets in the latest week. The channel scorer omits these agents."""
    return roster.find_idle_agents(
        desk.load_status_extract(spark, data_dir), desk.agents(spark, data_dir), PERIOD
    )


def top_overloaded_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's three most overloaded agents."""
    scores_df = STATUS_SCORER.score(desk.load_status_extract(spark, data_dir))
    return roster.find_most_overloaded(
        scores_df, desk.agents(spark, data_dir), PLACES_PER_TEAM
    )


def team_load_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up channel scores by team and channel, by team, and overall."""
    return roster.roll_up_teams(
        CHANNEL_SCORER.score(desk.load_channel_extract(spark, data_dir)),
        desk.agents(spark, data_dir),
    )


def supervisor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up total channel scores through the reporting hierarchy, including direct and indirect reports."""
    totals_df = total_scores(
        CHANNEL_SCORER.score(desk.load_channel_extract(spark, data_dir))
    )
    return roster.roll_up_supervisors(totals_df, desk.agents(spark, data_dir))


def double_counted_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets that the status scorer counts more than once."""
    return tickets.find_double_counted(
        desk.load_status_extract(spark, data_dir), PERIOD
    )


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agent's unfinished tickets at the end of each day in the lookback window."""
    return tickets.compute_daily_backlog(
        desk.tickets(spark, data_dir, "assignee_id"), CHANNEL_SCORER.calendar()
    )


def agent_work_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize agent activity into shifts to show whether a high count reflects fast work or long hours with little rest."""
    return shifts.sessionize_work_shifts(desk.tickets(spark, data_dir, "assignee_id"))


def ticket_rework(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count finished tickets that were reopened or had a follow-up ticket within seven days, per agent and week."""
    return rework.find_rework(
        desk.tickets(spark, data_dir, "assignee_id", "requester_id")
    )


def load_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each agent's weekly trend. A gradual increase also raises the baseline, so it never scores as overload."""
    return trends.fit_trend(_load_weekly_history(spark, data_dir))


def load_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest change point in each agent's mean weekly ticket count."""
    return trends.find_level_shift(_load_weekly_history(spark, data_dir))


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's long-term baseline, using sigma clipping to remove outliers such as holidays and spikes."""
    return trends.clip_outliers(_load_weekly_history(spark, data_dir))


def huber_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's Huber mean, which is robust to outliers but uses more of the history than the median."""
    return trends.find_huber_centre(_load_weekly_history(spark, data_dir))


def _load_weekly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each agent's weekly ticket counts for the weeks before the scored week."""
    return trends.build_weekly_history(
        desk.load_status_extract(spark, data_dir),
        ANCHOR - timedelta(weeks=1),
        LONG_HISTORY_WEEKS,
    )
