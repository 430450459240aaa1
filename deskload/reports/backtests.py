"""Backtests that compare scores over time, across estimators and scorers, and against customer feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deskload.config import ALL_ESTIMATORS, MEAN, MEDIAN, STUDENT
from deskload.frames import with_columns, require_columns, aggregate_by
from deskload.functions.labels import HIGH
from deskload.functions.literals import column_list, literal
from deskload.operators.dense import DenseScorer
from deskload.operators.scorer import Scorer, merge_totals, total_scores
from deskload.operators.sparse import SparseScorer
from deskload.operators.windows import score_each_day


def compute_label_coverage(
    extract: DataFrame, scorer: Scorer, num_anchors: int
) -> DataFrame:
    """Count the groups labelled low, normal and high per anchor date by the mean, median and Student's t estimators."""
    scores = scorer.backtest(extract, num_anchors, [MEAN, MEDIAN, STUDENT])
    return aggregate_by(
        scores, ["anchor_date", "estimator", "score_value"], pair_count="count(*)"
    )


def find_overload_streaks(
    extract: DataFrame, scorer: DenseScorer, num_anchors: int, min_length: int = 2
) -> DataFrame:
    """Find streaks of at least ``min_length`` consecutive anchor dates on which a group scored high."""
    # Gaps and islands: the running count of non-high scores is constant within a streak.
    streak_id = f"count_if(score_value != {HIGH}) OVER ({_build_anchor_window(scorer)})"
    overloaded = with_columns(
        scorer.backtest(extract, num_anchors), streak=streak_id
    ).filter(f"score_value = {HIGH}")
    streaks = aggregate_by(
        overloaded,
        [*scorer.keys, "streak"],
        first_anchor="min(anchor_date)",
        last_anchor="max(anchor_date)",
        week_count="count(*)",
        peak_count="max(count_last_period)",
    )
    return streaks.filter(f"week_count >= {literal(min_length)}").drop("streak")


def count_transitions(
    extract: DataFrame, scorer: DenseScorer, num_anchors: int
) -> DataFrame:
    """Count label transitions between consecutive intervals, per dimension value."""
    scores = with_columns(
        scorer.backtest(extract, num_anchors),
        from_score="score_value",
        to_score=f"lead(score_value) OVER ({_build_anchor_window(scorer)})",
    )
    from_keys = [*scorer.dimensions, "from_score"]
    transitions = aggregate_by(
        scores.filter("to_score IS NOT NULL"),
        [*from_keys, "to_score"],
        move_count="count(*)",
    )
    window_spec = f"PARTITION BY {column_list(from_keys)}"
    return with_columns(
        transitions, move_share=f"move_count / sum(move_count) OVER ({window_spec})"
    )


def compute_rolling_totals(
    extract: DataFrame, scorer: Scorer, num_days: int
) -> DataFrame:
    """Compute each entity's total and group count, using each of the last ``num_days`` days as the anchor date."""
    detail = score_each_day(extract, scorer, num_days)
    return aggregate_by(
        detail,
        ["anchor_date", scorer.entity],
        group_count="count(*)",
        score_value="avg(score_value)",
    )


def count_agreement(extract: DataFrame, scorer: Scorer) -> DataFrame:
    """Count the groups for each combination of the four estimators' labels."""
    label_exprs = {
        f"{estimator.name}_score": f"max(score_value) FILTER (WHERE estimator = {literal(estimator.name)})"
        for estimator in ALL_ESTIMATORS
    }
    group_labels = aggregate_by(
        scorer.evaluate(scorer.series(extract), ALL_ESTIMATORS),
        scorer.keys,
        **label_exprs,
    )
    return aggregate_by(group_labels, list(label_exprs), group_count="count(*)")


def compare_scorers(
    extract: DataFrame, status_scorer: DenseScorer, channel_scorer: SparseScorer
) -> DataFrame:
    """Return both scorers' totals per agent and their difference, ``gap``. Inactive agents have no channel total."""
    totals = {
        "status_total": total_scores(status_scorer.score(extract)),
        "channel_total": total_scores(channel_scorer.score(extract)),
    }
    return with_columns(
        merge_totals(totals, how="left"), gap="channel_total - status_total"
    )


def count_feedback_by_label(extract: DataFrame, scorer: SparseScorer) -> DataFrame:
    """Count good and bad ratings in low, normal and high intervals across the full history."""
    require_columns(extract, ["feedback_score"])
    bucket_keys = [*scorer.keys, "bucket"]
    ticket_feedback = aggregate_by(
        scorer.assign_all_buckets(extract),
        [*bucket_keys, "id"],
        good="bool_or(feedback_score = 'good')",
        bad="bool_or(feedback_score = 'bad')",
    )
    bucket_counts = aggregate_by(
        ticket_feedback,
        bucket_keys,
        ticket_count="count(id)",
        good="count(id) FILTER (WHERE good)",
        bad="count(id) FILTER (WHERE bad)",
    )
    scores = scorer.evaluate(scorer.trailing_series(bucket_counts))
    label_counts = aggregate_by(
        scores,
        ["score_value"],
        week_count="count(*)",
        good_count="sum(good)",
        bad_count="sum(bad)",
    )
    return with_columns(
        label_counts, bad_share="try_divide(bad_count, good_count + bad_count)"
    )


def _build_anchor_window(scorer: Scorer) -> str:
    """Build a per-group window ordered by anchor date. Adds no shuffle: the series are already partitioned by group."""
    return f"PARTITION BY {column_list(scorer.keys)} ORDER BY anchor_date"
