"""Intermediate scoring stages, exposed as tables to explain how an agent's score was derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskload.config import ALL_ESTIMATORS, MEAN, MEDIAN, STUDENT, Estimator
from deskload.frames import with_columns, aggregate_by
from deskload.functions.dates import age_in_days
from deskload.operators import scorer
from deskload.operators.counting import (
    assign_buckets,
    count_tickets,
    filter_by_calendars,
)
from deskload.operators.grid import distinct_values
from deskload.queries import desk
from deskload.queries.desk import ANCHOR, CHANNEL_SCORER, STATUS_SCORER

PAIR = STATUS_SCORER.keys
GROUP = CHANNEL_SCORER.keys
HISTORY_SIZE = "CAST(history_size AS BIGINT) AS history_size"


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct agents and statuses in the status scorer's grid, one value per row."""
    extract = desk.load_status_extract(spark, data_dir)
    agents, statuses = (distinct_values(extract, [key]) for key in PAIR)
    return agents.unionByName(statuses, allowMissingColumns=True)


def key_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross join of agents and statuses that the status scorer evaluates."""
    return STATUS_SCORER.grid(desk.load_status_extract(spark, data_dir))


def interval_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ticket row to its intervals; a row on a boundary day belongs to two."""
    bucketed = assign_buckets(
        desk.load_status_extract(spark, data_dir), PAIR, STATUS_SCORER.calendar()
    )
    return STATUS_SCORER.name_intervals(bucketed).select(
        "id", "updated", *PAIR, "interval_index"
    )


def interval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct tickets per agent, status and interval, omitting combinations with no rows."""
    bucketed = assign_buckets(
        desk.load_status_extract(spark, data_dir), PAIR, STATUS_SCORER.calendar()
    )
    counts = STATUS_SCORER.name_intervals(count_tickets(bucketed, [*PAIR, "bucket"]))
    return counts.select(*PAIR, "interval_index", "ticket_count")


def zero_filled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status scorer's zero-filled counts for every agent, status and interval."""
    return STATUS_SCORER.interval_counts(desk.load_status_extract(spark, data_dir))


def interval_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status scorer's intervals with their active agent-status pair counts and summed ticket counts."""
    interval_columns = [
        "interval_index",
        "interval_start",
        "interval_end",
        "is_current",
    ]
    counts = zero_filled_counts(spark, data_dir)
    return aggregate_by(
        counts,
        interval_columns,
        active_pairs="count_if(ticket_count > 0)",
        credit_count="sum(ticket_count)",
    )


def dense_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status scorer's baseline statistics, rounded at every step."""
    dispersion_columns = (
        "sum_squares",
        "history_variance",
        "history_std",
        "history_sem",
    )
    return _compute_status_baseline(spark, data_dir).select(
        *PAIR, "history_mean", "history_median", *dispersion_columns
    )


def round_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status scorer's statistics before and after rounding."""
    stat_columns = (
        "exact_mean",
        "history_mean",
        "exact_std",
        "history_std",
        "exact_sem",
        "history_sem",
    )
    return _compute_status_baseline(spark, data_dir).select(*PAIR, *stat_columns)


def truncate_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status scorer's bounds before and after truncation to integers."""
    exact_bounds = ("centre - margin AS exact_left", "centre + margin AS exact_right")
    return _compute_status_bands(spark, data_dir, MEAN).selectExpr(
        *PAIR, *exact_bounds, "left_border", "right_border"
    )


def dense_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer bounds of each agent's normal range per status for all four estimators."""
    bands = _compute_status_bands(spark, data_dir, *ALL_ESTIMATORS)
    return bands.select(
        *PAIR,
        "estimator",
        "count_last_period",
        "left_border",
        "right_border",
        "score_value",
    )


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the extract to the channel scorer's lookback window."""
    return filter_by_calendars(
        desk.load_channel_extract(spark, data_dir), CHANNEL_SCORER.calendar()
    )


def age_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age in days and weeks of rows with non-null dates and keys; negative after the anchor date."""
    bucketed = CHANNEL_SCORER.assign_all_buckets(
        desk.load_channel_extract(spark, data_dir)
    )
    with_age = with_columns(bucketed, age_days=age_in_days("updated", ANCHOR))
    return with_age.selectExpr(
        "id", "updated", *GROUP, "age_days", "bucket AS week_num"
    )


def bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel scorer's distinct ticket counts per group and weekly age bucket."""
    bucketed = assign_buckets(
        desk.load_channel_extract(spark, data_dir), GROUP, CHANNEL_SCORER.calendar()
    )
    return count_tickets(bucketed, [*GROUP, "bucket"]).withColumnRenamed(
        "bucket", "week_num"
    )


def period_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's current count (null if inactive) with its historical minimum and maximum."""
    periods = CHANNEL_SCORER.split(
        CHANNEL_SCORER.series(desk.load_channel_extract(spark, data_dir))
    )
    min_max_exprs = (
        "array_min(history) AS history_min",
        "array_max(history) AS history_max",
    )
    return periods.selectExpr(*GROUP, "count_last_period", *min_max_exprs)


def history_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prior weeks in which each group was active."""
    return _compute_channel_baseline(spark, data_dir, MEAN).selectExpr(
        *GROUP, HISTORY_SIZE
    )


def history_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's mean ticket count over its prior active weeks."""
    return _compute_channel_baseline(spark, data_dir, MEAN).selectExpr(
        *GROUP, "centre AS history_mean"
    )


def history_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's median ticket count over its prior active weeks."""
    return _compute_channel_baseline(spark, data_dir, MEDIAN).selectExpr(
        *GROUP, "centre AS history_median"
    )


def history_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return squared deviations from the group mean and median, showing which prior weeks widen each channel band."""
    return CHANNEL_SCORER.deviations(desk.load_channel_extract(spark, data_dir))


def sparse_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel scorer's baseline statistics around both the mean and the median."""
    return CHANNEL_SCORER.dispersion(desk.load_channel_extract(spark, data_dir))


def attach_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active group's current count and baseline; the baseline is all zeros if there is no history."""
    baseline_columns = (HISTORY_SIZE, "centre", "history_std", "history_sem")
    return _compute_channel_bands(spark, data_dir, MEAN).selectExpr(
        *GROUP, "count_last_period", *baseline_columns
    )


def sem_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre, margin and bounds of each active group's standard-error band."""
    return _compute_channel_bands(spark, data_dir, MEAN).select(
        *GROUP, "centre", "margin", "left_border", "right_border"
    )


def student_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active group's 95% Student's t band and inputs; the band is null with under two weeks of history."""
    band_columns = ("centre", "margin", "left_border", "right_border")
    return _compute_channel_bands(spark, data_dir, STUDENT).selectExpr(
        *GROUP, HISTORY_SIZE, "history_std", *band_columns
    )


def sparse_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of each active group's normal range for all four estimators."""
    band_columns = (
        "count_last_period",
        HISTORY_SIZE,
        "left_border",
        "right_border",
        "score_value",
    )
    return _compute_channel_bands(spark, data_dir, *ALL_ESTIMATORS).selectExpr(
        *GROUP, "estimator", *band_columns
    )


def result_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel detail that would be published for each of the four estimators."""
    return CHANNEL_SCORER.detail(
        _compute_channel_bands(spark, data_dir, *ALL_ESTIMATORS), "estimator"
    )


def merge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel totals separately for the three comparison estimators and join them."""
    series = CHANNEL_SCORER.series(desk.load_channel_extract(spark, data_dir))
    scores = {
        name: CHANNEL_SCORER.evaluate(series, [estimator])
        for name, estimator in scorer.get_comparison_estimators().items()
    }
    return scorer.merge_totals(
        {name: scorer.total_scores(detail) for name, detail in scores.items()}
    )


def _compute_status_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return STATUS_SCORER.baseline(
        STATUS_SCORER.series(desk.load_status_extract(spark, data_dir))
    )


def _compute_status_bands(
    spark: SparkSession, data_dir: str, *estimators: Estimator
) -> DataFrame:
    return STATUS_SCORER.evaluate(
        STATUS_SCORER.series(desk.load_status_extract(spark, data_dir)), estimators
    )


def _compute_channel_baseline(
    spark: SparkSession, data_dir: str, estimator: Estimator
) -> DataFrame:
    return CHANNEL_SCORER.history_baseline(
        CHANNEL_SCORER.series(desk.load_channel_extract(spark, data_dir)), estimator
    )


def _compute_channel_bands(
    spark: SparkSession, data_dir: str, *estimators: Estimator
) -> DataFrame:
    return CHANNEL_SCORER.evaluate(
        CHANNEL_SCORER.series(desk.load_channel_extract(spark, data_dir)), estimators
    )
