"""Score multiple periods at once: parameter sweeps and daily sliding windows.

Distinct counts are not additive across days, so a naive approach shuffles every ticket once per period. Instead, each
ticket's update dates are sorted once and each is paired with the previous one. A ticket is counted in a bucket only on
the date whose previous date is null or before that bucket. The resulting pre-aggregate is additive and small per
group, so it is shuffled once and reused for any number of periods.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame

from deskload.config import MEAN, Estimator, Period, require_positive
from deskload.frames import with_columns, repartition_for_explode, aggregate_by
from deskload.functions.dates import bucket_index, closed_bucket_indices
from deskload.functions.literals import all_not_null, literal
from deskload.operators.counting import Calendar, aggregate_series, filter_by_calendars
from deskload.operators.extract import require_extract
from deskload.operators.scorer import Scorer


def run_parameter_sweep(
    extract: DataFrame, scorer: Scorer, runs: Mapping[int, tuple[Period, Estimator]]
) -> DataFrame:
    """Compute the score detail for each ``run_id``. ``scorer`` provides the scoring method and grouping keys."""
    return score_variants(
        extract, scorer, ((run_id, *run) for run_id, run in runs.items())
    ).drop("estimator")


def score_variants(
    extract: DataFrame,
    scorer: Scorer,
    variants: Iterable[tuple[int, Period, Estimator]],
) -> DataFrame:
    """Like ``run_parameter_sweep``, but allow multiple estimators per run and include an ``estimator`` column."""
    settings: dict[Calendar, list[dict[str, object]]] = {}
    for run_id, period, estimator in variants:
        run_scorer = replace(scorer, period=period)
        settings.setdefault(run_scorer.calendar(), []).append(
            {"run_id": run_id, **run_scorer.settings(estimator)}
        )
    series = _build_series_per_calendar(extract, scorer, list(settings))
    bands = scorer.bands(series, f"{literal(list(settings.values()))}[calendar_no]")
    return scorer.detail(
        with_columns(bands, run_id="CAST(run_id AS BIGINT)"), "run_id", "estimator"
    )


def score_each_day(
    extract: DataFrame, scorer: Scorer, days: int, estimator: Estimator = MEAN
) -> DataFrame:
    """Compute the score detail for each ``anchor_date`` in the ``days`` days ending on the scorer's anchor.

    Anchors a whole number of intervals apart share their buckets, so there is one calendar per day of an interval.
    """
    require_positive("days", days)
    period = scorer.period
    interval_days = scorer.period.interval_days
    calendars = [
        replace(
            scorer,
            period=replace(period, anchor=period.anchor - timedelta(days=offset)),
        ).calendar(anchors=len(range(offset, days, interval_days)))
        for offset in range(min(days, interval_days))
    ]
    series = scorer.slide(
        _build_series_per_calendar(extract, scorer, calendars),
        anchors=len(range(0, days, interval_days)),
    )
    in_range = series.filter(f"steps_back * {interval_days} + calendar_no < {days}")
    daily_series = with_columns(
        in_range, anchor_date="date_sub(anchor_date, calendar_no)"
    )
    return scorer.detail(scorer.evaluate(daily_series, [estimator]), "anchor_date")


def _build_series_per_calendar(
    extract: DataFrame, scorer: Scorer, calendars: Sequence[Calendar]
) -> DataFrame:
    """Build the scorer's series for each calendar, indexed by ``calendar_no``."""
    keys = scorer.keys
    daily_counts = scorer.with_idle_groups(
        _count_tickets_by_day(extract, keys, calendars), extract
    )
    calendar_specs = [
        {
            "calendar_no": i,
            "last_day": c.last_day,
            "oldest_age": c.oldest_age,
            "width": c.width,
            "buckets": c.size,
        }
        for i, c in enumerate(calendars)
    ]
    exploded = repartition_for_explode(daily_counts, *keys).selectExpr(
        "*", f"inline({literal(calendar_specs)})"
    )
    in_range = with_columns(exploded, age="datediff(last_day, day)").filter(
        "day IS NULL OR (age >= 0 AND age <= oldest_age)"
    )
    if calendars[0].overlapping:
        bucket_expr = f"explode_outer(IF(day IS NULL, NULL, {closed_bucket_indices('age', 'width', 'buckets')}))"
        max_age_expr = "(bucket + 1L) * width"
    else:
        bucket_expr = bucket_index("age", "width")
        max_age_expr = "least((bucket + 1L) * width - 1, oldest_age)"
    already_counted = f"datediff(last_day, previous_day) <= {max_age_expr}"
    bucket_credits = with_columns(
        in_range,
        bucket=bucket_expr,
        ticket_count=f"IF({already_counted}, 0L, ticket_count)",
    )
    return aggregate_series(
        bucket_credits,
        [*keys, "calendar_no", "buckets"],
        max(c.size for c in calendars),
        own_size="buckets",
    )


def _count_tickets_by_day(
    extract: DataFrame, keys: Sequence[str], calendars: Sequence[Calendar]
) -> DataFrame:
    """Count distinct tickets per group, ``day`` and ``previous_day`` (the ticket's prior update date in that group)."""
    require_extract(extract, keys)
    filtered = filter_by_calendars(extract.filter(all_not_null(keys)), *calendars)
    # collect_set makes Spark sort, which is fastest with a high-cardinality leading key.
    tickets = aggregate_by(
        filtered, ["id", *keys], days="sort_array(collect_set(updated))"
    )
    ticket_days = with_columns(
        tickets.selectExpr("*", "posexplode(days) AS (place, day)"),
        previous_day="get(days, place - 1)",
    )
    return aggregate_by(
        ticket_days, [*keys, "day", "previous_day"], ticket_count="count(id)"
    )
