"""Time series statistics on each agent's weekly counts: linear trend, level shift and two robust location estimates.

All four are expressions over one array per agent, so even the iterative ones need a single pass and no extra shuffle.
Tie-sensitive comparisons use ``DECIMAL(38, 0)`` arithmetic to avoid rounding and overflow.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from deskload.config import InvalidParameters
from deskload.frames import with_columns
from deskload.functions.literals import literal
from deskload.functions.series import let, mean, median, total, fill_nulls_with_zero
from deskload.operators.counting import Calendar, count_series


def build_weekly_history(
    extract: DataFrame, last_day: date, num_weeks: int
) -> DataFrame:
    """Build weekly ``counts`` from ``first_week`` on for each agent active in the ``num_weeks`` up to ``last_day``."""
    if num_weeks < 2:
        raise InvalidParameters(f"a history needs at least two weeks, got {num_weeks}")
    calendar = Calendar.weeks(last_day, num_weeks)
    series = count_series(extract, ["assignee_id"], calendar)
    return with_columns(
        series,
        counts=fill_nulls_with_zero("reverse(counts)"),
        first_week=literal(calendar.first_day),
    )


def fit_trend(history: DataFrame) -> DataFrame:
    """Fit a least-squares line to each history and return its slope, next-week forecast and R-squared."""
    return with_columns(
        history,
        weeks="CAST(size(counts) AS BIGINT)",
        whole=total("counts", zero="0L"),
        # Sum of each count times its offset from the middle week, doubled to keep it an integer.
        tilt=total(
            "transform(counts, (count, week) -> count * (2 * week - weeks + 1))",
            zero="0L",
        ),
        squares=total("counts", "pow(n - whole / weeks, 2)"),
        slope="6 * tilt / (weeks * (weeks * weeks - 1))",
        next_count="(whole * (weeks - 1) + 3 * tilt) / (weeks * (weeks - 1))",
        r_squared="IF(squares > 0, least(slope * tilt / 2 / squares, 1D), NULL)",
    ).select("assignee_id", "slope", "next_count", "r_squared")


def find_level_shift(history: DataFrame) -> DataFrame:
    """Find the change point that minimises squared error in each non-constant history, taking the earliest on ties.

    Splitting after ``k`` of ``n`` weeks lowers the error in proportion to ``(n * head - k * whole)^2 / (k * (n - k))``,
    where ``head`` sums the first ``k`` counts and ``whole`` sums them all. Fractions are compared by cross-multiplying.
    """
    split_expr = f"struct(k, head, {_square_as_decimal('weeks * head - k * whole')} AS gain, k * (weeks - k) AS scale)"
    best_split_expr = "IF(next.gain * best.scale > best.gain * next.scale, next, best)"
    return with_columns(
        history.filter("array_min(counts) < array_max(counts)"),
        weeks="size(counts)",
        whole=total("counts", zero="0L"),
        splits=f"transform(sequence(1, weeks - 1), k -> {let('head', total('slice(counts, 1, k)', zero='0L'), split_expr)})",
        shift=f"aggregate(splits, splits[0], (best, next) -> {best_split_expr})",
    ).selectExpr(
        "assignee_id",
        "date_add(first_week, 7 * shift.k) AS shift_week",
        "shift.head / shift.k AS mean_before",
        "(whole - shift.head) / (weeks - shift.k) AS mean_after",
    )


def clip_outliers(history: DataFrame, num_stddevs: int = 2) -> DataFrame:
    """Compute the mean and standard deviation after iterative sigma clipping at ``num_stddevs`` standard deviations."""
    pass_count_expr = "state.passes + IF(size(kept) < size(state.kept), 1L, 0L)"
    clip_expr = let(
        "kept",
        _filter_outliers_expr("state.kept", num_stddevs),
        f"struct(kept AS kept, {pass_count_expr} AS passes)",
    )
    # Skip the remaining iterations once one removes no outliers.
    step_expr = f"IF(state.passes = pass, {clip_expr}, state)"
    return with_columns(
        history,
        final=f"aggregate(sequence(0, size(counts)), struct(counts AS kept, 0L AS passes), (state, pass) -> {step_expr})",
        kept_weeks="CAST(size(final.kept) AS BIGINT)",
        clipped_mean=mean("final.kept"),
        clipped_std=f"sqrt({total('final.kept', '(n - clipped_mean) * (n - clipped_mean)')} / kept_weeks)",
        round_count="final.passes",
    ).select("assignee_id", "kept_weeks", "clipped_mean", "clipped_std", "round_count")


def find_huber_centre(history: DataFrame) -> DataFrame:
    """Compute the Huber location estimate: the value at which the residuals, clipped to ``clip_width``, sum to zero.

    That sum (``pull``) decreases linearly between the knots ``count +/- clip_width``. The root is therefore
    interpolated exactly, without iteration, between the last knot with a non-negative sum and the first with a
    negative sum.
    """
    knots_expr = "array_union(transform(counts, c -> c - clip_width), transform(counts, c -> c + clip_width))"
    residual_sum_expr = total(
        "counts", "greatest(-clip_width, least(clip_width, n - knot))"
    )
    return with_columns(
        history,
        history_median=median("counts"),
        distances="transform(counts, c -> abs(c - history_median))",
        clip_width=f"greatest(2 * {median('distances')}, 1D)",
        pulls=f"transform({knots_expr}, knot -> struct(knot AS knot, {residual_sum_expr} AS pull))",
        below="array_max(filter(pulls, point -> point.pull >= 0))",
        above="array_min(filter(pulls, point -> point.pull < 0))",
        huber_centre="below.knot + (above.knot - below.knot) * below.pull / (below.pull - above.pull)",
    ).select("assignee_id", "history_median", "clip_width", "huber_centre")


def _filter_outliers_expr(counts: str, num_stddevs: int) -> str:
    """Build an expression that keeps the counts within ``num_stddevs`` standard deviations of their mean.

    Given ``k`` counts with sum ``s`` and sum of squares ``q``, a count ``c`` is kept if
    ``(k * c - s)^2 <= num_stddevs^2 * (k * q - s^2)``.
    """
    sum_of_squares = total(
        counts, _square_as_decimal("n"), zero=_square_as_decimal("0")
    )
    moments = f"struct(size({counts}) AS k, {total(counts, zero='0L')} AS s, {sum_of_squares} AS q)"
    threshold = f"{literal(num_stddevs**2)} * (m.k * m.q - {_square_as_decimal('m.s')})"
    return let(
        "m",
        moments,
        let(
            "limit",
            threshold,
            f"filter({counts}, c -> {_square_as_decimal('m.k * c - m.s')} <= limit)",
        ),
    )


def _square_as_decimal(int_expr: str) -> str:
    return f"(CAST({int_expr} AS DECIMAL(38, 0)) * ({int_expr}))"
