"""One-week-ahead forecasts of each agent's finished tickets."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from deskload.config import require_positive
from deskload.frames import with_columns, aggregate_by
from deskload.functions.dates import age_in_days, bucket_index
from deskload.functions.literals import literal
from deskload.functions.series import mean, median, fill_nulls_with_zero
from deskload.models.linear import fit_linear_predictor
from deskload.operators.counting import count_tickets, aggregate_series
from deskload.operators.extract import require_extract
from deskload.sources.storage import materialize

log = logging.getLogger(__name__)

# Each feature is an alternative estimate from the weekly history (newest first) minus the baseline mean.
FEATURES = {
    "last_week": "history[0] - baseline_count",
    "last_three": f"{mean('slice(history, 1, 3)')} - baseline_count",
    "typical": f"{median('history')} - baseline_count",
    "when_working": f"IF(history[0] > 0, {mean('array_remove(history, 0L)')} - baseline_count, 0D)",
    "absent": "IF(array_max(slice(history, 1, 3)) = 0, -baseline_count, 0D)",
}


class ForecastResult(NamedTuple):
    """Held-out forecasts, with the MAE of the model and of the baseline mean (``None`` if there are no rows)."""

    weeks: DataFrame
    forecast_error: float | None
    baseline_error: float | None


def forecast_counts(
    extract: DataFrame, first_week: date, weeks: int, history_weeks: int = 8
) -> ForecastResult:
    """Forecast ``weeks`` weekly counts starting at ``first_week``, for every agent with a row before that date.

    A single global model learns the residual from the mean of the preceding ``history_weeks``. It is trained on all
    weeks before ``first_week``, each weighted by the inverse of its baseline error. This approximates absolute rather
    than squared loss, so outliers such as shared accounts or the help desk's first weeks do not dominate the fit.
    Each forecast is capped at the maximum count in its history window.
    """
    require_positive("weeks", weeks)
    require_positive("history_weeks", history_weeks)
    examples = materialize(
        _build_examples(extract, first_week, weeks, history_weeks), "forecast"
    )
    residual_expr = fit_linear_predictor(
        examples.filter(f"week_start < {literal(first_week)} AND baseline_count > 0"),
        list(FEATURES),
        label="actual_count - baseline_count",
        family="gaussian",
        weight="1 / (abs(actual_count - baseline_count) + 1)",
    )
    predictions = examples.filter(f"week_start >= {literal(first_week)}").selectExpr(
        *("assignee_id", "week_start", "actual_count", "baseline_count"),
        f"least(greatest(baseline_count + {residual_expr}, 0D), best_count) AS forecast_count",
    )
    errors = aggregate_by(
        predictions,
        [],
        forecast="avg(abs(forecast_count - actual_count))",
        baseline="avg(abs(baseline_count - actual_count))",
    ).first()
    log.info(
        "mean absolute error on held-out weeks: forecast %s, plain mean %s",
        errors.forecast,
        errors.baseline,
    )
    return ForecastResult(predictions, errors.forecast, errors.baseline)


def _build_examples(
    extract: DataFrame, first_week: date, weeks: int, history_weeks: int
) -> DataFrame:
    """Build one example per agent and week that is held out or has history, with features from earlier weeks only.

    Each weekly count is exploded into the windows that include it, so long inactive periods add no training rows.
    """
    require_extract(extract, ["assignee_id"])
    last_week = first_week + timedelta(weeks=weeks - 1)
    last_day = last_week + timedelta(days=6)
    assigned = extract.filter(
        f"assignee_id IS NOT NULL AND updated <= {literal(last_day)}"
    )
    bucketed = with_columns(
        assigned, weeks_back=bucket_index(age_in_days("updated", last_day), 7)
    )
    counts = materialize(
        count_tickets(bucketed, ["assignee_id", "weeks_back"]), "weekly-counts"
    )
    train_agents = (
        counts.filter(f"weeks_back >= {weeks}").select("assignee_id").distinct()
    )
    lagged = with_columns(
        counts,
        bucket=f"explode(sequence(0, {history_weeks}))",
        steps_back="weeks_back - bucket",
    )
    test_grid = with_columns(
        train_agents, steps_back=f"explode(sequence(0, {weeks - 1}))"
    )
    credits = lagged.filter("steps_back >= 0").unionByName(
        test_grid, allowMissingColumns=True
    )
    return with_columns(
        aggregate_series(
            credits, ["assignee_id", "steps_back"], history_weeks + 1
        ).join(train_agents, "assignee_id", "left_semi"),
        counts=fill_nulls_with_zero("counts"),
        week_start=f"date_sub({literal(last_week)}, 7 * steps_back)",
        actual_count="counts[0]",
        history=f"slice(counts, 2, {history_weeks})",
        baseline_count=mean("history"),
        best_count="array_max(history)",
        **FEATURES,
    ).drop("counts", "steps_back", "history")
