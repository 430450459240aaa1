"""Predict the probability that a group will be overloaded in an interval, using only earlier data."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from deskload.config import MEAN, require_positive
from deskload.frames import with_columns, aggregate_by
from deskload.functions.literals import column_list, literal, quoted
from deskload.models.linear import fit_linear_predictor
from deskload.operators.sparse import SparseScorer
from deskload.sources.sorted_table import SortedTable
from deskload.sources.storage import materialize, work_folder

log = logging.getLogger(__name__)

# Features use history only. `needed` is the minimum count that scores high. The gaps compare it with three estimates
# of the group's rate, using a square-root transform to stabilize the variance of the counts.
FEATURES = {
    "usual_gap": "tanh(sqrt(needed) - sqrt(usual_rate))",
    "recent_gap": "tanh(sqrt(needed) - sqrt(recent_rate))",
    "pooled_gap": "tanh(sqrt(needed) - sqrt(pooled_rate))",
    "wide_gap": "ln(needed / (usual_rate + 0.1D))",
    "level": "1 / sqrt(needed)",
    "active_share": "history_size / (intervals - 1)",
}

# Exponential decay factor per interval for the recent rate.
DECAY = 0.65


class RiskResult(NamedTuple):
    """Predictions for the held-out interval and their ROC AUC (``None`` unless both classes are present)."""

    groups: DataFrame
    area_under_curve: float | None


def predict_overload(
    extract: DataFrame, scorer: SparseScorer, training_anchors: int = 8
) -> RiskResult:
    """Return the latest interval's predicted ``risk`` and actual ``overloaded`` label for each group with history.

    Fits a logistic regression on the preceding ``training_anchors`` intervals, each labelled against its own history.
    """
    require_positive("training_anchors", training_anchors)
    examples = materialize(
        _build_examples(extract, scorer, training_anchors + 1), "risk"
    )
    log_odds = fit_linear_predictor(
        examples.filter("steps_back > 0"), list(FEATURES), "overloaded", "binomial"
    )
    predictions = examples.filter("steps_back = 0").selectExpr(
        *map(quoted, scorer.keys), "overloaded", f"1 / (1 + exp(-{log_odds})) AS risk"
    )
    auc = area_under_curve(predictions)
    log.info("area under the ROC curve on the held-out interval: %s", auc)
    return RiskResult(predictions, auc)


def area_under_curve(predictions: DataFrame) -> float | None:
    """Compute ROC AUC: the probability that a positive example ranks above a negative one, with ties counting half."""
    class_counts = aggregate_by(
        predictions,
        ["risk"],
        hits="count_if(overloaded)",
        misses="count_if(NOT overloaded)",
    )
    ranked = SortedTable.write(
        class_counts, ["risk"], work_folder(predictions.sparkSession, "risks")
    ).running_total("misses")
    u_statistic = "sum(hits * (running_total - misses / 2))"
    return (
        aggregate_by(
            ranked,
            [],
            area=f"try_divide({u_statistic}, double(sum(hits)) * sum(misses))",
        )
        .first()
        .area
    )


def _build_examples(
    extract: DataFrame, scorer: SparseScorer, anchors: int
) -> DataFrame:
    """Build one labelled feature row per anchor for each group with history."""
    weights = [DECAY**age for age in range(scorer.period.intervals - 1)]
    weighted_terms = (
        f"{literal(w / sum(weights))} * coalesce(counts[{i}], 0L)"
        for i, w in enumerate(weights, 1)
    )
    rates = with_columns(
        scorer.history_baseline(
            scorer.slide(scorer.series(extract, anchors), anchors), MEAN
        ),
        overloaded="coalesce(count_last_period > right_border, false)",
        needed="floor(right_border) + 1D",
        usual_rate="centre * history_size / (intervals - 1)",
        recent_rate=" + ".join(weighted_terms),
        pooled_rate=_pooled_rate(scorer),
    )
    return with_columns(rates, **FEATURES).select(
        *scorer.keys, "steps_back", "overloaded", *FEATURES
    )


def _pooled_rate(scorer: SparseScorer) -> str:
    """Return a SQL expression for the entity's recent rate times its historical share in each dimension.

    This is less noisy than a small group's own counts. Window partitions hold one row per group, not per ticket.
    """

    def window_sum(rate: str, *dimensions: str) -> str:
        return f"sum({rate}) OVER (PARTITION BY {column_list([scorer.entity, 'steps_back', *dimensions])})"

    shares = (
        f"try_divide({window_sum('usual_rate', name)}, {window_sum('usual_rate')})"
        for name in scorer.dimensions
    )
    return f"coalesce({' * '.join([window_sum('recent_rate'), *shares])}, 0D)"
