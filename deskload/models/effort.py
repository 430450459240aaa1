"""Predict ticket resolution time from the channel, topic and full text."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    FeatureHasher,
    Normalizer,
    VectorAssembler,
)
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskload.frames import with_columns, require_columns, aggregate_by
from deskload.functions.dates import to_date, hours_between
from deskload.functions.literals import literal
from deskload.operators.extract import filter_by_status
from deskload.sources.storage import materialize

log = logging.getLogger(__name__)

CATEGORICAL_COLUMNS = (
    "channel",
    "type",
    "manual_category",
    "auto_category",
    "subcategory",
)
TEXT_COLUMNS = ("subject", "description")
# Feature hashing handles null and unseen values, and keeps the feature count low enough for a single-pass solver.
CATEGORY_SLOTS, WORD_SLOTS = 512, 256
RIDGE_PENALTY = 0.02
# Tokenize a ticket's full text and map the words to their distinct hash buckets.
WORDS_EXPR = rf"regexp_extract_all(lower(concat_ws(' ', {', '.join(TEXT_COLUMNS)})), r'\p{{L}}+', 0)"
WORD_SLOTS_EXPR = f"sort_array(array_distinct(transform({WORDS_EXPR}, word -> SMALLINT(pmod(hash(word), {WORD_SLOTS})))))"


class EffortResult(NamedTuple):
    """Held-out predictions, with the MAE in ``ln(1 + hours)`` of the model and of the training-median baseline."""

    tickets: DataFrame
    model_error: float | None
    median_error: float | None


def compute_ticket_durations(tickets: DataFrame) -> DataFrame:
    """Return one row per finished ticket with the date, assignee, ``actual_hours`` and features at first completion.

    Text is hashed to ``word_slots`` on read, so raw text is never shuffled or stored.
    """
    require_columns(
        tickets,
        [
            "id",
            "created_at",
            "updated_at",
            "assignee_id",
            *CATEGORICAL_COLUMNS,
            *TEXT_COLUMNS,
        ],
    )
    feature_columns = ", ".join([*CATEGORICAL_COLUMNS, "word_slots"])
    first_completions = aggregate_by(
        with_columns(
            filter_by_status(tickets).filter("id IS NOT NULL"),
            word_slots=WORD_SLOTS_EXPR,
        ),
        ["id"],
        opened="min(created_at)",
        finish=f"min(IF(updated_at IS NULL, NULL, struct(updated_at, {feature_columns}, assignee_id)))",
    )
    return first_completions.filter("finish.updated_at >= opened").selectExpr(
        "id",
        "finish.assignee_id",
        f"{to_date('finish.updated_at')} AS finished",
        f"{hours_between('opened', 'finish.updated_at')} AS actual_hours",
        *(f"finish.{name}" for name in CATEGORICAL_COLUMNS),
        "finish.word_slots",
    )


def predict_effort(tickets: DataFrame, first_day: date, last_day: date) -> EffortResult:
    """Predict resolution hours for tickets finished in ``first_day..last_day``, training on all finished earlier."""
    durations = compute_ticket_durations(tickets).filter(
        f"finished <= {literal(last_day)}"
    )
    examples = with_columns(
        materialize(durations, "durations"), label="log1p(actual_hours)"
    )
    examples = with_columns(examples, words="CAST(word_slots AS ARRAY<STRING>)")
    train_df = examples.filter(f"finished < {literal(first_day)}")
    test_df = examples.filter(f"finished >= {literal(first_day)}")

    train_stats = aggregate_by(
        train_df, [], median="percentile_approx(label, 0.5)", longest="max(label)"
    ).first()
    if train_stats.longest is None:
        predictions = with_columns(test_df, prediction="0D")
    else:
        encoder = _build_feature_encoder()
        model = GeneralizedLinearRegression(regParam=RIDGE_PENALTY).fit(
            encoder.transform(train_df)
        )
        clipped_expr = (
            f"least(greatest(prediction, 0D), {literal(train_stats.longest)})"
        )
        predictions = with_columns(
            model.transform(encoder.transform(test_df)), prediction=clipped_expr
        )

    hours = predictions.selectExpr(
        "id", "assignee_id", "actual_hours", "expm1(prediction) AS predicted_hours"
    )
    result = materialize(hours, "effort")
    errors = aggregate_by(
        result,
        [],
        model="avg(abs(log1p(predicted_hours) - log1p(actual_hours)))",
        median=f"avg(abs({literal(train_stats.median)} - log1p(actual_hours)))",
    ).first()
    log.info(
        "held-out mean absolute error of ln(1 + hours): model %s, median %s",
        errors.model,
        errors.median,
    )
    return EffortResult(result, errors.model, errors.median)


def weigh_by_effort(predictions: DataFrame) -> DataFrame:
    """Return each agent's ticket count, total predicted hours and the equivalent number of average tickets.

    Predicted rather than actual hours are used, so that an agent is not credited for being slow.
    """
    assigned = predictions.filter("assignee_id IS NOT NULL")
    agents = aggregate_by(
        assigned,
        ["assignee_id"],
        ticket_count="count(*)",
        effort_hours="sum(predicted_hours)",
    )
    avg_hours = aggregate_by(assigned, [], hours="avg(predicted_hours)").scalar()
    return agents.withColumn("weighted_count", F.try_divide("effort_hours", avg_hours))


def _build_feature_encoder() -> PipelineModel:
    """Build a stateless feature pipeline. Word vectors are L2-normalized so long texts like logs do not dominate."""
    return PipelineModel(
        [
            FeatureHasher(
                inputCols=list(CATEGORICAL_COLUMNS),
                outputCol="topics",
                numFeatures=CATEGORY_SLOTS,
            ),
            CountVectorizerModel.from_vocabulary(
                list(map(str, range(WORD_SLOTS))), "words", "used_slots"
            ),
            Normalizer(inputCol="used_slots", outputCol="wording"),
            VectorAssembler(inputCols=["topics", "wording"], outputCol="features"),
        ]
    )
