"""Restate stored scores to account for late-arriving tickets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deskload.operators.scorer import Scorer, total_scores
from deskload.sources.stored import KeyedTable

SCORE_COLUMNS = (
    "count_last_period",
    "count_mean_calc_period",
    "count_sem_calc_period",
    "score_value",
)
INITIAL_SCORING_LABEL = "first"


class RestatedScores:
    """The detail and totals tables for one anchor date, with one row per key.

    Each detail row retains its originally published values in ``previous_count`` and ``previous_score``, which are
    null for groups added later.
    """

    def __init__(self, spark: SparkSession, path: str, scorer: Scorer) -> None:
        self._scorer = scorer
        self.detail = KeyedTable(spark, f"{path}/detail", scorer.keys)
        self.totals = KeyedTable(spark, f"{path}/totals", [scorer.entity])

    def publish(self, extract: DataFrame) -> None:
        """Write the initial scores, unless they have already been written."""
        scores = self._scorer.score(extract)
        initial = scores.selectExpr(
            "*", "count_last_period AS previous_count", "score_value AS previous_score"
        )
        self.detail.replace(initial, INITIAL_SCORING_LABEL)
        self.totals.replace(self._current_totals(), INITIAL_SCORING_LABEL)

    def restate(self, extract: DataFrame) -> None:
        """Rescore an extract that has new rows, and upsert only the groups and totals that changed.

        Totals are always recomputed from the stored detail, so a rerun recovers from a failure between the two writes.
        """
        scorer = self._scorer
        _upsert_changed_rows(
            self.detail, scorer.score(extract), scorer.keys, SCORE_COLUMNS
        )
        _upsert_changed_rows(
            self.totals, self._current_totals(), [scorer.entity], ["score_value"]
        )

    def _current_totals(self) -> DataFrame:
        return total_scores(self.detail.read(), self._scorer.entity)


def _upsert_changed_rows(
    table: KeyedTable,
    updates: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> None:
    """Upsert the rows of ``updates`` that are new or differ in ``value_columns``, preserving the other columns."""
    stored = table.read()
    values_expr = f"struct({', '.join(value_columns)})"
    previous = stored.selectExpr("*", f"{values_expr} AS before").drop(*value_columns)
    changed = (
        updates.join(previous, list(keys), "left")
        .filter(f"NOT (before <=> {values_expr})")
        .select(*stored.columns)
    )
    changed.persist()
    try:
        if changed.count():
            table.upsert(changed)
    finally:
        changed.unpersist()
