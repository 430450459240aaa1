"""Backfill scores for historical anchor dates in a single pass over the tickets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from deskload.config import MEAN, Estimator
from deskload.operators.scorer import Scorer
from deskload.operators.sparse import SparseScorer
from deskload.sources.stored import DatePartitionedTable, KeyedTable


def backfill_anchors(
    extract: DataFrame,
    scorer: Scorer,
    anchors: int,
    path: str,
    estimator: Estimator = MEAN,
) -> DataFrame:
    """Write the score detail for the last ``anchors`` intervals and return the full table.

    The table is partitioned by ``anchor_date``. A rerun overwrites only the partitions for its own anchor dates.
    """
    period = scorer.period
    anchor_dates = [
        period.anchor - timedelta(days=step * period.interval_days)
        for step in range(anchors)
    ]
    table = DatePartitionedTable(extract.sparkSession, path, "anchor_date")
    table.replace(
        scorer.detail(scorer.backtest(extract, anchors, [estimator]), "anchor_date"),
        anchor_dates,
    )
    return table.read()


def backfill_history(
    extract: DataFrame, scorer: SparseScorer, path: str, estimator: Estimator = MEAN
) -> DataFrame:
    """Write and return the score detail for every non-empty interval. A rerun overwrites the table."""
    table = KeyedTable(extract.sparkSession, path, ["anchor_date", *scorer.keys])
    table.replace(scorer.score_history(extract, estimator))
    return table.read()
