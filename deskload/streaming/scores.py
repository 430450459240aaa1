"""Streaming scores and alerts. Reuses the batch scorers' counting logic on a stream."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from deskload.config import (
    CHANNEL_FIELDS,
    MEAN,
    Estimator,
    InvalidParameters,
    Period,
    require_positive,
)
from deskload.frames import with_columns
from deskload.functions.literals import literal, quoted
from deskload.operators.counting import (
    assign_weeks,
    compute_bucket_credits,
    count_tickets,
    aggregate_series,
)
from deskload.operators.dense import DenseScorer
from deskload.operators.extract import extract_tickets
from deskload.operators.joins import anti_join
from deskload.operators.scorer import total_scores
from deskload.operators.sparse import SparseScorer
from deskload.sources.commits import CommitLog
from deskload.sources.storage import Folder
from deskload.sources.stored import KeyedTable
from deskload.streaming.feeds import read_feed
from deskload.streaming.job import CHECKPOINT_SUBDIR, StatefulAggregationJob


class LiveStatusScores(StatefulAggregationJob):
    """Incrementally update the dense scorer's detail and totals tables after each micro-batch.

    Only the agents in the micro-batch are rescored and written, unless it contains a new status, which adds a group
    to every agent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: DenseScorer,
        estimator: Estimator = MEAN,
    ) -> None:
        super().__init__(spark, folder, "series", scorer.keys)
        scorer.check(estimator)
        self.scorer, self.estimator = scorer, estimator
        self.detail = KeyedTable(spark, f"{folder}/detail", scorer.keys)
        self.totals = KeyedTable(spark, f"{folder}/totals", [scorer.entity])
        # Dimension values seen so far, stored as group keys with a null entity. Written only when a new value appears.
        self._values = KeyedTable(spark, f"{folder}/values", scorer.keys)

    def parameters(self) -> tuple:
        return self.scorer, self.estimator

    def aggregate(self, df: DataFrame) -> DataFrame:
        return self.scorer.observed_series(extract_tickets(df, self.scorer.keys))

    def follow_up(self, label: str) -> None:
        scorer = self.scorer
        entity_col = quoted(self.scorer.entity)
        changed_df = self.table.written(label).select(*scorer.keys)
        dimensions_df = with_columns(
            changed_df, **{scorer.entity: f"IF(false, {entity_col}, NULL)"}
        ).distinct()
        if not self._values.exists():
            self._values.replace(dimensions_df, label)
        elif not anti_join(dimensions_df, self._values.read(), scorer.keys).isEmpty():
            self._values.replace(
                self._values.read().union(dimensions_df).distinct(), label
            )
        if self._values.has(label):
            changed_df = observed_df = self.table.read()
        else:
            observed_df = self.table.matching(changed_df.select(entity_col))
        series_df = scorer.complete(
            observed_df, self._values.read().union(changed_df.select(*scorer.keys))
        )
        self.detail.upsert(
            scorer.detail(scorer.evaluate(series_df, [self.estimator])), label
        )
        self.totals.upsert(
            total_scores(self.detail.written(label), scorer.entity), label
        )

    def read(self) -> DataFrame:
        return self.detail.read()


class LiveChannelScores(StatefulAggregationJob):
    """Maintain the sparse scorer's detail table for ``anchors`` anchor dates, using the feed and any stored history.

    Each group's full series is a single state row. Any new ticket emits that row, so a late-arriving ticket also
    corrects the later intervals whose history includes it. Groups absent from a micro-batch are not written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: SparseScorer,
        anchors: int,
        estimator: Estimator = MEAN,
    ) -> None:
        super().__init__(spark, folder, "detail", ["anchor_date", *scorer.keys])
        require_positive("anchors", anchors)
        scorer.check(estimator)
        self.scorer = scorer
        self.anchors = anchors
        self.estimator = estimator
        self._history = CommitLog(spark, f"{folder}/history")

    def parameters(self) -> tuple:
        return self.scorer, self.anchors, self.estimator

    def set_history(self, tickets_df: DataFrame) -> None:
        """Store the credits of ``tickets_df`` to seed the first micro-batch. Call before the job's first start.

        The credits persist across restarts. Unlike a stream, a batch job deduplicates before its shuffle, so no
        historical ticket passes through Python.
        """
        self._claim_folder()
        if not self._history.commits() and Folder(self.spark, self.folder).exists(
            CHECKPOINT_SUBDIR
        ):
            raise InvalidParameters(
                f"the job in {self.folder} was started without a history"
            )
        self._history.commit("credits", self._credits(tickets_df).write.parquet)

    def aggregate(self, df: DataFrame) -> DataFrame:
        scorer, anchors = self.scorer, self.anchors
        series_df = aggregate_series(
            self._credits(df, self._stored_credits()),
            scorer.keys,
            scorer.calendar(anchors).size,
        )
        return scorer.detail(
            scorer.evaluate(scorer.slide(series_df, anchors), [self.estimator]),
            "anchor_date",
        )

    def _credits(
        self, df: DataFrame, prior_credits_df: DataFrame | None = None
    ) -> DataFrame:
        keys = self.scorer.keys
        return compute_bucket_credits(
            extract_tickets(df, keys),
            keys,
            self.scorer.calendar(self.anchors),
            prior_credits_df,
        )

    def _stored_credits(self) -> DataFrame | None:
        if not (commits := self._history.commits()):
            return None
        return read_feed(
            self.spark, commits[0].path, self.spark.read.parquet(commits[0].path).schema
        )


class OverloadAlerts(StatefulAggregationJob):
    """Emit one alert per group and week from ``first_week`` on, when its ticket count first exceeds the upper bound."""

    WEEK = (*CHANNEL_FIELDS, "week_start")
    accumulates = False

    def __init__(self, spark: SparkSession, folder: str, first_week: date) -> None:
        super().__init__(spark, folder, "counts", self.WEEK)
        if first_week.weekday():
            raise InvalidParameters(
                f"weeks start on a Monday, and {first_week} is not one"
            )
        self.first_week = first_week
        self.borders = KeyedTable(spark, f"{folder}/borders", CHANNEL_FIELDS)
        # Each micro-batch inserts only new alerts, so keys are unique and no merge is needed on read.
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", self.WEEK, combine=lambda df: df
        )

    def parameters(self) -> tuple:
        return (self.first_week,)

    def set_baseline(self, tickets_df: DataFrame, history_weeks: int = 8) -> None:
        """Store each group's upper bound from the weeks before ``first_week``. A restart keeps the existing bounds."""
        scorer = SparseScorer(
            Period(self.first_week + timedelta(days=6), 7 * (history_weeks + 1), 7)
        )
        baseline_df = scorer.history_baseline(
            scorer.series(extract_tickets(tickets_df, CHANNEL_FIELDS)), MEAN
        )
        self.borders.replace(
            baseline_df.select(*CHANNEL_FIELDS, "right_border"), "baseline"
        )

    def aggregate(self, df: DataFrame) -> DataFrame:
        monitored_df = extract_tickets(df, CHANNEL_FIELDS).filter(
            f"updated >= {literal(self.first_week)}"
        )
        return count_tickets(assign_weeks(monitored_df, CHANNEL_FIELDS), self.WEEK)

    def follow_up(self, label: str) -> None:
        counts_df = self.table.read().join(self.borders.read(), list(CHANNEL_FIELDS))
        overloaded_df = counts_df.filter("ticket_count > right_border")
        alerts_df = overloaded_df.selectExpr(
            *self.WEEK, "right_border", "ticket_count AS count_at_alert"
        )
        if self.alerts.exists():
            alerts_df = anti_join(alerts_df, self.alerts.read(), self.WEEK)
        self.alerts.upsert(alerts_df, label)

    def read(self) -> DataFrame:
        return self.alerts.read()
