"""Tables that are initially loaded from the stored tickets and then updated incrementally from the change feed.

Batches can be applied in any order and are idempotent: reapplying all or part of a batch changes nothing.
The stored data is bucketed, so only the incoming batch is shuffled.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from deskload.config import CHANNEL_FIELDS, FEED_COLUMNS
from deskload.frames import with_columns, require_columns, aggregate_by
from deskload.functions.dates import to_date, week_start
from deskload.functions.literals import column_list, literal, is_in
from deskload.operators.counting import assign_weeks
from deskload.operators.extract import extract_tickets
from deskload.operators.joins import ROW_HASH, with_row_hash, filter_new_rows
from deskload.operators.states import (
    latest_states,
    link_periods_across_days,
    build_state_periods,
    flag_state_changes,
    deduplicate_states_by_timestamp,
)
from deskload.sources.buckets import BucketSpec
from deskload.sources.commits import CommitLog
from deskload.sources.schemas import DATE, build_extract_schema
from deskload.sources.storage import Folder, materialize, work_folder
from deskload.sources.stored import KeyedTable

INITIAL_LOAD_LABEL = "load"
# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def iter_weekly_batches(updates: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield one labelled batch per week of ``received_at``, oldest first, reading the feed only once.

    Each label includes a checksum of the week's rows, so any change in content produces a new batch. The checksum uses
    a sum rather than XOR, where duplicate deliveries would cancel out.
    """
    require_columns(updates, FEED_COLUMNS)
    spark = updates.sparkSession
    weekly_updates = with_columns(
        updates.select(*FEED_COLUMNS), received_week=week_start(to_date("received_at"))
    )
    path = work_folder(spark, "feed-by-week")
    weekly_updates.write.partitionBy("received_week").parquet(path)
    staged = spark.read.schema(weekly_updates.schema).parquet(path)
    checksum_expr = f"sum(CAST(xxhash64(to_json(struct({column_list(FEED_COLUMNS)})), updated_at) AS DECIMAL(38, 0)))"
    checksums = dict(
        aggregate_by(staged, ["received_week"], checksum=checksum_expr).collect()
    )
    if None in checksums:
        raise ValueError("some feed entries have no received_at")
    for week, checksum in sorted(checksums.items()):
        yield f"{week}_{checksum}", staged.filter(
            f"received_week = {literal(week)}"
        ).drop("received_week")


class IncrementalTable(ABC):
    """A persisted table derived from ticket rows. The number of ``buckets`` is fixed by the first write."""

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Merge one batch of ticket rows into the table. ``label`` must uniquely identify the batch's contents."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def catch_up(self, tickets: DataFrame, updates: DataFrame) -> DataFrame:
        """Run the initial load and apply the feed week by week, skipping batches that were already applied."""
        self.apply(tickets, INITIAL_LOAD_LABEL)
        for label, batch in iter_weekly_batches(updates):
            self.apply(batch, label)
        return self.read()


class TicketStates(IncrementalTable):
    """Each ticket's latest state. Only a higher-ranked state replaces the stored one, so stale updates are ignored."""

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self._table = KeyedTable(
            spark,
            path,
            ["id"],
            latest_states,
            buckets=BucketSpec(spark, path, "id", buckets),
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        self._table.upsert(latest_states(_ensure_update_id(batch)), label)

    def read(self) -> DataFrame:
        return self._table.read()


class TicketHistory(IncrementalTable):
    """SCD Type 2 history of each ticket's assignee and status, from ``valid_from`` to ``valid_to`` (null if current).

    One deduplicated event is stored per ticket and timestamp, even if it starts no period: splitting a period on a
    late-arriving row requires the next event that confirmed the old state. A batch writes only new events and those
    whose period changes.

    The bucket key is ``shelf``: the ticket id for the first event of each day, and the ticket id plus day for the rest.
    This spreads a hot ticket across buckets and lets a batch recompute only the days that it affects.
    """

    STATE = ("status", "assignee_id")
    TICKET_SHELF, DAY_SHELF = "CAST(id AS STRING)", "concat(id, '/', day)"

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self._moments = KeyedTable(
            spark,
            path,
            ["shelf", "place"],
            buckets=BucketSpec(spark, path, "shelf", buckets),
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        events = deduplicate_states_by_timestamp(_ensure_update_id(batch), self.STATE)
        if not self._moments.exists():
            self._moments.upsert(
                self._shelved(flag_state_changes(events, self.STATE)), label
            )
        elif not self._moments.has(label):
            self._moments.upsert(self._revisions(events), label)

    def read(self) -> DataFrame:
        return build_state_periods(self._moments.read(), self.STATE)

    def _revisions(self, events: DataFrame) -> DataFrame:
        days = (
            with_columns(events, day=to_date("updated_at"))
            .select("id", "day")
            .distinct()
        )
        bucket_keys = days.selectExpr(
            f"explode(array({self.TICKET_SHELF}, {self.DAY_SHELF})) AS shelf"
        )
        stored = materialize(self._moments.matching(bucket_keys), "stored-moments")
        affected, unaffected = (
            stored.join(days, ["id", "day"], how) for how in ("left_semi", "left_anti")
        )
        deduplicated = deduplicate_states_by_timestamp(
            events.unionByName(affected.select(*events.columns)), self.STATE
        )
        flagged = flag_state_changes(deduplicated, self.STATE)
        return self._shelved(
            flagged.union(unaffected.select(*flagged.columns))
        ).subtract(stored)

    def _shelved(self, flagged: DataFrame) -> DataFrame:
        """Link periods across days and add the upsert key columns, ``shelf`` and ``place``.

        ``place`` is midnight for the first event of a day, so a late-arriving earlier event overwrites it.
        """
        return with_columns(
            link_periods_across_days(flagged, self.STATE),
            shelf=f"IF(opens_day, {self.TICKET_SHELF}, {self.DAY_SHELF})",
            place="IF(opens_day, CAST(day AS TIMESTAMP_NTZ), updated_at)",
        )


class WeeklyExtract(IncrementalTable):
    """The deduplicated extract, stored as plain Parquet partitioned by week.

    A batch reads only the affected partitions and appends the missing rows, so a retry completes an interrupted write.
    """

    SCHEMA = StructType(
        [StructField("week_start", DATE), *build_extract_schema(CHANNEL_FIELDS)]
    )
    FILE_SCHEMA = StructType(
        [*build_extract_schema(CHANNEL_FIELDS), StructField(ROW_HASH, LongType())]
    )

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._buckets = BucketSpec(spark, path, ROW_HASH, buckets)

    def apply(self, batch: DataFrame, label: str) -> None:
        def append_new_rows(commit_path: str) -> None:
            new_rows = with_columns(
                self.unseen(batch), week_start=week_start("updated")
            )
            self._buckets.append(new_rows, self._folder.path, partition="week_start")

        CommitLog(self._spark, self._folder / "_batches").commit(label, append_new_rows)

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Return the distinct extract rows of ``batch`` that are not yet stored."""
        extract = extract_tickets(batch, CHANNEL_FIELDS)
        stored_partitions = set(self._folder.find("week_start=*"))
        weeks = (
            _collect_distinct_weeks(
                with_columns(extract, week_start=week_start("updated"))
            )
            if stored_partitions
            else []
        )
        partitions = sorted(
            stored_partitions
            & {f"week_start={week or NULL_PARTITION}" for week in weeks}
        )
        bucketed = self._buckets.deal(with_row_hash(extract.distinct()))
        return (
            filter_new_rows(bucketed, self._buckets.read(partitions, self.FILE_SCHEMA))
            if partitions
            else bucketed
        )

    def read(self) -> DataFrame:
        return (
            self._spark.read.schema(self.SCHEMA)
            .parquet(self._folder.path)
            .select(*self.SCHEMA.names)
        )


class WeeklyCounts(IncrementalTable):
    """Distinct finished tickets per agent, status, channel and week.

    A ledger of the tickets credited so far keeps the counts exact: a batch adds only its credits that are new, and
    every entry of the ledger is added to the counts exactly once, if need be by the run after a stop.
    """

    CELL = (*CHANNEL_FIELDS, "week_start")

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self._spark = spark
        self._ledger = CommitLog(spark, f"{path}/ledger")
        self._buckets = BucketSpec(spark, f"{path}/ledger", ROW_HASH, buckets)
        self._counts = KeyedTable(
            spark, f"{path}/counts", self.CELL, combine=self._add_up
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        # Sort by week so that later batches can skip unaffected weeks when reading.
        self._ledger.commit(
            label,
            lambda path: self._buckets.append(
                self.unseen(batch), path, order=["week_start"]
            ),
        )
        applied_labels = self._counts.labels()
        for commit in self._ledger.commits():
            if commit.label not in applied_labels:
                new_rows = self._spark.read.schema(self._credits(batch).schema).parquet(
                    commit.path
                )
                self._counts.upsert(
                    aggregate_by(new_rows, self.CELL, ticket_count="count(id)"),
                    commit.label,
                )

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Return the distinct (group, ticket) pairs of ``batch`` that are not yet in the ledger."""
        pairs = self._credits(batch)
        bucketed = self._buckets.deal(with_row_hash(pairs.distinct()))
        commit_paths = [commit.path for commit in self._ledger.commits()]
        if weeks := _collect_distinct_weeks(pairs) if commit_paths else []:
            return filter_new_rows(
                bucketed,
                self._buckets.read(commit_paths, bucketed.schema).filter(
                    is_in("week_start", weeks)
                ),
            )
        return bucketed

    def read(self) -> DataFrame:
        return self._counts.read()

    def _credits(self, batch: DataFrame) -> DataFrame:
        return assign_weeks(
            extract_tickets(batch, CHANNEL_FIELDS), CHANNEL_FIELDS
        ).select(*self.CELL, "id")

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return aggregate_by(counts, self.CELL, ticket_count="sum(ticket_count)")


def _ensure_update_id(df: DataFrame) -> DataFrame:
    return (
        df
        if "update_id" in df.columns
        else with_columns(df, update_id="CAST(NULL AS BIGINT)")
    )


def _collect_distinct_weeks(df: DataFrame) -> list[date | None]:
    """Collect the distinct ``week_start`` values. The result size depends on the number of weeks, not rows."""
    return [row.week_start for row in df.select("week_start").distinct().collect()]
