"""Streaming ticket views: the ticket extract, daily counts of finished tickets, and open tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from deskload.config import CHANNEL_FIELDS, UNFINISHED_STATUSES
from deskload.frames import with_columns, aggregate_by
from deskload.functions.dates import to_date
from deskload.functions.literals import all_not_null, is_in
from deskload.operators.counting import credit_tickets, deduplicate_within_partitions
from deskload.operators.extract import extract_tickets
from deskload.operators.states import latest_states
from deskload.sources.buckets import BucketSpec
from deskload.sources.schemas import TICKET_UPDATES_SCHEMA, build_extract_schema
from deskload.sources.storage import materialize
from deskload.sources.stored import KeyedTable
from deskload.streaming.job import StreamJob, StatefulAggregationJob


class LiveExtract(StreamJob):
    """Extract finished tickets, deduplicated by ``update_id``. Spark's file sink guarantees exactly-once appends."""

    SCHEMA = StructType(
        [TICKET_UPDATES_SCHEMA["update_id"], *build_extract_schema(CHANNEL_FIELDS)]
    )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        extract_df = extract_tickets(df, [*CHANNEL_FIELDS, "update_id"]).select(
            *self.SCHEMA.names
        )
        deduplicated_df = deduplicate_within_partitions(extract_df).dropDuplicates(
            ["update_id"]
        )
        return deduplicated_df.writeStream.format("parquet").option("path", self._path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self._path)

    @property
    def _path(self) -> str:
        return f"{self.folder}/extract"


class LiveDailyCounts(StatefulAggregationJob):
    """Count finished tickets per agent and day, and how many arrived late (were first reported after that day)."""

    DAY = ("assignee_id", "updated")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, "counts", self.DAY)

    def aggregate(self, df: DataFrame) -> DataFrame:
        # A late ticket becomes on time if an earlier report arrives, so the late count cannot simply be incremented.
        # The 'seen' and 'in_time' counts are monotonic, so derive the late count from their difference.
        finished_df = extract_tickets(df, ["assignee_id", "received_at"]).filter(
            all_not_null(["id", *self.DAY])
        )
        facts_expr = f"IF({to_date('received_at')} <= updated, array('seen', 'in_time'), array('seen'))"
        credits_df = credit_tickets(
            with_columns(finished_df, fact=f"explode({facts_expr})"),
            [*self.DAY, "fact"],
        )
        return aggregate_by(
            credits_df.unionByName(
                finished_df.select(*self.DAY, "received_at"), allowMissingColumns=True
            ),
            self.DAY,
            ticket_count="count_if(fact = 'seen')",
            late_count="count_if(fact = 'seen') - count_if(fact = 'in_time')",
            last_received="max(received_at)",
        )


class LiveOpenTickets(StatefulAggregationJob):
    """Track each agent's unfinished tickets. The input must combine the stored tickets and the feed in one stream.

    A micro-batch writes only the tickets it opens, changes or finishes, plus the counts for their previous and current
    assignees. Those counts are recomputed from the open tickets, because the oldest update time cannot be maintained
    incrementally when a ticket is removed.
    """

    accumulates = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, "states", ["id"])
        bucket_spec = BucketSpec(spark, f"{folder}/open", "id")
        self.open_tickets = KeyedTable(
            spark, f"{folder}/open", ["id"], buckets=bucket_spec, live="is_open"
        )
        self.counts = KeyedTable(
            spark, f"{folder}/counts", ["assignee_id"], live="open_count > 0"
        )

    def aggregate(self, df: DataFrame) -> DataFrame:
        return latest_states(df, ["status", "assignee_id"])

    def follow_up(self, label: str) -> None:
        if self.open_tickets.has(label):
            return
        is_open_expr = (
            f"coalesce({is_in('status', UNFINISHED_STATUSES)}, false) AS is_open"
        )
        states_df = self.table.read().selectExpr(
            "id", "assignee_id", "updated_at", is_open_expr
        )
        changes_df = recount_df = states_df.filter("is_open")
        if self.open_tickets.exists():
            changes_df, recount_df = self._changes(states_df)
        aggregations = {
            "open_count": "count_if(is_open)",
            "oldest_update": "min(updated_at) FILTER (WHERE is_open)",
        }
        self.counts.upsert(
            aggregate_by(recount_df, ["assignee_id"], **aggregations), label
        )
        # Upsert the tickets last so that a replayed micro-batch still sees their previous assignees.
        self.open_tickets.upsert(changes_df, label)

    def _changes(self, states_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the ticket states that change the backlog, and the rows needed to recount the affected agents.

        The second DataFrame holds all open tickets of those agents, plus the superseded versions marked as not open.
        """
        ticket_expr = "struct(assignee_id, updated_at)"
        previous_df = self.open_tickets.matching(states_df.select("id")).selectExpr(
            "id", f"{ticket_expr} AS before"
        )
        diff_df = states_df.join(previous_df, "id", "left").filter(
            f"NOT (IF(is_open, {ticket_expr}, NULL) <=> before)"
        )
        diff_df = materialize(diff_df, "moves")
        retractions_df = diff_df.filter("before IS NOT NULL").selectExpr(
            "id", "before.*", "false AS is_open"
        )
        changes_df = diff_df.drop("before")
        affected_df = changes_df.filter("is_open").union(retractions_df)
        unchanged_df = self.open_tickets.matching(
            affected_df.select("assignee_id")
        ).join(changes_df, "id", "left_anti")
        return changes_df, affected_df.unionByName(unchanged_df)

    def read(self) -> DataFrame:
        return self.counts.read()
