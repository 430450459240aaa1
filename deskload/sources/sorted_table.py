"""A globally sorted table that computes row numbers, ranks and running totals without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from deskload.frames import with_columns, get_shuffle_partitions, aggregate_by
from deskload.functions.literals import column_list, quoted
from deskload.sources.tables import create_local_dataframe

# Spark pads part file numbers to five digits, so beyond this limit file names no longer sort in partition order.
# It also bounds the per-file metadata that is collected and broadcast below.
MAX_FILES = 100_000


@dataclass(frozen=True)
class SortedTable:
    """Parquet files whose rows, read in file name order, are sorted ascending by ``order`` with nulls first."""

    rows: DataFrame
    order: tuple[str, ...]

    @classmethod
    def write(
        cls,
        df: DataFrame,
        sort_columns: Sequence[str],
        path: str,
        repeatable: bool = False,
    ) -> SortedTable:
        """Sort ``df`` and write it to a new folder. Ties may span files, so a hot key does not cause skew.

        Ties are split by source partition id. If ``df`` is ``repeatable``, meaning that a retried task yields its rows
        in the same order, as a file scan does, they are split by row id instead.
        """
        partition_args = (
            [MAX_FILES, *sort_columns]
            if get_shuffle_partitions(df) > MAX_FILES
            else sort_columns
        )
        tiebreaker = (
            "monotonically_increasing_id()" if repeatable else "spark_partition_id()"
        )
        partitioned_df = with_columns(df, origin=tiebreaker).repartitionByRange(
            *partition_args, "origin"
        )
        partitioned_df.sortWithinPartitions(*sort_columns).drop("origin").write.option(
            "maxRecordsPerFile", 0
        ).parquet(path)
        return cls(
            df.sparkSession.read.schema(df.schema).parquet(path), tuple(sort_columns)
        )

    def numbered(self) -> DataFrame:
        """Prepend ``sort_position``, a consecutive row number starting at 1, without shuffling the rows."""
        offset_df = self._after_earlier_files("count(*)")
        return offset_df.selectExpr(
            "earlier + row_in_file + 1 AS sort_position", *self._columns
        )

    def running_total(self, column: str) -> DataFrame:
        """Append ``running_total``, the cumulative sum of the integer ``column``, including the current row."""
        offset_df = self._after_earlier_files(f"coalesce(sum({quoted(column)}), 0L)")
        file_sum_expr = (
            f"sum({quoted(column)}) OVER (PARTITION BY file_name ORDER BY row_in_file)"
        )
        return offset_df.selectExpr(
            *self._columns, f"earlier + coalesce({file_sum_expr}, 0L) AS running_total"
        )

    def ranked(self) -> DataFrame:
        """Prepend ``sort_position``, the SQL rank: 1 plus the number of rows that sort strictly earlier."""
        sort_key = column_list(self.order)
        file_stats = self._per_file(
            size="count(*)",
            head=f"min(struct({sort_key}))",
            tail=f"max(struct(struct({sort_key}) AS key, -row_in_file AS negated_start))",
        )
        offsets = []
        row_offset = 0
        last_key = None
        last_key_start = 0
        for file in file_stats:
            # Rows tied on the last key of one file may continue into the following files.
            first_key_start = last_key_start if file.head == last_key else row_offset
            offsets.append((file.file_name, row_offset, first_key_start))
            last_key = file.tail.key
            last_key_start = (
                first_key_start
                if last_key == file.head
                else row_offset - file.tail.negated_start
            )
            row_offset += file.size
        offset_df = self._with(
            offsets, "file_name STRING, earlier BIGINT, head_start BIGINT"
        )
        tie_start_df = with_columns(
            offset_df,
            tie_start=f"min(row_in_file) OVER (PARTITION BY {sort_key}, earlier)",
        )
        rank_expr = (
            "IF(tie_start = 0, head_start, earlier + tie_start) + 1 AS sort_position"
        )
        return tie_start_df.selectExpr(rank_expr, *self._columns)

    @property
    def _columns(self) -> list[str]:
        return [quoted(name) for name in self.rows.columns]

    def _located(self) -> DataFrame:
        return self.rows.selectExpr(
            "*",
            "_metadata.file_name AS file_name",
            "_metadata.row_index AS row_in_file",
        )

    def _per_file(self, **aggs: str) -> list[Row]:
        return sorted(
            aggregate_by(self._located(), ["file_name"], **aggs).collect(),
            key=lambda row: row.file_name,
        )

    def _after_earlier_files(self, agg_expr: str) -> DataFrame:
        """Add ``earlier``, the sum of ``agg_expr`` over all files preceding each row's file."""
        file_stats = self._per_file(amount=agg_expr)
        offsets = zip(
            (f.file_name for f in file_stats),
            accumulate((f.amount for f in file_stats), initial=0),
        )
        return self._with(list(offsets), "file_name STRING, earlier BIGINT")

    def _with(self, offsets: Sequence[tuple], schema: str) -> DataFrame:
        return self._located().join(
            F.broadcast(
                create_local_dataframe(self.rows.sparkSession, offsets, schema)
            ),
            "file_name",
        )
