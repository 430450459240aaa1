"""Parquet tables that support updates without modifying existing files.

Each change is one atomic commit, so readers never see a partial write and an interrupted job leaves the table intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskload.frames import with_columns
from deskload.functions.literals import column_list, quoted
from deskload.operators.joins import semi_join
from deskload.sources.buckets import BucketSpec
from deskload.sources.commits import Commit, CommitLog
from deskload.sources.storage import Folder

WHOLE, CHANGES = "whole", "changes"
# Compact the table after this many upserts to bound the cost of reading it.
MAX_PENDING_CHANGES = 16
EMPTY_SCHEMA_PATH = "_empty/schema"
# The sequence number of the commit that a row was read from.
LAYER_ID_EXPR = "CAST(substring_index(substring_index(_metadata.file_path, '/', -2), '-', 1) AS BIGINT)"


class KeyedTable:
    """A merge-on-read table with one row per key. An upsert writes only the incoming rows.

    The latest row for each key is kept, unless ``combine`` provides custom merge logic. Writes are idempotent by
    ``label``: one that repeats an earlier label is skipped. With ``buckets`` on a non-null key column, merging needs
    no shuffle. To delete a key, upsert a tombstone: a row that fails the ``live`` predicate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        max_pending: int = MAX_PENDING_CHANGES,
        buckets: BucketSpec | None = None,
        live: str = "true",
    ) -> None:
        self._spark = spark
        self._path = path
        self._key = key
        self._combine = combine
        self._max_pending = max_pending
        self._buckets = buckets
        self._live = live
        self._log = CommitLog(spark, path)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._log.commits())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._commit_of(label) is not None

    def labels(self) -> set[str]:
        """Return the labels of all committed writes."""
        return {commit.label.rpartition(".")[0] for commit in self._log.commits()}

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the contents of the table with ``df``."""
        self._write(df, label, WHOLE)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert ``df``, which must have unique keys."""
        num_commits = len(self._live_commits())
        if num_commits > self._max_pending:
            self.replace(self.read())
        self._write(df, label, CHANGES if num_commits else WHOLE)

    def read(self) -> DataFrame:
        """Return the current rows. A key occurs at most once per write, so the merge cannot be skewed."""
        commits = self._live_commits()
        return self._merged(self._versions(commits), len(commits))

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the current rows with ``lookup_df`` on all of its columns. Only matching keys are merged."""
        commits = self._live_commits()
        join_columns = lookup_df.columns
        versions_df = self._versions(commits)
        matched_df = self._among(versions_df, lookup_df)
        if set(join_columns) <= set(self._key):
            return self._merged(matched_df, len(commits))
        return self._among(
            self._merged(
                self._among(versions_df, matched_df.select(*self._key)), len(commits)
            ),
            lookup_df,
        )

    def written(self, label: str) -> DataFrame:
        """Return the rows of the committed write with this label."""
        return self._versions([self._commit_of(label)]).drop("layer")

    def superseded(self) -> list[str]:
        """Return glob patterns for data files that are no longer read, so a retention policy can delete them."""
        live_commits = self._live_commits()
        return [
            f"{commit.path}/part-*"
            for commit in self._log.commits()
            if commit not in live_commits
        ]

    def _versions(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"nothing has been stored in {self._path}")
        paths = [commit.path for commit in commits]
        self._schema = (
            self._schema or self._spark.read.parquet(self._sample_in(paths[0])).schema
        )
        if self._buckets:
            return with_columns(
                self._buckets.read(paths, self._schema), layer=LAYER_ID_EXPR
            )
        return with_columns(
            self._spark.read.schema(self._schema).parquet(*paths), layer=LAYER_ID_EXPR
        )

    def _among(self, versions_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        if self._buckets and lookup_df.columns == [self._buckets.column]:
            return self._buckets.among(versions_df, lookup_df).select(
                *map(quoted, versions_df.columns)
            )
        return semi_join(versions_df, lookup_df, lookup_df.columns)

    def _merged(self, versions_df: DataFrame, num_commits: int) -> DataFrame:
        if num_commits > 1 and self._combine:
            versions_df = self._combine(versions_df.drop("layer"))
        elif num_commits > 1:
            window_spec = f"PARTITION BY {column_list(self._key)} ORDER BY layer DESC"
            versions_df = with_columns(
                versions_df, layer=f"row_number() OVER ({window_spec})"
            ).filter("layer = 1")
        return versions_df.drop("layer").filter(self._live)

    def _write(self, df: DataFrame, label: str | None, commit_type: str) -> None:
        if label is None or not self.has(label):
            write_fn = (
                partial(self._write_bucketed, df) if self._buckets else df.write.parquet
            )
            self._log.commit(f"{label or uuid.uuid4().hex}.{commit_type}", write_fn)
            if commit_type == WHOLE:
                self._schema = df.schema

    def _write_bucketed(self, df: DataFrame, path: str) -> None:
        self._buckets.append(df, path)
        if not Folder(self._spark, path).count("part-*"):
            df.filter("false").write.parquet(f"{path}/{EMPTY_SCHEMA_PATH}")

    def _sample_in(self, path: str) -> str:
        """Return the path to read a commit's schema from. An empty bucketed write produces no part files."""
        return (
            path
            if Folder(self._spark, path).count("part-*")
            else f"{path}/{EMPTY_SCHEMA_PATH}"
        )

    def _commit_of(self, label: str) -> Commit | None:
        return next(
            (
                commit
                for commit in self._log.commits()
                if commit.label.rpartition(".")[0] == label
            ),
            None,
        )

    def _live_commits(self) -> list[Commit]:
        commits = self._log.commits()
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.label.endswith(f".{WHOLE}")
        ]
        return commits[snapshot_indices[-1] :] if snapshot_indices else []


class DatePartitionedTable:
    """A date-partitioned table in which each write overwrites only its own partitions."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str) -> None:
        self._spark = spark
        self._path = path
        self._column = partition_column
        self._log = CommitLog(spark, path)

    def replace(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions for ``days`` with ``df``. A day with no rows becomes an empty partition."""

        def write_partitions(path: str) -> None:
            df.hint("rebalance", self._column).write.partitionBy(self._column).parquet(
                path
            )
            for partition in sorted(
                {f"{self._column}={day}" for day in days} - self._dates_in(path)
            ):
                df.drop(self._column).filter("false").write.parquet(
                    f"{path}/{partition}"
                )

        self._log.commit(uuid.uuid4().hex, write_partitions)

    def read(self) -> DataFrame:
        """Read the latest version of each date partition."""
        seen_partitions: set[str] = set()
        commit_dfs = []
        for commit in reversed(self._log.commits()):
            if partitions := self._dates_in(commit.path) - seen_partitions:
                seen_partitions |= partitions
                reader = self._spark.read.option("basePath", commit.path)
                commit_dfs.append(
                    reader.parquet(
                        *(
                            f"{commit.path}/{partition}"
                            for partition in sorted(partitions)
                        )
                    )
                )
        if not commit_dfs:
            raise FileNotFoundError(f"nothing has been stored in {self._path}")
        df = reduce(DataFrame.unionByName, commit_dfs)
        column = quoted(self._column)
        return df.selectExpr(
            f"CAST({column} AS DATE) AS {column}", f"* EXCEPT ({column})"
        )

    def _dates_in(self, path: str) -> set[str]:
        return set(Folder(self._spark, path).find(f"{self._column}=*"))
