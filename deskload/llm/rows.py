"""Helpers for deduplicating and filtering rows by key, and for materializing intermediate tables."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskload.frames import require_columns, aggregate_by
from deskload.functions.literals import column_list, quoted
from deskload.operators.joins import MAX_BROADCAST_ROWS
from deskload.sources.buckets import BucketSpec
from deskload.sources.storage import materialize, work_folder

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_previous_cleanup_settings: dict[SparkSession, str] = {}


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per non-null ``key``, selecting the key and ``columns`` (all columns by default).

    Among duplicates, the row whose JSON representation sorts first is kept. The key column is checked first, so full
    rows are shuffled only if duplicates exist.
    """
    require_columns(df, [key, *columns])
    df = (df.select(key, *columns) if columns else df).filter(
        f"{quoted(key)} IS NOT NULL"
    )
    if aggregate_by(df, [key], copies="count(*)").filter("copies > 1").isEmpty():
        return df
    row_struct = f"struct({column_list(df.columns)})"
    return aggregate_by(
        df, [key], chosen=f"min_by({row_struct}, to_json({row_struct}))"
    ).select("chosen.*")


def join_decision_column(
    documents: DataFrame, decisions: DataFrame, column: str
) -> tuple[DataFrame, str]:
    """Left-join ``column`` from materialized ``decisions`` under an unused alias, returning the result and the alias."""
    existing_columns = {name.lower() for name in documents.columns}
    alias = column
    while alias in existing_columns:
        alias += "_"
    return (
        _join_decisions(
            documents, decisions.select("doc_id", F.col(column).alias(alias)), "left"
        ),
        alias,
    )


def among(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` appears in the materialized ``ids`` table."""
    return _join_decisions(documents, ids, "left_semi")


def filter_by_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop documents whose ``kept`` flag in ``decisions`` is false, preserving all document columns."""
    rejected_ids = save(decisions.filter("NOT kept").select("doc_id"), "rejected")
    return _join_decisions(documents, rejected_ids, "left_anti").select(
        *map(quoted, documents.columns)
    )


def save(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up the upstream shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, label)


class CorpusVersions:
    """Stores successive corpus versions as Parquet directories on shared storage, identically bucketed by ``doc_id``.

    Only the first save shuffles the texts. Later steps broadcast or shuffle just the decisions, and each task writes
    the bucket it read.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._root = work_folder(spark, "corpus")
        self._buckets = BucketSpec(spark, self._root, "doc_id")

    def save(self, documents: DataFrame, version: str) -> DataFrame:
        """Write ``documents`` as ``version`` and read them back as a bucketed table."""
        with _shuffle_cleanup_enabled(documents.sparkSession):
            self._buckets.append(documents, f"{self._root}/{version}")
        return self._buckets.read([version], documents.schema)


def _join_decisions(documents: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join ``decisions`` on ``doc_id``, broadcasting them if their count of rows plus array elements is small enough.

    Otherwise, use a shuffle hash join to avoid sorting the texts.
    """
    array_size_exprs = [
        f"size({quoted(name)})"
        for name, dtype in decisions.dtypes
        if dtype.startswith("array")
    ]
    n_values = decisions.selectExpr(
        f"coalesce(sum({' + '.join(['1L', *array_size_exprs])}), 0)"
    ).first()[0]
    strategy = "broadcast" if n_values <= MAX_BROADCAST_ROWS else "shuffle_hash"
    return documents.join(decisions.hint(strategy), "doc_id", how)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, so files from each step do not accumulate until garbage collection."""
    with _cleanup_lock:
        if not _cleanup_ref_counts[spark]:
            _previous_cleanup_settings[spark] = spark.conf.get(SHUFFLE_CLEANUP_KEY)
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                spark.conf.set(
                    SHUFFLE_CLEANUP_KEY, _previous_cleanup_settings.pop(spark)
                )
