"""Streaming sources backed by Parquet files."""

from __future__ import annotations

import math
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from deskload.config import require_positive
from deskload.frames import aggregate_by
from deskload.sources.commits import CommitLog
from deskload.sources.schemas import TICKETS_SCHEMA
from deskload.sources.storage import Folder, work_folder
from deskload.sources.tables import read_table

# By default Spark ignores files that are more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"
# Maximum micro-batch size per core when processing a stored table or a backlog, regardless of its total size.
BATCH_BYTES_PER_CORE = 512 << 20
# Maximum ratio of a file's size to the average batch size before the table is rewritten into smaller files.
SKEW_FACTOR = 1.5


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet folder or single file at ``path`` with a declared schema."""
    rate_limits = {
        "maxFilesPerTrigger": files_per_batch,
        "maxBytesPerTrigger": bytes_per_batch,
    }
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    reader = reader.options(
        **{name: limit for name, limit in rate_limits.items() if limit}
    )
    if Folder(spark, path).is_file():
        # Spark can stream a single file only if its path is a glob pattern.
        parent, slash, name = path.rpartition("/")
        path = parent + slash + "{" + name + "}"
    return reader.parquet(path)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of one micro-batch, in bytes."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def union_with_stored_tickets(feed_df: DataFrame, path: str) -> DataFrame:
    """Union the feed with the tickets stored at ``path``, which are read once, in the first micro-batch."""
    stored_df = read_feed(feed_df.sparkSession, path, TICKETS_SCHEMA)
    return feed_df.unionByName(stored_df, allowMissingColumns=True).select(
        *feed_df.columns
    )


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str],
    num_batches: int = 3,
    pieces: str | None = None,
) -> DataFrame:
    """Stream ``columns`` of the Parquet table at ``path`` in about ``num_batches`` micro-batches or more.

    The table may be partitioned and of any size. A micro-batch reads whole files, so the table is read in place if it
    has enough files and they are small enough; otherwise it is first split into smaller files, staged in the folder
    ``pieces``. Pass the same folder on restart to resume without splitting or reading anything twice.
    """
    require_positive("batches", num_batches)
    df = read_table(spark, path, schema, columns).select(*columns)
    stats = _get_file_stats(spark, path)
    max_bytes = get_max_batch_bytes(spark)
    if stats.number < num_batches or stats.largest > min(
        max_bytes, SKEW_FACTOR * stats.total / num_batches
    ):
        num_splits = max(num_batches, math.ceil(stats.total / max_bytes))

        def write_splits(folder: str) -> None:
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_splits)
            ).parquet(folder)

        fingerprint = sha256(
            repr((path, list(columns), num_batches, tuple(stats))).encode()
        ).hexdigest()
        path = CommitLog(spark, pieces or work_folder(spark, "feed")).commit(
            fingerprint, write_splits
        )
        stats = _get_file_stats(spark, path)
    return read_feed(
        spark, path, schema, bytes_per_batch=min(stats.total // num_batches, max_bytes)
    ).select(*columns)


def _get_file_stats(spark: SparkSession, path: str) -> Row:
    """Return the ``number`` of files, their ``total`` and ``largest`` size, and the ``newest`` modification time."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    aggs = {"total": "coalesce(sum(length), 0)", "largest": "max(length)"}
    return aggregate_by(
        files_df,
        [],
        number="count(*)",
        **aggs,
        newest="unix_millis(max(modificationTime))",
    ).first()
