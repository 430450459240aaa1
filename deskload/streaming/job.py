"""Base classes for streaming jobs, providing a folder for the checkpoint and tables, and idempotent sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from hashlib import sha256
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from deskload.config import InvalidParameters
from deskload.sources.storage import Folder, is_local_mode
from deskload.sources.stored import KeyedTable
from deskload.streaming.feeds import replay_table

# Late data is never dropped, so there is no watermark and state grows with the ticket count. RocksDB keeps it off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
MIN_CLUSTER_PARTITIONS = 200
CHECKPOINT_SUBDIR = "checkpoint"
_SETTINGS_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and its output in ``folder`` and resumes from there."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink for a stream of ticket rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def parameters(self) -> tuple:
        """Return the parameters that the job's state depends on. They must match to resume from the same folder."""
        return ()

    def replay(
        self, path: str, schema: StructType, columns: Sequence[str]
    ) -> DataFrame:
        """Replay a Parquet table as a stream of several micro-batches that this job can resume after a restart."""
        return replay_table(
            self.spark, path, schema, columns, pieces=f"{self.folder}/pieces"
        )

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval ``every`` (e.g. '1 minute'), or ``availableNow`` if omitted."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/{CHECKPOINT_SUBDIR}"
        )
        self._claim_folder()
        with _default_state_settings(self.spark):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def run(self, stream_df: DataFrame, every: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate, and return its output."""
        query = self.start(stream_df, every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def _claim_folder(self) -> None:
        folder = Folder(self.spark, self.folder)
        marker = (
            "_job-"
            + sha256(
                repr((type(self).__name__, self.parameters())).encode()
            ).hexdigest()
        )
        existing_markers = folder.find("_job-*")
        if not existing_markers:
            folder.touch(marker)
        elif existing_markers != [marker]:
            raise InvalidParameters(
                f"{self.folder} holds the state of another job or of other parameters"
            )


class StatefulAggregationJob(StreamJob):
    """A job that aggregates by ``key`` in Spark's state store and writes each micro-batch's output to ``table``.

    Writes are labeled with the batch id, so a batch that is replayed after a restart is not written twice.
    """

    # If true, upsert every batch into the table. Otherwise keep only the latest batch, as input for ``follow_up``.
    accumulates: ClassVar[bool] = True

    def __init__(
        self, spark: SparkSession, folder: str, name: str, key: Sequence[str]
    ) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/{name}", key)

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's stateful aggregation."""

    def follow_up(self, label: str) -> None:
        """Update any tables derived from ``table``, using ``label`` for the writes."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if self.table.has(label):
            # The batch is already written, but it must still be computed for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        elif self.accumulates:
            self.table.upsert(batch_df, label)
        else:
            self.table.replace(batch_df, label)
        self.follow_up(label)


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for settings that the session has not set. A query copies them when it starts."""
    # Each partition has a state store that commits on every batch, and the partition count is fixed at the first start.
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores if is_local_mode(spark) else max(num_cores, MIN_CLUSTER_PARTITIONS)
    )
    defaults = {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)}
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
