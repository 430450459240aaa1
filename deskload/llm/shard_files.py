"""Direct binary file I/O from Spark tasks, on any file system that Arrow supports (shared disk, HDFS, S3)."""

from __future__ import annotations

import uuid
from typing import Self

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from deskload.sources.storage import Folder

SHARD_BYTES = 256 << 20


def resolve_empty_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, raising ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.count("*"):
        raise FileExistsError(f"{path} is not empty")
    return folder.uri


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


class ShardWriter:
    """Appends a task's records to numbered shard files of about ``shard_bytes`` each.

    Each shard is written to a hidden temporary file and renamed when complete. Final names depend only on the partition
    id and shard number, so retries over the same sorted rows are idempotent and file names sort in record order.
    """

    def __init__(self, folder_uri: str, suffix: str, shard_bytes: int) -> None:
        self._files, self._folder = FileSystem.from_uri(folder_uri)
        self._suffix = suffix
        self._shard_bytes = shard_bytes
        self._stream: pa.NativeFile | None = None
        self._name = self._hidden = ""
        self._shards = self._size = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            self._finish()
        elif self._stream is not None:
            self._stream.close()

    def append(self, record: bytes) -> tuple[str, int]:
        """Write a record and return its shard file name and byte offset."""
        if self._size >= self._shard_bytes:
            self._finish()
        if self._stream is None:
            self._begin()
        self._stream.write(record)
        self._size += len(record)
        return self._name, self._size - len(record)

    def _begin(self) -> None:
        self._name = f"shard-{TaskContext.get().partitionId():08d}-{self._shards:06d}{self._suffix}"
        self._hidden = f"{self._folder}/.unfinished-{uuid.uuid4().hex}"
        self._files.create_dir(self._folder)
        self._stream = self._files.open_output_stream(
            self._hidden, compression=None, buffer_size=1 << 20
        )
        self._shards += 1

    def _finish(self) -> None:
        if self._stream is not None:
            self._stream.close()
            self._files.move(self._hidden, f"{self._folder}/{self._name}")
        self._stream, self._size = None, 0
