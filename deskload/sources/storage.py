"""File system helpers for the cluster's shared storage. Nothing here, or anywhere in the library, deletes a file."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Folder:
    """A folder on any Hadoop-compatible file system. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def full_path(self) -> str:
        """The fully qualified path, which resolves the same way on every node."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI, for libraries other than Spark."""
        return self._hadoop_path(self.full_path).toUri().toASCIIString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern, or an empty list if the folder does not exist."""
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in self._matches(pattern)
        )

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._hadoop_path(self / name))

    def first_file(self, prefix: str = "") -> str | None:
        """Return the name of the first non-hidden, non-empty file found at any depth, without a full listing."""
        entries = (
            self._files.listStatusIterator(self._hadoop_path(self / prefix))
            if self.exists(prefix)
            else None
        )
        while entries is not None and entries.hasNext():
            entry = entries.next()
            if not (name := entry.getPath().getName()).startswith(("_", ".")):
                if entry.isFile() and entry.getLen():
                    return prefix + name
                if not entry.isFile() and (
                    nested_file := self.first_file(f"{prefix}{name}/")
                ):
                    return nested_file
        return None

    def is_file(self) -> bool:
        """Return whether the path points to a single file."""
        return self._files.isFile(self._hadoop_path(self.path))

    def touch(self, name: str, content: bytes = b"") -> None:
        """Create a small file, failing if it exists."""
        with closing(self._files.create(self._hadoop_path(self / name), False)) as file:
            if content:
                file.write(content)

    def content(self, name: str) -> bytes:
        """Read the contents of a small file."""
        try:
            with closing(self._files.open(self._hadoop_path(self / name))) as file:
                return bytes(file.readAllBytes())
        except Py4JJavaError as error:
            if self.exists(name):
                raise
            raise FileNotFoundError(self / name) from error

    def move(self, name: str, target: str) -> None:
        """Rename a file to the path ``target``, unless this or another job has done so already."""
        destination = self._hadoop_path(target)
        if self._files.exists(destination):
            return
        self._files.mkdirs(destination.getParent())
        try:
            moved, cause = (
                self._files.rename(self._hadoop_path(self / name), destination),
                None,
            )
        except Py4JJavaError as error:
            moved, cause = False, error
        if not moved and not self._files.exists(destination):
            raise OSError(f"{self / name} could not be renamed to {target}") from cause

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._hadoop_path(self / pattern)) or []


def work_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under the folder that the cluster names in ``spark.checkpoint.dir``."""
    return f"{_get_shared_storage_root(spark)}/deskload/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back. This truncates the lineage and survives executor loss."""
    path = work_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``, based on Spark's file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for i in range(leaves.size())
        if (leaf := leaves.apply(i)).nodeName() == "LogicalRelation"
    )
    sizes = (scan.relation().sizeInBytes() for scan in scans)
    # Data sources of unknown size report Long.MaxValue.
    return sum(size for size in sizes if size < 2**63 - 1)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def _get_shared_storage_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="deskload-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")
