"""Exactly-once appends to a plain directory of files, which any tool may have written and any tool can read.

Data is first written to a staging directory next to the table. A manifest listing its files then commits the append,
and the files are renamed into the table. If the job fails before the commit, the table is unchanged; if it fails after,
the next append completes the renames. Manifests are the table's only metadata, stored under paths that readers ignore.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from typing import NamedTuple
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from deskload.frames import SchemaMismatch, align_columns
from deskload.sources.connectors import Connector
from deskload.sources.storage import Folder

STAGING_DIR = "_staging"
# A manifest stays in PENDING until all of its files have been renamed into the table, then moves to APPENDED.
PENDING, APPENDED = "_pending", "_appended"
# Streaming file sinks, Delta Lake and Hudi are read only through these logs, so files added directly would be ignored.
TRANSACTION_LOG_DIRS = ("_spark_metadata", "_delta_log", ".hoodie")
# Formats that store no types, mapped to whether Spark writes multiline records when a value contains a line break.
MULTILINE_BY_FORMAT = {"csv": True, "json": False}


class TableLayout(NamedTuple):
    """A table's column names and types, and its Hive-style (``name=value``) partition columns."""

    columns: list[tuple[str, str]]
    partitions: list[str]


class PlainTable:
    """A Parquet, ORC, CSV or JSON directory. Runs may append concurrently, provided each run uses a single job."""

    def __init__(self, spark: SparkSession, connector: Connector) -> None:
        self._spark = spark
        self._format = connector.format.lower()
        self._options = dict(connector.options)
        path = self._options.pop("path").rstrip("/")
        # A table at the root of an object store bucket has no parent directory, so stage inside the table instead.
        parent = posixpath.dirname(path) if urlsplit(path).path else path
        self._table = Folder(spark, path)
        self._staging = Folder(spark, posixpath.join(parent, STAGING_DIR))

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the whole table as any external reader would see it."""
        if self._partitions() is None:
            raise FileNotFoundError(f"nothing has been appended to {self._table.path}")
        return self._reader().load(self._table.path, schema=schema)

    def check(self, df: DataFrame) -> TableLayout:
        """Validate ``df`` against the table schema, ignoring column order, and return the layout to write with."""
        if self._table.is_file() or any(map(self._table.exists, TRANSACTION_LOG_DIRS)):
            raise SchemaMismatch(
                f"{self._table.path} is a single file or is read through a log, so it takes no file"
            )
        partition_cols = self._partitions()
        if partition_cols is None:
            return TableLayout(df.dtypes, [])
        input_types = dict(df.dtypes)
        table_types = dict(self._stored_columns())
        if self._format in MULTILINE_BY_FORMAT:
            table_types = self._typed(table_types, input_types, partition_cols)
        for name in set(partition_cols) & set(input_types):
            # Partition directory names are untyped, so the inferred type only needs to be readable as the input type.
            if input_types[name] == "string" or table_types[name] in (
                "void",
                "int",
                "bigint",
            ):
                table_types[name] = input_types[name]
        return TableLayout(
            align_columns(df, list(table_types.items()), self._table.path).dtypes,
            partition_cols,
        )

    def append(self, df: DataFrame, run_id: str | None = None) -> DataFrame:
        """Append ``df`` in the table's layout unless ``run_id`` is already committed. Return the run's stored rows."""
        layout = self.check(df)
        manifest_name = f"{run_id or uuid.uuid4().hex}.json"
        if not any(
            self._table.exists(f"{state}/{manifest_name}")
            for state in (PENDING, APPENDED)
        ):
            self._commit(df, layout, manifest_name)
        for pending_path in self._table.find(f"{PENDING}/*.json"):
            self._finish(pending_path.partition("/")[2])
        files = [self._table / name for name in self._receipt(manifest_name)["files"]]
        schema = StructType([df.schema[name] for name, _ in layout.columns])
        stored = self._reader().load(
            files, schema=schema, basePath=self._table.path, mode="FAILFAST"
        )
        return align_columns(stored, df.dtypes, self._table.path)

    def _reader(self) -> DataFrameReader:
        """Build a reader that splits text formats into records the way Spark writes them.

        The line separator is explicit because auto-detection could pick up a line break inside a value.
        """
        reader = self._spark.read.format(self._format)
        if self._format not in MULTILINE_BY_FORMAT:
            return reader.options(**self._options)
        return (
            reader.option("lineSep", "\n")
            .options(**self._options)
            .option("multiLine", MULTILINE_BY_FORMAT[self._format])
        )

    def _commit(self, df: DataFrame, layout: TableLayout, manifest_name: str) -> None:
        attempt_id = uuid.uuid4().hex
        attempt_dir = Folder(self._spark, self._staging / attempt_id)
        writer = align_columns(df, layout.columns, self._table.path).write.options(
            **self._options
        )
        writer.partitionBy(layout.partitions).save(attempt_dir.path, self._format)
        files = attempt_dir.find("*/" * len(layout.partitions) + "part-*")
        attempt_dir.touch(
            manifest_name, json.dumps({"attempt": attempt_id, "files": files}).encode()
        )
        attempt_dir.move(manifest_name, self._table / f"{PENDING}/{manifest_name}")

    def _finish(self, manifest_name: str) -> None:
        manifest = self._receipt(manifest_name)
        for name in manifest["files"]:
            self._staging.move(f"{manifest['attempt']}/{name}", self._table / name)
        self._table.move(
            f"{PENDING}/{manifest_name}", self._table / f"{APPENDED}/{manifest_name}"
        )

    def _receipt(self, manifest_name: str) -> dict:
        """Load a manifest, trying ``PENDING`` first since a concurrent append may move it to ``APPENDED``."""
        try:
            return json.loads(self._table.content(f"{PENDING}/{manifest_name}"))
        except FileNotFoundError:
            return json.loads(self._table.content(f"{APPENDED}/{manifest_name}"))

    def _partitions(self) -> list[str] | None:
        """Infer the partition columns from the path of one data file, or return ``None`` if there are no data files."""
        if (sample_file := self._table.first_file()) is None:
            return None
        dir_names = sample_file.split("/")[:-1]
        if not all("=" in dir_name for dir_name in dir_names):
            raise SchemaMismatch(
                f"{self._table / sample_file} lies in a folder that is no partition, where readers miss it"
            )
        return [dir_name.partition("=")[0] for dir_name in dir_names]

    def _stored_columns(self) -> list[tuple[str, str]]:
        """Infer column names and types, merging all file schemas before the first append and sampling one file after."""
        if self._table.exists(APPENDED):
            sample_file = self._table / self._table.first_file()
            return self._reader().load(sample_file, basePath=self._table.path).dtypes
        try:
            return self._reader().load(self._table.path, mergeSchema=True).dtypes
        except Py4JJavaError as error:
            if "CANNOT_MERGE" not in str(error):
                raise
            raise SchemaMismatch(
                f"the files of {self._table.path} disagree on the type of a column"
            ) from error

    def _typed(
        self,
        table_types: dict[str, str],
        input_types: dict[str, str],
        partition_cols: list[str],
    ) -> dict[str, str]:
        """Apply ``input_types`` to the non-partition columns inferred from text files.

        JSON omits null fields, so only a stored column missing from the input is a mismatch. Headerless CSV is matched
        by column count alone.
        """
        table_types = {
            name.removesuffix("\r"): dtype for name, dtype in table_types.items()
        }
        names, expected = (
            [name for name in columns if name not in partition_cols]
            for columns in (table_types, input_types)
        )
        if self._format == "json":
            names = [*expected, *names]
        elif names == [f"_c{i}" for i in range(len(expected))] or not names:
            names = expected
        return {name: input_types.get(name) or table_types[name] for name in names} | {
            name: table_types[name] for name in partition_cols
        }
