"""Appends to Spark catalog tables, with exactly-once semantics for tables backed by a plain directory of files."""

from __future__ import annotations

from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession

from deskload.config import InvalidParameters
from deskload.frames import align_columns
from deskload.sources.connectors import Connector
from deskload.sources.plain_table import PlainTable
from deskload.sources.storage import materialize

# Formats that can be read without any reader options stored in the catalog.
SELF_DESCRIBING_FORMATS = ("orc", "parquet")


class CatalogTable:
    """A catalog table referenced by the SQL identifier ``name``."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark, self._name = spark, name

    def check(self, df: DataFrame, run_id: str | None = None) -> None:
        """Validate that ``df`` matches the table schema and, given a ``run_id``, that appends can be idempotent."""
        if self._spark.catalog.tableExists(self._name):
            self._fitted(df)
            if run_id is not None:
                self._folder().check(df)

    def append(self, df: DataFrame, run_id: str | None = None) -> DataFrame:
        """Append ``df`` unless ``run_id`` is already committed, and return the rows stored for the run."""
        self.check(df, run_id)
        if run_id is not None:
            return self._append_once(df, run_id)
        # Materialize first, because the appended rows cannot be identified in the table afterwards.
        materialized = materialize(df, "result")
        if self._spark.catalog.tableExists(self._name):
            self._fitted(materialized).write.insertInto(self._name)
        else:
            materialized.write.saveAsTable(self._name, mode="append")
        return materialized

    def _append_once(self, df: DataFrame, run_id: str) -> DataFrame:
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({df.schema.toNullable().toDDL()}) USING parquet"
        )
        stored = self._folder().append(self._fitted(df), run_id)
        self._spark.catalog.refreshTable(self._name)
        return align_columns(stored, df.dtypes, self._name)

    def _fitted(self, df: DataFrame) -> DataFrame:
        return align_columns(df, self._spark.table(self._name).dtypes, self._name)

    def _folder(self) -> PlainTable:
        """Return the table's location as a ``PlainTable``. Requires Parquet or ORC without partitions or buckets.

        Partitions can have custom locations and bucket IDs are encoded in file names, so only Spark may write to those.
        """
        describe_rows = self._spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._name}"
        ).collect()
        metadata = {
            row[0]: row[1]
            for row in dropwhile(lambda row: not row[0].startswith("# "), describe_rows)
        }
        provider = metadata.get("Provider", "").lower()
        if provider not in SELF_DESCRIBING_FORMATS or metadata.keys() & {
            "# Partition Information",
            "Num Buckets",
        }:
            raise InvalidParameters(
                f"a run id needs {self._name} to be Parquet or ORC without partitions or buckets"
            )
        return PlainTable(
            self._spark, Connector(provider, {"path": metadata["Location"]})
        )
