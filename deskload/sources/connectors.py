"""Connectors for tables in external stores, defined by a Spark data source format and its options."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskload.config import InvalidParameters

TABLE_PLACEHOLDER = "{table}"
# Formats that store a table as a plain directory of files.
FILE_FORMATS = ("csv", "json", "orc", "parquet")


@dataclass(frozen=True)
class Connector:
    """A data source ``format`` and its ``options``, one of which identifies the table (e.g. ``path`` or ``dbtable``).

    A destination connector is a template for several tables: ``{table}`` in an option is replaced by each table's name.
    Options may contain credentials, so they are excluded from the repr.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)

    def __post_init__(self) -> None:
        if not self.format or not all(
            isinstance(part, str) for pair in self.options.items() for part in pair
        ):
            raise InvalidParameters(
                "a connector needs a format, and options whose names and values are text"
            )

    @property
    def is_folder(self) -> bool:
        """Whether the table is a plain directory of files."""
        return self.format.lower() in FILE_FORMATS and "path" in self.options

    def table(self, name: str) -> Connector:
        """Return a connector with the ``{table}`` placeholder replaced by ``name``."""
        options = {
            key: value.replace(TABLE_PLACEHOLDER, name)
            for key, value in self.options.items()
        }
        if options == self.options:
            raise InvalidParameters(
                f"one option of a destination must hold {TABLE_PLACEHOLDER}"
            )
        return replace(self, options=options)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read the table. Pass ``schema`` for formats that do not store one."""
        return spark.read.options(**self.options).load(
            format=self.format, schema=schema
        )

    def stored_schema(self, spark: SparkSession) -> StructType | None:
        """Return the table's schema, or ``None`` if the table cannot be read.

        Data sources have no common way to distinguish a missing table, a write-only table and an invalid address.
        A subsequent append succeeds in the first two cases and fails in the last.
        """
        try:
            return self.read(spark).schema
        except (Py4JJavaError, PySparkException):
            return None

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table if it does not exist."""
        df.write.options(**self.options).save(format=self.format, mode="append")
