"""Read input tables from files, the catalog or any connector, enforcing a declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskload.config import FEED_COLUMNS, SOURCE_COLUMNS
from deskload.frames import SchemaMismatch, require_columns
from deskload.functions.literals import all_not_null
from deskload.sources.connectors import Connector
from deskload.sources.csv_files import READ_OPTIONS
from deskload.sources.schemas import TICKET_UPDATES_SCHEMA, TICKETS_SCHEMA

# Source types that are accepted in place of each declared type.
COMPATIBLE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "int": ("tinyint", "smallint"),
    "double": ("float",),
    "timestamp_ntz": ("timestamp",),
}
# Formats that do not store types, mapped to the reader options used when the source is a plain path.
TEXT_FORMAT_OPTIONS = {"csv": READ_OPTIONS, "json": {"mode": "FAILFAST"}}

type Location = str | Connector


def is_path(location: Location | None) -> bool:
    """Return whether ``location`` is a path or URI. Strings without a slash are catalog names."""
    return isinstance(location, str) and "/" in location


def is_folder(location: Location | None) -> bool:
    """Return whether a path or connector refers to plain files, which support restartable runs."""
    return location.is_folder if isinstance(location, Connector) else is_path(location)


def read_table(
    spark: SparkSession,
    source: Location,
    schema: StructType,
    required: Iterable[str],
    file_format: str = "parquet",
) -> DataFrame:
    """Read ``source`` with the types of ``schema``, failing fast if a ``required`` column is missing or mistyped.

    Reading with a declared schema would fill a missing column with nulls and produce no scores, so the source columns
    are validated first. If the format stores types, undeclared columns keep theirs. Paths are read as ``file_format``.
    """
    if is_path(source):
        source = Connector(
            file_format, {**TEXT_FORMAT_OPTIONS.get(file_format, {}), "path": source}
        )
    if isinstance(source, Connector) and source.format.lower() in TEXT_FORMAT_OPTIONS:
        return _read_text(spark, source, schema, required)
    df = source.read(spark) if isinstance(source, Connector) else spark.table(source)
    check_schema(df, schema, required)
    target_schema = StructType(
        [
            schema[f.name] if _has_compatible_type(df, schema, f.name) else f
            for f in df.schema
        ]
    )
    return df if target_schema == df.schema else df.to(target_schema)


def read_tickets(
    spark: SparkSession,
    source: Location,
    fields: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Read a ticket table, requiring the id, both timestamps, the status and ``fields``."""
    return read_table(
        spark, source, TICKETS_SCHEMA, [*SOURCE_COLUMNS, *fields], file_format
    )


def read_updates(
    spark: SparkSession, source: Location, file_format: str = "parquet"
) -> DataFrame:
    """Read a stored update feed."""
    return read_table(spark, source, TICKET_UPDATES_SCHEMA, FEED_COLUMNS, file_format)


def check_schema(df: DataFrame, schema: StructType, required: Iterable[str]) -> None:
    """Raise if a ``required`` column is missing from ``df`` or its type is incompatible with ``schema``."""
    required = list(required)
    require_columns(df, required)
    for name in required:
        if name in schema.names and not _has_compatible_type(df, schema, name):
            expected = schema[name].dataType.simpleString()
            actual = df.schema[name].dataType.simpleString()
            raise SchemaMismatch(f"column {name} must be {expected}, found {actual}")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame. Using Arrow embeds the rows in the plan, so no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(arrow_table, struct)


def _read_text(
    spark: SparkSession, source: Connector, schema: StructType, required: Iterable[str]
) -> DataFrame:
    """Read a CSV or JSON source and validate that the ``required`` columns exist.

    One row with all of them non-null proves this. The source's column names are inspected only if there is no such row.
    """
    df = source.read(spark, schema)
    required = list(required)
    require_columns(df, required)
    if required and not _has_rows(df.where(all_not_null(required))) and _has_rows(df):
        inferred_df = source.read(spark)
        # Spark generates the names _c0, _c1, ... for a CSV file that has no header.
        if inferred_df.columns[:1] != ["_c0"]:
            require_columns(inferred_df, required)
    return df


def _has_rows(df: DataFrame) -> bool:
    """Return whether ``df`` has rows. ``take`` stops at the first row; ``isEmpty`` starts a task on every split."""
    return bool(df.select().take(1))


def _has_compatible_type(df: DataFrame, schema: StructType, name: str) -> bool:
    if name not in schema.names:
        return False
    expected = schema[name].dataType.simpleString()
    actual = df.schema[name].dataType.simpleString()
    return actual == expected or actual in COMPATIBLE_TYPES.get(expected, ())
