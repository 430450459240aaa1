"""Append-only result tables, normalized to three column types and tagged with the developer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StructType,
)

from deskload.config import InvalidParameters
from deskload.frames import with_columns, align_columns
from deskload.functions.literals import literal, quoted
from deskload.sources.catalog_table import CatalogTable
from deskload.sources.commits import require_safe_name
from deskload.sources.connectors import Connector
from deskload.sources.plain_table import PlainTable
from deskload.sources.storage import Folder, materialize
from deskload.sources.tables import Location, is_folder, is_path


def normalize_types(result_df: DataFrame) -> DataFrame:
    """Cast integers to bigint, floats to double and all other types to string. Nulls are preserved."""
    return result_df.selectExpr(
        *(
            f"CAST({quoted(f.name)} AS {_storage_sql_type(f.dataType)}) AS {quoted(f.name)}"
            for f in result_df.schema
        )
    )


def stamp_developer(result_df: DataFrame, developer: str | None) -> DataFrame:
    """Add ``developer`` as the last column, replacing any existing column of that name."""
    return with_columns(
        result_df.drop("developer"), developer=f"CAST({literal(developer)} AS STRING)"
    )


def validate_destination(
    destination: Location | None, table: str, run_id: str | None = None
) -> None:
    """Raise if the destination, table name or run id is not valid for ``append_result``."""
    require_safe_name(table)
    if not destination:
        raise InvalidParameters("a destination is required")
    if isinstance(destination, Connector):
        destination.table(table)
    if run_id is not None:
        require_safe_name(run_id)
        if isinstance(destination, Connector) and not destination.is_folder:
            raise InvalidParameters(
                "only runs into a folder or the catalog can be restarted by their run id"
            )


def check_result(
    result_df: DataFrame, destination: Location, table: str, run_id: str | None = None
) -> None:
    """Raise if ``result_df`` cannot be appended to ``table`` in its current state. Nothing is computed or written."""
    spark = result_df.sparkSession
    output_df = stamp_developer(normalize_types(result_df), None)
    if is_folder(destination):
        _open_parquet_table(spark, destination, table).check(output_df)
    elif isinstance(destination, Connector):
        _fitted(output_df, destination, table)
    else:
        CatalogTable(spark, f"{destination}.{quoted(table)}").check(output_df, run_id)


def append_result(
    result_df: DataFrame,
    destination: Location,
    table: str,
    developer: str | None,
    run_id: str | None = None,
) -> DataFrame:
    """Append ``result_df`` to ``table``, creating the table if needed, and return the rows as they were stored.

    ``destination`` is a folder of Parquet tables, a catalog namespace or a connector. The table may come from another
    tool: columns are matched by name, and mismatched names or types are rejected. Existing rows are always kept, so
    running twice appends twice. With a ``run_id``, the append is idempotent for tables stored in a folder. That
    includes a connector's Parquet, ORC, CSV and JSON folders, and unpartitioned, unbucketed Parquet and ORC catalog
    tables. Other tables reject a ``run_id``.
    """
    validate_destination(destination, table, run_id)
    spark = result_df.sparkSession
    output_df = stamp_developer(normalize_types(result_df), developer)
    if is_folder(destination):
        return _open_parquet_table(spark, destination, table).append(output_df, run_id)
    if not isinstance(destination, Connector):
        return CatalogTable(spark, f"{destination}.{quoted(table)}").append(
            output_df, run_id
        )
    _fitted(output_df, destination, table)
    # Materialize first: once appended, these rows cannot be distinguished from the existing ones.
    materialized_df = materialize(output_df, "result")
    destination.table(table).append(_fitted(materialized_df, destination, table))
    return materialized_df


def read_result(
    spark: SparkSession,
    destination: Location,
    table: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read all rows of ``table``. ``schema`` is required for connector formats that do not store types."""
    if isinstance(destination, Connector):
        return destination.table(table).read(spark, schema)
    if is_path(destination):
        return _open_parquet_table(spark, destination, table).read(schema)
    return spark.table(f"{destination}.{quoted(table)}")


def _open_parquet_table(
    spark: SparkSession, destination: Location, table: str
) -> PlainTable:
    if isinstance(destination, Connector):
        return PlainTable(spark, destination.table(table))
    return PlainTable(
        spark, Connector("parquet", {"path": f"{destination.rstrip('/')}/{table}"})
    )


def _fitted(df: DataFrame, destination: Connector, table: str) -> DataFrame:
    """Align the columns of ``df`` with the connector's target table, if it exists.

    A target without a path is treated as a database, which may change the case of names and store numbers as decimals.
    """
    spark = df.sparkSession
    target = destination.table(table)
    if "path" in target.options:
        data_file = Folder(spark, target.options["path"]).first_file()
        return align_columns(df, target.read(spark).dtypes, table) if data_file else df
    if not (schema := target.stored_schema(spark)):
        return df
    target_names = {name.lower(): name for name in schema.names}
    renamed_df = df.toDF(*(target_names.get(name.lower(), name) for name in df.columns))
    return align_columns(
        renamed_df,
        [(field.name, _spark_type_name(field.dataType)) for field in schema],
        table,
    )


def _spark_type_name(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        return "double" if data_type.scale else "bigint"
    return data_type.simpleString()


def _storage_sql_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "BIGINT"
    return "DOUBLE" if isinstance(data_type, (FloatType, DoubleType)) else "STRING"
