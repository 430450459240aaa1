"""DataFrame helpers for applying the SQL expressions in ``deskload.functions``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskload.functions.literals import quoted


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise ``SchemaMismatch`` if ``df`` is missing any of ``required_cols``."""
    actual_cols = df.columns
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise SchemaMismatch(f"missing columns {missing_cols}; found {actual_cols}")


def align_columns(
    df: DataFrame, target_dtypes: Sequence[tuple[str, str]], table_name: str
) -> DataFrame:
    """Reorder columns to match the target table. Column names and types must match ``target_dtypes`` exactly."""
    if sorted(target_dtypes) != sorted(df.dtypes):
        raise SchemaMismatch(
            f"table {table_name} has the columns {list(target_dtypes)}, not {df.dtypes}"
        )
    return df.selectExpr(*(quoted(name) for name, _ in target_dtypes))


def with_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns in order, so each expression can reference earlier ones."""
    for name, expr in exprs.items():
        df = df.withColumn(name, F.expr(expr))
    return df


def aggregate_by(df: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {quoted(name)}") for name, expr in agg_exprs.items())
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before exploding rows, since Spark would otherwise size tasks by the smaller input."""
    return df.repartition(get_shuffle_partitions(df), *keys)
