"""Skew-resistant joins and null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskload.frames import with_columns, get_shuffle_partitions
from deskload.functions.literals import column_list, is_in, quoted

# Broadcast threshold in rows: tens of megabytes for a table with a few fixed-width columns.
MAX_BROADCAST_ROWS = 1_000_000
# Number of most frequent keys to salt. Any other key accounts for less than 1 / SALTED_KEYS of the rows.
SALTED_KEYS = 1_000
ROW_HASH = "row_hash"


def left_join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    table_rows: int,
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``df`` to a narrow ``lookup_df`` that has ``table_rows`` rows and is unique on ``key``.

    Lookups of up to ``max_broadcast`` rows are broadcast. Larger ones use a salted shuffle join: rows with hot keys
    are distributed across partitions, and their matching lookup rows are replicated for every salt value.
    """
    if table_rows <= max_broadcast:
        return df.join(F.broadcast(lookup_df), key, "left")
    hot_keys = (
        df.groupBy(key).count().orderBy(F.desc("count")).limit(SALTED_KEYS).collect()
    )
    is_hot = f"{quoted(key)} IS NULL OR {is_in(quoted(key), [None, *(row[key] for row in hot_keys)])}"
    num_salts = get_shuffle_partitions(df)
    salted_df = with_columns(
        df,
        salt=f"IF({is_hot}, pmod(hash(*) + CAST(spark_partition_id() AS BIGINT), {num_salts}), 0L)",
    )
    replicated_df = with_columns(
        lookup_df, salt=f"explode(sequence(0L, IF({is_hot}, {num_salts - 1}L, 0L)))"
    )
    return salted_df.join(replicated_df, [key, "salt"], "left").drop("salt")


def with_row_hash(df: DataFrame) -> DataFrame:
    """Add a hash of all columns, which distributes distinct rows evenly even when individual columns are skewed."""
    return with_columns(df, **{ROW_HASH: f"xxhash64({column_list(df.columns)})"})


def filter_new_rows(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the rows of ``batch_df`` (from ``with_row_hash``) that are not in the large table ``stored_df``.

    If the stored table is bucketed by the row hash, it is scanned without a shuffle or sort.
    """
    left_row, right_row = (
        f"struct({', '.join(f'{side}.{quoted(c)}' for c in batch_df.columns)})"
        for side in ("these", "those")
    )
    # Use >= and <= because row equality would become a second join key, which the table is not bucketed by.
    condition = F.expr(
        f"these.{ROW_HASH} = those.{ROW_HASH} AND {left_row} >= {right_row} AND {left_row} <= {right_row}"
    )
    existing_df = stored_df.alias("these").join(
        batch_df.hint("shuffle_hash").alias("those"), condition, "left_semi"
    )
    return batch_df.alias("these").join(
        existing_df.hint("shuffle_hash").alias("those"), condition, "left_anti"
    )


def anti_join(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with no null-safe match in ``right_df`` on ``columns``."""
    return _join_on_columns(left_df, right_df, columns, "left_anti")


def semi_join(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Run a null-safe semi join on a few narrow ``columns``, broadcasting the right side's keys if small enough."""
    right_df = right_df.select(*columns).distinct()
    can_broadcast = right_df.count() <= MAX_BROADCAST_ROWS
    return _join_on_columns(
        left_df,
        F.broadcast(right_df) if can_broadcast else right_df,
        columns,
        "left_semi",
    )


def _join_on_columns(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str], how: str
) -> DataFrame:
    condition = " AND ".join(
        f"these.{name} <=> those.{name}" for name in map(quoted, columns)
    )
    return left_df.alias("these").join(
        right_df.select(*columns).alias("those"), F.expr(condition), how
    )
