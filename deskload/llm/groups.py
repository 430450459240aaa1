"""Group aggregates, and a salted join that attaches them to their rows without skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskload.frames import with_columns, get_shuffle_partitions, aggregate_by
from deskload.functions.literals import column_list
from deskload.llm.rows import save

# Keys with at most this many rows are never salted.
MIN_ROWS_PER_SALT = 1_000
# Maximum number of salted keys, which also bounds the number of rows broadcast.
MAX_HOT_KEYS = 100_000


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], label: str, /, **aggregations: str
) -> DataFrame:
    """Materialize the ``keys`` that occur more than once, with their row count (``copies``) and ``aggregations``."""
    return save(
        aggregate_by(df, keys, copies="count(*)", **aggregations).filter("copies > 1"),
        label,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``left`` to ``right`` on ``keys``, salting hot keys with a hash of the left side's ``salt_cols``.

    ``sizes`` is a materialized table with one row per key and its row count in ``copies``. It defaults to ``right``.
    A key is hot if its rows exceed a quarter of an average shuffle partition, which bounds the number of hot keys.
    """
    sizes = right if sizes is None else sizes
    keys = list(keys)
    total_rows, max_key_rows = sizes.selectExpr(
        "coalesce(sum(copies), 0)", "coalesce(max(copies), 0)"
    ).first()
    rows_per_salt = max(
        MIN_ROWS_PER_SALT,
        total_rows // min(4 * get_shuffle_partitions(left), MAX_HOT_KEYS),
    )
    if max_key_rows <= rows_per_salt:
        return left.join(right, keys, how)
    hot_keys = sizes.filter(f"copies > {rows_per_salt}").selectExpr(
        *keys, f"ceil(copies / {rows_per_salt}) AS slices"
    )
    left, right = (
        side.join(F.broadcast(hot_keys), keys, "left") for side in (left, right)
    )
    salted = with_columns(
        left, slice=f"pmod(xxhash64({column_list(salt_cols)}), coalesce(slices, 1))"
    ).drop("slices")
    replicated = with_columns(
        right, slice="explode(sequence(0L, coalesce(slices, 1) - 1))"
    ).drop("slices")
    return salted.join(replicated, [*keys, "slice"], how).drop("slice")
