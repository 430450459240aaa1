"""Build the key grid for scoring: the Cartesian product of entities and dimension values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from deskload.frames import (
    with_columns,
    repartition_for_explode,
    require_columns,
    get_shuffle_partitions,
)
from deskload.functions.literals import all_not_null, is_in, quoted

# Maximum number of dimension values to inline in the query plan as a literal.
MAX_INLINE_VALUES = 256


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, excluding any that contain a null."""
    require_columns(df, columns)
    return df.filter(all_not_null(columns)).select(*columns).distinct()


def build_key_grid(
    df: DataFrame,
    entity: str,
    dimensions: Sequence[str],
    max_inline: int = MAX_INLINE_VALUES,
) -> DataFrame:
    """Return the Cartesian product of the distinct entities and distinct ``dimensions`` combinations in ``df``.

    Low-cardinality dimensions such as status are collected in one narrow scan and exploded per entity without a
    further shuffle. Falls back to a shuffle join if there are more than ``max_inline`` combinations.
    """
    entities = distinct_values(df, [entity])
    if not dimensions:
        return entities
    values = distinct_values(df, dimensions)
    rows = values.take(max_inline + 1)
    return (
        _build_tiled_grid(entities, values)
        if len(rows) > max_inline
        else _build_inline_grid(entities, rows, values.schema)
    )


def build_known_values_grid(
    df: DataFrame, entity: str, dimension: str, possible_values: Sequence[str]
) -> DataFrame:
    """Build the key grid for one dimension with a few known values. Each existence check stops at the first match."""
    values = df.select(dimension)
    present_values = [
        (value,)
        for value in possible_values
        if not values.filter(is_in(quoted(dimension), [value])).isEmpty()
    ]
    return _build_inline_grid(
        distinct_values(df, [entity]), present_values, values.schema
    )


def _build_inline_grid(
    entities: DataFrame, values: Sequence[tuple], schema: StructType
) -> DataFrame:
    values_array = F.array(*(F.struct(*map(F.lit, row)) for row in values)).cast(
        ArrayType(schema)
    )
    return entities.select("*", F.inline(values_array))


def _build_tiled_grid(entities: DataFrame, values: DataFrame) -> DataFrame:
    """Cross join by hashing both sides into stripes and joining on stripe pairs, to balance output across tasks."""
    num_stripes = 2 * math.isqrt(get_shuffle_partitions(entities))
    hash_expr = f"pmod(hash(*), {num_stripes})"
    replicate_expr = f"explode(sequence(0, {num_stripes - 1}))"
    join_keys = ["entity_stripe", "value_stripe"]
    left = repartition_for_explode(
        with_columns(entities, entity_stripe=hash_expr, value_stripe=replicate_expr),
        *join_keys,
    )
    right = repartition_for_explode(
        with_columns(values, value_stripe=hash_expr, entity_stripe=replicate_expr),
        *join_keys,
    )
    return left.join(right, join_keys).drop(*join_keys)
