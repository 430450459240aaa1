"""Rank ids within each group using compressed bitmaps instead of a sort (Jacobson, 1989).

Each group's ids are the set bits of a sparse bitmap that stores only non-zero 64-bit words. Tasks build partial
bitmaps, which a shuffle merges with bitwise OR. A tree of rank directories aggregates the word popcounts up to a root
covering all ids. Propagating prefix sums back down gives the number of ids preceding each word, and a popcount within
the word completes the rank. No key has more than 256 rows, regardless of group size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from deskload.frames import with_columns, aggregate_by
from deskload.llm.rows import save

# An id's low bits index into a word, and each higher group of bits indexes into one directory level.
WORD_BITS, DIRECTORY_BITS = 6, 8


def rank_ids(df: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """Add ``position`` (zero-based rank by ``id_col`` per group) and ``width`` (group size) to a materialized ``df``.

    Both input columns must be non-null, and ids must be 64-bit integers that are unique within their group. Each
    factor of 256 in the id range adds one directory level, up to a maximum of eight.
    """
    word_index = f"shiftright({id_col}, {WORD_BITS})"
    min_word, max_word = df.selectExpr(
        f"coalesce(min({word_index}), 0)", f"coalesce(max({word_index}), 0)"
    ).first()
    indexed_df = with_columns(
        df,
        node=f"{word_index} - ({min_word}L)",
        bit=f"CAST({id_col} & {(1 << WORD_BITS) - 1} AS INT)",
    )
    bitmaps_df = save(
        aggregate_by(
            indexed_df, [group_col, "node"], bits="bit_or(shiftleft(1L, bit))"
        ),
        "bitmaps",
    )
    levels = math.ceil((max_word - min_word).bit_length() / DIRECTORY_BITS)
    offsets_df = _compute_offsets(
        with_columns(bitmaps_df, members="CAST(bit_count(bits) AS BIGINT)"),
        group_col,
        levels,
    )
    joined_df = _join_on_node(
        _join_on_node(indexed_df, bitmaps_df, group_col), offsets_df, group_col
    )
    return joined_df.selectExpr(
        *df.columns,
        "before + bit_count(bits & ~shiftleft(-1L, bit)) AS position",
        "width",
    )


def _compute_offsets(nodes_df: DataFrame, group_col: str, levels: int) -> DataFrame:
    """Compute each node's exclusive prefix sum of ``members`` (``before``) and its group total (``width``)."""
    if not levels:
        return nodes_df.selectExpr(
            group_col, "node", "0L AS before", "members AS width"
        )
    children_df = with_columns(
        nodes_df,
        child="struct(node, members)",
        node=f"shiftright(node, {DIRECTORY_BITS})",
    )
    parents_df = aggregate_by(
        children_df,
        [group_col, "node"],
        counts="collect_list(child)",
        members="sum(child.members)",
    )
    parents_df = save(parents_df, "directories")
    exploded_df = with_columns(
        _join_on_node(
            parents_df, _compute_offsets(parents_df, group_col, levels - 1), group_col
        ),
        child="explode(counts)",
    )
    prefix_sum = "aggregate(counts, before, (total, other) -> total + IF(other.node < child.node, other.members, 0))"
    return exploded_df.selectExpr(
        group_col, "child.node", f"{prefix_sum} AS before", "width"
    )


def _join_on_node(df: DataFrame, lookup_df: DataFrame, group_col: str) -> DataFrame:
    return df.join(lookup_df.hint("shuffle_hash"), [group_col, "node"])
