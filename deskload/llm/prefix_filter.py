"""Exact search for pairs that could still merge components, using prefix filtering (Xiao et al., 2008).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Common shingles
sort last, so documents that fill the same template with distinct words are never paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from deskload.frames import with_columns, aggregate_by
from deskload.llm.groups import salted_join, find_duplicate_keys
from deskload.llm.posting_lists import join_posting_lists, mixed_lists
from deskload.llm.rows import save


def build_prefix_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Return the shingles that could be a set's first overlap with a similar set, with the count ``remaining``."""
    postings = sets.selectExpr(
        "doc_id",
        "CAST(size(shingles) AS BIGINT) AS size",
        "explode(shingles) AS shingle",
    )
    shared = salted_join(
        postings,
        find_duplicate_keys(postings, ["shingle"], "shared-shingles"),
        ["shingle"],
        ["doc_id"],
    )
    ranked = with_columns(
        shared,
        remaining="CAST(rank() OVER (PARTITION BY doc_id ORDER BY copies DESC, shingle) AS BIGINT)",
    )
    return save(
        ranked.filter(f"100 * remaining >= {percent} * size").drop("copies"), "prefixes"
    )


def hub_pairs(entries: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pair each entry with its shingle's hub (highest ``remaining / size``) if they have different ``component_id``.

    When thousands of variants resemble one original but not each other, this connects them with one pair each. The
    second DataFrame gives an upper bound on the number of pairs (``copies``) for each hub (``node``).
    """
    hub_expr = "max(struct(remaining / size, doc_id, size, remaining, component_id))"
    hubs = find_duplicate_keys(entries, ["shingle"], "hubs", partner=hub_expr)
    degrees = aggregate_by(
        with_columns(hubs, node="partner.doc_id"), ["node"], copies="sum(copies)"
    )
    return _apply_positional_filter(
        salted_join(entries, hubs, ["shingle"], ["doc_id"]), percent
    ).distinct(), save(degrees, "degrees")


def prefix_lists(entries: DataFrame, percent: int) -> DataFrame:
    """Materialize ``mixed_lists`` by shingle, dropping entries that cannot match even their smallest partner.

    The smaller set of a pair must contain the shingle in an even shorter prefix, so only those entries are indexed.
    """
    postings = mixed_lists(
        entries,
        "shingle",
        f"(100 + {percent}) * remaining >= 2 * {percent} * size",
        ["size"],
    )
    return save(
        postings.filter(
            f"(100 + {percent}) * remaining >= {percent} * (size + least_size)"
        ),
        "prefix-lists",
    )


def find_candidate_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Return the pairs from ``prefix_lists`` that pass the prefix filter, unless both sides are ``deferred``."""
    return _apply_positional_filter(
        join_posting_lists(postings, "shingle", "size", "remaining").filter(
            "partner.size <= size"
        ),
        percent,
    )


def _apply_positional_filter(pairs: DataFrame, percent: int) -> DataFrame:
    """Prune pairs by an upper bound on their overlap: the shorter suffix starting at their first common shingle."""
    overlap_condition = f"(100 + {percent}) * least(remaining, partner.remaining) >= {percent} * (size + partner.size)"
    return pairs.filter(
        f"component_id != partner.component_id AND {overlap_condition}"
    ).selectExpr(
        "greatest(doc_id, partner.doc_id) AS doc_id",
        "least(doc_id, partner.doc_id) AS other",
    )
