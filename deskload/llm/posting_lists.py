"""Build posting lists of documents that share a key, and self-join them to find cross-component pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deskload.frames import with_columns, aggregate_by
from deskload.functions.literals import column_list
from deskload.llm.groups import salted_join, find_duplicate_keys
from deskload.llm.rows import save


def mixed_lists(
    entries: DataFrame,
    key: str,
    indexed_expr: str = "true",
    min_columns: Sequence[str] = (),
) -> DataFrame:
    """Return entries whose ``key`` spans several components, each with its count of ``indexed`` join ``partners``.

    The counts give the cost of the join before it runs. ``in_largest`` flags the largest component of each posting
    list. For each column in ``min_columns``, ``least_<column>`` is its minimum over the list's indexed entries.
    """
    entries = with_columns(entries, indexed=indexed_expr)
    min_aggs = {
        f"least_{name}": f"min({name}) FILTER (WHERE indexed)" for name in min_columns
    }
    component_stats = aggregate_by(
        entries,
        [key, "component_id"],
        members="count(*)",
        offers="count_if(indexed)",
        **min_aggs,
    )
    list_aggs = {"copies": "sum(members)", "offered": "sum(offers)"} | {
        name: f"min({name})" for name in min_aggs
    }
    list_stats = aggregate_by(
        component_stats,
        [key],
        largest="max(struct(members, component_id, offers))",
        **list_aggs,
    )
    list_stats = save(
        list_stats.filter("copies > largest.members AND offered > 0"), "mixed-lists"
    )
    return with_columns(
        salted_join(entries, list_stats, [key], ["doc_id"]),
        in_largest="component_id = largest.component_id",
        partners="offered - IF(in_largest, largest.offers, INT(indexed))",
    ).drop("copies", "offered", "largest")


def join_posting_lists(entries: DataFrame, key: str, *fields: str) -> DataFrame:
    """Join materialized ``mixed_lists`` entries to the ``fields`` of each indexed ``partner`` in another component.

    Two members of the largest component are never joined, so a huge cluster that is already connected adds no cost.
    Pairs in which both entries are ``deferred`` to another search are also skipped.
    """
    skip_flags = "(INT(in_largest) + 2 * INT(deferred))"
    partner_expr = (
        f"struct({column_list(['doc_id', 'component_id', *fields])}) AS partner"
    )
    partners = entries.filter("indexed").selectExpr(
        key, f"{skip_flags} AS kind", partner_expr
    )
    probes = with_columns(
        entries.filter("partners > 0"),
        kind=f"explode(filter(sequence(0, 3), it -> it & {skip_flags} = 0))",
    )
    sizes = find_duplicate_keys(probes, [key, "kind"], "list-sizes")
    joined = salted_join(probes, partners, [key, "kind"], ["doc_id"], sizes=sizes)
    return joined.filter("component_id != partner.component_id")
