"""Roll up measures over a reporting hierarchy of any depth, including hierarchies with cycles.

The transitive closure of (member, ancestor) pairs is quadratic in the depth. Pointer jumping keeps one row per node
instead: each iteration adds a node's sums to the ancestor it points to, then doubles the pointer's distance. A depth
of ``d`` takes about ``log2(d)`` iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deskload.frames import aggregate_by
from deskload.operators.joins import left_join_lookup
from deskload.sources.storage import materialize


def rollup_hierarchy(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` over each ``node`` and all its descendants, counting each once.

    ``nodes`` must have one row per node and no null measures. A node with a null or unknown ``parent`` is a root.
    """
    own_measures = (f"{name} AS own_{name}" for name in measures)
    initial_state = nodes.selectExpr(
        "node",
        "parent AS ancestor",
        "node AS least_above",
        "true AS reached",
        *measures,
        *own_measures,
    )
    state = materialize(initial_state, "hierarchy")
    node_count = reached_count = state.count()
    while reached_count:
        state = materialize(_pointer_jump(state, measures, node_count), "hierarchy")
        progress = aggregate_by(
            state.filter("reached"),
            [],
            reached="count(*)",
            moving="bool_or(least_moved)",
        ).first()
        # Once the set of reached nodes converges, it contains exactly the nodes on cycles.
        if progress.reached == reached_count and not progress.moving:
            return _resolve_cycles(state, measures, reached_count)
        reached_count = progress.reached
    return state.select("node", *measures)


def _pointer_jump(
    state: DataFrame, measures: Sequence[str], node_count: int
) -> DataFrame:
    ancestors = state.selectExpr(
        "node AS ancestor", "ancestor AS next_ancestor", "least_above AS next_least"
    )
    sum_exprs = {f"below_{name}": f"sum({name})" for name in measures}
    descendant_sums = aggregate_by(state, ["ancestor"], **sum_exprs).withColumnRenamed(
        "ancestor", "node"
    )
    joined = left_join_lookup(state, ancestors, "ancestor", node_count).join(
        descendant_sums, "node", "left"
    )
    return joined.selectExpr(
        "node",
        "next_ancestor AS ancestor",
        "least(least_above, next_least) AS least_above",
        "least_above != next_least AS least_moved",
        f"below_{measures[0]} IS NOT NULL AS reached",
        *(f"{name} + coalesce(below_{name}, 0) AS {name}" for name in measures),
        *(f"own_{name}" for name in measures),
    )


def _resolve_cycles(
    state: DataFrame, measures: Sequence[str], cycle_node_count: int
) -> DataFrame:
    """Assign each cycle node the totals of its connected component. A cycle is identified by its minimum node."""
    cycle_nodes = state.filter("reached").selectExpr(
        "node AS ancestor", "least_above AS loop"
    )
    ancestor_sums = aggregate_by(
        state, ["ancestor"], **{name: f"sum(own_{name})" for name in measures}
    )
    cycle_sums = aggregate_by(
        ancestor_sums.join(cycle_nodes, "ancestor"),
        ["loop"],
        **{name: f"sum({name})" for name in measures},
    )
    resolved = left_join_lookup(
        cycle_nodes, cycle_sums, "loop", cycle_node_count
    ).selectExpr("ancestor AS node", *measures)
    return state.filter("NOT reached").select("node", *measures).unionByName(resolved)
