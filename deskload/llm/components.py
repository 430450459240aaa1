"""Connected components of a document graph, computed by hooking to the minimum neighbour and pointer jumping."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskload.frames import aggregate_by
from deskload.llm.groups import salted_join
from deskload.llm.rows import save
from deskload.llm.workers import Columns, map_partitions

LINKS_PER_TASK = 1_000_000


def connected_components(
    pairs: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each document with ``component_id``, the smallest id in its connected component.

    ``pairs`` is a materialized edge list (``doc_id``, ``other``). In each iteration, every task first contracts its
    edges into star graphs with the same connectivity. Across tasks, each node's smallest neighbour then becomes its
    parent, edges to a parent are redirected to the grandparent, and all other edges are redirected to the parents of
    their endpoints. The edge count never grows and path lengths halve, until the stars are disjoint.
    """
    edges = _orient_edges(pairs, "doc_id", "other")
    while True:
        num_tasks = math.ceil(edges.count() / edges_per_task)
        # Range partitioning co-locates neighbours but can still split the edges of a high-degree node.
        partitioned = (
            edges.repartitionByRange(num_tasks, "low", "high")
            if num_tasks > 1
            else edges.coalesce(1)
        )
        contracted = save(
            map_partitions(
                partitioned, _contract_edges, "doc_id BIGINT, component_id BIGINT"
            ),
            "stars",
        )
        if num_tasks <= 1:
            return contracted
        edges = _orient_edges(contracted, "doc_id", "component_id")
        endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
        nodes = save(
            aggregate_by(
                endpoints,
                ["node"],
                parent="min(low)",
                furthest="max(low)",
                copies="count(*)",
            ),
            "nodes",
        )
        if nodes.filter("parent != furthest").isEmpty():
            return nodes.selectExpr("node AS doc_id", "parent AS component_id")
        for join_key, salt_col in (("high", "low"), ("low", "high")):
            parents = nodes.selectExpr(
                f"node AS {join_key}", f"parent AS {join_key}_parent", "copies"
            )
            edges = salted_join(edges, parents, [join_key], [salt_col]).drop("copies")
        edges = save(
            _orient_edges(
                edges, "IF(low = high_parent, high, high_parent)", "low_parent"
            ).distinct(),
            "edges",
        )


def stars(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of ``edges`` (one edge per column) and the smallest node in each node's component."""
    nodes, edges = np.unique(edges, return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges[:, root[edges[0]] != root[edges[1]]]]
    return nodes, nodes[root]


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return edges.selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    ).filter("high != low")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edge_arrays = ([column.to_numpy() for column in batch.columns] for batch in batches)
    yield stars(np.hstack([np.zeros((2, 0), np.int64), *edge_arrays]))
