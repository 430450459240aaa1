"""Tests for the shared operators, including code paths used only for large inputs."""

from __future__ import annotations

from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from deskload import SchemaMismatch, extract_tickets
from deskload.operators.grid import build_key_grid
from deskload.operators.hierarchy import rollup_hierarchy
from deskload.operators.joins import with_row_hash, left_join_lookup, filter_new_rows
from deskload.operators.states import latest_states
from deskload.sources.schemas import TICKET_UPDATES_SCHEMA
from deskload.sources.tables import create_local_dataframe
from tests.support import create_dataframe, get_formatted_plan, ticket, to_sorted_tuples

DAY = date(2018, 3, 28)


def test_extract_fields_default_to_assignee_and_status(spark):
    excluded_rows = [ticket(2, DAY, status="Closed"), ticket(3, DAY, status=None)]
    tickets = create_dataframe(spark, [ticket(1, DAY), ticket(1, DAY), *excluded_rows])
    for fields in (None, []):
        assert (
            to_sorted_tuples(extract_tickets(tickets, fields))
            == [(1, DAY, DAY, 1, "closed")] * 2
        )


def test_extract_accepts_column_names_and_expressions(spark):
    tickets = create_dataframe(spark, [ticket(1, DAY, country="de")])
    extract = extract_tickets(tickets, ["country", F.upper("channel").alias("via")])
    assert extract.first().asDict() == {
        "id": 1,
        "created": DAY,
        "updated": DAY,
        "country": "de",
        "via": "EMAIL",
    }


@pytest.mark.parametrize(
    "fields", [["no_such_field"], ["status, channel"], ["id"], ["status", "status"]]
)
def test_extract_rejects_unknown_and_duplicate_fields(spark, fields):
    with pytest.raises(SchemaMismatch):
        extract_tickets(create_dataframe(spark, []), fields)


@pytest.mark.parametrize("max_inline", [100, 3])
def test_key_grid_inline_and_join_strategies_match(spark, max_inline):
    rows = [(i % 7, f"kind {i % 5}", i % 5) for i in range(20)] + [
        (None, "lone", 0),
        (99, None, 0),
    ]
    grid = build_key_grid(
        create_local_dataframe(spark, rows, "e BIGINT, a STRING, b BIGINT"),
        "e",
        ["a", "b"],
        max_inline,
    )
    values = [(f"kind {i}", i) for i in range(5)] + [("lone", 0)]
    assert grid.dtypes == [("e", "bigint"), ("a", "string"), ("b", "bigint")]
    assert to_sorted_tuples(grid) == sorted(
        (entity, *value) for entity in [*range(7), 99] for value in values
    )
    assert "Cartesian" not in get_formatted_plan(
        grid
    ) and "NestedLoop" not in get_formatted_plan(grid)


@pytest.mark.parametrize("max_broadcast", [10_000, 0])
def test_lookup_broadcast_and_salted_joins_match(spark, configure, max_broadcast):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    keys = [0] * 3000 + [None] * 1000 + list(range(1, 2000))
    skewed_df = create_local_dataframe(
        spark, [(key, i) for i, key in enumerate(keys)], "key BIGINT, no BIGINT"
    )
    lookup_df = create_local_dataframe(
        spark, [(key, -key) for key in range(0, 2000, 2)], "key BIGINT, value BIGINT"
    )
    joined_df = left_join_lookup(skewed_df, lookup_df, "key", 1000, max_broadcast)
    expected = [
        (key, i, -key if key is not None and key % 2 == 0 else None)
        for i, key in enumerate(keys)
    ]
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(expected)
    assert ("BroadcastHashJoin" in get_formatted_plan(joined_df)) == bool(max_broadcast)
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 3000
        or max_broadcast
    )


def test_filter_new_rows_uses_null_safe_equality(spark):
    rows = [(1, "a"), (1, "a"), (1, None), (None, None), (2, "")]
    existing_df = create_local_dataframe(
        spark, [(1, None), (None, None), (2, None)], "x BIGINT, y STRING"
    )
    new_df = filter_new_rows(
        with_row_hash(
            create_local_dataframe(spark, rows, "x BIGINT, y STRING").distinct()
        ),
        with_row_hash(existing_df),
    )
    assert to_sorted_tuples(new_df.select("x", "y")) == [(1, "a"), (2, "")]


@pytest.mark.parametrize("hashes", [1, 100, 100_000])
def test_filter_new_rows_handles_hash_collisions(spark, hashes):
    columns = ("id", f"id % {hashes} AS row_hash")
    batch_df, existing_df = (
        spark.range(0, 3000 * step, step).selectExpr(*columns) for step in (2, 3)
    )
    assert to_sorted_tuples(filter_new_rows(batch_df, existing_df).select("id")) == [
        (i,) for i in range(0, 6000, 2) if i % 3
    ]


def test_latest_states_applies_each_tiebreaker(spark):
    noon = datetime(2018, 3, 28, 12)
    update_pairs = [
        (
            ticket(1, noon.replace(microsecond=1), status="solved"),
            ticket(1, noon, update_id=9),
        ),
        (ticket(2, noon, status="solved", update_id=-(2**63)), ticket(2, noon)),
        (ticket(3, noon, status="solved", update_id=2), ticket(3, noon, update_id=1)),
        (ticket(4, noon, status="solved"), ticket(4, noon, status=None)),
        (
            ticket(5, noon, assignee_id=1, channel="z"),
            ticket(5, noon, assignee_id=2, channel="a"),
        ),
        (ticket(6, noon, channel="Z"), ticket(6, noon, channel="a")),
    ]
    rows = [row for pair in update_pairs for row in reversed(pair)] + [
        ticket(None, noon),
        ticket(7, None),
    ]
    states = latest_states(create_dataframe(spark, rows, TICKET_UPDATES_SCHEMA))
    assert to_sorted_tuples(states) == [
        tuple(latest.get(name) for name in states.columns) for latest, _ in update_pairs
    ]


def chain(start, length, top):
    return {
        node: node + 1 if node + 1 < start + length else top
        for node in range(start, start + length)
    }


@pytest.mark.parametrize(
    "parents",
    [
        pytest.param(chain(0, 70, top=None), id="deep chain"),
        pytest.param(
            chain(0, 16, top=0) | chain(20, 11, top=20) | {50: 50}, id="bare loops"
        ),
        pytest.param(
            chain(0, 19, top=100) | chain(100, 2, top=100) | {200: 999, 201: 200},
            id="long tail into a loop",
        ),
        pytest.param(
            {node: Random(node).choice([None, *range(130)]) for node in range(120)},
            id="random",
        ),
    ],
)
def test_hierarchy_rollup_matches_ancestor_traversal(spark, parents):
    expected = dict.fromkeys(parents, 0)
    for start_node in parents:
        visited, node = set(), start_node
        while node in parents and node not in visited:
            visited.add(node)
            expected[node] += 1000 + start_node
            node = parents[node]
    nodes = [(node, parent, 1000 + node) for node, parent in parents.items()]
    sums = rollup_hierarchy(
        create_local_dataframe(
            spark, nodes, "node BIGINT, parent BIGINT, weight BIGINT"
        ),
        ["weight"],
    )
    assert to_sorted_tuples(sums) == sorted(expected.items())
