"""Test that reassignments are valid and bring the most agents within their capacity bands in the fewest moves."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from deskload import Period
from deskload.plans.rebalance import (
    compute_capacity_bands,
    propose_reassignments,
    get_unfinished_tickets,
)
from deskload.sources.schemas import AGENTS_SCHEMA
from deskload.sources.tables import create_local_dataframe
from tests.support import create_dataframe, ticket, to_sorted_tuples

ANCHOR = date(2018, 4, 1)


def generate_agent_loads(seed, most_load, most_low):
    rng = Random(seed)
    lower_bounds = [rng.randint(0, most_low) for _ in range(25)]
    return [
        (rng.randint(0, most_load), low, low + rng.randint(0, 3))
        for low in lower_bounds
    ]


def brute_force_optimum(agent_loads):
    """Return (maximum agents brought within band, minimum moves required) by trying every move count per agent."""
    overloaded = [
        (load - high, load - low) for load, low, high in agent_loads if load > high
    ]
    underloaded = [
        (low - load, high - load) for load, low, high in agent_loads if load < low
    ]
    rebalanced_counts = [
        senders + receivers
        for senders, receivers in zip(
            compute_max_agents_in_range(overloaded),
            compute_max_agents_in_range(underloaded),
        )
    ]
    return max(rebalanced_counts), rebalanced_counts.index(max(rebalanced_counts))


def compute_max_agents_in_range(move_ranges):
    """For each total move count, return the maximum number of agents with ``min_moves`` to ``max_moves`` moves."""
    best = np.zeros(1, dtype=int)
    for min_moves, max_moves in move_ranges:
        next_best = np.zeros(len(best) + max_moves, dtype=int)
        for moves in range(max_moves + 1):
            totals = slice(moves, moves + len(best))
            next_best[totals] = np.maximum(
                next_best[totals], best + (moves >= min_moves)
            )
        best = next_best
    return best


@pytest.mark.parametrize(
    "desk",
    [
        pytest.param(
            generate_agent_loads(1, most_load=20, most_low=8), id="too much work"
        ),
        pytest.param(
            generate_agent_loads(2, most_load=9, most_low=18), id="too little work"
        ),
        pytest.param(
            [(9000, 0, 0), (0, 5000, 5001), (1, 4000, 4003), (3, 3, 3)],
            id="one agent holds everything",
        ),
        pytest.param([(5, 0, 1), (2, 2, 9)], id="nobody can take more"),
    ],
)
def test_reassignments_are_optimal(spark, configure, desk):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assignees = [agent for agent, (load, _, _) in enumerate(desk) for _ in range(load)]
    rows = [ticket(i, ANCHOR, agent, "open") for i, agent in enumerate(assignees)]
    ignored_rows = [
        ticket(None, ANCHOR, 0, "open"),
        ticket(-1, ANCHOR, None, "open"),
        ticket(-2, ANCHOR, 999, "open"),
    ]
    closed_ticket_rows = [
        ticket(-3, ANCHOR - timedelta(days=1), 0, "open"),
        ticket(-3, ANCHOR, 0, "closed"),
    ]
    tickets = create_dataframe(
        spark, rows + rows[:5] + ignored_rows + closed_ticket_rows
    )
    band_rows = [(agent, low, high) for agent, (_, low, high) in enumerate(desk)]
    bands = create_local_dataframe(
        spark, band_rows, "assignee_id BIGINT, band_low BIGINT, band_high BIGINT"
    )

    moves = propose_reassignments(get_unfinished_tickets(tickets), bands).collect()

    assert len({move.id for move in moves}) == len(moves)
    assert all(
        move.id >= 0 and assignees[move.id] == move.from_assignee_id for move in moves
    )
    sent = Counter(move.from_assignee_id for move in moves)
    received = Counter(move.to_assignee_id for move in moves)
    rebalanced_count = 0
    for agent, (load, low, high) in enumerate(desk):
        assert not sent[agent] or (load > high and load - sent[agent] >= low)
        assert not received[agent] or (load < low and load + received[agent] <= high)
        rebalanced_count += (
            low <= load - sent[agent] + received[agent] <= high
            and not low <= load <= high
        )
    assert (rebalanced_count, len(moves)) == brute_force_optimum(desk)


def test_capacity_bands_use_targets_and_fall_back_to_history(spark):
    agents = [
        {"assignee_id": 1, "target_low": 2.5, "target_high": 6.5},
        {"assignee_id": 2, "target_low": 9.0, "target_high": 1.0},
        {"assignee_id": 3, "target_low": 1.0, "target_high": math.nan},
        {
            "assignee_id": 4,
            "target_low": 2.0,
            "target_high": 4.0,
            "left_on": date(2018, 3, 1),
        },
        {"assignee_id": 5},
    ]
    update_dates = [date(2018, 3, 20)] * 2 + [date(2018, 3, 13)] * 5
    tickets = [
        ticket(i, day, agent) for agent in (2, 3) for i, day in enumerate(update_dates)
    ]
    bands = compute_capacity_bands(
        create_dataframe(spark, tickets),
        create_dataframe(spark, agents, AGENTS_SCHEMA),
        Period(ANCHOR),
    )
    assert to_sorted_tuples(bands) == [(1, 3, 6), (2, 3, 4), (3, 3, 4), (4, 0, 0)]
