"""Reassign unfinished tickets from overloaded agents to underloaded ones.

An agent outside their capacity band has two move quotas: the *required* moves to reach the band, and optional *slack*
equal to the band's width. Donors and recipients are each ordered by required quota, smallest first, followed by slack;
the n-th outgoing ticket is matched to the n-th open slot. This order brings the most agents within their bands for any
number of moves, and matching stops at the last move that completes a required quota. Every step is a sort, a running
total or a join on a unique key, so even a shared account with a third of the tickets causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from deskload.config import MEAN, UNFINISHED_STATUSES, Period
from deskload.frames import (
    with_columns,
    repartition_for_explode,
    require_columns,
    aggregate_by,
)
from deskload.functions.dates import spans
from deskload.operators.extract import extract_tickets, filter_by_status
from deskload.operators.sparse import SparseScorer
from deskload.operators.states import latest_states
from deskload.sources.sorted_table import SortedTable
from deskload.sources.storage import work_folder

# Cap that represents an unlimited target and keeps the sums of all bands within 64 bits.
UNLIMITED = 10**9
# Move ranges are exploded in blocks of this size to distribute one agent's moves across tasks.
MOVES_PER_BLOCK = 4096


def compute_capacity_bands(
    tickets: DataFrame, agents: DataFrame, period: Period
) -> DataFrame:
    """Compute each listed agent's target number of unfinished tickets, as the range ``band_low..band_high``.

    The band represents one interval's work: the planned range if valid, otherwise the agent's historical baseline.
    Agents not employed on the anchor date get zero capacity. Other agents with neither plan nor history are omitted.
    """
    require_columns(
        agents, ["assignee_id", "hired_on", "left_on", "target_low", "target_high"]
    )
    scorer = SparseScorer(period, dimensions=())
    baseline = scorer.history_baseline(scorer.series(extract_tickets(tickets)), MEAN)
    bands = with_columns(
        agents.join(
            baseline.select("assignee_id", "left_border", "right_border"),
            "assignee_id",
            "left",
        ),
        planned_low=f"ceil(least(greatest(target_low, 0), {UNLIMITED}))",
        planned_high=f"floor(least(target_high, {UNLIMITED}))",
        has_plan="NOT isnan(target_high) AND target_low <= target_high AND planned_low <= planned_high",
        employed=spans("hired_on", "left_on", period.anchor),
        band_low="CASE WHEN NOT employed THEN 0L WHEN has_plan THEN planned_low ELSE floor(left_border) END",
        band_high="CASE WHEN NOT employed THEN 0L WHEN has_plan THEN planned_high ELSE ceil(right_border) END",
    )
    return bands.filter("band_high IS NOT NULL").select(
        "assignee_id", "band_low", "band_high"
    )


def get_unfinished_tickets(tickets: DataFrame) -> DataFrame:
    """Return the assigned tickets whose latest state is unfinished."""
    return filter_by_status(latest_states(tickets), UNFINISHED_STATUSES).filter(
        "assignee_id IS NOT NULL"
    )


def propose_reassignments(unfinished: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the fewest reassignments that bring the most agents within their ``bands``, one row per ticket moved.

    The least recently updated tickets move first. No agent overshoots their band, and agents within it are unaffected.
    """
    spark = unfinished.sparkSession
    assigned = unfinished.select("assignee_id", "updated_at", "id", "status")
    queue = SortedTable.write(
        assigned, ["assignee_id", "updated_at", "id"], work_folder(spark, "queues")
    ).numbered()
    sort_columns = ["gives", "is_slack", "moves", "assignee_id"]
    quotas = SortedTable.write(
        _compute_move_quotas(queue, bands), sort_columns, work_folder(spark, "offers")
    )
    move_ranges, num_moves = _assign_move_ranges(quotas)
    donors = _explode_move_ranges(move_ranges.filter("gives"), num_moves).selectExpr(
        "move_no",
        "first_ticket + move_no - first_move AS sort_position",
        "load AS from_load",
        "band_high AS from_band_high",
    )
    recipients = _explode_move_ranges(
        move_ranges.filter("NOT gives"), num_moves
    ).selectExpr(
        "move_no",
        "assignee_id AS to_assignee_id",
        "load AS to_load",
        "band_low AS to_band_low",
    )
    # Force sort-merge joins: Spark estimates the exploded size from the few quota rows and would otherwise broadcast.
    reassignments = donors.join(recipients.hint("merge"), "move_no").join(
        queue.hint("merge"), "sort_position"
    )
    reason_columns = ("from_load", "from_band_high", "to_load", "to_band_low")
    return reassignments.selectExpr(
        "id",
        "status",
        "assignee_id AS from_assignee_id",
        "to_assignee_id",
        *reason_columns,
    )


def _compute_move_quotas(queue: DataFrame, bands: DataFrame) -> DataFrame:
    """Return up to two rows per agent outside their band: one for required ``moves`` and one for slack."""
    loads = aggregate_by(
        queue, ["assignee_id"], load="count(*)", first_ticket="min(sort_position)"
    )
    imbalances = with_columns(
        bands.join(loads, "assignee_id", "left"),
        load="coalesce(load, 0L)",
        gives="load > band_high",
        need="greatest(load - band_high, band_low - load)",
    )
    quotas = with_columns(
        imbalances.filter("need > 0"),
        is_slack="explode(array(false, true))",
        moves="IF(is_slack, band_high - band_low, need)",
        first_ticket="first_ticket + IF(is_slack, need, 0L)",
    )
    return quotas.filter("moves > 0")


def _assign_move_ranges(quotas: SortedTable) -> tuple[DataFrame, int]:
    """Return each quota's range ``first_move..last_move``, numbered per side, and the total number of moves to make."""
    moves_by_side = dict(
        aggregate_by(quotas.rows, ["gives"], moves="sum(moves)").collect()
    )
    supply = moves_by_side.get(True, 0)
    demand = moves_by_side.get(False, 0)
    move_ranges = with_columns(
        quotas.running_total("moves"),
        last_move=f"running_total - IF(gives, {demand}L, 0L)",
        first_move="last_move - moves + 1",
    )
    satisfied_quotas = move_ranges.filter(
        f"NOT is_slack AND last_move <= {min(supply, demand)}L"
    )
    return (
        move_ranges,
        aggregate_by(satisfied_quotas, [], moves="coalesce(max(last_move), 0L)")
        .first()
        .moves,
    )


def _explode_move_ranges(move_ranges: DataFrame, num_moves: int) -> DataFrame:
    """Explode the ranges into one row per ``move_no`` from 1 to ``num_moves``, keeping the quota's columns."""
    clipped = with_columns(
        move_ranges.filter(f"first_move <= {num_moves}L"),
        last_move=f"least(last_move, {num_moves}L)",
    )
    blocks = with_columns(
        clipped, block=f"explode(sequence(first_move, last_move, {MOVES_PER_BLOCK}L))"
    )
    move_no_expr = (
        f"explode(sequence(block, least(block + {MOVES_PER_BLOCK - 1}, last_move)))"
    )
    return with_columns(repartition_for_explode(blocks, "block"), move_no=move_no_expr)
