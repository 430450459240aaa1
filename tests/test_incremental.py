"""Tests that incremental tables converge to the same state despite out-of-order batches, redelivery and crashes."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from deskload import Period, SparseScorer, extract_tickets
from deskload.plans.incremental import (
    TicketHistory,
    TicketStates,
    WeeklyCounts,
    WeeklyExtract,
    iter_weekly_batches,
)
from deskload.plans.restatement import RestatedScores
from deskload.queries import desk, updates_sql
from deskload.sources.schemas import TICKET_UPDATES_SCHEMA
from deskload.sources.storage import Folder
from deskload.sources.stored import KeyedTable
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    get_file_mtimes,
    create_dataframe,
    run_sql,
    find_shuffled_scan_paths,
    crash_on_nth_call,
    ticket,
    to_sorted_tuples,
    write_dataset,
)

ANCHOR = date(2018, 4, 1)


def feed(spark, *ticket_ids):
    """Create a DataFrame with one update per given ticket ID, all received in the same week."""
    updates = [
        ticket(i, ANCHOR, update_id=i, received_at=datetime(2018, 4, 2 + i))
        for i in ticket_ids
    ]
    return create_dataframe(spark, updates, TICKET_UPDATES_SCHEMA)


@pytest.mark.parametrize(
    ("kind", "stop", "statement"),
    [
        pytest.param(
            TicketStates, ("touch", 1), updates_sql.MERGE_TICKET_UPDATES, id="states"
        ),
        pytest.param(
            TicketHistory, ("touch", 1), updates_sql.TICKET_STATE_HISTORY, id="history"
        ),
        pytest.param(
            WeeklyExtract, ("touch", 1), updates_sql.REFRESH_EXTRACT_WEEKS, id="extract"
        ),
        pytest.param(
            WeeklyCounts, ("touch", 2), updates_sql.INCREMENTAL_WEEK_COUNTS, id="counts"
        ),
    ],
)
def test_converges_after_out_of_order_interrupted_and_duplicate_batches(
    spark, awkward_dir, tmp_path, kind, stop, statement
):
    (label, batch), *later_batches = iter_weekly_batches(
        desk.updates(spark, awkward_dir)
    )
    for later_label, later_batch in reversed(later_batches):
        kind(spark, str(tmp_path)).apply(later_batch, later_label)
    with crash_on_nth_call(Folder, *stop), pytest.raises(SimulatedCrash):
        kind(spark, str(tmp_path)).apply(batch, label)

    table = kind(spark, str(tmp_path))
    table.apply(desk.tickets(spark, awkward_dir), "stored")
    table.apply(batch, label)
    mtimes_before = get_file_mtimes(tmp_path)
    table.apply(batch, label)
    assert get_file_mtimes(tmp_path) == mtimes_before

    table.apply(batch, "delivered-again")
    assert_same_rows(table.read(), run_sql(awkward_dir, statement))


def test_week_with_new_updates_is_reprocessed(spark, tmp_path):
    updates = [
        ticket(i, ANCHOR, update_id=i, received_at=datetime(2018, 4, 3 + i))
        for i in (1, 2)
    ]
    table = TicketStates(spark, str(tmp_path))
    assert (
        table.catch_up(
            create_dataframe(spark, []),
            create_dataframe(spark, updates[:1], TICKET_UPDATES_SCHEMA),
        ).count()
        == 1
    )
    assert (
        table.catch_up(
            create_dataframe(spark, []),
            create_dataframe(spark, updates, TICKET_UPDATES_SCHEMA),
        ).count()
        == 2
    )


@pytest.mark.parametrize(
    "kind", [TicketStates, TicketHistory, WeeklyExtract, WeeklyCounts]
)
def test_distinct_batches_with_same_week_and_size_are_both_applied(
    spark, tmp_path, kind
):
    for batch in (feed(spark, 2, 2), feed(spark, 3, 3)):
        result_df = kind(spark, str(tmp_path), buckets=2).catch_up(
            create_dataframe(spark, []), batch
        )
    assert sum(getattr(row, "ticket_count", 1) for row in result_df.collect()) == 2


def test_credits_recorded_before_crash_are_counted_on_retry_with_new_updates(
    spark, tmp_path
):
    with crash_on_nth_call(KeyedTable, "upsert", 2), pytest.raises(SimulatedCrash):
        WeeklyCounts(spark, str(tmp_path)).catch_up(
            create_dataframe(spark, []), feed(spark, 1, 2, 3)
        )
    counts_df = WeeklyCounts(spark, str(tmp_path)).catch_up(
        create_dataframe(spark, []), feed(spark, 1, 2, 3, 4)
    )
    assert to_sorted_tuples(counts_df.select("ticket_count")) == [(4,)]


def test_weekly_batches_do_not_rescan_source_files(spark, awkward_dir):
    batches = [
        batch for _, batch in iter_weekly_batches(desk.updates(spark, awkward_dir))
    ]
    assert len(batches) > 1
    assert not [
        file for batch in batches for file in batch.inputFiles() if awkward_dir in file
    ]


@pytest.mark.parametrize(
    "kind", [TicketStates, TicketHistory, WeeklyExtract, WeeklyCounts]
)
def test_stored_table_is_not_shuffled(spark, tmp_path, configure, kind):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table_dir = str(tmp_path / "stored here")
    tables_before = spark.catalog.listTables()
    for i in (1, 2):
        table = kind(spark, table_dir, buckets=2 + i)
        table.apply(feed(spark, i), f"batch{i}")
    result_df = (
        table.unseen(feed(spark, 2, 3)) if hasattr(table, "unseen") else table.read()
    )
    assert any("stored" in file for file in result_df.inputFiles())
    assert (
        find_shuffled_scan_paths(result_df)
        == []
        != find_shuffled_scan_paths(result_df.repartition(5))
    )
    assert result_df.count() == (1 if hasattr(table, "unseen") else 2)
    assert spark.catalog.listTables() == tables_before


def test_late_arriving_rows_split_shift_and_merge_validity_periods(spark, tmp_path):
    def make_update(day, status, update_id=None):
        return ticket(1, datetime(2018, 3, day), status=status, update_id=update_id)

    def apply_and_read(*rows):
        history.apply(
            create_dataframe(spark, list(rows), TICKET_UPDATES_SCHEMA),
            str(rows[0]["update_id"]),
        )
        return [
            (start.day, end and end.day, status)
            for _, start, end, status, _ in to_sorted_tuples(history.read())
        ]

    history = TicketHistory(spark, str(tmp_path), buckets=2)
    assert apply_and_read(
        make_update(2, "open"), make_update(6, "open"), make_update(8, None)
    ) == [(2, 8, "open"), (8, None, None)]
    assert apply_and_read(make_update(4, "hold", 1)) == [
        (2, 4, "open"),
        (4, 6, "hold"),
        (6, 8, "open"),
        (8, None, None),
    ]
    assert apply_and_read(make_update(4, "open", 2), make_update(7, None, 3)) == [
        (2, 7, "open"),
        (7, None, None),
    ]


def test_hot_key_history_avoids_bucket_skew_and_matches_reference(spark, tmp_path):
    rng = Random(3)

    def generate_states(ticket_id, num_rows, num_days, statuses):
        """Generate ticket rows on a 30-minute grid so that some timestamps tie and some fall on midnight."""
        timestamps = (
            datetime(2018, 1, 1) + timedelta(minutes=30 * rng.randrange(48 * num_days))
            for _ in range(num_rows)
        )
        return [
            ticket(ticket_id, timestamp, status=rng.choice(statuses))
            for timestamp in timestamps
        ]

    rows = generate_states(0, 4_000, 200, ["open"] * 12 + ["hold", None])
    rows += [
        row
        for i in range(1, 200)
        for row in generate_states(i, 10, 1 + i % 7, ["open", "open", None])
    ]
    rng.shuffle(rows)
    late_rows = [
        row | {"update_id": i, "received_at": datetime(2018, 9, 3 + i % 14)}
        for i, row in enumerate(rows[:900])
    ]
    data_dir = write_dataset(
        tmp_path / "desk", tickets=rows[900:], ticket_updates=late_rows
    )

    history = TicketHistory(spark, str(tmp_path / "history"), buckets=8)
    periods_df = history.catch_up(
        desk.tickets(spark, data_dir), desk.updates(spark, data_dir)
    )
    assert_same_rows(periods_df, run_sql(data_dir, updates_sql.TICKET_STATE_HISTORY))
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "history").rglob("*.parquet")
    ]
    assert max(row_counts) < sum(row_counts) / 5


def test_only_week_partitions_with_new_rows_are_written(spark, tmp_path):
    initial_rows = [
        ticket(1, date(2018, 3, 14)),
        ticket(2, date(2018, 3, 21)),
        ticket(3, ANCHOR),
        ticket(4, None),
    ]
    table = WeeklyExtract(spark, str(tmp_path))
    table.apply(create_dataframe(spark, initial_rows), "stored")
    mtimes_before = get_file_mtimes(tmp_path)
    table.apply(
        create_dataframe(spark, [initial_rows[1], initial_rows[3], ticket(5, ANCHOR)]),
        "batch",
    )
    mtimes_after = get_file_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()
    written_partitions = {
        Path(path).parent.name
        for path in mtimes_after.keys() - mtimes_before.keys()
        if path.endswith(".parquet")
    }
    assert written_partitions == {"week_start=2018-03-26"}


def test_restatement_recovers_totals_after_crash_and_is_idempotent(spark, tmp_path):
    scorer = SparseScorer(Period(ANCHOR))
    initial_rows = [
        ticket(1, ANCHOR),
        ticket(2, date(2018, 3, 20)),
        ticket(3, ANCHOR, assignee_id=2),
    ]
    late_rows = [ticket(4, ANCHOR), ticket(5, ANCHOR, assignee_id=3)]
    initial_df, updated_df = (
        extract_tickets(create_dataframe(spark, rows), scorer.keys)
        for rows in (initial_rows, initial_rows + late_rows)
    )

    scores = RestatedScores(spark, str(tmp_path), scorer)
    scores.publish(initial_df)
    with crash_on_nth_call(Folder, "touch", 2), pytest.raises(SimulatedCrash):
        scores.restate(updated_df)
    assert to_sorted_tuples(scores.totals.read()) == [(1, 1.0), (2, 2.0)]
    scores.restate(updated_df)
    assert to_sorted_tuples(scores.totals.read()) == [(1, 2.0), (2, 2.0), (3, 2.0)]
    changes_df = scores.detail.read().select(
        "assignee_id", "previous_count", "count_last_period", "previous_score"
    )
    assert to_sorted_tuples(changes_df) == [
        (1, 1, 2, 1),
        (2, 1, 1, 2),
        (3, None, 1, None),
    ]

    mtimes_before = get_file_mtimes(tmp_path)
    scores.publish(initial_df)
    scores.restate(updated_df)
    assert get_file_mtimes(tmp_path) == mtimes_before
