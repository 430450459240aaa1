"""Tests for reopened and follow-up tickets: time window boundaries, and skewed data against the reference SQL."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from deskload.queries import analysis, analysis_sql
from deskload.reports.rework import find_rework
from tests.support import (
    assert_same_rows,
    create_dataframe,
    run_sql,
    ticket,
    to_sorted_tuples,
    write_dataset,
)

# Daylight saving time starts in Berlin within the following seven days.
FINISHED_AT = datetime(2018, 3, 21, 12)
INSTANT = timedelta(microseconds=1)
WEEK = timedelta(hours=168)


def test_rework_window_excludes_start_and_includes_end(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    rows = []
    for i, delay in enumerate([-INSTANT, timedelta(), INSTANT, WEEK, WEEK + INSTANT]):
        rows += [
            ticket(i, FINISHED_AT, i),
            ticket(i, FINISHED_AT + delay, None, "hold"),
        ]
        rows += [
            ticket(10 + i, FINISHED_AT, i, requester_id=i),
            ticket(20, FINISHED_AT + delay, None, None, requester_id=i),
        ]
    expected = [
        (i, date(2018, 3, 19), 2, in_window, in_window, 2 * in_window)
        for i, in_window in enumerate([0, 0, 1, 1, 0])
    ]
    assert to_sorted_tuples(find_rework(create_dataframe(spark, rows * 2))) == expected


def test_self_matches_are_excluded_without_masking_follow_ups(spark):
    def make_self_matching_rows(ticket_id):
        creation_times = [
            FINISHED_AT + timedelta(hours=hours) for hours in range(1, 168, 5)
        ]
        return [
            ticket(
                ticket_id, FINISHED_AT, ticket_id, requester_id=ticket_id, created_at=ts
            )
            for ts in creation_times
        ]

    null_id_ticket, follow_up = (
        ticket(ticket_id, FINISHED_AT + WEEK / 2, None, requester_id=requester_id)
        for ticket_id, requester_id in ((None, 1), (9, 2))
    )
    rework_df = find_rework(
        create_dataframe(
            spark,
            [
                *make_self_matching_rows(1),
                *make_self_matching_rows(2),
                null_id_ticket,
                follow_up,
            ],
        )
    )
    assert to_sorted_tuples(
        rework_df.select("assignee_id", "finished_count", "followed_count")
    ) == [(1, 1, 0), (2, 1, 1)]


def test_rework_on_skewed_keys_matches_sql_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("deskload.reports.rework.MAX_BROADCAST_ROWS", 0)
    rng = Random(3)

    def generate_timestamp():
        return rng.choice(
            [None, *[FINISHED_AT + timedelta(hours=12 * rng.randrange(300))] * 20]
        )

    def generate_ticket():
        ticket_id = rng.choice([None, 0, 0, *rng.sample(range(150), 5)])
        status = rng.choice(["closed", "solved", "open", None])
        requester_id = rng.choice([None, -1, ticket_id, ticket_id, rng.randrange(40)])
        return ticket(
            ticket_id,
            generate_timestamp(),
            rng.choice([None, 1, 2, 3]),
            status,
            requester_id=requester_id,
            created_at=generate_timestamp(),
        )

    data_dir = write_dataset(
        tmp_path, tickets=[generate_ticket() for _ in range(4_000)]
    )
    assert_same_rows(
        analysis.ticket_rework(spark, data_dir),
        run_sql(data_dir, analysis_sql.TICKET_REWORK),
    )
