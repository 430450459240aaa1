"""Tests that streaming jobs recover from a mid-batch crash and match the batch query results."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from deskload import InvalidParameters, Period, SparseScorer
from deskload.queries import desk, scores_sql, updates, updates_sql
from deskload.sources.schemas import TICKET_UPDATES_SCHEMA, TICKETS_SCHEMA
from deskload.streaming.feeds import union_with_stored_tickets, read_feed, replay_table
from deskload.streaming.scores import (
    LiveChannelScores,
    LiveStatusScores,
    OverloadAlerts,
)
from deskload.streaming.tickets import LiveDailyCounts, LiveExtract, LiveOpenTickets
from tests.support import (
    assert_same_rows,
    create_dataframe,
    get_formatted_plan,
    run_sql,
    crash_on_nth_call,
    ticket,
    to_sorted_tuples,
    write_table,
)

MONDAY = date(2018, 4, 2)


def crash_and_resume(make_job, stream):
    """Crash the job after writing its second micro-batch but before the checkpoint commit, then resume with a new job."""
    job = make_job()
    with crash_on_nth_call(job, "follow_up", 2), pytest.raises(StreamingQueryException):
        job.run(stream)
    job = make_job()
    job.run(stream)
    return job


def make_ticket_update(update_id, day, ticket_id=None, **overrides):
    return ticket(
        ticket_id or update_id,
        day,
        update_id=update_id,
        received_at=datetime(2018, 4, 20),
        **overrides,
    )


def make_ordered_stream(spark, feed_dir, batches):
    """Create a file stream that emits each list of rows as one micro-batch, in order."""
    for i, batch in enumerate(batches):
        os.utime(
            write_table(feed_dir / str(i), batch, TICKET_UPDATES_SCHEMA),
            (10**9 + i, 10**9 + i),
        )
    return read_feed(spark, str(feed_dir), TICKET_UPDATES_SCHEMA, files_per_batch=1)


@pytest.fixture
def feed(spark, awkward_dir):
    return replay_table(
        spark,
        desk.table_path(awkward_dir, "ticket_updates"),
        TICKET_UPDATES_SCHEMA,
        TICKET_UPDATES_SCHEMA.names,
    )


@pytest.fixture
def tickets_and_feed(awkward_dir, feed):
    return union_with_stored_tickets(feed, desk.table_path(awkward_dir, "tickets"))


def test_status_scores_resume(spark, awkward_dir, tmp_path):
    desk.tickets(spark, awkward_dir).repartition(6).write.parquet(
        str(tmp_path / "parts")
    )
    stream = replay_table(
        spark, str(tmp_path / "parts"), TICKETS_SCHEMA, TICKETS_SCHEMA.names
    )
    job = crash_and_resume(
        partial(LiveStatusScores, spark, str(tmp_path / "job"), desk.STATUS_SCORER),
        stream,
    )
    assert job.totals.has("batch0") and job.totals.has("batch2")
    assert_same_rows(job.read(), run_sql(awkward_dir, scores_sql.SCORE_BY_STATUS))
    assert_same_rows(job.totals.read(), run_sql(awkward_dir, scores_sql.ASSIGNEE_TOTAL))


def test_partitioned_table_is_streamed_without_copying(spark, tmp_path):
    df = create_dataframe(spark, [ticket(i, date(2018, 3, 26 + i)) for i in range(3)])
    df.selectExpr("*", "DATE(updated_at) AS day").write.partitionBy("day").parquet(
        str(tmp_path / "days")
    )
    with patch(
        "deskload.streaming.feeds.work_folder",
        side_effect=AssertionError("the table was copied"),
    ):
        stream = replay_table(
            spark, str(tmp_path / "days"), TICKETS_SCHEMA, TICKETS_SCHEMA.names
        )
    job = LiveStatusScores(spark, str(tmp_path / "job"), desk.STATUS_SCORER)
    assert to_sorted_tuples(job.run(stream)) == [(1, "closed", 3, 0.0, 0.0, 2)]
    assert job.totals.has("batch1")


def test_batch_rescores_only_affected_agents_unless_it_adds_new_status(spark, tmp_path):
    day = date(2018, 3, 28)
    batches = [
        [ticket(i, day, i) for i in (1, 2, 3)],
        [ticket(4, day, 2)],
        [ticket(5, day, 4, "solved")],
    ]
    job = LiveStatusScores(spark, str(tmp_path / "job"), desk.STATUS_SCORER)
    job.run(make_ordered_stream(spark, tmp_path / "feed", batches))
    rows_per_batch = [
        to_sorted_tuples(
            job.detail.written(f"batch{i}").select("assignee_id", "count_last_period")
        )
        for i in (1, 2)
    ]
    assert rows_per_batch == [
        [(2, 2)],
        [(1, 0), (1, 1), (2, 0), (2, 2), (3, 0), (3, 1), (4, 0), (4, 1)],
    ]
    assert to_sorted_tuples(job.totals.written("batch1")) == [(2, 2.0)]


def test_batch_upserts_only_changed_open_tickets_and_agents(spark, tmp_path):
    backlog = [
        make_ticket_update(i, date(2018, 4, i), status="open", assignee_id=i % 3)
        for i in range(1, 7)
    ]
    next_batch = [
        make_ticket_update(7, date(2018, 4, 9), 1),
        make_ticket_update(8, MONDAY, 99),
        make_ticket_update(9, date(2018, 1, 1), 2),
    ]
    stream = make_ordered_stream(spark, tmp_path / "feed", [backlog, next_batch])
    job = LiveOpenTickets(spark, str(tmp_path / "job"))
    with crash_on_nth_call(job.open_tickets, "upsert", 2), pytest.raises(
        StreamingQueryException
    ):
        job.run(stream)
    assert to_sorted_tuples(job.run(stream).drop("oldest_update")) == [
        (0, 2),
        (1, 1),
        (2, 2),
    ]
    assert to_sorted_tuples(
        job.open_tickets.written("batch1").select("id", "is_open")
    ) == [(1, False)]
    assert to_sorted_tuples(job.counts.written("batch1")) == [
        (1, 1, datetime(2018, 4, 4, 12))
    ]


def test_channel_scores_resume(spark, awkward_dir, tmp_path, tickets_and_feed):
    scorer = SparseScorer(Period(date(2018, 4, 29)))
    job = crash_and_resume(
        partial(LiveChannelScores, spark, str(tmp_path / "job"), scorer, 5),
        tickets_and_feed,
    )
    assert_same_rows(
        job.read(), run_sql(awkward_dir, updates_sql.STREAM_CHANNEL_SCORES)
    )


def test_channel_scores_resume_with_preloaded_history(
    spark, awkward_dir, tmp_path, feed
):
    make_job = partial(
        LiveChannelScores,
        spark,
        str(tmp_path / "job"),
        SparseScorer(Period(date(2018, 4, 29))),
        5,
    )
    tickets = desk.tickets(spark, awkward_dir)
    make_job().set_history(tickets)
    job = crash_and_resume(make_job, feed)
    job.set_history(tickets.filter("false"))
    assert_same_rows(
        job.run(feed), run_sql(awkward_dir, updates_sql.STREAM_CHANNEL_SCORES)
    )


def test_history_is_deduplicated_and_must_be_set_before_first_run(spark, tmp_path):
    tickets = create_dataframe(
        spark,
        [ticket(1, MONDAY), ticket(2, MONDAY), ticket(3, date(2017, 1, 1))] * 5_000,
    )
    stream = make_ordered_stream(
        spark,
        tmp_path / "feed",
        [[make_ticket_update(2, MONDAY), make_ticket_update(4, MONDAY)]],
    )
    scorer = SparseScorer(Period(date(2018, 4, 8)))
    job, job_without_history = (
        LiveChannelScores(spark, str(tmp_path / name), scorer, 1)
        for name in ("job", "bare")
    )
    job.set_history(tickets)
    query = job.start(stream)
    query.awaitTermination()
    assert [source["numInputRows"] for source in query.lastProgress["sources"]] == [
        2,
        2,
    ]
    assert to_sorted_tuples(job.read().select("count_last_period")) == [(3,)]
    job_without_history.run(stream)
    with pytest.raises(InvalidParameters, match="without a history"):
        job_without_history.set_history(tickets)


def test_open_tickets_resume(spark, awkward_dir, tmp_path, tickets_and_feed):
    job = crash_and_resume(
        partial(LiveOpenTickets, spark, str(tmp_path / "job")), tickets_and_feed
    )
    assert_same_rows(job.read(), run_sql(awkward_dir, updates_sql.STREAM_OPEN_TICKETS))


def test_daily_counts_resume(spark, awkward_dir, tmp_path, feed):
    job = crash_and_resume(partial(LiveDailyCounts, spark, str(tmp_path / "job")), feed)
    assert_same_rows(job.read(), run_sql(awkward_dir, updates_sql.STREAM_DAILY_COUNTS))


def test_extract_deduplicates_redelivered_updates_across_restarts(spark, tmp_path):
    first = make_ticket_update(1, MONDAY)
    second = make_ticket_update(2, date(1970, 1, 1), ticket_id=1)
    for name, batch in {"a": [first, first], "b": [first, second]}.items():
        write_table(tmp_path / "feed" / name, batch, TICKET_UPDATES_SCHEMA)
        stream = read_feed(spark, str(tmp_path / "feed"), TICKET_UPDATES_SCHEMA)
        extract_df = LiveExtract(spark, str(tmp_path / "job")).run(stream)
    assert to_sorted_tuples(extract_df.select("update_id", "id")) == [(1, 1), (2, 1)]


def test_running_job_ingests_files_of_any_age_and_preserves_session_conf(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    write_table(
        tmp_path / "feed" / "new",
        [make_ticket_update(1, MONDAY)],
        TICKET_UPDATES_SCHEMA,
    )
    job = LiveDailyCounts(spark, str(tmp_path / "job"))
    query = job.start(
        read_feed(spark, str(tmp_path / "feed"), TICKET_UPDATES_SCHEMA),
        every="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        os.utime(
            write_table(
                tmp_path / "old", [make_ticket_update(2, MONDAY)], TICKET_UPDATES_SCHEMA
            ),
            (10**9, 10**9),
        )
        (tmp_path / "old").rename(tmp_path / "feed" / "old")
        # The first call may return after a poll that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(job.read().select("ticket_count", "late_count")) == [(2, 2)]
    assert spark.conf.getAll == original_conf


def test_resume_rejects_different_anchor_date(spark, tmp_path):
    stream = read_feed(
        spark,
        write_table(
            tmp_path / "feed", [make_ticket_update(1, MONDAY)], TICKET_UPDATES_SCHEMA
        ),
        TICKET_UPDATES_SCHEMA,
    )
    LiveChannelScores(
        spark, str(tmp_path / "job"), SparseScorer(Period(date(2018, 4, 8))), 1
    ).run(stream)
    with pytest.raises(InvalidParameters, match="other parameters"):
        LiveChannelScores(
            spark, str(tmp_path / "job"), SparseScorer(Period(date(2018, 4, 15))), 1
        ).run(stream)


def test_updates_are_partially_deduplicated_before_shuffle(spark, tmp_path):
    write_table(
        tmp_path / "feed" / "a",
        [make_ticket_update(1, MONDAY), make_ticket_update(2, None, channel=None)]
        * 20_000,
        TICKET_UPDATES_SCHEMA,
    )
    job = LiveExtract(spark, str(tmp_path / "job"))
    query = job.start(read_feed(spark, str(tmp_path / "feed"), TICKET_UPDATES_SCHEMA))
    query.awaitTermination()
    assert (
        query.lastProgress["stateOperators"][0]["customMetrics"][
            "numDroppedDuplicateRows"
        ]
        < 20
    )
    assert job.read().count() == 2


def test_agent_is_removed_when_last_open_ticket_is_reassigned(spark, tmp_path):
    opened = make_ticket_update(1, MONDAY, status="open")
    reassigned = make_ticket_update(2, MONDAY, 1, status="open", assignee_id=None)
    snapshots = []
    for name, batch in {"a": [opened], "b": [reassigned]}.items():
        write_table(tmp_path / "feed" / name, batch, TICKET_UPDATES_SCHEMA)
        stream = read_feed(spark, str(tmp_path / "feed"), TICKET_UPDATES_SCHEMA)
        snapshots.append(
            to_sorted_tuples(
                LiveOpenTickets(spark, str(tmp_path / "job"))
                .run(stream)
                .drop("oldest_update")
            )
        )
    assert snapshots == [[(1, 1)], [(None, 1)]]


def test_alert_is_raised_once_by_first_batch_exceeding_threshold(spark, tmp_path):
    history_df = create_dataframe(
        spark, [ticket(101, date(2018, 3, 28)), ticket(102, date(2018, 3, 29))]
    )
    batches = {
        "at the border": [
            make_ticket_update(1, MONDAY),
            make_ticket_update(2, MONDAY),
            make_ticket_update(9, MONDAY, channel="never seen"),
        ],
        "over it": [make_ticket_update(2, MONDAY), make_ticket_update(3, MONDAY)],
        "further over": [make_ticket_update(4, MONDAY)],
    }
    snapshots = []
    for i, batch in enumerate(batches.values()):
        write_table(tmp_path / "feed" / str(i), batch, TICKET_UPDATES_SCHEMA)
        job = OverloadAlerts(spark, str(tmp_path / "job"), MONDAY)
        job.set_baseline(history_df)
        stream = read_feed(spark, str(tmp_path / "feed"), TICKET_UPDATES_SCHEMA)
        if i == 1:
            with crash_on_nth_call(job, "follow_up", 1), pytest.raises(
                StreamingQueryException
            ):
                job.run(stream)
        snapshots.append(to_sorted_tuples(job.run(stream)))
    alert = (1, "closed", "email", MONDAY, 2.0, 3)
    assert snapshots == [[], [alert], [alert]]


def test_alerts_remain_unique_after_replay_and_compaction_without_merge_on_read(
    spark, tmp_path
):
    previous_day = MONDAY - timedelta(days=1)
    history_df = create_dataframe(
        spark,
        [
            ticket(101, previous_day),
            ticket(None, previous_day, 2),
            ticket(102, previous_day, None),
        ],
    )
    updates_with_nulls = [
        make_ticket_update(8, None),
        make_ticket_update(9, MONDAY, assignee_id=None),
        {**make_ticket_update(10, MONDAY, assignee_id=2), "id": None},
    ]
    batches = [
        [
            make_ticket_update(1, MONDAY),
            make_ticket_update(2, MONDAY),
            *updates_with_nulls,
        ]
        * 2,
        [make_ticket_update(2, MONDAY), make_ticket_update(3, MONDAY)],
        [],
    ]
    batches.append(
        [make_ticket_update(4, MONDAY), make_ticket_update(5, MONDAY, assignee_id=2)]
    )
    stream = make_ordered_stream(spark, tmp_path / "feed", batches)
    job = OverloadAlerts(spark, str(tmp_path / "job"), MONDAY)
    job.set_baseline(history_df)
    with patch.object(job.alerts, "_max_pending", 2):
        with crash_on_nth_call(job, "follow_up", 2), pytest.raises(
            StreamingQueryException
        ):
            job.run(stream)
        job.run(stream)
        job.follow_up("batch3")
    assert job.alerts.superseded()
    assert to_sorted_tuples(job.read()) == [
        (1, "closed", "email", MONDAY, 1.0, 2),
        (2, "closed", "email", MONDAY, 0.0, 1),
    ]
    assert not any(
        operator in get_formatted_plan(job.read())
        for operator in ("Exchange", "Sort", "Window")
    )


def weekly_counts(path):
    ids_by_group = defaultdict(lambda: defaultdict(set))
    for row in pq.read_table(path).to_pylist():
        group = (row["assignee_id"], row["status"], row["channel"])
        if row["status"] in ("closed", "solved") and None not in (
            *group,
            row["updated_at"],
        ):
            day = row["updated_at"].date()
            ids_by_group[group][day - timedelta(days=day.weekday())].add(row["id"])
    return {
        group: {week: len(ids - {None}) for week, ids in ids_by_week.items()}
        for group, ids_by_week in ids_by_group.items()
    }


def test_alerts_match_python_reference_implementation(spark, awkward_dir):
    stored_counts, feed_counts = (
        weekly_counts(desk.table_path(awkward_dir, name))
        for name in ("tickets", "ticket_updates")
    )
    expected = {}
    for group, counts_by_week in stored_counts.items():
        if history := [
            count
            for week, count in counts_by_week.items()
            if date(2018, 2, 5) <= week < MONDAY
        ]:
            mean = sum(history) / len(history)
            threshold = (
                mean + math.sqrt(sum((count - mean) ** 2 for count in history) / 8) / 3
            )
            overloaded_weeks = {
                week: count
                for week, count in feed_counts.get(group, {}).items()
                if week >= MONDAY and count > threshold
            }
            expected |= {
                (*group, week): (threshold, count)
                for week, count in overloaded_weeks.items()
            }

    alerts = to_sorted_tuples(updates.stream_overload_alerts(spark, awkward_dir))
    assert [alert[:4] for alert in alerts] == sorted(expected) != []
    for *key, actual_threshold, count_at_alert in alerts:
        threshold, final_count = expected[tuple(key)]
        assert actual_threshold == pytest.approx(threshold)
        assert threshold < count_at_alert <= final_count
