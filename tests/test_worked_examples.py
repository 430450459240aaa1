"""Tests for the standard queries on small datasets with hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from itertools import count

import pytest

from deskload.queries.catalog import standard_queries
from tests.support import assert_same_rows, ticket, write_dataset

ANCHOR = date(2018, 4, 1)
WEDNESDAY = date(2018, 3, 28)
SUNDAYS = [ANCHOR - timedelta(weeks=weeks_ago) for weeks_ago in range(13)]
TICKET_ID_COUNTER = count(1_000)


def make_weekly_tickets(agent_id, weekly_counts, **overrides):
    """Create one agent's tickets on consecutive Wednesdays, given weekly counts ordered latest week first."""
    days = (
        WEDNESDAY - timedelta(weeks=weeks_ago)
        for weeks_ago, ticket_count in enumerate(weekly_counts)
        for _ in range(ticket_count)
    )
    return [ticket(next(TICKET_ID_COUNTER), day, agent_id, **overrides) for day in days]


# Agent 1 is new and exceeds the baseline in both active weeks; agent 2 is steady; agent 3 has no tickets in the latest week.
THREE_AGENT_TICKETS = (
    make_weekly_tickets(1, [2, 3])
    + make_weekly_tickets(2, [1] * 30)
    + make_weekly_tickets(3, [0] + [4] * 29)
)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, expected, **tables):
        assert_same_rows(
            standard_queries()[query_name](spark, write_dataset(tmp_path, **tables)),
            expected,
        )

    return assert_query_result


def test_classify_load_applies_target_ranges_without_validation(check):
    # One case per agent: (target_low, target_high, latest count, expected label).
    cases = [
        (0, 0, 0, 0),
        (0, 1, 0, 1),
        (2, 3, 1, 0),
        (2, 3, 3, 1),
        (2, 3, 4, 2),
        (3, 1, 2, 0),
        (3, 1, 3, 2),
    ]
    cases += [
        (None, None, 0, 2),
        (math.nan, 5, 1, 2),
        (2, math.nan, 1, 0),
        (0, math.nan, 1, 2),
    ]
    agents = [
        {"assignee_id": agent_id, "target_low": low, "target_high": high}
        for agent_id, (low, high, *_) in enumerate(cases)
    ]
    tickets = [
        row
        for agent_id, case in enumerate(cases)
        for row in make_weekly_tickets(agent_id, [case[2], 9])
    ] + make_weekly_tickets(99, [1])
    check(
        "classify_load",
        [(agent_id, *case[2:]) for agent_id, case in enumerate(cases)],
        tickets=tickets * 2,
        agents=agents,
    )


def test_idle_agents_are_employed_with_no_recently_resolved_tickets(check):
    one_day = timedelta(days=1)
    agents = [
        {"assignee_id": 1, "team": "a"},
        {"assignee_id": 2, "hired_on": ANCHOR, "left_on": ANCHOR},
    ]
    agents += [{"assignee_id": 3}, {"assignee_id": 4, "hired_on": ANCHOR + one_day}]
    agents += [{"assignee_id": 5, "left_on": ANCHOR - one_day}]
    tickets = [
        ticket(1, date(2018, 3, 25)),
        ticket(1, date(2018, 3, 1)),
        ticket(2, date(2018, 1, 29)),
    ]
    tickets += [
        ticket(3, date(2018, 1, 28)),
        ticket(4, ANCHOR + one_day),
        ticket(5, ANCHOR, status="open"),
    ]
    tickets += [ticket(None, date(2018, 3, 26), 3)]
    check(
        "idle_agents",
        [(1, "a", date(2018, 3, 25), 7, 2), (2, None, None, None, 0)],
        tickets=tickets,
        agents=agents,
    )


def test_top_three_per_team_breaks_ties_by_count_then_id(check):
    latest_counts = {1: 2, 2: 5, 3: 2, 4: 2, 5: 1, 6: 3}
    tickets = [
        row
        for agent_id, ticket_count in latest_counts.items()
        for row in make_weekly_tickets(agent_id, [ticket_count])
    ] + make_weekly_tickets(7, [9] * 9)
    agents = [{"assignee_id": agent_id, "team": "a"} for agent_id in (1, 2, 3, 4)] + [
        {"assignee_id": 5},
        {"assignee_id": 7},
    ]
    expected = [("a", 1, 2, 2.0, 5), ("a", 2, 1, 2.0, 2), ("a", 3, 3, 2.0, 2)]
    expected += [(None, 1, 6, 2.0, 3), (None, 2, 5, 2.0, 1)]
    check("top_overloaded_per_team", expected, tickets=tickets, agents=agents)


def test_rollup_distinguishes_null_team_from_grand_total(check):
    tickets = (
        make_weekly_tickets(1, [3, 1])
        + make_weekly_tickets(1, [1, 3], channel="chat")
        + make_weekly_tickets(2, [1, 1])
        + make_weekly_tickets(3, [1])
    )
    expected = [
        ("channel", "a", "email", 2, 2, 1, 1.5),
        ("channel", "a", "chat", 1, 1, 0, 0.0),
        ("channel", None, "email", 1, 1, 1, 2.0),
        ("team", "a", None, 2, 3, 1, 1.0),
        ("team", None, None, 1, 1, 1, 2.0),
        ("all", None, None, 3, 4, 2, 1.25),
    ]
    check(
        "team_load_rollup",
        expected,
        tickets=tickets,
        agents=[{"assignee_id": agent_id, "team": "a"} for agent_id in (1, 2)],
    )


def test_band_coverage_counts_each_label_on_each_sunday(check):
    weekly_label_counts = [{0: 1, 1: 1, 2: 1}, {1: 2, 2: 1}] + [{0: 1, 1: 2}] * 11
    expected = [
        (sunday, estimator, label, pair_count)
        for sunday, label_counts in zip(SUNDAYS, weekly_label_counts)
        for estimator in ("mean", "median", "student")
        for label, pair_count in label_counts.items()
    ]
    check("band_coverage", expected, tickets=THREE_AGENT_TICKETS)


def test_overload_streak_requires_two_consecutive_weeks(check):
    tickets = THREE_AGENT_TICKETS + make_weekly_tickets(4, [1, 0, 1])
    check(
        "overload_streaks", [(1, "closed", SUNDAYS[1], ANCHOR, 2, 3)], tickets=tickets
    )


def test_transition_shares_are_normalized_per_source_label(check):
    transitions = [
        (0, 0, 10, 10 / 11),
        (0, 2, 1, 1 / 11),
        (1, 0, 1, 1 / 24),
        (1, 1, 23, 23 / 24),
        (2, 2, 1, 1.0),
    ]
    check(
        "score_transitions",
        [("closed", *transition) for transition in transitions],
        tickets=THREE_AGENT_TICKETS,
    )


def test_scorers_disagree_on_new_and_idle_agents(check):
    check(
        "scorer_disagreement",
        [(1, 2.0, 0.0, -2.0), (2, 1.0, 1.0, 0.0), (3, 0.0, None, None)],
        tickets=THREE_AGENT_TICKETS,
    )


def test_ticket_with_conflicting_ratings_counts_as_both_good_and_bad(check):
    # Weekly counts of 2, 2 and 1 tickets (oldest first) score 2, 1 and 0.
    ratings = [
        (2, 1, "good"),
        (2, 1, "bad"),
        (2, 2, "bad"),
        (2, 2, "bad"),
        (1, 3, "good"),
        (1, 4, "Bad"),
        (0, 5, None),
    ]
    tickets = [
        ticket(ticket_id, WEDNESDAY - timedelta(weeks=weeks_ago), feedback_score=rating)
        for weeks_ago, ticket_id, rating in ratings
    ]
    check(
        "feedback_by_load",
        [(0, 1, 0, 0, None), (1, 1, 1, 0, 0.0), (2, 1, 1, 2, 2 / 3)],
        tickets=tickets,
    )


def test_estimators_disagree_on_skewed_and_short_histories(check):
    # For a latest count of 4 with history 1, 1, 10, the bands are 4 ± 0.87, 1 ± 1.06, 4 ± 6.45 and 1 ± 7.90.
    tickets = (
        make_weekly_tickets(1, [4, 1, 1, 10])
        + make_weekly_tickets(2, [5, 5])
        + make_weekly_tickets(3, [1, 5, 5])
        + make_weekly_tickets(4, [1])
        + make_weekly_tickets(5, [7])
    )
    expected = [(1, 2, 1, 1, 1), (1, 1, 2, 2, 1), (0, 0, 0, 0, 1), (2, 2, 2, 2, 2)]
    check("estimator_agreement", expected, tickets=tickets)


def test_deviations_skip_empty_weeks_but_include_weeks_with_only_null_ids(check):
    tickets = (
        make_weekly_tickets(1, [0, 1, 0, 1, 10])
        + make_weekly_tickets(2, [5] + [0] * 8 + [5])
        + [ticket(None, date(2018, 1, 29), 2)]
    )
    rows = [
        (1, 1, 1, 9.0, 0.0),
        (1, 3, 1, 9.0, 0.0),
        (1, 4, 10, 36.0, 81.0),
        (2, 8, 0, 0.0, 0.0),
    ]
    check(
        "history_deviations",
        [(agent_id, "closed", "email", *rest) for agent_id, *rest in rows],
        tickets=tickets,
    )


def test_backlog_excludes_ticket_from_its_resolution_date(check):
    friday = date(2018, 3, 30)
    saturday = date(2018, 3, 31)
    tickets = [
        ticket(1, saturday, created_at=datetime(2018, 3, 29, 23)),
        ticket(2, friday, created_at=datetime(2018, 3, 30, 1)),
        ticket(3, friday, 2, "open"),
        ticket(3, saturday, 1, "hold", created_at=datetime(2018, 3, 30)),
        ticket(4, friday, status="deleted"),
        ticket(5, friday, None, "open"),
    ]
    expected = [
        (1, date(2018, 3, 29), 1, 0),
        (1, friday, 2, 1),
        (1, saturday, 1, 1),
        (1, ANCHOR, 1, 2),
    ]
    check("daily_open_backlog", expected, tickets=tickets)


def test_utc_offset_shifts_tickets_across_week_boundaries(check):
    timestamps = [
        datetime(2018, 3, 25, 23, 30),
        datetime(2018, 3, 28),
        datetime(2018, 4, 2, 0, 30),
    ]
    tickets = [
        ticket(ticket_id, timestamp, agent_id)
        for agent_id in (1, 2, 3, 4)
        for ticket_id, timestamp in enumerate(timestamps)
    ]
    agents = [
        {"assignee_id": agent_id, "utc_offset_minutes": offset}
        for agent_id, offset in ((1, 30), (2, -31), (3, None))
    ]
    rows = [
        (1, 2, 0.0, 0.0, 2),
        (2, 2, 1.0, 0.0, 2),
        (3, 1, 1.0, 0.0, 1),
        (4, 1, 1.0, 0.0, 1),
    ]
    expected = [(agent_id, "closed", "email", *rest) for agent_id, *rest in rows]
    check("score_local_days", expected, tickets=tickets, agents=agents)


def test_empty_manual_category_overrides_auto_category(check):
    tickets = make_weekly_tickets(
        1, [1], manual_category="", auto_category="bill"
    ) + make_weekly_tickets(1, [9])
    tickets += make_weekly_tickets(
        1, [1, 1], auto_category="bill"
    ) + make_weekly_tickets(1, [2, 0, 5], manual_category="bill", status="solved")
    check(
        "score_by_category",
        [(1, "", 1, 0.0, 0.0, 2), (1, "bill", 3, 3.0, 1 / 3, 1)],
        tickets=tickets,
    )


def test_every_project_is_scored_in_every_country(check):
    # A history of four 1s and four 3s has a standard deviation of 1, so the band is 2 ± 0.33, truncated to [1, 2].
    tickets = make_weekly_tickets(
        None, [1] + [1, 3] * 4, id_project=7, country="NA"
    ) + [ticket(1, None, id_project=8, country="")]
    expected = [
        (7, "NA", 1, 2.0, 0.33, 1),
        *((*pair, 0, 0.0, 0.0, 0) for pair in ((7, ""), (8, "NA"), (8, ""))),
    ]
    check(
        "score_by_project",
        expected,
        tickets=tickets + make_weekly_tickets(1, [5], id_project=7),
    )


def test_ticket_is_counted_once_per_stage(check):
    tickets = [
        ticket(1, WEDNESDAY, status=status)
        for status in ("new", "hold", "solved", "closed")
    ]
    tickets += make_weekly_tickets(2, [2] * 9, status="pending") + make_weekly_tickets(
        3, [1], status="Open"
    )
    expected = [(1, "done", 1, 0.0, 0.0, 2), (1, "in_progress", 1, 0.0, 0.0, 2)]
    expected += [(2, "done", 0, 0.0, 0.0, 0), (2, "in_progress", 2, 2.0, 0.0, 1)]
    check("score_in_progress_and_done", expected, tickets=tickets)


def test_new_shift_starts_only_when_gap_exceeds_eight_hours(check):
    start = datetime(2018, 3, 28, 20)
    end = start + timedelta(hours=16)
    next_start = start + timedelta(hours=24, microseconds=1)
    tickets = [
        ticket(1, start, status="open"),
        ticket(1, start + timedelta(hours=8)),
        ticket(2, end, status=None),
    ]
    tickets += [
        ticket(None, next_start),
        ticket(3, None),
        ticket(4, end, None),
        ticket(1, end, 2),
    ]
    expected = [
        (1, start, end, 2, 1, None),
        (1, next_start, next_start, 0, 0, 8 + 1 / 3.6e9),
        (2, end, end, 1, 1, None),
    ]
    check("agent_work_shifts", expected, tickets=tickets * 2)


def test_json_and_csv_round_trip_preserves_channel_names(check):
    channels = ["", " a;b ", 'say "hi"', "two\r\nlines", "\\N", "null", "\\"]
    tickets = [
        row
        for channel in channels
        for row in make_weekly_tickets(1, [1], channel=channel)
    ]
    expected = [
        (1, "closed", channel, 1, 0.0, 0.0, 2, 2.0, tag)
        for channel in channels
        for tag in ("first", "second")
    ]
    check("publish_through_connectors", expected, tickets=tickets)
