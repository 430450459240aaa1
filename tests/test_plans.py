"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

from deskload import Locations, Run
from deskload.models.effort import compute_ticket_durations
from deskload.operators.extract import partitioned_by_day
from deskload.operators.views import extract_latest_states
from deskload.plans.runs import load_extract
from deskload.queries import analysis, desk, estimates, extracts, runs, scores
from tests.support import create_dataframe, get_formatted_plan, ticket, to_sorted_tuples


def get_shuffle_keys(plan):
    """Return the partitioning columns of each hash shuffle, ordered from the scan upward."""
    return [
        set(re.findall(r"(\w+)#", keys))
        for keys in re.findall(r"Arguments: hashpartitioning\((.*)\)", plan)
    ]


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", columns))
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    "query",
    [scores.score_by_status, scores.score_by_status_channel, scores.score_local_days],
)
def test_status_and_date_filters_are_pushed_down(spark, sample_dir, query):
    pushed_filters = re.findall(
        r"PushedFilters: .*", get_formatted_plan(query(spark, sample_dir))
    )
    expected = (
        "In(status, [closed,solved])",
        "GreaterThanOrEqual(updated_at",
        "LessThan(updated_at",
    )
    assert any(
        all(predicate in filters for predicate in expected)
        for filters in pushed_filters
    )


def test_day_partitions_are_pruned_to_scoring_period(spark, tmp_path):
    tickets = create_dataframe(
        spark,
        [ticket(1, date(2018, 4, 1)), ticket(2, date(2017, 1, 1)), ticket(3, None)],
    )
    tickets_with_day = tickets.selectExpr("*", "DATE(updated_at) AS updated")
    tickets_with_day.write.partitionBy("updated").parquet(
        str(tmp_path / "tickets.parquet")
    )
    locations = Locations(str(tmp_path / "tickets.parquet"), day_column="updated")
    latest_extract = extract_latest_states(
        partitioned_by_day(desk.tickets(spark, str(tmp_path)), "updated"),
        date(2018, 1, 29),
    )
    default_detail = desk.CHANNEL_SCORER.score(
        load_extract(spark, Run(desk.PERIOD, by_channel=True), locations)
    )
    for detail in (default_detail, desk.CHANNEL_SCORER.score(latest_extract)):
        assert re.search(
            r"PartitionFilters: .*>= 2018-01-29", get_formatted_plan(detail)
        )
        assert to_sorted_tuples(detail) == [(1, "closed", "email", 1, 0.0, 0.0, 2)]


def test_undeclared_updated_column_is_ignored(spark, tmp_path):
    tickets = create_dataframe(spark, [ticket(1, date(2018, 3, 28))]).selectExpr(
        "*", "DATE'2020-01-01' AS updated"
    )
    tickets.write.parquet(str(tmp_path / "tickets.parquet"))
    assert extracts.ticket_extract(spark, str(tmp_path)).first().updated == date(
        2018, 3, 28
    )
    for query in (scores.score_by_status_channel, scores.score_latest_state):
        assert to_sorted_tuples(query(spark, str(tmp_path))) == [
            (1, "closed", "email", 1, 0.0, 0.0, 2)
        ]


def test_effort_model_does_not_shuffle_text_columns(spark, sample_dir):
    plan = get_formatted_plan(compute_ticket_durations(desk.tickets(spark, sample_dir)))
    shuffle_and_sort_nodes = re.findall(
        r"^\(\d+\) (?:Exchange|Sort|SortAggregate)\n(?:.+\n)+", plan, re.MULTILINE
    )
    assert "description" in plan and shuffle_and_sort_nodes
    assert not [
        node
        for node in shuffle_and_sort_nodes
        if "description" in node or "subject" in node
    ]


def test_channel_scores_use_one_column_pruned_scan_and_two_shuffles(spark, sample_dir):
    plan = get_formatted_plan(
        scores.score_by_status_channel_median_student(spark, sample_dir)
    )
    group_keys = {"assignee_id", "status", "channel"}
    assert get_scanned_columns(plan) == [{"id", "updated_at", *group_keys}]
    assert get_shuffle_keys(plan) == [{*group_keys, "bucket", "id"}, group_keys]


@pytest.mark.parametrize(
    "query", [runs.estimator_comparison_channel, scores.channel_parameter_sweep]
)
def test_multiple_estimators_and_periods_share_one_scan(spark, sample_dir, query):
    plan = get_formatted_plan(query(spark, sample_dir))
    assert len(get_scanned_columns(plan)) == 1
    assert len(get_shuffle_keys(plan)) <= 3
    assert "Join" not in plan


def test_multiple_anchors_add_no_shuffles(spark, sample_dir):
    single_anchor = scores.score_by_status(spark, sample_dir)
    multi_anchor = analysis.overload_streaks(spark, sample_dir)
    assert get_shuffle_keys(get_formatted_plan(multi_anchor)) == get_shuffle_keys(
        get_formatted_plan(single_anchor)
    )


@pytest.mark.parametrize("query", [extracts.order_by_update, extracts.order_by_keys])
def test_row_numbering_avoids_single_partition_shuffle(spark, sample_dir, query):
    assert "SinglePartition" not in get_formatted_plan(query(spark, sample_dir))


def test_top_agents_are_limited_before_the_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 3, Partial",
        get_formatted_plan(analysis.top_overloaded_per_team(spark, sample_dir)),
    )


def test_exploded_reassignments_are_not_broadcast(spark, sample_dir):
    plan = get_formatted_plan(estimates.rebalance_open_tickets(spark, sample_dir))
    assert len(re.findall(r"\) SortMergeJoin", plan)) == 2
