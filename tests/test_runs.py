"""End-to-end tests for runs: written output, preservation of existing data, and restarts."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from deskload import (
    MEDIAN_STUDENT,
    DenseScorer,
    InvalidParameters,
    Locations,
    Period,
    Run,
    SchemaMismatch,
    SparseScorer,
    execute,
    extract_tickets,
    read_result,
    score_and_publish,
)
from deskload.plans import runs
from deskload.plans.backfill import backfill_anchors, backfill_history
from deskload.plans.requests import run_requests, sweep_requests
from deskload.plans.runs import (
    CHANNEL_TABLE,
    STATUS_TABLE,
    TOTAL_TABLE,
    load_extract,
    publish_detail,
)
from deskload.queries import desk, runs_sql, scores, scores_sql
from deskload.queries.runs import publish_through_connectors
from deskload.sources.schemas import RUN_REQUESTS_SCHEMA
from deskload.sources.storage import Folder
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    get_file_mtimes,
    create_dataframe,
    run_sql,
    crash_on_nth_call,
    ticket,
    to_sorted_tuples,
    write_table,
)

ANCHOR = date(2018, 4, 1)
PERIOD = Period(ANCHOR)
TICKETS = [
    ticket(1, ANCHOR),
    ticket(2, date(2018, 3, 20)),
    ticket(3, date(2017, 6, 1), assignee_id=2, status="solved"),
]
EDGE_CASE_TICKETS = [
    ticket(None, ANCHOR, 3),
    ticket(4, ANCHOR, None),
    ticket(5, ANCHOR, channel=""),
    ticket(6, None),
]


@pytest.fixture
def places(tmp_path):
    source = write_table(tmp_path / "tickets.parquet", TICKETS)
    return Locations(source, str(tmp_path / "results"), str(tmp_path / "snapshots"))


def test_each_publishing_run_appends_detail_and_totals(spark, places):
    for developer in ("first", "second"):
        score_and_publish(
            spark, places.source, places.destination, ANCHOR, 63, 7, developer
        )
    assert read_result(spark, places.destination, STATUS_TABLE).count() == 8
    totals = read_result(spark, places.destination, TOTAL_TABLE)
    assert totals.dtypes == [
        ("assignee_id", "bigint"),
        ("score_value", "double"),
        ("developer", "string"),
    ]
    assert to_sorted_tuples(totals) == [
        (1, 1.0, "first"),
        (1, 1.0, "second"),
        (2, 0.0, "first"),
        (2, 0.0, "second"),
    ]


def test_multi_developer_publish_reads_source_once(spark, awkward_dir):
    with (
        patch.object(runs, "load_extract", wraps=runs.load_extract) as load_spy,
        patch.object(runs, "append_detail", wraps=runs.append_detail) as append_spy,
    ):
        published = publish_through_connectors(spark, awkward_dir)
    assert (load_spy.call_count, append_spy.call_count) == (1, 2)
    assert not any(
        name.endswith(".json")
        for call in append_spy.call_args_list
        for name in call.args[0].inputFiles()
    )
    assert_same_rows(
        published, run_sql(awkward_dir, runs_sql.PUBLISH_THROUGH_CONNECTORS)
    )


@pytest.mark.parametrize(
    "tickets",
    [[], (TICKETS + EDGE_CASE_TICKETS) * 2],
    ids=["empty", "null and repeated"],
)
def test_multi_developer_publish_matches_separate_runs(spark, tmp_path, tickets):
    source = write_table(tmp_path / "tickets.parquet", tickets)
    run = Run(PERIOD, by_channel=True)
    shared, separate = (
        Locations(source, str(tmp_path / name)) for name in ("shared", "separate")
    )
    runs.publish_for_developers(spark, run, shared, ["me", None])
    for developer in ("me", None):
        execute(spark, replace(run, developer=developer), separate)
    for table in (CHANNEL_TABLE, TOTAL_TABLE):
        assert_same_rows(
            *(
                read_result(spark, locations.destination, table)
                for locations in (shared, separate)
            )
        )


def test_multi_developer_publish_writes_nothing_for_invalid_developer_or_mode(
    spark, places
):
    for run, developers in [
        (Run(PERIOD), ["me", 7]),
        (Run(PERIOD, research=True), ["me"]),
    ]:
        with pytest.raises(InvalidParameters):
            runs.publish_for_developers(spark, run, places, developers)
    assert not Path(places.destination).exists()


def test_publishes_to_catalog_tables_with_custom_names(spark, places):
    catalog_locations = Locations(
        places.source, "default", status_table="own_detail", total_table="own_totals"
    )
    execute(spark, Run(PERIOD, developer="me"), catalog_locations)
    assert spark.table("own_detail").count() == 4
    assert to_sorted_tuples(spark.table("own_totals")) == [
        (1, 1.0, "me"),
        (2, 0.0, "me"),
    ]


def test_nothing_is_written_for_invalid_parameters_or_missing_columns(
    spark, places, tmp_path
):
    with pytest.raises(InvalidParameters):
        score_and_publish(spark, places.source, places.destination, ANCHOR, 63, 0, "me")
    with pytest.raises(InvalidParameters):
        execute(spark, Run(PERIOD), Locations(places.source))
    create_dataframe(spark, TICKETS).drop("channel").write.parquet(
        str(tmp_path / "narrow")
    )
    with pytest.raises(SchemaMismatch, match="channel"):
        score_and_publish(
            spark,
            str(tmp_path / "narrow"),
            places.destination,
            ANCHOR,
            63,
            7,
            "me",
            by_channel=True,
        )
    assert not Path(places.destination).exists()


def test_restart_resumes_from_stored_detail(spark, places, tmp_path):
    run = Run(PERIOD, developer="me", by_channel=True)
    publish_detail(spark, run, places, "night1")
    updated_locations = replace(
        places,
        source=write_table(
            tmp_path / "later.parquet", [ticket(9, ANCHOR, assignee_id=9)]
        ),
    )
    execute(spark, run, updated_locations, "night1")
    assert to_sorted_tuples(read_result(spark, places.destination, TOTAL_TABLE)) == [
        (1, 1.0, "me")
    ]

    mtimes_before = get_file_mtimes(places.destination)
    execute(spark, run, places, "night1")
    assert get_file_mtimes(places.destination) == mtimes_before

    execute(spark, run, places, "night2")
    assert read_result(spark, places.destination, CHANNEL_TABLE).count() == 2
    assert (
        to_sorted_tuples(read_result(spark, places.destination, TOTAL_TABLE))
        == [(1, 1.0, "me")] * 2
    )


def test_both_scorers_can_publish_under_the_same_run_id(spark, places):
    execute(spark, Run(PERIOD, developer="status"), places, "night1")
    execute(spark, Run(PERIOD, developer="channel", by_channel=True), places, "night1")
    totals = read_result(spark, places.destination, TOTAL_TABLE)
    assert to_sorted_tuples(totals) == [
        (1, 1.0, "channel"),
        (1, 1.0, "status"),
        (2, 0.0, "status"),
    ]


def test_debug_run_reuses_complete_snapshot_without_reading_source(spark, places):
    run = Run(PERIOD, debug=True)
    with crash_on_nth_call(Folder, "touch", 1), pytest.raises(SimulatedCrash):
        execute(spark, run, places)
    first_run_rows = to_sorted_tuples(execute(spark, run, places).detail)
    assert len(list(Path(places.snapshots).iterdir())) == 2

    mtimes_before = get_file_mtimes(places.snapshots)
    assert (
        to_sorted_tuples(
            execute(spark, run, replace(places, source="/nowhere/tickets")).detail
        )
        == first_run_rows
    )
    assert get_file_mtimes(places.snapshots) == mtimes_before
    assert not Path(places.destination).exists()


def test_requests_share_snapshots_tag_their_rows_and_publish_once(
    spark, places, tmp_path
):
    defaults = {"anchor_date": ANCHOR, "lookback_days": 63, "interval_days": 7}
    requests = create_dataframe(
        spark,
        [
            defaults | {"run_id": 1, "interval_days": 0},
            defaults | {"run_id": 2, "developer": "planning", "channel_flag": "0"},
            defaults | {"run_id": 3, "debug_flag": "1", "channel_flag": "1"},
            defaults
            | {
                "run_id": 4,
                "debug_flag": "1",
                "channel_flag": "1",
                "research_flag": "yes",
            },
        ],
        RUN_REQUESTS_SCHEMA,
    )
    expected = [
        (1, "rejected", None, 0, 0),
        (2, "published", CHANNEL_TABLE, 1, 1),
        (3, "scored", None, 0, 0),
        (4, "compared", None, 0, 0),
    ]
    for _ in range(2):
        assert (
            to_sorted_tuples(run_requests(requests, places, str(tmp_path / "reviews")))
            == expected
        )
    assert to_sorted_tuples(read_result(spark, places.destination, TOTAL_TABLE)) == [
        (1, 1.0, "planning")
    ]
    assert len(list(Path(places.snapshots).iterdir())) == 1
    assert (
        "score_value_Student"
        in spark.read.parquet(str(tmp_path / "reviews" / "request4" / "*")).columns
    )


def test_requests_load_shared_extract_once_and_match_individual_runs(
    spark, awkward_dir, tmp_path
):
    locations = Locations(
        desk.table_path(awkward_dir, "tickets"), str(tmp_path / "results")
    )
    defaults = {"anchor_date": ANCHOR, "lookback_days": 63, "interval_days": 7}
    overrides = {
        "run_id": 2,
        "developer": "other",
        "lookback_days": 30,
        "use_median": True,
        "alpha": 0.05,
    }
    rows = [
        defaults | {"run_id": 1},
        defaults | overrides,
        defaults | {"run_id": 3, "research_flag": "1"},
    ]
    with patch(
        "deskload.plans.requests.load_extract", side_effect=load_extract
    ) as load_spy:
        run_requests(
            create_dataframe(spark, rows, RUN_REQUESTS_SCHEMA),
            locations,
            str(tmp_path / "reviews"),
        )
    assert load_spy.call_count == 1
    extract = desk.load_status_extract(spark, awkward_dir)
    published = (
        read_result(spark, locations.destination, STATUS_TABLE)
        .filter("developer = 'other'")
        .drop("developer")
    )
    assert_same_rows(
        published, DenseScorer(Period(ANCHOR, 30)).score(extract, MEDIAN_STUDENT)
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "reviews/request3/*")),
        DenseScorer(PERIOD).compare(extract),
    )


def test_failed_runs_are_reported_without_blocking_other_runs(spark, tmp_path):
    create_dataframe(spark, TICKETS).drop("channel").write.parquet(
        str(tmp_path / "narrow")
    )
    (tmp_path / "reviews").write_text("a file where a folder should be")
    defaults = {"anchor_date": ANCHOR, "lookback_days": 63, "interval_days": 7}
    request_flags = [
        {"channel_flag": "1"},
        {"channel_flag": "1"},
        {"research_flag": "1"},
        {},
    ]
    requests = create_dataframe(
        spark,
        [defaults | flags | {"run_id": i} for i, flags in enumerate(request_flags)],
        RUN_REQUESTS_SCHEMA,
    )
    locations = Locations(str(tmp_path / "narrow"), str(tmp_path / "results"))
    report = to_sorted_tuples(
        run_requests(requests, locations, str(tmp_path / "reviews"))
    )
    assert report == [
        *((i, "failed", None, 0, 0) for i in range(3)),
        (3, "published", STATUS_TABLE, 4, 2),
    ]


def test_lookback_can_extend_before_minimum_date(spark):
    # The status scorer ignores partial intervals, so in the last two periods its intervals end before any ticket.
    periods = [(900_000, 100_000), (999_999, 100_000), (2**31 - 1, 1_000_000_000)]
    base_requests = [{"run_id": i, "anchor_date": ANCHOR} for i in range(3)]
    rows = [
        request | {"lookback_days": lookback, "interval_days": interval}
        for request, (lookback, interval) in zip(base_requests, periods)
    ]
    extract = extract_tickets(
        create_dataframe(spark, TICKETS[:2]), SparseScorer(PERIOD).keys
    )
    for scorer_cls, counts in ((SparseScorer, [2, 2, 2]), (DenseScorer, [2, 0, 0])):
        sweep_df = sweep_requests(
            create_dataframe(spark, rows, RUN_REQUESTS_SCHEMA),
            extract,
            scorer_cls(PERIOD),
        )
        assert to_sorted_tuples(sweep_df.select("run_id", "count_last_period")) == list(
            enumerate(counts)
        )
        assert [
            scorer_cls(Period(ANCHOR, *period)).score(extract).first().count_last_period
            for period in periods
        ] == counts


def test_multi_pass_sweep_includes_all_runs(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("deskload.plans.requests.RUNS_PER_PASS", 3)
    expected = run_sql(awkward_dir, scores_sql.CHANNEL_PARAMETER_SWEEP)
    assert_same_rows(scores.channel_parameter_sweep(spark, awkward_dir), expected)


def test_backfill_rerun_overwrites_only_requested_anchors(spark, tmp_path):
    week_before = ANCHOR - timedelta(weeks=1)
    backfill_anchors(
        extract_tickets(create_dataframe(spark, [ticket(1, ANCHOR)])),
        DenseScorer(PERIOD),
        3,
        str(tmp_path),
    )
    other_agent_extract = extract_tickets(
        create_dataframe(spark, [ticket(1, ANCHOR, assignee_id=2)])
    )
    backfilled_df = backfill_anchors(
        other_agent_extract, DenseScorer(Period(week_before)), 1, str(tmp_path)
    )
    expected = [(ANCHOR - timedelta(weeks=2), 1), (week_before, 2), (ANCHOR, 1)]
    assert (
        to_sorted_tuples(backfilled_df.select("anchor_date", "assignee_id")) == expected
    )


def test_history_backfill_is_idempotent(spark, tmp_path):
    scorer = SparseScorer(PERIOD)
    extract = extract_tickets(create_dataframe(spark, TICKETS), scorer.keys)
    first_run_rows = to_sorted_tuples(backfill_history(extract, scorer, str(tmp_path)))
    assert len(first_run_rows) == 3
    assert (
        to_sorted_tuples(backfill_history(extract, scorer, str(tmp_path)))
        == first_run_rows
    )
