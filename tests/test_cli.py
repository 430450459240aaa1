"""End-to-end tests for each CLI command."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from deskload import read_result
from deskload.cli import main
from deskload.plans.runs import TOTAL_TABLE
from tests.support import ticket, to_sorted_tuples, write_dataset

ANCHOR = date(2018, 4, 1)
MONDAY = date(2018, 4, 2)
GROUP = (1, "closed", "email")


@pytest.fixture
def run(spark, tmp_path):
    """Write a small dataset and return a CLI runner that expands ``@`` to the test's temp directory."""
    write_dataset(
        tmp_path,
        tickets=[
            ticket(1, ANCHOR),
            ticket(2, date(2018, 3, 20)),
            ticket(3, ANCHOR, status="open"),
        ],
        ticket_updates=[
            ticket(i, MONDAY, update_id=i, received_at=datetime(2018, 4, 4))
            for i in (4, 5)
        ],
        run_requests=[
            {
                "run_id": 1,
                "anchor_date": ANCHOR,
                "lookback_days": 63,
                "interval_days": 7,
            }
        ],
    )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        (
            "run --source @/tickets.parquet --anchor 2018-04-01 --channel --research --debug --snapshots @/saved",
            [(1, 1.0, 1.0, 2.0)],
        ),
        (
            "requests --source @/tickets.parquet --requests @/run_requests.parquet --destination @/to --reviews @/seen",
            [(1, "published", "score_result_status", 1, 1)],
        ),
        (
            "backfill --source @/tickets.parquet --anchor 2018-04-01 --anchors 3 --channel --folder @/job",
            [
                (date(2018, 3, 25), *GROUP, 1, 0.0, 0.0, 2),
                (ANCHOR, *GROUP, 1, 1.0, 0.0, 1),
            ],
        ),
        (
            "update counts --source @/tickets.parquet --updates @/ticket_updates.parquet --folder @/job",
            [
                (*GROUP, date(2018, 3, 19), 1),
                (*GROUP, date(2018, 3, 26), 1),
                (*GROUP, MONDAY, 2),
            ],
        ),
        (
            "live-tickets open-tickets --feed @/ticket_updates.parquet --stored @/tickets.parquet --folder @/job",
            [(1, 1, datetime(2018, 4, 1, 12))],
        ),
        (
            "live-scores --feed @/ticket_updates.parquet --anchor 2018-04-08 --channel --folder @/job",
            [(date(2018, 4, 8), *GROUP, 2, 0.0, 0.0, 2)],
        ),
        (
            "live-scores --feed @/ticket_updates.parquet --stored @/tickets.parquet --anchor 2018-04-08 --channel "
            "--folder @/job",
            [(date(2018, 4, 8), *GROUP, 2, 1.0, 0.0, 2)],
        ),
        (
            "live-alerts --feed @/ticket_updates.parquet --source @/tickets.parquet --anchor 2018-04-01 --folder @/job",
            [(*GROUP, MONDAY, 1.0, 2)],
        ),
        ("query assignee_total_channel --data @", [(1, 1.0)]),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_command_result(spark, run, tmp_path, line, expected):
    run(f"{line} --output @/out")
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "out"))) == expected


def test_run_publishes_totals_and_prints_detail(spark, run, tmp_path, capsys):
    run(
        "run --source @/tickets.parquet --anchor 2018-04-01 --channel --destination @/to --developer me"
    )
    assert to_sorted_tuples(read_result(spark, str(tmp_path / "to"), TOTAL_TABLE)) == [
        (1, 1.0, "me")
    ]
    assert "count_last_period" in capsys.readouterr().out


def test_run_applies_source_and_destination_format_options(run, tmp_path):
    source_args = "--source-option path=@/tickets.parquet"
    destination_args = (
        "--destination @/to --destination-format csv --destination-option sep=;"
    )
    run(
        f"run {source_args} {destination_args} --anchor 2018-04-01 --channel --developer me"
    )
    assert [
        part.read_text() for part in (tmp_path / "to" / TOTAL_TABLE).glob("part-*")
    ] == ["1;1.0;me\n"]


def test_replay_scores_csv_with_index_column(spark, run, tmp_path):
    # Synthetic CSV lines; the last one is deliberately truncated.
    lines = [
        ",id,created,updated,assignee_id,status",
        "0,5,2018-03-30,2018-03-31,7.0,closed",
        "1,6,2018-03-30",
    ]
    (tmp_path / "saved.csv").write_text("\r\n".join(lines))
    run("replay --saved @/saved.csv --anchor 2018-04-01 --load @/load --output @/out")
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "out"))) == [
        (7, "closed", 1, 0.0, 0.0, 2)
    ]
    assert (
        spark.read.parquet(str(tmp_path / "load" / "fate=quarantine")).first().line
        == lines[-1]
    )


def test_list_prints_query_descriptions(run, capsys):
    run("list")
    assert "idle_agents: Employed agents" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ("--alpha 95", "alpha must be"),
        ("--destination @/to", "developer tag"),
        ("--debug", "snapshot folder"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, options, message):
    with pytest.raises(SystemExit):
        run(f"run --source @/tickets.parquet --anchor 2018-04-01 {options}")
    assert message in capsys.readouterr().err
