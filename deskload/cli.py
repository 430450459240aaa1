"""Command-line interface. See ``python -m deskload --help``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from deskload.config import (
    CENTRES,
    CHANNEL_FIELDS,
    FEED_COLUMNS,
    FINISHED_STATUSES,
    Estimator,
    InvalidParameters,
    Period,
)
from deskload.frames import SchemaMismatch
from deskload.plans.backfill import backfill_anchors
from deskload.plans.incremental import (
    TicketHistory,
    TicketStates,
    WeeklyCounts,
    WeeklyExtract,
)
from deskload.plans.replay import load_saved_lines
from deskload.plans.requests import run_requests
from deskload.plans.runs import (
    PUBLISHED,
    Locations,
    Run,
    choose_scorer,
    execute,
    load_extract,
    score_extract,
)
from deskload.queries.catalog import standard_queries
from deskload.session import build_session
from deskload.sources.connectors import Connector
from deskload.sources.saved_extracts import read_text_lines
from deskload.sources.schemas import RUN_REQUESTS_SCHEMA, TICKET_UPDATES_SCHEMA
from deskload.sources.storage import Folder
from deskload.sources.tables import Location, read_table, read_tickets, read_updates
from deskload.streaming.feeds import (
    union_with_stored_tickets,
    get_max_batch_bytes,
    read_feed,
)
from deskload.streaming.job import StreamJob
from deskload.streaming.scores import (
    LiveChannelScores,
    LiveStatusScores,
    OverloadAlerts,
)
from deskload.streaming.tickets import LiveDailyCounts, LiveExtract, LiveOpenTickets

MAINTAINED_TABLES = {
    "states": TicketStates,
    "history": TicketHistory,
    "extract": WeeklyExtract,
    "counts": WeeklyCounts,
}
TICKET_STREAMS = {
    "extract": LiveExtract,
    "daily-counts": LiveDailyCounts,
    "open-tickets": LiveOpenTickets,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, then write its result as Parquet or show the first rows."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("deskload").setLevel(logging.INFO)
    try:
        result_df = options.command(options)
    except (InvalidParameters, SchemaMismatch) as error:
        parser.error(str(error))
    if result_df is None:
        return
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _run_scoring(options: Namespace) -> DataFrame:
    """score one period and publish the scores"""
    mode_flags = {
        "by_channel": options.channel,
        "research": options.research,
        "debug": options.debug,
    }
    run = Run(
        *_build_scoring_params(options), developer=options.developer, **mode_flags
    )
    if run.mode == PUBLISHED and not run.developer:
        raise InvalidParameters("a publishing run needs a developer tag")
    return execute(build_session(), run, _build_locations(options), options.run_id).main


def _run_replay(options: Namespace) -> DataFrame:
    """score CSV extracts with a leading index column, quarantining malformed lines"""
    period, estimator = _build_scoring_params(options)
    scorer = choose_scorer(period, options.channel)
    lines_df = read_text_lines(build_session(), options.saved)
    load_result = load_saved_lines(lines_df, options.load, scorer.keys, options.strict)
    return score_extract(load_result.extract, scorer, estimator, options.research).main


def _run_requests(options: Namespace) -> DataFrame:
    """execute the runs listed in a request table"""
    requests_df = read_table(
        build_session(),
        options.requests,
        RUN_REQUESTS_SCHEMA,
        RUN_REQUESTS_SCHEMA.names,
    )
    return run_requests(requests_df, _build_locations(options), options.reviews)


def _run_backfill(options: Namespace) -> DataFrame:
    """backfill scores for past anchor dates"""
    run = Run(*_build_scoring_params(options), by_channel=options.channel)
    locations = Locations(
        _resolve_source(options),
        source_format=options.source_format,
        day_column=options.day_column,
    )
    extract_df = load_extract(build_session(), run, locations)
    return backfill_anchors(
        extract_df, run.scorer, options.anchors, options.folder, run.estimator
    )


def _run_update(options: Namespace) -> DataFrame:
    """incrementally update a stored table from the update feed"""
    spark = build_session()
    table = MAINTAINED_TABLES[options.table](spark, options.folder, options.buckets)
    return table.catch_up(
        _load_tickets(options),
        read_updates(spark, options.updates, options.source_format),
    )


def _run_live_tickets(options: Namespace) -> DataFrame:
    """stream the update feed into an extract or ticket counts"""
    return _run_streaming_job(
        TICKET_STREAMS[options.view](build_session(), options.folder),
        options,
        options.stored,
    )


def _run_live_scores(options: Namespace) -> DataFrame:
    """update scores from the streaming feed"""
    spark, (period, estimator) = build_session(), _build_scoring_params(options)
    scorer = choose_scorer(period, options.channel, FINISHED_STATUSES)
    if not options.channel:
        return _run_streaming_job(
            LiveStatusScores(spark, options.folder, scorer, estimator),
            options,
            options.stored,
        )
    job = LiveChannelScores(spark, options.folder, scorer, options.anchors, estimator)
    if options.stored:
        job.set_history(
            read_tickets(
                spark, Connector("parquet", {"path": options.stored}), scorer.keys
            )
        )
    return _run_streaming_job(job, options)


def _run_live_alerts(options: Namespace) -> DataFrame:
    """raise alerts when weekly counts exceed their upper bounds"""
    job = OverloadAlerts(
        build_session(), options.folder, first_week=options.anchor + timedelta(days=1)
    )
    job.set_baseline(_load_tickets(options))
    return _run_streaming_job(job, options)


def _run_query(options: Namespace) -> DataFrame:
    """run a standard query on a data folder"""
    return standard_queries()[options.name](build_session(), options.data)


def _list_queries(options: Namespace) -> None:
    """list the standard queries"""
    for name, query in standard_queries().items():
        print(f"{name}: {query.__doc__}")


def _run_streaming_job(
    job: StreamJob, options: Namespace, stored_path: str | None = None
) -> DataFrame:
    if Folder(job.spark, options.feed).is_file():
        feed = job.replay(options.feed, TICKET_UPDATES_SCHEMA, FEED_COLUMNS)
    else:
        max_bytes = None if options.files_per_batch else get_max_batch_bytes(job.spark)
        feed = read_feed(
            job.spark,
            options.feed,
            TICKET_UPDATES_SCHEMA,
            options.files_per_batch,
            max_bytes,
        )
    return job.run(
        union_with_stored_tickets(feed, stored_path) if stored_path else feed,
        options.every,
    )


def _build_scoring_params(options: Namespace) -> tuple[Period, Estimator]:
    period = Period(options.anchor, options.lookback_days, options.interval_days)
    return period, Estimator(options.centre, options.alpha)


def _build_locations(options: Namespace) -> Locations:
    destination = options.destination
    if options.destination_format or options.destination_option:
        path_template = destination and f"{destination}/{{table}}"
        destination = _build_connector(
            options.destination_format, options.destination_option, path_template
        )
    return Locations(
        _resolve_source(options),
        destination,
        options.snapshots,
        options.source_format,
        day_column=options.day_column,
    )


def _resolve_source(options: Namespace) -> Location:
    if options.source_option:
        return _build_connector(
            options.source_format, options.source_option, options.source
        )
    if not options.source:
        raise InvalidParameters(
            "name the ticket table with --source or --source-option"
        )
    return options.source


def _build_connector(
    file_format: str, settings: list[tuple[str, str]], path: str | None
) -> Connector:
    return Connector(file_format, dict(settings) | ({"path": path} if path else {}))


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _load_tickets(options: Namespace) -> DataFrame:
    return read_tickets(
        build_session(), _resolve_source(options), CHANNEL_FIELDS, options.source_format
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="deskload", description="Score the workload of support agents."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=handler.__doc__)
        command.set_defaults(command=handler)
        for add_options in option_groups:
            add_options(command)
        return command

    run = add_command(
        "run",
        _run_scoring,
        _add_source_options,
        _add_scoring_options,
        _add_publishing_options,
        _add_output_option,
    )
    run.add_argument("--developer", help="the tag of the published rows")
    run.add_argument(
        "--run-id",
        help="publish at most once under this id, so that the run can be restarted",
    )
    run.add_argument(
        "--research",
        action="store_true",
        help="compare three estimators and publish nothing",
    )
    run.add_argument(
        "--debug", action="store_true", help="read a saved extract and publish nothing"
    )

    replay = add_command(
        "replay", _run_replay, _add_scoring_options, _add_output_option
    )
    replay.add_argument(
        "--saved", required=True, help="a CSV file, or a folder of them"
    )
    replay.add_argument(
        "--load",
        required=True,
        help="a new folder for the typed rows and the quarantined lines",
    )
    replay.add_argument(
        "--research", action="store_true", help="compare three estimators"
    )
    replay.add_argument(
        "--strict", action="store_true", help="fail on a malformed date"
    )

    requests = add_command(
        "requests",
        _run_requests,
        _add_source_options,
        _add_publishing_options,
        _add_output_option,
    )
    requests.add_argument(
        "--requests",
        required=True,
        help="the table of requests: a path or a catalog name",
    )
    requests.add_argument(
        "--reviews",
        required=True,
        help="the folder for the results of unpublished runs",
    )

    backfill = add_command(
        "backfill",
        _run_backfill,
        _add_source_options,
        _add_scoring_options,
        _add_folder_option,
        _add_output_option,
    )
    backfill.add_argument(
        "--anchors",
        type=int,
        required=True,
        help="how many intervals to score, up to the anchor",
    )

    update = add_command(
        "update",
        _run_update,
        _add_source_options,
        _add_folder_option,
        _add_output_option,
    )
    update.add_argument("table", choices=MAINTAINED_TABLES)
    update.add_argument(
        "--updates", required=True, help="the stored feed: a path or a catalog name"
    )
    update.add_argument(
        "--buckets", type=int, help="for a new table, into how many buckets to store it"
    )

    streaming_options = (_add_feed_options, _add_folder_option, _add_output_option)
    tickets = add_command(
        "live-tickets", _run_live_tickets, _add_stored_option, *streaming_options
    )
    tickets.add_argument("view", choices=TICKET_STREAMS)

    scores = add_command(
        "live-scores",
        _run_live_scores,
        _add_scoring_options,
        _add_stored_option,
        *streaming_options,
    )
    scores.add_argument(
        "--anchors",
        type=int,
        default=1,
        help="with --channel, how many intervals to score",
    )

    alerts = add_command(
        "live-alerts", _run_live_alerts, _add_source_options, *streaming_options
    )
    alerts.add_argument(
        "--anchor",
        type=date.fromisoformat,
        required=True,
        help="the Sunday that ends the history",
    )

    query = add_command("query", _run_query, _add_output_option)
    query.add_argument("name", choices=standard_queries(), metavar="name")
    query.add_argument(
        "--data",
        required=True,
        help="the folder that holds each table as <name>.parquet",
    )

    add_command("list", _list_queries)
    return parser


def _add_source_options(command: ArgumentParser) -> None:
    command.add_argument("--source", help="the ticket table: a path or a catalog name")
    command.add_argument("--source-format", default=Locations.source_format)
    _add_settings_option(command, "--source-option", "an option of the source's format")
    command.add_argument(
        "--day-column",
        help="the column by which the source is partitioned into days of updated_at",
    )


def _add_settings_option(command: ArgumentParser, flag: str, help_text: str) -> None:
    command.add_argument(
        flag,
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _add_scoring_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--anchor",
        type=date.fromisoformat,
        required=True,
        help="the day to score, as yyyy-mm-dd",
    )
    command.add_argument("--lookback-days", type=int, default=Period.lookback_days)
    command.add_argument("--interval-days", type=int, default=Period.interval_days)
    command.add_argument("--centre", choices=CENTRES, default=Estimator.centre)
    command.add_argument(
        "--alpha", type=float, help="use a Student band at this significance level"
    )
    command.add_argument(
        "--channel", action="store_true", help="score by status and channel"
    )


def _add_publishing_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--destination", help="the result tables' folder or catalog namespace"
    )
    command.add_argument(
        "--destination-format", help="append through this Spark data source"
    )
    _add_settings_option(
        command,
        "--destination-option",
        "an option of that format; {table} stands for each table's name",
    )
    command.add_argument(
        "--snapshots", help="the folder of saved extracts for debug runs"
    )


def _add_feed_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--feed",
        required=True,
        help="the folder in which Parquet files arrive, or one such file",
    )
    command.add_argument(
        "--files-per-batch", type=int, help="by default as many as hold 512 MB per core"
    )
    command.add_argument(
        "--every", help="keep running, with a batch this often ('1 minute')"
    )


def _add_stored_option(command: ArgumentParser) -> None:
    command.add_argument("--stored", help="the path of Parquet tickets to start from")


def _add_folder_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--folder", required=True, help="where the job keeps its tables from run to run"
    )


def _add_output_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", help="save the result as Parquet in this new folder"
    )
