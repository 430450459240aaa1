"""Tests for source readers, CSV I/O, the result sink and stored tables."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime
from itertools import accumulate
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from deskload import (
    Connector,
    InvalidParameters,
    Period,
    SchemaMismatch,
    append_result,
    read_result,
    read_tickets,
)
from deskload.plans.replay import load_saved_lines, load_saved_rows
from deskload.plans.validation import validate_tickets
from deskload.sources.buckets import BucketSpec
from deskload.sources.commits import CommitLog
from deskload.sources.csv_files import read_csv, write_csv
from deskload.sources.saved_extracts import parse_saved_lines
from deskload.sources.schemas import SAVED_ROWS_SCHEMA, TICKETS_SCHEMA
from deskload.sources.sorted_table import SortedTable
from deskload.sources.storage import Folder, work_folder
from deskload.sources.stored import DatePartitionedTable, KeyedTable
from deskload.sources.tables import create_local_dataframe
from tests.support import (
    SimulatedCrash,
    get_file_mtimes,
    create_dataframe,
    find_shuffled_scan_paths,
    crash_on_nth_call,
    ticket,
    to_sorted_tuples,
)

DAY = date(2018, 3, 28)
KEY_VALUE_SCHEMA = "k BIGINT, v STRING"


def generate_csv_edge_cases(count):
    """Generate random strings from characters that CSV readers and writers tend to mishandle."""
    rng, alphabet = Random(1), ',,""\\\r\n \t#a\0\x1a\ufeff\uffff\u2028é\U0001f64f'
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(count)]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv", "catalog"])
def test_read_tickets_is_consistent_across_formats(spark, tmp_path, file_format):
    rows = [
        ticket(2**40, datetime(2018, 4, 1, 23, 59, 59, 999_999), subject=' a,"b"\n'),
        ticket(None, None),
    ]
    tickets = create_dataframe(spark, rows)
    source = str(tmp_path / "tickets")
    if file_format == "catalog":
        source = "stored_tickets"
        tickets.write.saveAsTable(source)
    elif file_format == "csv":
        write_csv(tickets, source)
    else:
        tickets.write.save(
            source, file_format, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        )
    loaded_df = read_tickets(spark, source, ["assignee_id"], file_format)
    assert loaded_df.schema == TICKETS_SCHEMA
    assert to_sorted_tuples(loaded_df) == to_sorted_tuples(tickets)


def test_read_tickets_casts_int_and_zoned_timestamp_to_declared_types(spark, tmp_path):
    select_exprs = [
        "INT(id) AS id",
        "created_at",
        "TIMESTAMP(updated_at) AS updated_at",
        "status",
        "'x' AS own_field",
    ]
    create_dataframe(spark, [ticket(1, DAY)]).selectExpr(*select_exprs).write.parquet(
        str(tmp_path / "t")
    )
    loaded_df = read_tickets(spark, str(tmp_path / "t"), ["own_field"])
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        "bigint",
        "timestamp_ntz",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert loaded_df.first().updated_at == datetime(2018, 3, 28, 12)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = generate_csv_edge_cases(3000)
    df = create_local_dataframe(
        spark,
        list(zip(range(3000), texts, texts[::-1])),
        "id BIGINT, a STRING, b STRING",
    )
    write_csv(df, str(tmp_path / "csv"))
    assert to_sorted_tuples(
        read_csv(spark, str(tmp_path / "csv"), df.schema)
    ) == to_sorted_tuples(df)
    assert all(
        part.read_bytes().startswith(b"id,a,b\n")
        for part in (tmp_path / "csv").glob("part-*")
    )


def test_parse_saved_lines_round_trips_python_csv_output(spark):
    texts, lines = generate_csv_edge_cases(3000), []
    for i, (status, channel) in enumerate(zip(texts, texts[::-1])):
        buffer = io.StringIO()
        csv.writer(buffer).writerow([texts[i - 1], i, "", DAY, "7.0", status, channel])
        lines.append((buffer.getvalue().removesuffix("\r\n"),))
    parsed_df = parse_saved_lines(
        create_local_dataframe(spark, lines, "line STRING")
    ).drop("line")
    assert to_sorted_tuples(parsed_df) == [
        ("ok", i, None, DAY, 7, *pair) for i, pair in enumerate(zip(texts, texts[::-1]))
    ]


# Synthetic test data that simulates a hand-edited CSV extract.
EDITED_LINES = [
    (1, ",id,created,updated,assignee_id,status,channel"),
    (2, "0,5,2018-03-28,2018-03-28,7,closed,email"),
    (3, "1,#5,2018-03-28,28.03.2018,7,closed,email"),
    (4, "2,5"),
    (5, "3,5,2018-03-28,2018-02-30,7,closed,email"),
]


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    result = load_saved_lines(
        create_local_dataframe(spark, EDITED_LINES, "line_id BIGINT, line STRING"),
        str(tmp_path / "load"),
    )
    assert to_sorted_tuples(result.extract) == [(5, DAY, DAY, 7, "closed", "email")]
    verdicts = ["bad_id", "bad_shape", "bad_date"]
    assert to_sorted_tuples(result.quarantine) == [
        (*line, verdict) for line, verdict in zip(EDITED_LINES[2:], verdicts)
    ]
    assert pq.read_table(tmp_path / "load" / "fate=typed").num_rows == 1


def test_strict_load_fails_only_on_malformed_date(spark, tmp_path):
    lines_df = create_local_dataframe(
        spark, EDITED_LINES, "line_id BIGINT, line STRING"
    )
    assert (
        load_saved_lines(
            lines_df.filter("line_id < 5"), str(tmp_path / "a"), strict=True
        ).extract.count()
        == 1
    )
    with pytest.raises(PySparkException, match="2018-02-30"):
        load_saved_lines(lines_df, str(tmp_path / "b"), strict=True)


def test_malformed_saved_dates_are_counted(spark, caplog):
    rows = [{"id": 1, "updated": text} for text in ("2018-03-28", None, "NaT", "")]
    result = load_saved_rows(create_dataframe(spark, rows, SAVED_ROWS_SCHEMA))
    assert (result.malformed_rows, result.extract.count()) == (2, 4)
    assert "2 saved rows" in caplog.text
    with pytest.raises(ValueError, match="2 saved rows"):
        load_saved_rows(create_dataframe(spark, rows, SAVED_ROWS_SCHEMA), strict=True)


def test_validation_quarantines_invalid_rows_with_all_columns(spark, tmp_path):
    invalid_rows = [
        ticket(1, DAY, status=" SOLVED"),
        ticket(None, DAY),
        ticket(3, DAY, assignee_id=None),
        ticket(4, None),
    ]
    other_rows = [
        ticket(5, DAY),
        ticket(6, DAY, channel=None),
        ticket(None, DAY, status="open"),
    ]
    validate_tickets(
        create_dataframe(spark, invalid_rows + other_rows),
        Period(DAY),
        str(tmp_path / "q"),
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "q"))
    assert to_sorted_tuples(quarantine_df.drop("verdict")) == to_sorted_tuples(
        create_dataframe(spark, invalid_rows)
    )
    assert to_sorted_tuples(quarantine_df.select("verdict")) == [
        ("no_assignee",),
        ("no_date",),
        ("no_id",),
        ("odd_status",),
    ]
    with pytest.raises(SchemaMismatch):
        validate_tickets(
            quarantine_df.selectExpr("STRING(id) AS id", "* EXCEPT (id)"),
            Period(DAY),
            str(tmp_path / "r"),
        )
    assert not (tmp_path / "r").exists()


@pytest.mark.parametrize("in_catalog", [False, True])
def test_append_normalizes_types_and_preserves_existing_rows(
    spark, tmp_path, in_catalog
):
    destination = "default" if in_catalog else str(tmp_path)
    result_df = spark.sql(
        "SELECT 1Y AS a, 1.5F AS b, true AS c, 2.50BD AS d, DATE(NULL) AS e, '' AS f, array(1) AS g"
    )
    append_result(result_df, destination, "mixed", "first")
    appended_df = append_result(result_df, destination, "mixed", None)
    expected_values = (1, 1.5, "true", "2.50", None, "", "[1]")
    stored_df = read_result(spark, destination, "mixed")
    assert [dtype for _, dtype in stored_df.dtypes] == ["bigint", "double"] + [
        "string"
    ] * 6
    assert to_sorted_tuples(stored_df) == [
        (*expected_values, "first"),
        (*expected_values, None),
    ]
    assert to_sorted_tuples(appended_df) == [(*expected_values, None)]


def test_append_rejects_schema_mismatch_and_unsafe_table_names(spark, tmp_path):
    append_result(spark.range(2), str(tmp_path), "t", "me")
    with pytest.raises(SchemaMismatch):
        append_result(
            spark.range(2).selectExpr("STRING(id) AS id"), str(tmp_path), "t", "me"
        )
    with pytest.raises(InvalidParameters):
        append_result(spark.range(2), str(tmp_path), "../t", "me")
    assert read_result(spark, str(tmp_path), "t").count() == 2


@pytest.mark.parametrize("run_id", [None, "r1"])
def test_append_is_atomic_and_retry_commits_exactly_once(spark, tmp_path, run_id):
    df = spark.range(0, 100, 1, 4)
    append_result(spark.range(100, 101), str(tmp_path), "t", "me")
    with crash_on_nth_call(Folder, "touch", 1), pytest.raises(SimulatedCrash):
        append_result(df, str(tmp_path), "t", "me", run_id)
    assert to_sorted_tuples(read_result(spark, str(tmp_path), "t")) == [(100, "me")]
    mtimes_before_retry = get_file_mtimes(tmp_path)
    append_result(df, str(tmp_path), "t", "me", run_id)
    assert to_sorted_tuples(read_result(spark, str(tmp_path), "t")) == [
        (i, "me") for i in range(101)
    ]
    assert mtimes_before_retry.items() <= get_file_mtimes(tmp_path).items()


@pytest.mark.parametrize(
    "options", [("json", {}), ("csv", {"header": "true", "sep": "|"}), ("orc", {})]
)
def test_connector_forwards_options_and_read_detects_missing_column(
    spark, tmp_path, options
):
    file_format, options = options
    common_options = {
        "timestampNTZFormat": "HH'h' dd.MM.yyyy",
        "path": f"{tmp_path}/{{table}}",
    }
    connector = Connector(file_format, options | common_options)
    tickets = create_dataframe(spark, [ticket(1, DAY)])
    connector.table("whole").append(tickets)
    assert to_sorted_tuples(
        read_tickets(spark, connector.table("whole"), ["channel"])
    ) == to_sorted_tuples(tickets)
    connector.table("narrow").append(
        tickets.select(*TICKETS_SCHEMA.names[: TICKETS_SCHEMA.names.index("channel")])
    )
    with pytest.raises(SchemaMismatch, match="channel"):
        read_tickets(spark, connector.table("narrow"), ["channel"])


def test_text_source_column_validation_reads_single_split(spark, tmp_path, configure):
    create_dataframe(
        spark, [ticket(i, date(2018, 3, 28)) for i in range(24)]
    ).repartition(12).write.json(str(tmp_path / "t"))
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "columns")
    try:
        tickets = read_tickets(spark, str(tmp_path / "t"), ["channel"], "json")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("columns")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert [tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids] == [1]
    assert tickets.rdd.getNumPartitions() > 1


def test_text_source_without_complete_rows_is_rejected_only_for_missing_column(
    spark, tmp_path
):
    df = create_dataframe(
        spark, [ticket(1, date(2018, 3, 28), channel=None), ticket(None, None)] * 2
    )
    for name, source_df in {
        "nulls": df,
        "empty": df.filter("false"),
        "narrow": df.drop("channel"),
    }.items():
        source_df.write.json(str(tmp_path / name), ignoreNullFields=False)
    for name, expected_count in {"nulls": 4, "empty": 0}.items():
        assert (
            read_tickets(spark, str(tmp_path / name), ["channel"], "json").count()
            == expected_count
        )
    with pytest.raises(SchemaMismatch, match="channel"):
        read_tickets(spark, str(tmp_path / "narrow"), ["channel"], "json")


def test_connector_substitutes_table_placeholder_and_hides_secrets_in_repr():
    # Dummy password, used only by this test.
    connector = Connector("jdbc", {"dbtable": "scores.{table}", "password": "made-up"})
    assert connector.table("totals").options == {
        "dbtable": "scores.totals",
        "password": "made-up",
    }
    assert "made-up" not in repr(connector)
    with pytest.raises(InvalidParameters):
        Connector("csv", {"path": "/one/folder"}).table("totals")


def test_partial_commit_is_ignored_and_not_deleted(spark, tmp_path):
    def crash_mid_write(path):
        Path(path).mkdir()
        (Path(path) / "half").touch()
        raise SimulatedCrash

    log = CommitLog(spark, str(tmp_path))
    with pytest.raises(SimulatedCrash):
        log.commit("a", crash_mid_write)
    assert log.commits() == []
    path = log.commit("a", lambda path: None)
    assert log.commit("a", crash_mid_write) == path
    assert [
        partial_file.parent != Path(path) for partial_file in tmp_path.glob("*/half")
    ] == [True]


def test_keyed_table_matches_dict_after_upserts_and_compaction(spark, tmp_path):
    rng, expected = Random(2), {}
    for step in range(6):
        changes = {key: f"{step}" for key in rng.sample([None, *range(9)], 4)}
        expected |= changes
        table = KeyedTable(spark, str(tmp_path), ["k"], max_pending=2)
        table.upsert(
            create_local_dataframe(spark, changes.items(), KEY_VALUE_SCHEMA),
            f"step{step}",
        )
    table.upsert(
        create_local_dataframe(spark, [(0, "replayed")], KEY_VALUE_SCHEMA), "step1"
    )
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(expected.items())
    assert len(table.superseded()) == 6


def test_keyed_table_looks_up_current_rows_by_any_column_and_by_bucket_without_shuffle(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["k"],
        buckets=BucketSpec(spark, str(tmp_path), "k", 3),
        live="k != 4",
    )
    table.upsert(create_local_dataframe(spark, [], KEY_VALUE_SCHEMA))
    table.upsert(
        create_local_dataframe(
            spark, [(1, None), (2, None), (3, "a"), (4, None)], KEY_VALUE_SCHEMA
        )
    )
    table.upsert(create_local_dataframe(spark, [(2, "b"), (3, None)], KEY_VALUE_SCHEMA))
    assert to_sorted_tuples(
        table.matching(create_local_dataframe(spark, [(None,)], "v STRING"))
    ) == [(1, None), (3, None)]
    matched_df = table.matching(
        create_local_dataframe(spark, [(2,), (2,), (4,), (9,)], "k BIGINT")
    )
    assert find_shuffled_scan_paths(matched_df) == []
    assert to_sorted_tuples(matched_df) == [(2, "b")]


def test_bucket_count_is_determined_by_first_input_size(spark, tmp_path, monkeypatch):
    spark.range(0, 5_000, 1, 1).write.parquet(str(tmp_path / "input"))
    [file] = (tmp_path / "input").glob("part-*")
    expected_buckets = spark.sparkContext.defaultParallelism + 5
    monkeypatch.setattr(
        "deskload.sources.buckets.INPUT_BYTES_PER_BUCKET",
        file.stat().st_size // expected_buckets,
    )
    for df in (spark.read.parquet(str(tmp_path / "input")), spark.range(1)):
        assert (
            BucketSpec(spark, str(tmp_path / "table"), "id")
            .deal(df)
            .rdd.getNumPartitions()
            == expected_buckets
        )


def test_reader_sees_later_writes_from_another_instance(spark, tmp_path):
    writer, reader = (KeyedTable(spark, str(tmp_path), ["k"]) for _ in range(2))
    for value in ("first", "second"):
        writer.upsert(create_local_dataframe(spark, [(1, value)], KEY_VALUE_SCHEMA))
        assert to_sorted_tuples(reader.read()) == [(1, value)]


def test_date_partitioned_table_overwrites_only_specified_partitions(spark, tmp_path):
    first, second, third = (date(2018, 3, day) for day in (4, 11, 18))
    table = DatePartitionedTable(spark, str(tmp_path), "day")
    schema = "day DATE, v STRING"
    table.replace(
        create_local_dataframe(
            spark, [(first, "old"), (second, "old"), (third, "old")], schema
        ),
        [first, second, third],
    )
    table.replace(
        create_local_dataframe(spark, [(second, "new")], schema), [second, third]
    )
    assert to_sorted_tuples(table.read()) == [(first, "old"), (second, "new")]


@pytest.mark.parametrize(("repeatable", "tasks"), [(False, 16), (True, 1)])
def test_sorted_table_numbers_rows_across_files(
    spark, configure, tmp_path, repeatable, tasks
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(3)
    keys = [None] * 500 + [50] * 900 + [rng.randrange(100) for _ in range(600)]
    rng.shuffle(keys)
    df = create_local_dataframe(
        spark, [(key, key or 0) for key in keys], "k BIGINT, weight BIGINT"
    ).repartition(tasks)
    table = SortedTable.write(df, ["k"], str(tmp_path / "sorted"), repeatable)

    sorted_keys = sorted(keys, key=lambda key: -1 if key is None else key)
    keys_per_file = [
        pq.read_table(part)["k"].to_pylist()
        for part in sorted((tmp_path / "sorted").glob("part-*"))
    ]
    assert sum(keys_per_file, []) == sorted_keys
    assert max(map(len, keys_per_file)) < 500

    assert to_sorted_tuples(table.numbered().drop("weight")) == list(
        enumerate(sorted_keys, 1)
    )
    assert to_sorted_tuples(table.ranked().drop("weight")) == [
        (sorted_keys.index(key) + 1, key) for key in sorted_keys
    ]
    totals_df = table.running_total("weight").select("running_total")
    assert to_sorted_tuples(totals_df) == [
        (total,) for total in accumulate(key or 0 for key in sorted_keys)
    ]


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first = work_folder(spark, "x")
    second = work_folder(spark, "x")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_work_folder_requires_checkpoint_dir_on_cluster(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(cluster_session, "x")
