"""Tests for result tables shared with other tools: appends to existing tables, schema mismatches and crash recovery."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from deskload import (
    Connector,
    InvalidParameters,
    SchemaMismatch,
    append_result,
    read_result,
    score_and_publish,
)
from deskload.plans.requests import run_requests
from deskload.plans.runs import CHANNEL_TABLE, STATUS_TABLE, TOTAL_TABLE, Locations
from deskload.sources.plain_table import PlainTable
from deskload.sources.schemas import RUN_REQUESTS_SCHEMA
from deskload.sources.storage import Folder
from tests.support import (
    SimulatedCrash,
    get_file_mtimes,
    create_dataframe,
    crash_on_nth_call,
    ticket,
    to_sorted_tuples,
    write_table,
)

ANCHOR = date(2018, 4, 1)
TOTALS_COLUMNS = ["assignee_id", "score_value", "developer"]
LEGACY_TABLE = pa.table(
    {"developer": ["legacy"] * 7, "score_value": [0.5] * 7, "assignee_id": range(7)}
)
LEGACY_AND_NEW_ROWS = sorted(
    [*((i, 0.5, "legacy") for i in range(7)), *((i, 2.0, "me") for i in range(49))]
)


@pytest.fixture
def publish(spark, tmp_path):
    source = write_table(
        tmp_path / "tickets.parquet",
        [ticket(i, ANCHOR, assignee_id=i) for i in range(49)],
    )
    return lambda destination, **options: score_and_publish(
        spark, source, destination, ANCHOR, 63, 7, "me", **options
    )


@pytest.fixture
def results(tmp_path):
    return tmp_path / "results"


def stored(spark, table_path: Path, columns):
    """Return a table's rows, asserting that deskload, Spark, PyArrow and DuckDB all read the same data."""
    rows = to_sorted_tuples(
        read_result(spark, str(table_path.parent), table_path.name).select(*columns)
    )
    assert (
        to_sorted_tuples(spark.read.parquet(str(table_path)).select(*columns)) == rows
    )
    assert to_sorted_tuples(pq.read_table(table_path).select(columns)) == rows
    assert (
        to_sorted_tuples(
            duckdb.sql(
                f"SELECT {', '.join(columns)} FROM '{table_path}/**/*.parquet'"
            ).fetchall()
        )
        == rows
    )
    return rows


@pytest.mark.parametrize(
    ("by_channel", "partitions"),
    [(False, []), (True, []), (True, ["developer", "assignee_id"])],
)
def test_both_jobs_preserve_existing_table_layout(
    spark, publish, results, by_channel, partitions
):
    pq.write_to_dataset(LEGACY_TABLE, results / TOTAL_TABLE, partition_cols=partitions)
    mtimes_before = get_file_mtimes(results)
    for _ in range(2):
        published = publish(str(results), by_channel=by_channel, run_id="night1")
        assert to_sorted_tuples(published.totals) == [(i, 2.0, "me") for i in range(49)]
    assert stored(spark, results / TOTAL_TABLE, TOTALS_COLUMNS) == LEGACY_AND_NEW_ROWS
    assert mtimes_before.items() <= get_file_mtimes(results).items()
    assert (
        len(
            {
                tuple(pq.read_schema(file).names)
                for file in (results / TOTAL_TABLE).rglob("*.parquet")
            }
        )
        == 1
    )

    publish(str(results), by_channel=by_channel, run_id="night2")
    assert len(stored(spark, results / TOTAL_TABLE, TOTALS_COLUMNS)) == 7 + 2 * 49
    assert (
        len(
            stored(
                spark,
                results / (CHANNEL_TABLE if by_channel else STATUS_TABLE),
                ["assignee_id"],
            )
        )
        == 2 * 49
    )


@pytest.mark.parametrize(
    "files",
    [
        {f"{TOTAL_TABLE}/a.parquet": LEGACY_TABLE.drop_columns("developer")},
        {
            f"{TOTAL_TABLE}/a.parquet": LEGACY_TABLE.rename_columns(
                ["developer", "score", "assignee_id"]
            )
        },
        {
            f"{TOTAL_TABLE}/a.parquet": LEGACY_TABLE.set_column(
                2, "assignee_id", [list("abcdefg")]
            )
        },
        {
            f"{TOTAL_TABLE}/assignee_id=ann/a.parquet": LEGACY_TABLE.drop_columns(
                "assignee_id"
            )
        },
        {
            f"{TOTAL_TABLE}/a": LEGACY_TABLE,
            f"{TOTAL_TABLE}/b": LEGACY_TABLE.append_column(
                "team", LEGACY_TABLE["developer"]
            ),
        },
        {
            f"{TOTAL_TABLE}/a": LEGACY_TABLE,
            f"{TOTAL_TABLE}/b": LEGACY_TABLE.set_column(
                1, "score_value", LEGACY_TABLE["developer"]
            ),
        },
        {f"{TOTAL_TABLE}/monday/a.parquet": LEGACY_TABLE},
        {
            f"{TOTAL_TABLE}/a.parquet": LEGACY_TABLE,
            f"{TOTAL_TABLE}/_spark_metadata/0": LEGACY_TABLE,
        },
        {
            f"{TOTAL_TABLE}/a.parquet": LEGACY_TABLE,
            f"{TOTAL_TABLE}/_delta_log/0": LEGACY_TABLE,
        },
        {TOTAL_TABLE: LEGACY_TABLE},
        {f"{CHANNEL_TABLE}/a.parquet": LEGACY_TABLE},
    ],
    ids="fewer renamed mistyped partition one-wider one-mistyped nested streamed logged single-file detail".split(),
)
def test_incompatible_table_is_rejected_before_any_write(publish, results, files):
    for name, table in files.items():
        (results / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, results / name)
    mtimes_before = get_file_mtimes(results)
    with pytest.raises(SchemaMismatch):
        publish(str(results), by_channel=True)
    assert get_file_mtimes(results) == mtimes_before


@pytest.mark.parametrize("file_format", ["csv", "orc"])
def test_connector_matches_columns_by_name(spark, publish, results, file_format):
    compatible, incompatible = (
        Connector(file_format, {"header": "true", "path": f"{results}/{x}/{{table}}"})
        for x in "ab"
    )
    legacy_df = spark.createDataFrame(LEGACY_TABLE)
    compatible.table(TOTAL_TABLE).append(legacy_df)
    publish(compatible, by_channel=True)
    assert (
        to_sorted_tuples(
            read_result(spark, compatible, TOTAL_TABLE, legacy_df.schema).select(
                *TOTALS_COLUMNS
            )
        )
        == LEGACY_AND_NEW_ROWS
    )

    incompatible.table(TOTAL_TABLE).append(
        legacy_df.withColumnRenamed("score_value", "score")
    )
    with pytest.raises(SchemaMismatch):
        publish(incompatible, by_channel=True)
    assert not (results / "b" / CHANNEL_TABLE).exists()


def outside(results_dir, file_format, **options):
    return Connector(
        file_format, {"header": "true", "path": f"{results_dir}/{{table}}", **options}
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
def test_file_connector_run_preserves_partitioning_and_is_idempotent(
    spark, publish, results, file_format
):
    destination = outside(results, file_format)
    legacy_df = spark.createDataFrame(LEGACY_TABLE)
    legacy_df.write.partitionBy("developer").save(
        str(results / TOTAL_TABLE), file_format, header=True
    )
    mtimes_before = get_file_mtimes(results)
    with crash_on_nth_call(PlainTable, "_finish", 2), pytest.raises(SimulatedCrash):
        publish(destination, by_channel=True, run_id="night1")
    for _ in range(2):
        published = publish(destination, by_channel=True, run_id="night1")
    assert to_sorted_tuples(published.totals) == [(i, 2.0, "me") for i in range(49)]
    assert (
        to_sorted_tuples(
            read_result(spark, destination, TOTAL_TABLE, legacy_df.schema).select(
                *TOTALS_COLUMNS
            )
        )
        == LEGACY_AND_NEW_ROWS
    )
    assert read_result(spark, destination, CHANNEL_TABLE).count() == 49
    assert mtimes_before.items() <= get_file_mtimes(results).items()


def test_reprocessed_requests_write_to_file_connector_exactly_once(
    spark, results, tmp_path
):
    locations = Locations(
        write_table(tmp_path / "tickets.parquet", [ticket(1, ANCHOR)]),
        outside(results, "csv"),
    )
    request = {
        "run_id": 1,
        "developer": "me",
        "anchor_date": ANCHOR,
        "lookback_days": 63,
        "interval_days": 7,
    }
    for _ in range(2):
        run_requests(
            create_dataframe(spark, [request], RUN_REQUESTS_SCHEMA),
            locations,
            str(tmp_path / "reviews"),
        )
    assert to_sorted_tuples(read_result(spark, locations.destination, TOTAL_TABLE)) == [
        ("1", "2.0", "me")
    ]


def test_connector_append_to_partitioned_table_is_visible_to_spark(spark, results):
    spark.range(1).selectExpr("id", "'old' AS developer").write.partitionBy(
        "developer"
    ).orc(str(results / "t"))
    append_result(spark.range(1, 2), outside(results, "orc"), "t", "me")
    assert to_sorted_tuples(spark.read.orc(str(results / "t"))) == [
        (0, "old"),
        (1, "me"),
    ]


@pytest.mark.parametrize(
    ("file_format", "options"),
    [
        ("csv", {}),
        ("CSV", {"header": "false", "sep": ";", "compression": "gzip"}),
        ("json", {}),
    ],
)
def test_text_format_append_round_trips_appended_rows(
    spark, results, file_format, options
):
    texts = [
        "two\r\nlines",
        "a\nb",
        "a\rb",
        'say "hi", twice;',
        "ends in,\\",
        "#1",
        "né 🙂",
        None,
    ]
    df = spark.createDataFrame(
        pa.table({"text": texts, "id": range(len(texts))})
    ).coalesce(1)
    destination = outside(results, file_format, **options)
    assert append_result(df.filter("false"), destination, "empty", "me").isEmpty()
    for table, developer in (("empty", "me"), ("new", "me"), ("new", None)):
        expected = [(text, i, developer) for i, text in enumerate(texts)]
        assert to_sorted_tuples(
            append_result(df, destination, table, developer)
        ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("header", ["developer,id", '"developer","id"'])
def test_appends_to_existing_csv_table_with_crlf_line_endings(spark, results, header):
    (results / "t").mkdir(parents=True)
    (results / "t" / "old.csv").write_bytes(f"{header}\r\nold,7\r\n".encode())
    append_result(spark.range(1), outside(results, "csv"), "t", "me")
    assert to_sorted_tuples(read_result(spark, outside(results, "csv"), "t")) == [
        ("me", "0"),
        ("old", "7"),
    ]


def test_json_table_allows_missing_columns_but_rejects_unknown_columns(spark, results):
    for table, line in {
        "sparse": '{"id": 7}',
        "renamed": '{"number": 7, "developer": "old"}',
    }.items():
        (results / table).mkdir(parents=True)
        (results / table / "old.json").write_text(line)
    append_result(spark.range(1), outside(results, "json"), "sparse", "me")
    assert to_sorted_tuples(
        spark.read.json(str(results / "sparse")).select("id", "developer")
    ) == [(0, "me"), (7, None)]
    with pytest.raises(SchemaMismatch):
        append_result(spark.range(1), outside(results, "json"), "renamed", "me")


def test_catalog_schema_mismatch_is_rejected_before_any_write(spark, publish):
    spark.sql("CREATE DATABASE clashing")
    spark.range(1).write.saveAsTable(f"clashing.{TOTAL_TABLE}")
    with pytest.raises(SchemaMismatch):
        publish("clashing", by_channel=True)
    assert not spark.catalog.tableExists(f"clashing.{CHANNEL_TABLE}")


@pytest.mark.parametrize(
    ("file_format", "stop"), [("parquet", "_commit"), ("orc", "_finish")]
)
def test_run_appends_to_existing_catalog_table_exactly_once(
    spark, publish, results, file_format, stop
):
    namespace = f"adopted_{file_format}"
    spark.sql(f"CREATE DATABASE {namespace}")
    spark.createDataFrame(LEGACY_TABLE).write.saveAsTable(
        f"{namespace}.{TOTAL_TABLE}", file_format, path=f"{results}/a b%20"
    )
    assert read_result(spark, namespace, TOTAL_TABLE).count() == 7
    with crash_on_nth_call(PlainTable, stop, 2), pytest.raises(SimulatedCrash):
        publish(namespace, by_channel=True, run_id="night1")
    for _ in range(2):
        published = publish(namespace, by_channel=True, run_id="night1")
    assert to_sorted_tuples(published.totals) == [(i, 2.0, "me") for i in range(49)]
    assert (
        to_sorted_tuples(
            read_result(spark, namespace, TOTAL_TABLE).select(*TOTALS_COLUMNS)
        )
        == LEGACY_AND_NEW_ROWS
    )

    publish(namespace, by_channel=True)
    assert [
        read_result(spark, namespace, table).count()
        for table in (CHANNEL_TABLE, TOTAL_TABLE)
    ] == [98, 7 + 98]


@pytest.mark.parametrize(
    "layout",
    [
        "parquet PARTITIONED BY (developer)",
        "orc CLUSTERED BY (assignee_id) INTO 2 BUCKETS",
        "json",
    ],
)
def test_catalog_table_requiring_spark_writer_rejects_run_id_before_any_write(
    spark, publish, layout
):
    namespace = f"managed_{layout.split()[0]}"
    spark.sql(f"CREATE DATABASE {namespace}")
    columns = "score_value DOUBLE, assignee_id BIGINT, developer STRING"
    spark.sql(f"CREATE TABLE {namespace}.{TOTAL_TABLE} ({columns}) USING {layout}")
    with pytest.raises(InvalidParameters, match="run id"):
        publish(namespace, by_channel=True, run_id="night1")
    assert not spark.catalog.tableExists(f"{namespace}.{CHANNEL_TABLE}")
    append_result(spark.createDataFrame(LEGACY_TABLE), namespace, TOTAL_TABLE, "me")
    assert to_sorted_tuples(
        read_result(spark, namespace, TOTAL_TABLE).select(*TOTALS_COLUMNS)
    ) == [(i, 0.5, "me") for i in range(7)]


@pytest.fixture
def database(spark, tmp_path):
    """Return a fake database connector (no path option) with schemas in ``<name>.ddl`` and rows in ``<name>.rows``."""

    class Writer(DataSourceWriter):
        def __init__(self, table):
            self.table = table

        def write(self, rows):
            with open(f"{self.table}.rows", "a") as file:
                file.writelines(json.dumps(row.asDict()) + "\n" for row in rows)
            return WriterCommitMessage()

    class Database(DataSource):
        def schema(self):
            return Path(f"{self.options['dbtable']}.ddl").read_text()

        def writer(self, schema, overwrite):
            return Writer(self.options["dbtable"])

    spark.dataSource.register(Database)
    return Connector("Database", {"dbtable": f"{tmp_path}/{{table}}"})


def test_database_write_validates_schema_first_and_uses_target_column_case(
    publish, database, tmp_path
):
    ddl_path = tmp_path / f"{TOTAL_TABLE}.ddl"
    ddl_path.write_text(
        "DEVELOPER STRING, SCORE_VALUE DECIMAL(19, 0), ASSIGNEE_ID BIGINT"
    )
    with pytest.raises(SchemaMismatch):
        publish(database, by_channel=True)
    with pytest.raises(InvalidParameters, match="run id"):
        publish(database, by_channel=True, run_id="night1")
    assert not list(tmp_path.glob("*.rows"))

    ddl_path.write_text(
        "DEVELOPER STRING, SCORE_VALUE DECIMAL(19, 4), ASSIGNEE_ID DECIMAL(19, 0)"
    )
    publish(database, by_channel=True)
    rows_by_table = {
        file.stem: list(map(json.loads, file.read_text().splitlines()))
        for file in tmp_path.glob("*.rows")
    }
    assert len(rows_by_table[CHANNEL_TABLE]) == len(rows_by_table[TOTAL_TABLE]) == 49
    assert {"DEVELOPER": "me", "SCORE_VALUE": 2.0, "ASSIGNEE_ID": 48} in rows_by_table[
        TOTAL_TABLE
    ]


@pytest.mark.parametrize(
    "step",
    range(1, 6),
    ids=["receipt", "first file", "second file", "last file", "closing"],
)
def test_retry_after_crash_at_any_rename_writes_exactly_once(spark, results, step):
    append_result(spark.range(90, 100), str(results), "t", "me")
    with crash_on_nth_call(Folder, "move", step), pytest.raises(SimulatedCrash):
        append_result(spark.range(0, 90, 1, 3), str(results), "t", "me", "night1")
    retry_df = append_result(
        spark.range(0, 90, 1, 2), str(results), "t", "me", "night1"
    )
    assert retry_df.count() == 90
    assert stored(spark, results / "t", ["id"]) == [(i,) for i in range(100)]


def test_interrupted_append_is_completed_by_next_append(spark, results):
    with crash_on_nth_call(Folder, "move", 3), pytest.raises(SimulatedCrash):
        append_result(spark.range(0, 90, 1, 3), str(results), "t", "me")
    assert append_result(spark.range(90, 100), str(results), "t", "me").count() == 10
    assert stored(spark, results / "t", ["id"]) == [(i,) for i in range(100)]


def test_runs_can_append_concurrently(spark, results):
    def append_batch(i):
        return append_result(
            spark.range(20 * i, 20 * i + 20, 1, 4), str(results), "t", "me", f"run{i}"
        ).count()

    with ThreadPoolExecutor(6) as pool:
        assert list(pool.map(append_batch, range(12))) == [20] * 12
    assert stored(spark, results / "t", ["id"]) == [(i,) for i in range(240)]


def test_append_handles_empty_results_and_special_partition_values(spark, results):
    spark.range(1).selectExpr("id", "'old' AS developer").write.partitionBy(
        "developer"
    ).parquet(str(results / "t"))
    assert append_result(spark.range(0), str(results), "t", "me").isEmpty()
    for developer in (None, "a/b=c {d}%20*"):
        assert to_sorted_tuples(
            append_result(spark.range(1), str(results), "t", developer)
        ) == [(0, developer)]
    assert read_result(spark, str(results), "t").count() == 3
    with pytest.raises(FileNotFoundError):
        read_result(spark, str(results), "missing")
