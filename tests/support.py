"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from datetime import date, datetime, time
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from deskload.sources import schemas

TABLE_SCHEMAS = {
    "tickets": schemas.TICKETS_SCHEMA,
    "ticket_updates": schemas.TICKET_UPDATES_SCHEMA,
    "saved_status_rows": schemas.SAVED_ROWS_SCHEMA,
    "saved_channel_lines": schemas.SAVED_LINES_SCHEMA,
    "agents": schemas.AGENTS_SCHEMA,
    "run_requests": schemas.RUN_REQUESTS_SCHEMA,
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_on_nth_call(target, method_name: str, call_number: int):
    """Return a context manager that makes the nth call to a method raise ``SimulatedCrash`` instead of running."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    return patch.object(target, method_name, wrapper)


def ticket(id, day, assignee_id=1, status="closed", channel="email", **overrides):
    """Build a ticket row created and updated at noon on ``day``. A datetime or ``None`` is used as is."""
    timestamp = datetime.combine(day, time(12)) if type(day) is date else day
    row = {"id": id, "created_at": timestamp, "updated_at": timestamp}
    return {
        **row,
        "assignee_id": assignee_id,
        "status": status,
        "channel": channel,
        **overrides,
    }


def create_dataframe(spark, rows, schema=schemas.TICKETS_SCHEMA):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_table(path, rows, schema=schemas.TICKETS_SCHEMA) -> str:
    """Write dicts to a single Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def write_dataset(folder, **tables) -> str:
    """Write one Parquet file per table to ``folder``. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_table(Path(folder) / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def run_sql(data_dir, statement) -> pa.Table:
    """Run a DuckDB query with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(statement))


def to_sorted_tuples(result) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples in a canonical order."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    rows = (
        zip(*(column.to_pylist() for column in table.columns))
        if isinstance(table, pa.Table)
        else map(tuple, table)
    )
    return sorted(
        rows,
        key=lambda row: [
            (v is None, round(v, 6) if isinstance(v, float) else v) for v in row
        ],
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that two results are equal as multisets of rows, with a float tolerance of 1e-9."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"


def get_formatted_plan(df) -> str:
    """Return the physical plan of a DataFrame, as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def find_shuffled_scan_paths(df) -> list[str]:
    """Return the paths of Parquet scans that feed an Exchange in the DataFrame's physical plan."""

    def collect_paths(node, is_shuffled):
        if node.nodeName().startswith("Scan parquet"):
            return (
                [node.relation().location().rootPaths().toString()]
                if is_shuffled
                else []
            )
        children = [node.children().apply(i) for i in range(node.children().size())]
        return [
            path
            for child in children
            for path in collect_paths(
                child, is_shuffled or "Exchange" in node.nodeName()
            )
        ]

    plan = df._jdf.queryExecution().executedPlan()
    return collect_paths(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan, False
    )


def get_file_mtimes(folder) -> dict[str, int]:
    """Map each file under ``folder`` to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
