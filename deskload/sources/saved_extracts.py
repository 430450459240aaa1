"""CSV extracts: create and reuse snapshots, and parse manually edited files."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from deskload.config import CHANNEL_FIELDS
from deskload.frames import with_columns, require_columns
from deskload.functions.dates import parse_iso_date
from deskload.functions.literals import literal
from deskload.sources.commits import CommitLog
from deskload.sources.csv_files import CSV_DIALECT, read_csv, write_csv
from deskload.sources.schemas import BIGINT, DATE, build_extract_schema

OK = "ok"
HEADER = "header"
BAD_SHAPE = "bad_shape"
BAD_ID = "bad_id"
BAD_DATE = "bad_date"

# One RFC 4180 field, quoted or unquoted. Possessive quantifiers keep matching linear in the length of the line.
QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
CSV_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|[^",\r\n]*+)'
# An id with an optional ".0" suffix, added by tools that load integer columns containing nulls as floats.
SAVED_ID_PATTERN = r"\A[0-9]{1,18}(?:\.0)?\z"
# The character that Spark's from_csv treats as the end of input.
PARSER_EOF_CHAR = "\uffff"


def get_or_create_snapshot(
    spark: SparkSession,
    folder: str,
    fields: Sequence[str],
    make_extract: Callable[[], DataFrame],
) -> DataFrame:
    """Return the snapshot for ``fields`` from ``folder``, calling ``make_extract`` only if none exists yet.

    Snapshots are never refreshed, and partially written ones are ignored.
    """
    schema = build_extract_schema(fields)
    path = CommitLog(spark, folder).commit(
        ".".join(fields), lambda path: write_csv(make_extract(), path)
    )
    return read_csv(spark, path, schema)


def parse_saved_dates(df: DataFrame) -> DataFrame:
    """Parse ``updated``, and ``created`` if present, from strings into dates.

    Anything but a valid date in exact yyyy-MM-dd format becomes null. ``malformed`` flags the rows whose ``updated``
    failed to parse.
    """
    require_columns(df, ["updated"])
    date_exprs = {
        name: parse_iso_date(name)
        for name in ("created", "updated")
        if name in df.columns
    }
    parsed_df = with_columns(df, malformed="updated IS NOT NULL", **date_exprs)
    return with_columns(parsed_df, malformed="malformed AND updated IS NULL")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read saved CSV files as raw lines, each with a unique ``line_id``."""
    return spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS line_id", "value AS line"
    )


def parse_saved_lines(
    lines_df: DataFrame, fields: Sequence[str] = CHANNEL_FIELDS, strict: bool = False
) -> DataFrame:
    """Validate each raw ``line``, adding a ``verdict`` and the typed extract columns, which are null unless it is 'ok'.

    A line contains a row index, which is ignored, then ``id, created, updated`` and ``fields``. Empty fields are null
    and whitespace is not trimmed. With ``strict``, a malformed date fails the job instead of being marked 'bad_date'.
    """
    require_columns(lines_df, ["line"])
    schema = build_extract_schema(fields)
    columns = schema.names
    id_columns = [f.name for f in schema if f.dataType == BIGINT]
    date_columns = [f.name for f in schema if f.dataType == DATE]

    exprs = {
        f.name: f"TRY_CAST(record.{f.name} AS {f.dataType.simpleString()})"
        for f in schema
    }
    exprs.update({name: _parse_id_expr(f"record.{name}") for name in id_columns})
    exprs.update({name: parse_iso_date(f"record.{name}") for name in date_columns})

    bad_date_expr = (
        "raise_error(concat('malformed date in line: ', line))"
        if strict
        else literal(BAD_DATE)
    )
    verdict = (
        f"CASE WHEN line = {literal(','.join(['', *columns]))} THEN {literal(HEADER)} "
        f"WHEN record IS NULL THEN {literal(BAD_SHAPE)} "
        f"WHEN {_any_parse_failure_expr(id_columns)} THEN {literal(BAD_ID)} "
        f"WHEN {_any_parse_failure_expr(date_columns)} THEN {bad_date_expr} "
        f"ELSE {literal(OK)} END"
    )
    parsed_df = with_columns(
        lines_df,
        record=_parse_record_expr("line", ["row_no", *columns]),
        **exprs,
        verdict=verdict,
    )
    output_exprs = (
        f"IF(verdict = {literal(OK)}, {name}, NULL) AS {name}" for name in columns
    )
    return parsed_df.selectExpr(*lines_df.columns, "verdict", *output_exprs)


def _parse_record_expr(line: str, columns: Sequence[str]) -> str:
    """Build SQL that parses ``line`` into a struct of strings, or null if it is malformed or has the wrong field count.

    Spark's CSV parser tolerates stray quotes and missing fields, so the line is validated with a regex first. The
    parser also stops at an unquoted ``PARSER_EOF_CHAR``, so the rare line that contains one has all its fields quoted.
    """
    record_pattern = (
        rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{len(columns) - 1}}}\z"
    )
    field_pattern = literal(f'"({QUOTED_TEXT_PATTERN})"|([^",]+)')
    replacement = literal('"$1$2"')
    text = f"IF(contains({line}, {literal(PARSER_EOF_CHAR)}), regexp_replace({line}, {field_pattern}, {replacement}), {line})"
    schema = literal(", ".join(f"{name} STRING" for name in columns))
    dialect = ", ".join(
        f"{literal(name)}, {literal(value)}" for name, value in CSV_DIALECT.items()
    )
    return f"IF({line} RLIKE {literal(record_pattern)}, from_csv({text}, {schema}, map({dialect})), NULL)"


def _parse_id_expr(text: str) -> str:
    return f"IF({text} RLIKE {literal(SAVED_ID_PATTERN)}, TRY_CAST(substring_index({text}, '.', 1) AS BIGINT), NULL)"


def _any_parse_failure_expr(columns: Sequence[str]) -> str:
    return " OR ".join(
        f"(record.{name} IS NOT NULL AND {name} IS NULL)" for name in columns
    )
