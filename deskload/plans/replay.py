"""Load previously saved extracts so that they can be rescored without the ticket source."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from deskload.config import CHANNEL_FIELDS, STATUS_FIELDS
from deskload.frames import with_columns, require_columns
from deskload.functions.literals import literal, is_in
from deskload.sources.saved_extracts import (
    HEADER,
    OK,
    parse_saved_dates,
    parse_saved_lines,
)

log = logging.getLogger(__name__)

TYPED = "typed"
QUARANTINE = "quarantine"
SKIPPED = "skipped"


class LoadedRows(NamedTuple):
    """A saved extract with parsed dates, and the number of rows with a malformed ``updated`` value."""

    extract: DataFrame
    malformed_rows: int


class LoadedLines(NamedTuple):
    """Views of a stored load: per-line validation results, valid rows, and quarantined lines with their raw text."""

    verdicts: DataFrame
    extract: DataFrame
    quarantine: DataFrame


def load_saved_rows(
    saved: DataFrame, fields: Sequence[str] = STATUS_FIELDS, strict: bool = False
) -> LoadedRows:
    """Parse the dates of a saved extract.

    Rows with a malformed date are kept with a null date so their agents are still scored. With ``strict``, they raise
    ``ValueError`` instead.
    """
    require_columns(saved, ["id", "updated", *fields])
    parsed = parse_saved_dates(saved)
    malformed_count = parsed.filter("malformed").count()
    message = f"{malformed_count} saved rows have a malformed updated date"
    if strict and malformed_count:
        raise ValueError(message)
    log.log(logging.WARNING if malformed_count else logging.INFO, message)
    return LoadedRows(parsed.select("id", "updated", *fields), malformed_count)


def load_saved_lines(
    lines: DataFrame,
    path: str,
    fields: Sequence[str] = CHANNEL_FIELDS,
    strict: bool = False,
) -> LoadedLines:
    """Parse raw CSV lines once and write them to the new directory ``path``, partitioned by ``fate``.

    Valid rows go to ``fate=typed``, invalid lines to ``fate=quarantine`` with their raw text and verdict, and header
    lines at any position to ``fate=skipped``. With ``strict``, a malformed date fails the load.
    """
    require_columns(lines, ["line_id", "line"])
    parsed = with_columns(
        parse_saved_lines(lines.select("line_id", "line"), fields, strict),
        line=f"IF({is_in('verdict', [OK, HEADER])}, NULL, line)",
        fate=(
            f"CASE verdict WHEN {literal(OK)} THEN {literal(TYPED)} "
            f"WHEN {literal(HEADER)} THEN {literal(SKIPPED)} ELSE {literal(QUARANTINE)} END"
        ),
    )
    parsed.write.partitionBy("fate").parquet(path)
    stored = lines.sparkSession.read.schema(parsed.schema).parquet(path)
    return LoadedLines(
        verdicts=stored.drop("line", "fate"),
        extract=stored.filter(f"fate = {literal(TYPED)}").select(
            "id", "created", "updated", *fields
        ),
        quarantine=stored.filter(f"fate = {literal(QUARANTINE)}").select(
            "line_id", "line", "verdict"
        ),
    )
