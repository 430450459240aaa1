"""Export sorted results for consumers that read them in order. Scores are order-independent, so only these jobs sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deskload.config import STATUS_FIELDS
from deskload.operators.extract import extract_tickets
from deskload.sources.sorted_table import SortedTable
from deskload.sources.tables import is_path, read_tickets


def export_extract(
    spark: SparkSession, source: str, path: str, fields: Sequence[str] = STATUS_FIELDS
) -> DataFrame:
    """Write the ``source`` extract to the new directory ``path``, sorted by ``updated_at``, and return it with ranks."""
    extract = extract_tickets(
        read_tickets(spark, source, fields), [*fields, "updated_at"]
    )
    return (
        SortedTable.write(extract, ["updated_at"], path, repeatable=is_path(source))
        .ranked()
        .drop("updated_at")
    )


def export_scores(detail: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Write scores to the new directory ``path``, sorted by ``keys``, and return them with row numbers."""
    return SortedTable.write(detail, keys, path).numbered()
