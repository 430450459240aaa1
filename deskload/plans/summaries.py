"""Daily ticket sketches, stored once and reused for any lookback window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskload.operators.sketches import (
    build_daily_sketches,
    estimate_window_counts,
    merge_sketches,
)
from deskload.sources.stored import KeyedTable


class DailySummaries:
    """A table with one bounded-size sketch per group and day."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = ("assignee_id",)
    ) -> None:
        self._keys = keys
        self._table = KeyedTable(
            spark, path, [*keys, "updated"], combine=partial(merge_sketches, keys=keys)
        )

    def add(self, extract: DataFrame) -> None:
        """Merge an extract's tickets into the sketches. Adding the same tickets again has no effect."""
        # Sort by day so that a short lookback can skip most of each file.
        self._table.upsert(
            build_daily_sketches(extract, self._keys).sortWithinPartitions("updated")
        )

    def estimate(self, anchor: date, window_days: Sequence[int]) -> DataFrame:
        """Estimate distinct ticket counts per group and window, using only the stored sketches."""
        return estimate_window_counts(
            self._table.read(), self._keys, anchor, window_days
        )
