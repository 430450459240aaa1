"""Exact distinct ticket counts per group and time bucket.

Counting takes two shuffles. The first deduplicates and includes the ticket id in its key, which avoids skew even if one
agent has a third of all rows. The remaining counts are additive and are partially aggregated before the second shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame

from deskload.frames import with_columns, aggregate_by
from deskload.functions.dates import (
    age_in_days,
    bucket_index,
    closed_bucket_indices,
    days_before,
    week_start,
    in_date_range,
)
from deskload.functions.literals import all_not_null
from deskload.functions.series import let
from deskload.operators.extract import get_partition_columns, require_extract

# Up to this many buckets, one aggregate per bucket is cheaper than an extra shuffle.
MAX_PIVOT_BUCKETS = 48


@dataclass(frozen=True)
class Calendar:
    """A date range covering ages ``0..oldest_age``, split into buckets of ``width`` days. Bucket 0 is the newest.

    Age 0 is ``lag`` days before ``anchor``. Ages are integers, so a calendar may extend before the minimum date.
    Overlapping buckets also include the day before their start, so each boundary day falls in two buckets.
    """

    anchor: date
    oldest_age: int
    width: int
    overlapping: bool = False
    lag: int = 0

    @classmethod
    def weeks(cls, last_day: date, num_weeks: int) -> Calendar:
        """Create a calendar of ``num_weeks`` non-overlapping weeks ending on ``last_day``."""
        return cls(last_day, 7 * num_weeks - 1, 7)

    @property
    def first_day(self) -> date:
        """The start date, clamped to the supported date range."""
        return days_before(self.anchor, self.lag + self.oldest_age)

    @property
    def last_day(self) -> date:
        """The end date, clamped to the supported date range."""
        return days_before(self.anchor, self.lag)

    def holds(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether ``date_expr`` falls within the calendar."""
        return (
            in_date_range(date_expr, self.first_day, self.last_day)
            if self.lag < self.anchor.toordinal()
            else "false"
        )

    @property
    def size(self) -> int:
        """The number of buckets. The oldest may be partial."""
        return (self.oldest_age - self.overlapping) // self.width + 1


def filter_by_calendars(extract: DataFrame, *calendars: Calendar) -> DataFrame:
    """Keep rows whose last update falls within any of the calendars."""
    for date_column in ["updated", *get_partition_columns(extract)]:
        extract = extract.filter(
            " OR ".join(calendar.holds(date_column) for calendar in calendars)
        )
    return extract


def assign_buckets(
    extract: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Emit each row once per ``bucket`` it falls in. Rows with a null key belong to no group and are dropped."""
    require_extract(extract, keys)
    age = age_in_days("updated", calendar.last_day)
    if calendar.overlapping:
        bucket = f"explode({closed_bucket_indices(age, calendar.width, calendar.size)})"
    else:
        bucket = bucket_index(age, calendar.width)
    return with_columns(
        filter_by_calendars(extract, calendar).filter(all_not_null(keys)), bucket=bucket
    )


def assign_weeks(extract: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``week_start``, the Monday of each row's week, dropping rows with a null key or update date."""
    require_extract(extract, keys)
    return with_columns(
        extract.filter(all_not_null([*keys, "updated"])),
        week_start=week_start("updated"),
    )


def deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch of a stream, ahead of a global deduplication.

    Spark deduplicates map-side for batch queries, but only after the shuffle for streams. Without this step, a row
    delivered millions of times would send every copy to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df


def credit_tickets(
    df: DataFrame, group_keys: Sequence[str], prior_credits: DataFrame | None = None
) -> DataFrame:
    """Return one credit (a row with ``ticket_count`` 1) per distinct ticket and group. Supports streaming.

    Rows with a null id yield a single credit of 0, which marks the group as active without counting a ticket. Any
    ``prior_credits`` are merged in; they are already distinct, so they skip the map-side deduplication.
    """
    ticket_keys = deduplicate_within_partitions(df.select(*group_keys, "id"))
    if prior_credits is not None:
        ticket_keys = ticket_keys.union(prior_credits.select(*group_keys, "id"))
    return with_columns(ticket_keys.distinct(), ticket_count="IF(id IS NULL, 0L, 1L)")


def compute_bucket_credits(
    extract: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    prior_credits: DataFrame | None = None,
) -> DataFrame:
    """Compute credits per group and calendar bucket, merging in any ``prior_credits``. Supports streaming."""
    return credit_tickets(
        assign_buckets(extract, keys, calendar), [*keys, "bucket"], prior_credits
    )


def count_tickets(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count distinct tickets in each non-empty group. Supports streaming."""
    return aggregate_by(
        credit_tickets(df, group_keys), group_keys, ticket_count="count(id)"
    )


def aggregate_series(
    credits: DataFrame,
    keys: Sequence[str],
    num_buckets: int,
    own_size: str | None = None,
) -> DataFrame:
    """Sum ``ticket_count`` into one ``counts`` array per group, indexed by bucket. Empty buckets are null.

    Arrays have ``num_buckets`` elements, unless ``own_size`` names a key column with a shorter per-group length.
    """
    if num_buckets <= MAX_PIVOT_BUCKETS:
        sums = ", ".join(
            f"sum(ticket_count) FILTER (WHERE bucket = {bucket})"
            for bucket in range(num_buckets)
        )
        counts = (
            f"slice(array({sums}), 1, {own_size})" if own_size else f"array({sums})"
        )
        return aggregate_by(credits, keys, counts=counts)
    bucket_counts = aggregate_by(
        credits, [*keys, "bucket"], ticket_count="sum(ticket_count)"
    )
    entries = (
        "collect_list(struct(bucket, ticket_count)) FILTER (WHERE bucket IS NOT NULL)"
    )
    array_expr = (
        f"transform(sequence(0, {own_size or num_buckets} - 1), place -> filled[place])"
    )
    return aggregate_by(
        bucket_counts,
        keys,
        counts=let("filled", f"map_from_entries({entries})", array_expr),
    )


def count_series(
    extract: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Return the ``counts`` array for each group with at least one row in the calendar's date range."""
    return aggregate_series(
        compute_bucket_credits(extract, keys, calendar), keys, calendar.size
    )
