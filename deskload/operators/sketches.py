"""Approximate distinct counts using mergeable HLL sketches, with bounded memory per group and no ticket id shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from deskload.frames import with_columns, aggregate_by
from deskload.functions.dates import age_in_days, in_date_range
from deskload.functions.literals import all_not_null, literal
from deskload.operators.counting import Calendar, assign_buckets, aggregate_series
from deskload.operators.extract import require_extract

# HyperLogLog with 2^13 registers: at most 8 KB and about 1.2% standard error. Nearly exact at low cardinality.
HLL_LG_CONFIG_K = 13
HLL_SKETCH_EXPR = f"hll_sketch_agg(id, {HLL_LG_CONFIG_K})"


def estimate_series(
    extract: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Like ``count_series``, but with approximate counts. The set of non-empty groups and buckets is still exact."""
    bucketed = assign_buckets(extract, keys, calendar)
    bucket_counts = aggregate_by(
        bucketed,
        [*keys, "bucket"],
        ticket_count=f"hll_sketch_estimate({HLL_SKETCH_EXPR})",
    )
    return aggregate_series(bucket_counts, keys, calendar.size)


def build_daily_sketches(extract: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one ``sketch`` of ticket ids per group and ``updated`` date."""
    require_extract(extract, keys)
    group_keys = [*keys, "updated"]
    return aggregate_by(
        extract.filter(all_not_null([*group_keys, "id"])),
        group_keys,
        sketch=HLL_SKETCH_EXPR,
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge daily sketches into one per group and date."""
    return aggregate_by(sketches, [*keys, "updated"], sketch="hll_union_agg(sketch)")


def estimate_window_counts(
    sketches: DataFrame, keys: Sequence[str], anchor: date, window_days: Sequence[int]
) -> DataFrame:
    """Estimate each group's distinct tickets in the last ``window_days`` days up to ``anchor``, from daily sketches."""
    recent = sketches.filter(
        in_date_range("updated", anchor - timedelta(days=max(window_days) - 1), anchor)
    )
    exploded = with_columns(
        recent, window_days=f"explode({literal(sorted(set(window_days)))})"
    )
    in_window = exploded.filter(f"{age_in_days('updated', anchor)} < window_days")
    return aggregate_by(
        in_window,
        [*keys, "window_days"],
        ticket_estimate="hll_sketch_estimate(hll_union_agg(sketch))",
    )
