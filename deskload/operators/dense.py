"""The dense scorer, which groups by agent and status by default."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from deskload.config import Estimator, InvalidParameters
from deskload.frames import with_columns
from deskload.functions.labels import classify_load
from deskload.functions.literals import literal
from deskload.functions.rounding import round_exact, round_scaled, truncate
from deskload.functions.series import mean, median, total, fill_nulls_with_zero
from deskload.operators.counting import (
    Calendar,
    compute_bucket_credits,
    aggregate_series,
)
from deskload.operators.grid import build_key_grid, build_known_values_grid
from deskload.operators.scorer import MARGIN_EXPR, Scorer


@dataclass(frozen=True)
class DenseScorer(Scorer):
    """Scores every combination of entity and dimension value, counting empty intervals as zero.

    Intervals are aligned to the start of the lookback window and include both endpoints, so boundary days count twice
    and any trailing partial interval is ignored. Statistics are rounded to two decimal places at each step, and band
    bounds are truncated to integers.

    If there is one dimension and the extract is filtered on it, pass its values as ``possible_values`` to save a scan.
    """

    dimensions: tuple[str, ...] = ("status",)
    possible_values: tuple[str, ...] = ()

    reported_centre = "history_mean"

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.possible_values and len(self.dimensions) != 1:
            raise InvalidParameters("possible_values needs exactly one dimension")

    def check(self, estimator: Estimator) -> None:
        super().check(estimator)
        if estimator.alpha and self.period.intervals < 3:
            raise InvalidParameters(
                "a Student band needs a look-back of at least three intervals"
            )

    def calendar(self, anchors: int = 1) -> Calendar:
        period = self.period
        width = self.period.interval_days
        oldest_age = (period.intervals + anchors - 1) * width
        return Calendar(
            period.anchor,
            oldest_age,
            width,
            overlapping=True,
            lag=period.lookback_days % width,
        )

    def grid(self, extract: DataFrame) -> DataFrame:
        """Build the grid of groups to score, using rows from all dates so that long-inactive agents are included."""
        if self.possible_values:
            return build_known_values_grid(
                extract,
                self.entity,
                *self.dimensions,
                sorted(set(self.possible_values)),
            )
        return build_key_grid(extract, self.entity, self.dimensions)

    def with_idle_groups(self, df: DataFrame, extract: DataFrame) -> DataFrame:
        # Union the grid in before the next shuffle to avoid a separate join.
        return df.unionByName(self.grid(extract), allowMissingColumns=True)

    def observed_series(self, extract: DataFrame) -> DataFrame:
        """Return series for observed key combinations, including null keys. Used for streams, which have no grid."""
        credits = compute_bucket_credits(extract, self.keys, self.calendar())
        observed = credits.unionByName(
            extract.select(*self.keys), allowMissingColumns=True
        )
        return aggregate_series(observed, self.keys, self.calendar().size)

    def complete(self, observed: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Densify the output of ``observed_series`` to the full grid of entities and dimension values in ``keys_df``."""
        null_array = f"array_repeat(CAST(NULL AS BIGINT), {self.calendar().size})"
        return with_columns(
            self.grid(keys_df).join(observed, list(self.keys), "left"),
            counts=f"coalesce(counts, {null_array})",
        )

    def name_intervals(self, df: DataFrame) -> DataFrame:
        """Derive the interval index (oldest first), start and end dates, and ``is_current`` flag from ``bucket``."""
        calendar = self.calendar()
        return with_columns(
            df,
            interval_index=f"{calendar.size - 1} - bucket",
            interval_start=f"date_add({literal(calendar.first_day)}, interval_index * {calendar.width})",
            interval_end=f"date_add(interval_start, {calendar.width})",
            is_current="bucket = 0",
        )

    def interval_counts(self, extract: DataFrame) -> DataFrame:
        """Explode the series into one row per group and interval, including zero counts."""
        exploded = self.series(extract).selectExpr(
            "*",
            f"posexplode({fill_nulls_with_zero('counts')}) AS (bucket, ticket_count)",
        )
        columns = (
            "interval_index",
            "interval_start",
            "interval_end",
            "is_current",
            "ticket_count",
        )
        return self.name_intervals(exploded).select(*self.keys, *columns)

    def split(self, series: DataFrame) -> DataFrame:
        return with_columns(
            series,
            count_last_period="coalesce(counts[0], 0L)",
            history=fill_nulls_with_zero("reverse(slice(counts, 2, size(counts) - 1))"),
        )

    def baseline(self, series: DataFrame) -> DataFrame:
        """Compute summary statistics for each history. Variance uses the rounded mean, regardless of the estimator."""
        return with_columns(
            self.split(series),
            history_size="size(history)",
            exact_mean=mean("history"),
            history_mean=round_scaled("exact_mean"),
            history_median=median("history"),
            sum_squares=round_scaled(
                total(
                    "history", round_scaled("(n - history_mean) * (n - history_mean)")
                )
            ),
            history_variance=round_scaled("sum_squares / history_size"),
            exact_std="sqrt(history_variance)",
            history_std=round_exact("exact_std"),
            exact_sem="history_std / sqrt(history_size + 1)",
            history_sem=round_exact("exact_sem"),
        )

    def bands(self, series: DataFrame, settings: str) -> DataFrame:
        return with_columns(
            self.baseline(series).selectExpr("*", f"inline({settings})"),
            centre="IF(use_median, history_median, exact_mean)",
            margin=MARGIN_EXPR,
            left_border=truncate("centre - margin"),
            right_border=truncate("centre + margin"),
            score_value=classify_load(
                "count_last_period", "left_border", "right_border"
            ),
        )
