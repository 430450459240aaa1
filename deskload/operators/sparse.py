"""The sparse scorer, which groups by agent, status and channel by default."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from deskload.config import CENTRES, MEAN, Estimator, InvalidParameters
from deskload.frames import with_columns
from deskload.functions.dates import age_in_days, bucket_index
from deskload.functions.labels import classify_load
from deskload.functions.literals import all_not_null, column_list, literal, quoted
from deskload.functions.series import mean, median, total
from deskload.operators.counting import Calendar, count_tickets
from deskload.operators.extract import require_extract
from deskload.operators.scorer import MARGIN_EXPR, Scorer

# True if any bucket other than the current one has rows.
HAS_HISTORY = "array_max(slice(counts, 2, size(counts) - 1)) IS NOT NULL"


@dataclass(frozen=True)
class SparseScorer(Scorer):
    """Scores only the groups that are active in the latest interval, against their non-empty historical intervals.

    Intervals count back from the anchor and do not overlap; any remaining days form a partial oldest interval. Empty
    intervals are excluded from the centre and the squared deviations, but variance and standard error still use the
    full interval count. Results are not rounded.
    """

    dimensions: tuple[str, ...] = ("status", "channel")

    reported_centre = "centre"

    def calendar(self, anchors: int = 1) -> Calendar:
        period = self.period
        if anchors > 1:
            self._require_whole_intervals()
        total_days = period.lookback_days + (anchors - 1) * period.interval_days
        return Calendar(period.anchor, total_days - 1, period.interval_days)

    def split(self, series: DataFrame) -> DataFrame:
        history_expr = "array_compact(slice(counts, 2, size(counts) - 1))"
        return with_columns(series, count_last_period="counts[0]", history=history_expr)

    def baseline(self, series: DataFrame, settings: str) -> DataFrame:
        """Compute the centre, dispersion and bounds per group (active or not) and element of the ``settings`` array.

        Statistics are 0 for groups without history. Student's t bounds are null with fewer than two observations.
        """
        return with_columns(
            self.split(series).selectExpr("*", f"inline({settings})"),
            history_size="size(history)",
            centre=f"coalesce(IF(use_median, {median('history')}, {mean('history')}), 0D)",
            sum_squares=total("history", "(n - centre) * (n - centre)"),
            history_variance="sum_squares / (intervals - 1)",
            history_std="sqrt(history_variance)",
            history_sem="history_std / sqrt(intervals)",
            margin=MARGIN_EXPR,
            left_border="centre - margin",
            right_border="centre + margin",
        )

    def bands(self, series: DataFrame, settings: str) -> DataFrame:
        active_series = series.filter("counts[0] IS NOT NULL")
        label_expr = classify_load("count_last_period", "left_border", "right_border")
        return with_columns(
            self.baseline(active_series, settings), score_value=label_expr
        )

    def history_baseline(self, series: DataFrame, *estimators: Estimator) -> DataFrame:
        """Compute the ``baseline`` for groups that have history, whether or not they are currently active."""
        return self.baseline(
            series.filter(HAS_HISTORY),
            literal([self.settings(estimator) for estimator in estimators]),
        )

    def dispersion(self, extract: DataFrame) -> DataFrame:
        """Build the baseline table: each group's history size, centre and dispersion, for both mean and median."""
        return self.history_baseline(
            self.series(extract), *map(Estimator, CENTRES)
        ).selectExpr(
            *map(quoted, self.keys),
            "estimator AS centre_kind",
            "CAST(history_size AS BIGINT) AS history_size",
            *(
                "centre",
                "sum_squares",
                "history_variance",
                "history_std",
                "history_sem",
            ),
        )

    def deviations(self, extract: DataFrame) -> DataFrame:
        """Return each historical count with its squared deviations from the group's mean and median."""
        group_stats = with_columns(
            self.split(self.series(extract)),
            mean=mean("history"),
            median=median("history"),
        )
        bucket_counts = group_stats.selectExpr(
            "*", "posexplode(counts) AS (week_num, ticket_count)"
        )
        return bucket_counts.filter(
            "week_num > 0 AND ticket_count IS NOT NULL"
        ).selectExpr(
            *map(quoted, self.keys),
            "week_num",
            "ticket_count",
            "pow(ticket_count - mean, 2) AS squared_from_mean",
            "pow(ticket_count - median, 2) AS squared_from_median",
        )

    def assign_all_buckets(self, extract: DataFrame) -> DataFrame:
        """Assign a ``bucket`` to every row with a non-null date and keys, regardless of the look-back window."""
        require_extract(extract, self.keys)
        bucket_expr = bucket_index(
            age_in_days("updated", self.period.anchor), self.period.interval_days
        )
        return with_columns(
            extract.filter(all_not_null([*self.keys, "updated"])), bucket=bucket_expr
        )

    def trailing_series(self, bucket_counts: DataFrame) -> DataFrame:
        """Build a trailing series ending on ``anchor_date`` for each ``(keys, bucket, ticket_count)`` row.

        The window runs over aggregated counts, not tickets, so each partition has at most one row per interval.
        """
        self._require_whole_intervals()
        period = self.period
        window_spec = (
            f"PARTITION BY {column_list(self.keys)} ORDER BY bucket "
            f"RANGE BETWEEN CURRENT ROW AND {period.intervals - 1} FOLLOWING"
        )
        return with_columns(
            bucket_counts,
            anchor_date=f"date_sub({literal(period.anchor)}, bucket * {period.interval_days})",
            counts=f"collect_list(ticket_count) OVER ({window_spec})",
        )

    def score_history(
        self, extract: DataFrame, estimator: Estimator = MEAN
    ) -> DataFrame:
        """Compute the score detail for every non-empty interval, using its last day as ``anchor_date``."""
        bucket_counts = count_tickets(
            self.assign_all_buckets(extract), [*self.keys, "bucket"]
        )
        return self.detail(
            self.evaluate(self.trailing_series(bucket_counts), [estimator]),
            "anchor_date",
        )

    def _require_whole_intervals(self) -> None:
        if self.period.lookback_days % self.period.interval_days:
            raise InvalidParameters(
                "anchors can share their counts only if the look-back is whole intervals"
            )
