"""Base class and helpers shared by both scorers for computing bands, labels and totals from count series."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame

from deskload.config import (
    DEFAULT_ALPHA,
    MEAN,
    MEDIAN,
    Estimator,
    InvalidParameters,
    Period,
    require_positive,
)
from deskload.frames import with_columns, aggregate_by
from deskload.functions.literals import literal, quoted
from deskload.functions.student import critical_value, student_margin
from deskload.operators.counting import (
    Calendar,
    compute_bucket_credits,
    aggregate_series,
)

# Band half-width: the Student's t margin if the settings include critical values, otherwise one standard error.
MARGIN_EXPR = (
    "IF(size(critical_values) = 0, history_sem, "
    f"{student_margin('critical_values', 'history_std', 'history_size')})"
)

# Intermediate columns added during scoring. A key column with the same name would be overwritten.
WORKING_COLUMNS = frozenset("""
    id bucket ticket_count counts steps_back anchor_date run_id
    calendar_no last_day oldest_age width buckets days day previous_day place age
    estimator intervals use_median critical_values count_last_period history history_size
    mean median centre exact_mean history_mean history_median sum_squares history_variance
    exact_std history_std exact_sem history_sem margin left_border right_border score_value
    """.split())


@dataclass(frozen=True)
class Scorer(ABC):
    """Labels the latest interval of each ``(entity, *dimensions)`` group against that group's own history.

    Tickets are aggregated once into a *series*: one row per group with a ``counts`` array, newest bucket first.
    All later steps are projections, so additional estimators and anchors need no extra scan or shuffle.
    """

    period: Period
    dimensions: tuple[str, ...] = ()
    entity: str = "assignee_id"

    reported_centre: ClassVar[str]

    def __post_init__(self) -> None:
        if not isinstance(self.period, Period):
            raise InvalidParameters(f"expected a Period, got {self.period!r}")
        if isinstance(self.dimensions, str) or len(set(self.keys)) < len(self.keys):
            raise InvalidParameters(
                f"dimensions must be distinct column names, got {self.dimensions!r}"
            )
        if conflicts := [key for key in self.keys if key.lower() in WORKING_COLUMNS]:
            raise InvalidParameters(
                f"the scorer uses the names {conflicts} itself; rename these columns"
            )

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that identify a scored group."""
        return (self.entity, *self.dimensions)

    @abstractmethod
    def calendar(self, anchors: int = 1) -> Calendar:
        """Return the calendar for scoring ``anchors`` dates, one interval apart and ending on the period's anchor."""

    @abstractmethod
    def split(self, series: DataFrame) -> DataFrame:
        """Split each series into ``count_last_period`` and a ``history`` array."""

    @abstractmethod
    def bands(self, series: DataFrame, settings: str) -> DataFrame:
        """Compute the baseline, bounds and ``score_value`` per scored group and element of the ``settings`` array."""

    def check(self, estimator: Estimator) -> None:
        """Raise ``InvalidParameters`` if the estimator is not valid for this period."""
        if not isinstance(estimator, Estimator):
            raise InvalidParameters(f"expected an Estimator, got {estimator!r}")

    def with_idle_groups(self, df: DataFrame, extract: DataFrame) -> DataFrame:
        """Append a key-only row to ``df`` for each group that is scored even without recent tickets."""
        return df

    def series(self, extract: DataFrame, anchors: int = 1) -> DataFrame:
        """Return one row per group with its ``counts`` over ``calendar(anchors)``."""
        calendar = self.calendar(anchors)
        bucket_credits = compute_bucket_credits(extract, self.keys, calendar)
        return aggregate_series(
            self.with_idle_groups(bucket_credits, extract), self.keys, calendar.size
        )

    def settings(self, estimator: Estimator) -> dict[str, object]:
        """Return the constants that ``bands`` needs to apply an estimator."""
        self.check(estimator)
        degrees_of_freedom = range(1, self.period.intervals) if estimator.alpha else ()
        return {
            "estimator": estimator.name,
            "intervals": self.period.intervals,
            "use_median": estimator.centre == "median",
            "critical_values": [
                critical_value(estimator.alpha, dof) for dof in degrees_of_freedom
            ],
        }

    def evaluate(
        self, series: DataFrame, estimators: Sequence[Estimator] = (MEAN,)
    ) -> DataFrame:
        """Return one row per scored group and ``estimator``, including all intermediate statistics."""
        return self.bands(
            series, literal([self.settings(estimator) for estimator in estimators])
        )

    def detail(self, bands: DataFrame, *leading_columns: str) -> DataFrame:
        """Select ``leading_columns`` followed by the score detail columns from evaluated rows."""
        return bands.selectExpr(
            *map(quoted, (*leading_columns, *self.keys)),
            "count_last_period",
            f"{self.reported_centre} AS count_mean_calc_period",
            "history_sem AS count_sem_calc_period",
            "score_value",
        )

    def score(self, extract: DataFrame, estimator: Estimator = MEAN) -> DataFrame:
        """Compute the score detail for a ticket extract."""
        self.check(estimator)
        return self.detail(self.evaluate(self.series(extract), [estimator]))

    def compare(self, extract: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
        """Compute each entity's total with the mean, median and Student's t estimators in one pass over the tickets."""
        estimators = get_comparison_estimators(alpha)
        for estimator in estimators.values():
            self.check(estimator)
        return self.side_by_side(
            self.evaluate(self.series(extract), list(estimators.values())), alpha
        )

    def side_by_side(
        self, scores: DataFrame, alpha: float = DEFAULT_ALPHA
    ) -> DataFrame:
        """Pivot scores on their ``estimator`` column into the per-entity totals returned by ``compare``."""
        total_exprs = {
            column: f"avg(score_value) FILTER (WHERE estimator = {literal(estimator.name)})"
            for column, estimator in get_comparison_estimators(alpha).items()
        }
        return aggregate_by(scores, [self.entity], **total_exprs)

    def slide(self, series: DataFrame, anchors: int) -> DataFrame:
        """Slice a series over ``calendar(anchors)`` into one sliding window per ``anchor_date``."""
        require_positive("anchors", anchors)
        return with_columns(
            series,
            steps_back=f"explode(sequence(0, {anchors - 1}))",
            anchor_date=f"date_sub({literal(self.period.anchor)}, steps_back * {self.period.interval_days})",
            counts=f"slice(counts, steps_back + 1, {self.calendar().size})",
        )

    def backtest(
        self,
        extract: DataFrame,
        anchors: int,
        estimators: Sequence[Estimator] = (MEAN,),
    ) -> DataFrame:
        """Run ``evaluate`` for ``anchors`` dates, one interval apart and ending on the period's anchor."""
        require_positive("anchors", anchors)
        return self.evaluate(
            self.slide(self.series(extract, anchors), anchors), estimators
        )


def get_comparison_estimators(alpha: float = DEFAULT_ALPHA) -> dict[str, Estimator]:
    """Return the three comparison estimators, keyed by output column name."""
    if not alpha:
        raise InvalidParameters(
            "a comparison needs a positive alpha for its Student band"
        )
    return {
        "score_value": MEAN,
        "score_value_robust": MEDIAN,
        "score_value_Student": Estimator("mean", alpha),
    }


def total_scores(detail: DataFrame, entity: str = "assignee_id") -> DataFrame:
    """Return the unweighted mean score for each entity."""
    return aggregate_by(detail, [entity], score_value="avg(score_value)")


def merge_totals(
    totals: Mapping[str, DataFrame], entity: str = "assignee_id", how: str = "inner"
) -> DataFrame:
    """Join separately computed totals on ``entity``, naming each score column after its key in ``totals``."""
    renamed_dfs = (
        df.selectExpr(quoted(entity), f"score_value AS {quoted(name)}")
        for name, df in totals.items()
    )
    return reduce(lambda left, right: left.join(right, entity, how), renamed_dfs)
