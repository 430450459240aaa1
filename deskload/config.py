"""Scoring run parameters, validated on construction before any data is read."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

# Ticket status values, exactly as stored in the help desk system.
FINISHED_STATUSES = ("closed", "solved")
UNFINISHED_STATUSES = ("new", "open", "pending", "hold")

# Required columns for the ticket table and the update feed.
SOURCE_COLUMNS = ("id", "created_at", "updated_at", "status")
FEED_COLUMNS = ("update_id", "received_at", *SOURCE_COLUMNS, "assignee_id", "channel")

# Extract fields for the status and channel scorers.
STATUS_FIELDS = ("assignee_id", "status")
CHANNEL_FIELDS = ("assignee_id", "status", "channel")

CENTRES = ("mean", "median")
DEFAULT_ALPHA = 0.05


class InvalidParameters(ValueError):
    """Raised when a run is configured with invalid parameters."""


@dataclass(frozen=True)
class Period:
    """Scoring period defined by an anchor date, a lookback window and an interval length."""

    anchor: date
    lookback_days: int = 63
    interval_days: int = 7

    def __post_init__(self) -> None:
        if not isinstance(self.anchor, date) or isinstance(self.anchor, datetime):
            raise InvalidParameters(f"anchor must be a date, got {self.anchor!r}")
        for name in ("lookback_days", "interval_days"):
            require_positive(name, getattr(self, name))
        if self.intervals < 2:
            raise InvalidParameters(
                "the look-back must hold the current interval and at least one of history"
            )

    @property
    def intervals(self) -> int:
        """Number of complete intervals in the lookback window, including the current one."""
        return self.lookback_days // self.interval_days


@dataclass(frozen=True)
class Estimator:
    """Settings for estimating the normal workload band from historical counts.

    ``centre`` is the statistic used as the midpoint. If ``alpha`` is ``None`` or 0, the band extends one standard
    error on each side; otherwise it is the two-sided Student's t interval at that significance level.
    """

    centre: str = "mean"
    alpha: float | None = None

    def __post_init__(self) -> None:
        if self.centre not in CENTRES:
            raise InvalidParameters(
                f"centre must be one of {CENTRES}, got {self.centre!r}"
            )
        if self.alpha is not None and not (
            isinstance(self.alpha, (int, float)) and 0 <= self.alpha < 1
        ):
            raise InvalidParameters(
                f"alpha must be at least 0 and below 1, got {self.alpha!r}"
            )

    @property
    def name(self) -> str:
        """Estimator label used in reports."""
        if not self.alpha:
            return self.centre
        return "student" if self.centre == "mean" else "median_student"


MEAN = Estimator()
MEDIAN = Estimator("median")
STUDENT = Estimator("mean", DEFAULT_ALPHA)
MEDIAN_STUDENT = Estimator("median", DEFAULT_ALPHA)
ALL_ESTIMATORS = (MEAN, MEDIAN, STUDENT, MEDIAN_STUDENT)


def require_positive(name: str, value: object) -> None:
    """Raise ``InvalidParameters`` unless ``value`` is a positive integer."""
    if not isinstance(value, int) or isinstance(value, bool) or value < 1:
        raise InvalidParameters(
            f"{name} must be a whole number of at least 1, got {value!r}"
        )
