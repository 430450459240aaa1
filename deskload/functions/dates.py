"""Date arithmetic. Results are independent of the session time zone for timezone-naive timestamps."""

from __future__ import annotations

from datetime import date

from deskload.functions.literals import literal

ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_date(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS DATE)"


def parse_iso_date(text: str) -> str:
    """Parse ``text`` strictly as yyyy-MM-dd, returning null if it is invalid."""
    return f"IF({text} RLIKE {literal(ISO_DATE)}, TRY_CAST({text} AS DATE), NULL)"


def week_start(day: str) -> str:
    """Return the Monday on or before ``day``."""
    return f"trunc({day}, 'week')"


def days_before(day: date, num_days: int) -> date:
    """Subtract ``num_days`` from ``day``, clamping to ``date.min``."""
    return date.fromordinal(max(day.toordinal() - num_days, 1))


def in_date_range(day: str, start: date, end: date) -> str:
    """Check whether ``day`` is in ``[start, end]``. Literal bounds allow predicate pushdown."""
    return f"({day} >= {literal(start)} AND {day} <= {literal(end)})"


def spans(start: str, end: str, day: date) -> str:
    """Check whether ``day`` is in ``[start, end]``, treating a null bound as unbounded."""
    return f"(coalesce({start} <= {literal(day)}, true) AND coalesce({end} >= {literal(day)}, true))"


def age_in_days(day: str, anchor: date) -> str:
    """Return the number of days from ``day`` to ``anchor``, negative for dates after the anchor."""
    return f"datediff({literal(anchor)}, {day})"


def bucket_index(age: str, width: int | str) -> str:
    """Map an age to its bucket of ``width`` days. Bucket 0 is the most recent; negative ages get negative indices."""
    return f"CAST(floor({age} / {width}) AS INT)"


def closed_bucket_indices(age: str, width: int | str, num_buckets: int | str) -> str:
    """Return the array of buckets containing an age in ``[0, num_buckets * width]``, using inclusive bucket bounds."""
    return f"sequence({bucket_index(f'greatest({age} - 1, 0)', width)}, least({bucket_index(age, width)}, {num_buckets} - 1))"


def hours_between(start: str, end: str) -> str:
    """Return the fractional hours between two timestamps, with microsecond precision."""
    return f"(CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE) / 3600)"
