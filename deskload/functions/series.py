"""Statistics over short arrays of counts. Array length depends on the date range, not on ticket volume."""

from __future__ import annotations


def total(values: str, term: str = "n", zero: str = "0D") -> str:
    """Sum ``term`` over each element ``n``. Summing in array order keeps the result independent of partitioning."""
    return f"aggregate({values}, {zero}, (so_far, n) -> so_far + {term})"


def mean(values: str) -> str:
    """Return the mean, or null for an empty array."""
    return f"try_divide({total(values)}, size({values}))"


def median(values: str) -> str:
    """Return the median, averaging the two middle values for even lengths, or null for an empty array."""
    lower = f"get(sort_array({values}), shiftright(size({values}) - 1, 1))"
    upper = f"get(sort_array({values}), shiftright(size({values}), 1))"
    return f"(({lower} + {upper}) / 2)"


def fill_nulls_with_zero(values: str) -> str:
    """Replace null array elements with 0."""
    return f"transform({values}, n -> coalesce(n, 0L))"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, so ``value`` is evaluated once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"
