"""Workload classification: low, normal or high."""

from __future__ import annotations

LOW, NORMAL, HIGH = 0, 1, 2


def classify_load(count: str, lower: str, upper: str) -> str:
    """Classify a count against the inclusive band ``[lower, upper]``.

    A count is low if it is below the band, or if it and both bounds are zero. Anything neither low nor within the band
    is high, including when the band is null. NaN bounds are treated as null, since Spark orders NaN above all numbers.
    """
    lower = f"nanvl({lower}, NULL)"
    upper = f"nanvl({upper}, NULL)"
    is_idle = f"{count} = 0 AND {lower} = 0 AND {upper} = 0"
    below_band = f"{count} >= 0 AND {count} < {lower}"
    within_band = f"{count} >= {lower} AND {count} <= {upper}"
    return f"CASE WHEN ({is_idle}) OR ({below_band}) THEN {LOW}L WHEN {within_band} THEN {NORMAL}L ELSE {HIGH}L END"
