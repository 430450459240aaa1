"""The two methods the status scorer uses to round to two decimal places.

Ties are common (the mean of eight counts is a tie whenever their sum is odd), and rounding one differently can shift
a bound and change a score. Spark's ``round`` and ``bround`` use the decimal representation and match neither method.
"""

from __future__ import annotations


def round_scaled(value: str) -> str:
    """Round like NumPy: multiply by 100 in floating point, round half to even, then divide by 100."""
    return f"(rint(({value}) * 100) / 100)"


def round_exact(value: str) -> str:
    """Round the exact binary value half to even, matching Python's ``round``.

    This differs from ``round_scaled`` only when multiplying by 100 produces a spurious tie. The sign of the product's
    rounding error then breaks the tie. Decomposing 100 as 128 - 32 + 4 yields that error exactly: scaling by a power
    of two is exact, and so is subtracting doubles within a factor of two of each other (Sterbenz's lemma).
    """
    scaled = f"({value}) * 100"
    error = f"({value}) * 128 - {scaled} - ({value}) * 32 + ({value}) * 4"
    return f"(rint({scaled} + IF(abs({scaled} - rint({scaled})) = 0.5D, signum({error}) / 2, 0D)) / 100)"


def truncate(value: str) -> str:
    """Truncate toward zero."""
    return f"CAST({value} AS BIGINT)"
