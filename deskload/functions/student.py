"""Student's t intervals. Spark has no t quantile function, so the few critical values needed are passed as literals."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np


def student_margin(critical_values: str, std: str, sample_size: str) -> str:
    """Return the margin of error, or null if ``sample_size`` is below two (no degrees of freedom).

    ``critical_values`` is an array whose first element corresponds to one degree of freedom.
    """
    return f"try_divide(get({critical_values}, {sample_size} - 2) * {std}, sqrt({sample_size}))"


@lru_cache(maxsize=4096)
def critical_value(alpha: float, degrees: int) -> float:
    """Return the ``1 - alpha / 2`` quantile of Student's t distribution.

    The probability between ``-t`` and ``t`` is concave in the angle ``atan(t / sqrt(degrees))``, so Newton's method
    converges monotonically from zero without overshooting the root.
    """
    max_slope = (
        2
        * math.exp(math.lgamma((degrees + 1) / 2) - math.lgamma(degrees / 2))
        / math.sqrt(math.pi)
    )
    angle, residual = 0.0, 1 - alpha
    while residual > 0:
        next_angle = min(
            angle + residual / (max_slope * math.cos(angle) ** (degrees - 1)),
            math.pi / 2,
        )
        next_residual = 1 - alpha - _central_t_probability(next_angle, degrees)
        if abs(next_residual) >= residual:
            break
        angle, residual = next_angle, next_residual
    return math.sqrt(degrees) * math.tan(angle)


def _central_t_probability(angle: float, degrees: int) -> float:
    """Compute P(|T| <= t) using series 26.7.3 and 26.7.4 (Abramowitz & Stegun, Handbook of Mathematical Functions)."""
    powers = np.arange(degrees % 2, degrees - 1, 2)
    coefficients = np.cumprod(
        np.where(powers < 2, 1.0, (powers - 1) / np.maximum(powers, 1))
    )
    series = math.sin(angle) * float(coefficients @ math.cos(angle) ** powers)
    return 2 / math.pi * (angle + series) if degrees % 2 else series
