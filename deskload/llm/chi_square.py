"""Chi-square distribution helpers for robust covariance estimation."""

from __future__ import annotations

import math


def chi_square_cdf(x: float, degrees: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    shape, half_x = degrees / 2, x / 2
    terms = range(int(x) + 100)
    return math.fsum(
        math.exp((shape + n) * math.log(half_x) - half_x - math.lgamma(shape + n + 1))
        for n in terms
    )


def quantile(probability: float, degrees: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, 10.0 * degrees + 100.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, degrees) < probability else (low, mid)
        )
    return high


def trimming_correction(support_fraction: float, degrees: int) -> float:
    """Return the covariance consistency factor for Gaussian data trimmed to its central ``support_fraction``."""
    return support_fraction / chi_square_cdf(
        quantile(support_fraction, degrees), degrees + 2
    )
