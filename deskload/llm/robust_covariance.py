"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using only DataFrame operations.

A cohort's estimate is the mean and covariance of the fixed-size subset of its vectors whose covariance has the smallest
determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): fit, select the nearest vectors and
refit, which never increases the determinant. Estimates are DataFrame rows and their Cholesky factors are column
expressions, so nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from deskload.frames import with_columns, aggregate_by
from deskload.functions.literals import column_list, literal
from deskload.llm import chi_square
from deskload.llm.rows import save
from deskload.operators.joins import left_join_lookup

# Distances are grouped into log-scale bins (``shell``) about 0.4% wide. Vectors in the same bin count as tied.
SHELLS_PER_LOG_UNIT = 128
# Convergence threshold: stop when no log-determinant decreases by more than this.
TOLERANCE = 0.01
# The final fit uses the vectors inside the ellipsoid that covers this fraction of a normal distribution.
REWEIGHTING_SHARE = 0.975
# Each estimate has about two dozen values, so this limits the broadcast to tens of megabytes.
MAX_BROADCAST_ESTIMATES = 100_000


class RobustCovariance:
    """MCD estimator for ``vectors``, a materialized table with a non-null ``cohort`` and one column per feature.

    ``std_floors`` maps each feature to a standard deviation whose square is added to its variance. This keeps the
    covariance invertible when a feature is nearly constant, and sets the scale below which differences are negligible.
    ``support`` is the fraction of each cohort assumed to be inliers.
    """

    def __init__(
        self, vectors: DataFrame, std_floors: Mapping[str, float], support: float
    ) -> None:
        self._vectors, self._support = vectors, support
        self._features = list(std_floors)
        self._floors = list(std_floors.values())
        self._axes = range(len(std_floors))
        self._cells = [(row, column) for row in self._axes for column in range(row + 1)]
        self._moments = {
            f"sum_{axis}": name for axis, name in enumerate(self._features)
        } | {
            f"sum_{row}_{column}": f"{self._features[row]} * {self._features[column]}"
            for row, column in self._cells
        }

    def distances(self) -> DataFrame:
        """Return the vectors with ``distance``, the squared Mahalanobis distance under their cohort's robust estimate."""
        estimates = save(self._starts(), "estimates")
        n_estimates = estimates.count()
        while not estimates.filter(f"gain > {TOLERANCE}").isEmpty():
            estimates = save(
                self._concentrate(self._measure(estimates, n_estimates)), "estimates"
            )
        row_struct = f"struct({column_list(estimates.columns)})"
        best = aggregate_by(
            estimates, ["cohort"], best=f"min_by({row_struct}, struct(log_det, start))"
        ).select("best.*")
        reweighted = save(self._reweight(self._measure(best, n_estimates)), "estimates")
        return self._measure(reweighted, n_estimates).select(
            *self._vectors.columns, "distance"
        )

    def _starts(self) -> DataFrame:
        """Build two initial estimates per cohort: the classical one, and one from medians and interquartile ranges."""
        quartile_exprs = {
            f"quartiles_{axis}": f"percentile_approx({name}, array(0.25, 0.5, 0.75))"
            for axis, name in enumerate(self._features)
        }
        sums = aggregate_by(self._vectors, ["cohort"], **self._sums(), **quartile_exprs)
        initial_stats = with_columns(
            sums, start="explode(array('classical', 'median'))", log_det="double('inf')"
        )
        robust_exprs = {
            f"mean_{axis}": f"quartiles_{axis}[1]" for axis in self._axes
        } | {
            f"cov_{axis}_{axis}": f"pow((quartiles_{axis}[2] - quartiles_{axis}[0]) / 1.349, 2)"
            for axis in self._axes
        }
        initial_exprs = {
            name: f"IF(start = 'median', {robust_exprs.get(name, '0D')}, {classical_expr})"
            for name, classical_expr in self._mean_and_covariance(1.0).items()
        }
        return self._estimates(initial_stats, initial_exprs)

    def _concentrate(self, scored: DataFrame) -> DataFrame:
        """Refit on the nearest ``support`` fraction of each cohort, in one pass and without sorting its vectors.

        Moments are pre-aggregated per distance bin before the shuffle, so even a skewed cohort reduces to a few
        thousand rows. Bins are included in order of distance, and the last is weighted to fill the remaining support.
        """
        binned = with_columns(
            scored, shell=f"floor({SHELLS_PER_LOG_UNIT} * ln(distance + 0.01))"
        )
        bin_sums = aggregate_by(
            binned, ["cohort", "start", "log_det", "shell"], **self._sums()
        )
        preceding_count_expr = (
            "sum(size) OVER (PARTITION BY cohort, start ORDER BY shell) - size"
        )
        support_size_expr = (
            f"{literal(self._support)} * sum(size) OVER (PARTITION BY cohort, start)"
        )
        weighted = with_columns(
            bin_sums,
            weight=f"greatest(0, least(1, ({support_size_expr} - ({preceding_count_expr})) / size))",
        )
        weighted_sum_exprs = {name: f"sum(weight * {name})" for name in self._sums()}
        sums = aggregate_by(
            weighted, ["cohort", "start"], log_det="max(log_det)", **weighted_sum_exprs
        )
        return self._estimates(sums, self._mean_and_covariance(self._support))

    def _reweight(self, scored: DataFrame) -> DataFrame:
        """Refit on all inliers under the raw estimate to recover statistical efficiency."""
        inliers = scored.filter(
            f"distance <= {literal(chi_square.quantile(REWEIGHTING_SHARE, len(self._axes)))}"
        )
        sums = aggregate_by(inliers, ["cohort", "start", "log_det"], **self._sums())
        return self._estimates(sums, self._mean_and_covariance(REWEIGHTING_SHARE))

    def _sums(self) -> dict[str, str]:
        return {"size": "count(*)"} | {
            name: f"sum({term})" for name, term in self._moments.items()
        }

    def _mean_and_covariance(self, fraction: float) -> dict[str, str]:
        correction = literal(chi_square.trimming_correction(fraction, len(self._axes)))
        return {f"mean_{axis}": f"sum_{axis} / size" for axis in self._axes} | {
            f"cov_{row}_{column}": f"{correction} * (sum_{row}_{column} - sum_{row} * sum_{column} / size) / size"
            for row, column in self._cells
        }

    def _estimates(self, sums: DataFrame, moment_exprs: Mapping[str, str]) -> DataFrame:
        """Compute means, Cholesky factors, ``log_det`` and ``gain``, the decrease from the ``log_det`` in ``sums``."""
        cholesky_exprs = {}
        for row, column in self._cells:
            residual = " - ".join(
                [
                    f"cov_{row}_{column}",
                    *(f"l_{row}_{k} * l_{column}_{k}" for k in range(column)),
                ]
            )
            diagonal = f"sqrt({residual} + {literal(self._floors[row] ** 2)})"
            cholesky_exprs[f"l_{row}_{column}"] = (
                diagonal if row == column else f"({residual}) / l_{column}_{column}"
            )
        log_det = " + ".join(f"2 * ln(l_{axis}_{axis})" for axis in self._axes)
        moments = sums.selectExpr(
            "cohort", "start", "log_det AS earlier", *_alias_expressions(moment_exprs)
        )
        fitted = moments.selectExpr(
            "*",
            *_alias_expressions(
                cholesky_exprs | {"log_det": log_det, "gain": "earlier - log_det"}
            ),
        )
        return fitted.select(
            "cohort",
            "start",
            "log_det",
            "gain",
            *(f"mean_{axis}" for axis in self._axes),
            *cholesky_exprs,
        )

    def _measure(self, estimates: DataFrame, n_estimates: int) -> DataFrame:
        """Compute each vector's distance under every estimate of its cohort, using forward substitution."""
        whitened_exprs = {}
        for axis, name in enumerate(self._features):
            residual = " - ".join(
                [name, f"mean_{axis}", *(f"l_{axis}_{k} * z_{k}" for k in range(axis))]
            )
            whitened_exprs[f"z_{axis}"] = f"({residual}) / l_{axis}_{axis}"
        joined = left_join_lookup(
            self._vectors, estimates, "cohort", n_estimates, MAX_BROADCAST_ESTIMATES
        )
        return joined.selectExpr(
            "*",
            *_alias_expressions(
                whitened_exprs
                | {"distance": " + ".join(f"{z} * {z}" for z in whitened_exprs)}
            ),
        )


def _alias_expressions(exprs: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {name}" for name, expr in exprs.items()]
