"""Minimum covariance determinant (MCD) estimation for any number of groups at once, using only Spark built-ins.

Implements FAST-MCD (Rousseeuw and Van Driessen, 1999) with two deterministic initial estimates, regularized by a floor
on each variance. A concentration step (C-step) refits each group to its closest points in a single pass. Points are
aggregated into narrow distance bins, so a group of any size reduces to at most a few thousand rows in its task and the
points themselves are never sorted.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    expr,
    inline,
    least,
    lit,
    log,
    struct,
)

from quillprint.operators.joins import Measured, estimate_row_bytes
from quillprint.sources.workspace import materialize_with_metrics

_BINS_PER_LOG_UNIT = 64
_FIT_BYTES_PER_TASK = 2**17
_REWEIGHTING_QUANTILE = 0.975

# In-place Gauss-Jordan elimination on the flattened P x P ``covariance`` matrix. The determinant is the pivot product.
_MATRIX_INVERSE_SQL = """
aggregate(sequence(0, {P} - 1), named_struct('a', covariance, 'log_det', 0D), (s, k) -> named_struct(
    'a', transform(s.a, (cell, at) -> CASE
        WHEN at = k * {P} + k THEN 1
        WHEN at div {P} = k THEN cell
        WHEN at % {P} = k THEN -cell
        ELSE cell * s.a[k * {P} + k] - s.a[at - at % {P} + k] * s.a[k * {P} + at % {P}] END / s.a[k * {P} + k]),
    'log_det', s.log_det + ln(s.a[k * {P} + k])))
"""


@dataclass(frozen=True)
class RobustCovariance:
    """Per-group MCD estimator. ``floors`` holds a standard deviation per dimension, squared and added to the variance.

    Each group is fitted to the fraction ``support`` of its points, so the remainder may be outliers. Iteration stops
    when no group's log determinant decreases by more than ``tolerance``.
    """

    floors: Sequence[float]
    support: float = 0.6
    tolerance: float = 0.02

    def fit(self, points: DataFrame) -> DataFrame:
        """Estimate ``center``, ``precision`` and ``log_det`` per ``group``. The ``x`` array must not contain nulls."""
        fits = Measured.of(self._starts(points))
        has_improved = True
        n_tasks = (fits.n_bytes or 0) // _FIT_BYTES_PER_TASK + 1
        while has_improved:
            refitted = self._concentrate(
                fits.join_to(points, ["group"], "inner"), n_tasks
            )
            metrics = F.sum(estimate_row_bytes(refitted)), count_if(
                col("gain") > self.tolerance
            )
            table, [n_bytes, n_improved] = materialize_with_metrics(refitted, *metrics)
            fits = Measured(table, n_bytes)
            has_improved = n_improved > 0
        best_fits = fits.table.groupBy("group").agg(
            F.min(struct("log_det", "center", "precision")).alias("best")
        )
        raw_fits = Measured(best_fits.select("group", "best.*"), fits.n_bytes)
        return self._reweight(raw_fits.join_to(points, ["group"], "inner")).coalesce(
            n_tasks
        )

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of ``x``, given the ``center`` and ``precision`` columns."""
        p = len(self.floors)
        terms = (
            f"{1 + (i != j)} * precision[{i * p + j}] * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
            for i, j in combinations_with_replacement(range(p), 2)
        )
        return expr(f"abs({' + '.join(terms)})")

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two diagonal initial estimates per group: one from median and IQR, one from mean and variance.

        ``log_det`` starts at infinity, so the first C-step always counts as an improvement.
        """
        p = len(self.floors)

        def build_start_sql(start_id: int, center: str, variance: str) -> str:
            centers = ", ".join(center.format(f"x[{i}]") for i in range(p))
            diagonal = [
                f"1 / ({variance.format(f'x[{i}]')} + {floor**2}D)"
                for i, floor in enumerate(self.floors)
            ]
            cells = ", ".join(
                diagonal[i] if i == j else "0D" for i in range(p) for j in range(p)
            )
            return f"struct({start_id} AS start, array({centers}) AS center, array({cells}) AS precision)"

        quartiles = "percentile_approx({0}, array(0.25, 0.5, 0.75), 1000)"
        robust_start = build_start_sql(
            0, f"{quartiles}[1]", f"pow(({quartiles}[2] - {quartiles}[0]) / 1.349, 2)"
        )
        starts = points.groupBy("group").agg(
            expr(
                f"array({robust_start}, {build_start_sql(1, 'avg({0})', 'var_pop({0})')}) AS starts"
            )
        )
        return starts.select("group", inline("starts"), lit(math.inf).alias("log_det"))

    def _concentrate(self, fitted_points: DataFrame, n_tasks: int) -> DataFrame:
        """Run a C-step: refit each group to its closest ``support`` fraction. The boundary bin gets partial weight."""
        distance_bin = F.floor(
            log(self.squared_distance() + 1e-6) * _BINS_PER_LOG_UNIT
        ).alias("bin")
        moments = self._moments()
        bins = fitted_points.groupBy("group", "start", distance_bin).agg(
            F.max("log_det").alias("earlier"),
            *(expr(f"sum({term}) AS {name}") for name, term in moments.items()),
        )
        window = Window.partitionBy("group", "start")
        n_closer = F.sum("n").over(window.orderBy("bin")) - col("n")
        weight = least(
            (ceil(F.sum("n").over(window) * self.support) - n_closer) / col("n"),
            lit(1.0),
        )
        closest = (
            bins.coalesce(n_tasks)
            .withColumn("weight", weight)
            .where("weight > 0")
            .groupBy("group", "start")
        )
        sums = closest.agg(
            F.max("earlier").alias("earlier"),
            *(expr(f"sum(weight * {n}) AS {n}") for n in moments),
        )
        fits = self._estimates(sums, self.support).withColumn(
            "gain", col("earlier") - col("log_det")
        )
        return fits.drop("earlier")

    def _reweight(self, fitted_points: DataFrame) -> DataFrame:
        """Refit to all inliers of the raw estimate to improve statistical efficiency."""
        threshold = chi_squared_quantile(_REWEIGHTING_QUANTILE, len(self.floors))
        sums = (
            expr(f"sum({term}) AS {name}") for name, term in self._moments().items()
        )
        inliers = fitted_points.where(self.squared_distance() <= threshold)
        return self._estimates(
            inliers.groupBy("group").agg(*sums), _REWEIGHTING_QUANTILE
        )

    def _moments(self) -> dict[str, str]:
        axes = range(len(self.floors))
        products = {
            f"s{i}_{j}": f"x[{i}] * x[{j}]"
            for i, j in combinations_with_replacement(axes, 2)
        }
        return {"n": "1D"} | {f"s{i}": f"x[{i}]" for i in axes} | products

    def _estimates(self, sums: DataFrame, fraction: float) -> DataFrame:
        """Convert the moments of a group's closest ``fraction`` into estimates that are consistent for normal data."""
        p = len(self.floors)
        consistency_factor = fraction / chi_squared_cdf(
            chi_squared_quantile(fraction, p), p + 2
        )
        cells = (
            f"{consistency_factor}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n + {(i == j) * self.floors[i] ** 2}D"
            for i in range(p)
            for j in range(p)
        )
        center = array(*(col(f"s{i}") / col("n") for i in range(p)))
        fits = sums.withColumns(
            {"center": center, "covariance": expr(f"array({', '.join(cells)})")}
        )
        inverted = fits.withColumn(
            "inverse", expr(_MATRIX_INVERSE_SQL.format(P=p))
        ).drop("covariance", *self._moments())
        return inverted.selectExpr(
            "*", "inverse.a AS precision", "inverse.log_det"
        ).drop("inverse")


def chi_squared_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-squared CDF at a positive ``x`` using the series expansion of the incomplete gamma function."""
    powers = (dof / 2 + n for n in range(int(x) + 100))
    return math.fsum(
        math.exp(power * math.log(x / 2) - x / 2 - math.lgamma(power + 1))
        for power in powers
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_squared_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
