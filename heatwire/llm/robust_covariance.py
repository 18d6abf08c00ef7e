"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the subset of a group whose covariance has the smallest
determinant, which makes it robust to outliers. It is initialized from the medians and refined by concentration
steps (C-steps, Rousseeuw and Van Driessen 1999), each of which keeps the rows closest to the previous estimate.

Each step is one aggregation over all rows: moments are pre-aggregated by group and shell (a narrow distance
bin) before the shuffle, and the innermost shells are then summed. No task holds a group's rows in memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    floor,
    hypot,
    lit,
    log,
    percentile,
    sort_array,
    struct,
)

from heatwire.functions.arrow import Batches
from heatwire.llm.corpus import Stage

_ESTIMATE_SCHEMA = "group string, n long, center array<double>, whitener array<double>, log_det double, gain double"
# Number of shells per unit of ln(squared distance), and decimal precision of the initial quartiles.
_SHELLS, _QUARTILE_DECIMALS = 32, 3
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class RobustCovarianceEstimator:
    """MCD estimator for vectors with one dimension per entry in ``min_spreads``.

    ``min_spreads`` are standard deviations used to regularize every covariance matrix, keeping it invertible
    when most of a group has the same value. ``support`` is the fraction of rows used for each estimate.
    """

    min_spreads: Sequence[float]
    support: float = 0.6
    min_rows: int = 100
    max_steps: int = 20
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        if not 0.5 <= self.support < 1 or min(self.min_spreads) <= 0:
            raise ValueError(
                "support must be from 0.5 to under 1, and spreads must be positive"
            )

    def estimates(self, df: DataFrame, stage: Stage) -> DataFrame:
        """Fit ``n``, ``center``, ``whitener`` and ``log_det`` per ``group`` with at least ``min_rows`` rows.

        ``whitener`` is the inverse Cholesky factor of the covariance of ``vector``, in row-major order.
        Iteration stops early once no group's log-determinant decreases by at least ``tolerance``.
        """
        estimates = stage(self._medians(df))
        for _ in range(self.max_steps):
            estimates = stage(self._concentrate(df, estimates))
            if estimates.where(col("gain") >= self.tolerance).isEmpty():
                break
        return estimates.drop("gain")

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of ``vector``, given the ``center`` and ``whitener`` columns."""
        n_dims = len(self.min_spreads)
        whitened_exprs = [
            " + ".join(
                f"whitener[{i * n_dims + j}] * (vector[{j}] - center[{j}])"
                for j in range(i + 1)
            )
            for i in range(n_dims)
        ]
        return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))

    def _medians(self, df: DataFrame) -> DataFrame:
        dims = range(len(self.min_spreads))
        # Round to limit the number of distinct values that the exact percentile keeps in memory.
        quartiles = [
            percentile(F.round(col("vector")[i], _QUARTILE_DECIMALS), [0.25, 0.5, 0.75])
            for i in dims
        ]
        group_stats = df.groupBy("group").agg(
            count("*").alias("n"), array(*quartiles).alias("q")
        )
        spreads = [(col("q")[i][2] - col("q")[i][0]) / _NORMAL_IQR for i in dims]
        scales = [
            1 / hypot(spread, lit(min_spread))
            for spread, min_spread in zip(spreads, self.min_spreads)
        ]
        return group_stats.where(col("n") >= self.min_rows).select(
            "group",
            array(*(col("q")[i][1] for i in dims)).alias("center"),
            array(
                *(scales[i] if i == j else lit(0.0) for i in dims for j in dims)
            ).alias("whitener"),
            lit(math.inf).alias("log_det"),
        )

    def _concentrate(self, df: DataFrame, estimates: DataFrame) -> DataFrame:
        terms = ["1D", *(f"vector[{i}]" for i in range(len(self.min_spreads)))]
        sums = ", ".join(
            f"sum({left} * {right})"
            for left, right in combinations_with_replacement(terms, 2)
        )
        shell = floor(_SHELLS * log(self.squared_distance() + 0.01))
        # A separate grouping key gives the aggregation its own shuffle, so Spark can split skewed join partitions.
        shell_key = struct("group", "log_det", shell.alias("shell")).alias("cell")
        shells = (
            df.join(estimates, "group")
            .groupBy(shell_key)
            .agg(F.expr(f"array({sums})").alias("moments"))
        )
        sorted_moments = sort_array(collect_list(struct("cell.shell", "moments")))[
            "moments"
        ]
        group_moments = shells.groupBy("cell.group", "cell.log_det").agg(
            sorted_moments.alias("shells")
        )

        def estimate_groups(batches: Batches) -> Batches:
            for batch in batches:
                for row in range(batch.num_rows):
                    yield pa.RecordBatch.from_pylist(
                        [self._estimate(**batch.slice(row, 1).to_pylist()[0])]
                    )

        return group_moments.mapInArrow(estimate_groups, _ESTIMATE_SCHEMA)

    def _estimate(self, group: str, log_det: float, shells: list[list[float]]) -> dict:
        """Compute an estimate from the innermost shells, prorating the shell at the ``support`` cutoff."""
        n_dims = len(self.min_spreads)
        moments = np.array(shells)
        counts = moments[:, 0]
        weights = np.clip(
            (self.support * counts.sum() - (counts.cumsum() - counts)) / counts, 0, 1
        )
        means = np.zeros((n_dims + 1, n_dims + 1))
        means[np.triu_indices(n_dims + 1)] = weights @ moments / (weights @ counts)
        means += np.triu(means, 1).T
        center = means[0, 1:]
        # Consistency correction: truncating a normal distribution scales its variance down by this factor.
        shrinkage = (
            chi_square_cdf(chi_square_quantile(self.support, n_dims), n_dims + 2)
            / self.support
        )
        covariance = (means[1:, 1:] - np.outer(center, center)) / shrinkage + np.diag(
            np.square(self.min_spreads)
        )
        new_log_det = np.linalg.slogdet(covariance).logabsdet
        return {
            "group": group,
            "n": int(counts.sum()),
            "center": center.tolist(),
            "whitener": np.linalg.inv(np.linalg.cholesky(covariance)).ravel().tolist(),
            "log_det": new_log_det,
            "gain": log_det - new_log_det,
        }


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    half_value, shape = value / 2, dof / 2
    term = math.exp(shape * math.log(half_value) - half_value - math.lgamma(shape + 1))
    total = 0.0
    while total + term > total:
        total, shape = total + term, shape + 1
        term *= half_value / shape
    return total


def chi_square_quantile(probability: float, dof: int) -> float:
    """Find the chi-square quantile at ``probability`` for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 4.0 * dof + 200
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
