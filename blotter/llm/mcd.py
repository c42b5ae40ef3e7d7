"""Minimum covariance determinant (MCD) estimation for many groups of any size (Rousseeuw and Van Driessen, 1999).

The MCD estimate is the mean and covariance of the subset, a fixed fraction of a group's points, whose covariance has
the smallest determinant. A concentration step (C-step) refits on the points nearest to the current estimate and never
increases the determinant. As in FAST-MCD, several initial estimates are tried on a bounded subsample, and the best is
then refined on all of the group's points. Each of those C-steps is a single aggregation of moments by distance bin.

The squared ``resolution`` values are added to the diagonal of every covariance matrix. This ridge term keeps the
matrix non-singular when most points share a value in some dimension, and sets the smallest meaningful difference.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.lookup import Lookup
from blotter.sources.scratch import spill_with_metrics

_SUBSAMPLE_SIZE = 1024
_NUM_STARTS = 12
_MAX_C_STEPS = 20
# A group has converged once its log-determinant decreases by less than this amount per dimension.
_CONVERGENCE_TOLERANCE = 0.002
_BINS_PER_LOG_UNIT = 32
_REWEIGHTING_QUANTILE = 0.975
_ESTIMATE_SCHEMA = (
    "group long, points long, log_det double, settled boolean,"
    " centre array<double>, whitening array<double>, final_centre array<double>, final_whitening array<double>"
)


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at ``value`` using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    terms = range(int(value) + 60)
    return math.fsum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert the chi-square CDF with ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, given ``centre`` and the lower-triangular ``whitening``."""
    deltas = [f"(point[{n}] - centre[{n}])" for n in range(dimensions)]
    rows = [
        [f"whitening[{i * dimensions + j}] * {deltas[j]}" for j in range(i + 1)]
        for i in range(dimensions)
    ]
    return F.expr(" + ".join(f"pow({' + '.join(row)}, 2)" for row in rows))


def fit_robust_covariance(
    points: DataFrame, resolution: list[float], support: float
) -> Lookup:
    """Return each ``group``'s ``point`` count and reweighted MCD estimate (``centre`` and ``whitening``)."""
    estimator = _Fit.of(resolution, support)
    point_hash = F.xxhash64("point")
    subsample = points.groupBy(
        "group", F.pmod(point_hash, F.lit(_SUBSAMPLE_SIZE)).alias("slot")
    )
    subsample = subsample.agg(F.min_by("point", point_hash).alias("point"))
    estimates = subsample.groupBy("group").applyInArrow(
        lambda sample: estimator.best_start(sample), _ESTIMATE_SCHEMA
    )

    deltas = [f"(point[{n}] - centre[{n}])" for n in range(len(resolution))]
    products = [
        f"{deltas[i]} * {deltas[j]}" for i, j in zip(*np.tril_indices(len(resolution)))
    ]
    moments = F.expr(
        f"array({', '.join(f'sum({term})' for term in ['1d', *deltas, *products])}) AS moments"
    )
    distance_bin = F.floor(
        F.log(squared_mahalanobis_distance(len(resolution)) + 0.01) * _BINS_PER_LOG_UNIT
    ).alias("bin")
    row_bytes = 8 * len(resolution) * (len(resolution) + 2)
    for step in range(_MAX_C_STEPS + 1):
        estimates, metrics = spill_with_metrics(
            estimates, groups=F.count("*"), moving=F.count_if(~F.col("settled"))
        )
        if not metrics["moving"] or step == _MAX_C_STEPS:
            break
        active = estimates.where("NOT settled")
        lookup = Lookup(
            active.select("group", "centre", "whitening"),
            metrics["moving"],
            row_bytes * metrics["moving"],
        )
        bins = (
            lookup.join(points, ["group"], "inner")
            .groupBy("group", distance_bin)
            .agg(moments)
        )
        updated = bins.groupBy("group").cogroup(active.select("*").groupBy("group"))
        updated = updated.applyInArrow(
            lambda bins, previous: estimator.step(bins, previous), _ESTIMATE_SCHEMA
        )
        estimates = updated.union(estimates.where("settled"))
    reweighted = estimates.selectExpr(
        "group", "points", "final_centre AS centre", "final_whitening AS whitening"
    )
    return Lookup(reweighted, metrics["groups"], row_bytes * metrics["groups"])


@dataclass(frozen=True)
class _Gaussian:
    centre: np.ndarray
    whitening: np.ndarray

    @property
    def log_det(self) -> float:
        return -2 * np.log(np.diag(self.whitening)).sum()


@dataclass(frozen=True)
class _Fit:
    """In-memory MCD computations for one group. Consistency factors correct the bias from trimming normal data."""

    ridge: np.ndarray
    support: float
    support_factor: float
    reweighting_limit: float
    reweighting_factor: float

    @classmethod
    def of(cls, resolution: list[float], support: float) -> "_Fit":
        def correction(fraction: float) -> float:
            return fraction / chi_square_cdf(
                chi_square_quantile(fraction, len(resolution)), len(resolution) + 2
            )

        cutoff = chi_square_quantile(_REWEIGHTING_QUANTILE, len(resolution))
        return cls(
            np.diag(np.square(resolution)),
            support,
            correction(support),
            cutoff,
            correction(_REWEIGHTING_QUANTILE),
        )

    def best_start(self, sample: pa.Table) -> pa.Table:
        """Run C-steps from the median, the full sample and small random subsets; return the lowest-determinant fit."""
        points = np.array(sample.sort_by("slot")["point"].to_pylist())
        support_size = math.ceil(self.support * len(points))
        subsets = np.random.default_rng(0).integers(
            len(points), size=(_NUM_STARTS, points.shape[1] + 1)
        )
        candidates = []
        for subset in [
            np.median(points, axis=0, keepdims=True),
            points,
            *points[subsets],
        ]:
            estimate, previous_log_det = self._of_points(subset), math.inf
            for _ in range(_MAX_C_STEPS):
                distances = np.square(
                    (points - estimate.centre) @ estimate.whitening.T
                ).sum(axis=1)
                estimate = self._of_points(
                    points[np.argsort(distances, kind="stable")[:support_size]]
                )
                if estimate.log_det > previous_log_det - _CONVERGENCE_TOLERANCE:
                    break
                previous_log_det = estimate.log_det
            candidates.append(estimate)
        best = min(candidates, key=lambda estimate: estimate.log_det)
        return _build_estimate_row(
            sample["group"][0].as_py(), len(points), math.inf, False, best, best
        )

    def step(self, bins: pa.Table, previous: pa.Table) -> pa.Table:
        """Run one C-step on a group's moments per distance bin and return the raw and reweighted estimates."""
        (previous,), bins = previous.to_pylist(), bins.sort_by("bin")
        moments = np.array(bins["moments"].to_pylist())
        counts = moments[:, 0]
        weights = np.clip(
            (math.ceil(self.support * counts.sum()) - np.cumsum(counts)) / counts + 1,
            0,
            1,
        )
        inliers = np.maximum(
            weights,
            bins["bin"].to_numpy()
            < math.log(self.reweighting_limit) * _BINS_PER_LOG_UNIT,
        )
        raw = self._of_moments(
            previous["centre"], weights @ moments, self.support_factor
        )
        reweighted = self._of_moments(
            previous["centre"], inliers @ moments, self.reweighting_factor
        )
        converged = bool(
            raw.log_det > previous["log_det"] - _CONVERGENCE_TOLERANCE * len(self.ridge)
        )
        return _build_estimate_row(
            previous["group"],
            int(counts.sum()),
            raw.log_det,
            converged,
            raw,
            reweighted,
        )

    def _of_points(self, points: np.ndarray) -> _Gaussian:
        centred = points - points.mean(axis=0)
        return self._gaussian(
            points.mean(axis=0), centred.T @ centred / len(points) * self.support_factor
        )

    def _of_moments(
        self, origin: list[float], moments: np.ndarray, correction: float
    ) -> _Gaussian:
        mean, products = np.split(moments[1:] / moments[0], [len(origin)])
        lower = np.zeros_like(self.ridge)
        lower[np.tril_indices(len(origin))] = products
        return self._gaussian(
            origin + mean,
            (lower + np.tril(lower, -1).T - np.outer(mean, mean)) * correction,
        )

    def _gaussian(self, centre: np.ndarray, covariance: np.ndarray) -> _Gaussian:
        return _Gaussian(
            centre, np.linalg.inv(np.linalg.cholesky(covariance + self.ridge))
        )


def _build_estimate_row(
    group: int,
    num_points: int,
    log_det: float,
    converged: bool,
    raw: _Gaussian,
    final: _Gaussian,
) -> pa.Table:
    row = {
        "group": group,
        "points": num_points,
        "log_det": log_det,
        "settled": converged,
    }
    row |= {"centre": raw.centre, "whitening": raw.whitening.ravel()}
    return pa.Table.from_pylist(
        [
            row
            | {"final_centre": final.centre, "final_whitening": final.whitening.ravel()}
        ]
    )
