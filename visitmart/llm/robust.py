"""Minimum covariance determinant (MCD) estimation for many cohorts at once (Rousseeuw and Van Driessen 1999).

Each concentration step (C-step) refits the mean and covariance on the points nearest to the current estimate, which
lowers the determinant. A step is a single aggregation over all points: moments are summed in narrow distance bins,
and the nearest bins are combined. Points are never sampled or sorted, and each cohort is reduced to at most a few
hundred bins before refitting, regardless of its size.

Features must be scaled so that one unit is the smallest meaningful difference. Each covariance is regularized by adding
the identity, so a mostly constant feature, like many ratios in clean text, cannot make it singular.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import reduce
from operator import add
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    floor,
    hypot,
    inline,
    lit,
    log2,
    percentile,
    stddev_pop,
    struct,
)

from visitmart.operators.joins import Lookup
from visitmart.workspace import materialize

MAX_STEPS = 30
# Stop iterating once no log-determinant decreases by more than this.
CONVERGENCE_TOLERANCE = 0.02
INLIER_QUANTILE = 0.999
DISTANCE_BINS_PER_DOUBLING = 8

_ESTIMATE_SCHEMA = "cohort string, start string, centre array<double>, whitening array<double>, log_det double, gain double"


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, given the ``centre`` and ``whitening`` columns."""
    terms = [[] for _ in range(dimensions)]
    for i, (row, column) in enumerate(zip(*np.tril_indices(dimensions))):
        terms[row].append(f"whitening[{i}] * (point[{column}] - centre[{column}])")
    return reduce(add, [expr(f"pow({' + '.join(row)}, 2)") for row in terms])


def fit_robust_estimates(
    points: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Estimate ``centre`` and ``whitening`` from the ``point`` arrays of each ``cohort`` (a non-null string).

    ``whitening`` is the lower triangle of the covariance's inverse Cholesky factor. The fit uses the most concentrated
    ``support`` fraction of the points, so the rest may be arbitrary outliers. It is initialized from both the median
    and the mean, keeps the estimate with the smaller determinant, and then refits on all of that estimate's inliers.
    """
    points = materialize(points)
    estimates = Lookup.measure(
        materialize(_initial_estimates(points, dimensions)), "cohort"
    )
    for _ in range(MAX_STEPS):
        updated = _update_estimates(
            estimates.join(points),
            dimensions,
            support,
            _trimming_factor(dimensions, support),
        )
        estimates = replace(estimates, table=materialize(updated))
        if estimates.table.filter(col("gain") > CONVERGENCE_TOLERANCE).isEmpty():
            break
    min_det_estimate = F.min(struct("log_det", "start", "centre", "whitening")).alias(
        "tightest"
    )
    best = (
        estimates.table.groupBy("cohort")
        .agg(min_det_estimate)
        .select("cohort", "tightest.*")
    )
    is_inlier = squared_distance(dimensions) <= chi_square_quantile(
        dimensions, INLIER_QUANTILE
    )
    final = _update_estimates(
        replace(estimates, table=best).join(points).filter(is_inlier),
        dimensions,
        support=1.0,
        factor=1.0,
    )
    return materialize(final.select("cohort", "centre", "whitening"))


def _initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Initialize each cohort from its median and its mean. Rounding bounds the cardinality for exact quartiles."""
    features = [col("point")[axis] for axis in range(dimensions)]
    quartiles = [
        percentile(F.round(feature, 1), [0.25, 0.5, 0.75]) for feature in features
    ]
    normal_iqr = 2 * NormalDist().inv_cdf(0.75)

    def make_estimate(name: str, centre: list[Column], scale: list[Column]) -> Column:
        lower_indices = zip(*np.tril_indices(dimensions))
        whitening = [
            1 / hypot(scale[row], 1.0) if row == column else lit(0.0)
            for row, column in lower_indices
        ]
        fields = {
            "start": lit(name),
            "centre": array(centre),
            "whitening": array(whitening),
        }
        return struct([value.alias(field) for field, value in fields.items()])

    estimates = array(
        make_estimate(
            "median",
            [q[1] for q in quartiles],
            [(q[2] - q[0]) / normal_iqr for q in quartiles],
        ),
        make_estimate(
            "mean", [avg(x) for x in features], [stddev_pop(x) for x in features]
        ),
    )
    summary = points.groupBy("cohort").agg(estimates.alias("starts"))
    return summary.select(
        "cohort", inline("starts"), lit(float("inf")).alias("log_det")
    )


def _update_estimates(
    points_with_estimates: DataFrame, dimensions: int, support: float, factor: float
) -> DataFrame:
    """Compute the next estimates from points joined with their current estimates."""
    sums = [f"sum(point[{axis}])" for axis in range(dimensions)]
    products = [
        f"sum(point[{row}] * point[{column}])"
        for row, column in zip(*np.tril_indices(dimensions))
    ]
    moments = expr(f"array(count(*), {', '.join(sums + products)})").alias("moments")
    distance_bin = floor(
        DISTANCE_BINS_PER_DOUBLING * log2(squared_distance(dimensions) + 1e-3)
    ).alias("shell")
    bins = points_with_estimates.groupBy(
        "cohort", "start", "log_det", distance_bin
    ).agg(moments)
    return bins.groupBy("cohort", "start").applyInArrow(
        _make_refit_function(dimensions, support, factor), _ESTIMATE_SCHEMA
    )


def _make_refit_function(
    dimensions: int, support: float, factor: float
) -> Callable[[pa.Table], pa.Table]:
    lower_indices = np.tril_indices(dimensions)

    def refit(bins: pa.Table) -> pa.Table:
        moments = np.array(bins.sort_by("shell")["moments"].to_pylist())
        counts = moments[:, 0]
        # Points in the bin at the support cutoff are effectively tied, so each gets a fractional weight.
        weights = np.clip(
            (support * counts.sum() - (counts.cumsum() - counts)) / counts, 0, 1
        )
        means = weights @ moments[:, 1:] / (weights @ counts)
        centre = means[:dimensions]
        second_moments = np.zeros((dimensions, dimensions))
        second_moments[lower_indices] = second_moments.T[lower_indices] = means[
            dimensions:
        ]
        cholesky = np.linalg.cholesky(
            factor * (second_moments - np.outer(centre, centre)) + np.eye(dimensions)
        )
        log_det = 2 * np.log(cholesky.diagonal()).sum()
        previous = bins.slice(0, 1).to_pylist()[0]
        estimate = {
            "cohort": previous["cohort"],
            "start": previous["start"],
            "centre": centre,
            "whitening": np.linalg.inv(cholesky)[lower_indices],
            "log_det": log_det,
            "gain": previous["log_det"] - log_det,
        }
        return pa.Table.from_pylist([estimate])

    return refit


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the normal approximation to the cube root of a reduced chi-square variable (Wilson and Hilferty 1931)."""
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, variance**0.5)


def chi_square_quantile(dof: int, probability: float) -> float:
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _trimming_factor(dimensions: int, support: float) -> float:
    """Return the consistency factor for a covariance fitted on the central ``support`` fraction of Gaussian data."""
    cutoff = chi_square_quantile(dimensions, support)
    return support / _wilson_hilferty_distribution(dimensions + 2).cdf(
        (cutoff / (dimensions + 2)) ** (1 / 3)
    )
