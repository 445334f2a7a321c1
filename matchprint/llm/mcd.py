"""Minimum covariance determinant (MCD) estimation for a block of vectors (Rousseeuw and Van Driessen, 1999).

Each feature is expressed in units of its smallest meaningful spread, and every scatter matrix is
regularized by adding the identity. This stops a mostly constant feature from making the matrix
singular or turning small deviations into outliers.
"""

import math
from functools import cache

import numpy as np

# Fraction of rows in the MCD support, and fraction of normally distributed rows kept by reweighting.
SUPPORT_FRACTION = 0.6
INLIER_QUANTILE = 0.975


def chi_square_cdf(value: float, degrees: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = degrees / 2, value / 2
    terms = range(int(4 * half_value) + 50)
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in terms
    )


@cache
def chi_square_quantile(share: float, degrees: int) -> float:
    """Find the chi-square quantile at probability `share` by bisection."""
    low, high = 0.0, 10.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


@cache
def _consistency_factor(share: float, degrees: int) -> float:
    """Return the covariance correction factor for a normal distribution truncated to its central `share`."""
    return share / chi_square_cdf(chi_square_quantile(share, degrees), degrees + 2)


def compute_moments(vectors: np.ndarray) -> np.ndarray:
    """Return the count, sums and sums of products as one matrix, which is additive across blocks."""
    augmented = np.column_stack([np.ones(len(vectors)), vectors])
    return augmented.T @ augmented


def estimate(
    moments: np.ndarray, share: float = INLIER_QUANTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate a distribution's centre and scatter matrix from the moments of its central `share`."""
    centre = moments[0, 1:] / moments[0, 0]
    covariance = moments[1:, 1:] / moments[0, 0] - np.outer(centre, centre)
    return centre, covariance * _consistency_factor(share, len(centre)) + np.eye(
        len(centre)
    )


def squared_distances(
    vectors: np.ndarray, centre: np.ndarray, scatter: np.ndarray
) -> np.ndarray:
    """Return the squared Mahalanobis distance of each vector."""
    deviations = vectors - centre
    return np.einsum("ij,ij->i", deviations @ np.linalg.inv(scatter), deviations)


def _run_concentration_steps(
    vectors: np.ndarray, distances: np.ndarray
) -> tuple[float, np.ndarray]:
    """Refit to the nearest rows until convergence; return the log-determinant and squared distances."""
    support_size = math.ceil(SUPPORT_FRACTION * len(vectors))
    best_log_det = math.inf
    while True:
        centre, scatter = estimate(
            compute_moments(
                vectors[np.argpartition(distances, support_size - 1)[:support_size]]
            ),
            SUPPORT_FRACTION,
        )
        log_det = np.linalg.slogdet(scatter)[1]
        if log_det > best_log_det - 1e-6:
            return best_log_det, distances
        best_log_det = log_det
        distances = squared_distances(vectors, centre, scatter)


def inlier_moments(vectors: np.ndarray) -> np.ndarray:
    """Fit the MCD estimator and return the moment matrix of its inliers (see `compute_moments`).

    The search is deterministic: it starts from the rows nearest to the median under three metrics.
    """
    vectors = vectors[np.lexsort(vectors.T)]
    deviations = np.abs(vectors - np.median(vectors, axis=0))
    scaled = deviations / np.hypot(np.median(deviations, axis=0), 1)
    initial_distances = [
        np.square(scaled).sum(axis=1),
        scaled.max(axis=1),
        deviations.sum(axis=1),
    ]
    _, distances = min(
        (_run_concentration_steps(vectors, initial) for initial in initial_distances),
        key=lambda fit: fit[0],
    )
    return compute_moments(
        vectors[distances <= chi_square_quantile(INLIER_QUANTILE, vectors.shape[1])]
    )
