"""Vectorized quantile function (inverse CDF) of the beta distribution."""

import math

import numpy as np

# Each bisection halves the search interval, so this many narrow it to less than 1e-12.
_BISECTIONS = 40
_TOLERANCE = 1e-13
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def beta_quantile(
    probability: float, alpha: np.ndarray, beta: np.ndarray
) -> np.ndarray:
    """Return the quantile at ``probability`` for each pair of shape parameters.

    A zero shape parameter puts all mass at that endpoint. Duplicate pairs, common in sparse groups, are solved once.
    """
    unique_shapes, inverse_indices = np.unique(
        np.maximum([alpha, beta], 1e-300), axis=1, return_inverse=True
    )
    alpha, beta = unique_shapes
    log_scale = _log_gamma(alpha + beta) - _log_gamma(alpha) - _log_gamma(beta)
    estimate = np.full(len(alpha), 0.5)
    for step in range(2, _BISECTIONS + 2):
        # The continued fraction converges quickly below the mean, so evaluate the upper tail instead when above it.
        use_upper_tail = estimate > (alpha + 1) / (alpha + beta + 2)
        x, a, b = np.where(
            use_upper_tail, [1 - estimate, beta, alpha], [estimate, alpha, beta]
        )
        tail = np.exp(
            log_scale + a * np.log(x) + b * np.log1p(-x) - np.log(a)
        ) / _continued_fraction(x, a, b)
        estimate += (
            np.where(np.where(use_upper_tail, 1 - tail, tail) < probability, 1, -1)
            * 0.5**step
        )
    return estimate[inverse_indices.ravel()]


def _continued_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate the denominator of the incomplete beta function (DLMF 8.17.22) using Lentz's method."""
    result, active = np.ones(len(x)), np.arange(len(x))
    c, d, m = np.ones(len(x)), np.zeros(len(x)), 0
    while len(active):
        odd_term = -(a + m) / (a + 2 * m) * (a + b + m) * x / (a + 2 * m + 1)
        m += 1
        even_term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        delta = 1
        for term in (odd_term, even_term):
            c, d = 1 + term / c, 1 / (1 + term * d)
            delta = delta * c * d
        result[active] *= delta
        unconverged = np.abs(delta - 1) > _TOLERANCE
        active, x, a, b, c, d = (
            values[unconverged] for values in (active, x, a, b, c, d)
        )
    return result
