"""Vectorised lower credible bounds for beta distributions."""

import math

import numpy as np

# Each iteration adds one bit of precision to a bound.
BISECTION_ITERATIONS = 36
# Sufficient for tails up to `MAX_TAIL_PROBABILITY`, however large the parameters. Convergence is slow nearer the mean.
CONTINUED_FRACTION_DEPTH = 40
MAX_TAIL_PROBABILITY = 0.2


def beta_lower_bound(
    alpha: np.ndarray, beta: np.ndarray, tail_probability: float
) -> np.ndarray:
    """Compute the `tail_probability` quantile of each beta distribution by bisection."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_norm = log_gamma(alpha) + log_gamma(beta) - log_gamma(alpha + beta)
    # For beta >= 3, the CDF at the convergence threshold exceeds `MAX_TAIL_PROBABILITY`, so cap the search there.
    upper_limit = np.where(beta >= 3, _convergence_threshold(alpha, beta), 1)
    bound = np.zeros(len(alpha))
    for iteration in range(1, BISECTION_ITERATIONS + 1):
        midpoint = bound + upper_limit / 2**iteration
        bound = np.where(
            _beta_cdf(midpoint, alpha, beta, log_norm) <= tail_probability,
            midpoint,
            bound,
        )
    return bound


def _convergence_threshold(alpha: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return (alpha + 1) / (alpha + beta + 2)


def _beta_cdf(
    x: np.ndarray, a: np.ndarray, b: np.ndarray, log_norm: np.ndarray
) -> np.ndarray:
    """Evaluate the regularised incomplete beta function by continued fraction (Abramowitz and Stegun, 26.5.8)."""
    # The fraction converges below the threshold. Above it, use the symmetry I(x; a, b) = 1 - I(1 - x; b, a).
    use_symmetry = x > _convergence_threshold(a, b)
    x, a, b = np.where(use_symmetry, (1 - x, b, a), (x, a, b))
    # Truncating at an even term overestimates near the mean, so the error never steers the bisection towards it.
    fraction = np.full(len(x), np.inf)
    for m in range(CONTINUED_FRACTION_DEPTH, 0, -1):
        fraction = 1 - (a + m) * (a + b + m) * x / (
            (a + 2 * m) * (a + 2 * m + 1) * fraction
        )
        fraction = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m) * fraction)
    fraction = 1 - (a + b) * x / ((a + 1) * fraction)
    tail_probability = np.minimum(
        np.exp(a * np.log(x) + b * np.log1p(-x) - log_norm) / (a * fraction), 1
    )
    return np.where(use_symmetry, 1 - tail_probability, tail_probability)
