"""Chi-square CDF and quantiles, for squared Mahalanobis distances of normally distributed data."""

import math


def chi_square_cdf(x: float, dof: int) -> float:
    """Compute P(X <= x) using the power series of the incomplete gamma function."""
    shape, half_x = dof / 2, x / 2
    term_indices = range(int(x) + 100)
    return math.fsum(
        math.exp((shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1))
        for k in term_indices
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse CDF at `probability` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high
