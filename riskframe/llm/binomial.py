"""Exact binomial tail probabilities and confidence bounds."""

import numpy as np


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """Return the probability of at most ``successes`` in ``trials``, for a rate strictly between 0 and 1."""
    k = np.arange(min(successes, trials))
    log_ratios = np.log((trials - k) / (k + 1)) + np.log(rate) - np.log1p(-rate)
    log_pmf = trials * np.log1p(-rate) + np.concatenate([[0.0], np.cumsum(log_ratios)])
    return float(np.exp(log_pmf).sum())


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound, which is below the true rate with probability at most ``alpha``."""
    low, high = 0.0, 1.0
    for _ in range(40 if successes < trials else 0):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > alpha else (low, mid)
        )
    return high
