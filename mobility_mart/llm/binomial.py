"""Exact binomial tail probabilities and confidence bounds."""

import math


def binomial_cdf(successes: int, trials: int, p: float) -> float:
    """Return the probability of at most ``successes`` in ``trials`` independent trials."""
    if successes < 0:
        return 0.0
    if successes >= trials or p <= 0:
        return 1.0
    if p >= 1:
        return 0.0
    if successes > trials * p:
        return 1 - binomial_cdf(trials - successes - 1, trials, 1 - p)
    failures = trials - successes
    log_comb = (
        math.lgamma(trials + 1) - math.lgamma(successes + 1) - math.lgamma(failures + 1)
    )
    term = math.exp(log_comb + successes * math.log(p) + failures * math.log1p(-p))
    # Terms decrease monotonically below the mean, so the sum converges quickly.
    total = 0.0
    while total + term > total:
        total += term
        term *= successes * (1 - p) / ((trials - successes + 1) * p)
        successes -= 1
    return total


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at confidence level ``1 - alpha``."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        if binomial_cdf(successes, trials, mid) > alpha:
            low = mid
        else:
            high = mid
    return high
