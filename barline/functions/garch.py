"""Maximum likelihood of GARCH(1,1) with Student-t errors, for one series of returns.

The likelihood often has a long ridge and maxima at the edge of the allowed parameters, where a single
search from one start stops early. Here a coarse grid chooses the starts, every search is restarted
until it stands still, and the parametrisation comes arbitrarily near to the edges.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np

from barline.functions.timeseries import backcast, garch_variance, nelder_mead, t_loglik

# Start values: alpha + beta, the share of alpha in it, and degrees of freedom.
PERSISTENCE, NEWS_SHARE, TAILS = (0.3, 0.9, 0.97, 0.995, 0.9999), (0.02, 0.08, 0.3), (3.0, 6.0, 60.0)
SEARCHES = 3


def log_likelihood(e: np.ndarray, omega: float, alpha: float, beta: float, nu: float, start: float) -> float:
    """Log likelihood of zero-mean returns; ``start`` is the variance before the first."""
    variance = garch_variance(e, omega, alpha, min(beta, 1 - 1e-9), start)
    if not (np.isfinite(variance).all() and variance.min() > 0):
        return -math.inf
    return t_loglik(e, variance, nu)


def _parameters(z: np.ndarray) -> tuple[float, float, float, float]:
    omega, total, share = math.exp(min(z[0], 300)), 1 / (1 + math.exp(-z[1])), 1 / (1 + math.exp(-z[2]))
    return omega, total * share, total * (1 - share), 2 + math.exp(min(max(z[3], -14), 14))


def fit_garch_t(e: np.ndarray, min_values: int = 30) -> dict | None:
    """The most likely ``omega``, ``alpha``, ``beta`` and ``nu``; None for short or constant series.

    ``omega > 0``, ``alpha, beta >= 0``, ``alpha + beta <= 1`` and ``nu > 2``.
    """
    if len(e) < min_values or e.min() == e.max():
        return None
    start, variance = backcast(e), float(np.mean(e ** 2))
    start = start or variance

    def loss(z: np.ndarray) -> float:
        if np.abs(z).max() > 500:
            return math.inf
        value = log_likelihood(e, *_parameters(z), start)
        return -value if math.isfinite(value) else 1e300

    grid = [np.array([math.log(variance * (1 - total)), math.log(total / (1 - total)),
                      math.log(share / (1 - share)), math.log(nu - 2)])
            for total, share, nu in product(PERSISTENCE, NEWS_SHARE, TAILS)]
    best, lowest = None, math.inf
    for z in sorted(grid, key=loss)[:SEARCHES]:
        before = math.inf
        for step in (0.7, 1.5, 0.4, 1.0, 0.3):
            z, value, _ = nelder_mead(loss, z, np.full(4, step), iters=300, tol=1e-8)
            if before - value < 0.01:
                break
            before = value
        if value < lowest:
            best, lowest = z, value
    omega, alpha, beta, nu = _parameters(best)
    return {"omega": omega, "alpha": alpha, "beta": beta, "nu": nu, "start_variance": start,
            "log_likelihood": -lowest, "n_fitted": len(e)}
