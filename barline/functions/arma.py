"""Likelihood fit of one regression whose error has autoregressive and moving-average terms."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ROUNDS = 100
# Rounds end when the sum of squares falls by a smaller share than this.
TOLERANCE = 1e-8


def settled(coefs: np.ndarray) -> bool:
    """Whether a recursion with these coefficients dies out."""
    if not len(coefs):
        return True
    step = np.eye(len(coefs), k=-1)
    step[0] = coefs
    return bool(np.abs(np.linalg.eigvals(step)).max() < 0.999)


def _lag(values: np.ndarray, k: int) -> np.ndarray:
    """Values ``k`` rows earlier, 0 before the first."""
    return np.concatenate([np.zeros((k, *values.shape[1:])), values])[:len(values)]


def _without_ma(values: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Solve ``out[t] + ma[0] * out[t-1] + ... = values[t]`` for every column.

    The recursion's response to a single 1 is followed until it has died out; the rest is a
    convolution with it, so no loop runs over rows and columns.
    """
    n, q = len(values), len(ma)
    if not ma.any():
        return values
    response, back = np.zeros(n + q), -ma[::-1]
    response[q] = 1.0
    for t in range(q + 1, n + q):
        response[t] = back @ response[t - q:t]
        if t % 64 == 0 and np.abs(response[t - q + 1:t + 1]).max() < 1e-18:
            break
    size = 1 << (2 * n - 1).bit_length()
    spectrum = np.fft.rfft(response[q:], size)
    return np.fft.irfft(np.fft.rfft(values, size, axis=0) * spectrum[:, None], size, axis=0)[:n]


class ArmaFit(NamedTuple):
    """Coefficients, their standard errors (unused: NaN), errors, innovations, log-likelihood."""
    coef: np.ndarray
    std_error: np.ndarray
    u: np.ndarray
    e: np.ndarray
    log_likelihood: float


def fit_by_likelihood(y: np.ndarray, x: np.ndarray, start: np.ndarray, used: np.ndarray,
                      max_order: int) -> ArmaFit:
    """Maximise the Gaussian likelihood, given zero errors before the first row.

    ``start`` holds the coefficients of the columns of ``x``, then ``max_order`` autoregressive and
    as many moving-average ones; only those marked in ``used`` are free. With the variance at its
    best value the likelihood falls as the innovations' sum of squares grows, so each round steps
    towards the least-squares solution of the innovations' tangent, and halves the step until the
    sum falls and both recursions die out.
    """
    n, k = x.shape
    lags = range(1, max_order + 1)

    def innovations(coef: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        u = y - x @ coef[:k]
        own = u - sum(a * _lag(u, i) for i, a in zip(lags, coef[k:k + max_order]))
        return u, _without_ma(own[:, None], coef[k + max_order:])[:, 0]

    def slopes(coef: np.ndarray, u: np.ndarray, e: np.ndarray) -> np.ndarray:
        ar = coef[k:k + max_order]
        columns = [sum(a * _lag(x, i) for i, a in zip(lags, ar)) - x]
        columns += [-_lag(u, i)[:, None] for i in lags] + [-_lag(e, i)[:, None] for i in lags]
        return _without_ma(np.concatenate(columns, axis=1)[:, used], coef[k + max_order:])

    def allowed(coef: np.ndarray) -> bool:
        return settled(coef[k:k + max_order]) and settled(-coef[k + max_order:])

    coef = np.where(used, start, 0.0)
    u, e = innovations(coef)
    for _ in range(ROUNDS):
        tangent = slopes(coef, u, e)
        scale = np.maximum(np.sqrt((tangent ** 2).sum(axis=0)), 1e-300)
        step = np.zeros(len(coef))
        step[used] = np.linalg.lstsq(tangent / scale, -e, rcond=1e-10)[0] / scale
        before = e @ e
        for halvings in range(30):
            tried = coef + step / 2 ** halvings
            if allowed(tried):
                u_tried, e_tried = innovations(tried)
                if e_tried @ e_tried < before:
                    coef, u, e = tried, u_tried, e_tried
                    break
        if before - e @ e <= TOLERANCE * before:
            break
    tangent = slopes(coef, u, e)
    scale = np.maximum(np.sqrt((tangent ** 2).sum(axis=0)), 1e-300)
    spread = np.diag(np.linalg.pinv((tangent / scale).T @ (tangent / scale), 1e-10, True))
    variance = float(e @ e) / n
    std_error = np.full(len(coef), np.nan)
    std_error[used] = np.sqrt(np.clip(spread, 0, None) * variance) / scale
    return ArmaFit(coef, std_error, u, e, -0.5 * n * (np.log(2 * np.pi * variance) + 1))
