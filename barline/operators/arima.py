"""Regression with ARIMA errors for every instrument, estimated one series at a time.

The target follows its regressors plus an error with autoregressive and moving-average terms.
Estimation is a chain of linear regressions (Hannan and Rissanen's method):

1. a Dickey-Fuller regression decides whether the series is differenced;
2. the target on its regressors gives the errors;
3. the errors on ten of their lags give the innovations;
4. the target on regressors, lagged errors and lagged innovations gives all coefficients.

The last regression's sums of products hold every order, so all orders are compared by AIC over the
same rows, and the choice does not depend on the unit of the data. Forecasts and coefficient tables
then start from the chosen order's coefficients and maximise its likelihood.

A series has one row per trading day, so one task holds it whole. Rows are shuffled once, as they are:
errors, lags and walk-forward folds, which repeat a row many times, exist only within the task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.functions.arma import fit_by_likelihood, settled
from barline.functions.distributions import norm_cdf
from barline.operators.splits import cut_folds
from barline.session import ship_package

Z95 = 1.959963984540054
KEYS = ["instrument_id", "fold_id"]
INNOVATION_LAGS = 10
# Dickey-Fuller's 5% critical value with a constant.
UNIT_ROOT_ABOVE = -2.86


def solve(products: np.ndarray, used: Sequence[int]) -> tuple[np.ndarray, np.ndarray, float]:
    """Coefficients, their covariance over the error variance, and the squared error left.

    ``products`` are the cross products of all columns, the target last. Columns are scaled to
    unit length first; of columns that depend on each other, the shortest solution is taken.
    """
    used = list(used)
    if not used:
        return np.zeros(0), np.zeros((0, 0)), float(products[-1, -1])
    scale = np.sqrt(np.diag(products)[used])
    inverse = np.linalg.pinv(products[np.ix_(used, used)] / np.outer(scale, scale), 1e-10, True)
    coef = inverse @ (products[used, -1] / scale) / scale
    return coef, inverse / np.outer(scale, scale), float(products[-1, -1] - coef @ products[used, -1])


def _lags(values: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values before each row, newest first; NaN where there is none."""
    padded = np.concatenate([np.full(n, np.nan), values])
    return np.column_stack([padded[n - k:len(padded) - k] for k in range(1, n + 1)])


def _products(columns: Sequence[np.ndarray], is_train: np.ndarray) -> tuple[np.ndarray, int]:
    """Cross products over the training rows without a missing value, and the number of those rows."""
    z = np.column_stack(columns)
    z = z[is_train & ~np.isnan(z).any(axis=1)]
    return z.T @ z, len(z)


def _plain_fit(products: np.ndarray, n: int) -> dict:
    """Least squares on all columns that are not zero throughout."""
    used = np.flatnonzero(np.diag(products)[:-1] > 0)
    coef, spread, left = solve(products, used)
    out, t = np.zeros(len(products) - 1), np.zeros(len(products) - 1)
    out[used] = coef
    error = np.sqrt(np.diag(spread) * max(left, 0) / max(1, n - len(used)))
    t[used] = np.divide(coef, error, out=np.full(len(coef), -np.inf), where=error > 0)
    return {"coef": out, "t": t}


def best_order(n_regressors: int, max_order: int, min_rows: int) -> Callable:
    """A function of cross products and their number of rows that keeps the order with the lowest AIC.

    Columns are the constant, regressors, lagged errors, lagged innovations and the target.
    Orders whose recursions don't die out are passed over; ties go to the lower order.
    """
    def fit(products: np.ndarray, n: int) -> dict | None:
        if n < min_rows or products[-1, -1] <= 0:
            return None
        regressors, ar = np.diag(products)[1:1 + n_regressors] > 0, 1 + n_regressors
        orders = [(p, q, constant) for p in range(max_order + 1) for q in range(max_order + 1)
                  for constant in (True, False)]
        lags = np.arange(max_order)
        used = np.array([np.r_[constant, regressors, lags < p, lags < q] for p, q, constant in orders])
        # All orders are solved in one call: columns that an order leaves out are 0 in its matrix.
        scale = np.sqrt(np.diag(products)[:-1])
        scale = np.where(scale > 0, scale, 1.0)
        aims = products[:-1, -1] / scale
        matrices = products[:-1, :-1] / np.outer(scale, scale) * (used[:, :, None] & used[:, None, :])
        inverses = np.linalg.pinv(matrices, 1e-10, True)
        coefs = inverses @ aims
        left = products[-1, -1] - coefs @ aims
        if (left <= 1e-12 * products[-1, -1]).any():
            return None
        likelihoods, free = -0.5 * n * (np.log(2 * np.pi * left / n) + 1), used.sum(axis=1) + 1
        aics = 2 * free - 2 * likelihoods
        for k in np.argsort(aics, kind="stable"):
            p, q, constant = orders[k]
            coef = coefs[k] / scale
            if settled(coef[ar:ar + p]) and settled(-coef[ar + max_order:ar + max_order + q]):
                break
        else:
            return None
        used, coef, aic, likelihood = used[k], coef[used[k]], float(aics[k]), float(likelihoods[k])
        spread, sigma2 = (inverses[k] / np.outer(scale, scale))[np.ix_(used, used)], float(left[k]) / n
        error = np.sqrt(np.clip(np.diag(spread), 0, None) * sigma2)
        z = np.divide(coef, error, out=np.full(len(coef), np.inf), where=error > 0)
        wide = np.full((3, len(products) - 1), np.nan)
        wide[:, used] = coef, error, 2 * (1 - norm_cdf(np.abs(z)))
        return {"n_train": n, "p": p, "q": q, "with_intercept": constant, "aic": aic,
                "bic": aic + int(free[k]) * (math.log(n) - 2), "log_likelihood": likelihood,
                "sigma2": sigma2, "coef": np.nan_to_num(wide[0]), "std_error": wide[1],
                "p_value": wide[2], "n_fits": len(orders)}

    return fit


class Estimate(NamedTuple):
    """One series' model and its rows, differenced where ``d`` is 1; NaN stands for missing."""
    d: int
    y: np.ndarray
    x: np.ndarray
    z: np.ndarray
    before: np.ndarray
    model: dict

    def one_step_forecasts(self) -> np.ndarray:
        """Each row's target as expected from the rows before it."""
        own = np.nan_to_num(self.z) @ self.model["coef"]
        return own + self.before if self.d else own


def estimate(target: np.ndarray, x: np.ndarray, is_train: np.ndarray, max_order: int = 5,
             min_rows: int = 100) -> Estimate | None:
    """Fit one series, sorted by date. Only rows with ``is_train`` are learned from.

    Missing regressors count as 0. A series with fewer than ``min_rows`` complete training rows, or
    without any error left, such as a flat one, gets no model.
    """
    x, before = np.where(np.isnan(x), 0.0, x), _lags(target, 1)[:, 0]
    change, one = target - before, np.ones(len(target))
    products, n = _products([one, before, _lags(change, max_order), change], is_train)
    if not n:
        return None
    d, y = int(_plain_fit(products, n)["t"][1] > UNIT_ROOT_ABOVE), target
    if d:
        x, y = np.diff(x, axis=0, prepend=np.full((1, x.shape[1]), np.nan)), change
    known = np.column_stack([one, x])
    products, n = _products([known, y], is_train)
    if not n:
        return None
    u = y - known @ _plain_fit(products, n)["coef"]
    u_lags = _lags(u, INNOVATION_LAGS)
    products, n = _products([u_lags, u], is_train)
    if not n:
        return None
    e = u - u_lags @ _plain_fit(products, n)["coef"]
    z = np.column_stack([known, u_lags[:, :max_order], _lags(e, max_order)])
    model = best_order(x.shape[1], max_order, min_rows)(*_products([z, y], is_train))
    return Estimate(d, y, x, z, before, model) if model else None


def estimate_rows(rows: pd.DataFrame, target: str, regressors: Sequence[str], is_train: np.ndarray,
                  max_order: int = 5, min_rows: int = 100) -> Estimate | None:
    """:func:`estimate` on the columns of one series' rows, sorted by date."""
    x = rows[list(regressors)].to_numpy(float, na_value=np.nan)
    return estimate(rows[target].to_numpy(float, na_value=np.nan), x, is_train, max_order, min_rows)


def _numbers(design: DataFrame, regressors: Sequence[str]) -> DataFrame:
    return design.where("instrument_id is not null").select(
        "instrument_id", "trade_date", *[F.col(c).cast("double").alias(c) for c in ["target", *regressors]])


ORDERS = ("instrument_id long, fold_id int, n_train long, p int, d int, q int, with_intercept boolean, "
          "aic double, n_fits int")


def order_search_by_fold(design: DataFrame, regressors: Sequence[str], train: int = 2000,
                         validation: int = 252, test: int = 252, step: int = 252,
                         max_order: int = 5) -> DataFrame:
    """Order with the lowest AIC per instrument and walk-forward fold, on the training rows."""
    ship_package(design.sparkSession)
    names = [c.split()[0] for c in ORDERS.split(", ")]

    def search(series: pd.DataFrame) -> pd.DataFrame:
        found = []
        for fold in cut_folds(series.sort_values("trade_date"), train, validation, test, step):
            own = fold[fold["role"] == "train"]
            fit = estimate_rows(own, "target", regressors, np.ones(len(own), bool), max_order)
            if fit:
                found.append({"instrument_id": own["instrument_id"].iloc[0], "d": fit.d,
                              "fold_id": own["fold_id"].iloc[0], **fit.model})
        return pd.DataFrame(found, columns=names)

    return _numbers(design, regressors).groupBy("instrument_id").applyInPandas(search, ORDERS)


def _errors_ahead(coef: np.ndarray, u: np.ndarray, e: np.ndarray, sigma2: float, d: int, ahead: int,
                  max_order: int) -> tuple[np.ndarray, np.ndarray]:
    """Expected errors after the last training row, and the deviation of each forecast."""
    ar, ma = coef[-2 * max_order:-max_order], coef[-max_order:]
    u, e = list(u[-max_order:]), list(e[-max_order:])
    weights = [0.0] * (max_order - 1) + [1.0]
    for k in range(ahead):
        u.append(float(ar @ u[:-max_order - 1:-1] + ma @ e[:-max_order - 1:-1]))
        e.append(0.0)
        weights.append(float(ar @ weights[:-max_order - 1:-1]) + (ma[k] if k < max_order else 0.0))
    spread = np.array(weights[max_order - 1:-1])
    spread = np.cumsum(spread) if d else spread
    return np.array(u[max_order:]), np.sqrt(sigma2 * np.cumsum(spread ** 2))


FITTED = ("instrument_id long, trade_date date, segment string, actual double, fitted double, "
          "residual double, forecast double, lower double, upper double, p int, d int, q int, "
          "with_intercept boolean, aic double, bic double, log_likelihood double")
# On the first row of a series only.
PARAMETERS = "n_train double, sigma2 double, coef array<double>, std_error array<double>, p_value array<double>"


def _fit_series(series: pd.DataFrame, regressors: Sequence[str], holdout: int, max_order: int,
                min_train: int) -> pd.DataFrame | None:
    """Rows of :data:`FITTED` and :data:`PARAMETERS` for one instrument, or None without a model.

    The likelihood is maximised from the coefficients of :func:`estimate`. Rows without a target are
    passed over.
    """
    series = series.sort_values("trade_date", ignore_index=True)
    size = len(series)
    is_train = np.arange(size) < size - holdout
    start = estimate_rows(series, "target", regressors, is_train, max_order, min_train)
    if start is None:
        return None
    at = np.flatnonzero(is_train & ~np.isnan(start.y) & ~np.isnan(start.x).any(axis=1))
    known = np.column_stack([np.ones(size), start.x])
    used = ~np.isnan(start.model["std_error"])
    fit = fit_by_likelihood(start.y[at], known[at], start.model["coef"], used, max_order)
    n, free = len(at), int(used.sum()) + 1
    z = np.divide(fit.coef, fit.std_error, out=np.full(len(used), np.inf), where=fit.std_error > 0)
    sigma2 = fit.e @ fit.e / n
    target = series["target"].to_numpy(float)
    residual, forecast, margin = np.full((3, size), np.nan)
    residual[at] = fit.e
    error, deviation = _errors_ahead(fit.coef, fit.u, fit.e, sigma2, start.d, holdout, max_order)
    expected = known[size - holdout:] @ fit.coef[:known.shape[1]] + error
    forecast[size - holdout:] = target[at[-1]] + np.cumsum(expected) if start.d else expected
    margin[size - holdout:] = Z95 * deviation
    first = {"n_train": n, "sigma2": sigma2, "coef": fit.coef, "std_error": fit.std_error,
             "p_value": np.where(used, 2 * (1 - norm_cdf(np.abs(z))), np.nan)}
    return pd.DataFrame({
        "instrument_id": series["instrument_id"], "trade_date": series["trade_date"],
        "segment": np.where(is_train, "train", "test"), "actual": target, "fitted": target - residual,
        "residual": residual, "forecast": forecast, "lower": forecast - margin, "upper": forecast + margin,
        **{c: start.model[c] for c in ("p", "q", "with_intercept")}, "d": start.d,
        "aic": 2 * free - 2 * fit.log_likelihood, "bic": free * np.log(n) - 2 * fit.log_likelihood,
        "log_likelihood": fit.log_likelihood, **{c: [v] + [None] * (size - 1) for c, v in first.items()}})


def fit_and_forecast(design: DataFrame, regressors: Sequence[str], holdout: int = 252,
                     max_order: int = 5, min_train: int = 100) -> tuple[DataFrame, DataFrame]:
    """Fit each instrument on all rows but the last ``holdout`` and forecast those from there.

    Returns rows (fitted value and residual in training, forecast and 95% interval after it) and
    the coefficient table. Instruments with fewer than ``min_train`` training rows are left out.
    Both results come from the same fits, which are made anew for each one that is read.
    """
    ship_package(design.sparkSession)
    schema = f"{FITTED}, {PARAMETERS}"
    names = [c.split()[0] for c in schema.split(", ")]

    def fit(series: pd.DataFrame) -> pd.DataFrame:
        found = _fit_series(series, regressors, holdout, max_order, min_train)
        return pd.DataFrame(columns=names) if found is None else found[names]

    both = _numbers(design, regressors).groupBy("instrument_id").applyInPandas(fit, schema)
    numbers = {"actual", "fitted", "residual", "forecast", "lower", "upper"}
    table = both.select(*[F.nanvl(c, F.lit(None)).alias(c) if c in numbers else c
                          for c in [x.split()[0] for x in FITTED.split(", ")]])
    return table, coefficients(both.where("coef is not null"), regressors, max_order)


def coefficients(models: DataFrame, regressors: Sequence[str], max_order: int = 5) -> DataFrame:
    """Estimate, standard error, z, p-value, 95% interval and flag of every model parameter."""
    names = (["intercept", *regressors] + [f"ar.L{k}" for k in range(1, max_order + 1)]
             + [f"ma.L{k}" for k in range(1, max_order + 1)])
    each = F.arrays_zip(F.array(*[F.lit(x) for x in names]).alias("parameter"),
                        F.col("coef").alias("estimate"), "std_error", "p_value")
    variance = F.struct(F.lit("sigma2").alias("parameter"), F.col("sigma2").alias("estimate"),
                        (F.col("sigma2") * F.sqrt(2 / F.col("n_train"))).alias("std_error"),
                        F.lit(0.0).alias("p_value"))
    table = models.select("instrument_id", F.inline(F.concat(each, F.array(variance))))
    margin = Z95 * F.col("std_error")
    return table.where("std_error is not null and not isnan(std_error)").select(
        "instrument_id", "parameter", "estimate", "std_error",
        F.try_divide("estimate", "std_error").alias("z"), "p_value",
        (F.col("estimate") - margin).alias("ci_lower"), (F.col("estimate") + margin).alias("ci_upper"),
        (F.col("p_value") < 0.05).alias("significant"))


def holdout_accuracy(rows: DataFrame) -> DataFrame:
    """Per instrument: error, hit rate and interval coverage of the holdout forecasts."""
    miss = F.col("actual") - F.col("forecast")
    return rows.where("segment = 'test'").groupBy("instrument_id").agg(
        F.sqrt(F.avg(miss * miss)).alias("test_rmse"), F.avg(F.abs(miss)).alias("test_mae"),
        F.avg((F.signum("actual") == F.signum("forecast")).cast("int")).alias("test_hit_rate"),
        F.avg(F.col("actual").between(F.col("lower"), F.col("upper")).cast("int"))
        .alias("interval_coverage"))
