import numpy as np
import pandas as pd
import pytest

from barline.functions.arma import fit_by_likelihood
from barline.operators import arima
from barline.plans import arima_jobs as aj
from conftest import data_dir


def _planted(spark, n=1500, scale=1.0):
    """Made-up series: two regressors plus an AR(1) error, and its running sum as instrument 2."""
    rng = np.random.default_rng(0)
    x, e, u = rng.normal(size=(n, 2)), rng.normal(size=n), np.zeros(n)
    for t in range(n):
        u[t] = 0.5 * u[t - 1] + e[t]
    y = 0.1 + x @ np.array([1.0, -2.0]) + u
    days = pd.date_range("2015-01-01", periods=n).date
    one = pd.DataFrame({"instrument_id": 1, "trade_date": days, "target": scale * y,
                        "a": x[:, 0], "b": x[:, 1], "absent": None})
    two = one.assign(instrument_id=2, target=scale * np.cumsum(u))
    flat = one.assign(instrument_id=3, target=1.0)
    short = one.head(50).assign(instrument_id=4)
    return spark.createDataFrame(
        pd.concat([one, two, flat, short]),
        "instrument_id long, trade_date date, target double, a double, b double, absent double")


@pytest.fixture(scope="module")
def planted_fit(spark):
    rows, coefs = arima.fit_and_forecast(_planted(spark), ["a", "b", "absent"], holdout=100)
    return rows.toPandas(), coefs.toPandas()


def test_planted_coefficients_are_found(planted_fit):
    rows, coefs = planted_fit
    own = coefs[coefs["instrument_id"] == 1].set_index("parameter")["estimate"]
    assert abs(own["a"] - 1) < 0.06 and abs(own["b"] + 2) < 0.06 and "absent" not in own
    assert abs(own["sigma2"] - 1) < 0.1
    model = rows[rows["instrument_id"] == 1].iloc[0]
    assert model["d"] == 0 and model["p"] + model["q"] >= 1
    assert rows[rows["instrument_id"] == 2]["d"].unique().tolist() == [1]
    assert set(rows["instrument_id"]) == {1, 2}


def test_holdout_forecasts_cover_and_widen(planted_fit):
    rows, _ = planted_fit
    test = rows[rows["segment"] == "test"].sort_values(["instrument_id", "trade_date"])
    assert test.groupby("instrument_id").size().tolist() == [100, 100]
    width = test["upper"] - test["lower"]
    assert (test.assign(w=width).groupby("instrument_id")["w"].diff().dropna() >= -1e-9).all()
    one = test[test["instrument_id"] == 1]
    assert one["actual"].between(one["lower"], one["upper"]).mean() > 0.85


def test_order_does_not_depend_on_the_unit(spark):
    found = [arima.order_search_by_fold(_planted(spark, scale=s), ["a", "b"], 1000, 100, 100, 200)
             .orderBy("instrument_id", "fold_id").toPandas() for s in (1.0, 0.001)]
    assert len(found[0]) == 4
    columns = ["instrument_id", "fold_id", "n_train", "p", "d", "q", "with_intercept"]
    assert found[0][columns].equals(found[1][columns])


def test_least_squares_from_products_equals_numpy():
    rng = np.random.default_rng(2)
    z = rng.normal(size=(200, 5))
    coef, _, left = arima.solve(z.T @ z, [0, 1, 3])
    want, rest, *_ = np.linalg.lstsq(z[:, [0, 1, 3]], z[:, 4], rcond=None)
    assert np.allclose(coef, want) and np.isclose(left, rest[0])


def test_baseline_job_intervals_and_coefficients(spark):
    root = data_dir("sf0.001")
    out = aj.baseline_forecast_job(spark, root).toPandas()
    assert len(out) and out["forecast"].notna().all() and out["lb10_p"].between(0, 1).all()
    assert (out["lower"] <= out["forecast"]).all() and (out["forecast"] <= out["upper"]).all()
    coefs = aj.coefficient_table(spark, root).toPandas()
    assert (coefs["std_error"] >= 0).all() and coefs["significant"].isin([True, False]).all()


def _innovations(y, x, intercept, slope, ar, ma):
    """The model's definition, row by row."""
    u, e = y - intercept - slope * x, np.zeros(len(y))
    for t in range(len(y)):
        e[t] = u[t] - (ar * u[t - 1] + ma * e[t - 1] if t else 0)
    return e


@pytest.mark.parametrize("ar, ma", [(0.7, 0.5), (-0.4, 0.8), (0.9, -0.6)])
def test_likelihood_reaches_that_of_a_plain_search(ar, ma):
    rng = np.random.default_rng(8)
    n = 500
    x, e, u = rng.normal(size=n), rng.normal(size=n), np.zeros(n)
    for t in range(n):
        u[t] = e[t] + (ar * u[t - 1] + ma * e[t - 1] if t else 0)
    y = 0.3 + 2 * x + u
    best, step = np.array([0.3, 2.0, ar, ma]), 0.1
    least = np.sum(_innovations(y, x, *best) ** 2)
    while step > 1e-5:
        tried = [best + step * d for d in np.vstack([np.eye(4), -np.eye(4)])]
        sums = [np.sum(_innovations(y, x, *t) ** 2) if abs(t[2:]).max() < 0.999 else np.inf for t in tried]
        if min(sums) < least:
            best, least = tried[int(np.argmin(sums))], min(sums)
        else:
            step /= 2
    columns = np.column_stack([np.ones(n), x])
    used = np.array([True, True, True, False, True, False])
    fit = fit_by_likelihood(y, columns, np.zeros(6), used, 2)
    assert np.allclose(fit.e, _innovations(y, x, *fit.coef[used]), atol=1e-9)
    assert fit.log_likelihood >= -0.5 * n * (np.log(2 * np.pi * least / n) + 1) - 1e-4
    assert np.allclose(fit.coef[used], best, atol=0.01) and np.isnan(fit.std_error[~used]).all()


def test_order_search_shuffles_each_row_once(spark, capsys):
    design = _planted(spark)
    arima.order_search_by_fold(design, ["a", "b"], 1000, 100, 100, 200).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "explode" not in plan
