"""Volatility forecasts: likelihood near its maximum, the variance recursion, value at risk."""

import math

import numpy as np
import pytest

from barline.functions.garch import fit_garch_t, log_likelihood
from barline.operators import volatility
from barline.plans import volatility_jobs
from barline.plans.common import series
from barline.operators.returns import log_returns
from conftest import data_dir


def plain_variance(e, omega, alpha, beta, start):
    out = [omega + (alpha + beta) * start]
    for x in e[:-1]:
        out.append(omega + alpha * x * x + beta * out[-1])
    return np.array(out)


def plain_likelihood(e, omega, alpha, beta, nu, start):
    s2 = plain_variance(e, omega, alpha, beta, start)
    c = math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2) - 0.5 * math.log(math.pi * (nu - 2))
    return float(np.sum(c - 0.5 * np.log(s2) - (nu + 1) / 2 * np.log(1 + e ** 2 / ((nu - 2) * s2))))


def simulated(seed, n, omega, alpha, beta, nu):
    rng, e, s2 = np.random.default_rng(seed), np.zeros(n), omega / (1.001 - alpha - beta)
    for t in range(n):
        e[t] = math.sqrt(s2 * (nu - 2) / nu) * rng.standard_t(nu)
        s2 = omega + alpha * e[t] ** 2 + beta * s2
    return e


@pytest.mark.parametrize("case", [
    (1, 1500, 0.02, 0.1, 0.88, 6.0), (2, 400, 0.5, 0.0, 0.0, 4.0), (3, 60, 0.1, 0.3, 0.4, 8.0),
    (4, 1200, 0.001, 0.05, 0.95, 5.0), (5, 900, 2.0, 0.0, 0.5, 200.0), (6, 31, 1.0, 0.1, 0.8, 3.0)])
def test_no_parameters_are_much_likelier_than_the_fit(case):
    e = simulated(*case)
    fit = fit_garch_t(e)
    shape = [fit[c] for c in ("omega", "alpha", "beta", "nu")]
    assert fit["omega"] > 0 and fit["alpha"] >= 0 and fit["beta"] >= 0 and fit["alpha"] + fit["beta"] <= 1 and fit["nu"] > 2
    assert math.isclose(fit["log_likelihood"], plain_likelihood(e, *shape, fit["start_variance"]), abs_tol=0.01)
    rng, best = np.random.default_rng(0), -math.inf
    for k in range(6000):  # everywhere at first, then ever nearer to the best found
        if k < 2000:
            total, share = 1 - 10 ** rng.uniform(-5, 0), rng.uniform()
            at = np.array([np.mean(e ** 2) * 10 ** rng.uniform(-5, 0.5), total * share, total * (1 - share),
                           2 + 10 ** rng.uniform(-2, 4)])
        else:
            at = top * np.exp(rng.normal(0, 0.3 / (1 + k / 1000), 4))
            at[3] = max(at[3], 2.001)
        if at[1] + at[2] <= 1 and (value := log_likelihood(e, *at, fit["start_variance"])) > best:
            best, top = value, at
    assert fit["log_likelihood"] > best - 0.5


def test_short_and_constant_series_have_no_fit():
    assert fit_garch_t(np.random.default_rng(1).normal(size=29)) is None
    assert fit_garch_t(np.zeros(400)) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_forecasts_of_the_given_series(spark, folder):
    root = data_dir(folder)
    got = volatility_jobs.volatility_forecasts(spark, root).toPandas().sort_values(["instrument_id", "trade_date"])
    returns = log_returns(series(spark, root)).toPandas().sort_values(["instrument_id", "trade_date"])
    assert len(got) == returns.groupby("instrument_id").size().clip(upper=252).sum()
    seen = set()
    for instrument, rows in returns.groupby("instrument_id"):
        own = got[got.instrument_id == instrument].reset_index(drop=True)
        e = rows["log_return"].to_numpy() * 100
        test = np.arange(len(rows)) >= len(rows) - 252
        fitted = e[~test & ~np.isnan(e)]
        np.testing.assert_allclose(own["realized_sq_return"], e[test] ** 2 / 1e4)
        if len(fitted) < 30:
            assert own[["omega", "nu", "forecast_variance", "qlike"]].isna().all(axis=None)
            seen.add("short")
            continue
        seen.add("long")
        weight = 0.94 ** np.arange(min(75, len(fitted)))
        start = (weight * fitted[:75] ** 2).sum() / weight.sum()
        omega, alpha, beta = own.loc[0, ["omega", "alpha", "beta"]]
        s2 = plain_variance(e[~np.isnan(e)], omega, alpha, beta, start)[-252:] / 1e4
        np.testing.assert_allclose(own["forecast_variance"], s2, rtol=1e-8)
        np.testing.assert_allclose(own["qlike"], np.log(s2) + e[test] ** 2 / 1e4 / s2, rtol=1e-8)
    assert "long" in seen


def test_value_at_risk(spark):
    rows = [(1, "2020-01-02", -0.02, 5.0, 0.01), (1, "2020-01-03", 0.03, 5.0, 0.01), (1, "2020-01-06", None, 5.0, 0.01),
            (2, "2020-01-02", 0.01, None, None)]
    data = spark.createDataFrame(rows, "instrument_id long, day string, log_return double, nu double, forecast_volatility double"
                                 ).withColumn("trade_date", volatility.F.col("day").cast("date"))
    risk = volatility.value_at_risk(data.drop("log_return"), data)
    got = {(r["instrument_id"], r["trade_date"].day, r["level"]): (r["value_at_risk"], r["breach"]) for r in risk.collect()}
    assert len(got) == 8 and got[2, 2, 0.95] == (None, None)
    assert got[1, 2, 0.95] == (pytest.approx(0.015608, abs=1e-6), True)
    assert got[1, 2, 0.99] == (pytest.approx(0.026065, abs=1e-6), False)
    assert got[1, 3, 0.95][1] is False and got[1, 6, 0.95][1] is None
    rates = {r["level"]: r for r in volatility.breach_rates(risk).collect()}
    assert (rates[0.95]["n"], rates[0.95]["breaches"]) == (2, 1) and 0 < rates[0.95]["p_value"] < 0.1


def test_stored_results_of_the_given_series(spark, tmp_path):
    root = data_dir("sf0.001")
    assert volatility_jobs.value_at_risk(spark, root).select("level").distinct().count() == 2
    forecasts = volatility_jobs.forecast_and_store(spark, root, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/diagnostics").select("test").distinct().count() == 3
    fits = volatility.fit_parameters(spark.read.parquet(f"{tmp_path}/returns"))
    assert "REPARTITION_BY_NUM" in fits._jdf.queryExecution().toString()  # tasks aren't merged by size
    stored = spark.read.parquet(f"{tmp_path}/parameters")
    later = volatility.filter_variance(spark.read.parquet(f"{tmp_path}/returns"), stored)
    both = forecasts.join(later, ["instrument_id", "trade_date"])
    assert both.count() == forecasts.where("omega is not null").count()
    assert both.where("abs(variance - forecast_variance) > 1e-15").count() == 0


def test_value_at_risk_reads_stored_forecasts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(volatility_jobs, "run_path", lambda spark, name: f"{tmp_path}/{name}")
    risk = volatility_jobs.value_at_risk(spark, data_dir("sf0.001"))
    assert risk.count() == 2 * spark.read.parquet(f"{tmp_path}/volatility/forecasts").count() > 0
