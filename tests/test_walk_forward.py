"""Walk-forward backtest: causal forecasts, their accuracy, and the tables written beside the ledger."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barline.operators import walk_forward
from barline.plans import backtest_jobs, split_jobs
from conftest import data_dir


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up returns of one fold: a learnable series, noise, a flat one; context that says nothing."""
    rng = np.random.default_rng(1)
    n, data = 900, []
    noise = rng.normal(0, 0.01, n)
    learnable = [0.0]
    for x in rng.normal(0, 0.004, n - 1):
        learnable.append(0.6 * learnable[-1] + x)
    for instrument, values in ((1, learnable), (2, noise), (3, np.zeros(n))):
        for k, value in enumerate(values):
            role = "train" if k < 600 else "validation" if k < 750 else "test"
            data.append((instrument, 1, dt.date(2010, 1, 1) + dt.timedelta(days=k), role, float(value), *rng.normal(0, 1, 4).tolist()))
    return spark.createDataFrame(data, "instrument_id long, fold_id int, trade_date date, role string, log_return double, "
                                 + ", ".join(f"{c} double" for c in walk_forward.CONTEXT)).checkpoint()


def forecasts(rows):
    both = walk_forward.linear_forecasts(rows).withColumn("model", F.lit("linear")).unionByName(
        walk_forward.window_forecasts(rows).where("role = 'test'").drop("role", "steps").withColumn("model", F.lit("window")))
    return both.toPandas().set_index(["model", "instrument_id", "trade_date"])["forecast"].sort_index()


def test_forecasts_learn_what_there_is_and_never_look_ahead(spark, rows):
    found = forecasts(rows)
    assert len(found) == 2 * 3 * 150 and found.notna().all()
    actual = rows.toPandas().set_index(["instrument_id", "trade_date"])["log_return"]
    for model in ("linear", "window"):
        ratios = [float(np.sqrt(((actual[i][found[model, i].index] - found[model, i]) ** 2).mean()
                                / (actual[i][found[model, i].index] ** 2).mean())) for i in (1, 2)]
        assert ratios[0] < 0.93 and ratios[1] < 1.05
        assert (found[model, 3] == 0).all()
    day = dt.date(2010, 1, 1) + dt.timedelta(days=800)
    later = F.col("trade_date") >= F.lit(day)
    changed = rows.withColumns({c: F.when(later, F.rand(3) - 0.5).otherwise(F.col(c)) for c in ("log_return",)}).checkpoint()
    again = forecasts(changed)
    same = found.index.get_level_values("trade_date") <= day
    np.testing.assert_allclose(again[same], found[same], atol=1e-12)
    assert not np.allclose(again[~same], found[~same])


def test_context_holds_only_what_was_published_before(spark):
    day = lambda k: dt.date(2020, 1, k)
    dates = spark.createDataFrame([(day(k),) for k in (2, 3, 6, 7)], "trade_date date")
    fx = spark.createDataFrame([(1, "EURUSD", day(1), 1.0), (2, "EURUSD", day(3), 2.0), (3, "EURUSD", day(6), 1.0)],
                               "rate_id long, pair string, rate_date date, rate double")
    releases = spark.createDataFrame(
        [(1, "GDP", "A", day(1), day(2), 100.0, 0), (2, "GDP", "A", day(2), day(6), 110.0, 0), (3, "GDP", "A", day(2), day(6), 500.0, 1)],
        "release_id long, indicator string, region string, period_start date, release_date date, value double, vintage int")
    got = {r["trade_date"].day: (r["fx_eurusd"], r["fx_usdchf"], r["growth_gdp"])
           for r in walk_forward.market_context(dates, fx, releases).collect()}
    assert got == {2: (0, 0, 0), 3: (0, 0, 0), 6: (pytest.approx(np.log(2)), 0, 0),
                   7: (pytest.approx(-np.log(2)), 0, pytest.approx(np.log(1.1)))}


def test_ledger_of_the_given_series(spark, tmp_path):
    root = data_dir("sf0.01")
    ledger = backtest_jobs.write_backtest(spark, root, str(tmp_path)).toPandas()
    folds = split_jobs.walk_forward_folds(spark, root).toPandas()
    assert len(ledger) == 2 * 252 * len(folds) > 0
    assert not ledger.isna().any(axis=None)
    assert not ledger.duplicated(["instrument_id", "model", "fold_id", "trade_date"]).any()
    for _, own in ledger.sort_values("trade_date").groupby(["instrument_id", "model"]):
        position = np.sign(own["forecast"])
        turnover = np.abs(np.diff(position, prepend=0))
        np.testing.assert_allclose(own["net_return"], position * own["actual"] - turnover * 0.0005, atol=1e-12)
    for _, own in ledger.groupby("model"):
        assert ((own["actual"] - own["forecast"]) ** 2).mean() <= 1.05 ** 2 * (own["actual"] ** 2).mean()
    written = {name: spark.read.parquet(f"{tmp_path}/{name}").count() for name in ("folds", "metrics", "validation_scores", "summary")}
    assert written["folds"] == written["validation_scores"] == len(folds)
    assert written["metrics"] == 2 * folds["fold_id"].nunique()
    assert written["summary"] == 2 * 8 * folds["instrument_id"].nunique()
