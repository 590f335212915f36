"""Walk-forward forecasts of daily returns: two models, refitted in every fold of every instrument.

* ``linear`` is a regression with ARIMA errors. All folds are estimated together, and each test day's
  forecast uses the returns up to the day before.
* ``window`` maps the 60 returns before a row through fixed random units, whose output weights are
  learned by gradient descent. Validation rows decide after how many steps to stop.

Both see only the instrument's own returns and what was published before the row: the last change of two
FX pairs and the last growth of GDP and prices. Models are not pooled over instruments, because one
instrument's training rows may lie after another one's test rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barline.operators import arima, ledger, macro
from barline.operators.joins import small_side
from barline.operators.splits import cut_folds
from barline.session import ship_package

FX_PAIRS, GROWTHS = ("EURUSD", "USDCHF"), ("GDP", "CPI")
CONTEXT = [f"fx_{p.lower()}" for p in FX_PAIRS] + [f"growth_{g.lower()}" for g in GROWTHS]
LOOKBACK, UNITS = 60, 96
# Steps of gradient descent after which the window model may stop; 0 leaves the mean return.
STEPS = [0, *(int(1.6 ** k) for k in range(2, 21))]
KEYS = ["instrument_id", "fold_id"]
FORECASTS = "instrument_id long, fold_id int, trade_date date, role string, forecast double, actual double, steps int"


def market_context(dates: DataFrame, fx: DataFrame, releases: DataFrame) -> DataFrame:
    """Per ``trade_date``, the newest FX changes and macro growths published on earlier dates, else 0.

    Growth is the log ratio of a first print to the one before, averaged over the regions that publish
    on a day. The result has a row per date, so one task can carry the values forward.
    """
    changes = macro.fx_daily_returns(fx.where(F.col("pair").isin(*FX_PAIRS))).select(
        F.col("rate_date").alias("day"), F.concat(F.lit("fx_"), F.lower("pair")).alias("name"), F.col("log_return").alias("value"))
    series = Window.partitionBy("indicator", "region").orderBy("release_date", "period_start", "release_id")
    growths = (releases.where(F.col("indicator").isin(*GROWTHS) & (F.col("vintage") == 0) & (F.col("value") > 0))
               .select(F.col("release_date").alias("day"), F.concat(F.lit("growth_"), F.lower("indicator")).alias("name"),
                       F.ln(F.col("value") / F.lag("value").over(series)).alias("value")))
    news = changes.unionByName(growths).groupBy("day").agg(
        *[F.avg(F.when(F.col("name") == c, F.col("value"))).alias(c) for c in CONTEXT])
    asked = dates.select(F.col("trade_date").alias("day")).distinct().select(
        "day", F.lit(True).alias("asked"), *[F.lit(None).cast("double").alias(c) for c in CONTEXT])
    so_far = Window.orderBy("day", F.desc_nulls_last("asked"))
    known = asked.unionByName(news.withColumn("asked", F.lit(None).cast("boolean"))).select(
        "day", "asked", *[F.coalesce(F.last(c, True).over(so_far), F.lit(0.0)).alias(c) for c in CONTEXT])
    return known.where("asked").select(F.col("day").alias("trade_date"), *CONTEXT)


def _by_fold(rows: DataFrame, inputs: Sequence[str], forecast: Callable, cut: bool) -> DataFrame:
    """``forecast(fold)`` for every fold, whose rows are sorted by date; it returns ``FORECASTS``."""
    ship_package(rows.sparkSession)
    names = [x.split()[0] for x in FORECASTS.split(", ")]

    def one(fold: pd.DataFrame) -> pd.DataFrame:
        return forecast(fold.sort_values("trade_date", ignore_index=True))[names]

    def every(series: pd.DataFrame) -> pd.DataFrame:
        found = [one(fold) for fold in cut_folds(series.sort_values("trade_date"))]
        return pd.concat(found) if found else pd.DataFrame(columns=names)

    values = ["trade_date", "log_return", *inputs]
    if cut:
        return rows.select("instrument_id", *values).groupBy("instrument_id").applyInPandas(every, FORECASTS)
    return rows.select(*KEYS, "role", *values).groupBy(*KEYS).applyInPandas(one, FORECASTS)


def linear_forecasts(rows: DataFrame, inputs: Sequence[str] = CONTEXT, cut: bool = False) -> DataFrame:
    """One-step forecasts of all test rows; 0 where a fold's training rows allow no model.

    ``rows`` has ``instrument_id``, ``fold_id``, ``trade_date``, ``role``, ``log_return`` and the inputs.
    With ``cut`` it has each day once, without fold and role, and is cut into folds here.
    """
    inputs = list(inputs)

    def run(fold: pd.DataFrame) -> pd.DataFrame:
        fit = arima.estimate_rows(fold, "log_return", inputs, (fold["role"] == "train").to_numpy())
        forecast = fit.one_step_forecasts() if fit else np.zeros(len(fold))
        return fold.assign(forecast=np.where(np.isnan(forecast), 0.0, forecast), actual=fold["log_return"],
                           steps=0)[fold["role"] == "test"]

    return _by_fold(rows, inputs, run, cut).drop("role", "steps")


def fit_window_model(windows: np.ndarray, context: np.ndarray, returns: np.ndarray, role: np.ndarray
                     ) -> tuple[np.ndarray, int]:
    """Forecasts of all rows and the number of steps chosen.

    ``windows`` has the returns before each row. Only training rows scale and fit; without any, all
    forecasts are 0. Without validation rows the mean training return is the forecast.
    """
    train, valid = role == "train", role == "validation"
    if not train.any():
        return np.zeros(len(returns)), 0
    mean, spread = returns[train].mean(), returns[train].std() or 1.0
    middle, width = context[train].mean(0), context[train].std(0)
    x = np.column_stack([(windows - mean) / spread, (context - middle) / np.where(width > 0, width, 1.0)])
    rng = np.random.default_rng(7)
    units = np.tanh(x @ rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], UNITS)) + rng.normal(0, 0.5, UNITS))
    units -= units[train].mean(0)
    y = (returns - mean) / spread
    # After k steps from zero, each principal direction has gone the share 1 - (1 - rate * size)^k of its way.
    size, directions = np.linalg.eigh(units[train].T @ units[train] / train.sum())
    size = np.maximum(size, 1e-12)
    aim = directions.T @ (units[train].T @ y[train] / train.sum()) / size
    tried = [units @ (directions @ (aim * (1 - (1 - size / size[-1]) ** k))) for k in STEPS]
    losses = [np.mean((y[valid] - z[valid]) ** 2) if valid.any() else 0.0 for z in tried]
    best = int(np.argmin(losses))
    return tried[best] * spread + mean, STEPS[best]


def window_forecasts(rows: DataFrame, inputs: Sequence[str] = CONTEXT, cut: bool = False) -> DataFrame:
    """Forecasts of all validation and test rows (``FORECASTS``), a model per instrument and fold.

    ``rows`` and ``cut`` are those of :func:`linear_forecasts`.
    """
    inputs = list(inputs)

    def run(fold: pd.DataFrame) -> pd.DataFrame:
        returns = fold["log_return"].fillna(0.0).to_numpy(float)
        windows = np.lib.stride_tricks.sliding_window_view(np.r_[np.zeros(LOOKBACK), returns], LOOKBACK)[:-1]
        role = fold["role"].to_numpy(object).copy()
        role[:LOOKBACK][role[:LOOKBACK] == "train"] = "start"  # their windows aren't full
        forecast, steps = fit_window_model(windows, fold[inputs].to_numpy(float), returns, role)
        return fold.assign(forecast=forecast, actual=fold["log_return"], steps=steps)[fold["role"] != "train"]

    return _by_fold(rows, inputs, run, cut)


def prediction_ledger(forecasts: DataFrame) -> DataFrame:
    """Forecasts ``(instrument_id, fold_id, trade_date, model, forecast, actual)`` traded by their sign, after costs."""
    traded = ledger.strategy_returns(forecasts.withColumnRenamed("trade_date", "target_date"))
    return traded.select("instrument_id", "model", "fold_id", F.col("target_date").alias("trade_date"), "actual", "forecast",
                         "position", "turnover", "gross_return", "transaction_cost", "net_return")
