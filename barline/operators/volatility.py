"""Volatility forecasts from stored GARCH parameters, one day ahead, and the risk they imply.

Fitting and forecasting are apart: :func:`fit_parameters` gives one row per instrument, which is worth
storing, and :func:`filter_variance` joins such rows to any returns of the same instruments, also to
days that came later. The filter is a linear recursion and runs as an affine scan.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.functions.distributions import chi2_sf, t_ppf
from barline.functions.garch import fit_garch_t
from barline.operators.bars import by_series
from barline.operators.joins import small_side
from barline.operators.returns import KEY, TIME, ordered
from barline.operators.scan import AffineTerm, affine_scan
from barline.session import ship_package

SCALE = 100.0
PARAMETERS = ("instrument_id long, fitted_until date, n_fitted long, omega double, alpha double, beta double, "
              "nu double, start_variance double, log_likelihood double")
SHAPE = ["omega", "alpha", "beta", "nu"]


def fit_parameters(returns: DataFrame) -> DataFrame:
    """The most likely GARCH(1,1)-t parameters of every instrument's returns, times 100.

    Null returns are passed over. Instruments with fewer than 30 returns, or only equal ones, have no row.
    """
    ship_package(returns.sparkSession)
    columns = [x.split()[0] for x in PARAMETERS.split(", ")]

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("trade_date")
        found = fit_garch_t(rows["log_return"].to_numpy(float) * SCALE)
        return pd.DataFrame([{"instrument_id": key[0], "fitted_until": rows["trade_date"].iloc[-1], **found}]
                            if found else [], columns=columns)

    return (by_series(returns.where("log_return is not null").select("instrument_id", "trade_date", "log_return"))
            .groupBy("instrument_id").applyInPandas(fit, PARAMETERS))


def filter_variance(returns: DataFrame, parameters: DataFrame) -> DataFrame:
    """``(instrument_id, trade_date, variance, std_resid)`` of every non-null return with parameters.

    ``variance`` is in squared returns and uses only earlier returns. ``returns`` has to begin where
    the fitted rows began.
    """
    e, before = F.col("log_return") * SCALE, F.lag("_e").over(ordered())
    rows = (returns.where("log_return is not null").select("instrument_id", "trade_date", e.alias("_e"))
            .join(small_side(parameters.select("instrument_id", "omega", "alpha", "beta", "start_variance")),
                  "instrument_id"))
    rows = (rows.withColumn("_before", before)
            .withColumn("_a", F.when(F.col("_before").isNull(), 0.0).otherwise(F.col("beta")))
            .withColumn("_b", F.col("omega") + F.when(F.col("_before").isNull(), F.expr("(alpha + beta) * start_variance"))
                        .otherwise(F.expr("alpha * _before * _before"))))
    scanned = affine_scan(rows.select(*KEY, TIME, "_e", "_a", "_b"), KEY, TIME, [AffineTerm("_s2", "_a", "_b")])
    return scanned.select(*KEY, TIME, (F.col("_s2") / SCALE ** 2).alias("variance"),
                          (F.col("_e") / F.sqrt("_s2")).alias("std_resid"))


def variance_forecasts(returns: DataFrame, parameters: DataFrame, variances: DataFrame) -> DataFrame:
    """Forecast, realised square and quasi-likelihood loss of every row of ``returns``.

    Rows of instruments without parameters keep null forecasts.
    """
    rows = (returns.select(*KEY, TIME, "log_return")
            .join(small_side(parameters.select("instrument_id", *SHAPE)), "instrument_id", "left")
            .join(variances.select(*KEY, TIME, F.col("variance").alias("forecast_variance")), [*KEY, TIME], "left"))
    squared = F.col("log_return") * F.col("log_return")
    return rows.select(*KEY, TIME, *SHAPE, "forecast_variance", F.sqrt("forecast_variance").alias("forecast_volatility"),
                       squared.alias("realized_sq_return"),
                       (F.ln("forecast_variance") + squared / F.col("forecast_variance")).alias("qlike"))


def value_at_risk(forecasts: DataFrame, returns: DataFrame, levels: tuple = (0.95, 0.99)) -> DataFrame:
    """The loss that each day's return exceeds with probability ``1 - level``, and whether it did.

    Returns follow a Student t distribution with mean 0 and the forecast's standard deviation.
    """
    ship_package(forecasts.sparkSession)

    @F.pandas_udf("array<double>")
    def quantiles(nu: pd.Series) -> pd.Series:
        each = nu.dropna().unique().astype(float)
        known = dict(zip(each, np.column_stack([t_ppf(np.full(len(each), level), each) for level in levels]).tolist()))
        return nu.map(lambda x: known.get(x))

    shapes = forecasts.select("instrument_id", "nu").distinct().withColumn("_q", quantiles("nu"))
    rows = (forecasts.select(*KEY, TIME, "nu", "forecast_volatility").join(returns.select(*KEY, TIME, "log_return"), [*KEY, TIME])
            .join(small_side(shapes.drop("nu")), "instrument_id"))
    each = F.explode(F.array(*[F.struct(F.lit(x).alias("level"), F.col("_q")[k].alias("t")) for k, x in enumerate(levels)]))
    rows = rows.withColumn("_at", each).withColumn(
        "value_at_risk", F.expr("forecast_volatility * sqrt((nu - 2) / nu) * _at.t"))
    return rows.select(*KEY, TIME, "_at.level", "log_return", "nu", "forecast_volatility", "value_at_risk",
                       (F.col("log_return") < -F.col("value_at_risk")).alias("breach"))


def breach_rates(risk: DataFrame) -> DataFrame:
    """Breaches per instrument and level against the expected number, with Kupiec's test of their rate."""
    counted = risk.where("breach is not null").groupBy("instrument_id", "level").agg(
        F.count("*").alias("n"), F.count_if("breach").alias("breaches"))
    chance, rate = 1 - F.col("level"), F.col("breaches") / F.col("n")
    part = lambda count, share, expected: F.when(count > 0, count * F.ln(share / expected)).otherwise(0.0)
    statistic = 2 * (part(F.col("breaches"), rate, chance)
                     + part(F.col("n") - F.col("breaches"), 1 - rate, F.col("level")))

    @F.pandas_udf("double")
    def tail(x: pd.Series) -> pd.Series:
        return pd.Series(chi2_sf(np.maximum(x.to_numpy(float), 0), np.ones(len(x))))

    ship_package(risk.sparkSession)
    return (counted.withColumn("expected", F.col("n") * chance).withColumn("statistic", statistic)
            .withColumn("p_value", tail("statistic")))
