"""Volatility jobs: fit and store GARCH parameters, forecast the last trading year, judge the risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators import diagnostics, volatility
from barline.operators.returns import add_log_return
from barline.operators.splits import with_position
from barline.plans.common import series
from barline.session import run_path

TEST_ROWS = 252


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def forecast_and_store(spark: SparkSession, root: str, place: str) -> DataFrame:
    """Forecast the last 252 rows of every series, and store under ``place`` what led there.

    ``parameters`` serves later scoring; ``fitted`` has the volatility and standardised residuals of the
    fitted rows, ``diagnostics`` tests of what those residuals still hold, ``returns`` all returns.
    """
    returns = _written(with_position(add_log_return(series(spark, root, []))).select(
        "instrument_id", "trade_date", "log_return",
        (F.col("n_rows") - F.col("row_index") <= TEST_ROWS).alias("is_test")), f"{place}/returns")
    parameters = _written(volatility.fit_parameters(returns.where("not is_test")), f"{place}/parameters")
    variances = _written(volatility.filter_variance(returns, parameters), f"{place}/variances")
    fitted = _written(variances.join(returns.where("not is_test").select("instrument_id", "trade_date"),
                                     ["instrument_id", "trade_date"])
                      .select("instrument_id", "trade_date", F.sqrt("variance").alias("volatility"), "std_resid"),
                      f"{place}/fitted")
    left = fitted.select("instrument_id", "trade_date", F.col("std_resid").alias("log_return"))
    serial = diagnostics.ljung_box(left, [10], "log_return").withColumn("test", F.concat(F.lit("ljung_box_"), "series"))
    normal = diagnostics.jarque_bera(left, "log_return").withColumn("test", F.lit("jarque_bera"))
    tests = ["instrument_id", "test", "statistic", "p_value"]
    serial.select(*tests).unionByName(normal.select(*tests)).write.parquet(f"{place}/diagnostics")
    return volatility.variance_forecasts(returns.where("is_test"), parameters, variances)


def volatility_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Variance forecasts of every instrument's last 252 rows, one day ahead, from all rows before."""
    return forecast_and_store(spark, root, run_path(spark, "volatility"))


def value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """Daily value at risk at 95% and 99% of every instrument's last 252 rows, with its breaches."""
    place = run_path(spark, "volatility")
    forecasts = _written(forecast_and_store(spark, root, place), f"{place}/forecasts")
    returns = spark.read.parquet(f"{place}/returns").where("is_test")
    risk = _written(volatility.value_at_risk(forecasts, returns), f"{place}/value_at_risk")
    volatility.breach_rates(risk).write.parquet(f"{place}/breach_rates")
    return risk
