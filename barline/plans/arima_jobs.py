"""Linear baseline jobs: regression with ARIMA errors on the exogenous design.

The design is :func:`barline.plans.design_jobs.exogenous_design`: each instrument's daily log
return against lag-1 driver, FX and macro regressors. The holdout is the last 252 design rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators import arima, diagnostics
from barline.plans import design_jobs

HOLDOUT_ROWS = 252


def _design(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    design = design_jobs.exogenous_design(spark, root)
    regressors = [c for c in design.columns if c not in ("instrument_id", "trade_date", "target")]
    return design, regressors


def arima_order_search(spark: SparkSession, root: str) -> DataFrame:
    """Order with the lowest AIC (p, q up to 5, d up to 1) per instrument and walk-forward fold."""
    design, regressors = _design(spark, root)
    return arima.order_search_by_fold(design, regressors)


def sarimax_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fitted values, residuals and fit criteria on every instrument's training rows."""
    design, regressors = _design(spark, root)
    rows, _ = arima.fit_and_forecast(design, regressors, holdout=HOLDOUT_ROWS)
    return rows.where(F.col("segment") == "train").select(
        "instrument_id", "trade_date", "actual", "fitted", "residual", "p", "d", "q",
        "with_intercept", "aic", "bic", "log_likelihood")


def coefficient_table(spark: SparkSession, root: str) -> DataFrame:
    """Estimate, standard error, z, p-value, 95 % interval and flag of every parameter."""
    design, regressors = _design(spark, root)
    _, coefs = arima.fit_and_forecast(design, regressors, holdout=HOLDOUT_ROWS)
    return coefs


def baseline_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Holdout forecasts with 95 % intervals per instrument, with residual diagnostics and
    holdout accuracy attached to each instrument's rows."""
    design, regressors = _design(spark, root)
    rows, _ = arima.fit_and_forecast(design, regressors, holdout=HOLDOUT_ROWS)
    rows = rows.checkpoint()
    residuals = rows.where("segment = 'train'").select("instrument_id", "trade_date", "residual")
    serial = diagnostics.ljung_box(residuals, [10], "residual").where("series = 'returns'").select(
        "instrument_id", F.col("n_obs").alias("n_resid"), F.col("statistic").alias("lb10_stat"),
        F.col("p_value").alias("lb10_p"))
    normal = diagnostics.jarque_bera(residuals, "residual").select(
        "instrument_id", F.col("statistic").alias("jb_stat"), F.col("p_value").alias("jb_p"))
    test = rows.where(F.col("segment") == "test").select(
        "instrument_id", "trade_date", "actual", "forecast", "lower", "upper", "p", "d", "q",
        "with_intercept")
    return (test.join(serial, "instrument_id", "left").join(normal, "instrument_id", "left")
            .join(arima.holdout_accuracy(rows), "instrument_id", "left"))
