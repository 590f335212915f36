"""Walk-forward backtests over every fold of every instrument, with all that led to their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators import ledger, splits, walk_forward
from barline.operators.joins import small_side
from barline.operators.returns import add_log_return
from barline.plans.common import series
from barline.session import checkpoint_root, run_path
from barline.sources.tables import read_table


def write_backtest(spark: SparkSession, root: str, place: str) -> DataFrame:
    """Run the backtest and return its ledger, stored under ``place`` as ``ledger``.

    Beside it lie ``folds`` (row ranges and test dates), ``metrics`` per fold and model,
    ``validation_scores`` of the window model and the ``summary`` of every strategy.
    """
    checkpoint_root(spark)
    returns = add_log_return(series(spark, root, [])).select("instrument_id", "trade_date", "close", "log_return").checkpoint()
    splits.walk_forward_folds(returns).write.parquet(f"{place}/folds")
    context = walk_forward.market_context(returns, read_table(spark, root, "fx_rates"), read_table(spark, root, "macro_releases"))
    # Each day once: the models cut their folds within a task.
    rows = returns.where("instrument_id is not null").join(small_side(context), "trade_date")
    window = walk_forward.window_forecasts(rows, cut=True).checkpoint()
    both = walk_forward.linear_forecasts(rows, cut=True).withColumn("model", F.lit("linear")).unionByName(
        window.where("role = 'test'").drop("role", "steps").withColumn("model", F.lit("window")))
    found = walk_forward.prediction_ledger(both)
    found.write.parquet(f"{place}/ledger")
    found = spark.read.schema(found.schema).parquet(f"{place}/ledger")

    scores = lambda df, *keys: df.groupBy(*keys).agg(
        F.count("*").alias("n"), *ledger.accuracy_aggs(), F.avg(F.col("actual") - F.col("forecast")).alias("mean_error"))
    scores(found, "fold_id", "model").write.parquet(f"{place}/metrics")
    scores(window.where("role = 'validation'"), *walk_forward.KEYS, "steps").write.parquet(f"{place}/validation_scores")
    curve = ledger.equity_curve(found.withColumnRenamed("trade_date", "target_date"))
    ledger.strategy_summary(curve).write.parquet(f"{place}/summary")
    return found


def backtest_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Each test day's forecast, position, cost and return, from two models refitted in every fold."""
    return write_backtest(spark, root, run_path(spark, "backtest"))


def backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, turnover, returns and risk of both models' sign strategies, per instrument."""
    place = run_path(spark, "backtest")
    write_backtest(spark, root, place)
    return spark.read.parquet(f"{place}/summary")
