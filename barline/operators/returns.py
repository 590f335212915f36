"""Returns, fills, rebasing and lags per instrument.

All of these are window functions over ``Window.partitionBy(instrument).orderBy(date)``; the
input of each is already hashed on the instrument by :func:`barline.operators.bars.latest_versions`,
so Spark adds no exchange for them. Lags count rows, not days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ("instrument_id",)
TIME = "trade_date"


def ordered(keys: Sequence[str] = KEY, time: str = TIME):
    return Window.partitionBy(*keys).orderBy(time)


def running(keys: Sequence[str] = KEY, time: str = TIME):
    return ordered(keys, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def add_log_return(series: DataFrame, price: str = "close", out: str = "log_return",
                   keys: Sequence[str] = KEY, time: str = TIME) -> DataFrame:
    """``ln(p / previous p)``; null on each key's first row."""
    prev = F.lag(price).over(ordered(keys, time))
    return series.withColumn(out, F.ln(F.try_divide(F.col(price), prev)))


def log_returns(series: DataFrame) -> DataFrame:
    return add_log_return(series).select("instrument_id", "trade_date", "close", "log_return")


def forward_fill(rows: DataFrame, col: str = "close", keys: Sequence[str] = KEY,
                 time: str = TIME) -> DataFrame:
    """Carry the last non-null value forward, and back-fill the leading gap separately.

    ``{col}_ffill`` keeps leading nulls; ``{col}_bfill`` also takes the key's first non-null
    value on the leading rows, which looks ahead and so is not causal.
    """
    ffill = F.last(col, ignorenulls=True).over(running(keys, time))
    first_valid = F.first(col, ignorenulls=True).over(Window.partitionBy(*keys))
    return (rows.withColumn(f"{col}_ffill", ffill)
            .withColumn(f"{col}_bfill", F.coalesce(F.col(f"{col}_ffill"), first_valid)))


def simple_returns(rows: DataFrame, col: str = "close", keys: Sequence[str] = KEY,
                   time: str = TIME) -> DataFrame:
    """``p / previous p - 1`` after padding gaps forward, so a padded holiday returns 0."""
    padded = rows.withColumn("_p", F.last(col, ignorenulls=True).over(running(keys, time)))
    prev = F.lag("_p").over(ordered(keys, time))
    return (padded.withColumn("simple_return", F.try_divide(F.col("_p"), prev) - 1)
            .select(*keys, time, "simple_return"))


def rebase_100(series: DataFrame, col: str = "close", keys: Sequence[str] = KEY,
               time: str = TIME) -> DataFrame:
    """Price relative to the key's first row, times 100; the first row is exactly 100."""
    first = F.first(col).over(running(keys, time))
    return series.select(*keys, time, (F.lit(100.0) * (F.col(col) / first)).alias("rebased"))


def lag_features(series: DataFrame, lags: Sequence[int] = (1, 2, 3, 5)) -> DataFrame:
    """Lagged log returns and the lagged one-row close change."""
    w = ordered()
    out = add_log_return(series, out="_r")
    cols = [F.lag("_r", k).over(w).alias(f"ret_lag{k}") for k in lags]
    diff = F.col("close") - F.lag("close").over(w)
    out = out.withColumn("_d", diff)
    return out.select("instrument_id", "trade_date", *cols,
                      F.lag("_d", 1).over(w).alias("close_diff_lag1"))


def top_k_moves(returns: DataFrame, k: int = 10) -> DataFrame:
    """The k largest absolute log returns per instrument, ties to the earlier date.

    The rank filter sits directly on the window, so Spark plans a per-partition group limit
    instead of ranking every row.
    """
    w = Window.partitionBy("instrument_id").orderBy(F.abs("log_return").desc(), "trade_date")
    ranked = (returns.where(F.col("log_return").isNotNull())
              .withColumn("rank", F.row_number().over(w)))
    return (ranked.where(F.col("rank") <= k)
            .select("instrument_id", F.col("rank").cast("int").alias("rank"), "trade_date",
                    "log_return"))
