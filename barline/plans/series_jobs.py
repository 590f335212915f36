"""Jobs over the clean bar series: returns, fills, lags, bands and recursive indicators.

Each job takes the Spark session and the folder holding the tables. The ``*_SQL`` constants
state the same results in DuckDB over views named like the tables, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barline.operators import indicators, returns
from barline.plans.common import CLOSE_ONLY, rows_in_span, series, with_bars


def log_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily log return of close per instrument over its valid trading rows."""
    return returns.log_returns(series(spark, root, CLOSE_ONLY))


LOG_RETURNS_SQL = with_bars("""
SELECT instrument_id, trade_date, close, log_return FROM returns
""")


def rebase_100(spark: SparkSession, root: str) -> DataFrame:
    """Each instrument's close rebased to 100 on its first valid row."""
    return returns.rebase_100(series(spark, root, CLOSE_ONLY))


REBASE_100_SQL = with_bars("""
SELECT instrument_id, trade_date,
       100.0 * (close / first(close) OVER (PARTITION BY instrument_id ORDER BY trade_date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS rebased
FROM series
""")


def forward_fill_close(spark: SparkSession, root: str) -> DataFrame:
    """Close carried forward over gaps, and a variant that back-fills the leading gap."""
    rows = rows_in_span(spark, root).select("instrument_id", "trade_date", "close")
    return returns.forward_fill(rows).select("instrument_id", "trade_date", "close",
                                             "close_ffill", "close_bfill")


FORWARD_FILL_CLOSE_SQL = with_bars("""
, filled AS (
  SELECT instrument_id, trade_date, close,
         last(close IGNORE NULLS) OVER (PARTITION BY instrument_id ORDER BY trade_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_ffill,
         first(close IGNORE NULLS) OVER (PARTITION BY instrument_id ORDER BY trade_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_close
  FROM in_span
)
SELECT instrument_id, trade_date, close, close_ffill,
       coalesce(close_ffill, first_close) AS close_bfill
FROM filled
""")


def simple_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily simple return after padding gaps forward (holidays return 0)."""
    rows = rows_in_span(spark, root).select("instrument_id", "trade_date", "close")
    return returns.simple_returns(rows)


SIMPLE_RETURNS_SQL = with_bars("""
, padded AS (
  SELECT instrument_id, trade_date,
         last(close IGNORE NULLS) OVER (PARTITION BY instrument_id ORDER BY trade_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM in_span
)
SELECT instrument_id, trade_date,
       p / nullif(lag(p) OVER (PARTITION BY instrument_id ORDER BY trade_date), 0) - 1
         AS simple_return
FROM padded
""")


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Lagged log returns (1, 2, 3, 5 rows) and the lagged close change."""
    return returns.lag_features(series(spark, root, CLOSE_ONLY))


LAG_FEATURES_SQL = with_bars("""
, d AS (
  SELECT instrument_id, trade_date, log_return AS r,
         close - lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS dc
  FROM returns
)
SELECT instrument_id, trade_date,
       lag(r, 1) OVER w AS ret_lag1, lag(r, 2) OVER w AS ret_lag2,
       lag(r, 3) OVER w AS ret_lag3, lag(r, 5) OVER w AS ret_lag5,
       lag(dc, 1) OVER w AS close_diff_lag1
FROM d
WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date)
""")


def top_k_moves(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten largest absolute daily log returns per instrument."""
    return returns.top_k_moves(returns.log_returns(series(spark, root, CLOSE_ONLY)), k)


TOP_K_MOVES_SQL = with_bars("""
SELECT instrument_id, CAST(rank AS INTEGER) AS rank, trade_date, log_return FROM (
  SELECT instrument_id, trade_date, log_return,
         row_number() OVER (PARTITION BY instrument_id
                            ORDER BY abs(log_return) DESC, trade_date) AS rank
  FROM returns WHERE log_return IS NOT NULL)
WHERE rank <= 10
""")


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-row bands of close with population std, and the close's z-score in them."""
    return indicators.bollinger_bands(series(spark, root, CLOSE_ONLY))


BOLLINGER_BANDS_SQL = with_bars("""
, w AS (
  SELECT instrument_id, trade_date, close,
         count(close) OVER f AS n, avg(close) OVER f AS m, stddev_pop(close) OVER f AS s
  FROM series
  WINDOW f AS (PARTITION BY instrument_id ORDER BY trade_date
               ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT instrument_id, trade_date,
       CASE WHEN n = 20 THEN m END AS bb_middle,
       CASE WHEN n = 20 THEN m + 2 * s END AS bb_upper,
       CASE WHEN n = 20 THEN m - 2 * s END AS bb_lower,
       CASE WHEN n = 20 AND s <> 0 THEN (close - m) / s END AS bb_zscore
FROM w
""")


def bollinger_width(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-row bands of close with sample std and their relative width."""
    return indicators.bollinger_width(series(spark, root, CLOSE_ONLY))


BOLLINGER_WIDTH_SQL = with_bars("""
, w AS (
  SELECT instrument_id, trade_date,
         count(close) OVER f AS n, avg(close) OVER f AS m, stddev_samp(close) OVER f AS s
  FROM series
  WINDOW f AS (PARTITION BY instrument_id ORDER BY trade_date
               ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT instrument_id, trade_date,
       CASE WHEN n = 20 THEN m + 2 * s END AS bb_upper,
       CASE WHEN n = 20 THEN m - 2 * s END AS bb_lower,
       CASE WHEN n = 20 THEN (4 * s) / nullif(m, 0) END AS bb_width
FROM w
""")


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Sample std of log returns over 5 and 20 rows, not annualised."""
    return indicators.rolling_volatility(series(spark, root, CLOSE_ONLY))


ROLLING_VOLATILITY_SQL = with_bars("""
SELECT instrument_id, trade_date,
       CASE WHEN count(log_return) OVER f5 = 5 THEN stddev_samp(log_return) OVER f5 END AS vol_5,
       CASE WHEN count(log_return) OVER f20 = 20 THEN stddev_samp(log_return) OVER f20 END
         AS vol_20
FROM returns
WINDOW f5 AS (PARTITION BY instrument_id ORDER BY trade_date
              ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       f20 AS (PARTITION BY instrument_id ORDER BY trade_date
               ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
""")


def ewma_close(spark: SparkSession, root: str, span: int = 20,
               min_periods: int = 1) -> DataFrame:
    """Recursive exponential average of close with the gap-weighting rule."""
    rows = rows_in_span(spark, root).select("instrument_id", "trade_date", "close")
    return indicators.ewma_close(rows, span=span, min_periods=min_periods)


# A recursive CTE walks each instrument's rows in order (alpha = 2/21 for span 20).
EWMA_CLOSE_SQL = with_bars("""
, numbered AS (
  SELECT instrument_id, trade_date, close,
         row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) AS i
  FROM in_span
),
rec(instrument_id, i, trade_date, y, g) AS (
  SELECT instrument_id, i, trade_date, close, CASE WHEN close IS NULL THEN NULL ELSE 0 END
  FROM numbered WHERE i = 1
  UNION ALL
  SELECT n.instrument_id, n.i, n.trade_date,
         CASE WHEN n.close IS NULL THEN r.y
              WHEN r.y IS NULL THEN n.close
              ELSE (pow(1 - 2.0 / 21, r.g + 1) * r.y + (2.0 / 21) * n.close)
                   / (pow(1 - 2.0 / 21, r.g + 1) + 2.0 / 21) END,
         CASE WHEN n.close IS NULL THEN (CASE WHEN r.y IS NULL THEN NULL ELSE r.g + 1 END)
              ELSE 0 END
  FROM rec r JOIN numbered n ON n.instrument_id = r.instrument_id AND n.i = r.i + 1
)
SELECT instrument_id, trade_date, y AS ewma FROM rec
""")


def rsi_14(spark: SparkSession, root: str) -> DataFrame:
    """Wilder RSI over 14 rows, null while the average loss is zero."""
    return indicators.rsi(series(spark, root, CLOSE_ONLY), window=14)


RSI_14_SQL = with_bars("""
, d AS (
  SELECT instrument_id, trade_date,
         row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) AS i,
         close - lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS d
  FROM series
),
rec(instrument_id, i, trade_date, g, l) AS (
  SELECT instrument_id, i, trade_date, greatest(d, 0), greatest(-d, 0) FROM d WHERE i = 2
  UNION ALL
  SELECT n.instrument_id, n.i, n.trade_date,
         (13.0 / 14) * r.g + (1.0 / 14) * greatest(n.d, 0),
         (13.0 / 14) * r.l + (1.0 / 14) * greatest(-n.d, 0)
  FROM rec r JOIN d n ON n.instrument_id = r.instrument_id AND n.i = r.i + 1
)
SELECT d.instrument_id, d.trade_date,
       CASE WHEN rec.i >= 15 AND rec.l <> 0 THEN 100 - 100 / (1 + rec.g / rec.l) END AS rsi
FROM d LEFT JOIN rec ON d.instrument_id = rec.instrument_id AND d.i = rec.i
""")


def macd(spark: SparkSession, root: str) -> DataFrame:
    """MACD line, signal and histogram from 12, 26 and 9 row exponential averages."""
    return indicators.macd(series(spark, root, CLOSE_ONLY))


MACD_SQL = with_bars("""
, n AS (
  SELECT instrument_id, trade_date, close,
         row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) AS i
  FROM series
),
rec(instrument_id, i, trade_date, e12, e26, sig) AS (
  SELECT instrument_id, i, trade_date, close, close, CAST(0 AS DOUBLE) FROM n WHERE i = 1
  UNION ALL
  SELECT n.instrument_id, n.i, n.trade_date,
         (1 - 2.0 / 13) * r.e12 + (2.0 / 13) * n.close,
         (1 - 2.0 / 27) * r.e26 + (2.0 / 27) * n.close,
         (1 - 0.2) * r.sig + 0.2 * (((1 - 2.0 / 13) * r.e12 + (2.0 / 13) * n.close)
                                    - ((1 - 2.0 / 27) * r.e26 + (2.0 / 27) * n.close))
  FROM rec r JOIN n ON n.instrument_id = r.instrument_id AND n.i = r.i + 1
)
SELECT instrument_id, trade_date, e12 - e26 AS macd_line, sig AS macd_signal,
       (e12 - e26) - sig AS macd_hist
FROM rec
""")


def garch_variance_filter(spark: SparkSession, root: str) -> DataFrame:
    """GARCH(1,1) variance recursion with fixed parameters over every instrument's returns."""
    return indicators.garch_variance_filter(series(spark, root, CLOSE_ONLY))


GARCH_VARIANCE_FILTER_SQL = with_bars("""
, e AS (
  SELECT instrument_id, trade_date, 100 * log_return AS e,
         row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) - 1 AS j
  FROM returns WHERE log_return IS NOT NULL
),
st AS (
  SELECT instrument_id,
         sum(CASE WHEN j < 75 THEN pow(0.94, j) * e * e END)
           / sum(CASE WHEN j < 75 THEN pow(0.94, j) END) AS start
  FROM e GROUP BY instrument_id
),
rec(instrument_id, j, trade_date, e, s2) AS (
  SELECT e.instrument_id, e.j, e.trade_date, e.e, 0.02733 + (0.12767 + 0.86396) * st.start
  FROM e JOIN st USING (instrument_id) WHERE e.j = 0
  UNION ALL
  SELECT n.instrument_id, n.j, n.trade_date, n.e, 0.02733 + 0.12767 * r.e * r.e + 0.86396 * r.s2
  FROM rec r JOIN e n ON n.instrument_id = r.instrument_id AND n.j = r.j + 1
)
SELECT instrument_id, trade_date, s2 / 1e4 AS variance, sqrt(s2) / 100 AS volatility,
       e / sqrt(s2) AS std_resid, e * e / s2 AS std_resid_sq,
       (0.02733 + 0.12767 * e * e + 0.86396 * s2) / 1e4 AS next_variance
FROM rec
""")
