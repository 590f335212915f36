"""Jobs over macro releases, FX fixings and the exchange calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barline.operators import macro
from barline.plans.common import series, with_bars
from barline.sources.tables import read_table


def macro_latest_vintage(spark: SparkSession, root: str) -> DataFrame:
    """One value per macro series and period: latest vintage known and first print."""
    return macro.macro_latest_vintage(read_table(spark, root, "macro_releases"))


MACRO_LATEST_VINTAGE_SQL = """
WITH v AS (SELECT * FROM macro_releases WHERE value IS NOT NULL),
latest AS (
  SELECT indicator, region, period_start, value AS latest_value,
         release_date AS latest_release_date
  FROM v QUALIFY row_number() OVER (PARTITION BY indicator, region, period_start
                                    ORDER BY vintage DESC, released_at DESC,
                                             release_id DESC) = 1),
first AS (
  SELECT indicator, region, period_start, value AS first_value,
         release_date AS first_release_date
  FROM v WHERE vintage = 0
  QUALIFY row_number() OVER (PARTITION BY indicator, region, period_start
                             ORDER BY released_at DESC, release_id DESC) = 1),
n AS (SELECT indicator, region, period_start, count(DISTINCT vintage)::INT AS n_vintages
      FROM v GROUP BY ALL)
SELECT l.indicator, l.region, l.period_start, f.first_value, f.first_release_date,
       l.latest_value, l.latest_release_date, n.n_vintages
FROM latest l JOIN n USING (indicator, region, period_start)
LEFT JOIN first f USING (indicator, region, period_start)
"""


def release_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days between consecutive first-print release dates of each macro series."""
    return macro.release_gaps(read_table(spark, root, "macro_releases"))


RELEASE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT indicator, region, release_date FROM macro_releases
           WHERE vintage = 0 AND value IS NOT NULL),
g AS (SELECT indicator, region,
             release_date - lag(release_date) OVER (PARTITION BY indicator, region
                                                    ORDER BY release_date) AS gap
      FROM d)
SELECT indicator, region, count(*)::BIGINT AS n_gaps, avg(gap) AS mean_days,
       stddev_samp(gap) AS std_days, min(gap)::INT AS min_days,
       quantile_cont(gap, 0.25) AS p25, quantile_cont(gap, 0.5) AS median,
       quantile_cont(gap, 0.75) AS p75, max(gap)::INT AS max_days
FROM g WHERE gap IS NOT NULL GROUP BY indicator, region
"""


def asof_macro_align(spark: SparkSession, root: str) -> DataFrame:
    """Every open session with the latest known value of every macro series."""
    return macro.asof_macro_align(read_table(spark, root, "sessions"),
                                  read_table(spark, root, "macro_releases"))


ASOF_MACRO_ALIGN_SQL = """
WITH open_days AS (SELECT exchange, session_date FROM sessions WHERE is_open),
named AS (SELECT DISTINCT indicator, region FROM macro_releases),
best AS (
  SELECT indicator, region, release_date, value, vintage FROM macro_releases
  WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY indicator, region, release_date
                             ORDER BY released_at DESC, vintage DESC, release_id DESC) = 1),
grid AS (SELECT * FROM open_days CROSS JOIN named)
SELECT g.exchange, g.session_date, g.indicator, g.region, b.value, b.release_date, b.vintage
FROM grid g ASOF LEFT JOIN best b
  ON g.indicator = b.indicator AND g.region = b.region AND g.session_date >= b.release_date
"""


def fx_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily log returns of each FX pair over its published fixings."""
    return macro.fx_daily_returns(read_table(spark, root, "fx_rates"))


FX_DAILY_RETURNS_SQL = """
WITH k AS (
  SELECT pair, rate_date, rate FROM fx_rates WHERE rate IS NOT NULL AND rate > 0
  QUALIFY row_number() OVER (PARTITION BY pair, rate_date ORDER BY rate_id DESC) = 1)
SELECT pair, rate_date, rate,
       ln(rate / lag(rate) OVER w) AS log_return,
       (rate_date - lag(rate_date) OVER w)::INT AS days_since_previous
FROM k WINDOW w AS (PARTITION BY pair ORDER BY rate_date)
"""


def calendar_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Dates where an instrument's bars and its exchange's open sessions disagree."""
    return macro.calendar_mismatch(series(spark, root), read_table(spark, root, "sessions"))


CALENDAR_MISMATCH_SQL = with_bars("""
, open_days AS (SELECT exchange, session_date AS trade_date FROM sessions WHERE is_open),
closed AS (
  SELECT s.instrument_id, s.exchange, s.trade_date, 'bar_on_closed_day' AS kind
  FROM series s ANTI JOIN open_days o
    ON o.exchange = s.exchange AND o.trade_date = s.trade_date),
spans AS (SELECT instrument_id, min(exchange) AS exchange, min(trade_date) AS lo,
                 max(trade_date) AS hi FROM series GROUP BY instrument_id),
missing AS (
  SELECT sp.instrument_id, sp.exchange, o.trade_date, 'missing_bar' AS kind
  FROM spans sp JOIN open_days o ON o.exchange = sp.exchange
   AND o.trade_date BETWEEN sp.lo AND sp.hi
  ANTI JOIN series s ON s.instrument_id = sp.instrument_id AND s.trade_date = o.trade_date)
SELECT * FROM closed UNION ALL SELECT * FROM missing
""")
