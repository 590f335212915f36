"""Profiling jobs: change counts, histograms, densities, box plots, describes, nulls, correlations.

Each job takes the Spark session and the folder holding the tables. The ``*_SQL`` constants
state the same results in DuckDB over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators import bars as bar_ops
from barline.operators import profile
from barline.operators import returns as ret_ops
from barline.plans.common import CLOSE_ONLY, series, with_bars
from barline.sources.tables import LABELLED_FEATURES, read_table

PRICE_COLUMNS = ("open", "high", "low", "close", "volume")


def _returns(spark: SparkSession, root: str) -> DataFrame:
    return ret_ops.log_returns(series(spark, root, CLOSE_ONLY))


def change_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Rows on which each price column changes, per instrument (null prices kept)."""
    latest = bar_ops.latest_versions(read_table(spark, root, "bars"))
    rows = latest.where(bar_ops.in_valid_span()).select("instrument_id", "trade_date",
                                                        *PRICE_COLUMNS)
    return profile.change_frequency(rows, PRICE_COLUMNS)


CHANGE_FREQUENCY_SQL = with_bars("""
, flags AS (
  SELECT instrument_id,
""" + ",\n".join(
    f"    coalesce({c} - lag({c}) OVER w <> 0, true) AS {c}" for c in PRICE_COLUMNS) + """
  FROM latest
  WHERE trade_date BETWEEN DATE '2008-01-02' AND DATE '2025-12-31'
  WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date)
),
long AS (UNPIVOT flags ON """ + ", ".join(PRICE_COLUMNS) + """ INTO NAME column_name VALUE changed)
SELECT instrument_id, column_name, count_if(changed)::BIGINT AS n_changes,
       count(*)::BIGINT AS n_rows
FROM long GROUP BY instrument_id, column_name
""")


def return_histogram(spark: SparkSession, root: str) -> DataFrame:
    """70 equal-width bins of each instrument's log returns, with counts and densities."""
    return profile.return_histogram(_returns(spark, root), bins=70)


RETURN_HISTOGRAM_SQL = with_bars("""
, r AS (SELECT instrument_id, log_return AS r FROM returns WHERE log_return IS NOT NULL),
st AS (SELECT instrument_id, min(r) AS lo, max(r) AS hi, count(*) AS n,
              (max(r) - min(r)) / 70 AS w FROM r GROUP BY instrument_id),
b AS (SELECT r.instrument_id,
             CASE WHEN w = 0 THEN 0 ELSE least(floor((r - lo) / w)::INT, 69) END AS bin
      FROM r JOIN st USING (instrument_id)),
c AS (SELECT instrument_id, bin, count(*) AS cnt FROM b GROUP BY ALL),
grid AS (SELECT instrument_id, lo, w, n, unnest(range(0, 70)) AS bin FROM st)
SELECT g.instrument_id, g.bin::INT AS bin, lo + g.bin * w AS bin_start,
       lo + (g.bin + 1) * w AS bin_end, coalesce(cnt, 0)::BIGINT AS count,
       CASE WHEN w > 0 THEN coalesce(cnt, 0) / (n * w) END AS density
FROM grid g LEFT JOIN c ON g.instrument_id = c.instrument_id AND g.bin = c.bin
""")


def kernel_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of each instrument's log returns on 1,000 grid points."""
    return profile.kernel_density(_returns(spark, root), points=1000)


KERNEL_DENSITY_SQL = with_bars("""
, r AS (SELECT instrument_id, log_return AS r FROM returns WHERE log_return IS NOT NULL),
st AS (SELECT instrument_id, count(*) AS n, stddev_samp(r) AS s, min(r) AS lo, max(r) AS hi
       FROM r GROUP BY instrument_id HAVING count(*) >= 2 AND stddev_samp(r) > 0),
grid AS (SELECT instrument_id, n, s * pow(n, -0.2) AS h, unnest(range(0, 1000)) AS point,
                lo - (hi - lo) / 2 AS x0, (hi - lo) * 2 / 999 AS step, hi - lo AS span
         FROM st),
pts AS (SELECT instrument_id, n, h, point,
               CASE WHEN point = 999 THEN x0 + 2 * span ELSE x0 + point * step END AS x
        FROM grid)
SELECT p.instrument_id, p.point::INT AS point, p.x,
       sum(exp(-0.5 * pow((p.x - r.r) / p.h, 2))) / (p.n * p.h * sqrt(2 * pi())) AS density
FROM pts p JOIN r USING (instrument_id)
GROUP BY p.instrument_id, p.point, p.x, p.n, p.h
""")


def boxplot_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Returns beyond 1.5 interquartile ranges, with each instrument's quartiles and whiskers."""
    return profile.boxplot_outliers(_returns(spark, root), whisker=1.5)


BOXPLOT_OUTLIERS_SQL = with_bars("""
, r AS (SELECT instrument_id, trade_date, log_return FROM returns WHERE log_return IS NOT NULL),
q AS (SELECT instrument_id, quantile_cont(log_return, 0.25) AS q1,
             quantile_cont(log_return, 0.75) AS q3 FROM r GROUP BY instrument_id),
f AS (SELECT r.*, q1, q3, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf
      FROM r JOIN q USING (instrument_id)),
wh AS (SELECT instrument_id, min(log_return) FILTER (WHERE log_return >= lf) AS lower_whisker,
              max(log_return) FILTER (WHERE log_return <= uf) AS upper_whisker
       FROM f GROUP BY instrument_id)
SELECT f.instrument_id, trade_date, log_return, q1, q3, lower_whisker, upper_whisker
FROM f JOIN wh USING (instrument_id)
WHERE log_return < lf OR log_return > uf
""")


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labelled_days")


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample std, extremes, exact quartiles and max/min of each feature column."""
    return profile.describe_numeric(_labelled(spark, root), LABELLED_FEATURES)


_FEATURE_VALUES = ",\n".join(
    f"    CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in LABELLED_FEATURES)

DESCRIBE_NUMERIC_SQL = """
WITH v AS (SELECT
""" + _FEATURE_VALUES + """
  FROM labelled_days),
long AS (FROM v UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(value)::BIGINT AS count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max,
       CASE WHEN min(value) <> 0 THEN max(value) / min(value) END AS max_min_ratio
FROM long GROUP BY column_name
"""


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing count and percent per column of the feature table, for columns that have any."""
    df = _labelled(spark, root)
    return profile.null_profile(df, df.columns)


def _null_count_sql(columns_and_types: list[tuple[str, bool]]) -> str:
    parts = []
    for c, floating in columns_and_types:
        cond = f"{c} IS NULL OR isnan({c})" if floating else f"{c} IS NULL"
        parts.append(f"SELECT '{c}' AS column_name, count_if({cond}) AS n, count(*) AS rows "
                     f"FROM labelled_days")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = """
WITH c AS (
""" + _null_count_sql(
    [("row_id", False), ("market", False), ("trade_date", False)]
    + [(c, True) for c in LABELLED_FEATURES] + [("target_class", False)]) + """
)
SELECT column_name, n::BIGINT AS null_count,
       round(CAST(n AS DECIMAL(38, 10)) * 100 / rows, 2)::DOUBLE AS null_pct
FROM c WHERE n > 0
"""


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of feature columns, pairwise complete."""
    return profile.correlation_matrix(_labelled(spark, root), LABELLED_FEATURES)


def _pair_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    defined = (f"count(*) FILTER (WHERE {both}) >= 2 "
               f"AND var_samp({a}) FILTER (WHERE {both}) > 0 "
               f"AND var_samp({b}) FILTER (WHERE {both}) > 0")
    value = "1.0" if a == b else f"corr({a}, {b}) FILTER (WHERE {both})"
    return (f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
            f"CASE WHEN {defined} THEN {value} END AS corr, "
            f"count(*) FILTER (WHERE {both})::BIGINT AS n_pairs FROM v")


CORRELATION_MATRIX_SQL = """
WITH v AS (SELECT
""" + _FEATURE_VALUES + """
  FROM labelled_days)
""" + "\nUNION ALL\n".join(_pair_sql(a, b) for a in LABELLED_FEATURES for b in LABELLED_FEATURES)


def missing_map(spark: SparkSession, root: str) -> DataFrame:
    """Null mask of 500 seeded random feature rows, numbered in row order."""
    return profile.missing_map(_labelled(spark, root), LABELLED_FEATURES, n=500, seed=42)


def describe_returns_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles (exact count, mean, extremes) of log returns per asset class."""
    instruments = read_table(spark, root, "instruments")
    out = profile.describe_returns_approx(_returns(spark, root), instruments)
    return out.select("asset_class", F.col("count").cast("long").alias("count"), "mean", "min",
                      "p01", "p25", "p50", "p75", "p99", "max")
