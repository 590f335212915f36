"""Time splits, walk-forward folds, train-only scaling, lookback windows and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barline.operators import splits, windows
from barline.plans.common import series, with_bars

TEST_ROWS = 252
VALIDATION_ROWS = 252
TRAIN_ROWS = 2000
STEP_ROWS = 252
LOOKBACK = 60


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """Each instrument's rows labelled train, validation (252) or test (last 252)."""
    return splits.time_split(series(spark, root), test=TEST_ROWS, validation=VALIDATION_ROWS)


_POSITIONS = """
, pos AS (
  SELECT instrument_id, trade_date, close, volume,
         (row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) - 1)::INT
           AS row_index,
         count(*) OVER (PARTITION BY instrument_id) AS n_rows
  FROM series)"""

TIME_SPLIT_SQL = with_bars(_POSITIONS + """
SELECT instrument_id, trade_date, row_index,
       CASE WHEN n_rows - row_index <= 252 THEN 'test'
            WHEN n_rows - row_index <= 504 THEN 'validation' ELSE 'train' END AS segment
FROM pos
""")


def walk_forward_folds(spark: SparkSession, root: str) -> DataFrame:
    """Sliding 2000/252/252-row folds, step 252, per instrument."""
    return splits.walk_forward_folds(series(spark, root), train=TRAIN_ROWS,
                                     validation=VALIDATION_ROWS, test=TEST_ROWS,
                                     step=STEP_ROWS)


_FOLDS = """
, sizes AS (SELECT instrument_id, max(n_rows) AS n FROM pos GROUP BY instrument_id),
folds AS (
  SELECT instrument_id, k AS fold_id, (k - 1) * 252 AS s
  FROM sizes, LATERAL (SELECT unnest(range(1, 200)) AS k)
  WHERE (k - 1) * 252 + 2504 <= n)"""

WALK_FORWARD_FOLDS_SQL = with_bars(_POSITIONS + _FOLDS + """
SELECT f.instrument_id, f.fold_id::INT AS fold_id, s::INT AS train_start,
       (s + 2000)::INT AS train_end, (s + 2000)::INT AS validation_start,
       (s + 2252)::INT AS validation_end, (s + 2252)::INT AS test_start,
       (s + 2504)::INT AS test_end,
       min(p.trade_date) AS test_first_date, max(p.trade_date) AS test_last_date
FROM folds f JOIN pos p ON p.instrument_id = f.instrument_id
 AND p.row_index >= s + 2252 AND p.row_index < s + 2504
GROUP BY f.instrument_id, f.fold_id, s
""")


def assign_folds(spark: SparkSession, root: str) -> DataFrame:
    """Every series row's role in every walk-forward fold that covers it."""
    return splits.assign_folds(series(spark, root), train=TRAIN_ROWS,
                               validation=VALIDATION_ROWS, test=TEST_ROWS, step=STEP_ROWS)


ASSIGN_FOLDS_SQL = with_bars(_POSITIONS + _FOLDS + """
SELECT f.instrument_id, f.fold_id::INT AS fold_id, p.trade_date, p.row_index,
       CASE WHEN p.row_index < s + 2000 THEN 'train'
            WHEN p.row_index < s + 2252 THEN 'validation' ELSE 'test' END AS role
FROM folds f JOIN pos p ON p.instrument_id = f.instrument_id
 AND p.row_index >= s AND p.row_index < s + 2504
""")


def standardize_train_only(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of log return and volume with each instrument's train-segment statistics."""
    return splits.standardize_train_only(series(spark, root), test=TEST_ROWS,
                                         validation=VALIDATION_ROWS)


STANDARDIZE_TRAIN_ONLY_SQL = with_bars(_POSITIONS + """
, seg AS (
  SELECT instrument_id, trade_date, volume,
         ln(close / lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date))
           AS log_return,
         CASE WHEN n_rows - row_index <= 252 THEN 'test'
              WHEN n_rows - row_index <= 504 THEN 'validation' ELSE 'train' END AS segment
  FROM pos),
st AS (
  SELECT instrument_id,
         avg(log_return) FILTER (WHERE segment = 'train') AS log_return_mean,
         coalesce(nullif(stddev_pop(log_return) FILTER (WHERE segment = 'train'), 0), 1.0)
           AS log_return_std,
         avg(volume) FILTER (WHERE segment = 'train') AS volume_mean,
         coalesce(nullif(stddev_pop(volume) FILTER (WHERE segment = 'train'), 0), 1.0)
           AS volume_std
  FROM seg GROUP BY instrument_id)
SELECT instrument_id, trade_date, segment,
       (log_return - log_return_mean) / log_return_std AS log_return_z,
       (volume - volume_mean) / volume_std AS volume_z,
       log_return_mean, log_return_std, volume_mean, volume_std
FROM seg JOIN st USING (instrument_id)
""")


def lookback_windows(spark: SparkSession, root: str) -> DataFrame:
    """For each row, the previous 60 rows of [return, volume change] and the row's return."""
    return windows.lookback_windows(series(spark, root), lookback=LOOKBACK)


_RV = """
, rv AS (
  SELECT instrument_id, trade_date,
         ln(close / lag(close) OVER w) AS r,
         CASE WHEN volume > 0 AND lag(volume) OVER w > 0
              THEN ln(volume / lag(volume) OVER w) END AS v
  FROM series WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date))"""

LOOKBACK_WINDOWS_SQL = with_bars(_RV + """
, win AS (
  SELECT instrument_id, trade_date, r AS target,
         list([r, v]) OVER w60 AS "window", count(r) OVER w60 AS full_rows
  FROM rv WINDOW w60 AS (PARTITION BY instrument_id ORDER BY trade_date
                         ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT instrument_id, trade_date, target, "window" FROM win WHERE full_rows = 60
""")


def window_patches(spark: SparkSession, root: str) -> DataFrame:
    """Eleven overlapping 10-row patches (stride 5) of each row's 60-row return window."""
    return windows.window_patches(series(spark, root), lookback=LOOKBACK, size=10, stride=5)


WINDOW_PATCHES_SQL = with_bars(_RV + """
, win AS (
  SELECT instrument_id, trade_date, list(r) OVER w60 AS w, count(r) OVER w60 AS full_rows
  FROM rv WINDOW w60 AS (PARTITION BY instrument_id ORDER BY trade_date
                         ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)),
p AS (SELECT unnest(range(0, 11)) AS patch_no)
SELECT instrument_id, trade_date, patch_no::INT AS patch_no,
       w[patch_no * 5 + 1 : patch_no * 5 + 10] AS "values"
FROM win CROSS JOIN p WHERE full_rows = 60
""")


def sigma_labels(spark: SparkSession, root: str) -> DataFrame:
    """Five next-move classes at mean +- 0.5 and 1.5 standard deviations per instrument."""
    return windows.sigma_labels(series(spark, root), inner=0.5, outer=1.5)


SIGMA_LABELS_SQL = with_bars("""
, nx AS (
  SELECT instrument_id, trade_date,
         ln(lead(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) / close)
           AS next_return
  FROM series),
z AS (
  SELECT instrument_id, trade_date, next_return,
         stddev_samp(next_return) OVER (PARTITION BY instrument_id) AS s,
         (next_return - avg(next_return) OVER (PARTITION BY instrument_id))
           / stddev_samp(next_return) OVER (PARTITION BY instrument_id) AS z
  FROM nx WHERE next_return IS NOT NULL)
SELECT instrument_id, trade_date, next_return,
       (CASE WHEN s IS NULL OR s = 0 THEN 2 WHEN z < -1.5 THEN 0 WHEN z < -0.5 THEN 1
             WHEN z <= 0.5 THEN 2 WHEN z <= 1.5 THEN 3 ELSE 4 END)::INT AS target_class
FROM z
""")
