"""Profiling: change counts, histograms, densities, box plots, describes, nulls, correlations.

Statistics behind exploratory charts, computed as tables. Per-instrument statistics group on
the instrument (one row per trading day at most, so bounded by the calendar); column-wide
statistics unpivot the columns first so each column is one group of a distributed aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.functions.hashing import row_hash
from barline.operators.bars import nan_to_null
from barline.operators.quantiles import exact_quantiles
from barline.operators.returns import ordered
from barline.session import ship_package


def unpivot_values(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
                   name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form ``(ids..., name, value)`` with NaN turned into null."""
    long = df.select(*ids, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    return long.unpivot(list(ids), list(cols), name, value)


def change_frequency(rows: DataFrame,
                     cols: Sequence[str] = ("open", "high", "low", "close", "volume")) -> DataFrame:
    """Rows on which each column changes; a null difference counts as a change."""
    w = ordered()
    flagged = rows.select("instrument_id", *[
        F.coalesce((F.col(c) - F.lag(c).over(w)) != 0, F.lit(True)).alias(c) for c in cols])
    agg = flagged.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c)).alias(c) for c in cols])
    return (agg.unpivot(["instrument_id", "n_rows"], list(cols), "column_name", "n_changes")
            .select("instrument_id", "column_name", "n_changes", "n_rows"))


def return_histogram(returns: DataFrame, bins: int = 70, col: str = "log_return") -> DataFrame:
    """Equal-width bins between each instrument's min and max; the max goes in the last bin.

    Every bin appears, empty ones with count 0; a constant series puts everything in bin 0
    with zero width and null density.
    """
    r = returns.where(F.col(col).isNotNull())
    stats = r.groupBy("instrument_id").agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"),
                                           F.count(F.lit(1)).alias("_n"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    raw_bin = F.floor((F.col(col) - F.col("_lo")) / F.col("_w")).cast("int")
    binned = (r.join(stats, "instrument_id")
              .withColumn("bin", F.when(F.col("_w") == 0, F.lit(0))
                          .otherwise(F.least(raw_bin, F.lit(bins - 1))))
              .groupBy("instrument_id", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(binned, ["instrument_id", "bin"], "left")
    return out.select(
        "instrument_id", F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_start"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.when(F.col("_w") > 0, F.coalesce(F.col("count"), F.lit(0))
               / (F.col("_n") * F.col("_w"))).alias("density"))


def _kernel_sums(r: np.ndarray, h: float, x: np.ndarray, block_rows: int) -> np.ndarray:
    """Sum of ``exp(-((x - r)/h)^2 / 2)`` over all returns, at every point of the grid ``x``.

    Kernels fall so fast that at most points nearly all returns are too far away to count. Left out are
    those whose kernels together are below the last bit of the nearest return's, so the sum is the same.
    """
    r = np.sort(r)
    after = np.searchsorted(r, x).clip(1, len(r) - 1)
    nearest = np.minimum(np.abs(x - r[after - 1]), np.abs(x - r[after]))
    reach = np.sqrt(nearest ** 2 + 2 * h * h * np.log(len(r) * 2.0 ** 54))
    first, last = np.searchsorted(r, x - reach), np.searchsorted(r, x + reach, side="right")
    total = np.zeros(len(x))
    for i in range(0, len(x), 16):  # neighbouring points need nearly the same returns
        near = slice(i, i + 16)
        end = last[near].max()
        for start in range(first[near].min(), end, block_rows):
            z = (x[near, None] - r[start:min(start + block_rows, end)]) / h
            total[near] += np.exp(-0.5 * z * z).sum(axis=1)
    return total


def _density(points: int, block_rows: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf["_r"].to_numpy("float64")
        n, lo, hi = len(r), r.min(), r.max()
        h = r.std(ddof=1) * n ** -0.2 if n > 1 and lo != hi else 0.0
        if h == 0:
            return pd.DataFrame({"instrument_id": [], "point": [], "x": [], "density": []})
        span = hi - lo
        x = np.linspace(lo - span / 2, hi + span / 2, points)
        density = _kernel_sums(r, h, x, block_rows) / (n * h * math.sqrt(2 * math.pi))
        return pd.DataFrame({"instrument_id": pdf["instrument_id"].iloc[0],
                             "point": np.arange(points, dtype="int32"), "x": x, "density": density})
    return fn


def kernel_density(returns: DataFrame, points: int = 1000, block_rows: int = 2048,
                   col: str = "log_return") -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid, bandwidth ``s * n^(-1/5)``.

    One task call takes an instrument's returns, of which there is one a trading day at most, and
    compares up to ``block_rows`` of them at a time with the grid. Instruments with fewer than two
    returns, or with equal ones only, are absent.
    """
    ship_package(returns.sparkSession)
    r = (returns.where(F.col(col).isNotNull() & F.col("instrument_id").isNotNull())
         .select("instrument_id", F.col(col).alias("_r")))
    return r.groupBy("instrument_id").applyInPandas(
        _density(points, block_rows), "instrument_id long, point int, x double, density double")


def boxplot_outliers(returns: DataFrame, whisker: float = 1.5,
                     col: str = "log_return") -> DataFrame:
    """Returns beyond ``whisker`` interquartile ranges, with quartiles and whisker ends."""
    r = returns.where(F.col(col).isNotNull())
    q = exact_quantiles(r, ["instrument_id"], col, [0.25, 0.75], ["q1", "q3"])
    fenced = (r.join(q, "instrument_id")
              .withColumn("_iqr", F.col("q3") - F.col("q1"))
              .withColumn("_lf", F.col("q1") - whisker * F.col("_iqr"))
              .withColumn("_uf", F.col("q3") + whisker * F.col("_iqr")))
    g = Window.partitionBy("instrument_id")
    fenced = (fenced.withColumn("lower_whisker",
                                F.min(F.when(F.col(col) >= F.col("_lf"), F.col(col))).over(g))
              .withColumn("upper_whisker",
                          F.max(F.when(F.col(col) <= F.col("_uf"), F.col(col))).over(g)))
    outside = (F.col(col) < F.col("_lf")) | (F.col(col) > F.col("_uf"))
    return fenced.where(outside).select("instrument_id", "trade_date",
                                        F.col(col).alias("log_return"), "q1", "q3",
                                        "lower_whisker", "upper_whisker")


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles, max and max/min ratio per column."""
    long = unpivot_values(df, [], cols)
    base = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75],
                        ["p25", "p50", "p75"])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(base, "column_name", "left").join(q, "column_name", "left")
    return out.select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean", "std", "min", "p25", "p50", "p75", "max",
        F.when(F.col("min") != 0, F.col("max") / F.col("min")).alias("max_min_ratio"))


def is_missing(df: DataFrame, c: str) -> F.Column:
    """Null, or NaN for floating-point columns."""
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def null_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing count and percent (half-up to 2 decimals) per column that has any."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.count_if(is_missing(df, c)).alias(c) for c in cols])
    long = counts.unpivot(["_rows"], list(cols), "column_name", "null_count")
    return long.where(F.col("null_count") > 0).select(
        "column_name", F.col("null_count").cast("long").alias("null_count"),
        F.round(F.col("null_count").cast("decimal(38,10)") * 100 / F.col("_rows"), 2)
        .cast("double").alias("null_pct"))


def _pair_moments(d: int):
    """Per-partition pairwise-complete moment sums of ``d`` shifted columns."""

    def run(batches):
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype=float)
            m = (~np.isnan(x)).astype(float)
            xz = np.where(m > 0, x, 0.0)
            part = np.stack([m.T @ m, xz.T @ m, (xz * xz).T @ m, xz.T @ xz])
            acc = part if acc is None else acc + part
        if acc is None:
            return
        a, b = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")
        yield pd.DataFrame({"a": a.ravel(), "b": b.ravel(), "n": acc[0].ravel(),
                            "sa": acc[1].ravel(), "saa": acc[2].ravel(),
                            "sab": acc[3].ravel()})

    return run


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are present.

    Each task reduces its rows to four d-by-d matrices of pair moments (counts, sums, sums of
    squares and cross products over rows where both columns are present) with NumPy; a
    ``groupBy`` of d-squared tiny rows merges them. Columns are first shifted by their
    minimum, found in a cheap pre-pass, which keeps the sums well conditioned and makes a
    constant column exactly zero. Undefined correlations (fewer than two rows, or a constant
    side) are null; the diagonal is 1 where defined.
    """
    d = len(cols)
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    mins = clean.agg(*[F.min(c).alias(c) for c in cols]).first()
    shifted = clean.select(*[(F.col(c) - F.lit(float(mins[c]) if mins[c] is not None else 0.0))
                             .alias(c) for c in cols])
    schema = "a int, b int, n double, sa double, saa double, sab double"
    ship_package(df.sparkSession)
    parts = shifted.mapInPandas(_pair_moments(d), schema)
    sums = parts.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "saa", "sab")])
    # The b-side sums of pair (a, b) are the a-side sums of pair (b, a).
    other = sums.select(F.col("a").alias("b"), F.col("b").alias("a"),
                        F.col("sa").alias("sb"), F.col("saa").alias("sbb"))
    both = sums.join(other, ["a", "b"])
    n = F.col("n")
    var_a = n * F.col("saa") - F.col("sa") * F.col("sa")
    var_b = n * F.col("sbb") - F.col("sb") * F.col("sb")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    tiny = F.lit(1e-12)
    defined = ((n >= 2) & (var_a > tiny * n * F.col("saa")) & (var_b > tiny * n * F.col("sbb")))
    corr = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(var_a * var_b))))
    names = F.array(*[F.lit(c) for c in cols])
    return both.select(
        F.element_at(names, F.col("a") + 1).alias("feature_a"),
        F.element_at(names, F.col("b") + 1).alias("feature_b"),
        F.when(defined, corr).alias("corr"), n.cast("long").alias("n_pairs"))


def missing_map(df: DataFrame, cols: Sequence[str], n: int = 500, seed: int = 42,
                key: str = "row_id") -> DataFrame:
    """Null mask of ``min(n, rows)`` seeded random rows, numbered in key order.

    The sample is a top-``n`` by a seeded hash of the key, which Spark plans as a bounded
    per-partition heap; only those ``n`` rows are ranked.
    """
    picked = df.withColumn("_h", row_hash(seed, "missing_map", key)).orderBy("_h", key).limit(n)
    numbered = picked.withColumn("position",
                                 (F.row_number().over(Window.orderBy(key)) - 1).cast("int"))
    flags = numbered.select(key, "position", *[is_missing(df, c).alias(c) for c in cols])
    return flags.unpivot([key, "position"], list(cols), "column_name", "is_null")


def describe_returns_approx(returns: DataFrame, instruments: DataFrame,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of log returns per asset class, exact count, mean and extremes.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across
    partitions, so the rank error stays within ``n / accuracy`` at any size.
    """
    r = returns.where(F.col("log_return").isNotNull()).join(
        instruments.select("instrument_id", "asset_class"), "instrument_id")
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    agg = r.groupBy("asset_class").agg(
        F.count(F.lit(1)).alias("count"), F.avg("log_return").alias("mean"),
        F.min("log_return").alias("min"), F.max("log_return").alias("max"),
        F.percentile_approx("log_return", probs, accuracy).alias("_p"))
    return agg.select("asset_class", "count", "mean", "min",
                      *[F.col("_p")[i].alias(n) for i, n in
                        enumerate(["p01", "p25", "p50", "p75", "p99"])], "max")
