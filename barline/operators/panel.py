"""Generic panel operators: column hygiene, reshaping, trimming, dropping and stacking.

A *wide* panel has one row per date and the instrument inside column names (``gold close``);
the library works on *long* tables ``(series, date, values...)``. These helpers move between
the two and apply the row filters of a cleaning pass. All are projections, filters, ``unpivot``
or a ``groupBy().pivot`` with explicit values (no extra pass to discover them).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim column names and replace inner spaces by ``_`` (``%`` and ``-`` stay)."""
    return df.toDF(*[re.sub(r"\s+", "_", c.strip()) for c in df.columns])


def select_columns(df: DataFrame, suffix: str | None = None, contains: str | None = None,
                   numeric: bool = False, exclude: Sequence[str] = ()) -> list[str]:
    """Column names by suffix, substring, numeric type and exclusion; a suffix must match."""
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if suffix is not None and not f.name.endswith(suffix):
            continue
        if contains is not None and contains not in f.name:
            continue
        if numeric and not isinstance(f.dataType, T.NumericType):
            continue
        out.append(f.name)
    if suffix is not None and not out:
        raise ValueError(f"no column ends with {suffix!r}")
    return out


def wide_to_long(df: DataFrame, ids: Sequence[str], value_cols: Sequence[str], suffix: str,
                 series_col: str = "series", value_col: str = "value") -> DataFrame:
    """Melt ``<series><suffix>`` columns into rows, stripping the suffix from the name."""
    long = df.unpivot(list(ids), list(value_cols), series_col, value_col)
    return long.withColumn(series_col, F.regexp_replace(series_col, re.escape(suffix) + "$", ""))


def long_to_wide(df: DataFrame, index: Sequence[str], pivot_col: str, values: Sequence,
                 value_col: str) -> DataFrame:
    """One row per ``index``, one column per pivot value (explicit, so no discovery pass)."""
    return df.groupBy(*index).pivot(pivot_col, list(values)).agg(F.first(value_col))


def trim_start(df: DataFrame, start: str, time: str = "trade_date") -> DataFrame:
    return df.where(F.col(time) >= F.lit(start).cast("date"))


def drop_non_trading(df: DataFrame, time: str = "trade_date", price: str = "close") -> DataFrame:
    """Long form: drop dates on which no series has a price (a semi-join on trading dates)."""
    trading = df.where(F.col(price).isNotNull()).select(time).distinct()
    return df.join(trading, time, "left_semi")


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            cond = cond & col.isNotNull() & ~F.isnan(col)
        else:
            cond = cond & col.isNotNull()
    return df.where(cond)


def with_row_position(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      out: str = "position") -> DataFrame:
    """0-based position per key in ``order`` (nulls last), the renumbered row index."""
    w = Window.partitionBy(*keys).orderBy(*[F.asc_nulls_last(c) for c in order])
    return df.withColumn(out, (F.row_number().over(w) - 1).cast("int"))


def stack_segments(parts: dict[str, DataFrame], segment_col: str = "segment") -> DataFrame:
    """Union several tables under one schema, tagging each row with its part's name."""
    out = None
    for name, df in parts.items():
        tagged = df.withColumn(segment_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def nan_as_null(df: DataFrame) -> DataFrame:
    """Every floating NaN becomes NULL: missing values have one representation."""
    def fix(f: T.StructField) -> Column:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return F.when(F.isnan(f.name), F.lit(None).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
        return F.col(f.name)
    return df.select(*[fix(f) for f in df.schema.fields])
