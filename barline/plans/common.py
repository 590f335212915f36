"""Shared pieces of the table-reading jobs and their DuckDB check queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barline.operators import bars as bar_ops
from barline.sources.tables import read_table

# DuckDB: newest version of every bar, then the modelling series (positive close, valid span).
LATEST_BARS_CTE = """
latest AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY bar_id ORDER BY revision DESC, received_at DESC) = 1
),
series AS (
  SELECT * FROM latest
  WHERE close > 0 AND trade_date BETWEEN DATE '2008-01-02' AND DATE '2025-12-31'
),
in_span AS (
  SELECT * REPLACE (CASE WHEN close > 0 THEN close END AS close) FROM latest
  WHERE trade_date BETWEEN DATE '2008-01-02' AND DATE '2025-12-31'
),
returns AS (
  SELECT instrument_id, trade_date, close,
         ln(close / lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date))
           AS log_return
  FROM series
)"""


def with_bars(body: str) -> str:
    """Prefix a DuckDB query with the bar CTEs; ``body`` may add its own CTEs after a comma."""
    return "WITH RECURSIVE " + LATEST_BARS_CTE + body


def series(spark: SparkSession, root: str, columns: list[str] | None = None, spread: bool = False) -> DataFrame:
    """The clean modelling series; ``columns`` prunes what the scan reads, ``spread`` suits long work per series."""
    return bar_ops.bar_series(read_table(spark, root, "bars"), columns, spread)


# Columns a close-only job needs from the bars.
CLOSE_ONLY: list[str] = []


def rows_in_span(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.newest_in_span(read_table(spark, root, "bars"))
