"""barline: Spark-native analytics for daily market bars and labelled feature tables.

The package turns raw bar deliveries into clean per-instrument series, derives returns and
technical indicators, profiles and tests those series, evaluates forecast ledgers and trading
strategies, and prepares, rebalances and classifies labelled feature rows. Every operator is a
``DataFrame -> DataFrame`` function; the jobs in :mod:`barline.plans` read the tables and wire
the operators together.
"""

__all__ = ["operators", "plans", "sources", "functions", "streaming", "session"]
