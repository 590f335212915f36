"""The catalogue of the sequence design's features: what each measures and when it has values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barline.operators import indicators, macro

INSTRUMENT_FEATURES = [
    ("log_return", "log_return", "returns", "log return of the row before"),
    ("rsi", "rsi_14", "momentum", "Wilder relative strength index over 14 rows, of the row before"),
    ("macd_hist", "macd_hist", "trend_momentum", "MACD line less its signal (12, 26 and 9 rows), of the row before"),
    ("bb_zscore", "bb_zscore", "relative_price", "distance from the 20-row mean in standard deviations, of the row before"),
]
MACRO_FEATURES = [
    ("GDP", "_gdp_growth_l1", "log growth of GDP from one period to the next, of the period before"),
    ("CPI", "_cpi_inflation_l1", "log change of consumer prices from one period to the next, of the period before"),
    ("POLICY_RATE", "_rate_change_l1", "change of the policy rate from one period to the next, of the period before"),
]
COLUMNS = ["feature", "category", "source_column", "description", "n_values", "first_date", "last_date"]


def _described(values: DataFrame, keys: list[str], date: str, feature: Column, source: str) -> DataFrame:
    """A row per group of ``values``; ``category`` and ``description`` are among the keys."""
    has = F.when(F.col("value").isNotNull(), F.col(date))
    return values.groupBy(*keys).agg(F.count("value").alias("n_values"), F.min(has).alias("first_date"),
                                     F.max(has).alias("last_date")).select(
        feature.alias("feature"), "category", F.lit(source).alias("source_column"), "description", *COLUMNS[4:])


def feature_catalogue(series: DataFrame, fx: DataFrame, releases: DataFrame) -> DataFrame:
    """One row per feature: four per instrument, one per FX pair, up to three per macro region.

    Counts and dates are those of the values before they are lagged by a row.
    """
    text = lambda *values: [F.lit(x).alias(n) for x, n in zip(values, ("name", "category", "description"))]
    each = F.explode(F.array(*[F.struct(F.col(c).alias("value"), *text("_" + name, kind, what))
                               for c, name, kind, what in INSTRUMENT_FEATURES]))
    own = indicators.all_indicators(series).select("instrument_id", "trade_date", each.alias("x")).select(
        "instrument_id", "trade_date", "x.*")
    keys = ["name", "category", "description"]
    table = _described(own, ["instrument_id", *keys], "trade_date",
                       F.concat(F.col("instrument_id").cast("string"), "name"), "bars.close")

    pairs = macro.fx_daily_returns(fx).select("pair", "rate_date", F.col("log_return").alias("value"), *text(
        "_ret_l1", "fx_return", "log return of the fixing before"))
    table = table.unionByName(_described(pairs, ["pair", *keys], "rate_date", F.concat("pair", "name"), "fx_rates.rate"))

    latest = macro.macro_latest_vintage(releases).where(F.col("indicator").isin(*[x[0] for x in MACRO_FEATURES]))
    before = F.lag("latest_value").over(Window.partitionBy("indicator", "region").orderBy("period_start"))
    growth = F.when((F.col("latest_value") > 0) & (F.col("before") > 0), F.ln(F.col("latest_value") / F.col("before")))
    pick = lambda k: F.coalesce(*[F.when(F.col("indicator") == x[0], x[k]) for x in MACRO_FEATURES])
    regions = latest.withColumn("before", before).select(
        "region", "period_start", F.when(F.col("indicator") == "POLICY_RATE", F.col("latest_value") - F.col("before"))
        .otherwise(growth).alias("value"), pick(1).alias("name"), F.lit("macro_change").alias("category"), pick(2).alias("description"))
    return table.unionByName(_described(regions, ["region", *keys], "period_start", F.concat("region", "name"),
                                        "macro_releases.value")).select(*COLUMNS)
