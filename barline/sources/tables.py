"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps a malformed or evolving delivery from silently changing
column types, and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D = T.DoubleType()

BARS_SCHEMA = T.StructType([
    T.StructField("bar_id", T.LongType(), False),
    T.StructField("instrument_id", T.LongType(), False),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("exchange", T.StringType(), False),
    T.StructField("trade_date", T.DateType(), False),
    T.StructField("open", _D), T.StructField("high", _D), T.StructField("low", _D),
    T.StructField("close", _D), T.StructField("volume", _D), T.StructField("high_low", _D),
    T.StructField("revision", T.IntegerType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
    T.StructField("feed", T.StringType(), False),
])

INSTRUMENTS_SCHEMA = T.StructType([
    T.StructField("instrument_id", T.LongType(), False),
    T.StructField("symbol", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("asset_class", T.StringType()), T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()), T.StructField("tick_size", _D),
    T.StructField("first_date", T.DateType()), T.StructField("last_date", T.DateType()),
])

SESSIONS_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType(), False),
    T.StructField("exchange", T.StringType()), T.StructField("session_date", T.DateType()),
    T.StructField("is_open", T.BooleanType()), T.StructField("early_close", T.BooleanType()),
])

MACRO_RELEASES_SCHEMA = T.StructType([
    T.StructField("release_id", T.LongType(), False),
    T.StructField("indicator", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("frequency", T.StringType()), T.StructField("period_start", T.DateType()),
    T.StructField("release_date", T.DateType()), T.StructField("value", _D),
    T.StructField("vintage", T.IntegerType()),
    T.StructField("released_at", T.TimestampNTZType()),
])

FX_RATES_SCHEMA = T.StructType([
    T.StructField("rate_id", T.LongType(), False),
    T.StructField("pair", T.StringType()), T.StructField("rate_date", T.DateType()),
    T.StructField("rate", _D), T.StructField("source", T.StringType()),
])

FORECASTS_SCHEMA = T.StructType([
    T.StructField("forecast_id", T.LongType(), False),
    T.StructField("instrument_id", T.LongType()), T.StructField("model", T.StringType()),
    T.StructField("fold_id", T.IntegerType()), T.StructField("origin_date", T.DateType()),
    T.StructField("target_date", T.DateType()), T.StructField("horizon", T.IntegerType()),
    T.StructField("forecast", _D), T.StructField("lower", _D), T.StructField("upper", _D),
    T.StructField("variance", _D), T.StructField("samples", T.ArrayType(_D)),
    T.StructField("created_at", T.TimestampNTZType()),
])

EPOCH_LOSSES_SCHEMA = T.StructType([
    T.StructField("loss_id", T.LongType(), False),
    T.StructField("run_id", T.LongType()), T.StructField("model", T.StringType()),
    T.StructField("fold_id", T.IntegerType()), T.StructField("epoch", T.IntegerType()),
    T.StructField("train_loss", _D), T.StructField("val_loss", _D),
    T.StructField("logged_at", T.TimestampNTZType()),
])

# The 26 feature columns of a labelled day, in table order.
LABELLED_FEATURES = [
    "gdp", "cpi", "policy_rate", "usd_chf", "eur_usd",
    "ret_tech_index", "ret_silver", "ret_crude", "ret_platinum", "ret_palladium", "ret_gold",
    "rsi_14", "macd_line", "macd_signal", "macd_hist", "bb_middle", "bb_upper", "bb_lower",
    "ret_lag1", "ret_lag2", "ret_lag3", "ret_lag5", "gdp_diff_lag1", "cpi_growth_lag1",
    "vol_5", "vol_20",
]

LABELLED_DAYS_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType(), False), T.StructField("market", T.StringType()),
     T.StructField("trade_date", T.DateType())]
    + [T.StructField(c, _D) for c in LABELLED_FEATURES]
    + [T.StructField("target_class", T.IntegerType())]
)

SCHEMAS = {
    "bars": BARS_SCHEMA,
    "instruments": INSTRUMENTS_SCHEMA,
    "sessions": SESSIONS_SCHEMA,
    "macro_releases": MACRO_RELEASES_SCHEMA,
    "fx_rates": FX_RATES_SCHEMA,
    "forecasts": FORECASTS_SCHEMA,
    "epoch_losses": EPOCH_LOSSES_SCHEMA,
    "labelled_days": LABELLED_DAYS_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
