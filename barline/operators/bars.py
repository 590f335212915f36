"""Bar deliveries to clean per-instrument series.

A bar is named by ``bar_id`` (one instrument, one day) and may be delivered several times: exact
re-deliveries and corrections with a higher ``revision``. The newest version wins: highest
revision, then latest ``received_at``. Everything downstream starts from that one row per bar.

Partitioning: the newest-version step groups by ``(instrument_id, bar_id)`` after hashing on
``instrument_id`` alone, so the per-instrument windows that follow reuse that partitioning and
the whole chain costs one shuffle. One instrument holds at most one bar per weekday, so no
partition grows with the number of instruments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Valid trading-date span of the bar history.
FIRST_VALID_DATE = "2008-01-02"
LAST_VALID_DATE = "2025-12-31"

BAR_COLUMNS = [
    "bar_id", "instrument_id", "symbol", "exchange", "trade_date", "open", "high", "low",
    "close", "volume", "high_low", "revision", "received_at", "feed",
]


def in_valid_span(col: str = "trade_date") -> Column:
    return F.col(col).between(F.lit(FIRST_VALID_DATE).cast("date"),
                              F.lit(LAST_VALID_DATE).cast("date"))


def nan_to_null(col: str | Column) -> Column:
    """NaN is treated as missing everywhere; turn it into NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def by_series(df: DataFrame) -> DataFrame:
    """Rows dealt by instrument to as many tasks as there are shuffle partitions.

    Spark merges other shuffles' tasks by their bytes, of which a series has few for the time that a model
    fit takes. More and smaller tasks keep all cores busy and need less memory each.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "instrument_id")


def latest_versions(bars: DataFrame, colocate: bool = True, columns: list[str] | None = None,
                    spread: bool = False) -> DataFrame:
    """One row per ``bar_id``: the delivery with the highest revision, then latest arrival.

    Exact re-deliveries tie on the ordering key and are identical, so either copy is the
    answer. ``max_by`` over a struct is a hash aggregate with map-side combine, so a bar
    delivered many times never piles up in one task. With ``colocate`` the rows are first
    hashed on ``instrument_id``, which the grouping then reuses, so per-instrument windows
    downstream need no further shuffle; with ``spread`` as by :func:`by_series`.
    """
    if columns is not None:
        keep = ["bar_id", "instrument_id", "revision", "received_at"]
        bars = bars.select(*keep, *[c for c in columns if c not in keep])
    cols = [c for c in bars.columns if c not in ("instrument_id", "bar_id")]
    source = by_series(bars) if spread else bars.repartition("instrument_id") if colocate else bars
    newest = F.max_by(F.struct(*cols), F.struct("revision", "received_at")).alias("v")
    out = source.groupBy("instrument_id", "bar_id").agg(newest)
    return out.select("bar_id", "instrument_id", *[F.col(f"v.{c}").alias(c) for c in cols])


def valid_series(latest: DataFrame) -> DataFrame:
    """Newest bars with a positive close inside the valid date span.

    Non-trading days (null close) and bad values drop out, so lags and windows over this
    table count trading rows, not calendar days.
    """
    return latest.where((F.col("close") > 0) & in_valid_span())


def bar_series(bars: DataFrame, columns: list[str] | None = None, spread: bool = False) -> DataFrame:
    """The modelling series: newest version per bar, positive close, valid date.

    ``columns`` limits the carried bar columns (``trade_date`` and ``close`` always), so the
    Parquet scan reads only those; the newest-version aggregate would otherwise keep all.
    """
    if columns is not None:
        columns = ["trade_date", "close", *[c for c in columns if c not in ("trade_date", "close")]]
    return valid_series(latest_versions(bars, columns=columns, spread=spread))


def newest_in_span(bars: DataFrame) -> DataFrame:
    """Newest bars inside the valid span, with a non-positive close turned into null.

    This keeps one row per delivered weekday, holidays included, for gap-aware operators
    such as forward filling and padded returns.
    """
    latest = latest_versions(bars).where(in_valid_span())
    return latest.withColumn("close", F.when(F.col("close") > 0, F.col("close")))


def _rejection_reason(known: Column) -> Column:
    return (
        F.when(~in_valid_span(), "bad_date")
        .when(~known, "unknown_instrument")
        .when(F.col("close").isNotNull() & (F.col("close") <= 0), "non_positive_close")
        .when(F.col("high").isNotNull() & F.col("low").isNotNull()
              & (F.col("high") < F.col("low")), "high_below_low")
    )


def _with_known_flag(latest: DataFrame, instruments: DataFrame) -> DataFrame:
    ids = instruments.select("instrument_id").distinct().withColumn("_known", F.lit(True))
    return (latest.join(ids, "instrument_id", "left")
            .withColumn("_known", F.coalesce(F.col("_known"), F.lit(False))))


def quarantine_bars(latest: DataFrame, instruments: DataFrame) -> DataFrame:
    """Newest bar versions that break a rule, with the first rule broken.

    Rules in order: date outside the valid span, unknown instrument, close present but not
    positive, high below low. A null close alone is a non-trading day, not a fault.
    """
    flagged = _with_known_flag(latest, instruments)
    reason = _rejection_reason(F.col("_known"))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("bar_id", "instrument_id", "trade_date", "revision", "reason"))


CLEAN_BAR_COLUMNS = [
    "bar_id", "instrument_id", "symbol", "exchange", "trade_date", "open", "high", "low",
    "close", "volume", "high_low", "revision", "received_at",
]


def clean_bars(latest: DataFrame, instruments: DataFrame) -> DataFrame:
    """One clean, validated bar per instrument and day.

    Rejected versions (see :func:`quarantine_bars`) and non-trading days are removed; the
    symbol is trimmed and upper-cased; NaN becomes null; other columns are unchanged.
    """
    flagged = _with_known_flag(latest, instruments)
    kept = flagged.where(_rejection_reason(F.col("_known")).isNull()
                         & F.col("close").isNotNull())
    out = kept.withColumn("symbol", F.upper(F.trim(F.col("symbol"))))
    for c in ("open", "high", "low", "close", "volume", "high_low"):
        out = out.withColumn(c, nan_to_null(c))
    return out.select(*CLEAN_BAR_COLUMNS)


def validate_series(bars: DataFrame, min_usable: int = 2504) -> DataFrame:
    """Per instrument, the data faults that would make its price series unusable.

    Row and distinct-date counts use every delivery; the fault counts use the newest version
    of each bar. ``min_usable`` is the length one default walk-forward fold needs.
    """
    delivered = bars.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("trade_date").alias("n_dates"),
    )
    latest = latest_versions(bars, colocate=False)
    null_close = F.col("close").isNull()
    non_pos = F.col("close") <= 0
    hbl = F.col("high").isNotNull() & F.col("low").isNotNull() & (F.col("high") < F.col("low"))
    bad_date = ~in_valid_span()
    faults = latest.groupBy("instrument_id").agg(
        F.count_if(null_close).alias("n_null_close"),
        F.count_if(F.coalesce(non_pos, F.lit(False))).alias("n_non_positive"),
        F.count_if(hbl).alias("n_high_below_low"),
        F.count_if(bad_date).alias("n_bad_date"),
        F.count_if(~(null_close | F.coalesce(non_pos, F.lit(False)) | hbl | bad_date))
        .alias("n_usable"),
    )
    return (delivered.join(faults, "instrument_id")
            .withColumn("n_repeated", F.col("n_rows") - F.col("n_dates"))
            .withColumn("too_short", F.col("n_usable") < min_usable)
            .select("instrument_id", "n_rows", "n_dates", "n_repeated", "n_null_close",
                    "n_non_positive", "n_high_below_low", "n_bad_date", "n_usable",
                    "too_short"))


def cleaning_funnel(latest: DataFrame, trim_start: str = "2010-04-01") -> DataFrame:
    """Per instrument, how many newest bars survive each cleaning stage.

    Stages: all rows, rows from ``trim_start`` to the end of the span, rows with a close,
    and complete rows (open, high, low, close present, close positive), with the surviving
    date span.
    """
    trimmed = F.col("trade_date").between(F.lit(trim_start).cast("date"),
                                          F.lit(LAST_VALID_DATE).cast("date"))
    trading = trimmed & F.col("close").isNotNull()
    complete = (trading & F.col("open").isNotNull() & F.col("high").isNotNull()
                & F.col("low").isNotNull() & (F.col("close") > 0))
    return (latest.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(trimmed).alias("n_trimmed"),
        F.count_if(trading).alias("n_trading"),
        F.count_if(complete).alias("n_complete"),
        F.min(F.when(complete, F.col("trade_date"))).alias("first_date"),
        F.max(F.when(complete, F.col("trade_date"))).alias("last_date"),
    ).withColumn("n_removed", F.col("n_raw") - F.col("n_complete"))
     .select("instrument_id", "n_raw", "n_trimmed", "n_trading", "n_complete", "n_removed",
             "first_date", "last_date"))


def series_catalog(series: DataFrame, instruments: DataFrame) -> DataFrame:
    """Distinct instruments present in the series, with class, exchange, size and span."""
    stats = series.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    meta = instruments.select("instrument_id", "asset_class", "exchange")
    return (stats.join(meta, "instrument_id", "left")
            .select("instrument_id", "asset_class", "exchange", "n_rows", "first_date",
                    "last_date"))
