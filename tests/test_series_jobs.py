import datetime as dt

import numpy as np
import pytest
from barline.plans import series_jobs as sj
from conftest import check_against_sql, data_dir

CASES = [
    (sj.log_returns, sj.LOG_RETURNS_SQL, ["instrument_id", "trade_date"]),
    (sj.rebase_100, sj.REBASE_100_SQL, ["instrument_id", "trade_date"]),
    (sj.forward_fill_close, sj.FORWARD_FILL_CLOSE_SQL, ["instrument_id", "trade_date"]),
    (sj.simple_returns, sj.SIMPLE_RETURNS_SQL, ["instrument_id", "trade_date"]),
    (sj.lag_features, sj.LAG_FEATURES_SQL, ["instrument_id", "trade_date"]),
    (sj.top_k_moves, sj.TOP_K_MOVES_SQL, ["instrument_id", "rank"]),
    (sj.bollinger_bands, sj.BOLLINGER_BANDS_SQL, ["instrument_id", "trade_date"]),
    (sj.bollinger_width, sj.BOLLINGER_WIDTH_SQL, ["instrument_id", "trade_date"]),
    (sj.rolling_volatility, sj.ROLLING_VOLATILITY_SQL, ["instrument_id", "trade_date"]),
    (sj.ewma_close, sj.EWMA_CLOSE_SQL, ["instrument_id", "trade_date"]),
    (sj.rsi_14, sj.RSI_14_SQL, ["instrument_id", "trade_date"]),
    (sj.macd, sj.MACD_SQL, ["instrument_id", "trade_date"]),
    (sj.garch_variance_filter, sj.GARCH_VARIANCE_FILTER_SQL, ["instrument_id", "trade_date"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, keys):
    check_against_sql(spark, job, sql, data_dir(folder), keys, rtol=1e-6, atol=1e-8)


def _prices(spark):
    """Made-up closes: series of several lengths, one with a NaN amid its rows, and rows without instrument."""
    rng = np.random.default_rng(3)
    rows = [(k, dt.date(2020, 1, 1) + dt.timedelta(days=i), float(x))
            for k, n in ((1, 40), (2, 1), (3, 25), (None, 5), (4, 30)) for i, x in enumerate(rng.uniform(90, 110, n))]
    rows[50] = (*rows[50][:2], float("nan"))
    return spark.createDataFrame(rows, "instrument_id long, trade_date date, close double")
