import datetime as dt

import pytest

from barline.operators import panel


def _wide(spark):
    # Made-up wide panel: two assets, one holiday with no prices, one NaN close.
    rows = [(dt.date(2020, 1, 1), None, None), (dt.date(2020, 1, 2), 10.0, 20.0),
            (dt.date(2020, 1, 3), 11.0, float("nan")), (dt.date(2020, 1, 6), 12.0, 21.0)]
    return spark.createDataFrame(rows, "`trade date` date, `gold close` double, `oil close` double")


def test_normalise_melt_pivot_round_trip(spark):
    wide = panel.normalize_columns(_wide(spark))
    assert wide.columns == ["trade_date", "gold_close", "oil_close"]
    cols = panel.select_columns(wide, suffix="_close")
    long = panel.nan_as_null(panel.wide_to_long(wide, ["trade_date"], cols, "_close",
                                                value_col="close"))
    assert sorted(r.series for r in long.select("series").distinct().collect()) == ["gold", "oil"]
    trading = panel.drop_non_trading(long)
    assert trading.where("trade_date = DATE'2020-01-01'").count() == 0
    complete = panel.drop_incomplete(trading, ["close"])
    assert complete.count() == 5
    back = panel.long_to_wide(complete, ["trade_date"], "series", ["gold", "oil"], "close")
    got = {r.trade_date: (r.gold, r.oil) for r in back.collect()}
    assert got[dt.date(2020, 1, 3)] == (11.0, None)
    with pytest.raises(ValueError):
        panel.select_columns(wide, suffix="_volume")


def test_positions_trim_and_stacking(spark):
    long = panel.wide_to_long(panel.normalize_columns(_wide(spark)), ["trade_date"],
                              ["gold_close", "oil_close"], "_close")
    pos = panel.with_row_position(panel.trim_start(long, "2020-01-02"), ["series"], ["trade_date"])
    assert sorted(r.position for r in pos.where("series = 'gold'").collect()) == [0, 1, 2]
    stacked = panel.stack_segments({"train": pos.limit(2), "test": pos.limit(1).drop("position")})
    assert set(r.segment for r in stacked.collect()) == {"train", "test"}
    assert "position" in stacked.columns
