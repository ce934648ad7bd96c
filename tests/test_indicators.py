from helpers import bars_frame, close_to, col_list

from barwatch.operators import indicators


def test_ramp_warmups(spark):
    closes = [100.0 + i for i in range(60)]
    full = indicators.all_indicators(bars_frame(spark, closes))
    ma5 = col_list(full, "ma_5")
    assert ma5[3] is None and close_to(ma5[4], 102.0)
    ma20 = col_list(full, "ma_20")
    assert ma20[18] is None and close_to(ma20[19], 109.5)
    assert col_list(full, "ma_50")[48] is None and close_to(col_list(full, "ma_50")[49], 124.5)
    rsi = col_list(full, "rsi_14")
    assert rsi[13] is None and rsi[14] > 99.99
    vol = col_list(full, "volatility_20d")
    assert vol[19] is None and vol[20] is not None
    assert close_to(col_list(full, "volume_ratio")[19], 1.0)
    trend = col_list(full, "trend_signal")
    assert set(trend[:19]) == {"Bearish"} and set(trend[19:]) == {"Bullish"}
    market = indicators.engineer_features(bars_frame(spark, closes))
    assert market.count() == 59


def test_flat_series(spark):
    market = indicators.engineer_features(bars_frame(spark, [100.0] * 30))
    last = market.orderBy("date").collect()[-1]
    assert last.daily_return_pct == 0.0
    assert last.rsi_14 == 0.0
    assert last.bb_upper == 100.0 and last.bb_lower == 100.0
    assert last.trend_signal == "Bearish"


def test_single_bar_gives_no_rows(spark):
    assert indicators.engineer_features(bars_frame(spark, [10.0])).count() == 0


def test_zero_close_is_null_not_error(spark):
    market = indicators.engineer_features(bars_frame(spark, [10.0, 0.0, 5.0, 6.0]))
    rets = [r.daily_return_pct for r in market.orderBy("date").collect()]
    assert len(rets) == 2 and close_to(rets[0], -100.0) and close_to(rets[1], 20.0)


def test_missing_close(spark):
    market = indicators.engineer_features(bars_frame(spark, [10.0, None, 11.0, 22.0]))
    rets = [r.daily_return_pct for r in market.collect()]
    assert len(rets) == 1 and close_to(rets[0], 100.0)


def test_fill_forward_example(spark):
    filled = indicators.return_fill_forward(bars_frame(spark, [10.0, None, 11.0, 22.0]))
    got = col_list(filled, "daily_return_ffill")
    assert got[0] is None and got[1] == 0.0
    assert close_to(got[2], 10.0) and close_to(got[3], 100.0)


def test_volume_ratio_guard(spark):
    full = indicators.all_indicators(bars_frame(spark, [1.0] * 25, volumes=[0] * 25))
    assert all(v is None for v in col_list(full, "volume_ratio"))


def test_adding_a_symbol_changes_nothing(spark):
    a = bars_frame(spark, [100.0 + (i % 7) for i in range(40)], symbol="A")
    b = bars_frame(spark, [50.0 + (i % 3) for i in range(40)], symbol="B")
    alone = indicators.engineer_features(a)
    together = indicators.engineer_features(a.unionByName(b).repartition(5)).where("symbol = 'A'")
    assert alone.exceptAll(together).count() == 0 and together.exceptAll(alone).count() == 0
