"""Technical indicators over each symbol's bars, as window functions.

All indicators share one window specification (partition by symbol, order by
date), so Catalyst plans them behind a single exchange on the symbol and a
single sort; the previous close is computed once and reused. Windows count
rows, not calendar days, and a trailing value needs all of its rows present
and non-null.

Every division goes through ``try_divide``: a zero divisor gives NULL rather
than an error or an infinity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwatch.functions.columns import series_window, trailing
from barwatch.schema import MARKET_COLUMNS

KEYS = ["symbol"]
TIME = "date"


def _w(keys, time_col):
    return series_window(list(keys), time_col)


def with_previous_close(df: DataFrame, keys=KEYS, time_col=TIME) -> DataFrame:
    return df.withColumn("_prev_close", F.lag("close").over(_w(keys, time_col)))


def _pct_change(cur, prev):
    return (F.try_divide(cur, prev) - F.lit(1.0)) * F.lit(100.0)


def daily_return(df: DataFrame, keys=KEYS, time_col=TIME) -> DataFrame:
    """``daily_return_pct``: percent change against the previous close, no fill."""
    prev = F.lag("close").over(_w(keys, time_col))
    return df.withColumn("daily_return_pct", _pct_change(F.col("close"), prev))


def log_return(df: DataFrame, keys=KEYS, time_col=TIME) -> DataFrame:
    """``log_return``: ln(close / previous close); NULL unless the ratio is positive."""
    ratio = F.try_divide(F.col("close"), F.lag("close").over(_w(keys, time_col)))
    return df.withColumn("log_return", F.when(ratio > 0, F.log(ratio)))


def moving_averages(df: DataFrame, lengths=(5, 20, 50), keys=KEYS, time_col=TIME) -> DataFrame:
    """``ma_<n>``: mean close over the last ``n`` bars."""
    w = _w(keys, time_col)
    return df.withColumns({f"ma_{n}": trailing(F.avg, "close", n, w) for n in lengths})


def rolling_volatility(df: DataFrame, n: int = 20, keys=KEYS, time_col=TIME) -> DataFrame:
    """``volatility_20d``: sample deviation of percent returns over ``n`` bars.

    Not annualised. Needs ``daily_return_pct``; it is added when absent.
    """
    if "daily_return_pct" not in df.columns:
        df = daily_return(df, keys, time_col)
    w = _w(keys, time_col)
    return df.withColumn("volatility_20d", trailing(F.stddev_samp, "daily_return_pct", n, w))


def bollinger_bands(df: DataFrame, width: float = 2.0, keys=KEYS, time_col=TIME) -> DataFrame:
    """The project's bands: 20-bar mean close plus/minus ``width`` return deviations.

    The band is a price level plus a deviation of percent returns, as the
    project defines it (not the textbook price deviation; see
    ``price_bands`` for that). ``bb_width`` is relative to the mean.
    """
    if "ma_20" not in df.columns:
        df = moving_averages(df, (20,), keys, time_col)
    if "volatility_20d" not in df.columns:
        df = rolling_volatility(df, 20, keys, time_col)
    upper = F.col("ma_20") + F.lit(width) * F.col("volatility_20d")
    lower = F.col("ma_20") - F.lit(width) * F.col("volatility_20d")
    return df.withColumns(
        {
            "bb_upper": upper,
            "bb_lower": lower,
            "bb_width": F.try_divide(upper - lower, F.col("ma_20")),
        }
    )


def rsi(df: DataFrame, n: int = 14, keys=KEYS, time_col=TIME) -> DataFrame:
    """``rsi_14`` from simple ``n``-bar means of gains and losses.

    1e-9 is added to the mean loss, so a flat series scores 0. The one-sided
    clamps are written with ``when`` so a NULL change stays NULL (``greatest``
    would turn it into 0 and start the index a bar early).
    """
    w = _w(keys, time_col)
    change = F.col("close") - F.lag("close").over(w)
    gain = F.when(change > 0, change).when(change <= 0, F.lit(0.0))
    loss = F.when(change < 0, -change).when(change >= 0, F.lit(0.0))
    tmp = df.withColumns({"_gain": gain, "_loss": loss})
    avg_gain = trailing(F.avg, "_gain", n, w)
    avg_loss = trailing(F.avg, "_loss", n, w)
    value = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + avg_gain / (avg_loss + F.lit(1e-9)))
    return tmp.withColumn(f"rsi_{n}", value).drop("_gain", "_loss")


def volume_ratio(df: DataFrame, n: int = 20, keys=KEYS, time_col=TIME) -> DataFrame:
    """``volume_ma20`` (mean volume over ``n`` bars, today included) and today's ratio."""
    w = _w(keys, time_col)
    mean = trailing(F.avg, "volume", n, w)
    return df.withColumn("volume_ma20", mean).withColumn(
        "volume_ratio", F.try_divide(F.col("volume"), F.col("volume_ma20"))
    )


def daily_range(df: DataFrame) -> DataFrame:
    """``daily_range_pct``: (high - low) / close in percent; negative if high < low."""
    return df.withColumn(
        "daily_range_pct",
        F.try_divide(F.col("high") - F.col("low"), F.col("close")) * F.lit(100.0),
    )


def opening_gap(df: DataFrame, keys=KEYS, time_col=TIME) -> DataFrame:
    """``gap_pct``: the open against the previous close, in percent."""
    prev = F.lag("close").over(_w(keys, time_col))
    return df.withColumn(
        "gap_pct", F.try_divide(F.col("open") - prev, prev) * F.lit(100.0)
    )


def trend_signal(df: DataFrame, keys=KEYS, time_col=TIME) -> DataFrame:
    """Bullish when the 5-bar mean is above the 20-bar mean, else Bearish.

    A level test, not a crossover: ties and warm-up rows are Bearish.
    """
    if "ma_5" not in df.columns or "ma_20" not in df.columns:
        df = moving_averages(df, (5, 20), keys, time_col)
    return df.withColumn(
        "trend_signal",
        F.when(F.col("ma_5") > F.col("ma_20"), F.lit("Bullish")).otherwise(F.lit("Bearish")),
    )


def return_fill_forward(df: DataFrame, keys=KEYS, time_col=TIME) -> DataFrame:
    """``daily_return_ffill``: percent return with missing closes carried forward.

    A NULL close takes the latest earlier non-null close of the symbol;
    leading NULLs stay NULL.
    """
    w = _w(keys, time_col)
    filled = F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tmp = df.withColumn("_filled", filled)
    return tmp.withColumn(
        "daily_return_ffill", _pct_change(F.col("_filled"), F.lag("_filled").over(w))
    ).drop("_filled")


def price_bands(df: DataFrame, n: int = 20, width: float = 2.0, keys=KEYS, time_col=TIME) -> DataFrame:
    """Textbook bands: ``n``-bar mean close plus/minus ``width`` close deviations."""
    w = _w(keys, time_col)
    mean = trailing(F.avg, "close", n, w)
    spread = trailing(F.stddev_samp, "close", n, w)
    return df.withColumns(
        {
            "bb_upper_price": mean + F.lit(width) * spread,
            "bb_lower_price": mean - F.lit(width) * spread,
        }
    )


def all_indicators(bars: DataFrame, keys=KEYS, time_col=TIME) -> DataFrame:
    """The fifteen indicator columns on every bar, first bar included.

    Written as one projection over a single window specification so that the
    whole set runs behind one exchange and one sort per symbol.
    """
    w = _w(keys, time_col)
    prev = F.lag("close").over(w)
    base = bars.withColumn("_prev_close", prev)
    base = base.withColumns(
        {
            "daily_return_pct": _pct_change(F.col("close"), F.col("_prev_close")),
            "_ratio": F.try_divide(F.col("close"), F.col("_prev_close")),
            "_change": F.col("close") - F.col("_prev_close"),
        }
    )
    change = F.col("_change")
    base = base.withColumns(
        {
            "_gain": F.when(change > 0, change).when(change <= 0, F.lit(0.0)),
            "_loss": F.when(change < 0, -change).when(change >= 0, F.lit(0.0)),
        }
    )
    avg_gain = trailing(F.avg, "_gain", 14, w)
    avg_loss = trailing(F.avg, "_loss", 14, w)
    out = base.withColumns(
        {
            "log_return": F.when(F.col("_ratio") > 0, F.log(F.col("_ratio"))),
            "ma_5": trailing(F.avg, "close", 5, w),
            "ma_20": trailing(F.avg, "close", 20, w),
            "ma_50": trailing(F.avg, "close", 50, w),
            "volatility_20d": trailing(F.stddev_samp, "daily_return_pct", 20, w),
            "rsi_14": F.lit(100.0)
            - F.lit(100.0) / (F.lit(1.0) + avg_gain / (avg_loss + F.lit(1e-9))),
            "volume_ma20": trailing(F.avg, "volume", 20, w),
            "daily_range_pct": F.try_divide(F.col("high") - F.col("low"), F.col("close"))
            * F.lit(100.0),
            "gap_pct": F.try_divide(F.col("open") - F.col("_prev_close"), F.col("_prev_close"))
            * F.lit(100.0),
        }
    )
    upper = F.col("ma_20") + F.lit(2.0) * F.col("volatility_20d")
    lower = F.col("ma_20") - F.lit(2.0) * F.col("volatility_20d")
    out = out.withColumns(
        {
            "bb_upper": upper,
            "bb_lower": lower,
            "bb_width": F.try_divide(upper - lower, F.col("ma_20")),
            "volume_ratio": F.try_divide(F.col("volume"), F.col("volume_ma20")),
            "trend_signal": F.when(F.col("ma_5") > F.col("ma_20"), F.lit("Bullish")).otherwise(
                F.lit("Bearish")
            ),
        }
    )
    known = [c for c in MARKET_COLUMNS if c in out.columns]
    extra = [c for c in bars.columns if c not in MARKET_COLUMNS]
    return out.select(*known, *extra)


def engineer_features(bars: DataFrame, keys=KEYS, time_col=TIME) -> DataFrame:
    """Market rows: all indicators, then drop rows without a daily return.

    The filter comes last, so the first bar still feeds every window and no
    warm-up is delayed by a row.
    """
    return all_indicators(bars, keys, time_col).where(F.col("daily_return_pct").isNotNull())
