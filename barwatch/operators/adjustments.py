"""Other views of the daily bars: adjusted for splits and distributions, and rolled up to weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwatch.operators import indicators

PRICES = ("open", "high", "low", "close")


def adjustment_factors(bars: DataFrame) -> DataFrame:
    """Add ``factor``, which makes a bar's prices comparable with the symbol's latest ones.

    A vendor's adjusted close shows splits and distributions as changes of its
    ratio to the close. Only changes within one delivery count, as each delivery
    adjusts up to its own day. Rows whose close or adjusted close is missing or
    not above 0 change nothing. ``bars`` need ``adj_close`` and ``delivery_id``.
    """
    series = Window.partitionBy("symbol").orderBy("date")
    usable = (F.col("close") > 0) & (F.col("adj_close") > 0)
    now = F.when(usable, F.struct((F.col("adj_close") / F.col("close")).alias("ratio"), "delivery_id"))
    last = F.last("_now", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1))
    same = F.col("_now.delivery_id") == F.col("_last.delivery_id")
    step = F.when(same, F.col("_now.ratio") / F.col("_last.ratio")).otherwise(1.0)
    # Running backwards, the product of all later steps grows by one step a row.
    later = Window.partitionBy("symbol").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    stepped = bars.withColumn("_now", now).withColumn("_last", last).withColumn("_step", step)
    factor = 1 / F.coalesce(F.product("_step").over(later), F.lit(1.0))
    return stepped.withColumn("factor", factor).drop("_now", "_last", "_step")


def adjusted_bars(bars: DataFrame) -> DataFrame:
    """Prices multiplied by ``factor``; the volume stays."""
    return bars.withColumns({c: F.col(c) * F.col("factor") for c in PRICES})


def compare_verdicts(plain: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Days that are anomalies by plain or by adjusted prices, with both verdicts.

    Both are scored rows of the same bars; ``plain`` has their ``factor``.
    """
    again = adjusted.select(
        "symbol",
        "date",
        F.col("daily_return_pct").alias("adjusted_return_pct"),
        F.col("anomaly_score").alias("adjusted_score"),
        F.col("severity").alias("adjusted_severity"),
        F.col("is_anomaly").alias("_again"),
    )
    both = plain.join(again, ["symbol", "date"]).where("is_anomaly or _again")
    return both.select(
        "symbol", "date", "factor", "daily_return_pct", "anomaly_score", "severity", "adjusted_return_pct", "adjusted_score", "adjusted_severity"
    )


def weekly_bars(bars: DataFrame) -> DataFrame:
    """One bar per symbol and week with any bar; ``date`` is the week's Monday.

    The first open, last close, highest high, lowest low and total volume, each
    over the days that have one. ``largest_day_pct`` is the week's largest daily
    return by size, the positive one of two equals.
    """
    known = {c: F.when(F.col(c).isNotNull(), F.col("date")) for c in ("open", "close")}
    change = F.col("daily_return_pct")
    largest = F.max(F.when(change.isNotNull(), F.struct(F.abs(change), change.alias("change"))))
    return indicators.daily_return(bars).groupBy("symbol", F.trunc("date", "week").alias("date")).agg(
        F.min_by("open", known["open"]).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", known["close"]).alias("close"),
        F.sum("volume").alias("volume"),
        F.min("company").alias("company"),
        largest.getField("change").alias("largest_day_pct"),
    )
