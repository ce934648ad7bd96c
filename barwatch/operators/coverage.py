"""Which bars are missing, and where vendors disagree about those they have."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trading_calendar(bars: DataFrame) -> DataFrame:
    """The trading days that the bars themselves show, for every date with a bar.

    Gives ``date``, ``trading``, ``day_no`` (trading days up to and with the
    date) and ``last_no`` (all trading days). A weekday is a trading day if at
    least half of the symbols whose first to last bar span it have a bar on it.
    How many spans include a day is the number begun less the number ended, so
    symbols are never paired with days. ``bars`` has one row per symbol and date.
    """
    spans = bars.groupBy("symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    begun = spans.groupBy(F.col("first").alias("date")).agg(F.count(F.lit(1)).alias("begun"))
    ended = spans.groupBy(F.col("last").alias("date")).agg(F.count(F.lit(1)).alias("ended"))
    by_day = bars.groupBy("date").agg(F.count(F.lit(1)).alias("present"))
    # From here on there is one row per calendar day, however many symbols there are.
    in_order = Window.orderBy("date")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    spanning = F.sum(F.coalesce("begun", F.lit(0))).over(in_order) - F.coalesce(F.sum(F.coalesce("ended", F.lit(0))).over(before), F.lit(0))
    days = by_day.join(begun, "date", "left").join(ended, "date", "left").select(
        "date", ((F.weekday("date") < 5) & (2 * F.col("present") >= spanning)).alias("trading")
    )
    numbered = days.withColumn("day_no", F.sum(F.col("trading").cast("int")).over(in_order))
    return numbered.withColumn("last_no", F.max("day_no").over(Window.partitionBy()))


def missing_bar_ranges(bars: DataFrame, latest: DataFrame) -> DataFrame:
    """Unbroken runs of trading days on which a symbol has no price.

    ``bars`` are loaded bars, of which those with a close count; ``latest`` has
    the latest lines of all vendors. A symbol misses every trading day after
    its first bar on which it has none, up to the last trading day of all.
    ``other_vendor_days`` counts the missed days for which any vendor has a
    close; ``to_end`` is true where the symbol stopped. Weekends, holidays and
    stray bars on them neither count nor end a run. Complete symbols give no row.
    """
    known = bars.where("close is not null").select("symbol", "date")
    calendar = trading_calendar(known)
    series = Window.partitionBy("symbol").orderBy("date")
    # Runs lie between a symbol's bars on trading days; its first bar opens the series on any day.
    stops = known.join(calendar, "date").withColumn("_first", F.row_number().over(series) == 1).where("trading or _first")
    runs = stops.select(
        "symbol",
        (F.col("day_no") + 1).alias("from_no"),
        F.coalesce(F.lead("day_no").over(series) - 1, "last_no").alias("to_no"),
        "last_no",
    ).where("to_no >= from_no")
    days = calendar.where("trading").select("day_no", "date")
    missed = runs.withColumn("day_no", F.explode(F.sequence("from_no", "to_no"))).join(days, "day_no")
    offered = latest.where("close is not null").select("symbol", F.col("bar_date").alias("date")).distinct()
    found = missed.join(offered.withColumn("_offered", F.lit(1)), ["symbol", "date"], "left")
    return found.groupBy("symbol", "from_no", (F.col("to_no") == F.col("last_no")).alias("to_end")).agg(
        F.min("date").alias("first_missing"),
        F.max("date").alias("last_missing"),
        F.count(F.lit(1)).alias("missing_days"),
        F.count("_offered").alias("other_vendor_days"),
    ).select("symbol", "first_missing", "last_missing", "missing_days", "other_vendor_days", "to_end")


def vendor_disagreement(latest: DataFrame, data_sources: DataFrame) -> DataFrame:
    """Close and volume of every two vendors that both have a symbol's day, and the spread.

    The preferred vendor of a pair comes first: smaller priority, then smaller
    id; vendors without a priority come last. Pairs that agree stay. Spreads
    are null where a side is, the percentage also where the close is 0. The
    vendors of one day are few, so they are put into one sorted list and
    paired there, not joined with each other.
    """
    ranked = latest.join(data_sources.select("source_id", "priority"), "source_id", "left")
    vendor = F.struct(F.col("priority").isNull().alias("unranked"), "priority", "source_id", "close", "volume")
    listed = ranked.groupBy("symbol", "bar_date").agg(F.sort_array(F.collect_list(vendor)).alias("vendors")).where(F.size("vendors") > 1)
    one = listed.select("symbol", "bar_date", "vendors", F.posexplode("vendors").alias("place", "one"))
    pairs = one.withColumn("other", F.explode(F.slice("vendors", F.col("place") + 2, F.size("vendors"))))
    close, volume = F.col("one.close"), F.col("one.volume")
    spread = F.col("other.close") - close
    return pairs.select(
        "symbol",
        "bar_date",
        F.col("one.source_id").alias("source_id"),
        F.col("other.source_id").alias("other_source_id"),
        close.alias("close"),
        F.col("other.close").alias("other_close"),
        spread.alias("close_spread"),
        (F.try_divide(spread, close) * 100).alias("close_spread_pct"),
        volume.alias("volume"),
        F.col("other.volume").alias("other_volume"),
        (F.col("other.volume") - volume).alias("volume_spread"),
    )
