"""Every version of a bar and the time in which it held.

Vendors send the same day again and again, mostly unchanged. Keeping only the
changes, with the time from which each was known, lets an earlier run be
reproduced from what was known then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwatch.operators.deliveries import dated_lines

KEY = ("symbol", "source_id", "bar_date")
COMPARED = ("open", "high", "low", "close", "volume")


def bar_versions(vendor_bars: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per version of a (symbol, source_id, bar_date).

    A delivery starts a version unless its prices and volume all equal those of
    the delivery before, so a value that comes back later is a new version. Of
    deliveries that arrived at the same instant the one with the largest id
    counts, and of differing lines within it the largest. ``valid_to`` is null for the
    version that still holds. A delivery without an arrival time comes before
    all others, and its ``valid_from`` is null.
    """
    # All copies of a day meet once here; what follows needs no other exchange.
    lines = dated_lines(vendor_bars, deliveries).repartition(*KEY)
    # The order of the values is that of latest_delivery, so both choose the same line.
    chosen = F.max(F.struct("delivery_id", "open", "high", "low", "close", "adj_close", "volume")).alias("line")
    received = lines.groupBy(*KEY, "received_at").agg(chosen).select(*KEY, "received_at", "line.*")
    arrivals = Window.partitionBy(*KEY).orderBy("received_at")
    before = F.lag(F.struct(*COMPARED)).over(arrivals)
    changed = received.withColumn("_before", before).where(F.col("_before").isNull() | ~F.struct(*COMPARED).eqNullSafe(F.col("_before")))
    return changed.select(
        *KEY, *COMPARED, "delivery_id", F.col("received_at").alias("valid_from"), F.lead("received_at").over(arrivals).alias("valid_to")
    )


def known_at(versions: DataFrame, moment: dt.datetime | str) -> DataFrame:
    """The bars of every vendor as they were known at ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")
