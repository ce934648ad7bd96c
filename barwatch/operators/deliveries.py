"""From raw vendor lines to one clean bar per symbol and day.

Vendors re-send whole histories, so the same (symbol, day) arrives many times
and one watch-listed symbol can dominate the raw lines. Everything here is
therefore an aggregation with map-side combine (a hot key collapses to one row
per task before the shuffle) rather than a window over raw lines, which would
put every copy of a hot key into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwatch.functions.columns import nan_to_null
from barwatch.schema import PRICE_COLUMNS

_BAR_VALUES = ("open", "high", "low", "close", "adj_close", "volume")


def clean_lines(vendor_bars: DataFrame) -> DataFrame:
    """Vendor lines with NaN prices turned into NULL."""
    return vendor_bars.select(
        "symbol",
        "delivery_id",
        "bar_date",
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "volume",
    )


def dated_lines(vendor_bars: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Readable lines joined to their delivery: source and arrival time.

    Lines with no bar date or no deliveries row are dropped.
    """
    meta = deliveries.select("delivery_id", "source_id", "received_at")
    lines = clean_lines(vendor_bars).where(F.col("bar_date").isNotNull())
    return lines.join(meta, "delivery_id", "inner")


def latest_delivery(vendor_bars: DataFrame, deliveries: DataFrame) -> DataFrame:
    """For each (symbol, source_id, bar_date) the line of the latest delivery.

    Latest means greatest ``received_at``, ties to the larger ``delivery_id``.
    One ``max`` over a struct ordered (received_at, delivery_id, values) picks
    the winner deterministically, and because it is an ordinary aggregate
    Spark combines partial maxima map-side, so re-sent copies never pile up
    in one task.
    """
    lines = dated_lines(vendor_bars, deliveries)
    winner = F.max(
        F.struct("received_at", "delivery_id", *_BAR_VALUES)
    ).alias("w")
    return lines.groupBy("symbol", "source_id", "bar_date").agg(winner).select(
        "symbol",
        "source_id",
        "bar_date",
        *[F.col(f"w.{c}").alias(c) for c in _BAR_VALUES],
        F.col("w.delivery_id").alias("delivery_id"),
        F.col("w.received_at").alias("received_at"),
    )


def _with_priority(latest: DataFrame, data_sources: DataFrame) -> DataFrame:
    ranks = data_sources.select("source_id", "priority")
    return latest.join(ranks, "source_id", "inner")


def source_fallback(latest: DataFrame, data_sources: DataFrame, keys: Iterable[str] = ("symbol",), extra: Iterable[str] = ()) -> DataFrame:
    """Each symbol's whole series from its most preferred vendor with any rows.

    A vendor fails for a symbol exactly when it has no row for it; the chosen
    one has the smallest priority, ties to the smallest source_id. A window
    over the symbol (not a grouped join) chooses it, so this step shares its
    exchange on ``symbol`` with the indicator windows that follow. Where
    ``keys`` name more than the symbol, each of their series gets its own
    vendor; ``extra`` columns are kept.
    """
    ranked = _with_priority(latest, data_sources)
    choice = F.min(F.struct("priority", "source_id")).over(Window.partitionBy(*keys))
    others = [c for c in (*keys, *extra) if c != "symbol"]
    return (
        ranked.withColumn("_chosen", choice.getField("source_id"))
        .where(F.col("source_id") == F.col("_chosen"))
        .select("symbol", *others, "bar_date", "source_id", *_BAR_VALUES)
    )


def in_dates(column: str, start: dt.date | str | None, end: dt.date | str | None) -> Column:
    """True from ``start``, if given, to ``end`` (by default the current date)."""
    date = F.col(column)
    upto = date <= (F.current_date() if end is None else F.lit(end).cast("date"))
    return upto if start is None else (date >= F.lit(start).cast("date")) & upto


def attach_company(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add ``company`` from the instrument list, defaulting to the symbol.

    Symbols match exactly; a stored name is kept as stored, blanks and case
    included. A missing row or a NULL name falls back to the symbol itself.
    """
    names = instruments.select("symbol", F.col("company").alias("_company"))
    joined = df.join(names, "symbol", "left")
    return joined.withColumn(
        "company", F.coalesce(F.col("_company"), F.col("symbol"))
    ).drop("_company")


def symbol_companies(vendor_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row per distinct vendor symbol with its company name."""
    return attach_company(vendor_bars.select("symbol").distinct(), instruments)


def load_bars(
    vendor_bars: DataFrame,
    deliveries: DataFrame,
    data_sources: DataFrame,
    instruments: DataFrame,
    start: dt.date | str | None = "2023-01-01",
    end: dt.date | str | None = None,
    symbols: Iterable[str] | DataFrame | None = None,
    extra: Iterable[str] = (),
) -> DataFrame:
    """One clean daily bar per symbol and date, with company names.

    Bars come from the preferred vendor's latest files (``source_fallback``)
    and are then kept inside ``start <= date <= end`` (``end`` defaults to the
    current date). A symbol set, as names or a one-column DataFrame, is
    applied to the raw lines first so the scan reads only those symbols.
    Lines whose prices are all NULL are kept: indicators must see the gap.
    ``extra`` names further columns of ``latest_delivery`` to keep.
    """
    if symbols is not None:
        if isinstance(symbols, DataFrame):
            vendor_bars = vendor_bars.join(
                symbols.select("symbol").distinct(), "symbol", "left_semi"
            )
        else:
            vendor_bars = vendor_bars.where(F.col("symbol").isin(list(symbols)))
    carried = [c for c in extra if c not in _BAR_VALUES]
    chosen = source_fallback(latest_delivery(vendor_bars, deliveries), data_sources, extra=carried)
    bars = chosen.where(in_dates("bar_date", start, end)).select(
        "symbol",
        F.col("bar_date").alias("date"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        *extra,
    )
    return attach_company(bars, instruments).select(
        "symbol", "date", "open", "high", "low", "close", "volume", "company", *extra
    )


def union_sources(typed_lines: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Typed vendor lines and CSV-parsed lines as one raw set, by column name.

    A column missing on one side is NULL on its rows; duplicates stay.
    """
    typed = typed_lines.withColumnRenamed("bar_date", "date")
    merged = typed.unionByName(parsed_lines, allowMissingColumns=True)
    return merged.select(
        "symbol",
        "date",
        "open",
        "high",
        "low",
        "close",
        "adj_close",
        "volume",
        "delivery_id",
        "file_name",
        "line_no",
    )


def load_summary(bars: DataFrame) -> DataFrame:
    """Row count and exact number of distinct symbols of a load."""
    return bars.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("symbol").alias("symbols"),
    )


def latest_quote(bars: DataFrame) -> DataFrame:
    """Each symbol's latest non-null close and latest non-null volume.

    The two are found separately, so they may come from different days.
    ``max_by`` skips rows whose ordering value is NULL, so masking the date
    where the value is missing skips those bars.
    """
    return bars.groupBy("symbol").agg(
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date"))).alias("close"),
        F.max_by("volume", F.when(F.col("volume").isNotNull(), F.col("date"))).alias("volume"),
    )


def chosen_sources(latest: DataFrame, data_sources: DataFrame) -> DataFrame:
    """The vendor ``source_fallback`` picks for each symbol that has rows."""
    offered = latest.select("symbol", "source_id").distinct()
    ranked = _with_priority(offered, data_sources)
    return ranked.groupBy("symbol").agg(
        F.min(F.struct("priority", "source_id")).getField("source_id").alias("source_id")
    )


def symbol_fallbacks(
    latest: DataFrame, deliveries: DataFrame, data_sources: DataFrame
) -> DataFrame:
    """Symbols a primary vendor could not serve, with the backup used or none.

    One row per symbol in ``deliveries`` whose chosen vendor is a backup or
    that has no rows from any vendor; ``failed_deliveries`` counts its
    deliveries with status ``error`` or ``empty``.
    """
    requested = deliveries.groupBy("symbol").agg(
        F.count_if(F.col("status").isin("error", "empty")).alias("failed_deliveries")
    )
    chosen = chosen_sources(latest, data_sources)
    vendors = data_sources.select("source_id", "source_name", "is_backup")
    with_vendor = chosen.join(vendors, "source_id", "inner")
    return (
        requested.join(with_vendor, "symbol", "left")
        .where(F.col("source_id").isNull() | F.col("is_backup"))
        .select("symbol", "source_id", "source_name", "failed_deliveries")
    )


def delivery_summary(vendor_bars: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per vendor and delivery status: downloads, symbols and lines brought.

    Lines are first counted per delivery (a partial aggregate, so a hot
    symbol's many re-sends collapse early) and only then joined to the much
    smaller deliveries table. Lines of unknown deliveries are not counted.
    """
    per_delivery = vendor_bars.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_lines"))
    return (
        deliveries.join(per_delivery, "delivery_id", "left")
        .groupBy("source_id", "status")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("symbol").alias("symbols"),
            F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
        )
    )


# Validation rules in the order they are checked; a line reports the first.
VALIDATION_RULES = (
    "unknown_delivery",
    "symbol_mismatch",
    "null_date",
    "weekend_date",
    "nan_price",
    "non_positive_close",
    "high_below_low",
)


def _first_broken_rule() -> Column:
    prices = [F.col(c) for c in PRICE_COLUMNS]
    any_nan = F.lit(False)
    for p in prices:
        any_nan = any_nan | F.coalesce(F.isnan(p), F.lit(False))
    return (
        F.when(F.col("_delivery_symbol").isNull(), "unknown_delivery")
        .when(F.col("_delivery_symbol") != F.col("symbol"), "symbol_mismatch")
        .when(F.col("bar_date").isNull(), "null_date")
        .when(F.dayofweek("bar_date").isin(1, 7), "weekend_date")
        .when(any_nan, "nan_price")
        .when(F.col("close").isNotNull() & (F.col("close") <= 0), "non_positive_close")
        .when(
            F.col("high").isNotNull() & F.col("low").isNotNull() & (F.col("high") < F.col("low")),
            "high_below_low",
        )
    )


def validate_bars(vendor_bars: DataFrame, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split vendor lines into (valid, rejected) by the rules above.

    Rejected lines carry ``reason``, the first rule they break; repeated lines
    stay repeated. Valid lines pass on unchanged. An all-NULL line (the
    vendor's empty day) and an open outside the low-high range are valid.
    """
    owners = deliveries.select("delivery_id", F.col("symbol").alias("_delivery_symbol"))
    checked = vendor_bars.join(owners, "delivery_id", "left").withColumn(
        "reason", _first_broken_rule()
    )
    valid = checked.where(F.col("reason").isNull()).select(*vendor_bars.columns)
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "symbol",
        "delivery_id",
        "bar_date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "reason",
    )
    return valid, rejected


def restated_bars(vendor_bars: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Bars that a vendor restated in a later download.

    For each (symbol, source_id, bar_date) the final line is the one
    ``latest_delivery`` keeps. A key is reported when some line from an
    earlier delivery differs from it in close or volume (NULL-safe).

    Copies are first collapsed per distinct (close, volume) version with
    their earliest and latest delivery order (a partial aggregate), so the
    second step only sees a handful of versions per key. A version differing
    from the final one that already existed before the final delivery is a
    restatement.
    """
    lines = dated_lines(vendor_bars, deliveries)
    key = ["symbol", "source_id", "bar_date"]
    order = F.struct("received_at", "delivery_id")
    versions = lines.groupBy(*key, "close", "volume").agg(
        F.min(order).alias("first_seen"),
        F.max(F.struct("received_at", "delivery_id", *_BAR_VALUES)).alias("last_line"),
    )
    final = F.max("last_line").over(Window.partitionBy(*key))
    final_order = F.struct(F.col("_final.received_at"), F.col("_final.delivery_id"))
    differs_earlier = (
        ~(F.col("close").eqNullSafe(F.col("_final.close")))
        | ~(F.col("volume").eqNullSafe(F.col("_final.volume")))
    ) & (F.col("first_seen") < final_order)
    per_key = (
        versions.withColumn("_final", final)
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.max("_final").alias("final"),
            F.min(F.struct("first_seen", "close", "volume")).alias("first"),
            F.bool_or(differs_earlier).alias("_restated"),
        )
    )
    return per_key.where("_restated").select(
        *key,
        "versions",
        F.col("first.close").alias("first_close"),
        F.col("first.volume").alias("first_volume"),
        F.col("final.close").alias("final_close"),
        F.col("final.volume").alias("final_volume"),
    )
