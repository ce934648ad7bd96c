"""Report tables: summaries, chart data, sheets and alerts.

Per-symbol summaries group by ``symbol`` and so reuse the partitioning the
indicator windows left behind; global orderings use a distributed sort.
Nothing here collects rows to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwatch.functions.columns import round_half_even_exact, signed_fixed
from barwatch.functions.ranking import global_row_number
from barwatch.schema import ANOMALY_COLUMNS, MARKET_COLUMNS

HISTOGRAM_BINS = 40
ALERT_SEVERITIES = ("High", "Critical")


def ntz_literal(run_at: dt.datetime | str) -> Column:
    """A timestamp-without-zone literal, independent of the session time zone."""
    text = run_at.isoformat(sep=" ") if isinstance(run_at, dt.datetime) else str(run_at)
    return F.lit(text).cast("timestamp_ntz")


def daily_summary(market: DataFrame) -> DataFrame:
    """Nine-column daily view of the market rows for analysts."""
    return market.select(
        "symbol",
        "company",
        "date",
        "close",
        "daily_return_pct",
        "rsi_14",
        "volatility_20d",
        "volume_ratio",
        "trend_signal",
    )


def symbol_stats(market: DataFrame) -> DataFrame:
    """Per (symbol, company): trading days and rounded means and extremes.

    Rounded half away from zero: the return to 4 places, the rest to 2.
    """
    return market.groupBy("symbol", "company").agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.round(F.avg("close"), 2).alias("avg_close"),
        F.round(F.min("close"), 2).alias("min_close"),
        F.round(F.max("close"), 2).alias("max_close"),
        F.round(F.avg("daily_return_pct"), 4).alias("avg_daily_return"),
        F.round(F.avg("volatility_20d"), 2).alias("avg_volatility"),
        F.round(F.avg("volume_ratio"), 2).alias("avg_volume_ratio"),
    )


def _cents_half_even(c: Column) -> Column:
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def symbol_report(market: DataFrame) -> DataFrame:
    """The statistics sheet: per symbol, every figure to 2 places, halves to even."""
    return market.groupBy("symbol").agg(
        F.count("close").alias("trading_days"),
        _cents_half_even(F.avg("close")).alias("avg_close"),
        _cents_half_even(F.min("close")).alias("min_close"),
        _cents_half_even(F.max("close")).alias("max_close"),
        _cents_half_even(F.avg("daily_return_pct")).alias("avg_daily_return"),
        _cents_half_even(F.avg("volatility_20d")).alias("avg_volatility"),
        _cents_half_even(F.avg("volume_ratio")).alias("avg_volume_ratio"),
    )


def anomaly_records(scored: DataFrame, run_at: dt.datetime | str) -> DataFrame:
    """The stored anomalies table: anomalous rows stamped with the detection time."""
    cols = [c for c in ANOMALY_COLUMNS if c != "detected_at"]
    return scored.where(F.col("is_anomaly")).select(
        *cols, ntz_literal(run_at).alias("detected_at")
    )


def severity_counts(anomalies: DataFrame) -> DataFrame:
    """Anomalies per (symbol, severity) pair that occurs."""
    return anomalies.groupBy("symbol", "severity").agg(F.count(F.lit(1)).alias("count"))


def anomaly_counts(anomalies: DataFrame) -> DataFrame:
    """Anomalies per symbol, with the company of its earliest anomaly."""
    return anomalies.groupBy("symbol").agg(
        F.min_by("company", "date").alias("company"),
        F.count(F.lit(1)).alias("anomalies"),
    ).select("symbol", "company", "anomalies")


def volatility_ranking(market: DataFrame) -> DataFrame:
    """Mean 20-bar volatility per symbol, ranked highest first (NULL last)."""
    means = market.groupBy("symbol").agg(F.avg("volatility_20d").alias("avg_volatility"))
    ranked = global_row_number(
        means, [F.desc_nulls_last("avg_volatility"), F.asc("symbol")], "rank"
    )
    return ranked.select("symbol", "avg_volatility", F.col("rank").cast("int").alias("rank"))


def return_histogram(market: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins over each symbol's own return range, empty bins included.

    A constant series is widened to value +/- 0.5; the maximum falls in the
    last bin. Counts are made per (symbol, bin) and then spread over all
    bins from a per-symbol map of at most ``bins`` entries.
    """
    g = Window.partitionBy("symbol")
    r = F.col("daily_return_pct")
    rets = market.where(r.isNotNull()).select("symbol", r.alias("r"))
    lo0 = F.min("r").over(g)
    hi0 = F.max("r").over(g)
    ranged = rets.withColumns({"_lo0": lo0, "_hi0": hi0}).withColumns(
        {
            "lo": F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")),
            "hi": F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")),
        }
    )
    ranged = ranged.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = ranged.withColumn(
        "bin",
        F.least(F.lit(bins), F.floor((F.col("r") - F.col("lo")) / F.col("w")).cast("int") + 1),
    )
    counts = binned.groupBy("symbol", "lo", "w", "bin").agg(F.count(F.lit(1)).alias("n"))
    per_symbol = counts.groupBy("symbol", "lo", "w").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_counts")
    )
    spread = per_symbol.select(
        "symbol", "lo", "w", "_counts", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return spread.select(
        "symbol",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
        F.coalesce(F.element_at("_counts", F.col("bin")), F.lit(0)).cast("long").alias("count"),
    )


def return_bands(market: DataFrame) -> DataFrame:
    """Each symbol's mean return and mean +/- two sample deviations."""
    r = F.col("daily_return_pct")
    stats = market.where(r.isNotNull()).groupBy("symbol").agg(
        F.avg(r).alias("mean_return"), F.stddev_samp(r).alias("std_return")
    )
    return stats.select(
        "symbol",
        F.replace(F.col("symbol"), F.lit(".NS"), F.lit("")).alias("short_name"),
        "mean_return",
        "std_return",
        (F.col("mean_return") + 2 * F.col("std_return")).alias("upper"),
        (F.col("mean_return") - 2 * F.col("std_return")).alias("lower"),
    )


def critical_events(anomalies: DataFrame) -> DataFrame:
    """Each Critical day with signed return text, an n/5 score and direction."""
    return anomalies.where(F.col("severity") == "Critical").select(
        "symbol",
        "date",
        F.concat(signed_fixed("daily_return_pct", 2), F.lit("%")).alias("return_text"),
        F.concat(F.col("anomaly_score").cast("string"), F.lit("/5")).alias("score_text"),
        F.col("anomaly_direction").alias("direction"),
    )


def anomaly_listing(anomalies: DataFrame) -> DataFrame:
    """The anomalies sheet of the report."""
    return anomalies.select(
        "symbol",
        "company",
        "date",
        "close",
        "daily_return_pct",
        "anomaly_score",
        "severity",
        "anomaly_direction",
    )


def annotate_prices(market: DataFrame, anomalies: DataFrame | None) -> DataFrame:
    """Market rows with the matching anomaly's score and severity, if any.

    ``is_anomaly`` is score (0 when missing) >= 2, so Watch and Normal days
    both carry a NULL severity. No anomalies gives NULL scores throughout.
    """
    cols = [c for c in MARKET_COLUMNS if c in market.columns]
    if anomalies is None:
        joined = market.withColumns(
            {"anomaly_score": F.lit(None).cast("int"), "severity": F.lit(None).cast("string")}
        )
    else:
        found = anomalies.select("symbol", "date", "anomaly_score", "severity")
        joined = market.join(found, ["symbol", "date"], "left")
    return joined.select(
        *cols,
        "anomaly_score",
        "severity",
        (F.coalesce(F.col("anomaly_score"), F.lit(0)) >= 2).alias("is_anomaly"),
    )


def price_history(annotated: DataFrame) -> DataFrame:
    """Close, 20-bar mean and anomaly marker per symbol and day."""
    return annotated.select("symbol", "date", "close", "ma_20", "is_anomaly")


def anomaly_timeline(anomalies: DataFrame) -> DataFrame:
    """One point per anomaly on a 0-based lane per symbol; labels on High and Critical."""
    lanes = global_row_number(
        anomalies.select("symbol").distinct(), [F.asc("symbol")], "lane", start=0
    )
    label = F.when(
        F.col("severity").isin(*ALERT_SEVERITIES),
        F.concat(signed_fixed("daily_return_pct", 1), F.lit("%")),
    )
    return anomalies.join(lanes, "symbol", "inner").select(
        "symbol",
        "date",
        "severity",
        F.col("lane").cast("int").alias("lane"),
        label.alias("label"),
    )


def alerts(anomalies: DataFrame, run_at: dt.datetime | str) -> DataFrame:
    """The nine-field alert for each High or Critical anomaly, highest score first."""
    score = F.concat(F.col("anomaly_score").cast("string"), F.lit("/5"))
    message = F.concat(
        F.lit("["),
        F.col("severity"),
        F.lit("] "),
        F.col("symbol"),
        F.lit(" moved "),
        signed_fixed("daily_return_pct", 2),
        F.lit("% on "),
        F.date_format("date", "yyyy-MM-dd"),
        F.lit(". Anomaly score: "),
        score,
        F.lit(" — "),
        F.col("anomaly_direction"),
    )
    return (
        anomalies.where(F.col("severity").isin(*ALERT_SEVERITIES))
        .select(
            F.lit("ANOMALY_DETECTED").alias("alert_type"),
            ntz_literal(run_at).alias("timestamp"),
            "symbol",
            "date",
            "severity",
            round_half_even_exact("daily_return_pct", 2).alias("return_pct"),
            score.alias("score"),
            F.col("anomaly_direction").alias("direction"),
            message.alias("message"),
            "anomaly_score",
        )
        .orderBy(F.desc("anomaly_score"), "symbol", "date")
        .drop("anomaly_score")
    )


def alert_documents(alert_rows: DataFrame) -> DataFrame:
    """Alert rows shaped as the JSON documents sent out (``return_%`` key)."""
    return alert_rows.withColumnRenamed("return_pct", "return_%")


def detector_hit_counts(scored: DataFrame) -> DataFrame:
    """Per symbol: rows, rows flagged by each rule detector, rows per score."""
    score = F.col("anomaly_score")
    return scored.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("flag_zscore").alias("zscore"),
        F.count_if("flag_iqr").alias("iqr"),
        F.count_if("flag_bb").alias("bb"),
        F.count_if("flag_volume").alias("volume"),
        *[F.count_if(score == k).alias(f"score_{k}") for k in range(5)],
    )


def latest_indicators(market: DataFrame) -> DataFrame:
    """Each symbol's most recent market row, all columns unchanged."""
    cols = [c for c in market.columns if c != "symbol"]
    latest = market.groupBy("symbol").agg(F.max_by(F.struct(*cols), "date").alias("_row"))
    return latest.select("symbol", *[F.col(f"_row.{c}").alias(c) for c in cols]).select(
        *market.columns
    )


def largest_moves_top_k(market: DataFrame, k: int = 10) -> DataFrame:
    """Each symbol's ``k`` largest absolute daily moves, ties to the earlier date."""
    r = F.col("daily_return_pct")
    w = Window.partitionBy("symbol").orderBy(F.abs(r).desc(), F.col("date").asc())
    ranked = market.where(r.isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "symbol", F.col("rank").cast("int").alias("rank"), "date", "daily_return_pct", "close"
    )


def anomaly_breadth_by_day(scored: DataFrame) -> DataFrame:
    """Per trading day: symbols scored, anomalous and Critical, and the share."""
    out = scored.groupBy("date").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if("is_anomaly").alias("anomalous"),
        F.count_if(F.col("severity") == "Critical").alias("critical"),
    )
    return out.withColumn("share", F.col("anomalous") / F.col("symbols"))


def retro_flag_changes(scored_1: DataFrame, scored_2: DataFrame, end_1) -> DataFrame:
    """Days up to ``end_1`` whose anomaly status differs between two scorings.

    ``scored_1`` covers bars up to ``end_1``, ``scored_2`` a later end; since
    detectors use whole histories, the later bars can move earlier days.
    Only days present in both scorings are compared.
    """
    first = scored_1.where(F.col("date") <= F.lit(end_1).cast("date")).select(
        "symbol", "date", F.col("anomaly_score").alias("score_1"),
        F.col("severity").alias("severity_1"), F.col("is_anomaly").alias("_a1"),
    )
    second = scored_2.select(
        "symbol", "date", F.col("anomaly_score").alias("score_2"),
        F.col("severity").alias("severity_2"), F.col("is_anomaly").alias("_a2"),
    )
    changed = (F.col("_a1") != F.col("_a2")) | (F.col("severity_1") != F.col("severity_2"))
    return first.join(second, ["symbol", "date"], "inner").where(changed).select(
        "symbol", "date", "score_1", "severity_1", "score_2", "severity_2"
    )


def sector_anomaly_breadth(scored: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per sector and trading day: symbols scored, anomalous and Critical.

    Tells a sector-wide move from a single-name event. Symbols missing from
    the instrument list, or listed without a sector, fall under a NULL
    sector. The sector lookup is one small row per symbol.
    """
    sectors = instruments.select("symbol", "sector")
    flags = scored.select("symbol", "date", "is_anomaly", "severity")
    tagged = flags.join(sectors, "symbol", "left")
    out = tagged.groupBy("sector", "date").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if("is_anomaly").alias("anomalous"),
        F.count_if(F.col("severity") == "Critical").alias("critical"),
    )
    return out.withColumn("share", F.col("anomalous") / F.col("symbols"))
