"""How the alerts of a day changed from one daily run to the next.

A run sees every line received up to the end of its day. A symbol's alerts can
only change in runs that bring lines for it, so each symbol is scored once for
each such run, with the run as a part of the series' key, and keeps its alerts
until the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwatch.operators import deliveries as bars_ops
from barwatch.operators import detectors, indicators
from barwatch.operators.reports import ALERT_SEVERITIES

SERIES = ("symbol", "month", "run")
# Stands for the next run of a symbol that has none.
NEVER = "9999-12-31"
RAISED_COLUMNS = ("symbol", "date", "run", "next_run", "severity")


def latest_by_run(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The latest lines of each vendor as every run with lines for the symbol saw them.

    Besides the columns of ``latest_delivery`` there is ``run``, the day of the
    run, its ``month``, and ``next_run``, the next one that changes the symbol.
    The runs of a symbol in one month are together in a task.
    """
    key = ("symbol", "source_id", "bar_date")
    values = ("open", "high", "low", "close", "adj_close", "volume")
    by_day = bars_ops.dated_lines(lines, deliveries).groupBy(*key, F.to_date("received_at").alias("day")).agg(
        F.max(F.struct("received_at", "delivery_id", *values)).alias("line")
    )
    # A line holds from its own day until the day of the next line for the same bar.
    held = by_day.withColumn("until", F.lead("day").over(Window.partitionBy(*key).orderBy("day")))
    in_order = Window.partitionBy("symbol").orderBy("day")
    runs = by_day.select("symbol", "day").distinct().select("symbol", F.col("day").alias("run"), F.lead("day").over(in_order).alias("next_run"))
    by_month = runs.groupBy("symbol", F.trunc("run", "month").alias("month")).agg(F.collect_list(F.struct("run", "next_run")).alias("runs"))
    months = by_month.groupBy("symbol").agg(F.collect_list(F.struct("month", "runs")).alias("months"))

    # A line moves once for each month in which it held; only there is it repeated for every run that saw it.
    first, until = F.trunc("day", "month").alias("first"), F.coalesce("until", F.lit(NEVER).cast("date")).alias("until")
    seen = held.select(*key, "day", *[F.col(f"line.{c}").alias(c) for c in values], first, until).join(months, "symbol")
    seen = seen.withColumn("_month", F.explode(F.filter("months", lambda m: (m["month"] >= F.col("first")) & (m["month"] < F.col("until")))))
    moved = seen.select(*key, "day", "until", *values, "_month.*")
    # Scoring takes far longer than the size of these rows suggests, so there are tasks for all cores.
    spark = lines.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism * 2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    each = moved.repartition(tasks, "symbol", "month").withColumn("_run", F.explode(F.filter("runs", lambda r: (r["run"] >= F.col("day")) & (r["run"] < F.col("until")))))
    return each.select(*key, "month", "_run.run", "_run.next_run", *values)


def alerts_by_run(
    lines: DataFrame,
    deliveries: DataFrame,
    data_sources: DataFrame,
    start: dt.date | str = "2023-01-01",
    end: dt.date | str | None = None,
) -> DataFrame:
    """Every High or Critical day of each run that changed its symbol."""
    chosen = bars_ops.source_fallback(latest_by_run(lines, deliveries), data_sources, SERIES, ("next_run",))
    bars = chosen.withColumnRenamed("bar_date", "date").where(bars_ops.in_dates("date", start, end))
    market = indicators.engineer_features(bars, keys=SERIES)
    scored = detectors.rule_based_scoring(market, keys=SERIES)
    return scored.where(F.col("severity").isin(*ALERT_SEVERITIES)).select(*RAISED_COLUMNS)


def escalations(raised: DataFrame, deliveries: DataFrame) -> DataFrame:
    """First and latest severity of every day that any run raised.

    There is a run for every day on which anything was received. An alert is
    raised again by all runs until the next one that changes its symbol.
    """
    days = deliveries.select(F.to_date("received_at").alias("next_run")).distinct()
    # One row per calendar day.
    in_order = Window.orderBy("next_run")
    runs = days.select("next_run", F.lag("next_run").over(in_order).alias("before"))
    # An alert that no later run changes is raised up to the last run of all.
    never = days.agg(F.max("next_run").alias("before")).select(F.lit(NEVER).cast("date").alias("next_run"), "before")
    ends = raised.groupBy("symbol", "date").agg(
        F.min(F.struct("run", "severity")).alias("first"), F.max(F.struct("run", "next_run", "severity")).alias("latest")
    ).withColumn("next_run", F.coalesce("latest.next_run", F.lit(NEVER).cast("date")))
    return ends.join(runs.union(never), "next_run").select(
        "symbol",
        "date",
        F.col("first.run").alias("first_run"),
        F.col("first.severity").alias("first_severity"),
        F.col("before").alias("latest_run"),
        F.col("latest.severity").alias("latest_severity"),
    )
