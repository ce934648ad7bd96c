"""Approximate statistics for series too long or too many to sort exactly.

All of these are mergeable sketches inside ordinary grouped aggregates
(KLL for quantiles, HyperLogLog++ for distinct counts), so Spark combines them map-side and a heavy symbol or a busy day
never has to sit sorted in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.functions.columns import flag

DEFAULT_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _quantiles(market: DataFrame, probs, eps: float, column: str) -> DataFrame:
    """(symbol, n, values): per symbol an observed value near rank p*n for each p.

    One KLL sketch a symbol, whatever its length, is read at evenly spaced
    ranks that lie closer together than the allowed error. The reading next to
    the wanted rank then is that very value in a short series, all of which the
    sketch still holds, and near enough in a long one.
    """
    # The error of a sketch of size k is about 2.3 / k**0.9; a third of eps leaves room for chance.
    size = min(65_535, math.ceil((6.9 / eps) ** (1 / 0.9)))
    readings = math.ceil(4 / eps)
    grid = F.lit([(i + 0.5) / readings for i in range(readings)])
    known = market.where(F.col(column).isNotNull())
    sketches = known.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(column, F.lit(size)).alias("_sketch"))
    read = sketches.select("symbol", "n", F.kll_sketch_get_quantile_double("_sketch", grid).alias("_read"))
    values = []
    for p in probs:
        rank = F.greatest(F.lit(1), F.least(F.col("n"), F.floor(F.col("n") * F.lit(float(p)) + 0.5)))
        values.append(F.element_at("_read", (F.floor((rank - 0.5) / F.col("n") * readings) + 1).cast("int")))
    return read.select("symbol", "n", F.array(*values).alias("values"))


def return_quantiles(
    market: DataFrame, eps: float = 0.01, probs=DEFAULT_PROBS, column: str = "daily_return_pct"
) -> DataFrame:
    """(symbol, p, n, value): approximate quantiles within rank error eps*n.

    Values are always observed returns, never interpolated.
    """
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    pairs = _quantiles(market, probs, eps, column).select(
        "symbol", "n", F.explode(F.arrays_zip(probs_col.alias("p"), F.col("values").alias("value"))).alias("_pv")
    )
    return pairs.select("symbol", F.col("_pv.p").alias("p"), "n", F.col("_pv.value").alias("value"))


def approx_iqr_flags(
    market: DataFrame,
    eps: float = 0.001,
    multiplier: float = 2.0,
    column: str = "daily_return_pct",
    out: str = "flag_iqr",
) -> DataFrame:
    """Quartile-fence flags from approximate quartiles (rank error eps*n).

    The per-symbol quartiles are one small row per symbol, joined back to
    the rows.
    """
    x = F.col(column)
    quartiles = _quantiles(market, (0.25, 0.75), eps, column).select("symbol", F.col("values").alias("_q"))
    joined = market.select("symbol", "date", column).join(quartiles, "symbol", "left")
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    spread = q3 - q1
    outside = (x < q1 - F.lit(multiplier) * spread) | (x > q3 + F.lit(multiplier) * spread)
    return joined.select("symbol", "date", flag(x.isNotNull() & outside).alias(out))


def daily_symbol_count(vendor_bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols delivered per trading day (HyperLogLog++)."""
    return (
        vendor_bars.where(F.col("bar_date").isNotNull())
        .groupBy("bar_date")
        .agg(F.approx_count_distinct("symbol", rsd).alias("symbols"))
    )
