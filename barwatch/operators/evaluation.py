"""How good the detectors are: what prices did after anomalies, and which known shocks are caught."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.functions.columns import series_window
from barwatch.operators import detectors, indicators
from barwatch.schema import FLAG_COLUMNS

HORIZONS = (1, 5, 20)

# Settings that threshold_grid tries, each from lenient to strict.
ZSCORE_THRESHOLDS = (2.0, 2.5, 3.0, 3.5)
IQR_MULTIPLIERS = (1.5, 2.0, 3.0)
VOLUME_THRESHOLDS = (2.0, 2.5, 3.0)
VOTES = (2, 3)


def returns_after_anomalies(scored: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Later returns per severity, direction and number of rows ahead.

    A row's later return compares its close with that of the symbol's h-th next
    row, in percent; it is null without such a row, or if a close is null or
    the row's own is 0. ``days`` counts all rows of the group, so it is the
    same for every horizon; ``measured`` counts those with a later return.
    """
    series = series_window(["symbol"], "date")
    later = [
        F.struct(F.lit(h).alias("horizon"), ((F.try_divide(F.lead("close", h).over(series), F.col("close")) - 1) * 100).alias("later"))
        for h in horizons
    ]
    closes = scored.select("severity", "anomaly_direction", F.array(*later).alias("_later"))
    ahead = closes.select("severity", "anomaly_direction", F.explode("_later").alias("_ahead"))
    moved = F.col("_ahead.later")
    return ahead.groupBy("severity", "anomaly_direction", F.col("_ahead.horizon").alias("horizon")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count(moved).alias("measured"),
        F.avg(moved).alias("mean_return"),
        F.avg((moved > 0).cast("int")).alias("share_up"),
    )


def score_shocks(bars: DataFrame, shocks: DataFrame, seed: int = 42) -> DataFrame:
    """What every detector says about known shocks, one row per row of ``shocks``.

    ``bars`` are bars that hold the shocks; ``shocks`` has their symbol and date.
    """
    scored = detectors.detect_anomalies(indicators.engineer_features(bars), seed=seed, columns=("symbol", "date", "log_return"))
    found = scored.join(shocks.select("symbol", "date"), ["symbol", "date"], "left_semi")
    return found.select("symbol", "date", "log_return", *FLAG_COLUMNS, "anomaly_score", "is_anomaly")


def shock_summary(scores: DataFrame) -> DataFrame:
    """For each detector, and for the vote as ``is_anomaly``: shocks planted and caught."""
    verdicts = F.explode(F.array(*[F.struct(F.lit(c).alias("detector"), F.col(c).alias("caught")) for c in (*FLAG_COLUMNS, "is_anomaly")]))
    each = scores.select(verdicts.alias("_v")).select("_v.*")
    return each.groupBy("detector").agg(F.count(F.lit(1)).alias("planted"), F.count_if("caught").alias("caught"))


def threshold_grid(market: DataFrame, shocks: DataFrame) -> DataFrame:
    """For every combination of detector settings: known shocks caught, and other rows flagged.

    A row that passes a strict setting also passes the lenient ones, so it is
    enough to count rows by how many settings of each detector they pass. The
    combinations are then worked out from these few hundred counts.
    """
    detected = detectors.bollinger_flags(market)
    levels = {
        "_zscore": (detectors.zscore_flags, "threshold", ZSCORE_THRESHOLDS),
        "_iqr": (detectors.iqr_flags, "multiplier", IQR_MULTIPLIERS),
        "_volume": (detectors.volume_spike_flags, "threshold", VOLUME_THRESHOLDS),
    }
    for level, (detector, parameter, settings) in levels.items():
        for i, setting in enumerate(settings):
            detected = detector(detected, **{parameter: setting}, out=f"{level}{i}")
        passed = sum((F.col(f"{level}{i}").cast("int") for i in range(len(settings))), F.lit(0))
        detected = detected.withColumn(level, passed)
    marks = shocks.select("symbol", "date", F.lit(True).alias("_shock"))
    marked = detected.select("symbol", "date", *levels, "flag_bb").join(marks, ["symbol", "date"], "left")
    shock = F.coalesce("_shock", F.lit(False)).alias("_shock")
    counts = marked.groupBy(*levels, "flag_bb", shock).agg(F.count(F.lit(1)).alias("_rows"))
    # One count of no rows gives every combination a result, even without any bars.
    none = market.sparkSession.range(1).select(*[F.lit(0).alias(c) for c in levels], F.lit(False).alias("flag_bb"), F.lit(False).alias("_shock"), F.lit(0).alias("_rows"))
    grid = product(enumerate(ZSCORE_THRESHOLDS), enumerate(IQR_MULTIPLIERS), enumerate(VOLUME_THRESHOLDS), VOTES)
    tried = [
        F.struct(
            F.lit(z).alias("zscore_threshold"),
            F.lit(q).alias("iqr_multiplier"),
            F.lit(v).alias("volume_threshold"),
            F.lit(votes).alias("votes"),
            (sum((F.col(c) > i).cast("int") for c, i in zip(levels, (zi, qi, vi))) + F.col("flag_bb").cast("int") >= votes).alias("flagged"),
        )
        for (zi, z), (qi, q), (vi, v), votes in grid
    ]
    results = counts.unionByName(none).select("_shock", "_rows", F.explode(F.array(*tried)).alias("_t")).select("_shock", "_rows", "_t.*")

    def rows(which) -> F.Column:
        return F.sum(F.when(which, F.col("_rows")).otherwise(0))

    return results.groupBy("zscore_threshold", "iqr_multiplier", "volume_threshold", "votes").agg(
        rows(F.col("_shock")).alias("planted"),
        rows(F.col("_shock") & F.col("flagged")).alias("caught"),
        rows(~F.col("_shock")).alias("ordinary"),
        rows(~F.col("_shock") & F.col("flagged")).alias("alarms"),
    )
