"""The five anomaly detectors, the vote and its grading.

Detectors take the series key columns as a parameter (an empty list means the
whole frame is one series). Statistics cover a symbol's whole history, later
rows included, so scoring is retrospective: new bars can change old flags.

Every flag is non-null: a comparison with a missing value counts as false.
The whole-series statistics are window aggregates over the symbol, which reuse
the exchange on ``symbol`` that the indicator windows already made.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from barwatch.functions.columns import flag, whole_series
from barwatch.operators import forest as forest_model
from barwatch.schema import FLAG_COLUMNS

# Ship the forest code to the Python workers with the task itself, so they
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(forest_model)

KEYS = ["symbol"]
TIME = "date"

# Features the forest sees, in order, and the names of their standardized form.
FOREST_FEATURES = {
    "daily_return_pct": "z_return",
    "volume_ratio": "z_volume_ratio",
    "daily_range_pct": "z_range",
    "bb_width": "z_bb_width",
}

# anomaly_score -> severity; any other score is Normal.
SEVERITY_BY_SCORE = {0: "Normal", 1: "Watch", 2: "Moderate", 3: "High", 4: "Critical", 5: "Critical"}


def zscore_flags(
    df: DataFrame,
    column: str = "daily_return_pct",
    threshold: float = 2.5,
    keys=KEYS,
    out: str = "flag_zscore",
) -> DataFrame:
    """True where |x - mean| / sample deviation > ``threshold`` within the series."""
    g = whole_series(list(keys))
    x = F.col(column)
    z = F.try_divide(F.abs(x - F.avg(x).over(g)), F.stddev_samp(x).over(g))
    return df.withColumn(out, flag(z > F.lit(threshold)))


def iqr_flags(
    df: DataFrame,
    column: str = "daily_return_pct",
    multiplier: float = 2.0,
    keys=KEYS,
    out: str = "flag_iqr",
) -> DataFrame:
    """True outside [Q1 - m*IQR, Q3 + m*IQR] with exact, interpolated quartiles."""
    g = whole_series(list(keys))
    x = F.col(column)
    quartiles = F.percentile(x, F.array(F.lit(0.25), F.lit(0.75))).over(g)
    tmp = df.withColumn("_q", quartiles)
    q1 = F.col("_q")[0]
    q3 = F.col("_q")[1]
    spread = q3 - q1
    outside = (x < q1 - F.lit(multiplier) * spread) | (x > q3 + F.lit(multiplier) * spread)
    return tmp.withColumn(out, flag(x.isNotNull() & outside)).drop("_q")


def standardize_features(df: DataFrame, keys=KEYS, features: dict | None = None) -> DataFrame:
    """Per-series z-scores of the forest features, NULLs filled with 0 first.

    Scaled by the population deviation; a constant feature scales to 0. A
    feature absent from ``df`` is left out.
    """
    features = FOREST_FEATURES if features is None else features
    g = whole_series(list(keys))
    cols = {}
    for src, dst in features.items():
        if src not in df.columns:
            continue
        x = F.coalesce(F.col(src).cast("double"), F.lit(0.0))
        z = F.try_divide(x - F.avg(x).over(g), F.stddev_pop(x).over(g))
        cols[dst] = F.coalesce(z, F.lit(0.0))
    return df.withColumns(cols) if cols else df


def bollinger_flags(df: DataFrame, out: str = "flag_bb") -> DataFrame:
    """True where close is strictly outside [bb_lower, bb_upper]; false if any is NULL."""
    if "bb_upper" not in df.columns or "bb_lower" not in df.columns:
        return df.withColumn(out, F.lit(False))
    c, up, lo = F.col("close"), F.col("bb_upper"), F.col("bb_lower")
    known = c.isNotNull() & up.isNotNull() & lo.isNotNull()
    return df.withColumn(out, flag(known & ((c > up) | (c < lo))))


def volume_spike_flags(df: DataFrame, threshold: float = 2.5, out: str = "flag_volume") -> DataFrame:
    """True where volume_ratio > ``threshold``; all false when the column is absent."""
    if "volume_ratio" not in df.columns:
        return df.withColumn(out, F.lit(False))
    return df.withColumn(out, flag(F.col("volume_ratio") > F.lit(threshold)))


def price_band_flags(df: DataFrame, out: str = "flag_bb_price") -> DataFrame:
    """Band breach on textbook price bands (``bb_upper_price``/``bb_lower_price``)."""
    c, up, lo = F.col("close"), F.col("bb_upper_price"), F.col("bb_lower_price")
    known = c.isNotNull() & up.isNotNull() & lo.isNotNull()
    return df.withColumn(out, flag(known & ((c > up) | (c < lo))))


def severity_of(score) -> F.Column:
    expr = None
    for value, label in SEVERITY_BY_SCORE.items():
        cond = score == F.lit(value)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("Normal"))


def grade(df: DataFrame) -> DataFrame:
    """Vote the five flags into score, anomaly, severity and direction."""
    score = sum((F.col(c).cast("int") for c in FLAG_COLUMNS), F.lit(0)).cast("int")
    ret = F.col("daily_return_pct")
    direction = (
        F.when(ret > 0, F.lit("Positive Spike"))
        .when(ret < 0, F.lit("Negative Drop"))
        .otherwise(F.lit("Neutral"))
    )
    return (
        df.withColumn("anomaly_score", score)
        .withColumn("is_anomaly", F.col("anomaly_score") >= 2)
        .withColumn("severity", severity_of(F.col("anomaly_score")))
        .withColumn("anomaly_direction", direction)
    )


def _rule_flags(market: DataFrame, keys) -> DataFrame:
    flagged = zscore_flags(market, keys=keys)
    flagged = iqr_flags(flagged, keys=keys)
    flagged = bollinger_flags(flagged)
    return volume_spike_flags(flagged)


def _ordered(df: DataFrame, market_cols: list[str]) -> DataFrame:
    from barwatch.schema import SCORE_COLUMNS

    return df.select(*market_cols, *SCORE_COLUMNS)


def rule_based_scoring(market: DataFrame, keys=KEYS) -> DataFrame:
    """Score every market row with the four rule detectors; the forest flag is false."""
    cols = list(market.columns)
    scored = _rule_flags(market, keys).withColumn("flag_iforest", F.lit(False))
    return _ordered(grade(scored), cols)


def _forest_stage(
    rows: DataFrame,
    keys: list[str],
    time_col: str,
    keep_cols: list[str],
    n_trees: int,
    max_samples: int,
    seed: int,
    contamination: float,
    out: str,
) -> DataFrame:
    """Run the per-series forest over ``rows`` and return ``keep_cols`` plus the flag.

    The kept columns travel through the Arrow batches unchanged, which is
    cheaper than fitting on a pruned copy and joining the flags back (two
    more shuffles, and the rows' whole lineage computed twice).
    """
    group_cols = keys or ["_series"]
    z = standardize_features(rows, keys=keys)
    if not keys:
        z = z.withColumn("_series", F.lit(0))
    feature_cols = [v for k, v in FOREST_FEATURES.items() if k in rows.columns]
    passed = list(dict.fromkeys(group_cols + [time_col] + keep_cols))
    slim = z.select(*passed, *feature_cols)
    out_schema = StructType(
        [slim.schema[c] for c in passed] + [StructField(out, BooleanType(), False)]
    )
    fit_group = forest_model.forest_flags_for_group
    # Every task fills a copy of its own.
    drawn: dict = {}

    def fit(series):
        return fit_group(
            series, passed, time_col, feature_cols, out, n_trees, max_samples, seed, contamination, drawn
        )

    # Fitting is CPU-bound Python work: spread the series over at least as
    # many tasks as the cluster has cores, and as many as the session shuffles
    # data of this size into, instead of letting adaptive execution pack the
    # (small) rows into a few partitions.
    spark = slim.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism * 2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    flagged = slim.repartition(tasks, *group_cols).groupBy(*group_cols).applyInArrow(fit, out_schema)
    return flagged.select(*keep_cols, out)


def forest_flags(
    market: DataFrame,
    keys=KEYS,
    time_col: str = TIME,
    n_trees: int = 200,
    max_samples: int = 256,
    seed: int = 42,
    contamination: float = 0.04,
    out: str = "flag_iforest",
) -> DataFrame:
    """(keys, time, ``flag_iforest``): the most isolated share of each series.

    Only the keys, the time and the standardized features go to Python; the
    forest for each symbol is fitted in one ``applyInArrow`` task.
    """
    keys = list(keys)
    return _forest_stage(
        market, keys, time_col, keys + [time_col], n_trees, max_samples, seed, contamination, out
    )


def detect_anomalies(
    market: DataFrame, keys=KEYS, time_col: str = TIME, seed: int = 42, columns: Iterable[str] | None = None
) -> DataFrame:
    """Score every market row with all five detectors and grade the vote.

    The four rule flags are window expressions; the scored rows then pass
    once through the per-symbol forest, which appends ``flag_iforest``.
    ``columns`` names the market columns to return with the scores (all by
    default); others don't pass through the forest and needn't be computed.
    """
    keys = list(keys)
    cols = list(market.columns if columns is None else columns)
    ruled = _rule_flags(market, keys)
    # Grading needs the return's sign.
    keep = list(dict.fromkeys([*cols, "daily_return_pct", *(c for c in FLAG_COLUMNS if c != "flag_iforest")]))
    scored = _forest_stage(ruled, keys, time_col, keep, 200, 256, seed, 0.04, "flag_iforest")
    return _ordered(grade(scored), cols)
