import numpy as np
from pyspark.sql import functions as F

from barwatch.operators import detectors
from barwatch.plans import catalog
from barwatch.schema import SCORE_COLUMNS


def _spike_series(spark):
    """The seeded 100-row return series with spikes at positions 50 and 51."""
    rng = np.random.default_rng(42)
    returns = rng.standard_normal(100)
    returns[50], returns[51] = 10.0, -9.5
    close = 1000 + np.cumsum(returns)
    vr = rng.uniform(0.5, 1.5, 100)
    rows = [
        (int(i), float(returns[i]), float(close[i]), 1050.0, 950.0, float(vr[i]))
        for i in range(100)
    ]
    return spark.createDataFrame(
        rows, "pos bigint, daily_return_pct double, close double, bb_upper double, bb_lower double, volume_ratio double"
    )


def test_zscore_catches_spike_and_spares_normal_rows(spark):
    flagged = detectors.zscore_flags(_spike_series(spark), keys=[])
    hits = {r.pos for r in flagged.where("flag_zscore").collect()}
    assert 50 in hits
    assert len(hits - {50, 51}) < 5


def test_iqr_catches_spike(spark):
    flagged = detectors.iqr_flags(_spike_series(spark), keys=[])
    assert 50 in {r.pos for r in flagged.where("flag_iqr").collect()}


def _one_col(spark, name, values, ddl="double"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {ddl}")


def test_band_breach(spark):
    df = spark.createDataFrame(
        [(1100.0, 1050.0, 950.0), (1000.0, 1050.0, 950.0), (1050.0, 1050.0, 950.0),
         (950.0, 1050.0, 950.0), (900.0, 1050.0, 950.0), (900.0, None, None)],
        "close double, bb_upper double, bb_lower double",
    )
    got = [r.flag_bb for r in detectors.bollinger_flags(df).collect()]
    assert got == [True, False, False, False, True, False]


def test_volume_spike(spark):
    df = _one_col(spark, "volume_ratio", [3.5, 1.2, 2.5, 2.5000001, None])
    got = [r.flag_volume for r in detectors.volume_spike_flags(df).collect()]
    assert got == [True, False, False, True, False]


def test_short_series_zscore(spark):
    for n, expected in ((8, False), (9, True)):
        df = spark.createDataFrame(
            [(i, 0.0 if i < n - 1 else 1.0) for i in range(n)], "pos int, daily_return_pct double"
        )
        flagged = detectors.zscore_flags(df, keys=[]).where("pos = %d" % (n - 1)).first()
        assert flagged.flag_zscore is expected


def test_exact_quartiles(spark):
    df = _one_col(spark, "daily_return_pct", [1.0, 2.0, 3.0, 10.0])
    assert detectors.iqr_flags(df, keys=[]).where("flag_iqr").count() == 0


def test_absent_columns(spark):
    df = spark.createDataFrame([(1, 100.0, 1.0)], "pos int, close double, daily_return_pct double")
    out = detectors.volume_spike_flags(detectors.bollinger_flags(df)).first()
    assert out.flag_bb is False and out.flag_volume is False
    z = detectors.standardize_features(df, keys=[])
    assert "z_return" in z.columns and "z_bb_width" not in z.columns


def test_grading_all_scores(spark):
    rows = []
    for score in range(6):
        flags = [i < score for i in range(5)]
        rows.append((score, 1.0, *flags))
    df = spark.createDataFrame(
        rows,
        "k int, daily_return_pct double, flag_zscore boolean, flag_iqr boolean, "
        "flag_iforest boolean, flag_bb boolean, flag_volume boolean",
    )
    graded = detectors.grade(df).orderBy("k").collect()
    assert [r.severity for r in graded] == ["Normal", "Watch", "Moderate", "High", "Critical", "Critical"]
    assert [r.is_anomaly for r in graded] == [False, False, True, True, True, True]


def test_direction(spark):
    df = _one_col(spark, "daily_return_pct", [1.0, -1.0, 0.0, None])
    df = df.withColumns({c: F.lit(False) for c in
                         ("flag_zscore", "flag_iqr", "flag_iforest", "flag_bb", "flag_volume")})
    got = [r.anomaly_direction for r in detectors.grade(df).collect()]
    assert got == ["Positive Spike", "Negative Drop", "Neutral", "Neutral"]


def test_only_named_columns_pass_through_the_forest(spark, sf0001):
    market = catalog.engineer_features(spark, sf0001)
    few = detectors.detect_anomalies(market, columns=("symbol", "date", "log_return"))
    assert few.columns == ["symbol", "date", "log_return", *SCORE_COLUMNS]
    assert sorted(few.collect()) == sorted(detectors.detect_anomalies(market).select(few.columns).collect())
    # Indicators that no detector looks at aren't even computed.
    plan = few._jdf.queryExecution().optimizedPlan().toString()
    assert "ma_20" in plan and "ma_50" not in plan and "rsi_14" not in plan
