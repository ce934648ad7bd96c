import datetime as dt

from pyspark.sql import functions as F

from barwatch.functions.columns import round_half_even_exact, signed_fixed
from barwatch.operators import reports
from barwatch.schema import ANOMALIES

RUN_AT = dt.datetime(2026, 3, 20, 18, 0, 0)


def test_rounding_from_exact_binary_value(spark):
    values = [2.675, 0.125, -0.125, 9.415, -8.1, 1.005, -0.001, 0.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(
        round_half_even_exact("x", 2).alias("r"), signed_fixed("x", 2).alias("t"),
        signed_fixed("x", 1).alias("t1"),
    ).collect()
    expect = [round(v, 2) if v is not None else None for v in values]
    assert [r.r for r in got] == expect
    assert [r.t for r in got] == [("%+.2f" % v) if v is not None else "+nan" for v in values]
    assert [r.t1 for r in got] == [("%+.1f" % v) if v is not None else "+nan" for v in values]


def test_histogram_edges(spark):
    df = spark.createDataFrame([("A", 0.0), ("A", 10.0), ("B", 3.0), ("B", 3.0)],
                               "symbol string, daily_return_pct double")
    hist = reports.return_histogram(df)
    assert hist.count() == 80
    filled = {(r.symbol, r.bin): r["count"] for r in hist.where("count > 0").collect()}
    assert filled == {("A", 1): 1, ("A", 40): 1, ("B", 21): 2}


def _anoms(spark, rows):
    return spark.createDataFrame(rows, ANOMALIES)


def test_alert_fields(spark):
    a = _anoms(spark, [
        ("ABCD.NS", "Co", dt.date(2024, 3, 1), 10.0, 9.42, 3.0, 4, "Critical", "Positive Spike",
         True, True, False, True, True, RUN_AT),
        ("ABCD.NS", "Co", dt.date(2024, 3, 2), 10.0, 1.0, 1.0, 2, "Moderate", "Positive Spike",
         True, True, False, False, False, RUN_AT),
    ])
    rows = reports.alerts(a, RUN_AT).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.message == "[Critical] ABCD.NS moved +9.42% on 2024-03-01. Anomaly score: 4/5 — Positive Spike"
    assert r.score == "4/5" and r.return_pct == 9.42 and r.alert_type == "ANOMALY_DETECTED"
    assert "return_%" in reports.alert_documents(reports.alerts(a, RUN_AT)).columns


def test_annotate_without_anomalies(spark):
    market = spark.createDataFrame([("A", dt.date(2024, 1, 2), 1.0, 1.0)],
                                   "symbol string, date date, close double, ma_20 double")
    empty = _anoms(spark, [])
    for anomalies in (empty, None):
        out = reports.annotate_prices(market, anomalies).first()
        assert out.anomaly_score is None and out.severity is None and out.is_anomaly is False


def test_ranking_is_distinct_and_nulls_last(spark):
    df = spark.createDataFrame(
        [("B", 2.0), ("A", 2.0), ("C", None), ("D", 5.0)], "symbol string, volatility_20d double"
    )
    ranked = {r.symbol: r["rank"] for r in reports.volatility_ranking(df).collect()}
    assert ranked == {"D": 1, "A": 2, "B": 3, "C": 4}


def test_timeline_lanes_and_labels(spark):
    a = _anoms(spark, [
        ("B", "b", dt.date(2024, 1, 1), 1.0, -9.45, 1.0, 3, "High", "Negative Drop", True, True, False, True, False, RUN_AT),
        ("A", "a", dt.date(2024, 1, 1), 1.0, 2.0, 1.0, 2, "Moderate", "Positive Spike", True, True, False, False, False, RUN_AT),
    ])
    got = {r.symbol: (r.lane, r.label) for r in reports.anomaly_timeline(a).collect()}
    assert got == {"A": (0, None), "B": (1, "%+.1f%%" % -9.45)}


def test_top_k_and_latest(spark):
    rows = [("A", dt.date(2024, 1, d), v, 1.0) for d, v in ((1, 1.0), (2, -3.0), (3, 3.0), (4, None))]
    df = spark.createDataFrame(rows, "symbol string, date date, daily_return_pct double, close double")
    top = reports.largest_moves_top_k(df, k=2).orderBy("rank").collect()
    assert [(r["rank"], r.date.day) for r in top] == [(1, 2), (2, 3)]
    latest = reports.latest_indicators(df).first()
    assert latest.date.day == 4 and latest.daily_return_pct is None


def test_retro_flag_changes_against_brute_force(spark, sf0001):
    from barwatch.plans import catalog

    got = {(r.symbol, r.date): tuple(r)[2:] for r in catalog.retro_flag_changes(spark, sf0001).collect()}
    early = {
        (r.symbol, r.date): (r.anomaly_score, r.severity, r.is_anomaly)
        for r in catalog._rule_scored_until(spark, sf0001, catalog.RETRO_FIRST_END).collect()
    }
    late = {
        (r.symbol, r.date): (r.anomaly_score, r.severity, r.is_anomaly)
        for r in catalog.rule_based_scoring(spark, sf0001).collect()
    }
    cutoff = dt.date.fromisoformat(catalog.RETRO_FIRST_END)
    expected = {
        k: (a[0], a[1], late[k][0], late[k][1])
        for k, a in early.items()
        if k in late and k[1] <= cutoff and (a[1] != late[k][1] or a[2] != late[k][2])
    }
    assert got == expected
