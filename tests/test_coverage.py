import datetime as dt

from barwatch.operators import coverage, evaluation

MONDAY = dt.date(2024, 1, 1)
BARS = "symbol string, date date, close double"
LATEST = "symbol string, source_id bigint, bar_date date, close double, volume bigint"


def day(n):
    return MONDAY + dt.timedelta(days=n)


def test_missing_runs_pass_over_weekends_and_holidays(spark):
    # Made up: two weeks; Wednesday the 3rd is a holiday with one stray bar.
    week = [0, 1, 3, 4, 7, 8, 9, 10, 11]
    have = {"full": week, "also": week + [5], "gap": [0, 1, 2, 9, 10, 11], "stopped": [0, 1, 3, 4, 7], "late": [8, 9, 10, 11]}
    rows = [(s, day(n), 1.0) for s, days in have.items() for n in days] + [("gap", day(3), None), ("empty", day(1), None)]
    vendors = [("gap", 2, day(4), 5.0, 1), ("gap", 3, day(4), 5.0, 1), ("gap", 2, day(7), None, 1), ("gap", 2, day(5), 5.0, 1)]
    found = coverage.missing_bar_ranges(spark.createDataFrame(rows, BARS), spark.createDataFrame(vendors, LATEST))
    assert sorted(map(tuple, found.collect())) == [
        ("gap", day(3), day(8), 4, 1, False),
        ("stopped", day(8), day(11), 4, 0, True),
    ]


def test_every_two_vendors_of_a_day_make_a_pair(spark):
    sources = spark.createDataFrame([(1, 2), (2, 1), (3, 2)], "source_id bigint, priority int")
    rows = [("A", 1, MONDAY, 10.0, 5), ("A", 2, MONDAY, 8.0, None), ("A", 3, MONDAY, 10.0, 7), ("A", 1, day(1), 1.0, 1)]
    rows += [("B", 9, MONDAY, 3.0, 1), ("B", 3, MONDAY, 0.0, 1), ("C", 2, MONDAY, None, None), ("C", 1, MONDAY, None, 4)]
    found = coverage.vendor_disagreement(spark.createDataFrame(rows, LATEST), sources)
    assert sorted((r.symbol, *tuple(r)[2:]) for r in found.collect()) == [
        ("A", 1, 3, 10.0, 10.0, 0.0, 0.0, 5, 7, 2),
        ("A", 2, 1, 8.0, 10.0, 2.0, 25.0, None, 5, None),
        ("A", 2, 3, 8.0, 10.0, 2.0, 25.0, None, 7, None),
        ("B", 3, 9, 0.0, 3.0, 3.0, None, 1, 1, 0),
        ("C", 2, 1, None, None, None, None, None, 4, None),
    ]


def test_later_returns_of_short_series(spark):
    closes = [10.0, 11.0, 0.0, 5.0, None, 6.0]
    rows = [("A", day(i), c, "Watch" if i < 2 else "Normal", "Neutral") for i, c in enumerate(closes)]
    rows.append(("B", MONDAY, 1.0, "Normal", "Neutral"))
    scored = spark.createDataFrame(rows, "symbol string, date date, close double, severity string, anomaly_direction string")
    found = {(r.severity, r.horizon): (r.days, r.measured, r.mean_return, r.share_up) for r in evaluation.returns_after_anomalies(scored).collect()}
    assert found["Watch", 1][:2] == (2, 2) and abs(found["Watch", 1][2] - (10 - 100) / 2) < 1e-9 and found["Watch", 1][3] == 0.5
    assert found["Normal", 1] == (5, 0, None, None)
    assert found["Watch", 5][:2] == (2, 1) and abs(found["Watch", 5][2] + 40) < 1e-9
    assert found["Watch", 20] == (2, 0, None, None) and found["Normal", 20][0] == 5 and len(found) == 6


def test_shock_summary_counts_each_detector(spark):
    names = ["flag_zscore", "flag_iqr", "flag_iforest", "flag_bb", "flag_volume", "is_anomaly"]
    scores = spark.createDataFrame([(True, True, False, False, False, True), (True, False, False, False, False, False)], names)
    found = {r.detector: (r.planted, r.caught) for r in evaluation.shock_summary(scores).collect()}
    assert found == dict(zip(names, [(2, 2), (2, 1), (2, 0), (2, 0), (2, 0), (2, 1)]))
