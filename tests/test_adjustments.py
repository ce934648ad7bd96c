import datetime as dt
import math
import random

from helpers import bars_frame
from pyspark.sql import functions as F

from barwatch.operators import adjustments, detectors, evaluation, indicators
from barwatch.plans import jobs
from barwatch.plans.storage import TableStore
from barwatch.session import work_dir
from barwatch.sources.tables import RawTables

MONDAY = dt.date(2024, 1, 1)
LOADED = "symbol string, date date, open double, high double, low double, close double, volume bigint, company string, adj_close double, delivery_id bigint"


def loaded(spark, rows):
    made = [("A", MONDAY + dt.timedelta(days=i), c, c, c, c, 7, "A", a, d) for i, (c, a, d) in enumerate(rows)]
    return spark.createDataFrame(made, LOADED)


def factors(spark, rows):
    found = adjustments.adjustment_factors(loaded(spark, rows)).orderBy("date").collect()
    return [r.factor for r in found]


def test_factor_follows_ratio_changes_within_one_delivery(spark):
    # Made up: a split in two on the third day; the fifth and sixth day come from another delivery.
    rows = [(100.0, 50.0, 1), (None, None, 1), (50.0, 50.0, 1), (0.0, 1.0, 1), (50.0, 10.0, 2), (50.0, 20.0, 2)]
    assert factors(spark, rows) == [0.25, 0.25, 0.5, 0.5, 0.5, 1.0]
    scaled = [(c, a and a * (8 if d == 2 else 1), d) for c, a, d in rows]
    assert factors(spark, scaled) == factors(spark, rows)


def test_a_split_is_an_anomaly_only_in_plain_prices(spark):
    rng = random.Random(3)
    closes = [100 + rng.random() for _ in range(60)]
    rows = [(c if i < 40 else c / 2, c / 2, 1) for i, c in enumerate(closes)]
    bars = adjustments.adjustment_factors(loaded(spark, rows))
    plain, again = (detectors.rule_based_scoring(indicators.engineer_features(b)) for b in (bars, adjustments.adjusted_bars(bars)))
    split = adjustments.compare_verdicts(plain, again).where(F.col("date") == day(40)).first()
    assert split.severity != "Normal" and split.anomaly_score >= 2 and split.adjusted_score < 2
    assert split.daily_return_pct < -45 and abs(split.adjusted_return_pct) < 2


def day(n):
    return MONDAY + dt.timedelta(days=n)


def test_weeks_take_their_known_values(spark):
    rows = [
        ("A", day(0), None, 12.0, 9.0, 10.0, None, "A"),
        ("A", day(1), 11.0, None, 8.0, 11.0, 3, "A"),
        ("A", day(2), 7.0, 15.0, None, 9.9, 4, "A"),
        ("A", day(6), 7.0, 11.0, 9.0, None, None, "A"),
        ("A", day(14), None, None, None, None, None, "A"),
    ]
    bars = spark.createDataFrame(rows, bars_frame(spark, [1.0]).schema)
    first, last = adjustments.weekly_bars(bars).orderBy("date").collect()
    assert (first.date, first.open, first.high, first.low, first.close, first.volume) == (day(0), 11.0, 15.0, 8.0, 9.9, 7)
    assert math.isclose(first.largest_day_pct, 10.0)
    assert tuple(last)[1:7] == (day(14), None, None, None, None, None) and last.largest_day_pct is None


def test_weekly_job_stores_scores_and_anomalies(spark, sf0001):
    store = TableStore(spark, work_dir(spark, "weekly"))
    scored = jobs.weekly_detection_job(RawTables(spark, sf0001), store, rule_only=True)
    assert scored.count() == scored.select("symbol", "week").distinct().count() > 0
    assert scored.where(F.dayofweek("week") != 2).count() == 0
    assert store.read("weekly_anomalies").count() == scored.where("is_anomaly").count()


def test_threshold_grid_equals_scoring_each_combination(spark):
    rng = random.Random(5)
    closes = [100.0]
    for i in range(79):
        closes.append(closes[-1] * (1 + rng.gauss(0, 0.01) + (0.09 if i % 19 == 7 else 0)))
    volumes = [rng.choice([500, 600, 2500]) for _ in closes]
    market = indicators.engineer_features(bars_frame(spark, closes, volumes=volumes)).cache()
    shocks = market.where(F.dayofyear("date").isin(9, 28, 47)).select("symbol", "date")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in evaluation.threshold_grid(market, shocks).collect()}
    assert len(found) == 72
    known = {r.date for r in shocks.collect()}
    for z, q, v, votes in [(2.0, 1.5, 2.0, 2), (2.5, 2.0, 2.5, 2), (3.5, 3.0, 3.0, 3), (3.0, 1.5, 2.5, 3)]:
        flagged = detectors.volume_spike_flags(detectors.bollinger_flags(detectors.iqr_flags(detectors.zscore_flags(market, threshold=z), multiplier=q)), v)
        rows = [(r.date in known, r.flag_zscore + r.flag_iqr + r.flag_bb + r.flag_volume >= votes) for r in flagged.collect()]
        expected = (len(known), rows.count((True, True)), len(rows) - len(known), rows.count((False, True)))
        assert found[z, q, v, votes] == expected
    empty = evaluation.threshold_grid(market.limit(0), shocks).collect()
    assert len(empty) == 72 and {tuple(r)[4:] for r in empty} == {(0, 0, 0, 0)}
    market.unpersist()
