import datetime as dt

from pyspark.sql import functions as F

from barwatch.operators import deliveries, versions
from barwatch.sources.tables import RawTables

DAY = dt.date(2024, 1, 2)
LINES = "symbol string, delivery_id bigint, bar_date date, open double, high double, low double, close double, adj_close double, volume bigint"
DELIVERIES = "delivery_id bigint, source_id bigint, received_at timestamp_ntz"


def at(day):
    return dt.datetime(2024, 2, day)


def line(delivery, close, volume=5, adj=1.0, day=DAY):
    return ("A", delivery, day, 1.0, 1.0, 1.0, close, adj, volume)


def test_only_changes_start_a_version(spark):
    # Made up: 1 and 2 are equal but for adj_close, 3 and 4 arrive together, 6 brings an old value back.
    rows = [line(1, 10.0), line(2, 10.0, adj=0.5), line(3, 77.0), line(4, 11.0), line(5, 11.0), line(6, 10.0), line(7, float("nan")), line(8, None)]
    rows += [line(99, 5.0), line(1, 5.0, day=None), line(6, 10.0)]
    arrived = [(1, 1, at(1)), (2, 1, at(2)), (3, 1, at(3)), (4, 1, at(3)), (5, 1, at(4)), (6, 1, at(5)), (7, 1, at(6)), (8, 1, at(7))]
    found = versions.bar_versions(spark.createDataFrame(rows, LINES), spark.createDataFrame(arrived, DELIVERIES))
    got = [(r.close, r.delivery_id, r.valid_from, r.valid_to) for r in found.orderBy("valid_from").collect()]
    assert got == [(10.0, 1, at(1), at(3)), (11.0, 4, at(3), at(5)), (10.0, 6, at(5), at(6)), (None, 7, at(6), None)]


def test_a_delivery_without_arrival_time_comes_first(spark):
    lines = spark.createDataFrame([line(1, 10.0), line(2, 10.0), line(3, 12.0)], LINES)
    found = versions.bar_versions(lines, spark.createDataFrame([(1, 1, at(2)), (2, 1, None), (3, 1, at(3))], DELIVERIES))
    assert [(r.delivery_id, r.valid_from, r.valid_to) for r in found.orderBy("close").collect()] == [(2, None, at(3)), (3, at(3), None)]
    assert [r.close for r in versions.known_at(found, at(1)).collect()] == [10.0]


def test_bars_known_at_a_time_are_those_of_the_deliveries_until_then(spark, sf0001):
    raw = RawTables(spark, sf0001)
    history = versions.bar_versions(raw.vendor_bars, raw.deliveries).cache()
    middle = raw.deliveries.agg(F.percentile_approx(F.unix_seconds(F.col("received_at").cast("timestamp")), 0.5)).first()[0]
    for moment in (dt.datetime.fromtimestamp(middle, dt.UTC).replace(tzinfo=None), dt.datetime(2027, 1, 1)):
        columns = [*versions.KEY, *versions.COMPARED]
        then = deliveries.latest_delivery(raw.vendor_bars, raw.deliveries.where(F.col("received_at") <= F.lit(moment))).select(columns)
        known = versions.known_at(history, moment).select(columns)
        assert then.count() > 0 and then.exceptAll(known).count() == 0 and known.exceptAll(then).count() == 0
    history.unpersist()
