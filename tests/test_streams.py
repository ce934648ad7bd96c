import datetime as dt
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from barwatch.operators import deliveries as ops
from barwatch.operators import detectors, escalation, indicators
from barwatch.plans import catalog, merge
from barwatch.plans.storage import TableStore
from barwatch.sources.tables import RawTables
from barwatch.streaming import bars as live


def test_stream_survives_restart_and_late_files(spark, sf0001):
    raw = RawTables(spark, sf0001)
    landing = tempfile.mkdtemp(prefix="barwatch-landing-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="barwatch-stream-"))
    checkpoint = store.path("_checkpoint")
    # Land the lines as three files, newest deliveries first, so backfills arrive late.
    newest_first = Window.orderBy(F.desc("received_at"), "delivery_id")
    order = raw.deliveries.select("delivery_id", F.ntile(3).over(newest_first).alias("part"))
    lines = raw.vendor_bars.join(order, "delivery_id", "left").fillna({"part": 3})
    for part in (1, 2, 3):
        batch = lines.where(F.col("part") == part).select(*raw.vendor_bars.columns)
        batch.coalesce(1).write.parquet(f"{landing}/part={part}-file")
        query = live.start_curated_stream(
            live.line_stream(spark, landing, file_glob="*.parquet"), raw.deliveries, store, checkpoint
        )
        query.awaitTermination()
    got = merge.read_curated(store)
    expected = ops.latest_delivery(raw.vendor_bars, raw.deliveries)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_streams_read_tables_of_many_part_files(spark, sf0001):
    raw = RawTables(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="barwatch-parts-")
    for name in ("deliveries", "data_sources", "instruments"):
        getattr(raw, name).write.parquet(f"{folder}/{name}.parquet")
    raw.vendor_bars.repartition(5).write.parquet(f"{folder}/vendor_bars.parquet")
    one, many = catalog.bar_stream_dedup(spark, sf0001), catalog.bar_stream_dedup(spark, folder)
    assert one.count() > 0
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    flags = catalog.streaming_band_volume_flags(spark, folder)
    batch = catalog.volume_spike_flags(spark, sf0001).select("symbol", "date", "flag_volume")
    live_flags = flags.select("symbol", "date", "flag_volume")
    assert sorted(map(tuple, live_flags.collect())) == sorted(map(tuple, batch.collect()))


def test_escalations_equal_a_run_for_every_day(spark, sf0001):
    raw = RawTables(spark, sf0001)
    landing = tempfile.mkdtemp(prefix="barwatch-landing-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="barwatch-stream-"), buckets=4)
    # Lines land in two files, without regard to their day; the stream stops in between.
    for part, lines in enumerate(raw.vendor_bars.randomSplit([0.5, 0.5], seed=2)):
        lines.coalesce(1).write.parquet(f"{landing}/part={part}")
        query = live.start_escalation_stream(
            live.line_stream(spark, landing), raw.deliveries, raw.data_sources, store, store.path("_checkpoint")
        )
        query.awaitTermination()
    found = {(r.symbol, r.date): tuple(r)[2:] for r in live.read_escalations(store, raw.deliveries).collect()}
    expected = {}
    for day in sorted(r[0] for r in raw.deliveries.select(F.to_date("received_at")).distinct().collect()):
        seen = raw.as_of(f"{day} 23:59:59.999999")
        bars = ops.load_bars(seen.vendor_bars, seen.deliveries, seen.data_sources, seen.instruments)
        scored = detectors.rule_based_scoring(indicators.engineer_features(bars))
        for r in scored.where("severity in ('High', 'Critical')").select("symbol", "date", "severity").collect():
            first = expected.get((r.symbol, r.date), (day, r.severity))
            expected[r.symbol, r.date] = (*first[:2], day, r.severity)
    assert found == expected and found


def test_live_alerts_are_raised_once(spark, sf0001):
    found = [tuple(r) for r in catalog.streaming_anomaly_alerts(spark, sf0001).select("symbol", "date", "severity").collect()]
    scored = catalog.detect_anomalies(spark, sf0001).where("severity in ('High', 'Critical')")
    assert len(found) == len(set(found)) > 0
    assert set(found) >= {tuple(r) for r in scored.select("symbol", "date", "severity").collect()}


def test_runs_of_a_symbol_delivered_daily_are_spread_over_tasks(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(k) for k in range(0, 360, 5)]
    deliveries = spark.createDataFrame(
        [(f"d{k}", 1, dt.datetime.combine(day, dt.time(9))) for k, day in enumerate(days)], "delivery_id string, source_id int, received_at timestamp_ntz"
    )
    # Every delivery brings the first two bars again.
    lines = spark.createDataFrame(
        [("AAA", f"d{k}", dt.date(2023, 12, bar), *[10.0 + k] * 5, 100) for k in range(len(days)) for bar in (1, 2)],
        "symbol string, delivery_id string, bar_date date, open double, high double, low double, close double, adj_close double, volume long",
    )
    seen = escalation.latest_by_run(lines, deliveries).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.bar_date.day, r.run, r.next_run, r.close) for r in seen) == sorted(
        (bar, day, after, 10.0 + k) for bar in (1, 2) for k, (day, after) in enumerate(zip(days, [*days[1:], None]))
    )
    assert len({r.task for r in seen}) > 1
