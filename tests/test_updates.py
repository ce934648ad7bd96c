"""Stored tables that change for some symbols only."""

import datetime as dt
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from barwatch.operators import deliveries as ops
from barwatch.operators import indicators
from barwatch.plans import jobs, merge
from barwatch.plans.storage import TableStore
from barwatch.schema import ANOMALY_COLUMNS
from barwatch.sources.tables import RawTables

FIRST, SECOND, THIRD = (dt.datetime(2026, 3, d) for d in (15, 21, 22))
ROWS = "symbol string, n int"


def new_store(spark, **settings):
    return TableStore(spark, tempfile.mkdtemp(prefix="barwatch-store-"), **settings)


def files_of(store, name):
    return set(glob.glob(f"{store.root}/{name}/files/*/*/*.parquet"))


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


def test_an_update_touches_only_its_buckets(spark):
    store = new_store(spark, buckets=8)
    symbols = [f"S{i}" for i in range(40)]
    store.replace_split("table", spark.createDataFrame([(s, 1) for s in symbols], ROWS))
    before = files_of(store, "table")
    # One symbol changes, one goes, one is new.
    changed = spark.createDataFrame([("S1",), ("S2",), ("new",)], "symbol string")
    touched = store.buckets_of(changed)
    found = store.update_symbols("table", spark.createDataFrame([("S1", 2), ("new", 2)], ROWS), changed)
    expected = sorted([(s, 1) for s in symbols if s not in ("S1", "S2")] + [("S1", 2), ("new", 2)])
    assert sorted(map(tuple, found.collect())) == expected == sorted(map(tuple, store.read("table").collect()))
    added = files_of(store, "table") - before
    assert before <= files_of(store, "table") and len({f.split("/")[-2] for f in added}) == len(touched) < 8
    # All symbols of the table can go.
    assert store.update_symbols("table", found.where("false"), found.select("symbol").distinct()).count() == 0


def test_an_update_stopped_before_the_switch_changes_nothing(spark, monkeypatch):
    store = new_store(spark, buckets=4)
    rows = spark.createDataFrame([("A", 1), ("B", 1)], ROWS)
    store.replace_split("table", rows)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(TableStore, "_switch", stop)
        store.update_symbols("table", rows.where("false"), rows.select("symbol"))
    assert same_rows(store.read("table"), rows)


def test_a_history_sent_again_does_not_grow_the_curated_table(spark, sf0001):
    raw, store = RawTables(spark, sf0001), new_store(spark, buckets=4)
    winners = ops.latest_delivery(raw.vendor_bars, raw.deliveries)
    keys = winners.count()
    for _ in range(6):
        merge.merge_winners(store, winners, slack=100)
        assert store.read(merge.CURATED_TABLE).count() <= 2 * keys + 4 * 100 + keys
    assert same_rows(merge.read_curated(store), winners)
    one = winners.select("symbol").limit(1)
    assert same_rows(merge.read_curated(store, symbols=one), winners.join(one, "symbol", "left_semi").select(winners.columns))


def test_a_new_table_is_written_once(spark):
    store, asked = new_store(spark, buckets=2), []

    def newest(rows):
        asked.append(rows)
        return rows.distinct()

    rows = spark.range(300).selectExpr("concat('S', id % 30) as symbol", "id")
    assert store.append_split("table", rows, newest, slack=10) == [] and not asked
    assert store.append_split("table", rows, newest, slack=10) == [] and not asked
    assert store.append_split("table", rows, newest, slack=10) == [0, 1]
    assert same_rows(store.read("table"), rows)


def test_refresh_recomputes_changed_symbols(spark, sf0001):
    raw, store = RawTables(spark, sf0001), new_store(spark)
    jobs.feature_job(raw.as_of(FIRST), store)
    before = files_of(store, jobs.MARKET_TABLE)
    refreshed = jobs.refresh_market_data(raw, store)
    expected = indicators.engineer_features(ops.load_bars(raw.vendor_bars, raw.deliveries, raw.data_sources, raw.instruments))
    assert refreshed.columns == expected.columns and same_rows(refreshed, expected)
    touched = store.buckets_of(store.read(jobs.CHANGED_TABLE))
    rewritten = {f.split("/")[-2] for f in files_of(store, jobs.MARKET_TABLE) - before}
    assert 0 < len(touched) < store.buckets and rewritten == {f"_bucket={b}" for b in touched}


def test_nightly_updates_give_the_tables_of_one_full_run(spark, sf0001):
    raw, store, whole = RawTables(spark, sf0001), new_store(spark), new_store(spark)
    jobs.nightly_update(raw.as_of(FIRST), store, FIRST, rule_only=True)

    def stop(name):
        if name == jobs.MARKET_TABLE:
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        jobs.nightly_update(raw, store, SECOND, rule_only=True, on_write=stop)
    jobs.nightly_update(raw, store, SECOND, rule_only=True)
    jobs.full_job(raw, whole, SECOND, rule_only=True)
    for name in (jobs.MARKET_TABLE, jobs.SEVERITY_TABLE, jobs.COUNT_TABLE, *(f"reports/{t}" for t in jobs.REPORT_TABLES)):
        assert same_rows(store.read(name), whole.read(name)), name
    alerts = [spark.read.json(s.path(jobs.ALERT_TABLE)) for s in (store, whole)]
    assert same_rows(*alerts)
    found, changed = store.read(jobs.ANOMALY_TABLE), store.read(jobs.CHANGED_TABLE)
    assert found.columns == list(ANOMALY_COLUMNS)
    assert same_rows(found.drop("detected_at"), whole.read(jobs.ANOMALY_TABLE).drop("detected_at"))
    expected = found.drop("detected_at").join(changed.withColumn("_new", F.lit(True)), "symbol", "left")
    times = {(r.symbol, r.date): SECOND if r._new else FIRST for r in expected.collect()}
    stamped = {(r.symbol, r.date): r.detected_at for r in found.collect()}
    assert stamped == times and set(times.values()) == {FIRST, SECOND}
    jobs.nightly_update(raw, store, THIRD, rule_only=True)
    assert {(r.symbol, r.date): r.detected_at for r in store.read(jobs.ANOMALY_TABLE).collect()} == stamped
    statuses = [r.status for r in store.read("pipeline_runs").orderBy(F.desc("run_id")).limit(4).collect()]
    assert statuses == ["SUCCESS", "SUCCESS", "FAILED", "SUCCESS"]


def test_anomalies_keep_their_columns_when_there_are_none(spark, sf0001):
    raw, store = RawTables(spark, sf0001), new_store(spark)
    jobs.feature_job(raw, store)
    some, _, _ = jobs.detection_job(store, FIRST, rule_only=True)
    store.replace_split(jobs.MARKET_TABLE, store.read(jobs.MARKET_TABLE).where("false"))
    none, _, _ = jobs.detection_job(store, FIRST, rule_only=True)
    assert some.count() > 0 == none.count() and some.schema == none.schema and none.columns == list(ANOMALY_COLUMNS)


def test_a_table_split_by_symbol_can_be_written_where_its_rows_are(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="barwatch-split-"), buckets=2)
    rows = spark.range(400).select(F.concat(F.lit("S"), F.col("id") % 40).alias("symbol"), "id").repartition(4, "symbol")
    files = {}
    for gather in (True, False):
        stored = store.replace_split(f"rows{gather}", rows, sort_by=("symbol", "id"), gather=gather)
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))
        files[gather] = stored.select(F.input_file_name()).distinct().count()
    # Gathered rows have moved to one task a bucket; the others have stayed in the four that made them.
    assert files == {True: 2, False: 8}
