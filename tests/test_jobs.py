import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from barwatch.operators import indicators
from barwatch.operators import deliveries as ops
from barwatch.plans import audit, jobs, merge
from barwatch.plans.storage import TableStore
from barwatch.sources import ingest
from barwatch.sources.csv_lines import parse_download_lines
from barwatch.sources.tables import RawTables

RUN_AT = dt.datetime(2026, 3, 20, 18, 0, 0)


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="barwatch-store-"))


def test_feature_job_replaces_and_registers_views(spark, sf0001):
    raw = RawTables(spark, sf0001)
    store = _store(spark)
    first = jobs.feature_job(raw, store).count()
    second = jobs.feature_job(raw, store).count()
    assert first == second > 0
    assert spark.table("daily_summary").count() == first
    assert spark.table("symbol_stats").count() > 0


def test_full_job_appends_one_audit_row(spark, sf0001):
    raw = RawTables(spark, sf0001)
    store = _store(spark)
    counts = {r.table_name: r.row_count for r in jobs.full_job(raw, store, RUN_AT).collect()}
    history = raw.run_history.count()
    assert counts["pipeline_runs"] == history + 1
    runs = store.read("pipeline_runs")
    top = runs.orderBy(F.desc("run_id")).first()
    prev = raw.run_history.agg(F.max("run_id")).first()[0]
    assert top.run_id == prev + 1 and top.status == "SUCCESS"
    assert top.rows_processed == counts["market_data"]
    assert top.notes == f"{counts['alerts']} alerts sent"
    assert counts["price_history"] == counts["market_data"]


def test_failed_run_is_audited_and_raised(spark, sf0001):
    raw = RawTables(spark, sf0001)
    store = _store(spark)

    def boom(name):
        if name == "market_data":
            raise RuntimeError("disk full")

    with pytest.raises(RuntimeError):
        jobs.full_job(raw, store, RUN_AT, on_write=boom)
    top = store.read("pipeline_runs").orderBy(F.desc("run_id")).first()
    assert top.status == "FAILED" and top.rows_processed == 0 and "disk full" in top.notes


def test_report_job_without_anomalies(spark, sf0001):
    raw = RawTables(spark, sf0001)
    store = _store(spark)
    jobs.feature_job(raw, store)
    names = {r.table_name for r in jobs.report_job(store).collect()}
    assert "anomaly_listing" not in names and "severity_counts" not in names
    assert "price_history" in names


def test_refresh_equals_full_recompute(spark, sf0001):
    raw = RawTables(spark, sf0001)
    store = _store(spark)
    jobs.feature_job(raw, store)
    refreshed = jobs.refresh_market_data(raw, store)
    expected = indicators.engineer_features(
        ops.load_bars(raw.vendor_bars, raw.deliveries, raw.data_sources, raw.instruments)
    )
    assert refreshed.exceptAll(expected).count() == 0 and expected.exceptAll(refreshed).count() == 0


def test_merge_in_any_order_equals_latest_delivery(spark, sf0001):
    raw = RawTables(spark, sf0001)
    expected = ops.latest_delivery(raw.vendor_bars, raw.deliveries)
    halves = raw.vendor_bars.randomSplit([0.5, 0.5], seed=3)
    for order in (halves, halves[::-1]):
        store = _store(spark)
        for batch in order:
            merge.merge_batch(store, batch, raw.deliveries)
        merge.merge_batch(store, order[0], raw.deliveries)
        got = merge.read_curated(store)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_ingest_twice_and_resume(spark, sf0001):
    raw = RawTables(spark, sf0001)
    store = _store(spark)
    files = [r.file_name for r in raw.download_lines.select("file_name").distinct().collect()]
    first = raw.download_lines.where(F.col("file_name").isin(files[: len(files) // 2]))
    assert ingest.ingest_lines(store, first) == len(files) // 2
    ingest.ingest_lines(store, raw.download_lines)
    ingest.ingest_lines(store, raw.download_lines)
    landed = ingest.landed_bars(store)
    assert landed.count() == landed.select("file_name", "line_no").distinct().count()
    parsed, _ = parse_download_lines(raw.download_lines)
    assert landed.exceptAll(parsed).count() == 0 and parsed.exceptAll(landed).count() == 0


def test_a_stopped_load_leaves_nothing_behind(spark, sf0001, monkeypatch):
    lines, store = RawTables(spark, sf0001).download_lines, _store(spark)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(TableStore, "append", stop)
        ingest.ingest_lines(store, lines)
    assert ingest.landed_bars(store).count() == 0
    assert ingest.ingest_lines(store, lines) == lines.select("file_name").distinct().count()
    assert ingest.ingest_lines(store, lines) == 0
    parsed, quarantine = parse_download_lines(lines)
    for found, expected in ((ingest.landed_bars(store), parsed), (ingest.quarantined_lines(store), quarantine)):
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.select(found.columns).collect()))


def test_audit_ids_after_gaps(spark):
    store = _store(spark)
    assert audit.next_run_id(store) == 1
    audit.append_run(store, RUN_AT, "SUCCESS", 5, 1, 0.1, "0 alerts sent")
    runs = audit.append_run(store, RUN_AT, "FAILED", 5, 1, 0.1, "boom")
    rows = sorted((r.run_id, r.status, r.rows_processed) for r in runs.collect())
    assert rows == [(1, "SUCCESS", 5), (2, "FAILED", 0)]


def test_sheets_of_an_earlier_run_are_emptied(spark, sf0001):
    raw = RawTables(spark, sf0001)
    store = _store(spark)
    jobs.feature_job(raw, store)
    found, by_severity, by_symbol = jobs.detection_job(store, RUN_AT, rule_only=True)
    assert by_severity.count() > 0
    assert by_symbol.count() > 0
    jobs.report_job(store)
    assert store.count("reports/anomaly_listing") > 0
    store.replace_from_self(jobs.ANOMALY_TABLE, found.where("false"))
    jobs.report_job(store)
    assert store.count("reports/anomaly_listing") == 0 and store.count("reports/severity_counts") == 0
