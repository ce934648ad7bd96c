"""The batch jobs: features, detection, reports, the whole run and its nightly update.

Each stage reads its inputs, declares one plan and writes its tables; the
next stage reads what was written. The forest therefore runs once per run,
and a stage that fails leaves the previous stage's tables intact. Every
stage replaces its tables, so rerunning a stopped run leaves outputs as if
only the rerun had happened.

``nightly_update`` brings the same tables up to date after new files have
landed. It loads all bars once, finds the symbols whose bars changed, and
computes indicators, anomalies and price history for those alone.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.operators import deliveries as bars_ops
from barwatch.operators import adjustments, detectors, indicators, reports, versions
from barwatch.plans import audit
from barwatch.plans.storage import TableStore, empty_anomalies
from barwatch.schema import ANOMALY_COLUMNS, MARKET_COLUMNS, SCORE_COLUMNS
from barwatch.sources.tables import RawTables

BARS_TABLE = "bars"
MARKET_TABLE = "market_data"
FINGERPRINT_TABLE = "market_data_fingerprints"
# What the bars looked like when a whole run last ended well.
FINISHED_TABLE = "finished_fingerprints"
CHANGED_TABLE = "changed_symbols"
ANOMALY_TABLE = "anomalies"
SEVERITY_TABLE = "anomaly_severities"
COUNT_TABLE = "anomaly_counts"
ALERT_TABLE = "alerts"
VERSION_TABLE = "bar_versions"
ADJUSTED_TABLE = "adjusted_bars"
WEEK_TABLE = "weekly_scores"
WEEKLY_ANOMALY_TABLE = "weekly_anomalies"
REPORT_TABLES = (
    "price_history",
    "anomaly_timeline",
    "volatility_ranking",
    "return_histogram",
    "return_bands",
    "symbol_report",
    "anomaly_listing",
    "severity_counts",
)

BY_SYMBOL = ("symbol", "date")
# Market columns that stored anomalies keep.
RECORDED_COLUMNS = tuple(c for c in ANOMALY_COLUMNS if c in MARKET_COLUMNS)

OnWrite = Callable[[str], None]


def _notify(on_write: OnWrite | None, name: str) -> None:
    if on_write is not None:
        on_write(name)


def bar_fingerprints(bars: DataFrame) -> DataFrame:
    """Per symbol: bar count and an order-insensitive hash of all bar values.

    Two loads of a symbol differ exactly when their fingerprints differ (up
    to hash collisions); computed as a grouped aggregate, it never moves a
    symbol's bars into one task.
    """
    # The hash passes over nulls, so which columns are null is hashed as well.
    row_hash = F.xxhash64(*bars.columns, *[F.col(c).isNull() for c in bars.columns])
    return bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.bit_xor(row_hash).alias("fingerprint")
    )


def feature_job(
    raw: RawTables,
    store: TableStore,
    start: str | dt.date | None = "2023-01-01",
    end: str | dt.date | None = None,
    on_write: OnWrite | None = None,
) -> DataFrame:
    """Load bars, add the indicators, replace ``market_data`` and register views.

    The views ``daily_summary`` and ``symbol_stats`` are session views over
    the stored table. Returns ``market_data`` as read back.
    """
    loaded = bars_ops.load_bars(
        raw.vendor_bars, raw.deliveries, raw.data_sources, raw.instruments, start=start, end=end
    )
    # The raw dedup is the heaviest step; store its result once and derive
    # both the indicators and the change fingerprints from the stored bars.
    bars = store.replace(BARS_TABLE, loaded, sort_by=BY_SYMBOL)
    market = indicators.engineer_features(bars)
    stored = store.replace_split(MARKET_TABLE, market, sort_by=BY_SYMBOL, gather=False)
    _notify(on_write, MARKET_TABLE)
    store.replace(FINGERPRINT_TABLE, bar_fingerprints(bars))
    register_views(stored)
    return stored


def register_views(market: DataFrame) -> None:
    reports.daily_summary(market).createOrReplaceTempView("daily_summary")
    reports.symbol_stats(market).createOrReplaceTempView("symbol_stats")


def detection_job(
    store: TableStore,
    run_at: dt.datetime | str,
    seed: int = 42,
    rule_only: bool = False,
    on_write: OnWrite | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Score stored market rows, replace ``anomalies`` and summarise them.

    Returns (anomalies, severity counts, per-symbol counts), all as written;
    the counts are those of the written anomalies.
    """
    records = reports.anomaly_records(_score(store.read(MARKET_TABLE), seed, rule_only, RECORDED_COLUMNS), run_at)
    written = store.replace_split(ANOMALY_TABLE, records, sort_by=BY_SYMBOL)
    _notify(on_write, ANOMALY_TABLE)
    return written, *_count_anomalies(store, written)


def _score(market: DataFrame, seed: int, rule_only: bool, columns: Iterable[str] | None = None) -> DataFrame:
    return detectors.rule_based_scoring(market) if rule_only else detectors.detect_anomalies(market, seed=seed, columns=columns)


def _count_anomalies(store: TableStore, anomalies: DataFrame) -> tuple[DataFrame, DataFrame]:
    by_severity = store.replace(SEVERITY_TABLE, reports.severity_counts(anomalies))
    return by_severity, store.replace(COUNT_TABLE, reports.anomaly_counts(anomalies))


def read_anomalies(store: TableStore) -> DataFrame:
    """Stored anomalies; a table that was never written counts as empty."""
    if store.exists(ANOMALY_TABLE):
        return store.read(ANOMALY_TABLE)
    return empty_anomalies(store.spark)


def report_job(store: TableStore, on_write: OnWrite | None = None, changed: DataFrame | None = None) -> DataFrame:
    """Write the report tables behind the charts and sheets; (table_name, row_count).

    The listing and severity tables are written only when there is at least
    one anomaly. Without any, those of an earlier run are emptied. Given the
    symbols that changed, the price history, the only report as large as
    ``market_data``, is rewritten for those alone.
    """
    spark = store.spark
    market = store.read(MARKET_TABLE)
    anomalies = read_anomalies(store)
    has_anomalies = anomalies.limit(1).count() > 0
    history = reports.price_history(reports.annotate_prices(market, anomalies))
    if changed is not None:
        history = reports.price_history(
            reports.annotate_prices(store.read_symbols(MARKET_TABLE, changed), store.read_symbols(ANOMALY_TABLE, changed))
        )
    tables: dict[str, DataFrame] = {
        "price_history": history,
        "anomaly_timeline": reports.anomaly_timeline(anomalies),
        "volatility_ranking": reports.volatility_ranking(market),
        "return_histogram": reports.return_histogram(market),
        "return_bands": reports.return_bands(market),
        "symbol_report": reports.symbol_report(market),
    }
    sheets = {
        "anomaly_listing": reports.anomaly_listing(anomalies),
        "severity_counts": reports.severity_counts(anomalies),
    }
    if has_anomalies:
        tables |= sheets
    for name in () if has_anomalies else sheets:
        if store.exists(f"reports/{name}"):
            store.replace(f"reports/{name}", sheets[name])

    def write(name: str) -> int:
        if name != "price_history":
            written = store.replace(f"reports/{name}", tables[name])
        elif changed is None:
            written = store.replace_split(f"reports/{name}", tables[name], sort_by=BY_SYMBOL)
        else:
            written = store.update_symbols(f"reports/{name}", tables[name], changed, sort_by=BY_SYMBOL)
        return written.count()

    # Most reports are small and none needs another, so they share the cluster instead of waiting in line.
    counts = []
    with ThreadPoolExecutor(len(tables)) as pool:
        for name, n in zip(tables, pool.map(inheritable_thread_target(spark)(write), tables)):
            _notify(on_write, name)
            counts.append((name, n))
    return spark.createDataFrame(counts, "table_name string, row_count long")


def write_alerts(store: TableStore, run_at: dt.datetime | str, on_write: OnWrite | None = None) -> int:
    """Write one JSON document per High or Critical stored anomaly; returns the count.

    Every run re-emits the alerts of all stored anomalies, old ones included.
    The folder is replaced, so a rerun never leaves a document twice.
    """
    rows = reports.alerts(read_anomalies(store), run_at)
    store.write_json(ALERT_TABLE, reports.alert_documents(rows))
    _notify(on_write, ALERT_TABLE)
    return store.spark.read.schema(
        "alert_type string"
    ).json(store.path(ALERT_TABLE)).count()


def full_job(
    raw: RawTables,
    store: TableStore,
    run_at: dt.datetime | str,
    start: str | dt.date | None = "2023-01-01",
    end: str | dt.date | None = None,
    seed: int = 42,
    rule_only: bool = False,
    on_write: OnWrite | None = None,
) -> DataFrame:
    """Run features, detection, reports and alerts, then append one audit row.

    On any failure a FAILED row (zero counts, the error text) is appended and
    the error is raised again. Returns (table_name, row_count) per table.
    ``on_write`` is called with each table name after it is written.
    """

    def stages() -> tuple[DataFrame, DataFrame, DataFrame]:
        market = feature_job(raw, store, start, end, on_write)
        anomalies, _, _ = detection_job(store, run_at, seed, rule_only, on_write)
        counts = report_job(store, on_write)
        store.replace(FINISHED_TABLE, store.read(FINGERPRINT_TABLE))
        return market, anomalies, counts

    return _audited(raw, store, run_at, stages, on_write)


def _audited(
    raw: RawTables,
    store: TableStore,
    run_at: dt.datetime | str,
    stages: Callable[[], tuple[DataFrame, DataFrame, DataFrame]],
    on_write: OnWrite | None,
) -> DataFrame:
    """Run the stages, write the alerts and append the run's audit row."""
    audit.seed_audit(store, raw.run_history)
    began = time.monotonic()
    try:
        market, anomalies, report_counts = stages()
        n_alerts = write_alerts(store, run_at, on_write)
        rows_processed = market.count()
        anomalies_found = anomalies.count()
    except Exception as exc:
        audit.append_run(
            store, run_at, "FAILED", 0, 0, time.monotonic() - began, f"{type(exc).__name__}: {exc}"
        )
        raise
    runs = audit.append_run(
        store,
        run_at,
        "SUCCESS",
        rows_processed,
        anomalies_found,
        time.monotonic() - began,
        f"{n_alerts} alerts sent",
    )
    spark = store.spark
    head = spark.createDataFrame(
        [(MARKET_TABLE, rows_processed), (ANOMALY_TABLE, anomalies_found)],
        "table_name string, row_count long",
    )
    tail = spark.createDataFrame(
        [(ALERT_TABLE, n_alerts), (audit.AUDIT_TABLE, runs.count())],
        "table_name string, row_count long",
    )
    return head.unionByName(report_counts).unionByName(tail)


def find_changes(raw: RawTables, store: TableStore, known: str, start: str | dt.date | None, end: str | dt.date | None) -> DataFrame:
    """Store all bars as they are now, and the symbols whose bars differ from those fingerprinted in ``known``.

    The raw lines are read once. New symbols and symbols without bars now
    count as changed. Symbols compare through per-symbol fingerprints.
    """
    loaded = bars_ops.load_bars(
        raw.vendor_bars, raw.deliveries, raw.data_sources, raw.instruments, start=start, end=end
    )
    now = bar_fingerprints(store.replace(BARS_TABLE, loaded, sort_by=BY_SYMBOL))
    before = store.read_or_empty(known, now.schema)
    same = F.col("n.bars").eqNullSafe(F.col("b.bars")) & F.col("n.fingerprint").eqNullSafe(F.col("b.fingerprint"))
    changed = now.alias("n").join(before.alias("b"), "symbol", "full_outer").where(~same).select("symbol")
    return store.replace(CHANGED_TABLE, changed)


def _update_market(store: TableStore, changed: DataFrame) -> DataFrame:
    """Indicators of the changed symbols in place of their stored rows."""
    bars = store.read(BARS_TABLE)
    fresh = indicators.engineer_features(bars.join(changed, "symbol", "left_semi")).select(*MARKET_COLUMNS)
    stored = store.update_symbols(MARKET_TABLE, fresh, changed, sort_by=BY_SYMBOL, gather=False)
    store.replace(FINGERPRINT_TABLE, bar_fingerprints(bars))
    return stored


def refresh_market_data(
    raw: RawTables,
    store: TableStore,
    start: str | dt.date | None = "2023-01-01",
    end: str | dt.date | None = None,
) -> DataFrame:
    """Recompute stored indicators only for symbols whose bars changed.

    A symbol changed when its loaded bars differ in any way from those the
    stored table was built from. Only the parts of the table that hold changed
    symbols are rewritten; a symbol without bars now loses its rows. Returns
    the refreshed table as read back.
    """
    return _update_market(store, find_changes(raw, store, FINGERPRINT_TABLE, start, end))


def nightly_update(
    raw: RawTables,
    store: TableStore,
    run_at: dt.datetime | str,
    start: str | dt.date | None = "2023-01-01",
    end: str | dt.date | None = None,
    seed: int = 42,
    rule_only: bool = False,
    on_write: OnWrite | None = None,
) -> DataFrame:
    """Bring all tables of ``full_job`` up to date after new files have landed.

    Indicators, anomalies and price history are rewritten for changed symbols
    only, so anomalies of all others keep their detection time. The small
    reports, the alerts and the audit row are those of a full run. A symbol
    stays changed until a run has ended well, so a stopped update is made up
    for by the next one. On an empty store this is a full run.
    """

    def stages() -> tuple[DataFrame, DataFrame, DataFrame]:
        changed = find_changes(raw, store, FINISHED_TABLE, start, end)
        market = _update_market(store, changed)
        register_views(market)
        _notify(on_write, MARKET_TABLE)
        scored = _score(store.read_symbols(MARKET_TABLE, changed), seed, rule_only, RECORDED_COLUMNS)
        anomalies = store.update_symbols(ANOMALY_TABLE, reports.anomaly_records(scored, run_at), changed, sort_by=BY_SYMBOL)
        _notify(on_write, ANOMALY_TABLE)
        _count_anomalies(store, anomalies)
        counts = report_job(store, on_write, changed)
        store.replace(FINISHED_TABLE, store.read(FINGERPRINT_TABLE))
        return market, anomalies, counts

    return _audited(raw, store, run_at, stages, on_write)


def version_job(raw: RawTables, store: TableStore) -> DataFrame:
    """Replace the table of all versions of every bar; ``versions.known_at`` gives those of one moment."""
    return store.replace_split(VERSION_TABLE, versions.bar_versions(raw.vendor_bars, raw.deliveries), sort_by=("symbol", "bar_date"))


def split_adjusted_job(
    raw: RawTables, store: TableStore, start: str | dt.date | None = "2023-01-01", end: str | dt.date | None = None
) -> DataFrame:
    """Store all bars adjusted for splits and distributions, and compare the rule-based verdicts on both.

    An unadjusted split looks like a crash; here it is an anomaly by the plain
    prices only.
    """
    loaded = bars_ops.load_bars(
        raw.vendor_bars, raw.deliveries, raw.data_sources, raw.instruments, start=start, end=end, extra=("adj_close", "delivery_id")
    )
    bars = store.replace(BARS_TABLE, adjustments.adjustment_factors(loaded).drop("adj_close", "delivery_id"), sort_by=BY_SYMBOL)
    adjusted = store.replace_split(ADJUSTED_TABLE, adjustments.adjusted_bars(bars), sort_by=BY_SYMBOL)
    plain, again = (detectors.rule_based_scoring(indicators.engineer_features(b)) for b in (bars, adjusted))
    return adjustments.compare_verdicts(plain, again)


def weekly_detection_job(
    raw: RawTables,
    store: TableStore,
    start: str | dt.date | None = "2023-01-01",
    end: str | dt.date | None = None,
    seed: int = 42,
    rule_only: bool = False,
) -> DataFrame:
    """Score weekly bars as if they were daily ones and replace the stored weekly anomalies.

    Catches slow moves that no single day shows. Returns all scored weeks,
    which are stored too.
    """
    bars = bars_ops.load_bars(raw.vendor_bars, raw.deliveries, raw.data_sources, raw.instruments, start=start, end=end)
    scored = _score(indicators.engineer_features(adjustments.weekly_bars(bars)), seed, rule_only)
    weeks = scored.select(
        "symbol",
        F.col("date").alias("week"),
        "company",
        "close",
        "volume",
        F.col("daily_return_pct").alias("weekly_return_pct"),
        "volume_ratio",
        "largest_day_pct",
        *SCORE_COLUMNS,
    )
    stored = store.replace(WEEK_TABLE, weeks, sort_by=("symbol", "week"))
    store.replace_split(WEEKLY_ANOMALY_TABLE, stored.where("is_anomaly"), sort_by=("symbol", "week"))
    return stored
