"""Ready-to-run queries over a folder of raw tables.

Each function takes a session and the folder holding the raw Parquet tables
(``vendor_bars``, ``deliveries``, ``data_sources``, ``instruments``,
``download_lines``, ``run_history``) and returns a lazy DataFrame. They are
thin compositions of the operators with the project's default parameters,
so the same code runs on a laptop sample and on the full cluster tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.operators import deliveries as bars_ops
from barwatch.operators import approx as approx_ops
from barwatch.operators import coverage, detectors, evaluation, indicators, reports, versions
from barwatch.plans import audit, jobs, merge
from barwatch.plans.storage import TableStore
from barwatch.schema import MARKET_COLUMNS
from barwatch.session import is_folder, work_dir
from barwatch.sources import csv_lines, ingest
from barwatch.sources.tables import RawTables
from barwatch.streaming import bars as live

# Clock used when a query stamps rows with the detection or alert time; a
# fixed value keeps reruns of the catalogue reproducible.
DEFAULT_RUN_AT = dt.datetime(2026, 3, 20, 18, 0, 0)
DEFAULT_START = "2023-01-01"


def _raw(spark: SparkSession, base_dir: str) -> RawTables:
    return RawTables(spark, base_dir)


def _bars(spark: SparkSession, base_dir: str, start=DEFAULT_START, end=None) -> DataFrame:
    raw = _raw(spark, base_dir)
    return bars_ops.load_bars(
        raw.vendor_bars, raw.deliveries, raw.data_sources, raw.instruments, start=start, end=end
    )


def _market(spark: SparkSession, base_dir: str, end=None) -> DataFrame:
    return indicators.engineer_features(_bars(spark, base_dir, end=end))


def _rule_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return detectors.rule_based_scoring(_market(spark, base_dir))


def _rule_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.anomaly_records(_rule_scored(spark, base_dir), DEFAULT_RUN_AT)


def _all_indicator_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.all_indicators(_bars(spark, base_dir))


def _indicator(spark, base_dir, *cols):
    return _all_indicator_rows(spark, base_dir).select("symbol", "date", *cols)


# Sources and loading -------------------------------------------------------

def load_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bars(spark, base_dir)


def latest_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return bars_ops.latest_delivery(raw.vendor_bars, raw.deliveries)


def source_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    latest = bars_ops.latest_delivery(raw.vendor_bars, raw.deliveries)
    return bars_ops.source_fallback(latest, raw.data_sources)


def attach_company(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return bars_ops.symbol_companies(raw.vendor_bars, raw.instruments)


def read_bars_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed bars; lines that can't be read are stored as a quarantine table."""
    parsed, quarantine = csv_lines.parse_download_lines(_raw(spark, base_dir).download_lines)
    _store(spark, "csv").replace("quarantined_lines", quarantine)
    return parsed


def union_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    parsed, _ = csv_lines.parse_download_lines(raw.download_lines)
    return bars_ops.union_sources(raw.vendor_bars, parsed)


def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return bars_ops.load_summary(_bars(spark, base_dir))


def latest_quote(spark: SparkSession, base_dir: str) -> DataFrame:
    return bars_ops.latest_quote(_bars(spark, base_dir))


def symbol_fallbacks(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    latest = bars_ops.latest_delivery(raw.vendor_bars, raw.deliveries)
    return bars_ops.symbol_fallbacks(latest, raw.deliveries, raw.data_sources)


def delivery_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return bars_ops.delivery_summary(raw.vendor_bars, raw.deliveries)


def validate_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rejected lines as stored; the valid ones are stored next to them."""
    raw, store = _raw(spark, base_dir), _store(spark, "validation")
    valid, rejected = bars_ops.validate_bars(raw.vendor_bars, raw.deliveries)
    store.replace("valid_bars", valid)
    return store.replace("rejected_bars", rejected)


def missing_bar_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    latest = bars_ops.latest_delivery(raw.vendor_bars, raw.deliveries)
    return coverage.missing_bar_ranges(_bars(spark, base_dir), latest)


def vendor_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return coverage.vendor_disagreement(bars_ops.latest_delivery(raw.vendor_bars, raw.deliveries), raw.data_sources)


def restated_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return bars_ops.restated_bars(raw.vendor_bars, raw.deliveries)


# Indicators -----------------------------------------------------------------

def daily_return(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, "daily_return_pct")


def log_return(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, "log_return")


def moving_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, "ma_5", "ma_20", "ma_50")


def rolling_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, "volatility_20d")


def bollinger_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, "bb_upper", "bb_lower", "bb_width")


def rsi(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, "rsi_14")


def volume_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, "volume_ma20", "volume_ratio")


def daily_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, "daily_range_pct")


def opening_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, "gap_pct")


def trend_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    return _indicator(spark, base_dir, "trend_signal")


def return_fill_forward(spark: SparkSession, base_dir: str) -> DataFrame:
    filled = indicators.return_fill_forward(_bars(spark, base_dir))
    return filled.select("symbol", "date", "daily_return_ffill")


def engineer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _market(spark, base_dir)


def textbook_band_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    banded = indicators.price_bands(indicators.all_indicators(_bars(spark, base_dir)))
    market = banded.where("daily_return_pct IS NOT NULL")
    return detectors.price_band_flags(market).select(
        "symbol", "date", "bb_upper_price", "bb_lower_price", "flag_bb_price"
    )


# Detectors --------------------------------------------------------------------

def zscore_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return detectors.zscore_flags(_market(spark, base_dir)).select("symbol", "date", "flag_zscore")


def iqr_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return detectors.iqr_flags(_market(spark, base_dir)).select("symbol", "date", "flag_iqr")


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    z = detectors.standardize_features(_market(spark, base_dir))
    return z.select("symbol", "date", *detectors.FOREST_FEATURES.values())


def isolation_forest_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return detectors.forest_flags(_market(spark, base_dir))


def bollinger_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return detectors.bollinger_flags(_market(spark, base_dir)).select("symbol", "date", "flag_bb")


def volume_spike_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    flagged = detectors.volume_spike_flags(_market(spark, base_dir))
    return flagged.select("symbol", "date", "flag_volume")


def rule_based_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_scored(spark, base_dir)


def detect_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return detectors.detect_anomalies(_market(spark, base_dir))


def detector_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.detector_hit_counts(_rule_scored(spark, base_dir))


def approx_return_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_ops.return_quantiles(_market(spark, base_dir))


def approx_iqr_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_ops.approx_iqr_flags(_market(spark, base_dir))


def approx_daily_symbol_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_ops.daily_symbol_count(_raw(spark, base_dir).vendor_bars)


def returns_after_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.returns_after_anomalies(_rule_scored(spark, base_dir))


# Reports ----------------------------------------------------------------------

def daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_summary(_market(spark, base_dir))


def symbol_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.symbol_stats(_market(spark, base_dir))


def symbol_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.symbol_report(_market(spark, base_dir))


def volatility_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.volatility_ranking(_market(spark, base_dir))


def return_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.return_histogram(_market(spark, base_dir))


def return_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.return_bands(_market(spark, base_dir))


def latest_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.latest_indicators(_market(spark, base_dir))


def largest_moves_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.largest_moves_top_k(_market(spark, base_dir))


def anomaly_breadth_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.anomaly_breadth_by_day(_rule_scored(spark, base_dir))


def anomaly_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_anomalies(spark, base_dir)


def severity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.severity_counts(_rule_anomalies(spark, base_dir))


def anomaly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.anomaly_counts(_rule_anomalies(spark, base_dir))


def critical_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.critical_events(_rule_anomalies(spark, base_dir))


def anomaly_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.anomaly_listing(_rule_anomalies(spark, base_dir))


def annotate_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices and anomalies both come from one stored table of scored rows."""
    scored = _store(spark, "scored").replace("scored", _rule_scored(spark, base_dir), sort_by=("symbol", "date"))
    return reports.annotate_prices(scored.select(*MARKET_COLUMNS), reports.anomaly_records(scored, DEFAULT_RUN_AT))


def price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.price_history(annotate_prices(spark, base_dir))


def anomaly_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lanes and points both come from the stored anomalies."""
    store = _store(spark, "timeline")
    return reports.anomaly_timeline(store.replace(jobs.ANOMALY_TABLE, _rule_anomalies(spark, base_dir)))


def alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alerts, also written as one JSON document each."""
    store = _store(spark, "alerts")
    rows = store.replace("alert_rows", reports.alerts(_rule_anomalies(spark, base_dir), DEFAULT_RUN_AT))
    store.write_json(jobs.ALERT_TABLE, reports.alert_documents(rows))
    return rows


# Stored-table jobs ------------------------------------------------------------
# Each run writes into a new folder under the session's shared checkpoint root.

def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, work_dir(spark, label))


def feature_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.feature_job(_raw(spark, base_dir), _store(spark, "features"))


def detection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = _store(spark, "detection")
    jobs.feature_job(_raw(spark, base_dir), store)
    written, _, _ = jobs.detection_job(store, DEFAULT_RUN_AT)
    return written


def report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = _store(spark, "report")
    jobs.feature_job(_raw(spark, base_dir), store)
    jobs.detection_job(store, DEFAULT_RUN_AT)
    return jobs.report_job(store)


def full_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.full_job(_raw(spark, base_dir), _store(spark, "full"), DEFAULT_RUN_AT)


# A past moment whose bars are stored next to all versions.
KNOWN_AT = dt.datetime(2025, 12, 31)


def bar_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All versions of every bar; the bars as known at the end of 2025 are stored too."""
    store = _store(spark, "versions")
    history = jobs.version_job(_raw(spark, base_dir), store)
    store.replace("bars_known_then", versions.known_at(history, KNOWN_AT))
    return history


def split_adjusted_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.split_adjusted_job(_raw(spark, base_dir), _store(spark, "adjusted"))


def weekly_detection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.weekly_detection_job(_raw(spark, base_dir), _store(spark, "weekly"))


def run_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append an audit row for a rule-based detection run over the tables."""
    raw = _raw(spark, base_dir)
    store = _store(spark, "audit")
    audit.seed_audit(store, raw.run_history)
    began = dt.datetime.now()
    scored = _rule_scored(spark, base_dir)
    counts = scored.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_anomaly").alias("anomalies")
    ).first()
    elapsed = (dt.datetime.now() - began).total_seconds()
    return audit.append_run(
        store, DEFAULT_RUN_AT, "SUCCESS", counts["rows"], counts["anomalies"], elapsed, "0 alerts sent"
    )


def bar_upsert_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the delivered lines month of landing by month, oldest first."""
    raw = _raw(spark, base_dir)
    store = _store(spark, "merge")
    landed = raw.deliveries.select(
        "delivery_id", F.date_format("received_at", "yyyy-MM").alias("_landing")
    )
    months = [r["_landing"] for r in landed.select("_landing").distinct().orderBy("_landing").collect()]
    # Split by landing month once; each batch then reads only its own lines.
    raw.vendor_bars.join(landed, "delivery_id").write.partitionBy("_landing").parquet(store.path("landed_lines"))
    lines = store.read("landed_lines")
    for month in months:
        batch = lines.where(F.col("_landing") == month).select(*raw.vendor_bars.columns)
        merge.merge_batch(store, batch, raw.deliveries)
    return merge.read_curated(store)


def ingest_bar_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every landed file, then run again to show a rerun adds nothing."""
    raw = _raw(spark, base_dir)
    store = _store(spark, "ingest")
    ingest.ingest_lines(store, raw.download_lines)
    ingest.ingest_lines(store, raw.download_lines)
    return ingest.landed_bars(store)


# Streams ------------------------------------------------------------------------
# Each reads the vendor lines with the streaming file source and runs until the
# files present have been processed (an "available now" trigger).

def _vendor_line_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table's lines, whether it is one file or a folder of part files."""
    path = f"{base_dir}/vendor_bars.parquet"
    if is_folder(spark, path):
        return live.line_stream(spark, path)
    return live.line_stream(spark, base_dir, file_glob="vendor_bars.parquet")


def bar_stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    store = _store(spark, "stream-dedup")
    query = live.start_curated_stream(
        _vendor_line_stream(spark, base_dir), raw.deliveries, store, store.path("_checkpoint")
    )
    query.awaitTermination()
    return merge.read_curated(store)


def streaming_band_volume_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    store = _store(spark, "stream-flags")
    query = live.start_band_volume_stream(
        _vendor_line_stream(spark, base_dir),
        raw.deliveries,
        raw.data_sources,
        raw.instruments,
        store,
        store.path("_checkpoint"),
    )
    query.awaitTermination()
    return live.read_flags(store)


def streaming_anomaly_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    store = _store(spark, "stream-alerts")
    query = live.start_alert_stream(
        _vendor_line_stream(spark, base_dir),
        raw.deliveries,
        raw.data_sources,
        raw.instruments,
        store,
        clock=lambda: DEFAULT_RUN_AT,
        checkpoint=store.path("_checkpoint"),
    )
    query.awaitTermination()
    return live.read_alert_log(store)


def alert_escalations(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    store = _store(spark, "escalations")
    query = live.start_escalation_stream(
        _vendor_line_stream(spark, base_dir), raw.deliveries, raw.data_sources, store, store.path("_checkpoint")
    )
    query.awaitTermination()
    return live.read_escalations(store, raw.deliveries)


# Day whose scoring is compared against a scoring with every later bar.
RETRO_FIRST_END = "2025-12-31"


def _rule_scored_until(spark: SparkSession, base_dir: str, end) -> DataFrame:
    return detectors.rule_based_scoring(_market(spark, base_dir, end=end))


def retro_flag_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status changes of days up to the end of 2025 once all later bars are scored."""
    early = _rule_scored_until(spark, base_dir, RETRO_FIRST_END)
    late = detectors.rule_based_scoring(_market(spark, base_dir))
    return reports.retro_flag_changes(early, late, RETRO_FIRST_END)


def sector_anomaly_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return reports.sector_anomaly_breadth(_rule_scored(spark, base_dir), raw.instruments)
