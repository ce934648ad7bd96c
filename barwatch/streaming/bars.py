"""Structured Streaming over delivered bar lines.

Vendor lines arrive as Parquet files in a landing folder. Each stream reads
them with the file source (progress kept in its checkpoint), joins each line
to the static deliveries table and hands every micro-batch to
``foreachBatch``, which merges it into the curated bar table
(``plans.merge``). The merge is a max over delivery order, so a replayed
micro-batch after a failure, a late backfill or a corrected line all land
where they should, and stopping and restarting the stream changes nothing.

The detectors read whole trailing windows (bands, volume ratio) or whole
histories (the vote), which Spark's streaming operators cannot keep as
state. Each micro-batch therefore recomputes just the symbols it touched,
from their part of the curated table, with the same batch operators as the
nightly job, and puts the rows in place of their old ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwatch.operators import deliveries as bars_ops
from barwatch.operators import detectors, escalation, indicators, reports
from barwatch.plans import merge
from barwatch.plans.storage import TableStore
from barwatch.schema import VENDOR_BARS

FLAGS_TABLE = "live_band_volume_flags"
ALERT_LOG_TABLE = "live_alerts"
LINES_TABLE = "live_lines"
RAISED_TABLE = "live_alert_runs"


def line_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Vendor lines landing as Parquet files under ``landing_dir``, as a stream."""
    reader = spark.readStream.schema(VENDOR_BARS).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_curated_stream(
    lines: DataFrame,
    deliveries: DataFrame,
    store: TableStore,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert every micro-batch of lines into the curated bar table."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge.merge_batch(store, batch, deliveries)

    return _run(lines, upsert, checkpoint, available_now)


def _symbols_of(batch: DataFrame) -> DataFrame:
    return batch.select("symbol").distinct()


def _bars_for(store: TableStore, symbols: DataFrame, data_sources, instruments, start, end) -> DataFrame:
    chosen = bars_ops.source_fallback(merge.read_curated(store, symbols=symbols), data_sources)
    bars = chosen.where(bars_ops.in_dates("bar_date", start, end)).select(
        "symbol", F.col("bar_date").alias("date"), "open", "high", "low", "close", "volume"
    )
    return bars_ops.attach_company(bars, instruments)


def start_band_volume_stream(
    lines: DataFrame,
    deliveries: DataFrame,
    data_sources: DataFrame,
    instruments: DataFrame,
    store: TableStore,
    checkpoint: str,
    start: str = "2023-01-01",
    end: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep band-breach and volume-spike flags current as bars land.

    Both flags depend only on trailing rows, so after each micro-batch the
    touched symbols are recomputed from the curated bars; a late or
    corrected bar thereby revises every row whose windows include it.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        symbols = _symbols_of(batch)
        merge.merge_batch(store, batch, deliveries)
        bars = _bars_for(store, symbols, data_sources, instruments, start, end)
        market = indicators.engineer_features(bars)
        flagged = detectors.volume_spike_flags(detectors.bollinger_flags(market))
        fresh = flagged.select(
            "symbol", "date", "bb_upper", "bb_lower", "volume_ratio", "flag_bb", "flag_volume"
        )
        store.update_symbols(FLAGS_TABLE, fresh, symbols, sort_by=("symbol", "date"))

    return _run(lines, on_batch, checkpoint, available_now)


def start_alert_stream(
    lines: DataFrame,
    deliveries: DataFrame,
    data_sources: DataFrame,
    instruments: DataFrame,
    store: TableStore,
    clock=None,
    start: str = "2023-01-01",
    end: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Raise High and Critical alerts as bars land instead of once per nightly run.

    After each micro-batch the touched symbols are rescored with all five
    detectors; an alert is appended to the alert log the first time a
    (symbol, date, severity) reaches High or Critical. ``clock`` gives the
    alert timestamp (defaults to the current time).
    """
    clock = clock or dt.datetime.now

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        symbols = _symbols_of(batch)
        merge.merge_batch(store, batch, deliveries)
        market = indicators.engineer_features(
            _bars_for(store, symbols, data_sources, instruments, start, end)
        )
        scored = detectors.detect_anomalies(market)
        raised = reports.alerts(reports.anomaly_records(scored, clock()), clock())
        if store.exists(ALERT_LOG_TABLE):
            seen = store.read(ALERT_LOG_TABLE).select("symbol", "date", "severity")
            raised = raised.join(seen, ["symbol", "date", "severity"], "left_anti")
        raised = raised.withColumn("batch_id", F.lit(batch_id).cast("long"))
        raised.write.mode("append").parquet(store.path(ALERT_LOG_TABLE))

    return _run(lines, on_batch, checkpoint or store.path("_alert_stream_checkpoint"), available_now)


def start_escalation_stream(
    lines: DataFrame,
    deliveries: DataFrame,
    data_sources: DataFrame,
    store: TableStore,
    checkpoint: str,
    start: str = "2023-01-01",
    end: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep, for every daily run, the alerts that it raised.

    Lines may arrive in any order: those of an earlier day change the runs from
    that day on. All lines of the touched symbols are therefore kept, split by
    symbol, and their runs are worked out again. A micro-batch that is repeated
    after a stop changes nothing.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        symbols = _symbols_of(batch)
        store.append_split(LINES_TABLE, batch, newest=lambda rows: rows.distinct())
        raised = escalation.alerts_by_run(store.read_symbols(LINES_TABLE, symbols), deliveries, data_sources, start, end)
        store.update_symbols(RAISED_TABLE, raised, symbols)

    return _run(lines, on_batch, checkpoint, available_now)


def read_escalations(store: TableStore, deliveries: DataFrame) -> DataFrame:
    """Per symbol and day the first and latest severity that a run raised."""
    return escalation.escalations(store.read(RAISED_TABLE), deliveries)


def read_flags(store: TableStore) -> DataFrame:
    return store.read(FLAGS_TABLE)


def read_alert_log(store: TableStore) -> DataFrame:
    return store.read(ALERT_LOG_TABLE)
