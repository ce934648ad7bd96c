"""Explicit schemas for the raw landing tables and the tables the jobs store.

Sources are always read with these schemas rather than inferred ones, so a
vendor file with an odd column type fails loudly at the scan instead of
silently changing downstream arithmetic.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DATA_SOURCES = _schema(
    ("source_id", LongType()),
    ("source_name", StringType()),
    ("priority", IntegerType()),
    ("is_backup", BooleanType()),
    ("onboarded_at", TimestampNTZType()),
)

INSTRUMENTS = _schema(
    ("symbol", StringType()),
    ("company", StringType()),
    ("sector", StringType()),
    ("currency", StringType()),
    ("listed_on", DateType()),
)

DELIVERIES = _schema(
    ("delivery_id", LongType()),
    ("source_id", LongType()),
    ("symbol", StringType()),
    ("requested_from", DateType()),
    ("requested_to", DateType()),
    ("received_at", TimestampNTZType()),
    ("status", StringType()),
    ("error_text", StringType()),
    ("file_name", StringType()),
)

VENDOR_BARS = _schema(
    ("symbol", StringType()),
    ("delivery_id", LongType()),
    ("bar_date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
)

DOWNLOAD_LINES = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

RUN_HISTORY = _schema(
    ("run_id", LongType()),
    ("run_at", TimestampNTZType()),
    ("status", StringType()),
    ("rows_processed", LongType()),
    ("anomalies_found", LongType()),
    ("duration_s", DoubleType()),
    ("notes", StringType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "data_sources": DATA_SOURCES,
    "instruments": INSTRUMENTS,
    "deliveries": DELIVERIES,
    "vendor_bars": VENDOR_BARS,
    "download_lines": DOWNLOAD_LINES,
    "run_history": RUN_HISTORY,
}

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")

# One clean daily bar per (symbol, date).
BARS = _schema(
    ("symbol", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("company", StringType()),
)

INDICATOR_COLUMNS = (
    "daily_return_pct",
    "log_return",
    "ma_5",
    "ma_20",
    "ma_50",
    "volatility_20d",
    "bb_upper",
    "bb_lower",
    "bb_width",
    "rsi_14",
    "volume_ma20",
    "volume_ratio",
    "daily_range_pct",
    "gap_pct",
    "trend_signal",
)

MARKET_COLUMNS = tuple(BARS.names) + INDICATOR_COLUMNS

FLAG_COLUMNS = ("flag_zscore", "flag_iqr", "flag_iforest", "flag_bb", "flag_volume")

SCORE_COLUMNS = FLAG_COLUMNS + ("anomaly_score", "is_anomaly", "severity", "anomaly_direction")

ANOMALY_COLUMNS = (
    "symbol",
    "company",
    "date",
    "close",
    "daily_return_pct",
    "volume_ratio",
    "anomaly_score",
    "severity",
    "anomaly_direction",
) + FLAG_COLUMNS + ("detected_at",)

ANOMALIES = _schema(
    ("symbol", StringType()),
    ("company", StringType()),
    ("date", DateType()),
    ("close", DoubleType()),
    ("daily_return_pct", DoubleType()),
    ("volume_ratio", DoubleType()),
    ("anomaly_score", IntegerType()),
    ("severity", StringType()),
    ("anomaly_direction", StringType()),
    ("flag_zscore", BooleanType()),
    ("flag_iqr", BooleanType()),
    ("flag_iforest", BooleanType()),
    ("flag_bb", BooleanType()),
    ("flag_volume", BooleanType()),
    ("detected_at", TimestampNTZType()),
)

PIPELINE_RUNS = RUN_HISTORY

ALERTS = _schema(
    ("alert_type", StringType()),
    ("timestamp", TimestampNTZType()),
    ("symbol", StringType()),
    ("date", DateType()),
    ("severity", StringType()),
    ("return_pct", DoubleType()),
    ("score", StringType()),
    ("direction", StringType()),
    ("message", StringType()),
)

# Parsed columns of a landed daily-bar CSV file (header
# Date,Open,High,Low,Close,Adj Close,Volume).
CSV_BAR_FIELDS = ("date", "open", "high", "low", "close", "adj_close", "volume")

PARSED_BARS = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("symbol", StringType()),
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
)

QUARANTINE = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
    ("reason", StringType()),
)
