"""Loading landed CSV files into a typed landing table exactly once each.

Each run takes the files that no finished run has loaded, parses them
(``csv_lines``), and appends their rows, quarantined lines and names, all
marked with the run. The run itself is recorded last, in one small file, and
readers only see rows of recorded runs. A run stopped midway is resumed by
simply running again: what it left behind is never read, no row is ever present
twice, and files of recorded runs are never parsed again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barwatch.plans.storage import TableStore
from barwatch.schema import PARSED_BARS, QUARANTINE
from barwatch.sources.csv_lines import parse_download_lines

LANDING_TABLE = "landed_bars"
QUARANTINE_TABLE = "landed_quarantine"
FILE_TABLE = "landed_files"
RUN_TABLE = "load_runs"
RUN = "load_run"
FILES = StructType([StructField("file_name", StringType())])


def _append(store: TableStore, name: str, df: DataFrame, run: str) -> None:
    df.withColumn(RUN, F.lit(run)).write.mode("append").partitionBy(RUN).parquet(store.path(name))


def _recorded(store: TableStore, name: str, schema: StructType) -> DataFrame:
    """Rows of a landing table that belong to finished runs."""
    if not store.exists(RUN_TABLE):
        return store.spark.createDataFrame([], schema)
    rows = store.read(name, StructType([*schema.fields, StructField(RUN, StringType())]))
    return rows.join(store.read(RUN_TABLE).select(RUN), RUN, "left_semi").select(*schema.names)


def pending_lines(store: TableStore, download_lines: DataFrame) -> DataFrame:
    """Lines of files that no finished run has loaded."""
    return download_lines.join(_recorded(store, FILE_TABLE, FILES), "file_name", "left_anti")


def ingest_lines(store: TableStore, download_lines: DataFrame) -> int:
    """Load every not-yet-loaded file of ``download_lines``; returns files loaded."""
    todo, run = pending_lines(store, download_lines), uuid.uuid4().hex
    files = todo.select("file_name").distinct()
    n = files.count()
    if n:
        parsed, quarantine = parse_download_lines(todo)
        _append(store, LANDING_TABLE, parsed, run)
        _append(store, QUARANTINE_TABLE, quarantine, run)
        _append(store, FILE_TABLE, files, run)
        record = store.spark.range(1).select(
            F.lit(run).alias(RUN), F.localtimestamp().alias("loaded_at"), F.lit(n).cast("long").alias("files")
        )
        store.append(RUN_TABLE, record.coalesce(1))
    return n


def landed_bars(store: TableStore) -> DataFrame:
    """The landing table: one row per readable (file_name, line_no)."""
    return _recorded(store, LANDING_TABLE, PARSED_BARS)


def quarantined_lines(store: TableStore) -> DataFrame:
    return _recorded(store, QUARANTINE_TABLE, QUARANTINE)
